"""Filter audits, repeating runs and URL filters against brute force, odd rows included."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from feedforge.llm.filter_audit import audit_filters
from feedforge.llm.jobs import run_summaries
from feedforge.llm.periodic_runs import repeating_runs, with_repeating_runs
from feedforge.llm.url_filters import judge_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]


def audit_by_hand(rows, labels):
    """The audit of (doc_id, text, source) rows by removing documents one filter after the other."""
    known = [(d, text or "") for d, text, _ in rows if d is not None]
    parts = {}
    for doc, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  bool(re.search("[#$%&*|]", text)), doc is not None and any(d < doc and t == text for d, t in known)]
        failed = {name for name, fails in zip("ABCDE", checks) if fails}
        parts.setdefault(source or "", []).append((failed, *labels.get(doc, (0, 0))))
    expected = []
    for part, documents in parts.items():
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(removed)
                redundant = sum(name in d[0] for d in documents) - len(removed) - sum(name in d[0] for d in left)
                steps.append((part, order, step, len(left), len(removed), redundant, sum(d[0] == {name} for d in documents),
                              sum(d[1] for d in removed), sum(d[2] for d in removed)))
        expected += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(expected)


def test_filter_audit_matches_removal_by_hand(spark):
    pick = random.Random(5)
    rows = [(None, "no id", "s1"), (None, "no id", "s1"), (500, None, None), (501, "", ""), (502, "x" * 300_000, "s1")]
    for doc in range(60):
        words = [pick.choice(["aa", "bb", "CC", "dé", "$5", *map(str, range(60))]) for _ in range(pick.choice([3, 49, 50, 80]))]
        rows.append((doc, rows[-1][1] if doc % 4 == 3 else " \t".join(words), f"s{doc % 3}"))
    rows.append(rows[-1])  # a repeated row
    labels = {doc: (doc % 2, int(doc % 5 == 0)) for doc in range(0, 60, 3)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    table = spark.createDataFrame([(d, *v) for d, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(documents.selectExpr("*", "1 AS failed", "2 AS part"), table)
    assert sorted(map(tuple, found.collect())) == audit_by_hand(rows, labels)
    assert audit_filters(documents.limit(0), table).count() == 0


def runs_by_hand(words, least=24):
    """Every run as (start, end, period), by comparing the words with themselves a period later."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    pick = random.Random(2)
    for _ in range(300):
        texts = []
        for _ in range(3):
            kinds = pick.choice([1, 2, 3, 30])
            words = [pick.randrange(kinds) for _ in range(pick.randint(0, 40))]
            for _ in range(pick.randint(0, 3)):  # nested repeats: units that hold shorter repeats themselves
                unit = [pick.randrange(kinds) for _ in range(pick.randint(1, 3))] * pick.randint(1, 9)
                unit += [pick.randrange(kinds) for _ in range(pick.randint(0, 9))]
                words += (unit * 7)[: pick.randint(1, 6 * len(unit))]
            texts.append(words)
        least = pick.choice([6, 24, 50])
        expected, before = [], 0
        for words in texts:
            expected += [(s + before, e + before, p) for s, e, p in runs_by_hand(words, least)]
            before += len(words)
        found = repeating_runs(np.array(sum(texts, []), np.int64), np.repeat(np.arange(3), list(map(len, texts))), least)
        assert list(map(tuple, found.tolist())) == sorted(expected, key=lambda r: (r[0], r[2]))


def test_repeats_are_collapsed(spark):
    short = " ".join(["A", "a"] * 7)  # 14 words are no run
    rows = [(1, "so " + "a b\n" * 12 + "end", "x"), (1, "so " + "a b\n" * 12 + "end", "x"), (2, None, None), (3, "", "x"), (None, " \t ", "x"),
            (4, short, "x"), (5, "tick " * 200_000, "x"), (6, "a b\u00a0c", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = with_repeating_runs(documents).collect()
    assert [r.collapsed for r in found] == ["so a b end"] * 2 + ["", "", "", short, "tick", "a b\u00a0c"]
    assert [[tuple(run) for run in r.runs] for r in found] == [[(1, 24, 2)]] * 2 + [[]] * 4 + [[(0, 200_000, 1)], []]
    summary = {r.doc_id: r for r in run_summaries(documents).collect()}
    assert (summary[1].n_runs, summary[1].start, summary[1].length, summary[1].period, summary[1].exponent_milli) == (1, 1, 24, 2, 12_000)
    assert summary[2].n_runs == 0 and summary[2].start is None and len(summary[2].runs_sha256) == 64
    assert run_summaries(documents.limit(0)).count() == 0


def test_rules_by_host_and_path(spark):
    urls = ["http://A.Example.NET/en/1?x=/de/", "https://example.net/de/1", "http://example.com/de/x", "http://notexample.com/de/", "http://x.net",
            "http://x.net?/a", None, "", "no scheme/en/", "http://É.net/#a", "x://y.net/a://b.com/", "http://x.net\n/a"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls + urls[:1])], "page_id long, url string, verdict int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert len(found) == 13 and found[12] == found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("example.net", "/de/1", "net/", "block") and found[2][2:] == ("example.com/de/", "block")
    assert found[3][2:] == (None, "allow") and found[4][:3] == ("x.net", "", None) and found[5][:3] == ("x.net", "", None)
    assert found[6] == found[7] == found[8] == ("", "", None, "allow")
    assert found[9][:3] == ("É.net", "/", "net/") and found[10][:3] == ("y.net", "/a://b.com/", "net/")
    assert found[11][:3] == ("x.net\n", "/a", None)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_learn_from_examples(spark):
    """Made-up sites: half of each site's bad and good sections are labelled, the others must follow."""
    paths = {"/tag/deals/{}": "block", "/tag/offers/{}.html": "block", "/news/2024/{}": "allow", "/blog/a-long-title-{}-here": "allow"}
    urls = [(f"http://site{s}.org{p.format(i)}", v, i % 2) for s in range(3) for p, v in paths.items() for i in range(40)]
    pages = spark.createDataFrame([(u,) for u, _, labelled in urls if not labelled], "url string")
    examples = spark.createDataFrame([(u, v) for u, v, labelled in urls if labelled], "url string, verdict string")
    truth = {u: v for u, v, _ in urls}
    assert all(r.verdict == truth[r.url] and r.rule is None for r in judge_urls(pages, RULES, examples).collect())
