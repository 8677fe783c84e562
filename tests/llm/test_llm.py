"""The training data operators on small rows, odd ones included, against brute force where it exists."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from compare import data_dir
from feedforge.llm import page_text, personal_data
from feedforge.llm.decontamination import benchmark_leaks, without_leaks
from feedforge.llm.hashing import BLOCK, words_of
from feedforge.llm.language import fit_languages, with_language
from feedforge.llm.mixing import mix_sources
from feedforge.llm.quality import fit_quality, with_quality
from feedforge.llm.repeated_passages import without_repeats
from feedforge.llm.similar_documents import similar_documents
from feedforge.llm.toxicity import fit_toxicity, with_toxicity
from feedforge.llm.vector_search import nearest_vectors

DOCUMENTS = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: random words, near copies, repeated rows, null, empty, blank and very long ones."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 5)))
    rows = []
    for i in range(40):
        words = [word() for _ in range(60)]
        rows += [(3 * i, " ".join(words), "aa", "s1", "x"), (3 * i + 1, " ".join(words[:-i % 14 or 60]), "aa", None, None)]
        words[i % 50] = "changed"
        rows.append((3 * i + 2, " ".join(words), None, "s2", "x"))
    rows += [(900, None, None, None, None), (901, "", "aa", "s1", None), (902, " \n\t", "aa", "s1", None), (903, "two words", "aa", "s3", None),
             (904, "Two  WORDS", "aa", "s3", None), (905, "z" * 200_000 + " end", "aa", "s3", None), rows[0]]
    return spark.createDataFrame(rows, DOCUMENTS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_words_across_blocks():
    texts = ["a B", None, "", "x" * (2 * BLOCK + 5) + " y", "A b", "x" * (2 * BLOCK + 5)]
    words = words_of(pa.array(texts))
    assert np.diff(words.rows).tolist() == [2, 0, 0, 2, 2, 1]
    assert words.hashes[0] == words.hashes[4] and words.hashes[2] == words.hashes[6]


def test_similar_documents_match_brute_force(spark, documents):
    texts = {r.doc_id: shingles(r.text) for r in documents.collect()}
    group = {d: d for d in texts}
    linked = [(a, b) for a, b in combinations(sorted(texts), 2)
              if texts[a] and 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b])]
    for _ in range(5):
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    found = similar_documents(documents).collect()
    assert len(found) == documents.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(texts[d]), group[d]) for d in texts}
    assert similar_documents(documents.limit(0)).count() == 0


def test_mix_reaches_every_target(documents):
    rows = mix_sources(documents).toPandas()
    assert len(rows) == documents.count() and (rows["taken"] <= 3 * rows["size"]).all()
    assert (rows["taken"] >= 0).all()
    totals = rows.groupby("target").agg(taken=("taken", "sum"), size=("source_size", "first"))
    assert (abs(totals["taken"] - totals.index) <= 1).all() and (totals.index <= 3 * totals["size"] + 1e-6).all()
    assert mix_sources(documents.limit(0)).count() == 0


def test_leaks_survive_replaced_words(spark):
    item = [f"w{i}" for i in range(30)]
    wrong = [w if i % 5 else "other" for i, w in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "a short one"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "so " + ", ".join(item)), (2, "and then " + " ".join(wrong)), (3, " ".join(item[:6])), (4, None), (5, ""),
         (6, "a short one"), (7, " ".join(reversed(item)))], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()) == [(1, 1), (2, 1)]
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_repeats_leave_their_first_place(spark):
    passage = "This sentence is the first of two. " + "And here a much longer one goes on " * 3 + "to its end."
    rows = [(1, f"Start é. {passage} Stop."), (2, f"Own words. {passage} More of them."), (3, passage), (4, None), (5, ""), (6, "Own words.")]
    found = {r.doc_id: r for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[2].text == "Own words.  More of them." and found[3].text == ""
    assert [rows[1][1][c.start : c.stop] for c in found[2].removed] == [passage]
    assert found[4].text is None and found[5].text == "" and found[6].removed == []


def test_repeats_go_from_tables_with_other_columns(spark):
    line = "One line of eight words that comes back."
    table = spark.createDataFrame([(1, line, "a", 5, 6), (2, line, "b", 7, 8)], "_cuts long, text string, _doc string, doc_id long, removed long")
    found = without_repeats(table)
    assert found.columns == ["_cuts", "text", "_doc", "doc_id", "removed"]
    assert sorted(map(tuple, found.collect())) == [(1, line, "a", 5, []), (2, "", "b", 7, [(0, len(line))])]


def test_repeats_in_scripts_without_spaces_go(spark):
    line = "今天天气很好我们一起去公园散步。"
    rows = [(1, f"早上好。{line}谢谢。"), (2, f"他说了很多有趣的故事给我听。{line}New words, then 汉字."), (3, "谢谢。"), (4, "谢谢。"), (5, line), (6, "")]
    found = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**dict(rows), 2: "他说了很多有趣的故事给我听。New words, then 汉字.", 5: ""}


def test_texts_that_share_an_id_keep_their_own_cuts(spark):
    line, other = "One line of eight words that comes back.", "Something else that stands in one place only."
    rows = [(1, line), (7, f"{other} {line}"), (7, f"{line} Short end."), (7, f"{line} Short end."), (None, line), (8, other), (8, other)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [
        (0, line), (1, line), (7, " Short end."), (7, " Short end."), (7, f"{other} "), (8, ""), (8, "")]


def test_single_repeated_sentences_go(spark):
    line = "One line of eight words that comes back."
    rows = [(1, f"Title\n{line}\nYes.\nAnother line that is here twice."), (2, f"New words come first here. {line} And they end it here."),
            (3, f"{line}\nMine.\nAnother line that is here twice."), (4, f"Title\n{line}\nYes."), (5, "Yes."), (6, "Yes.")]
    found = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "New words come first here.  And they end it here.", 3: "\nMine.\n", 4: "", 5: "Yes.", 6: "Yes."}


def test_patterns_match_plain_expressions():
    pick = random.Random(1)
    parts = ["1", "25", "6", ".", ".", "@", "a", "-", "+", " ", "(", "b.c", "4539578763621486", "é"]
    for _ in range(5_000):
        text = "".join(pick.choice(parts) for _ in range(20))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        addresses = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        spans = personal_data.pattern_spans(text)
        assert [s[1:] for s in spans if s[0] == 0] == emails and [s[1:] for s in spans if s[0] == 1] == addresses


def test_field_adds_national_numbers():
    texts = ["call (212) 555-0148 now", "on 2024-05-01 we met", "mail joe [at] web.example ok", None]  # made up
    spans = personal_data.find_personal_data(pa.array(texts), personal_data.fit_chain())[2]
    assert spans == [[(3, 5, 19)], [], [(0, 5, 25)], []]
    numbers = ["call me on {07700 900456}.", "my phone: {555 867 5309}", "call {1-800-555-0199}", "You can ring {020 7946 0321}, or write.",  # made up
               "on 2024-05-17 10:30 it began", "it lies at 40.7128 74.0060", "the model 747-8000 is new", "from 2019-2023 we sold 1200 units", "isbn 978-0-306-40615-7"]
    spans = personal_data.find_personal_data(pa.array([n.translate({123: None, 125: None}) for n in numbers]), personal_data.fit_chain())[2]
    assert spans == [[(3, n.index("{"), n.index("}") - 1)] if "{" in n else [] for n in numbers]


def test_field_reads_long_texts_to_their_end():
    number = "646-555-0123"  # made up, as all of these texts
    heads = ["word " * 300 + "http://h/" + "a" * 110 + " call ", "word\t" * 300 + "call\t", "word\n" * 300 + "phone\n", "in 7 " * 400 + "call "]
    texts = [f"{head}{number} now" for head in heads] + [f"call {number} or " * 200]
    spans = personal_data.find_personal_data(pa.array(texts), personal_data.fit_chain())[2]
    assert spans[:4] == [[(3, len(head), len(head) + len(number))] for head in heads]
    assert [s[1:] for s in spans[4]] == [m.span() for m in re.finditer(number, texts[4])]


def test_common_lines_are_longest():
    assert page_text.common_lines([1, 2, 3, 4], [2, 9, 4]) == [1, 3]
    assert page_text.common_lines([1, 1, 1], [1, 1]) in ([0, 1], [1, 2]) and page_text.common_lines([], [1]) == []


def test_template_lines_go(spark):
    page = "<body><div>Site</div><div class=menu>m</div><div>Story {0} &amp; more</div><div>All kept</div></body>"
    rows = [(i, f"http://h/a/{i}", page.format(i)) for i in range(4)] + [(9, None, None), (10, "bad [url", "plain <b>te</b>xt")]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} & more" for i in range(4)} | {9: "", 10: "plain text"}


def test_template_lines_within_articles_go(spark):
    article = "<article><p>Own text {0}</p><div>Read more stories</div></article>"
    copy = "<div>Text in</div><div>plain blocks</div><footer>Shown {0} times</footer>"
    rows = [(i, f"http://h/a/{i}", article.format(i)) for i in range(3)] + [(i, f"http://g/a/{i}", copy.format(i)) for i in range(5, 8)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Own text {i}" for i in range(3)} | {i: "Text in\nplain blocks" for i in range(5, 8)}


def test_scripts_and_class_names_keep_the_article():
    text = lambda html: [line for kind, line in page_text.page_lines(html) if kind != page_text.ASIDE]
    assert text("<script>for(var i=0;i<n;i++){f(i)}</script><article><p>Hello there</p></article>") == ["Hello there"]
    assert text("<p>One <script>if (a<b) '</p>'</script>line<svg/> &lt;b&gt;</p><SCRIPT>x</script >end<style>p") == ["One line <b>", "end"]
    for names in ["class='post has-sidebar social'", "class=page-header-fixed", "id=related-work", 'class="entry-content"', "class='content header'"]:
        assert text(f"<div {names}><p>Story</p></div>") == ["Story"], names
    assert text("<header class='entry-header'><h1>Headline</h1></header><section class=related-work><p>Text</p></section>") == ["Headline", "Text"]
    for names in ["class=ad", "class='x site-footer'", "id=comments", "class='comment-list'", "class=post-comments", "role=navigation", "class='cookie_notice'"]:
        assert text(f"<div {names}><p>Gone</p></div><p>Kept</p>") == ["Kept"], names


def test_nearest_vectors_match_brute_force(spark):
    data = np.random.default_rng(0).standard_normal((300, 8)).astype(np.float32)
    data[50:120] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(500, None), (501, [0.0] * 8), (502, [None] * 8), (503, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.filter("vec_id % 50 = 0")).toPandas()
    exact = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    for query in range(0, 300, 50):
        scores = np.round(exact @ exact[query], 9)
        scores[query] = -2
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["vec_id"].tolist() == np.lexsort((np.arange(300), -scores))[:5].tolist()
    assert set(found["query_id"]) == set(range(0, 300, 50))


def test_nearest_vectors_are_found_in_many_lists(spark):
    data = np.random.default_rng(2).standard_normal((6_000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.filter("vec_id % 100 = 0"), list_rows=75, block_rows=50, block_queries=20).toPandas()
    exact = data / np.linalg.norm(data, axis=1, keepdims=True)
    right = 0
    for query in range(0, 6_000, 100):
        scores = exact @ exact[query]
        scores[query] = -2
        right += len(set(np.argsort(-scores)[:5]) & set(found.loc[found["query_id"] == query, "vec_id"]))
    assert right >= 0.9 * 5 * 60


def test_models_on_held_out_rows(spark, documents):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    held = docs.join(labels, "doc_id").filter("doc_id % 4 = 0")
    for fit, score, label in ((fit_quality, with_quality, "quality"), (fit_toxicity, with_toxicity, "toxic")):
        model = fit(docs, labels.filter("doc_id % 4 <> 0"))
        right = score(held, model).select(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0]
        assert right > 0.95, label
        odd = score(documents, model)
        assert odd.filter("score between 0 and 1").count() == documents.count()
        assert score(documents, fit(docs, labels.limit(0))).filter("score is null").count() == 0
    model = fit_languages(docs.filter("doc_id % 4 <> 0"))
    right = with_language(docs.filter("doc_id % 4 = 0"), model).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    assert {r.doc_id for r in with_language(documents, model).filter("lang_pred = 'und'").collect()} == {900, 901, 902}


def test_rare_languages_are_learned(spark):
    """Made-up languages of different letters, one with five texts among thousands."""
    pick = random.Random(4)
    text = lambda letters: " ".join("".join(pick.choices(letters, k=5)) for _ in range(30))
    rows = [(i, text("abcdefg"), "aa") for i in range(3_000)] + [(5_000 + i, text("rstuvw"), "bb") for i in range(5)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_rows=200)
    assert set(model.languages) == {"aa", "bb"}
    assert model.predict(pa.array([text("rstuvw"), text("abcdefg")]))[0] == ["bb", "aa"]


def test_leaks_without_an_id_are_dropped(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(None, f"before {passage} after"), (None, "clean text"), (3, passage), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1))
    kept = without_leaks(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns and {(r.doc_id, r.text) for r in kept.collect()} == {rows[1], rows[3]}


def test_short_and_spaced_out_insults_are_toxic(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "toxic")
    # Made-up insults, added to the toxic texts.
    insult = F.when(F.col("doc_id") % 2 == 0, " zwonkel").otherwise(" vug")
    docs = docs.join(labels, "doc_id").withColumn("text", F.when(F.col("toxic") == 1, F.concat("text", insult)).otherwise(F.col("text")))
    model = fit_toxicity(docs, labels)
    toxic = ["what a vug he is", "so he is a z w o n k e l to me", "he is a v u g", "that zw on ke l again", "Z. W. O. N. K. E. L."]
    clean = ["what a day it is", "so it is up to me or to us", "a b c d e f g h", "see you at the bus", "i am as he is", None]
    scores = model.predict(pa.array(toxic + clean))
    assert (scores[:5] >= 0.7).all() and (scores[5:] < 0.5).all(), scores


def test_phrases_of_harmless_words_are_toxic(spark):
    pick = random.Random(4)
    words = ["".join(pick.choice("abdegiklmnorstu") for _ in range(pick.randint(3, 7))) for _ in range(300)] + ["get", "lost"]
    text = lambda: [pick.choice(words) for _ in range(30)]
    rows = []  # made-up texts; only "get lost" makes them toxic
    for i in range(600):
        one = text()
        one[pick.randint(0, 9)], one[pick.randint(12, 20)] = "lost", "get"
        rows.append((i, " ".join([*one, "Get lost,"] if i % 3 == 0 else [*one, "ends"]), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.filter("doc_id < 400"))
    scores = model.predict(pa.array([text for _, text, _ in rows[400:]]))
    right = (scores >= 0.7) == np.array([toxic == 1 for *_, toxic in rows[400:]])
    assert right.mean() > 0.97
    plain = spark.createDataFrame([(i, "same words", int(i < 3)) for i in range(10)], "doc_id long, text string, toxic int")
    assert np.allclose(fit_toxicity(plain, plain).predict(pa.array(["same words", None])), 0.3)


def test_pipeline_keeps_columns(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert 0 < docs.count() <= before
        assert docs.columns == columns or name == "mix"


def test_pipeline_on_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text), (1, text), (2, text + " end"), (3, "other words"), (3, "not the same"), (None, "no number"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    texts = {(r.doc_id, r.text) for r in kept.collect()}
    assert texts == {rows[0], *rows[3:]} and kept.count() == 5
    mixed = corpus_pipeline.mix_by_source(spark, kept, "").collect()
    assert {(r.doc_id, r.text) for r in mixed} == texts - {(4, None)} and all(r.taken == r.size for r in mixed)


def test_queries_repeated_for_each_list_are_not_broadcast(spark):
    from feedforge.llm.vector_search import nearest_vectors

    rows = [(i, [float((i * k) % 101 - 50) for k in range(1, 9)]) for i in range(1, 2_001)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(embeddings, embeddings.filter("vec_id = 50"), list_rows=20)
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin [list#" in line]
    assert joins and all("BuildRight" in line for line in joins)
