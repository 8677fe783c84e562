"""Groups, incidents, searches and file reports on hand-written rows; all records are made up for the tests."""

import datetime as dt
import random

import pytest

from compare import data_dir
from feedforge.operators.groups import connected_groups
from feedforge.functions.masking import mask
from feedforge.plans import logs, masking, relations
from feedforge.sources import topics

T0 = dt.datetime(2026, 3, 1)


def message(topic, offset, value, minutes=0, partition=0):
    return (topic, partition, offset, T0 + dt.timedelta(minutes=minutes), None, value)


def line(n, fields):
    return ",".join(fields.get(i, "") for i in range(n)).encode()


def smallest_members(links):
    """Each linked key with the smallest key that it reaches."""
    groups = {}
    for a, b in links:
        both = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(both, both)
    return {key: min(group) for key, group in groups.items()}


def test_groups_match_brute_force(spark):
    pick = random.Random(5)
    links = [(f"k{pick.randint(0, 150)}", f"k{pick.randint(0, 150)}") for _ in range(90)]
    chain = [f"c{i:02d}" for i in pick.sample(range(60), 60)]
    links += list(zip(chain, chain[1:])) + [("hub", f"h{i}") for i in range(50)] + [("one", "one")]
    found = {r.a: r.b for r in connected_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {key: first for key, first in smallest_members(links).items() if key != first}
    assert connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_customers_are_connected_through_others(spark):
    customers = [line(89, {0: "ZZ1 0", 5: "s1"}), line(89, {0: "ZZ20", 5: "s1", 15: "r1"}), line(89, {0: "ZZ30", 15: "r1"}), line(89, {0: "ZZ40", 5: "r1"}),
                 line(89, {0: "ZZ", 5: "s1"}), line(88, {0: "ZZ50", 5: "s1"}), None]
    accounts = [line(63, {0: "a1", 2: "30"}), line(63, {0: "a1", 2: "6 0"}), line(63, {0: "", 2: "70"}), line(63, {0: "", 2: "80"}), line(63, {0: "s1", 2: "80"})]
    feeds = [spark.createDataFrame([message(t, i, v) for i, v in enumerate(rows)] * 2, topics.ENVELOPE) for t, rows in (("c", customers), ("a", accounts))]
    found = {tuple(r) for r in relations.customer_groups(*feeds).collect()}
    assert found == {(k, "10", 4) for k in ("10", "20", "30", "60")} | {(k, k, 1) for k in ("40", "70", "80")}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_connected_customers_of_both_feeds(spark, tables):
    def lines(name, n):
        for (value,) in set(map(tuple, spark.read.parquet(f"{data_dir(tables)}/{name}.parquet").select("value").dropna().collect())):
            parts = value.decode("utf-8", "replace").split(",")
            if len(parts) >= n:
                yield parts

    known = [(p[0][2:] if len(p[0]) >= 2 else p[0], [("s", p[5]), ("r", p[15])]) for p in lines("customer_feed", 89)]
    known += [(p[2], [("a", p[0])]) for p in lines("account_feed", 63)]
    known = [(key.replace(" ", ""), values) for key, values in known if key.replace(" ", "")]
    links = [(key, (kind, value)) for key, values in known for kind, value in values if value]
    members = {}
    for key, value in links:
        members.setdefault(value, set()).add(key)
    neighbours = {}
    for key, value in links:
        neighbours.setdefault(key, set()).add(value)
    expected = {}
    for key in sorted({key for key, _ in known}):
        if key in expected:
            continue
        group, todo = {key}, [key]
        while todo:
            for value in neighbours.get(todo.pop(), ()):
                new = members.pop(value, set()) - group
                group |= new
                todo += new
        expected |= {member: (key, len(group)) for member in group}
    found = relations.connected_customers(spark, data_dir(tables)).collect()
    assert len(found) == len(expected) and {r[0]: (r[1], r[2]) for r in found} == expected


def test_incidents_join_when_a_late_line_arrives(spark, tmp_path):
    def land(*lines):
        spark.createDataFrame([("f", 1, text) for text in lines], logs.LOG_COLUMNS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/logs")
        stream = spark.readStream.schema(logs.LOG_COLUMNS).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/logs")
        rows = logs.incidents_job(spark, stream, str(tmp_path), {"availableNow": True}).collect()
        return {(r.host, r.service, (r.started - T0) / dt.timedelta(minutes=1), round((r.ended - T0) / dt.timedelta(minutes=1)), r.errors) for r in rows}

    assert land("2026-03-01T00:00:00Z h api[1]: ERROR a", "2026-03-01T00:30:00Z\th api[2]:  ERROR", "2026-03-01T01:00:00.000001Z h api[1]: ERROR",
                "2026-03-01T00:10:00Z h api[1]: error", "2026-03-01T00:10:00Z h api: ERROR", "2026-02-30T00:10:00Z h api[1]: ERROR", "") == {
        ("h", "api", 0, 30, 2), ("h", "api", 60 + 1e-6 / 60, 60, 1)}
    assert land("2026-03-01T00:45:00Z h api[9]: ERROR\r", "2026-03-01T00:45:00Z h db[9]: ERROR") == {("h", "api", 0, 60, 4), ("h", "db", 45, 45, 1)}


def test_masks_keep_format_and_difference():
    values = [f"{i:04d}" for i in range(10_000)]
    assert sorted(mask(v, b"s") for v in values) == values  # one to one
    assert mask("12 3-4", b"s").replace(" ", "") == mask("123-4", b"s") and mask("1234", b"s") != mask("1234", b"t")
    for value in ["Zoë Ångström-Łuk 12/b", "", " ", "七八九 x", "x\ufffd1"]:
        masked = mask(value, b"s")
        assert [(c.isalpha(), c.isdecimal()) for c in masked] == [(c.isalpha(), c.isdecimal()) for c in value]
        assert all(a == b for a, b in zip(value, masked) if not a.isalnum())


def test_masked_feeds_still_match(spark):
    def read(name):
        rows = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").select("topic", "partition", "offset", "value").dropna().collect()
        return {(r.topic, r.partition, r.offset): r.value.decode("utf-8", "replace").split(",") for r in rows}

    plain = {k: v[:89] for k, v in read("customer_feed").items() if len(v) >= 89}
    accounts = {k: v[:63] for k, v in read("account_feed").items() if len(v) >= 63}
    rows = masking.mask_feeds_for_testing(spark, data_dir("odd"), b"only for this test").collect()
    masked = {(r.topic, r.partition, r.offset): bytes(r.value).decode().split(",") for r in rows}
    assert len(rows) == len(masked) and set(masked) == set(plain) | set(accounts)
    pairs, unchanged, total = set(), 0, 0
    for place, parts in (plain | accounts).items():
        new, customer = masked[place], place in plain
        personal = masking.CUSTOMER_PERSONAL if customer else masking.ACCOUNT_PERSONAL
        own = {0, masking.BIRTH_DATE, *personal} if customer else set(personal)
        assert [p for i, p in enumerate(parts) if i not in own] == [p for i, p in enumerate(new) if i not in own]
        long = [i for i in personal if sum(c.isalnum() for c in parts[i]) > 5]
        total, unchanged = total + len(long), unchanged + sum(parts[i] == new[i] for i in long)
        key = lambda p: (p[0][2:] if len(p[0]) > 1 else p[0]) if customer else p[2]
        pairs.add((key(parts).replace(" ", ""), key(new).replace(" ", "")))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) and unchanged < 0.01 * total
