"""Streaming jobs on small topics the tests build: a stop and restart must equal one batch run."""

import datetime as dt
import json
import os

import pandas as pd

from pyspark.sql import functions as F
from feedforge.operators import audit, counts, records
from feedforge.plans import enrichment, streams, words
from feedforge.sources import files, registry, topics
from feedforge.streaming.joins import _firsts

T0 = dt.datetime(2026, 3, 1)
NOW = {"availableNow": True}


def _msg(topic, part, off, sec, value):
    return (topic, part, off, T0 + dt.timedelta(seconds=sec), None, value)


def _append(spark, folder, rows):
    spark.createDataFrame(rows, topics.ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return topics.stream_topic_table(spark, folder, "*.parquet", max_files_per_trigger=1)


# Sentences made up for the test, with a redelivered copy, a null payload and spacing edge cases.
FIRST = [
    _msg("s", 0, 0, 1, b"a b a"),
    _msg("s", 0, 0, 1, b"a b a"),
    _msg("s", 1, 0, 2, b" x  a  "),
    _msg("s", 1, 1, 3, None),
]
SECOND = [_msg("s", 0, 1, 4, b"a z"), _msg("s", 1, 2, 5, b""), _msg("s", 0, 2, 6, b"   ")]


def _batch_tokens(spark, keep_empty):
    df = spark.createDataFrame(FIRST + SECOND, topics.ENVELOPE)
    return words.tokens(words.sentences(df), keep_empty, keep=("partition", "offset", "ts"))


def test_word_totals_stream_survives_restart(spark, work):
    src = f"{work}/src"
    _append(spark, src, FIRST)
    streams.word_totals_job(spark, _stream(spark, src), work, NOW)
    _append(spark, src, SECOND)
    got = streams.word_totals_job(spark, _stream(spark, src), work, NOW)
    expected = counts.persistent_count(_batch_tokens(spark, False), "word")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) == [
        ("a", 4), ("b", 1), ("x", 1), ("z", 1)
    ]


def test_request_sums_keep_counts_between_calls(spark, work):
    asked = spark.createDataFrame([(1, "a b"), (2, "a  x"), (3, "zz"), (4, None)], "request_id long, args string")
    got = []
    for rows in (FIRST, SECOND):
        _append(spark, f"{work}/src", rows)
        sums = words.count_and_sum(spark, _stream(spark, f"{work}/src"), asked, f"{work}/job", NOW)
        got.append({r.request_id: r.total for r in sums.collect()})
    assert got == [{1: 4, 2: 6, 3: 0, 4: 0}, {1: 5, 2: 8, 3: 0, 4: 0}]


def test_running_count_stream_emits_once_per_token(spark, work):
    src = f"{work}/src"
    _append(spark, src, FIRST)
    words.word_running_count_job(spark, _stream(spark, src), work, NOW)
    _append(spark, src, SECOND)
    got = words.word_running_count_job(spark, _stream(spark, src), work, NOW)
    batch = counts.running_count(_batch_tokens(spark, True), "word", ["ts", "partition", "offset", "pos"])
    expected = batch.select("partition", "offset", "pos", "word", "count")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    a_counts = sorted(r["count"] for r in got.collect() if r.word == "a")
    assert a_counts == [1, 2, 3, 4]


def _stateful_operators(spark, checkpoint):
    return {r.operatorName for r in spark.read.format("state-metadata").load(checkpoint).select("operatorName").collect()}


def test_running_counts_hold_no_word_in_one_python_group(spark, work):
    # One made-up word fills two hours of a single micro-batch, then goes on in the next one.
    rows = [_msg("s", 0, i, 400 * i, b"hot hot") for i in range(20)]
    for part in (rows[:18], rows[18:]):
        _append(spark, f"{work}/src", part)
        got = words.word_running_count_job(spark, _stream(spark, f"{work}/src"), work, NOW).collect()
    assert sorted((r.offset, r.pos, r["count"]) for r in got) == [(i // 2, i % 2, i + 1) for i in range(40)]
    assert _stateful_operators(spark, f"{work}/checkpoint") == {"dedupe"}


def _line(n, fields):
    parts = [""] * n
    for i, v in fields.items():
        parts[i] = v
    return ",".join(parts).encode()


ACCOUNT_NAMES = ["account_no", "period", "owner", "branch", *(f"a{i}" for i in range(4, 63))]


def _published_branches(spark, store):
    """The account-only field, last in the joined layout, of every published P record."""
    values = records.decode_framed(topics.read_store(spark, store, "routed.p"), registry.schemas_by_id(_registry(spark)))
    return sorted(r.fields[-1] for r in values.collect())


def _registry(spark):
    def schema(name, n, names=None):
        names = names or [f"f{i}" for i in range(n)]
        return json.dumps({"type": "record", "name": name, "fields": [{"name": x, "type": "string"} for x in names]})

    cust_names = ["customer_id"] + [f"c{i}" for i in range(1, 13)] + ["name_display"] + [f"c{i}" for i in range(14, 89)]
    rows = [
        (1, "customer-raw", 1, schema("c", 89, cust_names), T0),
        (2, "account-raw", 1, schema("a", 63, ACCOUNT_NAMES), T0),
        (3, "customer-joined", 1, schema("j", 90, [*cust_names, "branch"]), T0),
    ]
    return spark.createDataFrame(rows, "schema_id int, subject string, version int, definition string, registered_at timestamp")


def test_as_of_enrichment_stream_never_revises(spark, work):
    # Customer at 1, account x at 2, account y at 3, customer again at 4 (made-up records).
    cust = _line(89, {0: "ZZ1 2", 13: "Name", 47: "P"})
    acc_x = _line(63, {0: "x", 1: "202601", 2: "1 2", 3: "north"})
    acc_y = _line(63, {0: "y", 1: "202602", 2: "12", 3: "south"})
    first = [_msg("customers.raw", 0, 0, 1, cust), _msg("accounts.raw", 0, 0, 2, acc_x),
             _msg("customers.raw", 1, 0, 1, b"short,line"), _msg("accounts.raw", 1, 0, 1, None)]
    second = [_msg("accounts.raw", 0, 1, 3, acc_y), _msg("customers.raw", 0, 1, 4, cust)]
    src = f"{work}/src"
    reg = _registry(spark)
    _append(spark, src, first)
    streams.enrich_and_route_job(spark, _stream(spark, src), reg, work, NOW)
    _append(spark, src, second)
    got = streams.enrich_and_route_job(spark, _stream(spark, src), reg, work, NOW)
    rows = sorted((r.offset, r.route, r.customer_key, r.account_no, r.account_period) for r in got.collect())
    assert rows == [(0, "P", "12", "", ""), (1, "P", "12", "x", "202601")]
    published = topics.read_store(spark, f"{work}/topics", "routed.p")
    assert sorted(bytes(r.key) for r in published.collect()) == [b"12", b"12"]
    reports = spark.read.parquet(f"{work}/reports").collect()
    assert sorted((r.route, r.messages, r.with_account) for r in reports) == [("P", 1, 0), ("P", 1, 1)]
    assert _published_branches(spark, f"{work}/topics") == ["", "north"]
    aside = spark.read.parquet(f"{work}/rejected").collect()
    assert sorted((r.topic, r.reason) for r in aside) == [("accounts.raw", "null_payload"), ("customers.raw", "short")]


def test_batch_enrichment_merges_account_fields_and_sets_bad_messages_aside(spark, work):
    # Made-up records: one customer with an account, one without, and two unusable messages.
    tables = {
        "customer_feed": [
            _msg("customers.raw", 0, 0, 1, _line(89, {0: "ZZ12", 13: "Name", 47: "P"})),
            _msg("customers.raw", 0, 1, 2, _line(89, {0: "ZZ34", 13: "Other", 47: "P"})),
            _msg("customers.raw", 0, 2, 3, b"short,line"),
        ],
        "account_feed": [
            _msg("accounts.raw", 0, 0, 2, _line(63, {0: "x", 1: "202601", 2: "1 2", 3: "north"})),
            _msg("accounts.raw", 0, 1, 3, None),
        ],
    }
    for name, rows in tables.items():
        _append(spark, f"{work}/{name}.parquet", rows)
    _registry(spark).write.parquet(f"{work}/schema_registry.parquet")
    got = enrichment.enrich_and_route(spark, work, f"{work}/topics", f"{work}/out").collect()
    assert sorted((r.customer_key, r.account_no) for r in got) == [("12", "x"), ("34", "")]
    assert _published_branches(spark, f"{work}/topics") == ["", "north"]
    aside = spark.read.parquet(f"{work}/out/rejected").collect()
    assert sorted((r.topic, r.reason) for r in aside) == [("accounts.raw", "null_payload"), ("customers.raw", "short")]


def test_account_table_keeps_first(spark, work):
    src = f"{work}/src"
    _append(spark, src, [_msg("accounts.raw", 0, 0, 5, _line(63, {0: "late", 2: "k"}))])
    _append(spark, src, [_msg("accounts.raw", 1, 0, 1, _line(63, {0: "early", 1: "p", 2: "k"}))])
    _append(spark, src, [_msg("accounts.raw", 1, 1, 9, _line(63, {0: "next", 2: " k"})), _msg("accounts.raw", 1, 2, 9, b"short")])
    got = streams.account_table_job(spark, _stream(spark, src), work, NOW)
    assert [tuple(r) for r in got.collect()] == [("k", 1, 0, "early", "p")]


def test_log_ingest_resumes_without_repeats(spark, work):
    landing = f"{work}/landing"
    os.makedirs(f"{landing}/logs/h1")
    with open(f"{landing}/logs/h1/a.log", "w", newline="") as fh:
        fh.write("one\n\nthree\r\n")
    streams.log_dir_ingest_job(spark, landing, work, NOW, max_files=1)
    os.makedirs(f"{landing}/logs/h2")
    with open(f"{landing}/logs/h2/b.log", "w", newline="") as fh:
        fh.write("x\ty\n")
    got = streams.log_dir_ingest_job(spark, landing, work, NOW, max_files=1)
    assert sorted(map(tuple, got.collect())) == [
        ("/logs/h1/a.log", 1, "one"),
        ("/logs/h1/a.log", 2, ""),
        ("/logs/h1/a.log", 3, "three\r"),
        ("/logs/h2/b.log", 1, "x\ty"),
    ]


def test_large_log_files_are_numbered_across_tasks(spark, work):
    """Lines made up for the test: empty, with tabs and carriage returns, and longer than a split."""
    lines = [["", "a\tb", f"line {i}\r", "x" * 5000, "ä" * 10][i % 5] for i in range(900)]
    rows = spark.createDataFrame([(name, i, line) for name in ("one", "two") for i, line in enumerate(lines)], "name string, i int, line string")
    rows.repartition("name").sortWithinPartitions("name", "i").select("name", "line").write.partitionBy("name").text(f"{work}/landing")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        stream = files.log_ingest(spark, f"{work}/landing")
        blocks = []
        q = stream.writeStream.foreachBatch(lambda batch, _: blocks.append(batch.select("block").distinct().count()))
        q.option("checkpointLocation", f"{work}/count").trigger(**NOW).start().awaitTermination()
        got = streams.log_dir_ingest_job(spark, f"{work}/landing", work, NOW).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert max(blocks) > 20
    assert len({r.file_path for r in got}) == 2 and len(got) == 1800
    assert {(r.line_no, r.line) for r in got} == {(i + 1, line) for i, line in enumerate(lines)}


def test_accounts_are_reduced_in_each_task():
    """One made-up customer owns most accounts: its group gets one of them per task."""
    updates = pd.DataFrame({"k": ["hot"] * 9_000 + ["b", None, None], "at": [*range(9_000, 0, -1), 3, 2, 1]})
    parts = [updates[:5_000], updates[5_000:]]
    kept = [frame.itertuples(index=False, name=None) for frame in _firsts("k", ["at"])(iter(parts))]
    assert [set(rows) for rows in kept] == [{("hot", 1), ("b", 3), (None, 1)}]
    assert [len(frame) for frame in _firsts("k", ["at"], most=1)(iter(parts))] == [1, 3]


def test_store_round_trip_and_key_partitioning(spark, work):
    df = spark.createDataFrame([(f"k{i % 3}", f"v{i}") for i in range(30)], "k string, v string")
    msgs = topics.to_envelope(df, "t", F.encode("v", "UTF-8"), key=F.encode("k", "UTF-8"), partitions=4)
    topics.write_store(msgs, f"{work}/store")
    topics.write_store(msgs, f"{work}/store")
    back = topics.read_store(spark, f"{work}/store", "t")
    rows = back.collect()
    assert len(rows) == 60
    assert len({(r.partition, r.offset, r.write_id) for r in rows}) == 60
    by_key = {}
    for r in rows:
        by_key.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())


def test_reshape_stream_publishes_rejects_and_reports(spark, work):
    from feedforge.functions.binary import constant_body
    from feedforge.plans.reshape import reshape_stream

    # Made-up routed messages: a good frame, a redelivered copy, a bad header and a null payload.
    good = b"\x00\x00\x00\x00\x03" + constant_body(["ZZ1", "n"])
    src = f"{work}/src"
    _append(spark, src, [_msg("routed.p", 0, 0, 1, good), _msg("routed.p", 0, 1, 2, b"\x01bad"), _msg("routed.p", 0, 0, 1, good)])
    _append(spark, src, [_msg("routed.p", 1, 0, 3, good), _msg("routed.p", 1, 1, 4, None)])
    target = ["workflow_code", "name", "extra"]
    schemas = spark.createDataFrame([(3, ["id", "name"])], "schema_id int, fields array<string>")
    q = reshape_stream(
        _stream(spark, src), schemas, target, "target.p", f"{work}/store", f"{work}/rejects",
        f"{work}/ckpt", trigger=NOW, reports=f"{work}/reports",
    )
    q.awaitTermination()
    published = topics.read_store(spark, f"{work}/store", "target.p").collect()
    assert sorted(bytes(r.value) for r in published) == [constant_body(["ABC", "", ""])] * 2
    assert all(r.key is None for r in published)
    rejected = sorted((r.partition, r.offset, r.status) for r in spark.read.parquet(f"{work}/rejects").collect())
    assert rejected == [(0, 1, "bad_header"), (1, 1, "null")]
    reports = spark.read.parquet(f"{work}/reports").collect()
    assert sorted(r.messages for r in reports) == [1, 1]


def test_as_of_enrichment_stream_with_account_only_batch(spark, work):
    # Made-up records: the first micro-batch holds only an account, the second a customer.
    cust = _line(89, {0: "ZZ77", 13: "Name", 47: "C"})
    acc = _line(63, {0: "a1", 1: "202601", 2: "77"})
    src = f"{work}/src"
    reg = _registry(spark)
    _append(spark, src, [_msg("accounts.raw", 0, 0, 1, acc)])
    _append(spark, src, [_msg("customers.raw", 0, 0, 2, cust)])
    got = streams.enrich_and_route_job(spark, _stream(spark, src), reg, work, NOW)
    assert [(r.route, r.customer_key, r.account_no) for r in got.collect()] == [("C", "77", "a1")]
    assert _stateful_operators(spark, f"{work}/checkpoint") == {"dedupe"}  # no Python call per customer


def test_topic_target_headers_and_multi_topic_reads(spark, work):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "v string, n int")
    target = topics.TopicTarget(store=f"{work}/store", compression="zstd")
    for name in ["t.one", "t.two"]:
        msgs = topics.to_envelope(df, name, F.encode("v", "UTF-8"), header_cols={"n": F.col("n")})
        topics.publish(msgs, target)
    both = topics.read_store(spark, f"{work}/store", "t.one, t.two")
    rows = both.select("topic", topics.header_value("n").alias("n"), "key").collect()
    assert sorted((r.topic, r.n) for r in rows) == [("t.one", "1"), ("t.one", "2"), ("t.two", "1"), ("t.two", "2")]
    assert all(r.key is None for r in rows)
    assert len({(r.topic, r.partition, r.offset, r.write_id) for r in both.collect()}) == 4


def test_writers_do_not_need_to_know_of_each_other(spark, work):
    from concurrent.futures import ThreadPoolExecutor

    def publish(name):
        rows = spark.range(500).select(F.concat(F.lit(name), F.col("id")).alias("v"))
        topics.publish(topics.to_envelope(rows, "t", F.encode("v", "UTF-8")), f"{work}/store")

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(publish, ["a", "b"]))
    back = topics.read_store(spark, f"{work}/store", "t")
    assert back.dropDuplicates(topics.message_id(back)).select("value").distinct().count() == 1000


def test_a_batch_replayed_after_a_cut_off_write_appears_once(spark, work):
    from feedforge.streaming.sinks import write_once

    rows = spark.range(10)
    rows.write.parquet(f"{work}/out/_writing-cut-off")
    assert write_once(rows, f"{work}/out/batch=1")
    assert not write_once(rows, f"{work}/out/batch=1")
    assert spark.read.parquet(f"{work}/out").count() == 10
    for _ in range(2):
        topics.publish(topics.to_envelope(rows, "t", F.col("id").cast("string")), f"{work}/store", write_id="batch-1")
    assert topics.read_store(spark, f"{work}/store", "t").count() == 10
