"""Histories, repairs, trends and keyed tables on hand-written rows; all records are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from feedforge.functions.binary import constant_body
from feedforge.operators.neighbours import with_neighbour
from feedforge.plans import history, logs, reshape, words
from feedforge.sources import keyed_tables, topics

T0 = dt.datetime(2026, 3, 1)
NOW = {"availableNow": True}


def msg(topic, offset, minutes, value, partition=0):
    return (topic, partition, offset, T0 + dt.timedelta(minutes=minutes), None, value)


def line(n, fields):
    return ",".join(fields.get(i, "") for i in range(n)).encode()


def customer(offset, minutes, number, kind="P", name="", partition=0):
    return msg("customers.raw", offset, minutes, line(89, {0: number, 13: name, 47: kind}), partition)


def account(offset, minutes, owner, number, period="202603", balance="1.00"):
    return msg("accounts.raw", offset, minutes, line(63, {0: number, 1: period, 2: owner, 6: balance}))


def feed(spark, rows):
    return spark.createDataFrame(rows, topics.ENVELOPE)


def stream(spark, folder):
    return topics.stream_topic_table(spark, folder, "*.parquet", max_files_per_trigger=1)


def append(spark, folder, rows):
    feed(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_neighbours_across_blocks(spark):
    rows = [("a", i, None if i == 5 else i * 10) for i in (1, 2, 5, 9, 23)] + [("b", 3, 30), (None, 4, 40), (None, 15, 50)]
    df = spark.createDataFrame(rows, "k string, at int, v int").withColumn("block", F.floor(F.col("at") / 4))
    before = with_neighbour(df, "k", ["at"], F.col("v"), "near", F.col("block")).collect()
    assert {(r.k, r.at): r.near for r in before} == {
        ("a", 1): None, ("a", 2): 10, ("a", 5): 20, ("a", 9): None, ("a", 23): 90, ("b", 3): None, (None, 4): None, (None, 15): 40}
    after = with_neighbour(df, "k", ["at"], F.col("v"), "near", F.col("block"), later=True).collect()
    assert {(r.k, r.at): r.near for r in after if r.k == "a"} == {("a", 1): 20, ("a", 2): None, ("a", 5): 90, ("a", 9): 230, ("a", 23): None}


def test_customer_versions(spark):
    rows = [customer(0, 0, "ZZ1 2", name="Ann"), customer(1, 1, "ZZ12", name="Ann"), customer(2, 200, "ZZ12", name="Bea"), customer(2, 200, "ZZ12", name="Bea"),
            customer(3, 201, "ZZ12", name="Bea"), customer(4, 900, "ZZ12", "C", name="Ann"), customer(5, 901, "ZZ7"), msg("customers.raw", 6, 902, b"ZZ12,short"),
            msg("customers.raw", 7, 903, None)]
    names = ["id", *(f"c{i}" for i in range(1, 89))]
    found = history.customer_versions(feed(spark, rows), names).orderBy("customer_key", "version").collect()
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    assert [(r.customer_key, r.version, r.offset, r.valid_from, r.valid_to, r.changed) for r in found] == [
        ("12", 1, 0, at(0), at(1), []), ("12", 2, 1, at(1), at(200), ["id"]), ("12", 3, 2, at(200), at(900), ["c13"]),
        ("12", 4, 4, at(900), None, ["c13", "c47"]), ("7", 1, 5, at(901), None, [])]
    assert found[0].fields[0] == "1 2" and len(found[0].fields) == 89


def test_period_balances(spark):
    rows = [account(0, 5, "1", "A", "202602", "2.00"), account(1, 1, "1", "A", "202602", "1.00"), account(1, 1, "1", "A", "202602", "1.00"),
            account(2, 9, "1", "A", "202604", "4.00"), account(3, 2, "1", "A", "", "0.5"), account(4, 3, "1", "", "202604", "9.00")]
    found = {tuple(r) for r in history.period_balances(feed(spark, rows)).collect()}
    assert found == {("A", "", "0.5", None, 1, 0), ("A", "202602", "1.00", "0.5", 2, 1), ("A", "202604", "4.00", "1.00", 1, 0),
                     ("", "202604", "9.00", None, 1, 0)}


def test_only_late_accounts_are_repaired(spark):
    customers = feed(spark, [
        customer(0, 10, "ZZ1"), customer(1, 30, "ZZ2"), customer(2, 10, "ZZ3"), customer(3, 40, "ZZ3"), customer(4, 10, "ZZ4", "x"),
        customer(5, 10, "ZZ5"), customer(6, 20, "ZZ6")])
    accounts = feed(spark, [account(0, 20, " 1", "late"), account(1, 21, "1", "later"), account(2, 20, "2", "early"), account(3, 20, "3", "between"),
                            account(4, 50, "4", "no route"), account(5, 20, "6", "same time")])
    found = history.late_accounts(customers, accounts).drop("value").collect()
    assert [tuple(r) for r in found] == [("1", "P", 0, 0, "late", "202603")]


def test_reconciliation_has_both_sides(spark):
    master = spark.createDataFrame([("1", Decimal("1.10")), ("1", None), ("2", Decimal("-5.00")), (None, Decimal("3.00"))], "customer_no string, balance decimal(18,2)")
    accounts = feed(spark, [account(0, 1, " 1", "A", "202602", "7.00"), account(1, 0, "1", "A", "202603", "-2.25"), account(2, 2, "1", "B", "202603", "1e3"), account(3, 3, "9", "C")])
    found = {r[0]: tuple(map(str, r[1:])) for r in history.reconciled_accounts(master, accounts).collect()}
    assert found == {"1": ("2", "2", "1.10", "-2.25"), "2": ("1", "0", "-5.00", "0.00"), None: ("1", "0", "3.00", "0.00"), "9": ("0", "1", "0.00", "1.00")}


def test_log_levels(spark):
    lines = ["2026-03-01T09:59:59.123456789Z h1 api[12]: INFO ok", "2026-03-01T09:00:00Z\th1  api[7]:\tINFO", "2026-02-30T09:00:00Z h1 api[7]: INFO", "", "\r",
             "2026-03-01T10:00:00Z h1 api[x]: INFO", "2026-03-01T10:00:00Z h1 api[1]: Info", "2026-03-01T10:00:00Z h1 api[1]: WARN\r", "2026-03-01T10:00:00Z h1"]
    found = {tuple(r) for r in logs.level_counts(spark.createDataFrame([(x,) for x in lines], "line string")).collect()}
    assert found == {("h1", "api", "INFO", T0.replace(hour=9), 2), ("h1", "api", "WARN", T0.replace(hour=10), 1), (None, None, None, None, 6)}


def test_keyword_trends_count_late_messages_in_their_hour(spark, work):
    append(spark, f"{work}/src", [msg("s", 0, 61, b"FlowBus flowbus\tflowbus, x"), msg("s", 0, 61, b"FlowBus flowbus\tflowbus, x"), msg("s", 1, 62, None)])
    words.keyword_trends_job(spark, stream(spark, f"{work}/src"), work, NOW)
    append(spark, f"{work}/src", [msg("s", 2, 600, b"meshcast"), msg("s", 3, 119, b"flowbus meshcast")])
    found = words.keyword_trends_job(spark, stream(spark, f"{work}/src"), work, NOW).collect()
    hour = lambda h: T0.replace(hour=h)
    assert {tuple(r) for r in found} == {(hour(1), "flowbus", 2, 3), (hour(1), "meshcast", 1, 1), (hour(10), "meshcast", 1, 1)}


def test_current_customers_survive_late_messages_and_restarts(spark, work):
    schema = lambda names: json.dumps({"fields": [{"name": n, "type": "string"} for n in names]})
    registered = spark.createDataFrame(
        [(3, "customer-joined", 1, schema(["customer_id", "name"])), (6, "customer-joined", 2, schema(["batch", "name", "customer_id"])), (7, "other", 1, schema(["a"]))],
        "schema_id int, subject string, version int, definition string")
    frame = lambda schema_id, *fields: bytes([0, 0, 0, 0, schema_id]) + constant_body(list(fields))
    run = lambda: current(reshape.current_customers_job(spark, stream(spark, f"{work}/src"), registered, "current_test", work, NOW))
    current = lambda table: {r.customer_key: (r.topic, r.offset, r.fields) for r in table.collect()}
    append(spark, f"{work}/src", [msg("routed.p", 0, 5, frame(3, "1 2", "new")), msg("routed.p", 1, 1, frame(3, "7", "x")), msg("routed.p", 2, 2, frame(7, "a"))])
    assert run() == {"12": ("routed.p", 0, ["", "new", "1 2"]), "7": ("routed.p", 1, ["", "x", "7"])}
    append(spark, f"{work}/src", [msg("routed.c", 0, 4, frame(6, "b", "old", "12")), msg("routed.c", 1, 9, frame(6, "b", "y", "7")), msg("routed.c", 2, 9, None)])
    spark.sql("DROP VIEW current_test")  # the catalog may be lost; the table's files are not
    expected = {"12": ("routed.p", 0, ["", "new", "1 2"]), "7": ("routed.c", 1, ["b", "y", "7"])}
    assert run() == expected == run()
    rejected = spark.read.parquet(f"{work}/rejected").collect()
    assert sorted((r.topic, r.offset, r.status) for r in rejected) == [("routed.c", 2, "null"), ("routed.p", 2, "unknown_schema")]
    again = spark.createDataFrame([("7", T0, "late")], "k string, ts timestamp, v string")
    for batch in (0, 1, 1):  # a batch that runs again changes nothing
        keyed_tables.upsert(again.withColumn("ts", F.col("ts") - F.expr(f"INTERVAL {batch} DAY")), "upsert_test", f"{work}/t", "k", ["ts"], batch)
    assert [tuple(r) for r in spark.table("upsert_test").collect()] == [("7", T0, "late")]


def test_only_one_record_per_version_is_shuffled_again(spark):
    feed = spark.createDataFrame([], "topic string, partition int, offset long, ts timestamp, key binary, value binary")
    plan = history.customer_versions(feed, ["customer_id", "name"])._jdf.queryExecution().optimizedPlan().toString()
    counted = [line for line in plan.splitlines() if "AS version#" in line]
    assert counted and not any(" before#" in line for line in counted)
