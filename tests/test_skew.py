"""A feed where one key holds over a third of the messages: exact results, partial aggregation."""

import collections
import datetime as dt

from compare import data_dir
from feedforge.plans import enrichment, feeds
from feedforge.sources import topics


def _line(key, account):
    parts = [""] * 63
    parts[0], parts[1], parts[2] = account, "202601", key
    return ",".join(parts).encode()


def test_hot_key_counts_are_exact(spark, work):
    # A made-up account feed: key 0900000001 owns 40 % of the messages, with many accounts.
    t0 = dt.datetime(2026, 3, 1)
    rows, expected = [], collections.defaultdict(set)
    counts = collections.Counter()
    for i in range(2000):
        key = "0900000001" if i % 5 < 2 else f"10{i % 97:08d}"
        acc = f"AC{i % 300}"
        rows.append(("accounts.raw", i % 4, i, t0 + dt.timedelta(seconds=i), None, _line(key, acc)))
        counts[key] += 1
        expected[key].add(acc)
    rows += rows[:50]
    spark.createDataFrame(rows, topics.ENVELOPE).repartition(8).write.parquet(f"{work}/account_feed.parquet")
    got = {r.customer_key: (r.messages, r.accounts) for r in feeds.account_message_counts(spark, work).collect()}
    assert got == {k: (counts[k], len(expected[k])) for k in counts}
    first = {r.customer_key: r.offset for r in feeds.first_account_per_customer(spark, work).collect()}
    assert first["0900000001"] == 0


def test_skew_prone_plans_aggregate_before_shuffling(spark):
    plan = feeds.account_message_counts(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_count") >= 1 and plan.count("partial_sum") >= 1


def test_joins_split_a_dominant_customer(spark, work):
    """Made-up feeds in which one customer sent most messages: the join must split its partition."""
    line = lambda n, fields: ",".join(fields.get(i, "") for i in range(n)).encode()
    at = dt.datetime(2026, 3, 1)
    sent = [("customers.raw", 0, i, at, None, line(89, {0: f"ZZ{1 if i % 10 else i}", 13: str(i), 47: "P"})) for i in range(20_000)]
    accounts = [("accounts.raw", 0, i, at, None, line(63, {0: f"A{i}", 2: str(i)})) for i in range(3_000)]
    spark.createDataFrame(sent, topics.ENVELOPE).repartition(16).write.parquet(f"{work}/customer_feed.parquet")
    spark.createDataFrame(accounts, topics.ENVELOPE).write.parquet(f"{work}/account_feed.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false"}  # small data would end up in one task
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = enrichment.lookup_first_account(spark, work)
        assert len(joined.collect()) == 20_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        summary = enrichment.route_summary(spark, work).collect()
        assert [tuple(r) for r in summary] == [("P", 20_000, 18_300, 1_700)]
    finally:
        for name in settings:
            spark.conf.unset(name)
