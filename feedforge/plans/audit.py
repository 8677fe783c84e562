"""Audit jobs over the topics: payload quality, quarantine, redelivery and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators import audit
from feedforge.plans import feeds
from feedforge.session import new_work_dir

FEED_TABLES = ["customer_feed", "account_feed", "routed_feed", "sentence_feed"]


def _feeds(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    out = None
    for name in names:
        df = feeds.read_feed(spark, data_dir, name)
        out = df if out is None else out.unionByName(df)
    return out


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, short, exact and long payloads per feed, with invalid UTF-8 counts."""
    env = _feeds(spark, data_dir, ["customer_feed", "account_feed"])
    return audit.feed_quality_report(env, feeds.EXPECTED_FIELDS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that cannot become records to a quarantine table and return it."""
    env = _feeds(spark, data_dir, ["customer_feed", "account_feed"])
    target = f"{new_work_dir(spark, 'quarantine')}/quarantined"
    audit.quarantine(env, feeds.EXPECTED_FIELDS).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, distinct messages and redelivered messages per topic over all feeds."""
    return audit.redelivery_report(_feeds(spark, data_dir, FEED_TABLES))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and offset range per partition of the routed topics."""
    return audit.delivery_report(feeds.read_feed(spark, data_dir, "routed_feed"))
