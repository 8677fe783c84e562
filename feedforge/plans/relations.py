"""Customers that belong together because records of theirs share an identifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.groups import connected_groups
from feedforge.operators.records import is_complete, part
from feedforge.plans import feeds

SOURCE_ID = 5
REGISTRATION_NO = 15


def _identifiers(feed: DataFrame, n_fields: int, key: Column, fields: dict[str, int]) -> DataFrame:
    """Each customer key of complete messages with every identifier (``kind``, ``value``) of its records."""
    found = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), part(i).alias("value")) for kind, i in fields.items()]))
    complete = feeds.parsed(feed).filter(is_complete(n_fields))
    return complete.select(key.alias("customer_key"), found).filter("customer_key <> ''").distinct()


def customer_groups(customer_feed: DataFrame, account_feed: DataFrame) -> DataFrame:
    """Each customer key of either feed with its group's smallest key and number of keys.

    Two keys are linked if they share a non-empty account number, source id or registration number.
    """
    own = {"source": SOURCE_ID, "registration": REGISTRATION_NO}
    known = _identifiers(customer_feed, feeds.CUSTOMER_FIELDS, feeds.customer_key_col(), own).union(
        _identifiers(account_feed, feeds.ACCOUNT_FIELDS, feeds.account_key_col(), {"account": feeds.ACCOUNT_NO}))
    shared = known.filter("value <> ''")
    first = shared.groupBy("kind", "value").agg(F.min("customer_key").alias("b"), F.max("customer_key").alias("last"))
    first = first.filter("b <> last").drop("last")
    groups = connected_groups(shared.join(first, ["kind", "value"]).select(F.col("customer_key").alias("a"), "b"))
    keys = known.select("customer_key").distinct().join(groups, F.col("customer_key") == F.col("a"), "left")
    keys = keys.select("customer_key", F.coalesce("b", "customer_key").alias("group_key"))
    sizes = groups.groupBy(F.col("b").alias("group_key")).agg((F.count("*") + 1).alias("n"))
    return keys.join(sizes, "group_key", "left").select("customer_key", "group_key", F.coalesce("n", F.lit(1)).cast("long").alias("group_size"))


def connected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of connected customers of both feeds."""
    return customer_groups(feeds.read_feed(spark, data_dir, "customer_feed"), feeds.read_feed(spark, data_dir, "account_feed"))
