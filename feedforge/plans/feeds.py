"""The customer and account feeds: layouts, parsing and the tables the jobs share.

Both feeds are topics of comma-delimited lines. The customer feed has 89 fields: the id with a
two-letter prefix at 0, the display name at 13, the customer type (P person, C company) at 47
and the last-update time at 56. The account feed has 63: account number at 0, period at 1 and
the owning customer's number, without prefix, at 2. Delivery is at-least-once, so every job
counts each (topic, partition, offset) once; arrival order is (ts, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import text
from feedforge.operators import counts, records
from feedforge.operators.records import part
from feedforge.operators.routing import equals_branches, filter_equals, route
from feedforge.sources import topics

CUSTOMER_TOPIC = "customers.raw"
ACCOUNT_TOPIC = "accounts.raw"
CUSTOMER_FIELDS = 89
ACCOUNT_FIELDS = 63
EXPECTED_FIELDS = {CUSTOMER_TOPIC: CUSTOMER_FIELDS, ACCOUNT_TOPIC: ACCOUNT_FIELDS}

# Field positions used by the jobs.
CUSTOMER_ID, CUSTOMER_NAME, CUSTOMER_TYPE, CUSTOMER_UPDATE = 0, 13, 47, 56
ACCOUNT_NO, ACCOUNT_PERIOD, ACCOUNT_CUSTOMER = 0, 1, 2

ORDER = ["ts", "partition", "offset"]
ROUTES = ["P", "C"]


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A topic table (one row per delivery) with the envelope columns."""
    return topics.read_topic_table(spark, table_path(data_dir, name))


def parsed(feed: DataFrame) -> DataFrame:
    """Envelope columns with the split payload (``_parts``) and ``field_count``."""
    return records.split_payload(feed.select(*topics.message_id(feed), "ts", "value"))


def messages(
    feed: DataFrame, columns: dict[str, Column], n_fields: int | None = None, where: Column | None = None
) -> DataFrame:
    """One row per message (copies removed) with the requested columns of the parsed payload.

    With ``n_fields``, only payloads with at least that many parts are kept; ``where`` filters
    further on the parsed payload. Filters and projection happen before de-duplication, so only
    the needed rows and columns are shuffled.
    """
    p = parsed(feed)
    if n_fields is not None:
        p = p.filter(records.is_complete(n_fields))
    if where is not None:
        p = p.filter(where)
    cols = [F.col(c) for c in topics.message_id(feed)] + [c.alias(n) for n, c in columns.items()]
    return topics.one_per_message(p.select(*cols))


def customer_key_col() -> Column:
    """The customer key of a parsed customer line: field 0 without prefix and spaces."""
    return text.customer_key(part(CUSTOMER_ID))


def account_key_col() -> Column:
    """The customer key of a parsed account line: field 2 without spaces."""
    return text.remove_spaces(part(ACCOUNT_CUSTOMER))


def first_accounts(accounts_feed: DataFrame, extra: dict[str, int] | None = None) -> DataFrame:
    """Each customer key's first complete account message in arrival order.

    Columns: ``customer_key, ts, partition, offset, account_no, period`` plus ``extra`` fields
    named by position. Copies need no removal here: the minimum is the same with or without them.
    """
    p = parsed(accounts_feed).filter(records.is_complete(ACCOUNT_FIELDS))
    values = {"account_no": part(ACCOUNT_NO), "period": part(ACCOUNT_PERIOD)}
    for name, idx in (extra or {}).items():
        values[name] = part(idx)
    staged = p.select(
        account_key_col().alias("customer_key"), *ORDER, *[c.alias(n) for n, c in values.items()]
    )
    return counts.first_per_key(staged, "customer_key", ORDER, list(values))


# Queries over one feed.


def parse_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer payloads as arrays of exactly 89 text fields, with the part count of each line."""
    return _parse_feed(read_feed(spark, data_dir, "customer_feed"), CUSTOMER_FIELDS)


def parse_account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account payloads as arrays of exactly 63 text fields, with the part count of each line."""
    return _parse_feed(read_feed(spark, data_dir, "account_feed"), ACCOUNT_FIELDS)


def _parse_feed(feed: DataFrame, n_fields: int) -> DataFrame:
    raw = topics.one_per_message(feed.select("topic", "partition", "offset", "value"))
    p = records.split_payload(raw)
    return p.select(
        "partition", "offset", F.col("field_count").cast("int"), records.fields_array(n_fields).alias("fields")
    )


def clean_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids without their two-character prefix, and the space-free customer key."""
    feed = read_feed(spark, data_dir, "customer_feed").filter(F.col("value").isNotNull())
    m = messages(feed, {"raw_id": part(CUSTOMER_ID)})
    cid = text.strip_prefix(F.col("raw_id"))
    return m.select("partition", "offset", "raw_id", cid.alias("customer_id"), text.remove_spaces(cid).alias("customer_key"))


def clean_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account feed's customer number with spaces removed, as field and as key."""
    m = messages(read_feed(spark, data_dir, "account_feed"), {"raw_id": part(ACCOUNT_CUSTOMER)}, n_fields=3)
    return m.select("partition", "offset", "raw_id", text.remove_spaces(F.col("raw_id")).alias("customer_key"))


def first_account_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed account table: each customer key's first account message, never replaced."""
    first = first_accounts(read_feed(spark, data_dir, "account_feed"))
    return first.select("customer_key", "partition", "offset", "account_no", "period")


def first_customer_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer key's first complete customer message: its type code and last update."""
    p = parsed(read_feed(spark, data_dir, "customer_feed")).filter(records.is_complete(CUSTOMER_FIELDS))
    staged = p.select(
        customer_key_col().alias("customer_key"),
        *ORDER,
        part(CUSTOMER_TYPE).alias("customer_type"),
        part(CUSTOMER_UPDATE).alias("last_update"),
    )
    first = counts.first_per_key(staged, "customer_key", ORDER, ["customer_type", "last_update"])
    return first.select("customer_key", "partition", "offset", "customer_type", "last_update")


def customer_keys(customer_feed: DataFrame) -> DataFrame:
    """Distinct keys of complete customer messages (copies cannot change a distinct set)."""
    p = parsed(customer_feed).filter(records.is_complete(CUSTOMER_FIELDS))
    return p.select(customer_key_col().alias("customer_key")).distinct()


def account_keys(accounts_feed: DataFrame) -> DataFrame:
    """Distinct keys of complete account messages."""
    p = parsed(accounts_feed).filter(records.is_complete(ACCOUNT_FIELDS))
    return p.select(account_key_col().alias("customer_key")).distinct()


def complete_customers(
    spark: SparkSession, data_dir: str, columns: dict[str, Column], where: Column | None = None
) -> DataFrame:
    """One row per complete customer message (89 parts or more) with the requested columns."""
    return messages(read_feed(spark, data_dir, "customer_feed"), columns, n_fields=CUSTOMER_FIELDS, where=where)


def filter_equals_type(spark: SparkSession, data_dir: str, keyword: str = "P") -> DataFrame:
    """Customer messages whose type code equals the keyword exactly."""
    m = complete_customers(spark, data_dir, {"customer_type": part(CUSTOMER_TYPE)})
    return filter_equals(m, "customer_type", keyword).select("partition", "offset")


def route_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer messages routed to P or C on their type code; others are dropped."""
    m = complete_customers(spark, data_dir, {"customer_type": part(CUSTOMER_TYPE)})
    return route(m, equals_branches("customer_type", ROUTES)).select("partition", "offset", "route")


def route_on_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing that compares the cleaned customer id itself with P and C.

    This is what a routing predicate reading the id instead of the type code does: ordinary ids
    meet no branch, so the outputs are almost always empty.
    """
    m = complete_customers(spark, data_dir, {"customer_id": text.strip_prefix(part(CUSTOMER_ID))})
    return route(m, equals_branches("customer_id", ROUTES)).select("partition", "offset", "route")


def account_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account messages and distinct account numbers per customer key.

    One corporate key owns a large share of the feed, so the counts are built in two partial
    aggregations, first per (key, account) and then per key, and never gather a key's messages
    in one task.
    """
    m = messages(
        read_feed(spark, data_dir, "account_feed"),
        {"customer_key": account_key_col(), "account_no": part(ACCOUNT_NO)},
        n_fields=ACCOUNT_FIELDS,
    )
    per_account = m.groupBy("customer_key", "account_no").agg(F.count(F.lit(1)).alias("n"))
    return per_account.groupBy("customer_key").agg(
        F.sum("n").cast("long").alias("messages"), F.count(F.lit(1)).alias("accounts")
    )


def accounts_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account keys that match no customer key, with their message counts."""
    acc = messages(read_feed(spark, data_dir, "account_feed"), {"customer_key": account_key_col()}, n_fields=ACCOUNT_FIELDS)
    per_key = acc.groupBy("customer_key").agg(F.count(F.lit(1)).alias("messages"))
    known = customer_keys(read_feed(spark, data_dir, "customer_feed"))
    return per_key.join(known, "customer_key", "left_anti")
