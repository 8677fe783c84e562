"""What changed over time: customer versions, account balances per period, and late accounts.

A few customers own a large share of both feeds. Their messages are reduced in every task before a
shuffle, or compared within blocks of time, so no task holds all messages of one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions import text
from feedforge.operators import counts, records
from feedforge.operators.joins import merge_by_name
from feedforge.operators.neighbours import with_neighbour
from feedforge.operators.records import part
from feedforge.plans import enrichment, feeds
from feedforge.session import new_work_dir
from feedforge.sources import registry

BLOCK_SECONDS = 3600
ACCOUNT_BALANCE = 6


def _hour(ts: str) -> Column:
    return F.floor(F.unix_timestamp(ts) / BLOCK_SECONDS)


def customer_versions(customer_feed: DataFrame, names: list[str]) -> DataFrame:
    """Every version of each customer's record, with the period it was valid and the fields that changed.

    A version starts with a key's first complete message and with each whose record differs from the one before,
    even if it returns to older content. ``names`` are the record's field names.
    """
    record = F.concat(F.array(text.strip_prefix(part(feeds.CUSTOMER_ID))), F.slice(records.PARTS, 2, len(names) - 1))
    columns = {"customer_key": feeds.customer_key_col(), "ts": F.col("ts"), "fields": record}
    messages = feeds.messages(customer_feed, columns, n_fields=len(names))
    beside = with_neighbour(messages, "customer_key", feeds.ORDER, F.col("fields"), "before", _hour("ts"))
    versions = beside.filter(F.col("before").isNull() | (F.col("before") != F.col("fields")))
    differs = lambda name, i: F.get("fields", i) != F.get("before", i)
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.filter(F.lit(names), differs))
    versions = versions.withColumn("changed", changed).drop("before")  # the later shuffles carry one record per version
    numbered = counts.running_count(versions, "customer_key", feeds.ORDER, block=_hour("ts"), count_col="version")
    until = with_neighbour(numbered, "customer_key", feeds.ORDER, F.col("ts"), "valid_to", _hour("ts"), later=True)
    return until.select(
        "customer_key", F.col("version").cast("int"), "partition", "offset", F.col("ts").alias("valid_from"), "valid_to",
        "changed", "fields")


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's record versions in arrival order."""
    reg = registry.read_registry(spark, feeds.table_path(data_dir, "schema_registry"))
    _, names = registry.latest_fields(reg, enrichment.CUSTOMER_SUBJECT)
    return customer_versions(feeds.read_feed(spark, data_dir, "customer_feed"), names)


def period_balances(account_feed: DataFrame) -> DataFrame:
    """Each account's first reported balance per period, beside that of its previous period.

    ``redeliveries`` counts the deliveries beyond the first of each message behind the row.
    """
    fields = {"account_no": feeds.ACCOUNT_NO, "period": feeds.ACCOUNT_PERIOD, "balance": ACCOUNT_BALANCE}
    complete = feeds.parsed(account_feed).filter(records.is_complete(feeds.ACCOUNT_FIELDS))
    deliveries = complete.select("topic", *feeds.ORDER, *[part(i).alias(name) for name, i in fields.items()])
    messages = deliveries.groupBy(*deliveries.columns).agg(F.count("*").alias("n"))
    first = F.min(F.struct(*feeds.ORDER, "balance"))["balance"]
    periods = messages.groupBy("account_no", "period").agg(
        first.alias("balance"), F.count("*").alias("messages"), F.sum(F.col("n") - 1).alias("redeliveries"))
    before = F.lag("balance").over(Window.partitionBy("account_no").orderBy("period"))
    return periods.select("account_no", "period", "balance", before.alias("previous_balance"), "messages", "redeliveries")


def account_period_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account feed's balances period over period."""
    return period_balances(feeds.read_feed(spark, data_dir, "account_feed"))


def late_accounts(customer_feed: DataFrame, account_feed: DataFrame, extra: dict[str, int] | None = None) -> DataFrame:
    """Customers whose last message has no account yet, with the first account that came after it.

    Only the last complete message of a customer counts, so that a repair never overwrites a newer record, and only
    if its type is a route. Columns: customer_key, route, partition, offset, value (the message), account_no,
    period and ``extra`` account fields named by position.
    """
    complete = feeds.parsed(customer_feed).filter(records.is_complete(feeds.CUSTOMER_FIELDS))
    last = F.max(F.struct(*feeds.ORDER, part(feeds.CUSTOMER_TYPE).alias("route"), "value"))
    last = complete.groupBy(feeds.customer_key_col().alias("customer_key")).agg(last.alias("last")).select("customer_key", "last.*")
    first = feeds.first_accounts(account_feed, extra).drop("partition", "offset").withColumnRenamed("ts", "account_ts")
    late = last.filter(F.col("route").isin(*feeds.ROUTES)).join(first, "customer_key").filter("account_ts > ts")
    return late.select("customer_key", "route", "partition", "offset", "value", "account_no", "period", *(extra or {}))


def repair_late_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers published without an account, published again with the account that came later."""
    reg = registry.read_registry(spark, feeds.table_path(data_dir, "schema_registry"))
    _, customer_names = registry.latest_fields(reg, enrichment.CUSTOMER_SUBJECT)
    _, account_names = registry.latest_fields(reg, enrichment.ACCOUNT_SUBJECT)
    joined_id, joined_names = registry.latest_fields(reg, enrichment.JOINED_SUBJECT)
    extra = enrichment.account_only_fields(customer_names, account_names, joined_names)
    late = late_accounts(feeds.read_feed(spark, data_dir, "customer_feed"), feeds.read_feed(spark, data_dir, "account_feed"), extra)
    fields = enrichment.customer_fields(customer_names, joined_names)
    record = merge_by_name(joined_names, fields, {name[2:]: F.col(name) for name in extra})
    repaired = records.split_payload(late).select(
        "customer_key", "route", "partition", "offset", "account_no", F.col("period").alias("account_period"), F.array(*record).alias("record"))
    work = new_work_dir(spark, "late-accounts")
    repaired.write.parquet(f"{work}/rows")
    written = spark.read.parquet(f"{work}/rows")
    enrichment.publish_routed(written, f"{work}/topics", joined_id, joined_names)
    return written.drop("record")


def reconciled_accounts(master: DataFrame, account_feed: DataFrame) -> DataFrame:
    """Accounts and total balance per customer in a relational table and in the account feed.

    ``master`` has a row per account (customer_no, balance). On the feed side an account is a distinct customer key
    and account number, with the balance of its latest period. Keys on one side only, and the null key, have rows too.
    """
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)")
    table = master.groupBy(F.col("customer_no").alias("customer_key")).agg(
        F.count("*").alias("table_accounts"), F.sum(money(F.col("balance"))).alias("table_balance"))
    complete = feeds.parsed(account_feed).filter(records.is_complete(feeds.ACCOUNT_FIELDS))
    latest = F.max(F.struct(part(feeds.ACCOUNT_PERIOD).alias("period"), *feeds.ORDER, part(ACCOUNT_BALANCE).alias("balance")))
    accounts = complete.groupBy(feeds.account_key_col().alias("customer_key"), part(feeds.ACCOUNT_NO).alias("account_no")).agg(latest.alias("last"))
    written = F.when(F.col("last.balance").rlike(r"^-?[0-9]{1,16}\.[0-9]{2}\z"), F.col("last.balance").try_cast("decimal(28,2)"))
    feed = accounts.groupBy("customer_key").agg(F.count("*").alias("feed_accounts"), F.sum(money(written)).alias("feed_balance"))
    # One of the two rows of a key holds each side's values, so adding them up needs no outer join.
    sides = table.unionByName(feed, allowMissingColumns=True).groupBy("customer_key")
    number = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return sides.agg(
        *[number(c).cast("long").alias(c) for c in ("table_accounts", "feed_accounts")],
        *[number(c).cast("decimal(28,2)").alias(c) for c in ("table_balance", "feed_balance")])


def account_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational account table against the account feed, customer by customer."""
    master = spark.read.parquet(feeds.table_path(data_dir, "account_master"))
    return reconciled_accounts(master, feeds.read_feed(spark, data_dir, "account_feed"))
