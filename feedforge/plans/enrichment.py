"""Customer enrichment and routing: attach each customer's first account, merge, route, publish.

The batch plan has one de-duplicating shuffle per feed and one join. The account side is
reduced to one row per key with partial minimums before it is shuffled, so a corporate customer
owning a large share of the account feed does not gather in one task; a customer key sent many
times is split by adaptive execution's skew-join handling, which this left join allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import binary, text
from feedforge.operators import audit, joins
from feedforge.operators.records import part
from feedforge.operators.routing import equals_branches, route, route_column
from feedforge.plans import feeds
from feedforge.session import new_work_dir
from feedforge.sources import registry, topics

CUSTOMER_SUBJECT = "customer-raw"
ACCOUNT_SUBJECT = "account-raw"
JOINED_SUBJECT = "customer-joined"
ROUTED_TOPICS = {"P": "routed.p", "C": "routed.c"}
ROUTED_PARTITIONS = 4

MERGE_TARGET = ["customer_id", "name_display", "account_no", "period", "status", "workflow_code"]


def lookup_first_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete customer messages left-joined to the table of each key's first account."""
    cust = feeds.complete_customers(spark, data_dir, {"customer_key": feeds.customer_key_col()})
    first = feeds.first_accounts(feeds.read_feed(spark, data_dir, "account_feed"))
    joined = joins.lookup_join(cust, first.select("customer_key", "account_no", "period"), "customer_key")
    return joined.select("customer_key", "partition", "offset", "account_no", "period")


def enrich_customers_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer message with the first account of its key that had arrived by its time."""
    cust = feeds.complete_customers(spark, data_dir, {"customer_key": feeds.customer_key_col(), "ts": F.col("ts")})
    first = feeds.first_accounts(feeds.read_feed(spark, data_dir, "account_feed")).select(
        "customer_key", F.col("ts").alias("account_ts"), "account_no", "period"
    )
    joined = joins.arrival_join(cust, first, "customer_key", "ts", "account_ts")
    return joined.select(
        "customer_key",
        "partition",
        "offset",
        F.coalesce("account_no", F.lit("")).alias("account_no"),
        F.coalesce("period", F.lit("")).alias("period"),
    )


def merge_customer_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target records filled by field name from the customer and its first account."""
    reg = registry.read_registry(spark, feeds.table_path(data_dir, "schema_registry"))
    _, left_names = registry.latest_fields(reg, CUSTOMER_SUBJECT)
    _, right_names = registry.latest_fields(reg, ACCOUNT_SUBJECT)
    return merged_records(spark, data_dir, left_names, right_names, MERGE_TARGET)


def merged_records(
    spark: SparkSession, data_dir: str, left_names: list[str], right_names: list[str], target: list[str]
) -> DataFrame:
    """Complete customer messages merged with their key's first account into ``target`` fields.

    Each target field is the customer field of that name (the id without its prefix), even
    when empty; else the account field of that name when the key has an account; else "".
    """
    left_cols = customer_fields(left_names, target)
    right_extra = {n: right_names.index(n) for n in target if n in right_names and n not in ("account_no", "period")}
    cust = feeds.complete_customers(
        spark, data_dir, {"customer_key": feeds.customer_key_col(), **{f"l_{n}": c for n, c in left_cols.items()}}
    )
    first = feeds.first_accounts(feeds.read_feed(spark, data_dir, "account_feed"), right_extra)
    right_cols = {n: F.col(f"r_{n}") for n in target if n in right_names}
    renamed = first.select(
        "customer_key",
        F.lit(True).alias("_has_account"),
        *[F.col(n).alias(f"r_{n}") for n in target if n in right_names],
    )
    joined = joins.lookup_join(cust, renamed, "customer_key")
    cols = joins.merge_by_name(
        target, {n: F.col(f"l_{n}") for n in left_cols}, right_cols, F.col("_has_account").isNotNull()
    )
    return joined.select("partition", "offset", *cols)


def customer_fields(left_names: list[str], target: list[str]) -> dict[str, Column]:
    """The fields of a parsed customer line that ``target`` names, the id without its prefix."""
    return {
        name: text.strip_prefix(part(i)) if i == feeds.CUSTOMER_ID else part(i)
        for i, name in enumerate(left_names)
        if name in target
    }


def account_only_fields(left_names: list[str], right_names: list[str], target: list[str]) -> dict[str, int]:
    """Positions of the account fields that ``target`` takes from nowhere else, as ``r_`` and their name."""
    return {f"r_{n}": i for i, n in enumerate(right_names) if n in target and n not in left_names}


def routed_customers(
    spark: SparkSession, data_dir: str, left_names=None, joined_names=None, right_names=()
) -> DataFrame:
    """Valid customer messages routed on the type code, with their first account attached.

    Columns: ``route, customer_key, partition, offset, ts, customer_name, account_no,
    account_period`` and, when ``joined_names`` is given, ``record``: the merged record in that
    layout (customer fields by name, else account fields by name, else "").
    """
    cols = {
        "customer_key": feeds.customer_key_col(),
        "customer_type": part(feeds.CUSTOMER_TYPE),
        "customer_name": part(feeds.CUSTOMER_NAME),
        "ts": F.col("ts"),
    }
    extra = {}
    if joined_names is not None:
        cols |= {f"l_{n}": c for n, c in customer_fields(left_names, joined_names).items()}
        extra = account_only_fields(left_names, right_names, joined_names)
    routable = part(feeds.CUSTOMER_TYPE).isin(*feeds.ROUTES)
    cust = feeds.complete_customers(spark, data_dir, cols, where=routable)
    routed = route(cust, equals_branches("customer_type", feeds.ROUTES))
    first = feeds.first_accounts(feeds.read_feed(spark, data_dir, "account_feed"), extra).select(
        "customer_key", "account_no", F.col("period").alias("account_period"), *extra
    )
    joined = joins.lookup_join(routed, first, "customer_key")
    out = [
        "route",
        "customer_key",
        "partition",
        "offset",
        "ts",
        "customer_name",
        F.coalesce("account_no", F.lit("")).alias("account_no"),
        F.coalesce("account_period", F.lit("")).alias("account_period"),
    ]
    if joined_names is not None:
        left = {n[2:]: F.col(n) for n in cust.columns if n.startswith("l_")}
        right = {n[2:]: F.col(n) for n in extra}
        merged = joins.merge_by_name(joined_names, left, right, F.col("account_no").isNotNull())
        out.append(F.array(*merged).alias("record"))
    return joined.select(*out)


def framed_record(joined_id: int, joined_names: list[str], record: str = "record"):
    """The framed value of a merged record held as an array in ``joined_names`` order."""
    return binary.encode_framed_body([F.get(F.col(record), i) for i in range(len(joined_names))], joined_id)


def publish_routed(
    rows: DataFrame,
    store,
    joined_id: int | None = None,
    joined_names: list[str] | None = None,
    write_id: str | None = None,
) -> None:
    """Publish routed rows as framed records keyed by customer key, one topic per route.

    ``store`` is a topic-store folder or a ``topics.TopicTarget``. Rows carry either the framed
    ``value`` already or the merged ``record`` to frame. The source
    message's partition and offset travel as headers, so downstream jobs can trace every
    published record back to its input.
    """
    value = F.col("value") if "value" in rows.columns else framed_record(joined_id, joined_names)
    topic = F.coalesce(*[F.when(F.col("route") == r, F.lit(t)) for r, t in ROUTED_TOPICS.items()])
    msgs = topics.to_envelope(
        rows,
        topic=topic,
        value=value,
        key=F.encode(F.col("customer_key"), "UTF-8"),
        partitions=ROUTED_PARTITIONS,
        header_cols={"source_partition": F.col("partition"), "source_offset": F.col("offset")},
    )
    topics.publish(msgs, store, write_id)


def enrich_and_route(spark: SparkSession, data_dir: str, store: str, work: str) -> DataFrame:
    """Parse, clean, take the first account per key, join, merge, route and publish.

    The routed rows are written once to ``work`` and both the returned table and the published
    topics are read from that copy, so the plan runs once and a lost executor only repeats tasks.
    Messages of both feeds that cannot become records go to ``rejected`` in ``work`` with a reason.
    """
    reg = registry.read_registry(spark, feeds.table_path(data_dir, "schema_registry"))
    _, left_names = registry.latest_fields(reg, CUSTOMER_SUBJECT)
    joined_id, joined_names = registry.latest_fields(reg, JOINED_SUBJECT)
    _, right_names = registry.latest_fields(reg, ACCOUNT_SUBJECT)
    both = feeds.read_feed(spark, data_dir, "customer_feed").unionByName(feeds.read_feed(spark, data_dir, "account_feed"))
    audit.quarantine(both, feeds.EXPECTED_FIELDS).write.mode("errorifexists").parquet(f"{work}/rejected")
    rows = routed_customers(spark, data_dir, left_names, joined_names, right_names)
    rows.write.mode("errorifexists").parquet(f"{work}/routed_rows")
    written = spark.read.parquet(f"{work}/routed_rows")
    publish_routed(written, store, joined_id, joined_names)
    return written


def enrich_and_route_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed customers with their first account, published to the two routed topics."""
    work = new_work_dir(spark, "enrich_and_route")
    written = enrich_and_route(spark, data_dir, f"{work}/topics", work)
    return written.select(
        "route", "customer_key", "partition", "offset", "customer_name", "account_no", "account_period"
    )


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer messages per route (NULL for neither P nor C) and how many found an account."""
    cust = feeds.complete_customers(
        spark, data_dir, {"customer_key": feeds.customer_key_col(), "customer_type": part(feeds.CUSTOMER_TYPE)}
    )
    keys = feeds.account_keys(feeds.read_feed(spark, data_dir, "account_feed")).withColumn("_has", F.lit(1))
    tagged = cust.withColumn("route", route_column(equals_branches("customer_type", feeds.ROUTES)))
    # Counted per customer before the join, so that one with most messages is a single row there.
    per_customer = tagged.groupBy("customer_key", "route").agg(F.count("*").alias("sent"))
    joined = joins.lookup_join(per_customer, keys, "customer_key")
    number = lambda count: F.sum(count).cast("long")
    return joined.groupBy("route").agg(
        number(F.col("sent")).alias("messages"),
        number(F.when(F.col("_has").isNotNull(), F.col("sent")).otherwise(0)).alias("with_account"),
        number(F.when(F.col("_has").isNull(), F.col("sent")).otherwise(0)).alias("without_account"),
    )
