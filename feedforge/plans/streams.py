"""Streaming jobs over topics, each resumable from its checkpoint.

Every job takes a streaming envelope DataFrame (from Kafka, a topic store or a folder of
message files), a work folder holding its checkpoint and outputs, and a trigger. Calling a job
again with the same work folder resumes where the last run stopped: committed input is not
read again and committed output is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import text
from feedforge.operators import audit, records
from feedforge.operators.joins import merge_by_name
from feedforge.operators.records import part
from feedforge.operators.routing import equals_branches, route
from feedforge.plans import feeds, words
from feedforge.plans.enrichment import (
    ACCOUNT_SUBJECT,
    CUSTOMER_SUBJECT,
    JOINED_SUBJECT,
    account_only_fields,
    customer_fields,
    framed_record,
    publish_routed,
)
from feedforge.sources import files, registry, topics
from feedforge.streaming import counts as stream_counts
from feedforge.streaming.joins import arrival_join_stream
from feedforge.streaming.sinks import write_once

LOG_TOPIC = "logs.raw"


def word_totals_job(spark: SparkSession, stream: DataFrame, work: str, trigger: dict) -> DataFrame:
    """Run the word-totals stream and return the committed totals (``word, count``)."""
    toks = words.tokens(words.sentence_texts(stream), keep_empty=False, keep=())
    q = stream_counts.totals_stream(toks, "word", f"{work}/checkpoint", f"{work}/changes", trigger)
    q.awaitTermination()
    return stream_counts.committed_totals(spark, f"{work}/checkpoint")


def _complete(stream: DataFrame, topic: str, n_fields: int) -> DataFrame:
    p = records.split_payload(stream.filter(F.col("topic") == topic))
    return p.filter(records.is_complete(n_fields))


def account_table_job(spark: SparkSession, stream: DataFrame, work: str, trigger: dict) -> DataFrame:
    """Maintain each customer key's first account as streaming state; return the current table."""
    acc = _complete(stream, feeds.ACCOUNT_TOPIC, feeds.ACCOUNT_FIELDS).select(
        feeds.account_key_col().alias("customer_key"),
        *feeds.ORDER,
        part(feeds.ACCOUNT_NO).alias("account_no"),
        part(feeds.ACCOUNT_PERIOD).alias("period"),
    )
    q = stream_counts.first_per_key_stream(
        acc, "customer_key", feeds.ORDER, ["account_no", "period"], f"{work}/checkpoint", f"{work}/changes", trigger
    )
    q.awaitTermination()
    table = stream_counts.committed_groups(spark, f"{work}/checkpoint").toDF("customer_key", "first")
    return table.select("customer_key", *[F.col(f"first.{c}") for c in ("partition", "offset", "account_no", "period")])


ENRICH_ROW_SCHEMA = (
    "customer_key string, c_ts long, partition int, offset long, route string, customer_name string, "
    "value binary"
)
ENRICH_ORDER_SCHEMA = "a_ts long, a_partition int, a_offset long"
ENRICH_VALUE_SCHEMA = "account_no string, period string"


def enrich_and_route_job(
    spark: SparkSession, stream: DataFrame, schema_registry: DataFrame, work: str, trigger: dict
) -> DataFrame:
    """The enrichment and routing job over one live stream holding both feeds.

    Customer messages see only account messages that arrived before them: the first account
    per key is kept as state, and a customer row is emitted once, with that account if its time
    is not after the customer's. Each micro-batch writes its rows to a folder of its own (kept
    if the batch is replayed), publishes them, once per batch, as framed records keyed by
    customer key to the P and C topics, and writes a per-batch report of messages per route
    with and without an account. Messages that cannot become records go to ``rejected`` in
    ``work`` with a reason, by a stream of their own.
    """
    _, left_names = registry.latest_fields(schema_registry, CUSTOMER_SUBJECT)
    _, right_names = registry.latest_fields(schema_registry, ACCOUNT_SUBJECT)
    joined_id, joined_names = registry.latest_fields(schema_registry, JOINED_SUBJECT)
    cust = _complete(stream, feeds.CUSTOMER_TOPIC, feeds.CUSTOMER_FIELDS).filter(
        part(feeds.CUSTOMER_TYPE).isin(*feeds.ROUTES)
    )
    extra = account_only_fields(left_names, right_names, joined_names)
    cust = cust.select(
        *topics.message_id(stream),
        feeds.customer_key_col().alias("customer_key"),
        F.unix_micros("ts").alias("c_ts"),
        part(feeds.CUSTOMER_TYPE).alias("customer_type"),
        part(feeds.CUSTOMER_NAME).alias("customer_name"),
        "value",
    ).dropDuplicates(topics.message_id(stream))
    cust = route(cust, equals_branches("customer_type", feeds.ROUTES))
    acc = _complete(stream, feeds.ACCOUNT_TOPIC, feeds.ACCOUNT_FIELDS).select(
        feeds.account_key_col().alias("customer_key"),
        F.unix_micros("ts").alias("a_ts"),
        F.col("partition").alias("a_partition"),
        F.col("offset").alias("a_offset"),
        part(feeds.ACCOUNT_NO).alias("account_no"),
        part(feeds.ACCOUNT_PERIOD).alias("period"),
        *[part(i).alias(n) for n, i in extra.items()],
    )
    account_schema = ", ".join([ENRICH_VALUE_SCHEMA, *(f"{n} string" for n in extra)])
    rows_dir, store = f"{work}/rows", f"{work}/topics"

    def emit(batch: DataFrame, batch_id: int) -> None:
        merged = merge_by_name(
            joined_names,
            customer_fields(left_names, joined_names),
            {n[2:]: F.col(n) for n in extra},
            F.col("account_no").isNotNull(),
        )
        rows = records.split_payload(batch).withColumn("record", F.array(*merged))
        out = rows.select(
            "route",
            "customer_key",
            "partition",
            "offset",
            "customer_name",
            F.coalesce("account_no", F.lit("")).alias("account_no"),
            F.coalesce("period", F.lit("")).alias("account_period"),
            F.col("account_no").isNotNull().alias("has_account"),
            framed_record(joined_id, joined_names).alias("value"),
        )
        target = f"{rows_dir}/batch_id={batch_id}"
        write_once(out, target)
        publish_routed(spark.read.parquet(target), store, write_id=f"batch-{batch_id}")
        has = F.col("has_account")
        report = spark.read.parquet(target).groupBy("route").agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.when(has, 1).otherwise(0)).cast("long").alias("with_account"),
            F.sum(F.when(has, 0).otherwise(1)).cast("long").alias("without_account"),
        )
        write_once(report.withColumn("batch_id", F.lit(batch_id)), f"{work}/reports/batch_id={batch_id}")

    bad = audit.rejected(stream, feeds.EXPECTED_FIELDS).dropDuplicates(topics.message_id(stream))
    aside = bad.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint-rejected")
    aside = aside.trigger(**trigger).start(f"{work}/rejected")
    # The customer's line passes the join as one value and is split again behind it.
    joined = arrival_join_stream(
        cust, acc, "customer_key", "c_ts", ENRICH_ROW_SCHEMA, ENRICH_ORDER_SCHEMA, account_schema, emit, work, trigger
    )
    joined.awaitTermination()
    aside.awaitTermination()
    return spark.read.parquet(rows_dir).select(
        "route", "customer_key", "partition", "offset", "customer_name", "account_no", "account_period"
    )


def log_dir_ingest_job(spark: SparkSession, folder: str, work: str, trigger: dict, max_files: int = 100) -> DataFrame:
    """Ingest finished log files into rolling text files; return every ingested line.

    Each micro-batch starts new files, whose lines are the source file, the line number and the line
    itself, separated by tabs.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # numbering takes two passes; the files are read once
        write_once(files.tagged_text(files.numbered_lines(batch)), f"{work}/lines/batch_id={batch_id}", fmt="text")
        batch.unpersist()

    lines = files.log_ingest(spark, folder, max_files)
    q = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    files.run_log_stream(spark, q.trigger(**trigger))
    return files.read_tagged_text(spark, f"{work}/lines")


def log_to_topic_job(
    spark: SparkSession,
    folder: str,
    work: str,
    trigger: dict,
    max_files: int = 100,
    batch_messages: int = 20,
    compression: str = "snappy",
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Ship log lines to the log topic as unkeyed messages; return the published lines.

    With Kafka (``bootstrap_servers``) the producer batches ``batch_messages`` messages per
    request and compresses them; otherwise the Parquet topic store below ``work`` compresses its
    files with the same codec. The source file and line number travel as headers. The returned
    lines are read back from the store.
    """
    lines = files.log_ingest(spark, folder, max_files)
    store = f"{work}/topics"
    target = topics.TopicTarget(store, bootstrap_servers, batch_messages, compression)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        msgs = files.lines_to_messages(
            files.numbered_lines(batch), "line", LOG_TOPIC, header_cols={"file_path": F.col("file_path"), "line_no": F.col("line_no")}
        )
        topics.publish(msgs, target, write_id=f"batch-{batch_id}")
        batch.unpersist()

    q = lines.writeStream.foreachBatch(publish).option("checkpointLocation", f"{work}/checkpoint")
    files.run_log_stream(spark, q.trigger(**trigger))
    published = topics.read_store(spark, store, LOG_TOPIC)
    return published.select(
        topics.header_value("file_path").alias("file_path"),
        topics.header_value("line_no").cast("long").alias("line_no"),
        "value",
    )
