"""Binary record jobs: encode customer records, decode routed topics, reshape to target layouts.

Routed topics carry framed records (zero byte, schema id, body). The reshape job reads them as
a stream on a micro-batch trigger, decodes each message with the schema its header names, sets
undecodable messages aside with the reason, and publishes target-layout records as bare bodies
without a key. Decoding runs in Arrow batches and everything else is column expressions; no
shuffle is needed except the removal of redelivered copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import binary, text
from feedforge.operators import audit, records
from feedforge.operators.records import part
from feedforge.plans import enrichment, feeds
from feedforge.session import new_work_dir
from feedforge.sources import keyed_tables, registry, topics
from feedforge.streaming.sinks import write_once

TARGET_TOPICS = {"target-p": "target.p", "target-c": "target.c"}
WORKFLOW_CONSTANTS = {"workflow_code": "ABC"}
DEFAULT_TRIGGER = {"processingTime": "3 seconds"}


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.read_registry(spark, feeds.table_path(data_dir, "schema_registry"))


def latest_schema_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest registered schema of every subject, as jobs resolve them at start-up."""
    return registry.latest_per_subject(_registry(spark, data_dir))


def _customer_fields(spark: SparkSession, data_dir: str) -> tuple[int, list[str], DataFrame]:
    schema_id, names = registry.latest_fields(_registry(spark, data_dir), enrichment.CUSTOMER_SUBJECT)
    cols = {n: part(i) for i, n in enumerate(names)}
    m = feeds.complete_customers(spark, data_dir, cols)
    return schema_id, names, m


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete customer messages encoded as bare binary records of the customer-raw schema."""
    _, names, m = _customer_fields(spark, data_dir)
    return records.encode_records(m, names, keep=["partition", "offset"])


def encode_framed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete customer messages encoded as framed records carrying the customer-raw schema id."""
    schema_id, names, m = _customer_fields(spark, data_dir)
    return records.encode_framed(m, names, schema_id, keep=["partition", "offset"])


def decode_framed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routed message decoded by its header's schema id, with a status for the rest."""
    schemas = registry.schemas_by_id(_registry(spark, data_dir))
    msgs = topics.one_per_message(feeds.read_feed(spark, data_dir, "routed_feed").select(*topics.MESSAGE_ID, "value"))
    dec = records.decode_framed(msgs, schemas)
    return dec.select("topic", "partition", "offset", "schema_id", "status", "fields")


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded person records mapped by field name onto the target-p layout."""
    reg = _registry(spark, data_dir)
    schemas = registry.schemas_by_id(reg)
    _, target = registry.latest_fields(reg, "target-p")
    feed = feeds.read_feed(spark, data_dir, "routed_feed").filter(F.col("topic") == "routed.p")
    msgs = topics.one_per_message(feed.select(*topics.MESSAGE_ID, "value"))
    ok = records.decode_framed(msgs, schemas).filter(F.col("status") == "ok")
    conformed = records.conform(ok, target, schemas, WORKFLOW_CONSTANTS)
    return conformed.select("partition", "offset", F.col("record").alias("fields"))


def reshape_stream(
    source: DataFrame,
    schemas: DataFrame,
    target: Sequence[str],
    target_topic: str,
    store: str,
    rejects: str,
    checkpoint: str,
    constants: Mapping[str, str] | None = None,
    by_name: bool = False,
    trigger: dict | None = None,
    reports: str | None = None,
):
    """Start the reshape job on a stream of framed messages and return the running query.

    Each micro-batch decodes its messages, writes the undecodable ones with their status to
    ``rejects`` (one folder per batch, kept if the batch is replayed), publishes the target
    records, unkeyed, once per batch, to ``target_topic`` in ``store`` (a topic-store folder or a
    ``topics.TopicTarget``), and, with ``reports`` and a store folder, writes the batch's
    delivery report (messages and offset range per topic partition written). The input
    message's partition and offset, and any headers it carried, travel as headers. The default
    trigger is a 3-second micro-batch.
    """
    constants = dict(WORKFLOW_CONSTANTS if constants is None else constants)
    headers = F.col("headers") if "headers" in source.columns else F.lit(None).cast(topics.HEADERS_TYPE)
    msgs = source.select(*topics.message_id(source), "value", headers.alias("headers"))
    decoded = records.decode_framed(msgs.dropDuplicates(topics.message_id(source)), schemas)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = batch.filter(F.col("status") != "ok").select(*topics.message_id(batch), "schema_id", "status", "value")
        write_once(bad, f"{rejects}/batch={batch_id}")
        ok = records.conform(batch.filter(F.col("status") == "ok"), target, schemas, constants, by_name=by_name)
        body = binary.encode_body([F.get("record", F.lit(i)) for i in range(len(target))])
        lineage = F.concat(
            F.coalesce(F.col("headers"), F.array().cast(topics.HEADERS_TYPE)),
            topics.headers(input_partition=F.col("partition"), input_offset=F.col("offset")),
        )
        out = ok.select(
            F.lit(target_topic).alias("topic"),
            F.col("partition").alias("partition"),
            F.lit(None).cast("binary").alias("key"),
            body.alias("value"),
            lineage.alias("headers"),
        )
        write_id = topics.publish(out, store, write_id=f"{target_topic}-{batch_id}")
        if write_id and reports:
            folder = store.store if isinstance(store, topics.TopicTarget) else store
            sent = topics.read_store(batch.sparkSession, folder, target_topic).filter(F.col("write_id") == write_id)
            report = audit.delivery_report(sent).withColumn("batch_id", F.lit(batch_id))
            write_once(report, f"{reports}/batch={batch_id}")
        batch.unpersist()

    w = decoded.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _reshape(spark: SparkSession, data_dir: str, source_topic: str, subject: str) -> DataFrame:
    reg = _registry(spark, data_dir)
    schemas = registry.schemas_by_id(reg)
    _, target = registry.latest_fields(reg, subject)
    work = new_work_dir(spark, f"reshape-{subject}")
    source = topics.stream_topic_table(spark, data_dir, "routed_feed.parquet").filter(F.col("topic") == source_topic)
    q = reshape_stream(
        source,
        schemas,
        target,
        TARGET_TOPICS[subject],
        f"{work}/topics",
        f"{work}/rejects",
        f"{work}/checkpoint",
        trigger={"availableNow": True},
        reports=f"{work}/reports",
    )
    q.awaitTermination()
    published = topics.read_store(spark, f"{work}/topics", TARGET_TOPICS[subject])
    return published.select(
        topics.header_value("input_partition").cast("int").alias("partition"),
        topics.header_value("input_offset").cast("long").alias("offset"),
        "value",
    )


def reshape_to_target_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed person records republished as bare target-p records."""
    return _reshape(spark, data_dir, "routed.p", "target-p")


def reshape_to_target_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed company records republished as bare target-c records."""
    return _reshape(spark, data_dir, "routed.c", "target-c")


def enrich_route_and_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment job's P output fed through the reshape job into target-p records.

    The enrichment publishes framed records to an intermediate topic store; the reshape job
    reads routed.p from it as a stream, decodes by schema id and publishes unkeyed target-p
    records. Lineage headers carry the customer message's partition and offset end to end.
    """
    reg = _registry(spark, data_dir)
    schemas = registry.schemas_by_id(reg)
    _, target = registry.latest_fields(reg, "target-p")
    work = new_work_dir(spark, "enrich-route-reshape")
    enrichment.enrich_and_route(spark, data_dir, f"{work}/routed", work)
    source = topics.read_store(spark, f"{work}/routed", "routed.p", streaming=True)
    q = reshape_stream(
        source,
        schemas,
        target,
        TARGET_TOPICS["target-p"],
        f"{work}/final",
        f"{work}/rejects",
        f"{work}/checkpoint",
        trigger={"availableNow": True},
        reports=f"{work}/reports",
    )
    q.awaitTermination()
    published = topics.read_store(spark, f"{work}/final", TARGET_TOPICS["target-p"])
    return published.select(
        topics.header_value("source_partition").cast("int").alias("partition"),
        topics.header_value("source_offset").cast("long").alias("offset"),
        "value",
    )


def current_customers_job(
    spark: SparkSession, stream: DataFrame, reg: DataFrame, view: str, work: str, trigger: dict
) -> DataFrame:
    """Keep the table ``view`` of every customer's latest routed record, whatever schema version it came in.

    The record's fields are those of the latest customer-joined schema, "" where the message's own lacks one. Each
    micro-batch updates the table and sets undecodable messages aside in ``rejected`` with their status. Copies of a
    message change nothing. Returns the table.
    """
    joined = reg.filter(F.col("subject") == enrichment.JOINED_SUBJECT)
    schemas = registry.schemas_by_id(joined)
    _, names = registry.latest_fields(joined, enrichment.JOINED_SUBJECT)
    columns = ["customer_key", "ts", *topics.message_id(stream), "fields"]
    order = ["ts", *topics.message_id(stream)]

    def update(batch: DataFrame, batch_id: int) -> None:
        decoded = records.decode_framed(batch, schemas).persist()
        bad = decoded.filter(F.col("status") != "ok").select(*order, "schema_id", "status", "value")
        write_once(topics.one_per_message(bad), f"{work}/rejected/batch_id={batch_id}")
        ok = records.conform(decoded.filter(F.col("status") == "ok"), names, schemas)
        key = text.remove_spaces(F.get("record", F.lit(names.index("customer_id"))))
        changes = ok.withColumns({"customer_key": key, "fields": F.col("record")}).select(*columns)
        keyed_tables.upsert(changes, view, f"{work}/table", "customer_key", order, batch_id)
        decoded.unpersist()

    q = stream.select(*order, "value").writeStream.foreachBatch(update).option("checkpointLocation", f"{work}/checkpoint")
    q.trigger(**trigger).start().awaitTermination()
    keyed_tables.publish(spark, view, f"{work}/table", columns)
    return spark.table(view)


def current_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table of every customer's latest routed record, over both routed topics."""
    work = new_work_dir(spark, "current-customers")
    stream = topics.stream_topic_table(spark, data_dir, "routed_feed.parquet")
    view = "current_customers_" + work.rsplit("-", 1)[-1]
    table = current_customers_job(spark, stream, _registry(spark, data_dir), view, work, {"availableNow": True})
    return table.select("customer_key", "topic", "partition", "offset", "fields")


def reject_reasons_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed messages that the reshape jobs set aside, per topic, schema id and reason."""
    decoded = decode_framed_records(spark, data_dir).filter("topic IN ('routed.p', 'routed.c') AND status <> 'ok'")
    return decoded.groupBy("topic", "schema_id", F.col("status").alias("reason")).agg(F.count("*").alias("messages"))
