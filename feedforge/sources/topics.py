"""Message topics: the envelope schema, reading, de-duplication and publishing.

A topic is a DataFrame with the columns of a message log: ``topic, partition, offset, ts, key,
value`` and optional ``headers``. With Spark's Kafka connector on the classpath, topics are read
and written with ``format("kafka")``. Without it, a topic store is a Parquet folder partitioned
by ``topic``; a batch write appends one set of files and a streaming read picks up new files in
the order they were committed, which plays the role of the broker's log.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.streaming.sinks import write_once

HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

STORE_SCHEMA = T.StructType(
    list(ENVELOPE.fields) + [T.StructField("headers", HEADERS_TYPE), T.StructField("write_id", T.StringType())]
)

MESSAGE_ID = ["topic", "partition", "offset"]


def message_id(df: DataFrame) -> list[str]:
    """The columns that name a message; in a topic store the write it came with is one of them."""
    return [*MESSAGE_ID, "write_id"] if "write_id" in df.columns else MESSAGE_ID


def kafka_available(spark: SparkSession) -> bool:
    """Whether the Kafka connector is on the classpath."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one delivery of each message in a batch DataFrame.

    Redelivered copies are identical rows, so when every column is a deterministic function of
    the message (envelope columns or values parsed from them) a ``distinct`` over the columns is
    the same as keeping one row per (topic, partition, offset). It plans as a hash aggregation
    with map-side partial results, shuffled on a hash of the message, which spreads evenly
    whatever the business keys are. Select the columns a job needs, and apply its filters,
    before calling this, so the shuffle carries only those rows and columns. Streaming jobs use
    ``dropDuplicates`` on the message id instead, which keeps the ids as state.
    """
    return df.distinct()


def store_reader_options(max_files_per_trigger: int | None) -> dict:
    """File-source options bounding how many new files one micro-batch takes."""
    opts = {}
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return opts


def read_store(
    spark: SparkSession,
    root: str,
    topics: str | Sequence[str] | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet topic store, one or several topics (a list or a comma-separated string).

    The ``topic`` filter prunes the store's ``topic=`` folders. A streaming read starts from the
    earliest files and tracks which files it has consumed in its checkpoint.
    """
    if streaming:
        df = spark.readStream.schema(STORE_SCHEMA).options(**store_reader_options(max_files_per_trigger))
        df = df.parquet(root)
    else:
        df = spark.read.schema(STORE_SCHEMA).parquet(root)
    names = _topic_list(topics)
    if names:
        df = df.filter(F.col("topic").isin(names))
    return df.select(*[f.name for f in STORE_SCHEMA.fields])


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Sequence[str],
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics and return the envelope (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(_topic_list(topics)))
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    df = r.load()
    return df.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value", "headers"
    )


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A dump of delivered messages (one row per delivery) stored as Parquet."""
    return spark.read.parquet(path).select(*[f.name for f in ENVELOPE.fields])


def stream_topic_table(spark: SparkSession, folder: str, files: str, max_files_per_trigger=None) -> DataFrame:
    """Stream Parquet message dumps with the envelope schema.

    ``files`` is a glob of names below ``folder``; what it matches may be files or folders of files.
    """
    # A plain name becomes a glob as well: a stream takes a path without one for a single folder.
    pattern = files if set(files) & set("*?{[") else f"{{{files}}}"
    r = spark.readStream.schema(ENVELOPE).options(**store_reader_options(max_files_per_trigger))
    return r.parquet(f"{folder}/{pattern}")


def _topic_list(topics) -> list[str]:
    if topics is None:
        return []
    if isinstance(topics, str):
        return [t.strip() for t in topics.split(",") if t.strip()]
    return list(topics)


def key_partition(key: Column, partitions: int) -> Column:
    """Topic partition of a keyed message: a hash of the key bytes, so equal keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def headers(**cols: Column) -> Column:
    """Message headers from named columns (cast to bytes); NULL values are left out."""
    items = [
        F.struct(F.lit(name).alias("key"), c.cast("string").cast("binary").alias("value"))
        for name, c in cols.items()
    ]
    return F.filter(F.array(*items), lambda h: h["value"].isNotNull())


def header_value(name: str, headers_col: str = "headers") -> Column:
    """The first header of that name, as text."""
    found = F.filter(F.col(headers_col), lambda h: h["key"] == F.lit(name))
    return F.get(found, 0)["value"].cast("string")


def to_envelope(
    df: DataFrame,
    topic: str | Column,
    value: Column,
    key: Column | None = None,
    partitions: int = 4,
    header_cols: dict[str, Column] | None = None,
) -> DataFrame:
    """Shape rows as messages: keyed ones are partitioned by key hash, unkeyed ones spread by task."""
    topic_c = F.lit(topic) if isinstance(topic, str) else topic
    key_c = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    part = (
        key_partition(key_c, partitions)
        if key is not None
        else F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int")
    )
    if key is not None:
        part = F.when(key_c.isNull(), F.pmod(F.spark_partition_id(), F.lit(partitions))).otherwise(part)
    hdr = headers(**header_cols) if header_cols else F.lit(None).cast(HEADERS_TYPE)
    return df.select(
        topic_c.alias("topic"),
        part.cast("int").alias("partition"),
        key_c.alias("key"),
        value.cast("binary").alias("value"),
        hdr.alias("headers"),
    )


def write_store(
    messages: DataFrame,
    root: str,
    compression: str = "snappy",
    max_records_per_file: int | None = None,
    write_id: str | None = None,
) -> str:
    """Append messages (``topic, partition, key, value, headers``) to a Parquet topic store.

    Each write is a folder of its own, named by its ``write_id`` and there only when complete. The id
    is part of every message's identity, and offsets count from 0 within the write, so writers
    need not know of each other. A write whose id is in the store already is left as it is: a
    replayed batch that gives the same id publishes its messages once. Append time becomes
    ``ts``. Returns the id.
    """
    write_id = write_id or uuid.uuid4().hex
    out = messages.select(
        "topic",
        "partition",
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("ts"),
        "key",
        "value",
        "headers",
    )
    options = {"compression": compression, "maxRecordsPerFile": str(max_records_per_file or 0)}
    write_once(out, f"{root}/write_id={write_id}", partition_by="topic", options=options)
    return write_id


def write_kafka(messages: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Publish ``topic, key, value, headers`` rows with the Kafka connector (at-least-once)."""
    w = messages.select("topic", "key", "value", "headers").write.format("kafka")
    w = w.option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def producer_options(batch_messages: int = 20, compression: str = "snappy", linger_ms: int = 1) -> dict:
    """Kafka producer settings for small, compressed batches acknowledged by the leader."""
    return {
        "kafka.batch.size": str(max(1, batch_messages) * 1024),
        "kafka.linger.ms": str(linger_ms),
        "kafka.compression.type": compression,
        "kafka.acks": "1",
    }


class TopicTarget:
    """Where a job publishes: a Kafka cluster when ``bootstrap_servers`` is set, else a store.

    Kafka writes use producer settings for small compressed batches (``producer_options``); the
    Parquet store compresses its files with the same codec.
    """

    def __init__(
        self,
        store: str | None = None,
        bootstrap_servers: str | None = None,
        batch_messages: int = 20,
        compression: str = "snappy",
    ):
        if store is None and bootstrap_servers is None:
            raise ValueError("a topic target needs a store folder or Kafka bootstrap servers")
        self.store = store
        self.bootstrap_servers = bootstrap_servers
        self.batch_messages = batch_messages
        self.compression = compression

    def write(self, messages: DataFrame, write_id: str | None = None) -> str | None:
        if self.bootstrap_servers:
            write_kafka(messages, self.bootstrap_servers, producer_options(self.batch_messages, self.compression))
            return None
        return write_store(messages, self.store, compression=self.compression, write_id=write_id)


def publish(messages: DataFrame, target: "str | TopicTarget", write_id: str | None = None) -> str | None:
    """Publish messages to a topic-store folder or a ``TopicTarget`` (Kafka or store).

    A store takes each ``write_id`` once; Kafka may get a replayed batch again.
    """
    target = target if isinstance(target, TopicTarget) else TopicTarget(target)
    return target.write(messages, write_id)
