"""Streaming counts with checkpointed state: word totals, running counts, first record per key.

State lives in Spark's state store (use the RocksDB provider at scale) and never expires, so
totals and first records survive restarts. Totals are read back as a batch table from the
committed state with the ``statestore`` data source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.counts import running_count
from feedforge.streaming.sinks import write_once


def _batch_folder_writer(folder: str, columns: Sequence[str] | None = None):
    """A foreachBatch function writing each micro-batch to its own folder, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if columns is None else batch.select(*columns)
        write_once(out, f"{folder}/batch_id={batch_id}")

    return write


def totals_stream(
    keyed: DataFrame, key: str, checkpoint: str, changes: str, trigger: dict, count_col: str = "count"
):
    """Keep a running total per key; every micro-batch writes the totals it changed to ``changes``."""
    agg = keyed.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return changes_stream(agg, changes, checkpoint, trigger)


def changes_stream(aggregated: DataFrame, changes: str, checkpoint: str, trigger: dict):
    """Run a streaming aggregation whose micro-batches write the groups that they changed to ``changes``."""
    w = aggregated.writeStream.outputMode("update").foreachBatch(_batch_folder_writer(changes))
    return w.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _operator_id(spark: SparkSession, checkpoint: str, name_part: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint)
    rows = meta.filter(F.col("operatorName").contains(name_part)).select("operatorId").distinct().collect()
    if len(rows) != 1:
        raise ValueError(f"expected one {name_part} operator in {checkpoint}, found {len(rows)}")
    return int(rows[0][0])


def committed_totals(spark: SparkSession, checkpoint: str, key: str = "word", count_col: str = "count") -> DataFrame:
    """The totals of the last committed micro-batch, read from the aggregation's state."""
    op = _operator_id(spark, checkpoint, "stateStoreSave")
    state = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    return state.select(F.col(f"key.{key}").alias(key), F.col(f"value.{count_col}").alias(count_col))


def committed_groups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The last committed state of a streaming aggregation: its keys and values as columns."""
    op = _operator_id(spark, checkpoint, "stateStoreSave")
    return spark.read.format("statestore").option("operatorId", op).load(checkpoint).select("key.*", "value.*")


def first_per_key_stream(
    rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str], checkpoint: str, changes: str, trigger: dict
):
    """Keep each key's first row in ``order`` as streaming state; it is never replaced.

    The state holds the minimum of a struct led by the order columns, so it equals the batch
    result whenever micro-batches arrive in order, and copies of a row change nothing.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    agg = rows.groupBy(key).agg(F.min(packed).alias("_first"))
    flat = agg.select(key, *[F.col(f"_first.{c}").alias(c) for c in list(order) + list(values)])
    w = flat.writeStream.outputMode("update").foreachBatch(_batch_folder_writer(changes))
    return w.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def updated_groups(spark: SparkSession, rows: DataFrame, key: str, kept: Column, folder: str, batch_id: int) -> DataFrame:
    """Add a micro-batch's ``rows`` to the aggregate ``kept`` per ``key``; return its new values for the keys of ``rows``.

    For functions given to ``foreachBatch``, which must see every batch id from 0. The aggregate lives in the state
    store of a second stream below ``folder``, which reads the rows of each batch once, however often it is replayed.
    """
    write_once(rows, f"{folder}/rows/batch_id={batch_id}")
    stream = spark.readStream.schema(rows.schema).parquet(f"{folder}/rows/batch_id=*")
    groups = stream.groupBy(key).agg(kept)
    changes_stream(groups, f"{folder}/changes", f"{folder}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.parquet(f"{folder}/changes/batch_id={batch_id}")


def running_count_stream(
    tokens: DataFrame, key: str, order: Sequence[str], block: Column, folder: str, path: str, trigger: dict, count_col: str = "count"
):
    """Emit every token with the number of equal tokens so far, across batches and restarts.

    Tokens of a micro-batch are counted in ``order`` within blocks of time (``block`` never decreases along it), so
    no task holds all tokens of a frequent key. They go on from the key's total, which is kept in the state store.
    Each batch writes a folder of its own below ``path``, once. Checkpoints are below ``folder``.
    """
    spark = tokens.sparkSession

    def count(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = batch.groupBy(key).agg(F.count("*").alias("new"))
        totals = updated_groups(spark, new, key, F.sum("new").alias("total"), f"{folder}/totals", batch_id)
        new = spark.read.parquet(f"{folder}/totals/rows/batch_id={batch_id}")
        earlier = totals.join(new, key).select(key, (F.col("total") - F.col("new")).alias("earlier"))
        counted = running_count(batch, key, order, block, count_col, earlier)
        write_once(counted, f"{path}/batch_id={batch_id}")
        batch.unpersist()

    w = tokens.writeStream.foreachBatch(count).option("checkpointLocation", f"{folder}/checkpoint")
    return w.trigger(**trigger).start()
