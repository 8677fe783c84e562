"""Warehouse tables with one current row per key, updated from micro-batches.

A table is a folder of hash buckets. A micro-batch rewrites only the buckets that it touches, as a folder of its own,
and then points the table's view to the newest folder of every bucket, all at once: readers see a whole batch or none of
it. Older folders stay for readers that are still at work and can be removed when those are done.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.streaming.sinks import folder_names, write_once


def _versions(spark: SparkSession, location: str, before: int | None = None) -> dict[int, int]:
    """The newest batch that wrote each bucket, of those ``before`` a batch."""
    newest: dict[int, int] = {}
    for name in folder_names(spark, f"{location}/batch_id=*/bucket=*"):
        batch, bucket = map(int, re.search(r"batch_id=(\d+)/bucket=(\d+)", name).groups())
        if before is None or batch < before:
            newest[bucket] = max(batch, newest.get(bucket, 0))
    return newest


def newest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Each key's last row in ``order``, reduced in every task before the shuffle."""
    rest = [c for c in rows.columns if c != key and c not in order]
    last = rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_last"))
    return last.select(key, "_last.*").select(*rows.columns)


def upsert(changes: DataFrame, view: str, location: str, key: str, order: Sequence[str], batch_id: int, buckets: int = 64) -> None:
    """Bring the table up to date with a batch: each key keeps its last row in ``order``.

    A row that arrives late never replaces a later one, and a batch that runs again changes nothing.
    """
    spark = changes.sparkSession
    folder = f"{location}/batch_id={batch_id}"
    new = newest_per_key(changes, key, order).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    versions = _versions(spark, location, batch_id)
    touched = {r.bucket for r in new.select("bucket").distinct().collect()}  # at most ``buckets`` rows
    old = [f"{location}/batch_id={versions[b]}/bucket={b}" for b in sorted(touched) if b in versions]
    if old:
        kept = spark.read.schema(changes.schema).parquet(*old)
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        new = newest_per_key(changes.unionByName(kept), key, order).withColumn("bucket", bucket)
    if touched:
        write_once(new, folder, partition_by="bucket")
    publish(spark, view, location, changes.columns)


def publish(spark: SparkSession, view: str, location: str, columns: Sequence[str]) -> None:
    """Point ``view`` to the newest version of every bucket; also restores it where the catalog lost it."""
    versions = _versions(spark, location)
    if versions:
        newest = ", ".join(f"{bucket}, {batch}" for bucket, batch in sorted(versions.items()))
        names = ", ".join(f"`{c}`" for c in columns)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {names} FROM parquet.`{location}` WHERE batch_id = map({newest})[bucket]")
