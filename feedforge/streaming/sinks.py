"""Write-once outputs for micro-batches.

A micro-batch can run again after a restart, with the same input. Its outputs go to folders of
their own, which appear whole: rows are written to a hidden folder beside the final one and renamed
into place. A folder that is there is therefore complete, and a replayed batch leaves it alone;
a write that was cut off leaves only a hidden folder that no reader looks into.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def write_once(
    df: DataFrame, folder: str, fmt: str = "parquet", partition_by: str | None = None, options: dict | None = None
) -> bool:
    """Write ``df`` to ``folder`` unless it is there already; tells whether this call wrote it."""
    fs, final = _fs_path(df.sparkSession, folder)
    if fs.exists(final):
        return False
    # Readers skip names that start with an underscore and have no equals sign.
    hidden = f"{folder.rstrip('/').rsplit('/', 1)[0]}/_writing-{uuid.uuid4().hex}"
    writer = df.write.format(fmt).options(**(options or {}))
    (writer.partitionBy(partition_by) if partition_by else writer).save(hidden)
    if fs.rename(_fs_path(df.sparkSession, hidden)[1], final):
        return True
    if fs.exists(final):  # another attempt was faster
        return False
    raise OSError(f"cannot move {hidden} to {folder}")


def folder_names(spark: SparkSession, pattern: str) -> list[str]:
    """The full names of all files and folders that match a glob pattern."""
    fs, path = _fs_path(spark, pattern)
    return [str(found.getPath().toString()) for found in fs.globStatus(path) or []]
