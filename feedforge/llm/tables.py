"""Shared steps of the operators: reading, storing, sampling and appending computed columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedforge.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of files) of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Later steps then read the same rows however often they run or an executor is lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: str, parts: int) -> Column:
    """The fixed fold, 0 to ``parts`` - 1, of a row by the CRC of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """At most about ``bound`` rows, the same at every run: those with the smallest key hashes.

    Only the key column is ordered; null keys are left out.
    """
    place = F.xxhash64(F.col(key))
    known = rows.filter(F.col(key).isNotNull())
    last = known.select(place.alias("place")).orderBy("place").limit(bound).agg(F.max("place")).first()[0]
    return known.filter(place <= F.lit(last))


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about ``size`` bytes, so long texts do not pile up."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * size // max(size, batch.nbytes)))
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def with_text_columns(
    df: DataFrame, text: str, schema: str, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns of ``schema``, computed from its text column one Arrow batch at a time.

    Columns of those names (in any case) are replaced; all others pass through unchanged.
    """
    new = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = compute(batch.column(batch.num_columns - 1))
            columns = [batch.column(i) for i in range(len(names))] + made
            yield pa.RecordBatch.from_arrays(columns, [*names, *(f.name for f in new)])

    given = df.select(*[F.col(f"`{n}`") for n in names], F.col(text).cast("string").alias("__text"))
    return given.mapInArrow(run, StructType([*kept, *new]))
