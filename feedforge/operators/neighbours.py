"""Each row of a key beside the one before or after it, without gathering a key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame, key: str, order: Sequence[str], value: Column, name: str, block: Column, later: bool = False
) -> DataFrame:
    """Add ``name``: ``value`` of the row of the same key before each row in ``order`` (or after it, if ``later``).

    ``order`` must be unique within a key, and ``block`` never decrease along it, such as a time bucket. Rows are
    compared within (key, block) groups; the ends of the blocks are then handed on, one row per block. The first
    row of a key (or the last one) gets NULL.
    """
    packed = F.struct(value.alias("v"))  # tells a NULL value from no neighbour
    direction = F.desc if later else F.asc
    staged = df.withColumn("_value", packed).withColumn("_block", block)
    within = Window.partitionBy(key, "_block").orderBy(*[direction(c) for c in order])
    near = staged.withColumn("_near", F.lag("_value").over(within))
    end = (F.min_by if later else F.max_by)("_value", F.struct(*order))
    ends = near.groupBy(key, "_block").agg(end.alias("_end"))
    beyond = F.lag("_end").over(Window.partitionBy(key).orderBy(direction("_block")))
    ends = ends.select(F.col(key).alias("_key"), F.col("_block").alias("_at"), beyond.alias("_beyond"))
    joined = near.join(ends, F.col(key).eqNullSafe(F.col("_key")) & F.col("_block").eqNullSafe(F.col("_at")), "left")
    return joined.select(*df.columns, F.coalesce("_near", "_beyond")["v"].alias(name))
