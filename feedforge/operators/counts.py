"""First record per key, running counts, totals and summed lookups, as batch DataFrame plans.

All of them aggregate with map-side partial results, so a key holding a large share of the rows
is reduced inside each input task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Keep, per key, the values of the row that comes first in ``order`` (which must be unique).

    Expressed as ``min`` of a struct led by the order columns: partial minimums are taken in
    every task before the shuffle, so a hot key costs one row per task, and duplicate
    deliveries of a row cannot change the result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return best.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + list(values)])


def running_count(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    block: Column | None = None,
    count_col: str = "count",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add, for every row, how many rows of its key come up to and including it in ``order``.

    With ``block`` (a column that never decreases along ``order``, such as a time bucket), rows
    are numbered inside (key, block) groups and each group is offset by the sizes of the key's
    earlier blocks, so one frequent key is spread over many tasks instead of one. ``earlier`` (the key
    and ``earlier``) holds counts to go on from; it needs ``block``.
    """
    ordering = [F.col(c) for c in order]
    if block is None:
        w = Window.partitionBy(key).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(count_col, F.count(F.lit(1)).over(w))
    # A non-null block keeps both uses of the numbered rows identical, so Spark shuffles once.
    staged = df.withColumn("_block", F.coalesce(block, F.lit(0)).cast("long"))
    local_w = Window.partitionBy(key, "_block").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("_local", F.count(F.lit(1)).over(local_w))
    # A block's size is its last running number; taking it from the numbered rows keeps one
    # pass over the input and reuses the (key, block) partitioning.
    sizes = local.groupBy(key, "_block").agg(F.max("_local").alias("_size"))
    before_w = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before_w), F.lit(0))).drop("_size")
    if earlier is not None:
        before = F.col("_before") + F.coalesce("earlier", F.lit(0))
        offsets = offsets.join(earlier, key, "left").select(key, "_block", before.alias("_before"))
    joined = local.join(offsets, [key, "_block"], "inner")
    total = (F.col("_local") + F.col("_before")).cast("long").alias(count_col)
    return joined.select(*[F.col(c) for c in df.columns], total)


def persistent_count(df: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """Total rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def lookup_sum(
    lookups: DataFrame,
    requests: DataFrame,
    request_id: str = "request_id",
    count_col: str = "count",
    total_col: str = "total",
) -> DataFrame:
    """Sum the looked-up counts per request; requests without a known word sum to 0.

    ``lookups`` holds one row per known word occurrence of a request; ``requests`` every request.
    """
    sums = lookups.groupBy(request_id).agg(F.sum(count_col).alias(total_col))
    out = requests.select(request_id).join(sums, request_id, "left")
    return out.select(request_id, F.coalesce(F.col(total_col), F.lit(0)).cast("long").alias(total_col))
