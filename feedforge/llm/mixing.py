"""Mixing sources to target weights by words, with DataFrame operations only.

Documents get hash-random keys, are sorted by them within their source, and are taken in that
order until their source's word budget is used up, whole epochs first. The running word totals
are distributed prefix sums: totals within key ranges, plus the totals of earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The words of a text, 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Each source's target from ``sizes`` (source, source_size, one row per source).

    Sources in code point order, null last, take the weights in turn and share all words. A target
    stops at ``most`` times its source's size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    # Sources reach their ceiling in the order of ceiling by weight. One is at it when the words
    # that earlier ones leave, shared by weight, would give it more.
    ceiling = F.col("source_size") * F.lit(most)
    full_first = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    free = F.col("level") * F.col("weight") < F.col("ceiling")
    return (
        sizes.withColumn("weight", turn.cast("double"))
        .withColumn("ceiling", ceiling)
        .withColumn("level", level)
        .withColumn("shared", F.max(F.when(free, F.col("level"))).over(everything))
        .select(
            "source", "source_size",
            F.when(free, F.col("shared") * F.col("weight")).otherwise(F.col("ceiling")).alias("target"),
        )
    )


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 17, range_rows: int = 100_000
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns doc_id, size, source_size, target (of the document's source) and taken, one row per
    row of ``documents`` (doc_id, text, source). The document at the cut gives its first words.
    Null or empty texts have size 0. Reruns agree: keys depend on doc_id, size and ``seed`` alone.
    """
    slim = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes.select("source", "source_size"), weights, float(most))
    rows = sizes.select(F.col("source").alias("name"), "rows")
    plan = targets.join(rows, F.col("source").eqNullSafe(F.col("name"))).drop("source")

    # Keys are uniform, so equal parts of their span hold about range_rows rows of any source.
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    part = F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("rows") / range_rows))
    keyed = (
        slim.withColumn("key", key)
        .join(plan, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("part", part)
    )
    ranges = keyed.groupBy("name", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("name").alias("of"), F.col("part").alias("at"),
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"),
    )
    by_key = Window.partitionBy("name", "part").orderBy("key", "doc_id", "size")
    within = F.coalesce(F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    cut = budget - F.col("epochs") * F.col("source_size")
    return (
        keyed.withColumn("within", within)
        .join(ranges, F.col("name").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
        .withColumn("epochs", epochs)
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("epochs") * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("size"), cut - F.col("offset") - F.col("within")))).alias("taken"),
        )
    )
