"""Stream-table joins: lookups, as-of-arrival joins, merging by field name and state lookups.

Join strategies are left to Spark: the tables grow with the data, so nothing is forced to
broadcast, and adaptive execution may still broadcast a side that turns out small. Tables are dealt
out evenly before a join, as adaptive execution splits the partition of a hot key only if no
aggregation stands directly below the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import text


def _dealt_out(table: DataFrame) -> DataFrame:
    return table.repartition(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def lookup_join(df: DataFrame, table: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left equi-join of records to a table holding one row per key."""
    return df.join(_dealt_out(table), key if isinstance(key, str) else list(key), "left")


def arrival_join(
    df: DataFrame,
    first_table: DataFrame,
    key: str,
    time_col: str,
    table_time_col: str,
) -> DataFrame:
    """Join each row to its key's first update if that update had arrived by the row's time.

    ``first_table`` holds each key's first update (it never changes once set). The first update
    among those with time at most the row's time is then the first update itself when its time
    qualifies, and nothing otherwise, so an equi-join with one inequality gives the as-of result
    and a later update never revises an earlier row.
    """
    first_table = _dealt_out(first_table)
    cond = (df[key] == first_table[key]) & (first_table[table_time_col] <= df[time_col])
    return df.join(first_table, cond, "left").drop(first_table[key]).drop(first_table[table_time_col])


def merge_by_name(
    target: Sequence[str],
    left: Mapping[str, Column],
    right: Mapping[str, Column],
    right_present: Column | None = None,
    default: str = "",
) -> list[Column]:
    """Target columns, each the left field of that name (even ""), else the right one, else "".

    ``right_present`` tells whether the row found a right record at all.
    """
    cols = []
    for name in target:
        candidates = []
        if name in left:
            candidates.append(left[name])
        if name in right:
            r = right[name]
            candidates.append(r if right_present is None else F.when(right_present, r))
        candidates.append(F.lit(default))
        cols.append(F.coalesce(*candidates).alias(name))
    return cols


def request_words(
    requests: DataFrame,
    args: str = "args",
    request_id: str = "request_id",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per word of each request: ``request_id, pos, word``."""
    words = text.split_words(F.col(args)) if keep_empty else text.split_words_nonempty(F.col(args))
    return requests.select(request_id, F.posexplode(words).alias("pos", "word"))


def state_lookup(
    requests: DataFrame,
    counts: DataFrame,
    args: str = "args",
    request_id: str = "request_id",
    word: str = "word",
    count_col: str = "count",
    keep_empty: bool = False,
) -> DataFrame:
    """Split requests into words and look each one up in a table of counts; unknown words drop."""
    words = request_words(requests, args, request_id, keep_empty)
    found = words.join(counts.select(F.col(word).alias("word"), F.col(count_col).alias("count")), "word", "inner")
    return found.select(request_id, F.col("pos").cast("int").alias("pos"), "word", F.col("count").cast("long"))
