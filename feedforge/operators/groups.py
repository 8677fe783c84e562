"""Groups of keys that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.session import new_work_dir


def _kept(links: DataFrame) -> DataFrame:
    """The different links of each key with a smaller one, written to the shared folder and read back."""
    path = new_work_dir(links.sparkSession, "links")
    links.filter(F.col("a") > F.col("b")).distinct().write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """Every linked key but the smallest of its group as ``a``, and that smallest key as ``b``.

    ``links`` has the columns a and b, in either order. Each round links the larger neighbours of a key to its
    smallest neighbour, and then the smaller ones, until every group is a star around its smallest key. Only the
    minimum of each key's neighbours is aggregated, so no task holds all links of a key.
    """
    edges = _kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    mark = (F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before, now = None, edges.agg(*mark).first()
    while now != before:
        ends = edges.union(edges.select("b", "a"))
        least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = _kept(ends.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _kept(smaller.union(least))
        before, now = now, edges.agg(*mark).first()
    return edges
