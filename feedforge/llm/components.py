"""Connected components of a large link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest member.

    ``links`` has the columns a and b. In each round every node joins its neighbour (or itself) of
    smallest hash and links between joined nodes vanish, so the graph shrinks by a constant share
    whatever its shape; no group of nodes is ever gathered.
    """
    links = stored(links.filter("a <> b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    joined = nodes.withColumn("label", F.col("node"))
    rank = lambda c: F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("id"))
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
        best = ends.groupBy("a").agg(F.min(rank("b")).alias("best"))
        target = stored(best.select(F.col("a").alias("old"), F.least("best", rank("a"))["id"].alias("new")), "joined")
        joined = stored(
            joined.join(target, F.col("label") == F.col("old"), "left")
            .select("node", F.coalesce("new", "label").alias("label")), "labels")
        links = links.join(target, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        links = links.join(target, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
        links = stored(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    smallest = joined.groupBy("label").agg(F.min("node").alias("component"))
    return joined.join(smallest, "label").select("node", "component")
