"""Approximate nearest neighbours by an adaptive dimension scan of inverted lists.

Vectors are assigned to the lists of nearby centroids. Within each list a query probes, vectors are
compared on a random rotation, a block of columns at a time: a partial distance estimates the
whole one, and a test on that estimate abandons vectors that are very unlikely to be among the
nearest. What remains is scored exactly, in double precision, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.tables import bounded_sample, stored

COLUMNS = 16  # compared at once
CERTAINTY = 2.1  # deviations by which a partial distance must exceed its share to be abandoned
ROWS = 2_048
# The share of all lists that a query probes. Neighbours spread over more lists the more there are: with a fifth of
# 51 lists 67 % of the true neighbours were found, with half of them 90 %, with this share 94 %.
SHARE = 0.6


@dataclass
class ListIndex:
    """A rotation and the unit centroids of the lists."""

    rotation: np.ndarray
    centroids: np.ndarray

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each vector."""
        count = min(count, len(self.centroids))
        near = np.empty((len(vectors), count), np.int32)
        for low in range(0, len(vectors), ROWS):
            close = _unit(vectors[low : low + ROWS]) @ self.centroids.T
            near[low : low + ROWS] = np.argpartition(-close, count - 1, axis=1)[:, :count]
        return near


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_lists(vectors: DataFrame, lists: int, max_rows: int = 20_000, seed: int = 5) -> ListIndex:
    """Centroids of ``lists`` lists by spherical k-means on at most about ``max_rows`` vectors."""
    rows = bounded_sample(vectors, "first", max_rows).select("vector").toPandas()["vector"]
    data = _unit(np.array(rows.tolist(), np.float64))
    data = data[np.lexsort(data.T)]
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((data.shape[1], data.shape[1])))[0]
    centres = data[random.choice(len(data), min(lists, len(data)), replace=False)]
    for _ in range(10):
        # In blocks: all vectors against thousands of centroids at once would take most of a gigabyte.
        near = np.concatenate([(data[low : low + ROWS] @ centres.T).argmax(1) for low in range(0, len(data), ROWS)])
        sums = np.zeros_like(centres)
        np.add.at(sums, near, data)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres[filled] = _unit(sums[filled])
    return ListIndex(rotation, centres)


def scan(vectors: np.ndarray, queries: np.ndarray, rotation: np.ndarray, count: int) -> list[np.ndarray]:
    """For each query the rows of ``vectors`` that may be among its ``count`` nearest by cosine."""
    data, asked = (_unit(x) @ rotation for x in (vectors, queries))
    size = data.shape[1]
    found = []
    for query in asked:
        best_rows, best = np.zeros(0, np.int64), np.zeros(0)
        for low in range(0, len(data), ROWS):
            part = data[low : low + ROWS]
            limit = best.max() if len(best) >= count else np.inf
            rows, distance = np.arange(len(part)), np.zeros(len(part))
            for column in range(0, size, COLUMNS):
                block = slice(column, column + COLUMNS)
                distance = distance + ((part[rows, block] - query[block]) ** 2).sum(1)
                seen = min(size, column + COLUMNS)
                share = seen / size * (1 + CERTAINTY / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
                kept = distance <= limit * share + 1e-12
                rows, distance = rows[kept], distance[kept]
                if not len(rows):
                    break
            best_rows, best = np.append(best_rows, rows + low), np.append(best, distance)
            if len(best) > count:
                kept = best <= np.partition(best, count - 1)[count - 1] + 1e-12  # ties stay
                best_rows, best = best_rows[kept], best[kept]
        found.append(best_rows)
    return found


def nearest_vectors(
    embeddings: DataFrame, queries: DataFrame, count: int = 5, least_probes: int = 12, list_rows: int = 1_000, block_rows: int = 20_000,
    block_queries: int = 2_000,
) -> DataFrame:
    """The ``count`` nearest of all ``embeddings`` (vec_id, embedding) for each of ``queries``.

    ``queries`` holds rows of ``embeddings``; a row is never its own neighbour. Returns query_id,
    rank from 1, vec_id and score, the cosine, ties to the smaller vec_id. Vectors that are null,
    zero, or have null or non-finite components take no part, nor do null ids. Equal vectors are
    searched once, however many there are. All vectors must have the same length. Each query probes
    ``SHARE`` of the lists, but at least ``least_probes``. No task compares more than about ``block_rows``
    vectors with ``block_queries`` queries at a time.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        some = F.exists("vector", lambda x: x != 0) & ~F.exists("vector", bad)
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).filter("vec_id is not null").filter(some)

    # Each different vector with the smallest of its ids: enough for any query's neighbours.
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    some = usable(embeddings).withColumn("at", F.row_number().over(by_id)).filter(F.col("at") <= count + 1)
    different = stored(some.groupBy("vector").agg(F.min("vec_id").alias("first"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = stored(usable(queries).groupBy("vector").agg(F.min("vec_id").alias("query")), "queries")
    rows = different.count()
    if rows == 0:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_lists(different, max(1, min(4_096, rows // list_rows)))

    def listed(df: DataFrame, lists: int) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                step = max(1, 100_000 // lists)  # rows of the result at a time
                for low in range(0, len(batch), step):
                    some = batch.iloc[low : low + step]
                    near = index.nearest(np.array(some["vector"].tolist()), lists)
                    yield some.loc[some.index.repeat(near.shape[1])].assign(list=near.ravel())

        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
        return df.mapInPandas(run, f"{fields}, list int")

    # Long lists are scanned in blocks of bounded size, once for each part of the queries that probe the list.
    placed = stored(listed(different, 1), "lists")
    # One row per list. Without the hint the queries, repeated for each list they probe, may be broadcast instead.
    blocks = F.broadcast(placed.groupBy("list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")))
    placed = placed.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
    placed = placed.drop("blocks")
    parts = max(1, -(-asked.count() // block_queries))
    placed = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    probes = max(least_probes, int(np.ceil(SHARE * len(index.centroids))))
    probing = listed(asked, probes).join(blocks, "list").withColumn("block", every).drop("blocks")

    def search(vectors: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(wanted):
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        data, queries = (np.array(x["vector"].tolist(), np.float64) for x in (vectors, wanted))
        near = scan(data, queries, index.rotation, count + 1)
        scores = [(data[rows] @ q) / (np.linalg.norm(data[rows], axis=1) * np.linalg.norm(q)) for rows, q in zip(near, queries)]
        ids = vectors["ids"].to_numpy()[np.concatenate(near)]
        return pd.DataFrame({"query": np.repeat(wanted["query"].to_numpy(), [len(rows) for rows in near]), "ids": ids, "score": np.concatenate(scores)})

    close = placed.groupBy("list", "block", "part").cogroup(probing.groupBy("list", "block", "part")).applyInPandas(
        search, "query long, ids array<long>, score double")
    nearest = lambda of: Window.partitionBy(of).orderBy(F.desc("score"), "vec_id")
    close = close.select("query", "score", F.explode("ids").alias("vec_id"))
    close = close.withColumn("rank", F.row_number().over(nearest("query"))).filter(F.col("rank") <= count + 1).drop("rank")
    ids = usable(queries).select(F.col("vec_id").alias("query_id"), "vector").join(asked, "vector").select("query_id", "query")
    found = ids.join(close, "query").filter("query_id <> vec_id")
    found = found.withColumn("rank", F.row_number().over(nearest("query_id"))).filter(F.col("rank") <= count)
    return found.select("query_id", "rank", "vec_id", "score")
