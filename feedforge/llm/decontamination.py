"""Benchmark passages in training documents, found by spaced seeds, with DataFrame operations only.

A seed hashes four of up to eight consecutive words and ignores the others, so words replaced at the
ignored places do not hide a match. The two fixed masks together hit every run of 13 words
of which at least 10 are right. Each hit aligns a document with a benchmark item; the alignment
counts if enough words around it agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.llm.tables import stored

MASKS = [(0, 4, 5, 6), (0, 1, 3, 7)]
WINDOW, RIGHT = 13, 10  # words compared around a hit, and how many must agree
BROADCAST_SEEDS = 1_000_000  # about 40 MB


def _words(text: Column) -> Column:
    """Hashes of the lower-case words (runs of letters and digits) of a text."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: Column) -> Column:
    """(seed, at) for every mask at every place of an array of word hashes."""

    def of(mask: tuple[int, ...]) -> Column:
        places = F.sequence(F.lit(1), F.size(words) - mask[-1])
        seed = lambda i: F.struct(
            F.xxhash64(F.lit(mask[-1]), *[F.get(words, i + (step - 1)) for step in mask]).alias("seed"), i.alias("at"))
        return F.when(F.size(words) > mask[-1], F.transform(places, seed)).otherwise(F.array())

    return F.explode(F.concat(*map(of, MASKS)))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents (doc_id, text) hold passages of which benchmark items (item_id, text).

    Returns one row per doc_id and item_id with ``right``, the most words that agree within a
    window of 13. Items of 8 to 12 words must agree in that share of all their words; shorter
    ones are phrases too common to count. Null and empty texts match nothing.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("item_words")).filter(F.size("item_words") >= 8)
    item_seeds = items.select("item_id", _seeds(F.col("item_words")).alias("s")).select("item_id", "s.seed", F.col("s.at").alias("item_at"))
    item_seeds = stored(item_seeds, "benchmark-seeds")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    texts = documents.select("doc_id", _words(F.col("text")).alias("words"))
    seeds = texts.select("doc_id", _seeds(F.col("words")).alias("s")).select("doc_id", "s.seed", "s.at")
    hits = seeds.join(item_seeds, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    hits = stored(hits.distinct(), "benchmark-hits")

    length = F.size("item_words")
    window = F.least(F.lit(WINDOW), length)
    agree = F.transform("item_words", lambda w, i: (w == F.get("words", i + F.col("shift"))).cast("int"))
    starts = F.sequence(F.lit(1), length - window + 1)
    count = lambda i: F.size(F.filter(F.slice("agree", i, window), lambda x: x == 1))
    aligned = (
        texts.withColumnRenamed("doc_id", "_doc").join(hits, F.col("_doc").eqNullSafe(F.col("doc_id")))
        .join(items.withColumnRenamed("item_id", "_item"), F.col("_item").eqNullSafe(F.col("item_id")))
        .select("doc_id", "item_id", "item_words", agree.alias("agree"))
        .select("doc_id", "item_id", window.alias("window"), F.array_max(F.transform(starts, count)).alias("right"))
    )
    return aligned.filter(F.col("right") * WINDOW >= F.col("window") * RIGHT).groupBy("doc_id", "item_id").agg(F.max("right").alias("right"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage; rows with a null doc_id go by their text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.xxhash64("text")))
    found = benchmark_leaks(documents.select(key.alias("doc_id"), "text"), benchmark)
    leaking = stored(found.select(F.col("doc_id").alias("key")).distinct(), "leaking").alias("leaking")
    given = documents.alias("given")
    key = F.coalesce(F.col("given.doc_id").cast("string"), F.concat(F.lit("text "), F.xxhash64("given.text")))
    return given.join(leaking, key == F.col("leaking.key"), "left_anti").select(documents.columns)
