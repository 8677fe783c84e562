"""Documents whose word shingles overlap, by a T-occurrence search over inverted lists.

Two sets of shingles can only be similar enough if they share at least T of them. As in DivideSkip,
each document's rare shingles (short inverted lists) are merged to find candidates, and its
frequent ones (long lists) are only probed for those candidates, when their whole sets are
intersected. Ordered from rare to frequent, so few shingles need merging that one shared
shingle makes a candidate; their places bound the overlap and rule most candidates out.

Large groups are joined through one leader per list instead of through all their pairs. Only
documents that a list's leader does not account for are compared with the rest of the list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.components import components
from feedforge.llm.hashing import mixed, shingle_set, text_buffer, words_of
from feedforge.llm.tables import small_batches, stored

COUNTERS = 1 << 20  # of shingle frequencies; shingles that share one count as equally frequent
LONG_LIST = 100_000  # documents in a list that is not gathered in one task, besides a share of all shingles
FILTER_BITS = 1 << 26  # at most, of the filter that picks rows by id; at worst it lets needless rows through


def _summed(parts: DataFrame, zero: np.ndarray, merge: Callable) -> np.ndarray:
    """One array of fixed size from the arrays that the tasks made, merged step by step on the cluster."""
    arrays = parts.rdd.map(lambda row: np.frombuffer(row[0], zero.dtype))
    count = arrays.getNumPartitions()
    while count > 1:
        count = -(-count // 16)
        numbered = arrays.mapPartitionsWithIndex(lambda i, own, n=count: ((i % n, array) for array in own))
        arrays = numbered.reduceByKey(merge, count).values()
    return reduce(merge, arrays.collect(), zero)  # at most one array is left


def shingle_ranks(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent the shingles of each counter are over all texts, in half powers of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in small_batches(batches):
            words = words_of(batch.column(0))
            for low, high in zip(words.rows, words.rows[1:]):
                places = shingle_set(words.hashes[low:high], size) % np.uint64(COUNTERS)
                np.add.at(counts, places.astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array([counts.astype(np.float32).tobytes()])], ["counts"])

    counts = _summed(texts.select("text").mapInArrow(run, "counts binary"), np.zeros(COUNTERS, np.float32), np.add)
    return (2 * np.log2(counts + 1.0)).astype(np.uint8)


def id_filter(ids: DataFrame, rows: int) -> np.ndarray:
    """A filter that holds at least the ids of the first column, with about 16 bits for each of ``rows``."""
    bits = min(FILTER_BITS, 1 << max(10, (16 * rows).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(bits, bool)
        for batch in batches:
            held[_places(batch.column(0), bits)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held).tobytes()])], ["held"])

    return _summed(ids.mapInArrow(run, "held binary"), np.zeros(bits // 8, np.uint8), np.bitwise_or)


def _places(ids: pa.Array, bits: int) -> np.ndarray:
    return (mixed(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) % np.uint64(bits)).astype(np.int64)


def _in_filter(batch: pa.RecordBatch, held: np.ndarray) -> pa.RecordBatch:
    """The rows whose id, in the first column, is in the filter."""
    places = _places(batch.column(0), 8 * len(held))
    return batch.filter(pa.array((held[places >> 3] >> (7 - (places & 7))) & 1 == 1))


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, shingle set) of every row of doc_id and text."""
    words = words_of(batch.column(1))
    for i, doc in enumerate(batch.column(0).to_numpy(zero_copy_only=False)):
        yield doc, shingle_set(words.hashes[words.rows[i] : words.rows[i + 1]], size)


def _histogram(items: np.ndarray) -> bytes:
    """How many shingles end in each of some low bits; about four in each bin, 255 stands for more as well."""
    bins = 1 << max(4, (len(items) // 4).bit_length())
    return np.minimum(np.bincount((items & np.uint64(bins - 1)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def _most_shared(one: np.ndarray, other: np.ndarray) -> int:
    """The most shingles that two sets with these histograms (of 64-bit integers) can share."""
    bins = min(len(one), len(other))
    return int(np.minimum(one.reshape(-1, bins).sum(axis=0), other.reshape(-1, bins).sum(axis=0)).sum())


def _digests(texts: DataFrame, size: int) -> DataFrame:
    """Per document the size, a digest and a histogram of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(len(s), int(mixed(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)), _histogram(s))
                     for _, s in _sets(batch, size)]
            sizes, digests, histograms = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(histograms, pa.binary())],
                ["doc_id", "n_shingles", "digest", "histogram"])

    return texts.mapInArrow(run, "doc_id long, n_shingles long, digest long, histogram binary")


def _possible(pairs: DataFrame, digests: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose histograms leave room for enough shared shingles; no similar pair is lost."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(h.as_buffer(), np.uint8).astype(np.int64) for h in (one, other))
                full = one.max() == 255 or other.max() == 255
                kept.append(full or _most_shared(one, other) * (100 + percent) >= (one.sum() + other.sum()) * percent)
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    side = lambda name: digests.select(F.col("doc_id").alias(name), F.col("histogram").alias(f"histogram_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "histogram_a", "histogram_b")
    return both.mapInArrow(run, "a long, b long")


def _short_lists(texts: DataFrame, held: np.ndarray, ranks: np.ndarray, size: int, percent: int, within: range) -> DataFrame:
    """The entries of the short lists whose shingles' ranks are ``within`` a range.

    Columns: shingle, doc, its set's size n, and the shingle's place in it.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(ranks)
    held = texts.sparkSession.sparkContext.broadcast(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            parts = []
            for doc, items in _sets(_in_filter(batch, held.value), size):
                n = len(items)
                rank = ranks.value[(items % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.argsort(rank, kind="stable")[: n - -(-percent * n // 100) + 1 if n else 0]
                place = np.flatnonzero((rank[order] >= within.start) & (rank[order] < within.stop))
                parts.append((items[order[place]], np.full(len(place), doc), np.full(len(place), n), place + 1))
            if parts:
                shingle, doc, n, place = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle.view(np.int64)), pa.array(doc, pa.int64()), pa.array(n, pa.int32()),
                     pa.array(place, pa.int32())], ["shingle", "doc", "n", "place"])

    return texts.mapInArrow(run, "shingle long, doc long, n int, place int")


def _may_reach(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Whether two sets that first meet at these places can still share enough shingles."""
    most = F.least(n - place, other_n - other_place) + 1
    return most * (100 + percent) >= (n + other_n) * percent


def _linked(pairs: DataFrame, texts: DataFrame, rows: int, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough.

    Compressed texts travel to the pairs, as they take a fraction of the space of their sets.
    """

    def packed(side: str) -> DataFrame:
        held = texts.sparkSession.sparkContext.broadcast(id_filter(pairs.select(side), rows))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                batch = _in_filter(batch, held.value)
                data, starts = text_buffer(batch.column(1))
                found = [pa.compress(data[low:high], "zstd", asbytes=True) for low, high in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(starts), pa.int64()), pa.array(found, pa.binary())],
                    [side, f"bytes_{side}", f"text_{side}"])

        return texts.mapInArrow(run, f"{side} long, bytes_{side} long, text_{side} binary")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def set_of(packed: pa.Scalar, length: pa.Scalar) -> np.ndarray:
            text = pa.decompress(packed.as_buffer(), length.as_py(), "zstd") if length.as_py() else pa.py_buffer(b"")
            column = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([0, len(text)])), text])
            return shingle_set(words_of(column).hashes, size)

        last, of_a = None, None  # pairs of one leader mostly follow each other
        for batch in batches:
            a, b, bytes_a, text_a, bytes_b, text_b = batch.columns
            similar = []
            for i, leader in enumerate(a.to_pylist()):
                if leader != last:
                    last, of_a = leader, set_of(text_a[i], bytes_a[i])
                of_b = set_of(text_b[i], bytes_b[i])
                shared = len(np.intersect1d(of_a, of_b, assume_unique=True))
                similar.append(shared * (100 + percent) >= (len(of_a) + len(of_b)) * percent)
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    both = pairs.join(packed("b"), "b").join(packed("a"), "a")
    return both.select("a", "b", "bytes_a", "text_a", "bytes_b", "text_b").mapInArrow(compared, "a long, b long")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle Jaccard similarity of at least ``percent``.

    Returns doc_id, n_shingles (distinct runs of ``size`` words; of a shorter text, all its words
    as one) and component_id, the smallest doc_id reachable by links, for every row of
    ``documents`` (doc_id, text). Texts without words have an empty set and link with nothing;
    a null doc_id keeps its row, alone, with a null component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.filter(F.col("doc_id").isNotNull())
    digests = stored(_digests(known, size), "digests")
    copies = digests.filter("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = stored(copies, "copies")
    rows = digests.count()

    # A list is led by its first document. Lists that hold at most a few millionths of all shingles are gathered for
    # that; longer ones are reduced in every task, and computed a second time for the join with their leaders.
    ranks, held = shingle_ranks(known, size), id_filter(copies.select("first"), rows)
    long = int(2 * np.log2(LONG_LIST + 2 * np.exp2(ranks / 2.0).mean())) + 1
    lists = lambda *within: _short_lists(known, held, ranks, size, percent, range(*within))
    whole = Window.partitionBy("shingle")
    led = lists(0, long).withColumns({"leader": F.min("doc").over(whole), "docs": F.count("doc").over(whole)})
    led = led.filter("docs > 1")
    if ranks.max() >= long:
        leaders = lists(long, 256).groupBy("shingle").agg(F.min("doc").alias("leader"), F.count("doc").alias("docs"))
        led = led.unionByName(lists(long, 256).join(leaders.filter("docs > 1"), "shingle"))
    shared = stored(led, "shared-shingles")

    stars = shared.filter("doc <> leader").groupBy(F.col("leader").alias("a"), F.col("doc").alias("b"))
    stars = stars.agg(F.first("n").alias("n"), F.min("place").alias("place"))
    stars = stars.join(copies.select(F.col("first").alias("a"), F.col("n_shingles").alias("n_a")), "a")
    to_leader = _may_reach(F.col("n"), F.col("place"), F.col("n_a"), F.lit(1), percent)
    stars = stored(stars.filter(to_leader).select("a", "b"), "candidates")
    links = stored(_linked(stored(_possible(stars, digests, percent), "possible"), known, rows, size, percent), "links")
    groups = stored(components(links), "groups")

    def grouped(rows: DataFrame, doc: str, name: str) -> DataFrame:
        of = groups.select(F.col("node").alias("_n"), F.col("component").alias("_c"))
        return rows.join(of, F.col(doc) == F.col("_n"), "left").withColumn(name, F.coalesce("_c", doc)).drop("_n", "_c")

    # Members of a list outside its leader's group may still be similar to any other member. Pairs with
    # the leader are done, which leaves nothing to do in the many lists of two.
    others = shared.filter("docs > 2 AND doc <> leader").drop("docs")
    members = grouped(others.withColumnRenamed("leader", "head"), "doc", "own")
    members = stored(grouped(members, "head", "main").drop("head"), "members")
    # Sizes and places decide first which kinds of members can match: texts with one template are of few kinds.
    first = lambda df, *names: df.select("shingle", *[F.col(c).alias(f"{c}_1") for c in names])
    one = members.filter("own <> main")
    reach = _may_reach(F.col("n"), F.col("place"), F.col("n_1"), F.col("place_1"), percent)
    kinds = [df.select("shingle", "n", "place").distinct() for df in (one, members)]
    kinds = first(kinds[0], "n", "place").join(kinds[1], "shingle").filter(reach)
    more = first(one, "doc", "n", "place", "own").join(kinds, ["shingle", "n_1", "place_1"])
    more = more.join(members, ["shingle", "n", "place"]).filter("own <> own_1")
    more = more.select(F.least("doc", "doc_1").alias("a"), F.greatest("doc", "doc_1").alias("b")).distinct()
    more = stored(_possible(more.join(stars, ["a", "b"], "left_anti"), digests, percent), "candidates")
    if not more.isEmpty():
        links = links.union(_linked(more, known, rows, size, percent))
        groups = components(links)

    named = copies.join(groups, F.col("first") == F.col("node"), "left").select(
        "digest", "n_shingles", F.coalesce("component", "first").alias("component"))
    found = digests.join(named, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    unknown = _digests(texts.filter(F.col("doc_id").isNull()), size).select(
        "doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return found.union(unknown)
