"""What text filters remove in every order in which they can be applied.

A document is reduced to the set of filters that it fails. Its removal step under an order is the
smallest position of a failed filter: the min-plus product of the matrix of sets (0 where failed,
infinite elsewhere) and the matrix of positions, the inverse permutations of the orders. Counts per
part and set of failed filters, at most 32 for five filters, then give all results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.hashing import text_buffer
from feedforge.llm.tables import small_batches, stored
from feedforge.llm.words import numbered_words

FILTERS = "ABCDE"  # short, repetitive, many capitals, markup signs, copy of an earlier text
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _per_row(marked: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many bytes are marked in each row of a text buffer."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[starts[1:]] - total[starts[:-1]]


def failed_text_filters(texts: pa.Array) -> np.ndarray:
    """The filters A to D that each text fails, as bits from A = 1.

    A: under 50 words. B: distinct words under 65 % of all. C: A-Z over 5 % of the characters.
    D: holds one of ``#$%&*|``.
    """
    _, row, numbers = numbered_words(texts)
    words = np.bincount(row, minlength=len(texts))
    kinds = int(numbers.max(initial=0)) + 1
    distinct = np.bincount(np.unique(row * kinds + numbers) // kinds, minlength=len(texts))
    data, starts = text_buffer(texts)
    capitals = _per_row((data >= ord("A")) & (data <= ord("Z")), starts)
    signs = _per_row(np.isin(data, np.frombuffer(b"#$%&*|", np.uint8)), starts)
    length = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    checks = [words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * length, signs > 0]
    return sum(check.astype(np.int32) << i for i, check in enumerate(checks))


def failed_filters(documents: DataFrame) -> DataFrame:
    """doc_id, part (the source) and ``failed``, the bits of the filters A to E that each document fails.

    E: its text equals that of a smaller doc_id anywhere in the table; texts are compared by SHA-256.
    Null texts count as empty and null sources as ''. Rows without a doc_id neither fail E nor make others fail;
    repeated rows of the smallest doc_id all pass it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    given = documents.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            failed = pa.array(failed_text_filters(batch.column(3)), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], failed], ["doc_id", "part", "digest", "failed"])

    id_type = given.schema["doc_id"].dataType.simpleString()
    checked = stored(given.mapInArrow(check, f"doc_id {id_type}, part string, digest binary, failed int"), "failed-filters")
    first = checked.filter("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = first.withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return checked.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))


class _Orders:
    """The removal steps of every set of failed filters under every order of ``filters``."""

    def __init__(self, filters: str):
        size = len(filters)
        self.orders = np.array(list(permutations(range(size))))
        self.names = ["".join(filters[f] for f in order) for order in self.orders]
        positions = np.argsort(self.orders, axis=1) + 1.0  # each filter's step, the inverse permutation
        self.failed = (np.arange(1 << size)[:, None] >> np.arange(size)) & 1 == 1
        masks = np.where(self.failed, 0.0, np.inf)
        removal = (masks[:, None, :] + positions[None, :, :]).min(axis=2)  # set x order; never: infinite
        steps = np.arange(1, size + 1)
        at_step = self.failed[:, self.orders]  # set x order x step: fails the filter of that step
        self.removed = (removal[:, :, None] == steps).astype(np.int64)
        self.redundant = (at_step & (removal[:, :, None] < steps)).astype(np.int64)

    def audit(self, docs: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """All counts, order by order and step by step, from the documents of each set of failed filters."""
        removed = np.tensordot(docs, self.removed, 1)
        shapley = np.zeros(self.orders.shape[1], np.int64)
        np.add.at(shapley, self.orders, removed)
        return {
            "kept": docs.sum() - removed.cumsum(axis=1),
            "removed": removed,
            "redundant": np.tensordot(docs, self.redundant, 1),
            "unique_fails": docs[1 << self.orders],
            "good_lost": np.tensordot(good, self.removed, 1),
            "toxic_lost": np.tensordot(toxic, self.removed, 1),
            "shapley": shapley[self.orders],
        }


def audit_orders(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, order of the filters and step: what the filter of that step removes.

    ``failed`` has a row per document: part, failed (bits, the first filter lowest), good and toxic (booleans).
    Returns kept (documents left after the step), removed (by it), redundant (fail its filter but were removed
    before), unique_fails (fail no other filter), good_lost and toxic_lost (of those removed), and shapley (what
    its filter removes, summed over all orders). Zero counts are included; an empty table gives no rows.
    """
    count = lambda name: F.sum(F.when(F.col(name), 1).otherwise(0)).alias(name)
    sets = failed.groupBy("part", "failed").agg(F.count("*").alias("docs"), count("good"), count("toxic"))
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("sets"))

    def audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders = _Orders(filters)
        shape = orders.orders.shape
        for frame in frames:
            for part, found in zip(frame["part"], frame["sets"]):
                weights = np.zeros((3, 1 << len(filters)), np.int64)
                for row in found:
                    weights[:, row["failed"]] = row["docs"], row["good"], row["toxic"]
                counts = {name: values.ravel() for name, values in orders.audit(*weights).items()}
                yield pd.DataFrame({
                    "part": part, "filter_order": np.repeat(orders.names, shape[1]),
                    "step": np.tile(np.arange(1, shape[1] + 1, dtype=np.int32), shape[0]), **counts})

    return parts.mapInPandas(audit, AUDIT)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of the text filters A to E over documents (doc_id, text, source), per source.

    ``labels`` (doc_id, quality, toxic) says which documents are good or toxic: those with a row that says 1.
    """
    one = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)))
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(one("quality").alias("good"), one("toxic").alias("toxic"))
    return audit_orders(failed_filters(documents).join(known, "doc_id", "left"))
