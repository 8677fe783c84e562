"""Passages that documents share, removed from all but the earliest of them.

Lines are cut into sentences, each normalised for case and white space and hashed. Equal digests are
grouped over all documents, the occurrence of lowest rank is kept, and all others are cut out. Very short
sentences are common phrases, so they count as repeated only together with the longer one next to them.
In scripts written without spaces, two characters count as one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.hashing import Words, mixed, text_buffer, words_of
from feedforge.llm.tables import small_batches

UNIT = "doc_id long, version int, place int, digest long, start int, stop int, words int"
STOPS = [ord(c) for c in "!.?"]
WIDE_STOPS = [int.from_bytes(c.encode()) for c in "。！？"]

# The first two UTF-8 bytes of scripts without spaces: Thai and Lao, Burmese, Khmer, kana, ideographs, wide forms.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE383), (0xE390, 0xE9BF), (0xEFBC, 0xEFBD)]:
    _UNSPACED[_first : _last + 1] = True


def _split_characters(data: np.ndarray, words: Words) -> tuple[Words, np.ndarray]:
    """The words, cut so that characters of scripts without spaces stand alone, and which of them are such characters."""
    leads = np.flatnonzero(data >= 0xE0)
    leads = leads[_UNSPACED[(data[leads].astype(np.int64) << 8) | data[leads + 1]]]
    if not len(leads):
        return words, np.zeros(len(words.starts), bool)
    after = leads + 3
    after = after[after < words.ends[np.searchsorted(words.starts, leads, side="right") - 1]]
    starts = np.unique(np.concatenate([words.starts, leads, after]))
    word = np.searchsorted(words.starts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), words.ends[word])
    hashes = words.hashes[word]
    cut = np.flatnonzero((starts > words.starts[word]) | (ends < words.ends[word]) | np.isin(starts, leads))
    sizes = ends[cut] - starts[cut]
    firsts = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    letters = data[np.repeat(starts[cut], sizes) + inside].astype(np.int64)
    letters += 32 * ((letters >= 65) & (letters <= 90))
    hashes[cut] = np.add.reduceat(mixed(((inside << 8) + letters).astype(np.uint64)), firsts)
    rows = np.searchsorted(starts, np.append(words.starts, len(data))[words.rows])
    return Words(hashes, rows, starts, ends), np.isin(starts, leads)


def _units(column: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Row, place, digest, first and last character, and words of the column's units.

    The digest of a unit under ``min_words`` words covers the text from the last longer unit before it,
    or at the start of a row up to the first one. Rows without a longer unit have none.
    """
    data, rows = text_buffer(column)
    words, single = _split_characters(data, words_of(column))
    if not len(words.starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    line_ends = np.flatnonzero(data == 10)
    after = np.append(words.starts[1:], len(data))
    last = np.isin(data[words.ends - 1], STOPS)
    codes = data[words.starts[single][:, None] + np.arange(3)].astype(np.int64) @ [1 << 16, 1 << 8, 1]
    last[single] = np.isin(codes, WIDE_STOPS)
    last |= np.searchsorted(line_ends, after) > np.searchsorted(line_ends, words.ends)
    last[words.rows[1:][words.rows[1:] > 0] - 1] = True
    stops = np.flatnonzero(last) + 1
    starts = np.append(0, stops[:-1])
    sizes = stops - starts
    inside = np.arange(len(words.starts)) - np.repeat(starts, sizes)
    digests = np.add.reduceat(mixed(words.hashes + mixed(inside.astype(np.uint64))), starts)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    row = np.searchsorted(words.rows, starts, side="right") - 1
    sizes = sizes - np.add.reduceat(single.astype(np.int64), starts) // 2
    number, long = np.arange(len(row)), sizes >= min_words
    before = np.maximum.accumulate(np.where(long, number, -1))
    after = np.minimum.accumulate(np.where(long, number, len(row))[::-1])[::-1]
    near = np.where(before >= np.searchsorted(row, row), before, after)
    kept = near < np.searchsorted(row, row, side="right")
    sums = np.append(np.uint64(0), np.cumsum(digests))
    near = np.where(kept, near, number)
    covered = sums[np.maximum(near, number) + 1] - sums[np.minimum(near, number)]
    digests = np.where(long, digests, mixed(covered + mixed((number - near).astype(np.uint64))))
    row, starts, stops, sizes, digests = (x[kept] for x in (row, starts, stops, sizes, digests))
    place = np.arange(len(row)) - np.searchsorted(row, row)
    first = characters[rows[row]]
    return (row, place, digests.view(np.int64), characters[words.starts[starts]] - first,
            characters[words.ends[stops - 1]] - first, sizes)


def document_units(documents: DataFrame, min_words: int) -> DataFrame:
    """Every unit of documents that have one of ``min_words`` words: its document, place, digest, characters and words.

    ``version`` tells different texts of one doc_id apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            row, place, digest, start, stop, words = _units(batch.column(2), min_words)
            ids = [batch.column(i).take(pa.array(row)) for i in (0, 1)]
            numbers = [pa.array(x, pa.int32()) for x in (place, start, stop, words)]
            yield pa.RecordBatch.from_arrays(
                [*ids, numbers[0], pa.array(digest), *numbers[1:]],
                ["doc_id", "version", "place", "digest", "start", "stop", "words"])

    return documents.select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text").mapInArrow(run, UNIT)


def repeated_passages(documents: DataFrame, min_unit: int = 4) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that an earlier document or place already has.

    Returns doc_id, version (``F.hash`` of the text), start and stop (characters, stop exclusive) and words
    of every run of repeated units. Units under ``min_unit`` words are repeated only where the longer unit next to them is the
    same as well. The occurrence of smallest doc_id, then version and place, is the one that stays. Rows
    that repeat doc_id and text count as one document, and those with a null doc_id are left alone.
    """
    units = document_units(documents.filter(F.col("doc_id").isNotNull()), min_unit)
    spot = F.struct("doc_id", "version", "place")
    firsts = units.groupBy("digest").agg(F.min(spot).alias("first"), F.max(spot).alias("last")).filter("first <> last")
    repeated = units.join(firsts.select("digest", "first"), "digest").filter(spot != F.col("first"))
    run = F.col("place") - F.dense_rank().over(Window.partitionBy("doc_id", "version").orderBy("place"))
    copies = F.count("*") / (F.max("place") - F.min("place") + 1)  # of the row
    return (
        repeated.select("doc_id", "version", "place", "start", "stop", "words", run.alias("run"))
        .groupBy("doc_id", "version", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), (F.sum("words") / copies).cast("long").alias("words"))
        .drop("run")
    )


def without_repeats(documents: DataFrame, **limits: int) -> DataFrame:
    """``documents`` with repeated passages cut from ``text`` and listed in ``removed``.

    ``removed`` has the characters (start, stop) of the original text, in order; it is empty for
    untouched texts, and the text of a full copy becomes empty. Every row is kept.
    """
    cuts = repeated_passages(documents, **limits).groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("found"))
    given = documents.drop("removed")
    found, text = F.col("cuts.found"), F.col("given.text")
    same = (F.col("given.doc_id") == F.col("cuts.doc_id")) & (F.hash(text) == F.col("cuts.version"))
    joined = given.alias("given").join(cuts.alias("cuts"), same, "left")
    edge = lambda i, side, default: F.coalesce(F.get(found, i)[side], default)
    piece = lambda i: F.substring(
        text, edge(i - 1, "stop", F.lit(0)) + 1,
        edge(i, "start", F.length(text)) - edge(i - 1, "stop", F.lit(0)))
    rest = F.when(found.isNull(), text).otherwise(F.array_join(F.transform(F.sequence(F.lit(0), F.size(found)), piece), ""))
    none = F.array().cast("array<struct<start:int,stop:int>>")
    columns = [rest.alias(c) if c.lower() == "text" else F.col(f"given.`{c}`") for c in given.columns]
    return joined.select(*columns, F.coalesce(found, none).alias("removed"))
