"""Language identification by nearest centroids of normalised TF-IDF n-gram vectors.

Each language has several centroids, found by spherical k-means, so mixed styles of one language
do not blur into one mean. A text gets the language of the centroid with the largest cosine;
texts too far from every centroid can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.hashing import BLOCK, text_buffer
from feedforge.llm.tables import stored, with_text_columns

SIZE = 1 << 12  # hashed n-gram features
UNKNOWN = "und"
BROADCAST_LANGUAGES = 100_000  # about 4 MB
_GRAM = 3  # bytes

# Letters count in lower case; everything else in ASCII separates words.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


def gram_counts(column: pa.Array) -> np.ndarray:
    """Hashed counts of each text's n-grams, one row per text."""
    data, offsets = text_buffer(column)
    out = np.zeros((len(column), SIZE), np.float32)
    for i in range(len(column)):
        for low in range(offsets[i], offsets[i + 1] - _GRAM + 1, BLOCK):
            part = _FOLD[data[low : min(offsets[i + 1], low + BLOCK + _GRAM - 1)]]
            code = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
            code = (code * np.uint32(2654435761)) >> np.uint32(20)
            out[i] += np.bincount(code, minlength=SIZE)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class CentroidModel:
    """Unit centroids with their languages; ``reject_below`` is the least accepted cosine."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reject_below: float = 0.0

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and its cosine to the nearest centroid.

        Null texts, texts without a letter and rejected ones are ``und`` with score 0.
        """
        names, scores = [UNKNOWN] * len(column), np.zeros(len(column))
        for low in range(0, len(column), 256) if self.languages else ():
            part = column.slice(low, 256)
            close = self.vectors(gram_counts(part)) @ self.centroids.T
            best = close.argmax(1)
            for i, text in enumerate(part.to_pylist()):
                score = float(close[i, best[i]])
                if text and score >= self.reject_below and any(map(str.isalpha, text)):
                    names[low + i], scores[low + i] = self.languages[best[i]], min(1.0, max(0.0, score))
        return names, scores


def _clusters(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from spread-out starting rows."""
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        near = (vectors @ centres.T).argmax(1)
        centres = _unit(np.vstack([vectors[near == c].sum(0) if (near == c).any() else centres[c]
                                   for c in range(len(centres))]))
    return centres


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, over all rows, and the number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SIZE, np.int64), 0
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                total += (gram_counts(batch.column(0).slice(low, 256)) > 0).sum(0)
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array([*range(SIZE), -1], pa.int32()), pa.array([*total, rows], pa.int64())], ["gram", "found"])

    found = texts.select("text").mapInArrow(run, "gram int, found long").groupBy("gram").agg(F.sum("found"))
    table = dict(found.collect())
    return np.array([table.get(g, 0) for g in range(SIZE)], np.float64), int(table.get(-1, 0))


def _even_sample(known: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` / languages rows of each language, the same at every run, or all if it has fewer."""
    sizes = stored(known.groupBy(F.col("lang").alias("name")).agg(F.count("*").alias("rows")), "language-sizes")
    languages = sizes.count()
    each = max_rows / max(1, languages)
    if languages <= BROADCAST_LANGUAGES:
        sizes = F.broadcast(sizes)  # so that no text is shuffled
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    return known.join(sizes, F.col("lang") == F.col("name")).filter(place * F.col("rows") < each).select(known.columns)


def fit_languages(documents: DataFrame, max_rows: int = 4_000, clusters: int = 4, reject_below: float = 0.0) -> CentroidModel:
    """Fit on ``documents`` (doc_id, text, lang); rows with a null language are left out.

    Document frequencies cover all rows; the centroids come from at most about ``max_rows`` rows, an
    equal number of each language or all it has, whose counts are all that reaches the driver.
    """
    known = documents.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    found, rows = document_frequencies(known)
    weights = np.log((1 + rows) / (1 + found)).astype(np.float32)
    sample = with_text_columns(
        _even_sample(known, max_rows), "text", "counts binary",
        lambda column: [pa.array([row.astype(np.uint16).tobytes() for row in np.minimum(gram_counts(column), 65535)],
                                 pa.binary())],
    ).select("lang", "counts").orderBy(F.xxhash64("counts"), "lang").toPandas()
    model = CentroidModel(weights, np.zeros((0, SIZE), np.float32), [], reject_below)
    parts = []
    for lang, own in sample.groupby("lang", sort=True):
        counts = np.vstack([np.frombuffer(x, np.uint16) for x in own["counts"]])
        counts = counts[counts.any(1)]
        if len(counts):
            parts.append(_clusters(model.vectors(counts.astype(np.float32)), clusters))
            model.languages += [lang] * len(parts[-1])
    model.centroids = np.vstack([model.centroids, *parts]).astype(np.float32)
    return model


def with_language(documents: DataFrame, model: CentroidModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``; every row is kept."""

    def compute(column: pa.Array) -> list[pa.Array]:
        names, scores = model.predict(column)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return with_text_columns(documents, text, "lang_pred string, score double", compute)
