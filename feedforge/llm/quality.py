"""Text quality by a generalised additive model with pairwise interactions.

Cyclic boosting adds one shallow tree at a time, feature after feature, into a lookup table per
feature, then into tables for the strongest feature pairs. A text's score is the sum of its bins'
table entries through a logistic curve, so scoring is a few vectorised additions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.hashing import shingle_set, text_buffer, words_of
from feedforge.llm.tables import bounded_sample, with_text_columns

FEATURES = [
    "log_bytes", "log_words", "word_length", "upper", "digits", "non_ascii", "newlines", "stops",
    "commas", "exclamation", "bars", "symbols", "brackets", "repeated_next", "distinct_shingles",
]
_SYMBOLS = [ord(c) for c in "#$%&*@^_~=+<>\\/"]
_BRACKETS = [ord(c) for c in "()[]{}\"'"]


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts have zeros."""
    data, offsets = text_buffer(column)
    words = words_of(column)
    out = np.zeros((len(column), len(FEATURES)), np.float64)
    for i in range(len(column)):
        low, high = offsets[i], offsets[i + 1]
        if low == high:
            continue
        size = high - low
        counts = np.zeros(256, np.int64)
        for part in range(low, high, 1 << 20):
            counts += np.bincount(data[part : min(high, part + (1 << 20))], minlength=256)
        own = words.hashes[words.rows[i] : words.rows[i + 1]]
        n = max(1, len(own))
        out[i] = [
            np.log1p(size), np.log1p(len(own)), (size - counts[32] - counts[9:14].sum()) / n,
            counts[65:91].sum() / size, counts[48:58].sum() / size, counts[128:].sum() / size, counts[10] / n,
            counts[46] / n, counts[44] / n, counts[33] / n, counts[124] / n, counts[_SYMBOLS].sum() / n,
            counts[_BRACKETS].sum() / n, (own[1:] == own[:-1]).sum() / n,
            len(shingle_set(own)) / max(1, len(own) - 4),
        ]
    return out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables per feature, and coarse tables for feature pairs."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]
    coarse: list[np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        bins = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)]
        for j, table in enumerate(self.tables):
            total += table[bins[j]]
        for a, b, table in self.pairs:
            total += table[self.coarse[a][bins[a]], self.coarse[b][bins[b]]]
        return 1 / (1 + np.exp(-total))


def _step(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton steps of a tree's leaves from sums of residuals and of weights."""
    return gain / (weight + 1.0)


def _shallow_tree(gain: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """The best tree over ordered bins with up to ``leaves`` leaves, as one value per bin."""
    cuts = [0, len(gain)]
    for _ in range(leaves - 1):
        best = (1e-12, None)
        for low, high in zip(cuts, cuts[1:]):
            if high - low > 1:
                g, w = np.cumsum(gain[low:high]), np.cumsum(weight[low:high])
                score = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
                score -= g[-1] ** 2 / (w[-1] + 1)
                k = int(np.argmax(score))
                best = max(best, (float(score[k]), low + k + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(gain))
    for low, high in zip(cuts, cuts[1:]):
        out[low:high] = _step(gain[low:high].sum(), weight[low:high].sum())
    return out


def _corner_tree(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best pair of cuts of a two-way table into four leaves: its gain and the values."""
    g, w = (np.cumsum(np.cumsum(x, 0), 1) for x in (gain, weight))
    parts = []
    for s in (g, w):
        corner, row, column = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        parts.append((corner, row - corner, column - corner, s[-1, -1] - row - column + corner))
    score = sum(a**2 / (b + 1) for a, b in zip(*parts))
    i, k = np.unravel_index(int(np.argmax(score)), score.shape)
    out = np.empty_like(gain)
    for rows in (slice(None, i + 1), slice(i + 1, None)):
        for columns in (slice(None, k + 1), slice(k + 1, None)):
            out[rows, columns] = _step(gain[rows, columns].sum(), weight[rows, columns].sum())
    return float(score[i, k]), out


def fit_additive(
    features: np.ndarray, labels: np.ndarray, bins: int = 64, rounds: int = 120, pairs: int = 6, rate: float = 0.2
) -> AdditiveModel:
    """Fit the model by cyclic boosting; without rows of both labels it predicts their share."""
    n, k = features.shape
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(features[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0)
             for j in range(k)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    coarse = [np.arange(len(e) + 1) * 8 // (len(e) + 1) for e in edges]
    model = AdditiveModel(base, edges, tables, [], coarse)
    if n == 0 or labels.min() == labels.max():
        return model
    held = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(edges)]
    total = np.full(n, base)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, labels - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(rounds):
        for j in range(k):
            step = rate * _shallow_tree(*sums(held[j], len(tables[j])), leaves=3)
            tables[j] += step
            total += step[held[j]]
    cells = {(a, b): coarse[a][held[a]] * 8 + coarse[b][held[b]] for a, b in combinations(range(k), 2)}
    gains = {p: _corner_tree(*(x.reshape(8, 8) for x in sums(c, 64)))[0] for p, c in cells.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = [(a, b, np.zeros((8, 8))) for a, b in chosen]
    for _ in range(rounds // 4):
        for a, b, table in model.pairs:
            step = rate * _corner_tree(*(x.reshape(8, 8) for x in sums(cells[a, b], 64)))[1]
            table += step
            total += step.ravel()[cells[a, b]]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on ``labels`` (doc_id, quality) and the texts of ``documents`` (doc_id, text).

    At most about ``max_rows`` labelled rows are used; null labels are left out. Only the sample's
    feature rows reach the driver.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna()
    sample = bounded_sample(known, "doc_id", max_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array(list(text_features(column)), pa.list_(pa.float64()))]

    rows = with_text_columns(texts, "text", "features array<double>", compute).select("label", "features").toPandas()
    features = np.array(rows["features"].tolist(), np.float64).reshape(len(rows), len(FEATURES))
    return fit_additive(features, rows["label"].to_numpy())


def with_quality(documents: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the probability (0 to 1) that a text is good.

    Every row is kept. Null and empty texts are scored as texts without words.
    """
    return with_text_columns(
        documents, text, "score double", lambda column: [pa.array(model.predict(text_features(column)))]
    )
