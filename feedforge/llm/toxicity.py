"""Toxicity by a support vector machine with a gapped-subsequence string kernel.

Words are compared by the three-letter subsequences they share, each worth less the more letters
it skips, so an insult is still recognised with other endings, inserted characters or gaps. The
kernel is expanded around landmark words (Nyström), and because it is a dot product over
subsequences, the trained machine folds into one weight per subsequence: scoring a text takes a
few table look-ups per character. A text is as toxic as its most toxic word, where pieces of one or
two letters in a row are also read as words without their spaces. A second machine reads every two
neighbouring words as one and learns phrases from the toxic texts in which no single word is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.llm.hashing import Words, text_buffer, words_of
from feedforge.llm.tables import bounded_sample, stored, with_text_columns

SIZE = 1 << 15
DECAY = 0.7  # per skipped character
STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]  # of the second and third letter
BLOCK = 1 << 16
PIECES = range(3, 13)  # joined to one word
PHRASE = range(2, 3)  # words
JOINED = 1 << 16  # at once
LONGEST = 40  # letters of a word that is learned

# Letters of either case are 1 to 26, bytes of non-ASCII letters share 27 to 31, others are gaps.
_LETTER = np.zeros(256, np.uint16)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:192] = 27 + np.arange(64) % 5


def _subsequences(data: np.ndarray, steps: tuple[int, int]) -> np.ndarray:
    """The subsequence starting at each byte, as an index; 0 if one of its places is no letter."""
    letters = _LETTER[data]
    first, second, third = (letters[s : len(letters) - steps[1] + s] for s in (0, *steps))
    code = (first << np.uint16(10)) | (second << np.uint16(5)) | third
    return code * ((first > 0) & (second > 0) & (third > 0))


def word_vectors(words: list[str]) -> np.ndarray:
    """Unit vectors of decayed subsequence counts; words under three letters have zeros."""
    out = np.zeros((len(words), SIZE), np.float32)
    for row, word in zip(out, words):
        data = np.frombuffer(word.encode(), np.uint8)
        for steps in STEPS:
            if len(data) > steps[1]:
                np.add.at(row, _subsequences(data, steps), np.float32(DECAY ** (steps[1] - 2)))
        row[0] = 0
        row /= max(np.linalg.norm(row), 1e-9)
    return out


def _nominal_norms(lengths: np.ndarray) -> np.ndarray:
    """Norm of a word of so many bytes whose subsequences all differ."""
    squares = sum(np.maximum(lengths - b, 0) * DECAY ** (2 * (b - 2)) for _, b in STEPS)
    return np.sqrt(np.maximum(squares, 1.0))


def joined_pieces(
    data: np.ndarray, words: Words, counts: range = PIECES, longest: int = 2
) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbouring pieces of at most ``longest`` letters as one word, such as a word spelt with spaces inside.

    For each number of pieces in ``counts`` gives the first piece of each such word, and the bytes, starts
    and ends of the words, a bounded number at a time. Marks and digits are left out.
    """
    letters = (_LETTER[data] > 0) | (data >= 192)
    places = np.flatnonzero(letters)
    before = np.append(0, np.cumsum(letters))
    sizes = np.append(0, np.cumsum(letters & ((data & 0xC0) != 0x80)))
    sizes = sizes[words.ends] - sizes[words.starts]
    pieces = np.flatnonzero(sizes)
    rows = np.searchsorted(words.rows, pieces, side="right")
    long = np.append(0, np.cumsum(sizes[pieces] > longest))
    for count in counts:
        if len(pieces) < count:
            return
        first = np.flatnonzero((long[count:] == long[:-count]) & (rows[count - 1 :] == rows[: len(rows) - count + 1]))
        if not len(first):
            return
        for part in np.split(first, range(JOINED, len(first), JOINED)):
            low, high = before[words.starts[pieces[part]]], before[words.ends[pieces[part + count - 1]]]
            ends = np.cumsum(high - low)
            starts = ends - (high - low)
            yield pieces[part], data[places[np.repeat(low - starts, high - low) + np.arange(ends[-1])]], starts, ends


def _joined_words(column: pa.Array, *limits: range | int) -> pa.Array:
    """The different words of each text that ``joined_pieces`` finds, in lower case."""
    out: list[set[str]] = [set() for _ in range(len(column))]
    words = words_of(column)
    for first, data, starts, ends in joined_pieces(text_buffer(column)[0], words, *limits):
        text = data.tobytes()
        for row, start, end in zip(np.searchsorted(words.rows, first, side="right") - 1, starts, ends):
            out[row].add(text[start:end].decode("utf-8", "replace").lower())
    return pa.array(map(sorted, out), pa.list_(pa.string()))


@dataclass
class SubsequenceModel:
    """One weight per subsequence, the machine's offset, and the curve from its margin to a score.

    ``phrases``, if any, is the machine for two neighbouring words read as one.
    """

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    start: float = 0.0
    phrases: SubsequenceModel | None = None

    def margins(self, column: pa.Array) -> np.ndarray:
        """The largest margin of any word or phrase of each text; -1 for texts without words."""
        data, _ = text_buffer(column)
        words = words_of(column)
        found = self._word_margins(data, words.starts, words.ends)
        for first, joined, starts, ends in joined_pieces(data, words):
            found[first] = np.maximum(found[first], self._word_margins(joined, starts, ends))
        if self.phrases:
            for first, joined, starts, ends in joined_pieces(data, words, PHRASE, LONGEST):
                found[first] = np.maximum(found[first], self.phrases._word_margins(joined, starts, ends))
        out = np.full(len(column), -1.0)
        full = np.flatnonzero(np.diff(words.rows))
        if len(full):
            out[full] = np.maximum.reduceat(found, words.rows[full])
        return out

    def _word_margins(self, data: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """The margin of each word, given by its place in ``data``."""
        found = np.full(len(word_starts), -1.0, np.float32)
        low = 0
        while low < len(found):
            high = max(low + 1, int(np.searchsorted(word_ends, word_starts[low] + BLOCK)))
            part = data[word_starts[low] : word_ends[high - 1]]
            starts, ends = word_starts[low:high] - word_starts[low], word_ends[low:high] - word_starts[low]
            worth = np.zeros(len(part) + 1, np.float32)
            last = np.repeat(ends, np.diff(np.append(starts, len(part))))  # of the word at each byte
            for steps in STEPS:
                if len(part) > steps[1]:
                    code = _subsequences(part, steps)
                    inside = np.arange(steps[1], len(part)) < last[: len(code)]
                    worth[: len(code)] += self.weights[code] * inside * np.float32(DECAY ** (steps[1] - 2))
            found[low:high] = np.add.reduceat(worth, starts) / _nominal_norms(ends - starts) + self.offset
            low = high
        return found

    def column(self, column: pa.Array) -> list[pa.Array]:
        """The margins as an Arrow column."""
        return [pa.array(self.margins(column))]

    def predict(self, column: pa.Array) -> np.ndarray:
        """The probability (0 to 1) that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(column) + self.start, -50, 50)))


def _machine(features: np.ndarray, signs: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, each row's loss times its worth; offset last."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weight = worth
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    for _ in range(30):
        inside = signs * (x @ w) < 1
        part, c = x[inside], weight[inside]
        new = np.linalg.solve(ridge + (part * c[:, None]).T @ part, part.T @ (c * signs[inside]))
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and start of the logistic curve that fits labels to margins."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w += np.linalg.solve(hessian, x.T @ (labels - p) - 1e-2 * w)
    return max(float(w[0]), 0.0), float(w[1])


def train_machine(
    toxic: list[str], found: list[float], clean: list[str], landmarks: int = 300, cost: float = 2_000.0
) -> tuple[np.ndarray, float]:
    """Subsequence weights and offset of the machine that tells toxic from clean words.

    ``found`` has the number of texts with each toxic word, which is what the word counts for.
    """
    chosen = word_vectors(toxic[: landmarks // 2] + clean[: landmarks // 2])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6
    root = vectors[:, kept] / np.sqrt(values[kept])
    words = toxic + clean
    # Whole vectors are long, so only some words have them at a time.
    parts = [word_vectors(words[low : low + 256]) @ chosen.T for low in range(0, len(words), 256)]
    features = np.vstack(parts) @ root
    worth = np.append(np.array(found) / np.sum(found), np.full(len(clean), 1 / len(clean))) * cost
    w = _machine(features, np.repeat([1.0, -1.0], [len(toxic), len(clean)]), worth)
    return (chosen.T @ (root @ w[:-1])).astype(np.float32), float(w[-1])


def _fit_words(words: DataFrame, share: float, max_toxic: int, max_clean: int, rounds: int) -> SubsequenceModel | None:
    """The machine for ``words`` (word, toxic, texts), or None if none is tied to toxic texts.

    ``toxic`` and ``texts`` are the numbers of toxic and of all texts with the word, and ``share`` is the
    share of toxic texts.
    """
    # How far the toxic texts with a word exceed what its frequency alone would give, in deviations.
    excess = (F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * F.lit(share * (1 - share)) + 0.5)
    tied = words.filter((excess > 3.3) & (F.col("toxic") > 0.8 * F.col("texts"))).orderBy(excess.desc(), "word")
    toxic = tied.limit(max_toxic).toPandas()
    others = words.filter(F.col("toxic") < F.col("texts") * (1 + share) / 2)
    clean = {r["word"] for r in others.orderBy(F.col("texts").desc(), "word").limit(max_clean).collect()}
    if toxic.empty or not clean:
        return None
    for _ in range(rounds):
        model = SubsequenceModel(*train_machine(toxic["word"].tolist(), toxic["toxic"].tolist(), sorted(clean)))
        # The clean words that look most toxic to this machine train the next one as well.
        close = with_text_columns(others, "word", "margin double", model.column).orderBy(F.desc("margin"), "word")
        clean |= {r["word"] for r in close.limit(max_clean).collect()}
    return model


def _word_counts(texts: DataFrame, word: Column, name: str) -> DataFrame:
    """The toxic and all ``texts`` (label) with each word that ``word`` gives for them."""
    counts = texts.select("label", word.alias("word")).groupBy("word")
    return stored(counts.agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")), name)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_toxic: int = 400, max_clean: int = 1_000,
    rounds: int = 4,
) -> SubsequenceModel:
    """Fit on ``labels`` (doc_id, toxic) and the texts of ``documents`` (doc_id, text).

    Words of at most about ``max_rows`` labelled texts are counted on the cluster. The ``max_toxic``
    words most tied to toxic texts train the machine with the ``max_clean`` most frequent other words
    and, in each further round, as many of those that the last machine found most toxic. If it misses
    toxic texts, their phrases of two words train a second machine in the same way.
    Where nothing can be learned every text scores the share of toxic labels, or 0 without labels.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).dropna()
    sample = bounded_sample(known, "doc_id", max_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    limits = (max_toxic, max_clean, rounds)

    spelt = with_text_columns(texts, "text", "spelt array<string>", lambda column: [_joined_words(column)])
    word = F.filter(F.array_union(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"), "spelt"), lambda w: F.length(w).between(3, LONGEST))
    model = _fit_words(_word_counts(spelt, F.explode(word), "toxicity-words"), share, *limits)
    model = model or SubsequenceModel(np.zeros(SIZE, np.float32), -1.0)

    seen = with_text_columns(texts, "text", "margin double", model.column)
    rows = seen.select("label", "margin").toPandas()
    missed = int(((rows["label"] == 1) & (rows["margin"] < 0)).sum())
    if missed:
        left = seen.filter("label = 0 or margin < 0")
        pairs = with_text_columns(left, "text", "pairs array<string>", lambda column: [_joined_words(column, PHRASE, LONGEST)])
        counts = _word_counts(pairs, F.explode("pairs"), "toxicity-phrases")
        model.phrases = _fit_words(counts, missed / (missed + int((rows["label"] == 0).sum())), *limits)
        if model.phrases:
            rows = with_text_columns(texts, "text", "margin double", model.column).select("label", "margin").toPandas()
    if model.phrases or model.weights.any():
        model.slope, model.start = _curve(rows["margin"].to_numpy(), rows["label"].to_numpy())
    else:
        share = min(max(share, 1e-9), 1 - 1e-9)
        model.slope, model.start = 0.0, float(np.log(share / (1 - share)))
    return model


def with_toxicity(documents: DataFrame, model: SubsequenceModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the probability (0 to 1) that a text is toxic.

    Every row is kept. Null and empty texts are scored as texts without a toxic word.
    """
    return with_text_columns(documents, text, "score double", lambda column: [pa.array(model.predict(column))])
