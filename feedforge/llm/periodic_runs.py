"""Repeating stretches of words, found by internal pattern matching, and texts without the repeats.

Every text is cut into blocks of 2, 4, 8, ... words. A run whose period is about a block's length
holds a block that comes again one period later. Where a block comes next is a range successor
query on a wavelet tree over the suffix array; a block that itself repeats comes in progressions, and
the ends of two progressions give the period. All texts of an Arrow batch are searched together
with NumPy, about 100 bytes a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedforge.llm.tables import with_text_columns
from feedforge.llm.words import numbered_words

SCHEMA = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Successor:
    """A wavelet tree over a permutation of 0 to n - 1: the next larger value within a range."""

    def __init__(self, values: np.ndarray):
        self.levels = []  # (bit, zeros before each place, all zeros), highest bit first
        self.size = len(values)
        for bit in reversed(range(max(1, int(self.size - 1).bit_length()))):
            ones = (values >> bit) & 1 == 1
            zeros = np.zeros(self.size + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def next(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` in places ``low`` to ``high``, or -1."""
        smaller = np.zeros(len(low), np.int64)
        start, end = low.copy(), high.copy()
        for bit, zeros, all_zeros in self.levels:
            one = (least >> bit) & 1 == 1
            z_start, z_end = zeros[start], zeros[end]
            smaller += np.where(one, z_end - z_start, 0)
            start = np.where(one, all_zeros + start - z_start, z_start)
            end = np.where(one, all_zeros + end - z_end, z_end)
        found = (least < self.size) & (smaller < high - low)
        start, end, value = low.copy(), high.copy(), np.zeros(len(low), np.int64)
        for bit, zeros, all_zeros in self.levels:
            z_start, z_end = zeros[start], zeros[end]
            one = smaller >= z_end - z_start
            smaller -= np.where(one, z_end - z_start, 0)
            value |= one.astype(np.int64) << bit
            start = np.where(one, all_zeros + start - z_start, z_start)
            end = np.where(one, all_zeros + end - z_end, z_end)
        return np.where(found, value, -1)


class _Blocks:
    """The order of all stretches of 1, 2, 4, ... words, up to the length at which none comes twice.

    ``ranks[k][i]`` is the place of the first suffix that starts with the same 2**k words as i does.
    """

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        n = len(words)
        key = texts * (int(words.max(initial=0)) + 1) + words
        active, base = np.arange(n), np.zeros(n, np.int64)
        rank = np.zeros(n, np.int32)
        self.ranks, self.repeated = [], []  # repeated[k]: places whose 2**k words come again, and how often
        while len(active):
            order = np.argsort(key, kind="stable")
            active, key, base = active[order], key[order], base[order]
            index = np.arange(len(active))
            new, outer = np.ones(len(active), bool), np.ones(len(active), bool)
            new[1:], outer[1:] = key[1:] != key[:-1], base[1:] != base[:-1]
            heads = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            rank = rank.copy()
            rank[active] = base + heads[group] - np.maximum.accumulate(np.where(outer, index, 0))
            self.ranks.append(rank)
            times = np.diff(np.append(heads, len(active)))[group]
            active, times = active[times > 1], times[times > 1]
            self.repeated.append((active, times))
            after = active + (1 << (len(self.ranks) - 1))
            base = rank[active].astype(np.int64)
            # A text that ends here meets the next one's first word, which no other place does.
            key = base * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)

    def same_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        a, b, first = a.copy(), b.copy(), a
        for k in reversed(range(len(self.ranks))):
            rank, last = self.ranks[k], len(self.ranks[k]) - 1
            step = ((a <= last) & (b <= last) & (rank[np.minimum(a, last)] == rank[np.minimum(b, last)])).astype(np.int64) << k
            a, b = a + step, b + step
        return a - first

    def same_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``."""
        a, b, first = a.copy(), b.copy(), a
        for k in reversed(range(len(self.ranks))):
            rank, size = self.ranks[k], 1 << k
            inside = (a >= size) & (b >= size)
            step = (inside & (rank[np.maximum(a - size, 0)] == rank[np.maximum(b - size, 0)])).astype(np.int64) << k
            a, b = a - step, b - step
        return first - a


def _candidates(blocks: _Blocks, smallest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period): every run of three periods or more holds such a place with its period."""
    places, _ = blocks.repeated[smallest]
    suffixes = places[np.argsort(blocks.ranks[-1][places])]
    order, by_place = blocks.ranks[-1][suffixes], np.sort(places)
    tree = _Successor(np.searchsorted(by_place, suffixes))

    def following(low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        value = tree.next(low, high, np.searchsorted(by_place, least))
        return np.where(value < 0, np.iinfo(np.int64).max >> 1, by_place[value])

    none = np.zeros(0, np.int64)
    found = [(none, none)]
    for k in range(smallest, len(blocks.repeated)):
        size = 1 << k
        at, times = blocks.repeated[k]
        aligned = at % size == 0
        at, times = at[aligned], times[aligned]
        if not len(at):
            continue
        low = np.searchsorted(order, blocks.ranks[k][at])
        high = low + times
        if k == smallest:
            near = following(low, high, at + 1)
            found.append((at[near - at <= size], (near - at)[near - at <= size]))
        first = following(low, high, at + size)
        inside = first - at < 2 * size
        at, low, high, first = at[inside], low[inside], high[inside], first[inside]
        second = following(low, high, first + 1)
        step = second - first
        periodic = 2 * step <= size
        found.append((at, first - at))
        other = ~periodic & (second - at < 2 * size)
        found.append((at[other], (second - at)[other]))
        at, first, step = at[periodic], first[periodic], step[periodic]
        right = first + blocks.same_after(first, first + step) - at - blocks.same_after(at, at + step)
        left = first - blocks.same_before(first, first + step) - at + blocks.same_before(at, at + step)
        found += [(at[right > 0], right[right > 0]), (at[left > 0], left[left > 0])]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def repeating_runs(words: np.ndarray, texts: np.ndarray, least_words: int = 24, least_periods: int = 3) -> np.ndarray:
    """All runs as rows of (start, end, period), by start, then period.

    ``words`` has the words as numbers and ``texts`` the ascending number of each one's text. A run is
    a longest stretch with a smallest period, of ``least_words`` (2 or more) words and
    ``least_periods`` (3 or more) periods.
    """
    smallest = ((least_words + 1) // 3).bit_length() - 1
    blocks = _Blocks(words, texts)
    if len(blocks.repeated) <= smallest or not len(blocks.repeated[smallest][0]):
        return np.zeros((0, 3), np.int64)
    at, period = _candidates(blocks, smallest)
    inside = at + period < len(words)
    at, period = at[inside], period[inside]
    start = at - blocks.same_before(at, at + period)
    end = at + period + blocks.same_after(at, at + period)
    long = end - start >= np.maximum(least_words, least_periods * period)
    runs = np.unique(np.stack([start[long], end[long], period[long]], axis=1), axis=0)
    smallest_period = np.ones(len(runs), bool)  # multiples of a run's period come after it
    smallest_period[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest_period]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _columns(column: pa.Array, least_words: int, least_periods: int) -> list[pa.Array]:
    words, row, numbers = numbered_words(column)
    counts = np.bincount(row, minlength=len(column))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    runs = repeating_runs(numbers, row, least_words, least_periods)
    start, end, period = runs.T
    text = row[start] if len(runs) else np.zeros(0, np.int64)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.cumsum(repeats)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(column)))])
    collapsed = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
    made = pa.StructArray.from_arrays(
        [pa.array(start - offsets[text]), pa.array(end - start), pa.array(period)], fields=list(_RUN))
    places = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(column)))])
    return [pa.ListArray.from_arrays(pa.array(places, pa.int32()), made), pc.binary_join(collapsed, " ")]


def with_repeating_runs(df: DataFrame, text: str = "text", least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """``df`` with ``runs``, the repeating stretches of each text, and ``collapsed``, the text without repeats.

    Words are runs of characters other than ASCII white space, numbered from 0; case counts. Of each run,
    ``collapsed`` keeps the first period; its words are joined by one space. Null, empty and blank texts
    have no runs and an empty ``collapsed``. Rows are independent: repeated ones get equal results.
    Columns named runs or collapsed are replaced, all others pass through.
    """
    return with_text_columns(df, text, SCHEMA, lambda column: _columns(column, least_words, least_periods))
