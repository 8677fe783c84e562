"""Words and word shingles of whole Arrow text columns as 64-bit hashes, without Python strings.

A word is a run of bytes other than ASCII white space (space, tab, line feed to carriage return);
A-Z count as a-z. All work is on NumPy arrays over the column's UTF-8 buffer, in blocks, so
memory stays bounded for texts of any length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = [9, 10, 11, 12, 13, 32]
BLOCK = 1 << 15  # bytes hashed at once: the working arrays stay in the processor's cache

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[SPACES] = False
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _BACK = _powers(_BASE), _powers(_INVERSE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each value's bits spread over the whole 64-bit range (one to one)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset at which each row starts (one more at the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.type != pa.large_string():
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


class Words(NamedTuple):
    """All words of a text column in row order; ``rows`` has each row's first word, and one more at the end."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words_of(column: pa.Array) -> Words:
    """The column's words with their hashes and byte positions in ``text_buffer(column)``."""
    data, rows = text_buffer(column)
    hashes, begins, stops = [], [], []
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK]
        inside = _IN_WORD[part]
        cuts = rows[np.searchsorted(rows, low) : np.searchsorted(rows, low + len(part))] - low
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[cuts] = inside[cuts]
        ends[:-1] &= ~inside[1:]
        cuts = cuts[cuts > 0] - 1
        ends[cuts] = inside[cuts]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        if not len(starts):
            continue
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _POWER[: len(part)], out=sums[1:])
        found = (sums[ends] - sums[starts]) * _BACK[starts]
        if starts[0] == 0 and low and _IN_WORD[data[low - 1]] and low != rows[np.searchsorted(rows, low)]:
            # The first piece continues a word of an earlier block: add it to that word's hash.
            shift = pow(_BASE, low - int(begins[-1][-1]), 1 << 64)
            hashes[-1][-1] = (int(hashes[-1][-1]) + int(found[0]) * shift) % (1 << 64)
            stops[-1][-1] = ends[0] + low
            found, starts, ends = found[1:], starts[1:], ends[1:]
        if len(found):
            hashes.append(found)
            begins.append(starts + low)
            stops.append(ends + low)
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(rows), np.int64), *[np.zeros(0, np.int64)] * 2)
    begins = np.concatenate(begins)
    return Words(mixed(np.concatenate(hashes)), np.searchsorted(begins, rows), begins, np.concatenate(stops))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of a text's runs of ``size`` words in order; of fewer words, the whole text as one."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total + words[k : len(words) - size + 1 + k]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(31)
    return mixed(total)


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct shingles in ascending order."""
    return np.unique(shingles(words, size))
