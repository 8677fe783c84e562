"""The words of whole Arrow text columns, split and numbered without Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def numbered_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of a text column in order, the row of each, and a number that equal words share.

    A word is a run of characters other than ASCII white space; case counts.
    """
    split = pc.ascii_split_whitespace(column.cast(pa.string()))
    words, row = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    words, row = words.filter(real), row.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
    return words, row, words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
