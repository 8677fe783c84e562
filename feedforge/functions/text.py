"""Column expressions for text payloads: decoding, splitting, id cleaning and word splitting.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_INT = 2147483647

# Pieces of text between runs of white space, as a general-purpose word splitter does it:
# Unicode white space plus the four ASCII information separators.
WHITESPACE_RUN = "(?U)[\\s\\x1c-\\x1f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value) -> Column:
    """Bytes to text; every invalid UTF-8 sequence becomes U+FFFD, a NULL stays NULL."""
    return F.make_valid_utf8(_col(value).cast("string"))


def literal_regex(sep: str) -> str:
    """A Java regex matching ``sep`` literally (``split`` takes a pattern)."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_all(text, sep: str = ",") -> Column:
    """Split on every occurrence of ``sep``; empty pieces, trailing ones included, are kept."""
    return F.split(_col(text), literal_regex(sep), -1)


def strip_prefix(c, n: int = 2) -> Column:
    """Drop the first ``n`` characters of an id that has at least ``n``; shorter ids stay."""
    c = _col(c)
    return F.when(F.length(c) >= n, F.substring(c, n + 1, MAX_INT)).otherwise(c)


def remove_spaces(c) -> Column:
    """Remove every U+0020; tabs and other white space stay."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def customer_key(raw_id) -> Column:
    """The join key of a customer id: prefix stripped first, then spaces removed."""
    return remove_spaces(strip_prefix(raw_id))


def split_words(text) -> Column:
    """Split at single spaces the way ``String.split(" ")`` does.

    Leading and inner empty words are kept and trailing ones dropped; ``""`` gives one empty word
    and a non-empty text of spaces only gives none.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t.isNull(), F.lit(None))
        .when((F.length(t) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_words_nonempty(text) -> Column:
    """The non-empty pieces of a text split at single spaces."""
    return F.array_remove(F.split(_col(text), " ", -1), "")


def whitespace_words(text) -> Column:
    """Pieces of text between runs of white space, without empty pieces."""
    return F.array_remove(F.split(_col(text), WHITESPACE_RUN, -1), "")


def int_on_read(part) -> Column:
    """Type a text cell as INT the way a delimited warehouse table does on read.

    Only an optional sign, digits and an optional dot with digits qualify; the value is the integer
    part (truncated toward zero) and NULL outside the 32-bit range. Anything else, spaces and
    carriage returns included, is NULL.
    """
    p = _col(part)
    pattern = "^([+-]?[0-9]+)([.][0-9]*)?\\z"
    return F.when(p.rlike(pattern), F.regexp_extract(p, pattern, 1).try_cast("int"))
