"""Building blocks for the DuckDB statements that state what the feed queries return.

DuckDB shows a BLOB as text with every non-printable or non-ASCII byte written ``\\xHH``.
Splitting that text into tokens - a well-formed UTF-8 sequence, a maximal ill-formed prefix of
one, a single byte, or a printable character - and decoding each token, with U+FFFD for the
ones that do not decode, gives the same text as UTF-8 decoding with replacement.
"""

from __future__ import annotations

_CONT = r"\\x[89AB][0-9A-F]"
_LEAD2 = r"\\x(?:C[2-9A-F]|D[0-9A-F])" + _CONT
_PREFIX3 = r"(?:\\xE0\\x[AB][0-9A-F]|\\xE[1-9A-CEF]" + _CONT + r"|\\xED\\x[89][0-9A-F])"
_PREFIX4 = r"(?:\\xF0\\x(?:9[0-9A-F]|[AB][0-9A-F])|\\xF[1-3]" + _CONT + r"|\\xF4\\x8[0-9A-F])"
UTF8_TOKEN = "|".join(
    [_PREFIX4 + _CONT + _CONT, _PREFIX3 + _CONT, _LEAD2, _PREFIX4 + _CONT, _PREFIX4, _PREFIX3, r"\\x[0-9A-F]{2}", "."]
)


def utf8_text(blob_expr: str) -> str:
    """SQL text of a BLOB decoded as UTF-8, invalid sequences as U+FFFD, NULL kept."""
    return (
        f"array_to_string(list_transform(regexp_extract_all(({blob_expr})::VARCHAR, '{UTF8_TOKEN}'), "
        "lambda t: coalesce(try(decode(t::BLOB)), '�')), '')"
    )


def messages(table: str, columns: str = '*') -> str:
    """One row per (topic, partition, offset) of a topic table."""
    return f'(SELECT DISTINCT ON (topic, "partition", "offset") {columns} FROM {table})'


def split_parts(table: str) -> str:
    """Messages of a topic table with their decoded payload split on every comma."""
    return (
        f'(SELECT topic, "partition", "offset", ts, value, string_split({utf8_text("value")}, \',\') AS parts '
        f"FROM {messages(table)})"
    )


def customer_key(field: str) -> str:
    """SQL text of a customer key: prefix stripped from an id of two or more characters, no spaces."""
    return f"replace(CASE WHEN length({field}) >= 2 THEN substr({field}, 3) ELSE {field} END, ' ', '')"


def strip_prefix(field: str) -> str:
    """SQL text of an id without its first two characters when it has at least two."""
    return f"CASE WHEN length({field}) >= 2 THEN substr({field}, 3) ELSE {field} END"
