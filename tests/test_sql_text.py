"""The DuckDB UTF-8 repair used by the SQL statements agrees with Python's decoder."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from feedforge.plans.sql_text import utf8_text

_CON = duckdb.connect()
_SQL = "SELECT " + utf8_text("?::BLOB")

# Made-up byte strings, chosen to hit lead and continuation bytes, surrogates, overlongs and ASCII.
_PIECES = [0x41, 0x2C, 0x5C, 0x0A, 0x78, 0x80, 0x8F, 0x9F, 0xA0, 0xBF, 0xC0, 0xC2, 0xC3, 0xE0, 0xE2, 0xED, 0xF0, 0xF4, 0xFF]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(_PIECES), max_size=10))
def test_repair_matches_python(values):
    raw = bytes(values)
    assert _CON.execute(_SQL, [raw]).fetchone()[0] == raw.decode("utf-8", "replace")


def test_null_stays_null():
    assert _CON.execute(_SQL, [None]).fetchone()[0] is None
