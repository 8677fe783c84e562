"""DuckDB statements stating the results of the ingest and topic-movement jobs."""

from __future__ import annotations

from feedforge.plans.sql_text import customer_key, messages, utf8_text

ROLLED_TEXT = f"""
SELECT {utf8_text("value")} AS text FROM {messages("sentence_feed")} WHERE value IS NOT NULL
"""

STAGED_CUSTOMER_MESSAGES = f"""
SELECT encode({customer_key(f"string_split({utf8_text('value')}, ',')[1]")}) AS key, value
FROM {messages("customer_feed")} WHERE value IS NOT NULL
"""

RATING_LINES_AS_MESSAGES = "SELECT NULL::BLOB AS key, encode(line) AS value FROM rating_lines"

_INT = "^([+-]?[0-9]+)([.][0-9]*)?$"


def _int_cell(p: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({p}, '([+-]?[0-9]+)([.][0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({p}, '{_INT}', 1) AS INTEGER) END"
    )


TYPED_RATINGS = f"""
SELECT {_int_cell("p[1]")} AS userid, {_int_cell("p[2]")} AS movieid, {_int_cell("p[3]")} AS rating,
       {_int_cell("p[4]")} AS ts
FROM (SELECT string_split(line, ',') AS p FROM rating_lines)
"""

RATINGS_PER_MOVIE = f"""
SELECT movieid, count(*) AS ratings FROM ({TYPED_RATINGS}) WHERE movieid IS NOT NULL AND rating IS NOT NULL GROUP BY movieid
"""

FEED_MESSAGES = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", ts, key, value
FROM (SELECT * FROM customer_feed UNION ALL SELECT * FROM account_feed)
"""
