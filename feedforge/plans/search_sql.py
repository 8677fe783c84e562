"""The DuckDB statement stating the result of the message search."""

from __future__ import annotations

from feedforge.plans.sql_text import messages, utf8_text

_WORDS = r"list_distinct(regexp_extract_all(nfc_normalize(lower({})), '[\p{{L}}\p{{M}}\p{{N}}]+'))"

NEWEST_MATCHES = f"""
WITH said AS MATERIALIZED (SELECT "partition", "offset", ts, {_WORDS.format(utf8_text("value"))} AS said
                           FROM {messages("sentence_feed")} WHERE value IS NOT NULL),
asked AS (SELECT request_id, {_WORDS.format("args")} AS wanted FROM word_requests)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS INTEGER) AS place,
       "partition", "offset", ts
FROM asked JOIN said ON len(wanted) > 0 AND list_has_all(said, wanted) QUALIFY place <= 10
"""
