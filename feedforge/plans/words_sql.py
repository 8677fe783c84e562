"""DuckDB statements stating the results of the word jobs over the sentence topic."""

from __future__ import annotations

from feedforge.plans.sql_text import messages, utf8_text

_TEXTS = f"""(SELECT topic, "partition", "offset", ts, {utf8_text("value")} AS text
             FROM {messages("sentence_feed")} WHERE value IS NOT NULL)"""


def _java_split(t: str) -> str:
    """Words of a split at single spaces keeping leading and inner empty words."""
    return (
        f"CASE WHEN {t} IS NULL THEN NULL WHEN length({t}) > 0 AND rtrim({t}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({t}, ' '), ' ') END"
    )


def _nonempty_split(t: str) -> str:
    return f"list_filter(string_split({t}, ' '), lambda w: w <> '')"


_TOKENS = f"""(SELECT topic, "partition", "offset", ts, unnest(w) AS word,
                      CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos
               FROM (SELECT *, {_java_split("text")} AS w FROM {_TEXTS}))"""
_NONEMPTY = f"""(SELECT topic, "partition", "offset", ts, unnest(w) AS word,
                        CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos
                 FROM (SELECT *, {_nonempty_split("text")} AS w FROM {_TEXTS}))"""

SENTENCE_TOKENS = f'SELECT "partition", "offset", pos, word FROM {_TOKENS}'

SENTENCE_NONEMPTY_TOKENS = f'SELECT "partition", "offset", pos, word FROM {_NONEMPTY}'

WORD_TOTALS = f"SELECT word, count(*) AS count FROM {_NONEMPTY} GROUP BY word"

WORD_RUNNING_COUNTS = f"""
SELECT "partition", "offset", pos, word,
       row_number() OVER (PARTITION BY word ORDER BY ts, "partition", "offset", pos) AS count
FROM {_TOKENS}
"""

REQUEST_WORD_SUMS = f"""
WITH totals AS (SELECT word, count(*) AS n FROM {_TOKENS} GROUP BY word),
req AS (SELECT request_id, unnest({_java_split("args")}) AS word FROM word_requests)
SELECT r.request_id, coalesce(sum(t.n), 0)::BIGINT AS total
FROM word_requests r LEFT JOIN req q ON q.request_id = r.request_id LEFT JOIN totals t ON t.word = q.word
GROUP BY r.request_id
"""

REQUEST_WORD_LOOKUPS = f"""
WITH totals AS (SELECT word, count(*) AS n FROM {_NONEMPTY} GROUP BY word),
req AS (SELECT request_id, unnest(w) AS word, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos
        FROM (SELECT request_id, {_nonempty_split("args")} AS w FROM word_requests))
SELECT q.request_id, q.pos, q.word, t.n AS count FROM req q JOIN totals t ON t.word = q.word
"""

_WS = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

KEYWORD_MESSAGES = f"""
SELECT "partition", "offset", value
FROM (SELECT *, {utf8_text("value")} AS text FROM {messages("sentence_feed")} WHERE value IS NOT NULL)
WHERE len(list_intersect(regexp_split_to_array(lower(text), '{_WS}'),
      ['datahub', 'streamlet', 'flowbus', 'logwright', 'tablestack', 'quickmap',
       'pipeyard', 'meshcast', 'rowforge', 'cellvault', 'queuenet', 'quillpost'])) > 0
"""

REPLAYED_TEXT = f"""
SELECT "partition", "offset", {utf8_text("value")} AS text FROM {messages("sentence_feed")}
"""
