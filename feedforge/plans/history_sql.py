"""DuckDB statements stating the results of the history, reconciliation, trend and log reports."""

from __future__ import annotations

from feedforge.plans.reshape_sql import DECODED_FRAMED_RECORDS
from feedforge.plans.sql_text import customer_key, messages, split_parts, strip_prefix, utf8_text
from feedforge.plans.words import TRACKED_KEYWORDS

_ORDER = 'ts, "partition", "offset"'
_CUSTOMERS = f"""(SELECT *, {customer_key("parts[1]")} AS customer_key,
    list_concat([{strip_prefix("parts[1]")}], parts[2:89]) AS fields
    FROM {split_parts("customer_feed")} WHERE len(parts) >= 89)"""
_ACCOUNTS = f"""(SELECT *, replace(parts[3], ' ', '') AS customer_key FROM {split_parts("account_feed")} WHERE len(parts) >= 63)"""


def _latest_names(subject: str) -> str:
    return f"""(SELECT CAST(json_extract_string(max_by(definition, version), '$.fields[*].name') AS VARCHAR[])
                FROM schema_registry WHERE subject = '{subject}')"""


CUSTOMER_VERSIONS = f"""
WITH beside AS (SELECT *, lag(fields) OVER (PARTITION BY customer_key ORDER BY {_ORDER}) AS before FROM {_CUSTOMERS}),
versions AS (SELECT * FROM beside WHERE before IS NULL OR before <> fields),
names AS (SELECT {_latest_names("customer-raw")} AS names)
SELECT customer_key, CAST(row_number() OVER w AS INTEGER) AS version, "partition", "offset", ts AS valid_from,
       lead(ts) OVER w AS valid_to,
       CASE WHEN before IS NULL THEN [] ELSE
            list_transform(list_filter(range(1, 90), lambda i: fields[i] <> before[i]), lambda i: names[i]) END AS changed,
       fields
FROM versions, names WINDOW w AS (PARTITION BY customer_key ORDER BY {_ORDER})
"""

PERIOD_BALANCES = f"""
WITH deliveries AS (SELECT topic, "partition", "offset", count(*) AS n FROM account_feed GROUP BY ALL),
rows AS (SELECT parts[1] AS account_no, parts[2] AS period, arg_min(parts[7], ({_ORDER})) AS balance, count(*) AS messages,
                CAST(sum(n - 1) AS BIGINT) AS redeliveries
         FROM {_ACCOUNTS} JOIN deliveries USING (topic, "partition", "offset") GROUP BY ALL)
SELECT account_no, period, balance, lag(balance) OVER (PARTITION BY account_no ORDER BY period) AS previous_balance, messages, redeliveries
FROM rows
"""

LATE_ACCOUNTS = f"""
WITH last AS (SELECT * FROM {_CUSTOMERS} QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1),
first AS (SELECT * FROM {_ACCOUNTS} QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY {_ORDER}) = 1)
SELECT customer_key, last.parts[48] AS route, last."partition", last."offset", first.parts[1] AS account_no, first.parts[2] AS account_period
FROM last JOIN first USING (customer_key) WHERE last.parts[48] IN ('P', 'C') AND first.ts > last.ts
"""

RECONCILED_ACCOUNTS = f"""
WITH feed AS (SELECT customer_key, parts[1] AS account_no, arg_max(parts[7], (parts[2], {_ORDER})) AS balance FROM {_ACCOUNTS} GROUP BY ALL),
f AS (SELECT customer_key, count(*) AS accounts,
             sum(CASE WHEN regexp_full_match(balance, '-?[0-9]{{1,16}}[.][0-9]{{2}}') THEN balance::DECIMAL(28,2) ELSE 0 END) AS total
      FROM feed GROUP BY ALL),
t AS (SELECT customer_no AS customer_key, count(*) AS accounts, sum(coalesce(balance, 0)) AS total FROM account_master GROUP BY ALL)
SELECT coalesce(t.customer_key, f.customer_key) AS customer_key, coalesce(t.accounts, 0) AS table_accounts, coalesce(f.accounts, 0) AS feed_accounts,
       coalesce(t.total, 0)::DECIMAL(28,2) AS table_balance, coalesce(f.total, 0)::DECIMAL(28,2) AS feed_balance
FROM t FULL JOIN f ON t.customer_key = f.customer_key
"""

KEYWORD_TRENDS = f"""
WITH words AS (SELECT "partition", "offset", date_trunc('hour', ts) AS hour,
                      unnest(regexp_split_to_array(lower({utf8_text("value")}), '[ \\t\\n\\r\\f\\x0B]+')) AS keyword
               FROM {messages("sentence_feed")} WHERE value IS NOT NULL)
SELECT hour, keyword, count(DISTINCT ("partition", "offset")) AS messages, count(*) AS mentions
FROM words WHERE keyword IN ({", ".join(f"'{k}'" for k in TRACKED_KEYWORDS)}) GROUP BY ALL
"""

LOG_LEVEL_COUNTS = r"""
WITH words AS (SELECT list_filter(regexp_split_to_array(line, '[ \t\r]+'), lambda w: w <> '') AS w FROM log_lines),
fields AS (SELECT w, CASE WHEN regexp_full_match(w[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z')
                          THEN try_cast(replace(w[1][1:19], 'T', ' ') AS TIMESTAMP) END AS said_at FROM words),
good AS (SELECT *, said_at IS NOT NULL AND coalesce(regexp_full_match(w[3], '[^\[\]]+\[[0-9]+\]:'), false)
                   AND coalesce(regexp_full_match(w[4], '[A-Z]+'), false) AS ok FROM fields)
SELECT CASE WHEN ok THEN w[2] END AS host, CASE WHEN ok THEN split_part(w[3], '[', 1) END AS service, CASE WHEN ok THEN w[4] END AS level,
       CASE WHEN ok THEN date_trunc('hour', said_at) END AS hour, count(*) AS messages
FROM good GROUP BY ALL
"""

CURRENT_CUSTOMERS = f"""
WITH d AS (SELECT * FROM ({DECODED_FRAMED_RECORDS}) WHERE status = 'ok'),
sent AS (SELECT DISTINCT topic, "partition", "offset", ts FROM routed_feed),
own AS (SELECT schema_id, CAST(json_extract_string(definition, '$.fields[*].name') AS VARCHAR[]) AS own FROM schema_registry
        WHERE subject = 'customer-joined'),
latest AS (SELECT {_latest_names("customer-joined")} AS latest),
rows AS (SELECT d.*, ts, replace(d.fields[list_position(own, 'customer_id')], ' ', '') AS customer_key,
                list_transform(latest, lambda n: coalesce(d.fields[list_position(own, n)], '')) AS record
         FROM d JOIN own USING (schema_id) JOIN sent USING (topic, "partition", "offset"), latest)
SELECT customer_key, topic, "partition", "offset", record AS fields FROM rows
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY ts DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
"""

REJECT_REASONS = f"""
SELECT topic, schema_id, status AS reason, count(*) AS messages FROM ({DECODED_FRAMED_RECORDS})
WHERE status <> 'ok' AND topic IN ('routed.p', 'routed.c') GROUP BY ALL
"""

LOG_INCIDENTS = r"""
WITH words AS (SELECT list_filter(regexp_split_to_array(line, '[ \t\r]+'), lambda w: w <> '') AS w FROM log_lines),
errors AS (SELECT w[2] AS host, split_part(w[3], '[', 1) AS service, try_cast(replace(w[1][1:-2], 'T', ' ') AS TIMESTAMP) AS said_at FROM words
           WHERE w[4] = 'ERROR' AND regexp_full_match(w[3], '[^\[\]]+\[[0-9]+\]:')
             AND regexp_full_match(w[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z')),
starts AS (SELECT *, coalesce(said_at - lag(said_at) OVER (PARTITION BY host, service ORDER BY said_at) > INTERVAL 30 MINUTE, true) AS first
           FROM errors WHERE said_at IS NOT NULL),
runs AS (SELECT *, sum(first::INTEGER) OVER (PARTITION BY host, service ORDER BY said_at ROWS UNBOUNDED PRECEDING) AS run FROM starts)
SELECT host, service, min(said_at) AS started, max(said_at) AS ended, count(*) AS errors FROM runs GROUP BY host, service, run
"""
