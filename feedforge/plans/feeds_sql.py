"""DuckDB statements stating the results of the feed, enrichment and routing queries.

Each constant reads the raw topic tables registered as views under their own names and is
written from the feed rules directly, not from the Spark plans, so tests can compare the two.
"""

from __future__ import annotations

from feedforge.plans.sql_text import customer_key, split_parts, strip_prefix

_C = split_parts("customer_feed")
_A = split_parts("account_feed")

PARSED_CUSTOMER_RECORDS = f"""
SELECT "partition", "offset", CAST(len(parts) AS INTEGER) AS field_count,
       CASE WHEN parts IS NULL THEN NULL ELSE list_transform(range(1, 90), lambda i: parts[i]) END AS fields
FROM {_C}
"""

PARSED_ACCOUNT_RECORDS = f"""
SELECT "partition", "offset", CAST(len(parts) AS INTEGER) AS field_count,
       CASE WHEN parts IS NULL THEN NULL ELSE list_transform(range(1, 64), lambda i: parts[i]) END AS fields
FROM {_A}
"""

CLEANED_CUSTOMER_IDS = f"""
SELECT "partition", "offset", parts[1] AS raw_id, {strip_prefix("parts[1]")} AS customer_id,
       {customer_key("parts[1]")} AS customer_key
FROM {_C} WHERE value IS NOT NULL
"""

CLEANED_ACCOUNT_IDS = f"""
SELECT "partition", "offset", parts[3] AS raw_id, replace(parts[3], ' ', '') AS customer_key
FROM {_A} WHERE value IS NOT NULL AND len(parts) >= 3
"""

_VALID_C = f"""(SELECT *, {customer_key("parts[1]")} AS customer_key FROM {_C}
               WHERE value IS NOT NULL AND len(parts) >= 89)"""
_VALID_A = f"""(SELECT *, replace(parts[3], ' ', '') AS customer_key FROM {_A}
               WHERE value IS NOT NULL AND len(parts) >= 63)"""
_FIRST_A = f"""(SELECT * FROM {_VALID_A}
               QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY ts, "partition", "offset") = 1)"""

FIRST_ACCOUNT_PER_CUSTOMER = f"""
SELECT customer_key, "partition", "offset", parts[1] AS account_no, parts[2] AS period FROM {_FIRST_A}
"""

FIRST_CUSTOMER_PER_KEY = f"""
SELECT customer_key, "partition", "offset", parts[48] AS customer_type, parts[57] AS last_update
FROM {_VALID_C}
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY ts, "partition", "offset") = 1
"""

TYPE_P_CUSTOMERS = f"""
SELECT "partition", "offset" FROM {_VALID_C} WHERE parts[48] = 'P'
"""

ROUTED_ON_TYPE = f"""
SELECT "partition", "offset", parts[48] AS route FROM {_VALID_C} WHERE parts[48] IN ('P', 'C')
"""

ROUTED_ON_CUSTOMER_ID = f"""
SELECT "partition", "offset", {strip_prefix("parts[1]")} AS route FROM {_VALID_C}
WHERE {strip_prefix("parts[1]")} IN ('P', 'C')
"""

ACCOUNT_MESSAGE_COUNTS = f"""
SELECT customer_key, count(*) AS messages, count(DISTINCT parts[1]) AS accounts
FROM {_VALID_A} GROUP BY customer_key
"""

ACCOUNTS_WITHOUT_CUSTOMER = f"""
SELECT customer_key, count(*) AS messages FROM {_VALID_A} a
WHERE NOT EXISTS (SELECT 1 FROM {_VALID_C} c WHERE c.customer_key = a.customer_key)
GROUP BY customer_key
"""

CUSTOMERS_WITH_FIRST_ACCOUNT = f"""
SELECT c.customer_key, c."partition", c."offset", a.parts[1] AS account_no, a.parts[2] AS period
FROM {_VALID_C} c LEFT JOIN {_FIRST_A} a ON a.customer_key = c.customer_key
"""

CUSTOMERS_AS_OF_ARRIVAL = f"""
SELECT c.customer_key, c."partition", c."offset",
       coalesce((SELECT a.parts[1] FROM {_VALID_A} a WHERE a.customer_key = c.customer_key AND a.ts <= c.ts
                 ORDER BY a.ts, a."partition", a."offset" LIMIT 1), '') AS account_no,
       coalesce((SELECT a.parts[2] FROM {_VALID_A} a WHERE a.customer_key = c.customer_key AND a.ts <= c.ts
                 ORDER BY a.ts, a."partition", a."offset" LIMIT 1), '') AS period
FROM {_VALID_C} c
"""

_NAMES = """(SELECT subject, CAST(json_extract_string(definition, '$.fields[*].name') AS VARCHAR[]) AS names
            FROM schema_registry QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version DESC) = 1)"""


def _merged(target: list[str]) -> str:
    cols = []
    for t in target:
        left = f"c.parts[list_position(ln.names, '{t}')]"
        if t == "customer_id":
            left = strip_prefix(left)
        right = f"CASE WHEN a.customer_key IS NOT NULL THEN a.parts[list_position(rn.names, '{t}')] END"
        cols.append(
            f"coalesce(CASE WHEN list_position(ln.names, '{t}') IS NOT NULL THEN {left} END, "
            f"CASE WHEN list_position(rn.names, '{t}') IS NOT NULL THEN {right} END, '') AS {t}"
        )
    return ",\n       ".join(cols)


MERGED_CUSTOMER_ACCOUNT = f"""
SELECT c."partition", c."offset",
       {_merged(["customer_id", "name_display", "account_no", "period", "status", "workflow_code"])}
FROM {_VALID_C} c LEFT JOIN {_FIRST_A} a ON a.customer_key = c.customer_key
CROSS JOIN (SELECT names FROM {_NAMES} WHERE subject = 'customer-raw') ln
CROSS JOIN (SELECT names FROM {_NAMES} WHERE subject = 'account-raw') rn
"""

ENRICHED_ROUTED_CUSTOMERS = f"""
SELECT c.parts[48] AS route, c.customer_key, c."partition", c."offset", c.parts[14] AS customer_name,
       coalesce(a.parts[1], '') AS account_no, coalesce(a.parts[2], '') AS account_period
FROM {_VALID_C} c LEFT JOIN {_FIRST_A} a ON a.customer_key = c.customer_key
WHERE c.parts[48] IN ('P', 'C')
"""

ROUTE_SUMMARY = f"""
SELECT CASE WHEN c.parts[48] IN ('P', 'C') THEN c.parts[48] END AS route, count(*) AS messages,
       count(*) FILTER (WHERE k.customer_key IS NOT NULL) AS with_account,
       count(*) FILTER (WHERE k.customer_key IS NULL) AS without_account
FROM {_VALID_C} c LEFT JOIN (SELECT DISTINCT customer_key FROM {_VALID_A}) k ON k.customer_key = c.customer_key
GROUP BY 1
"""

ENRICHED_AS_OF_ARRIVAL_ROUTED = f"""
SELECT c.parts[48] AS route, c.customer_key, c."partition", c."offset", c.parts[14] AS customer_name,
       coalesce(a.parts[1], '') AS account_no, coalesce(a.parts[2], '') AS account_period
FROM {_VALID_C} c LEFT JOIN {_FIRST_A} a ON a.customer_key = c.customer_key AND a.ts <= c.ts
WHERE c.parts[48] IN ('P', 'C')
"""

FEED_QUALITY = """
SELECT topic,
       CASE WHEN value IS NULL THEN 'null'
            WHEN len(string_split(value::VARCHAR, ',')) < CASE topic WHEN 'customers.raw' THEN 89 ELSE 63 END THEN 'short'
            WHEN len(string_split(value::VARCHAR, ',')) = CASE topic WHEN 'customers.raw' THEN 89 ELSE 63 END THEN 'exact'
            ELSE 'long' END AS status,
       count(*) AS messages,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM
      (SELECT * FROM customer_feed UNION ALL SELECT * FROM account_feed))
GROUP BY ALL
"""

QUARANTINED_MESSAGES = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_payload' ELSE 'short' END AS reason, value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM
      (SELECT * FROM customer_feed UNION ALL SELECT * FROM account_feed))
WHERE value IS NULL OR len(string_split(value::VARCHAR, ',')) < CASE topic WHEN 'customers.raw' THEN 89 ELSE 63 END
"""

REDELIVERY = """
SELECT topic, sum(n) AS deliveries, count(*) AS messages, count(*) FILTER (WHERE n > 1) AS redelivered
FROM (SELECT topic, "partition", "offset", count(*) AS n FROM
      (SELECT topic, "partition", "offset" FROM customer_feed UNION ALL
       SELECT topic, "partition", "offset" FROM account_feed UNION ALL
       SELECT topic, "partition", "offset" FROM routed_feed UNION ALL
       SELECT topic, "partition", "offset" FROM sentence_feed)
      GROUP BY ALL)
GROUP BY topic
"""

DELIVERIES_PER_PARTITION = """
SELECT topic, "partition", count(DISTINCT "offset") AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset
FROM routed_feed GROUP BY topic, "partition"
"""

ENRICHED_P_AS_TARGET_RECORDS = f"""
SELECT c."partition", c."offset",
       unhex('06414243' || repeat('00', (SELECT len(CAST(json_extract_string(definition, '$.fields[*].name') AS VARCHAR[]))
                                         FROM schema_registry WHERE subject = 'target-p'
                                         ORDER BY version DESC LIMIT 1) - 1)) AS value
FROM {_VALID_C} c WHERE c.parts[48] = 'P'
"""
