"""DuckDB statements stating the results of the record encoding and schema jobs."""

from __future__ import annotations

from feedforge.plans.sql_text import split_parts


def _varint_hex(z: str) -> str:
    """Hex text of the varint of a non-negative integer expression below 2**28."""
    return (
        f"CASE WHEN {z} < 128 THEN printf('%02X', {z}) "
        f"WHEN {z} < 16384 THEN printf('%02X%02X', {z} % 128 + 128, {z} // 128) "
        f"WHEN {z} < 2097152 THEN printf('%02X%02X%02X', {z} % 128 + 128, ({z} // 128) % 128 + 128, {z} // 16384) "
        f"ELSE printf('%02X%02X%02X%02X', {z} % 128 + 128, ({z} // 128) % 128 + 128, "
        f"({z} // 16384) % 128 + 128, {z} // 2097152) END"
    )


_BODY_HEX = (
    "array_to_string(list_transform(parts[1:89], lambda f: "
    + _varint_hex("(octet_length(encode(f)) * 2)")
    + " || hex(encode(f))), '')"
)

_VALID_C = f"(SELECT * FROM {split_parts('customer_feed')} WHERE value IS NOT NULL AND len(parts) >= 89)"

ENCODED_CUSTOMER_RECORDS = f"""
SELECT "partition", "offset", unhex({_BODY_HEX}) AS value FROM {_VALID_C}
"""

FRAMED_CUSTOMER_RECORDS = f"""
SELECT "partition", "offset",
       unhex('00' || printf('%08X', (SELECT max_by(schema_id, version) FROM schema_registry
                                      WHERE subject = 'customer-raw')) || {_BODY_HEX}) AS value
FROM {_VALID_C}
"""

LATEST_SCHEMAS = """
SELECT subject, schema_id, version,
       CAST(json_array_length(definition, '$.fields') AS INTEGER) AS n_fields
FROM schema_registry
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version DESC) = 1
"""


def _byte(k: int) -> str:
    """The byte at 0-based position pos + k of the walked value, NULL past its end."""
    return f"CASE WHEN w.pos + {k} < m.n THEN ('0x' || substr(m.h, 2 * (w.pos + {k}) + 1, 2))::INTEGER END"


_NB = (
    "CASE WHEN b0 < 128 THEN 1 WHEN b1 < 128 THEN 2 WHEN b2 < 128 THEN 3 "
    "WHEN b3 < 128 THEN 4 WHEN b4 < 128 THEN 5 END"
)
_Z = " + ".join(f"CASE WHEN nb > {k} THEN (b{k} & 127) << {7 * k} ELSE 0 END" for k in range(5))

# Walk every framed message field by field: read the zig-zag varint length at the current
# position, take that many bytes, check they are UTF-8, move on; the message is ok when all of its
# schema's fields were read and no byte is left over.
DECODED_FRAMED_RECORDS = f"""
WITH RECURSIVE
msg AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
        FROM routed_feed),
reg AS (SELECT schema_id, len(CAST(json_extract_string(definition, '$.fields[*].name') AS VARCHAR[])) AS nf
        FROM schema_registry),
m AS (SELECT topic, "partition", "offset", value, hex(value) AS h, octet_length(value) AS n,
             CASE WHEN octet_length(value) >= 5 THEN
                  CAST(CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648
                            THEN ('0x' || substr(hex(value), 3, 8))::BIGINT - 4294967296
                            ELSE ('0x' || substr(hex(value), 3, 8))::BIGINT END AS INTEGER) END AS schema_id
      FROM msg),
walk AS (
  SELECT m.topic, m."partition", m."offset", 0 AS i, 5 AS pos, []::VARCHAR[] AS vals, true AS ok
  FROM m JOIN reg USING (schema_id) WHERE m.n >= 5 AND substr(m.h, 1, 2) = '00'
  UNION ALL
  SELECT topic, "partition", "offset", i + 1,
         CASE WHEN good THEN pos + nb + len ELSE pos END,
         CASE WHEN good THEN list_append(vals, txt) ELSE vals END, good
  FROM (
    SELECT *, (nb IS NOT NULL AND len >= 0 AND pos + nb + len <= n AND txt IS NOT NULL) AS good
    FROM (
      SELECT *, CASE WHEN nb IS NOT NULL AND len >= 0 AND pos + nb + len <= n
                     THEN try(decode(unhex(substr(h, 2 * (pos + nb) + 1, 2 * len)))) END AS txt
      FROM (SELECT *, CASE WHEN z % 2 = 0 THEN z // 2 ELSE -(z // 2) - 1 END AS len
            FROM (SELECT *, {_Z} AS z
                  FROM (SELECT *, {_NB} AS nb
                        FROM (SELECT w.*, m.h, m.n, r.nf, {", ".join(f"{_byte(k)} AS b{k}" for k in range(5))}
                              FROM walk w
                              JOIN m USING (topic, "partition", "offset")
                              JOIN reg r ON r.schema_id = m.schema_id
                              WHERE w.ok AND w.i < r.nf))))))
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY i DESC) = 1)
SELECT m.topic, m."partition", m."offset", m.schema_id,
       CASE WHEN m.value IS NULL THEN 'null'
            WHEN m.n < 5 OR substr(m.h, 1, 2) <> '00' THEN 'bad_header'
            WHEN r.nf IS NULL THEN 'unknown_schema'
            WHEN l.ok AND l.i = r.nf AND l.pos = m.n THEN 'ok'
            ELSE 'malformed' END AS status,
       CASE WHEN m.n >= 5 AND substr(m.h, 1, 2) = '00' AND r.nf IS NOT NULL AND l.ok AND l.i = r.nf
                 AND l.pos = m.n THEN l.vals END AS fields
FROM m LEFT JOIN reg r ON r.schema_id = m.schema_id
LEFT JOIN last l ON l.topic = m.topic AND l."partition" = m."partition" AND l."offset" = m."offset"
"""

_LATEST_NAMES = """(SELECT subject, CAST(json_extract_string(definition, '$.fields[*].name') AS VARCHAR[]) AS names
                    FROM schema_registry
                    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version DESC) = 1)"""
_SCHEMA_NAMES = """(SELECT schema_id, CAST(json_extract_string(definition, '$.fields[*].name') AS VARCHAR[]) AS names
                    FROM schema_registry)"""

CONFORMED_PERSON_RECORDS = f"""
SELECT d."partition", d."offset",
       list_transform(t.names, lambda f: CASE WHEN f = 'workflow_code' THEN 'ABC'
                                              ELSE coalesce(d.fields[list_position(s.names, f)], '') END) AS fields
FROM ({DECODED_FRAMED_RECORDS}) d
JOIN {_SCHEMA_NAMES} s ON s.schema_id = d.schema_id
CROSS JOIN (SELECT names FROM {_LATEST_NAMES} WHERE subject = 'target-p') t
WHERE d.topic = 'routed.p' AND d.status = 'ok'
"""


def _reshaped(source_topic: str, subject: str) -> str:
    return f"""
SELECT d."partition", d."offset", unhex('06414243' || repeat('00', len(t.names) - 1)) AS value
FROM ({DECODED_FRAMED_RECORDS}) d
CROSS JOIN (SELECT names FROM {_LATEST_NAMES} WHERE subject = '{subject}') t
WHERE d.topic = '{source_topic}' AND d.status = 'ok'
"""


RESHAPED_TARGET_P = _reshaped("routed.p", "target-p")
RESHAPED_TARGET_C = _reshaped("routed.c", "target-c")
