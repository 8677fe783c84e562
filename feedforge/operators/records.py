"""Record conversions over whole tables or streams: delimited text and the binary wire formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import binary, text

PARTS = "_parts"
BROADCAST_COUNTS = 1_000_000  # schemas whose field counts go to all tasks, about 20 MB
BROADCAST_LAYOUTS = 50_000  # schemas whose positions of about 130 fields do, about 30 MB


def _names(fields: Sequence[str] | int) -> list[str]:
    return [f"f{i}" for i in range(fields)] if isinstance(fields, int) else list(fields)


def split_payload(df: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Add ``_parts`` (the decoded payload split on every ``sep``) and ``field_count``.

    Payload bytes are decoded as UTF-8 with invalid sequences replaced by U+FFFD. Nothing is
    trimmed and quotes are ordinary characters. A NULL payload gives NULL for both columns.
    """
    parts = text.split_all(text.decode_utf8(value), sep)
    staged = df.withColumn(PARTS, parts)
    return staged.withColumn("field_count", F.when(F.col(PARTS).isNotNull(), F.size(PARTS)))


def part(i: int) -> Column:
    """Field ``i`` of a split payload; NULL when the line has fewer parts."""
    return F.get(F.col(PARTS), i)


def parse_records(
    df: DataFrame,
    fields: Sequence[str] | int,
    value: str = "value",
    sep: str = ",",
    keep: Sequence[str] = ("topic", "partition", "offset", "ts"),
) -> DataFrame:
    """Delimited payloads to records with one text column per schema field, by position.

    Short lines leave the tail NULL, extra parts are ignored, and ``field_count`` tells how many
    parts the line had, so callers can set malformed lines aside.
    """
    names = _names(fields)
    staged = split_payload(df, value, sep)
    keep = [c for c in keep if c in df.columns]
    return staged.select(*keep, "field_count", *[part(i).alias(n) for i, n in enumerate(names)])


def fields_array(n_fields: int) -> Column:
    """The first ``n_fields`` parts as an array of exactly that length, NULL-padded."""
    return F.when(F.col(PARTS).isNotNull(), F.array(*[part(i) for i in range(n_fields)]))


def is_complete(n_fields: int) -> Column:
    """A payload that can become a record: present and with at least ``n_fields`` parts."""
    return F.col("field_count").isNotNull() & (F.col("field_count") >= n_fields)


def encode_records(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Encode records as bare binary bodies in ``value``; a record with a NULL field gets NULL."""
    return df.select(*keep, binary.encode_body([F.col(f) for f in fields]).alias("value"))


def encode_framed(df: DataFrame, fields: Sequence[str], schema_id: int, keep: Sequence[str] = ()) -> DataFrame:
    """Encode records as framed binary values: zero byte, four-byte schema id, body."""
    body = binary.encode_framed_body([F.col(f) for f in fields], schema_id)
    return df.select(*keep, body.alias("value"))


def _by_schema(df: DataFrame, table: DataFrame, most: int) -> DataFrame:
    """``df`` left joined to a table by schema id; up to ``most`` schemas are sent to all tasks.

    Most messages share one or two schemas, so a shuffle by schema id is only for larger tables.
    """
    table = table.withColumnRenamed("schema_id", "_sid")
    few = table.count() <= most
    return df.join(F.broadcast(table) if few else table, F.col("schema_id") == F.col("_sid"), "left").drop("_sid")


def decode_framed(df: DataFrame, schemas: DataFrame, value: str = "value") -> DataFrame:
    """Decode framed values with the schema their header names (``schemas``: schema_id, fields).

    Adds ``schema_id``, ``status`` (the first of null, bad_header, unknown_schema, malformed that
    applies, else ok) and ``fields``, the decoded strings in schema order when ok. The body is
    decoded once per row: it comes from a one-row generator, so filters and projections on its
    result are not rewritten into copies of it.
    """
    v = F.col(value)
    sid = binary.frame_schema_id(v)
    header_ok = (F.octet_length(v) >= 5) & (F.substring(v, 1, 1) == F.lit(bytearray(b"\x00")))
    staged = df.select("*", sid.alias("schema_id"), F.coalesce(header_ok, F.lit(False)).alias("_ok_header"))
    staged = _by_schema(staged, schemas.select("schema_id", F.size("fields").alias("_n")), BROADCAST_COUNTS)
    decodable = F.col("_ok_header") & F.col("_n").isNotNull()
    fields = F.when(decodable, binary.decode_framed_bodies(v, F.when(decodable, F.col("_n"))))
    walked = staged.select("*", F.inline(F.array(F.struct(fields.alias("fields")))))
    status = (
        F.when(v.isNull(), "null")
        .when(~F.col("_ok_header"), "bad_header")
        .when(F.col("_n").isNull(), "unknown_schema")
        .when(F.col("fields").isNull(), "malformed")
        .otherwise("ok")
    )
    return walked.withColumn("status", status).drop("_n", "_ok_header")


def conform(
    df: DataFrame,
    target: Sequence[str],
    schemas: DataFrame | None = None,
    constants: Mapping[str, str] | None = None,
    by_name: bool = True,
    default: str = "",
) -> DataFrame:
    """Add ``record``, one target-layout record per row, as an array of strings in target order.

    A constant wins; otherwise, with ``by_name``, a target field takes the value in ``fields`` of the
    same name under the row's schema (``schemas``: schema_id, fields); the rest get ``default``. With
    ``by_name=False`` only the constants are set, which is the plain reshape the routed topics use.
    """
    constants = dict(constants or {})
    value = lambda i: F.lit(default)
    if by_name:
        places = F.transform(F.lit(list(target)), lambda name: F.array_position("fields", name).cast("int"))
        df = _by_schema(df, schemas.select("schema_id", places.alias("_at")), BROADCAST_LAYOUTS)
        value = lambda i: F.coalesce(F.get("fields", F.get("_at", F.lit(i)) - 1), F.lit(default))
    record = [F.lit(constants[name]) if name in constants else value(i) for i, name in enumerate(target)]
    return df.withColumn("record", F.array(*record)).drop("_at")
