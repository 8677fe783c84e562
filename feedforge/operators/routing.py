"""Filters, projections, rekeying, routing and target-layout reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_records(df: DataFrame, predicate: Column | bool = True) -> DataFrame:
    """Keep rows meeting ``predicate``; the default passes everything (a filter hook)."""
    if predicate is True:
        return df
    return df.filter(predicate)


def filter_equals(df: DataFrame, field: str, keyword: str) -> DataFrame:
    """Keep rows whose field equals ``keyword`` exactly: case-sensitive and untrimmed."""
    return df.filter(F.col(field) == F.lit(keyword))


def route_column(branches: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first branch whose predicate holds, else NULL."""
    expr = None
    for name, pred in branches:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def route(
    df: DataFrame, branches: Sequence[tuple[str, Column]], column: str = "route", keep_unmatched: bool = False
) -> DataFrame:
    """Tag each row with the first branch it meets; rows meeting none are dropped."""
    out = df.withColumn(column, route_column(branches))
    return out if keep_unmatched else out.filter(F.col(column).isNotNull())


def equals_branches(field: str | Column, values: Sequence[str]) -> list[tuple[str, Column]]:
    """Branches named after the values they match exactly in one field."""
    c = _col(field)
    return [(v, c == F.lit(v)) for v in values]


def drop_null_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop rows where any of the fields is NULL (such as a lookup that found nothing)."""
    return df.dropna(how="any", subset=list(fields))


def project(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep only the named fields, in that order."""
    return df.select(*fields)


def rekey(df: DataFrame, field: str, key: str = "key") -> DataFrame:
    """Set the key to a field without its spaces; the record itself is unchanged."""
    return df.withColumn(key, text.remove_spaces(F.col(field)))


def strip_prefix(df: DataFrame, field: str, n: int = 2) -> DataFrame:
    """Drop the first ``n`` characters of a field that has at least ``n``."""
    return df.withColumn(field, text.strip_prefix(F.col(field), n))


def remove_spaces(df: DataFrame, field: str) -> DataFrame:
    """Remove every U+0020 from a field; tabs stay."""
    return df.withColumn(field, text.remove_spaces(F.col(field)))


def conform_columns(
    target: Sequence[str],
    mapping: Mapping[str, Column | str] | None = None,
    constants: Mapping[str, str] | None = None,
    default: str = "",
) -> list[Column]:
    """Columns of a target layout: constants, then mapped sources, else ``default``."""
    mapping = dict(mapping or {})
    constants = dict(constants or {})
    cols = []
    for name in target:
        if name in constants:
            c = F.lit(constants[name])
        elif name in mapping:
            c = F.coalesce(_col(mapping[name]), F.lit(default))
        else:
            c = F.lit(default)
        cols.append(c.alias(name))
    return cols


def keyword_filter(df: DataFrame, text_col: str | Column, keywords: Sequence[str]) -> DataFrame:
    """Keep rows where some white-space-separated word, lower-cased, equals a keyword."""
    words = text.whitespace_words(F.lower(_col(text_col)))
    kw = F.array(*[F.lit(k.lower()) for k in keywords])
    return df.filter(F.coalesce(F.arrays_overlap(words, kw), F.lit(False)))
