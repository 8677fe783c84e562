"""Record schemas from a schema registry table.

The registry holds one row per registered schema: ``schema_id, subject, version, definition``
with the definition as flat record JSON. Jobs resolve the schemas they write once, at plan time, so
their field positions become part of the query plan. Messages that name their own schema are joined to
the registry by id, so it may hold any number of schemas.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS_JSON = "struct<fields: array<struct<name: string, type: string>>>"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registry table: ``schema_id, subject, version, definition, registered_at``."""
    return spark.read.parquet(path)


def with_field_names(registry: DataFrame) -> DataFrame:
    """Add ``fields`` (names in order) and ``n_fields`` parsed from each definition."""
    parsed = F.from_json("definition", FIELDS_JSON)
    names = F.transform(parsed["fields"], lambda f: f["name"])
    return registry.withColumn("fields", names).withColumn("n_fields", F.size(names))


def latest_per_subject(registry: DataFrame) -> DataFrame:
    """The highest version of each subject: ``subject, schema_id, version, n_fields``."""
    reg = with_field_names(registry)
    best = reg.groupBy("subject").agg(
        F.max_by(F.struct("schema_id", "version", "n_fields"), "version").alias("b")
    )
    return best.select(
        "subject",
        F.col("b.schema_id").cast("int").alias("schema_id"),
        F.col("b.version").cast("int").alias("version"),
        F.col("b.n_fields").cast("int").alias("n_fields"),
    )


def schemas_by_id(registry: DataFrame) -> DataFrame:
    """Every registered schema's field names: ``schema_id, fields``, one row per id."""
    latest = registry.groupBy("schema_id").agg(F.max_by("definition", "version").alias("definition"))
    return with_field_names(latest).select("schema_id", "fields")


def latest_fields(registry: DataFrame, subject: str) -> tuple[int, list[str]]:
    """Schema id and field names of the latest version of a subject."""
    versions = registry.filter(F.col("subject") == subject).orderBy(F.desc("version"), F.desc("schema_id"))
    best = versions.select("schema_id", "definition").first()
    if best is None:
        raise KeyError(f"subject {subject!r} is not registered")
    return int(best.schema_id), parse_definition(best.definition)


def parse_definition(definition: str) -> list[str]:
    """Field names of a flat record schema in JSON."""
    doc = json.loads(definition)
    return [f["name"] for f in doc["fields"]]


def record_struct(fields: list[str]) -> T.StructType:
    """A Spark struct of string fields for a flat record schema."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])
