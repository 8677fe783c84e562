"""Audit tables over topics: delivery reports, redelivery counts, payload quality, quarantine.

Each report first reduces deliveries to messages by shuffling on the message id, which spreads
evenly, and then aggregates with partial results per task, so a large topic partition never
lands in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions import text
from feedforge.sources.topics import message_id, one_per_message


def delivery_report(envelope: DataFrame) -> DataFrame:
    """Messages and offset range per topic partition of a written topic."""
    msgs = envelope.select(*message_id(envelope)).distinct()
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def redelivery_report(envelope: DataFrame) -> DataFrame:
    """Deliveries, distinct messages and redelivered messages per topic."""
    per_msg = envelope.groupBy(*message_id(envelope)).agg(F.count(F.lit(1)).alias("n"))
    return per_msg.groupBy("topic").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("long").alias("redelivered"),
    )


def _expected(expected_fields: Mapping[str, int]):
    expr = None
    for topic, n in expected_fields.items():
        cond = F.col("topic") == F.lit(topic)
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr


def payload_status(expected_fields: Mapping[str, int], sep: str = ","):
    """null, short, exact or long: a payload's part count against its topic's field count."""
    parts = F.size(text.split_all(F.col("value").cast("string"), sep))
    exp = _expected(expected_fields)
    return (
        F.when(F.col("value").isNull(), "null")
        .when(parts < exp, "short")
        .when(parts == exp, "exact")
        .when(parts > exp, "long")
    )


def feed_quality_report(envelope: DataFrame, expected_fields: Mapping[str, int]) -> DataFrame:
    """Messages per topic and payload status, with how many of them are not valid UTF-8."""
    msgs = one_per_message(envelope.select(*message_id(envelope), "value"))
    tagged = msgs.select(
        "topic",
        payload_status(expected_fields).alias("status"),
        (F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string"))).alias("bad"),
    )
    return tagged.groupBy("topic", "status").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("bad"), 1).otherwise(0)).cast("long").alias("invalid_utf8"),
    )


def rejected(messages: DataFrame, expected_fields: Mapping[str, int], sep: str = ",") -> DataFrame:
    """The deliveries, of a table or a stream, that cannot become records, each with its reason."""
    parts = F.size(text.split_all(text.decode_utf8("value"), sep))
    reason = F.when(F.col("value").isNull(), "null_payload").when(parts < _expected(expected_fields), "short")
    out = messages.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select(*message_id(messages), "reason", "value")


def quarantine(envelope: DataFrame, expected_fields: Mapping[str, int], sep: str = ",") -> DataFrame:
    """Messages that cannot become records: NULL payloads and lines with too few fields."""
    return one_per_message(rejected(envelope, expected_fields, sep))
