"""Copies of the feeds for test systems, without personal data."""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedforge.functions import masking
from feedforge.operators import records
from feedforge.plans import feeds
from feedforge.session import new_work_dir
from feedforge.shipping import ship_by_value
from feedforge.sources import topics

ship_by_value(__name__)
ship_by_value(masking.__name__)

# Positions of names, addresses, identifiers and remarks. The customer id is masked apart from its prefix.
CUSTOMER_PERSONAL = [*range(5, 14), 15, 17, 18, 19, *range(23, 27), 32, 33, 34, 37]
BIRTH_DATE = 22
ACCOUNT_PERSONAL = [feeds.ACCOUNT_NO, feeds.ACCOUNT_CUSTOMER, 40]


def _masked(parts: Column, personal: list[int], secret: bytes, customer: bool) -> Column:
    """The line of the ``parts`` with those at the ``personal`` positions masked."""

    def line(fields: list[str]) -> str:
        fields = list(fields)
        for i in personal:
            fields[i] = masking.mask(fields[i], secret)
        if customer:
            number = fields[feeds.CUSTOMER_ID]
            kept = 2 if len(number) >= 2 else 0
            fields[feeds.CUSTOMER_ID] = number[:kept] + masking.mask(number[kept:], secret)
            if fields[BIRTH_DATE]:
                fields[BIRTH_DATE] = fields[BIRTH_DATE][:4] + "-01-01"
        return ",".join(fields)

    def lines(batch: pd.Series) -> pd.Series:
        return batch.map(line).astype(object)

    return F.pandas_udf(lines, StringType())(parts)


def masked_feed(feed: DataFrame, n_fields: int, personal: list[int], secret: bytes, customer: bool = False) -> DataFrame:
    """One row per complete message of ``feed``: its topic, partition and offset, and its masked line as ``value``."""
    complete = feeds.parsed(feed).filter(records.is_complete(n_fields))
    messages = topics.one_per_message(complete.select(*topics.message_id(feed), F.slice(records.PARTS, 1, n_fields).alias("fields")))
    return messages.select("topic", "partition", "offset", F.encode(_masked(F.col("fields"), personal, secret, customer), "UTF-8").alias("value"))


def mask_feeds_for_testing(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Publish both feeds masked, each to a topic of its own and without message keys, and read them back.

    Customers and accounts still match, as equal keys get equal masks. Copies made with the same ``secret`` match each
    other as well; without one, a new secret is drawn. It is never written anywhere.
    """
    secret = secret or secrets.token_bytes(32)
    store = f"{new_work_dir(spark, 'masked-feeds')}/topics"
    customers = masked_feed(feeds.read_feed(spark, data_dir, "customer_feed"), feeds.CUSTOMER_FIELDS, CUSTOMER_PERSONAL, secret, customer=True)
    accounts = masked_feed(feeds.read_feed(spark, data_dir, "account_feed"), feeds.ACCOUNT_FIELDS, ACCOUNT_PERSONAL, secret)
    for name, masked in (("customers.masked", customers), ("accounts.masked", accounts)):
        source = {f"source_{c}": F.col(c) for c in ("topic", "partition", "offset")}
        topics.write_store(topics.to_envelope(masked, topic=name, value=F.col("value"), header_cols=source), store)
    published = topics.read_store(spark, store, ["customers.masked", "accounts.masked"])
    return published.select(
        topics.header_value("source_topic").cast("string").alias("topic"), topics.header_value("source_partition").cast("int").alias("partition"),
        topics.header_value("source_offset").cast("long").alias("offset"), "value")
