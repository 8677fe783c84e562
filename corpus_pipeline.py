"""From raw documents to a training corpus, stage by stage.

Each stage takes (spark, docs, folder), where docs are the documents that the stage before kept, and
folder holds the labels and the benchmark. All but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.decontamination import without_leaks
from feedforge.llm.mixing import mix_sources, word_count
from feedforge.llm.personal_data import without_personal_data
from feedforge.llm.quality import fit_quality, with_quality
from feedforge.llm.similar_documents import similar_documents
from feedforge.llm.tables import read_table, stored

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    scored = with_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    return scored.filter(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document of smallest doc_id, and of repeated rows one.

    Documents without a doc_id stay, and so do different texts under one doc_id.
    """
    groups = stored(similar_documents(docs), "groups")
    copies = groups.filter("doc_id <> component_id").select("doc_id")
    repeated = stored(groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1"), "repeated")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    kept = stored(kept, "without-copies")
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    again = kept.join(repeated, "doc_id", "left_semi").select(docs.columns)
    return once.union(again.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = without_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the source mix takes, with ``size`` and ``taken``, their words and those taken.

    Rows that share doc_id (or have none) and size count as one document, taken as often as any of them.
    """
    mix = mix_sources(docs).filter("taken > 0").groupBy(F.col("doc_id").alias("_doc"), F.col("size").alias("_size"))
    sized = docs.drop("size", "taken").withColumn("size", word_count(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("size") == F.col("_size"))
    return sized.join(mix.agg(F.max("taken").alias("taken")), same).drop("_doc", "_size")


STAGES = [
    ("quality", keep_good_texts),
    ("similar", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("personal", mask_personal_data),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
