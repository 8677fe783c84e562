"""The operators as jobs over the tables of a data folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.decontamination import benchmark_leaks
from feedforge.llm.filter_audit import audit_filters
from feedforge.llm.language import fit_languages, with_language
from feedforge.llm.mixing import mix_sources
from feedforge.llm.page_text import main_text
from feedforge.llm.periodic_runs import with_repeating_runs
from feedforge.llm.personal_data import with_personal_data
from feedforge.llm.quality import fit_quality, with_quality
from feedforge.llm.repeated_passages import without_repeats
from feedforge.llm.similar_documents import similar_documents
from feedforge.llm.tables import fold, read_table
from feedforge.llm.toxicity import fit_toxicity, with_toxicity
from feedforge.llm.url_filters import judge_urls
from feedforge.llm.vector_search import nearest_vectors

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, with a fifth of the documents held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    scored = with_quality(documents, fit_quality(documents, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, with a quarter of the documents held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.filter(fold("doc_id", 4) != 2))
    scored = with_language(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by 5, 2 and 1 takes."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, with a third of the documents held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 3) != 1)
    scored = with_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and the group of near copies it belongs to."""
    return similar_documents(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the passages that earlier documents already have."""
    return without_repeats(read_table(spark, folder, "documents")).select("doc_id", "text", "removed")


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with the items they hold."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document."""
    found = with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.drop("text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_vectors(embeddings, embeddings.filter("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, folder, "pages"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove of each source, in every order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to fetch, by URL."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def run_summaries(documents: DataFrame) -> DataFrame:
    """Each document's repeating stretches in short: their number, the strongest one, and digests.

    The strongest run has the most periods; ties go to the smaller start, then the smaller period. The digests
    are of all runs, a line ``start,length,period`` each, and of the text without repeats.
    """
    found = with_repeating_runs(documents.select("doc_id", "text"))
    stronger = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), stronger)
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
