"""Word jobs over the sentence topic: tokenizing, totals, running counts and lookups.

Words are pieces of the text split at single spaces. Two splitters exist: one keeps leading
and inner empty words as Java's ``String.split(" ")`` does, the other keeps only non-empty
ones. Case, punctuation, tabs and Unicode forms are kept.
Word frequencies are heavy-tailed, so every total aggregates partially before its shuffle. Counts that
must go on between runs live in the state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import text
from feedforge.operators import counts, joins
from feedforge.operators.routing import keyword_filter
from feedforge.plans import feeds
from feedforge.session import new_work_dir
from feedforge.sources import topics
from feedforge.streaming import counts as stream_counts

# Keywords a text feed is watched for.
TRACKED_KEYWORDS = [
    "datahub", "streamlet", "flowbus", "logwright", "tablestack", "quickmap",
    "pipeyard", "meshcast", "rowforge", "cellvault", "queuenet", "quillpost",
]
KEYWORD_TOPIC = "keywords.matched"


def sentences(feed: DataFrame) -> DataFrame:
    """One row per sentence message with a payload: ``topic, partition, offset, ts, text``."""
    msgs = topics.one_per_message(feed.filter(F.col("value").isNotNull()).select(*topics.message_id(feed), "ts", "value"))
    return msgs.select(*topics.MESSAGE_ID, "ts", text.decode_utf8("value").alias("text"))


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentences(feeds.read_feed(spark, data_dir, "sentence_feed"))


def tokens(df: DataFrame, keep_empty: bool, text_col: str = "text", keep=("partition", "offset")) -> DataFrame:
    """One row per word: the kept columns, ``pos`` (0-based) and ``word``."""
    words = text.split_words(F.col(text_col)) if keep_empty else text.split_words_nonempty(F.col(text_col))
    return df.select(*keep, F.posexplode(words).alias("pos", "word")).withColumn("pos", F.col("pos").cast("int"))


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every sentence, empty words kept as a split at single spaces gives them."""
    return tokens(_sentences(spark, data_dir), keep_empty=True)


def tokenize_sentences_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty words of every sentence."""
    return tokens(_sentences(spark, data_dir), keep_empty=False)


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every non-empty word over the whole topic."""
    return counts.persistent_count(tokenize_sentences_nonempty(spark, data_dir), "word")


def sentence_texts(stream: DataFrame) -> DataFrame:
    """The texts of a sentence stream, each message once."""
    msgs = stream.filter(F.col("value").isNotNull()).dropDuplicates(topics.message_id(stream))
    return msgs.select("partition", "offset", "ts", text.decode_utf8("value").alias("text"))


RUNNING_SCHEMA = "partition int, offset long, pos int, word string, ts timestamp, count long"


def word_running_count_job(spark: SparkSession, stream: DataFrame, work: str, trigger: dict) -> DataFrame:
    """Run the per-token running count stream and return every emitted token so far.

    Each word's count is kept in the state store, so a later run with the same folder goes on counting.
    """
    toks = tokens(sentence_texts(stream), keep_empty=True, keep=("partition", "offset", "ts"))
    q = stream_counts.running_count_stream(
        toks.select("partition", "offset", "pos", "word", "ts"),
        "word",
        ["ts", "partition", "offset", "pos"],
        F.floor(F.unix_timestamp("ts") / 3600),
        work,
        f"{work}/tokens",
        trigger,
    )
    q.awaitTermination()
    return spark.read.schema(RUNNING_SCHEMA).parquet(f"{work}/tokens").select(
        "partition", "offset", "pos", "word", "count"
    )


def word_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word token in arrival order with the number of equal words seen so far."""
    stream = topics.stream_topic_table(spark, data_dir, "sentence_feed.parquet")
    return word_running_count_job(spark, stream, new_work_dir(spark, "word-running-count"), {"availableNow": True})


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(feeds.table_path(data_dir, "word_requests")).select("request_id", "args")


def word_count_request_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the summed counts of its words (empty words included); 0 when none is known."""
    work = new_work_dir(spark, "word-count-request-sum")
    stream = topics.stream_topic_table(spark, data_dir, "sentence_feed.parquet")
    return count_and_sum(spark, stream, _requests(spark, data_dir), work, {"availableNow": True})


def count_and_sum(
    spark: SparkSession, sentence_stream: DataFrame, requests: DataFrame, work: str, trigger: dict
) -> DataFrame:
    """Count the words of a sentence stream, empty ones included, and sum the counts of each request's words.

    Counts persist in ``work``: a later call with the same folder adds only the messages that are
    new since then.
    """
    found = count_and_query(spark, sentence_stream, requests, work, trigger, keep_empty=True)
    return counts.lookup_sum(found, requests)


def count_and_query(
    spark: SparkSession,
    sentence_stream: DataFrame,
    requests: DataFrame,
    work: str,
    trigger: dict,
    keep_empty: bool = False,
) -> DataFrame:
    """Count the words of a sentence stream as checkpointed state, then answer requests.

    The counts are read from the committed state of the streaming aggregation, so answers
    reflect exactly the micro-batches that were committed.
    """
    msgs = sentence_stream.filter(F.col("value").isNotNull()).dropDuplicates(topics.message_id(sentence_stream))
    words = tokens(msgs.select(text.decode_utf8("value").alias("text")), keep_empty, keep=())
    q = stream_counts.totals_stream(words, "word", f"{work}/checkpoint", f"{work}/changes", trigger)
    q.awaitTermination()
    committed = stream_counts.committed_totals(spark, f"{work}/checkpoint")
    return joins.state_lookup(requests, committed, keep_empty=keep_empty)


def word_count_and_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sentence topic from its start, count words, and look up every request's words."""
    work = new_work_dir(spark, "word-count-and-query")
    stream = topics.stream_topic_table(spark, data_dir, "sentence_feed.parquet")
    return count_and_query(spark, stream, _requests(spark, data_dir), work, {"availableNow": True})


def keyword_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward sentence messages mentioning a tracked keyword to one unkeyed output topic."""
    feed = feeds.read_feed(spark, data_dir, "sentence_feed")
    msgs = topics.one_per_message(feed.filter(F.col("value").isNotNull()).select(*topics.message_id(feed), "value"))
    matched = keyword_filter(msgs, text.decode_utf8("value"), TRACKED_KEYWORDS)
    store = f"{new_work_dir(spark, 'keyword-feed')}/topics"
    out = topics.to_envelope(
        matched,
        topic=KEYWORD_TOPIC,
        value=F.col("value"),
        header_cols={"source_partition": F.col("partition"), "source_offset": F.col("offset")},
    )
    topics.write_store(out, store)
    published = topics.read_store(spark, store, KEYWORD_TOPIC)
    return published.select(
        topics.header_value("source_partition").cast("int").alias("partition"),
        topics.header_value("source_offset").cast("long").alias("offset"),
        "value",
    )


def replay_text(stream: DataFrame, path: str, checkpoint: str, trigger: dict):
    """Replay a topic as text into Parquet files; the checkpoint pins each batch's input."""
    out = stream.dropDuplicates(topics.message_id(stream)).select(
        "partition", "offset", text.decode_utf8("value").alias("text")
    )
    w = out.writeStream.format("parquet").outputMode("append").option("path", path)
    return w.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def topic_replay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence topic replayed from its earliest offset as text."""
    work = new_work_dir(spark, "topic-replay")
    stream = topics.stream_topic_table(spark, data_dir, "sentence_feed.parquet")
    replay_text(stream, f"{work}/text", f"{work}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.parquet(f"{work}/text")


def keyword_trends_job(spark: SparkSession, stream: DataFrame, work: str, trigger: dict, keywords=TRACKED_KEYWORDS) -> DataFrame:
    """Count the mentions of each keyword per UTC hour of the messages' own time, as streaming state.

    Every micro-batch writes the counts that it changed to ``changes`` in ``work``. Late messages count in their own
    hour: there is no watermark, as the state has only one row per keyword and hour. Returns the counts so far.
    """
    msgs = stream.filter(F.col("value").isNotNull()).dropDuplicates(topics.message_id(stream))
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("ts") / 3600) * 3600).alias("hour")
    said = F.filter(text.whitespace_words(F.lower(text.decode_utf8("value"))), lambda w: w.isin(*keywords))
    mentions = msgs.select(hour, said.alias("said")).filter(F.size("said") > 0)
    mentions = mentions.select("hour", "said", F.explode(F.array_distinct("said")).alias("keyword"))
    times = F.size("said") - F.size(F.array_remove("said", F.col("keyword")))
    totals = mentions.groupBy("hour", "keyword").agg(F.count("*").alias("messages"), F.sum(times).alias("mentions"))
    q = stream_counts.changes_stream(totals, f"{work}/changes", f"{work}/checkpoint", trigger)
    q.awaitTermination()
    return stream_counts.committed_groups(spark, f"{work}/checkpoint").toDF("hour", "keyword", "messages", "mentions")


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of the tracked keywords per hour of the sentence topic."""
    stream = topics.stream_topic_table(spark, data_dir, "sentence_feed.parquet")
    return keyword_trends_job(spark, stream, new_work_dir(spark, "keyword-trends"), {"availableNow": True})
