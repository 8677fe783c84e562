"""Files as sources and sinks: line files to topics, log folders as streams, rolling text files.

A log folder is ingested as finished files: each micro-batch takes at most a bounded number of
new files, large ones are read and numbered in several tasks, and the checkpoint remembers
which files were consumed, so a restart never ingests a file twice. Files that still grow are
not followed; rotate them before they land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedforge.sources import topics


def lines_to_messages(lines: DataFrame, line: str, topic: str, partitions: int = 4, header_cols=None) -> DataFrame:
    """One unkeyed message per line; the value is the line's UTF-8 bytes, unchanged."""
    return topics.to_envelope(
        lines, topic=topic, value=F.encode(F.col(line), "UTF-8"), partitions=partitions, header_cols=header_cols
    )


def files_to_topic(lines: DataFrame, target, topic: str, line: str = "line") -> None:
    """Publish every line of landed files (a DataFrame of lines, e.g. ``read.text``) to a topic.

    ``target`` is a topic-store folder or a ``topics.TopicTarget``.
    """
    topics.publish(lines_to_messages(lines, line, topic), target)


def _relative_path(path: Column, root: str) -> Column:
    """The part of a file URI after the ingest root, starting with '/'."""
    root = root.rstrip("/")
    return F.substring(path, F.instr(path, root) + F.lit(len(root)), F.lit(1 << 30))


def log_ingest(spark: SparkSession, folder: str, max_files_per_trigger: int = 100, relative: bool = True) -> DataFrame:
    """Stream the lines of finished log files of a folder tree: ``file_path, block, line``.

    Large files are read in several tasks; ``block`` is where a task's part of the file starts. Lines end
    at ``\\n`` only, so carriage returns stay in them. ``numbered_lines`` numbers a micro-batch of them.
    """
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(folder)
    )
    path = F.col("_metadata.file_path")
    return lines.select(
        (_relative_path(path, folder) if relative else path).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def run_log_stream(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a stream of ``log_ingest`` until it ends, with few tasks to look up the files of a micro-batch.

    By default Spark starts a task for every file, which takes longer than reading small files.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(spark.sparkContext.defaultParallelism))
    try:
        query = writer.start()  # the stream keeps the settings it starts with
    finally:
        spark.conf.set(setting, before)
    query.awaitTermination()


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` of the lines of whole files (``file_path, block, line``), from 1.

    Lines are counted within their task, and each block starts after the lines of the file's earlier
    blocks. Only one row per block is broadcast: fewer rows than the scan has splits.
    """
    seen = lines.select("file_path", "block", F.monotonically_increasing_id().alias("at"), "line")
    blocks = seen.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1
    shifts = F.broadcast(blocks.select("file_path", "block", shift.alias("shift")))
    return seen.join(shifts, ["file_path", "block"]).select("file_path", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def tagged_text(lines: DataFrame) -> DataFrame:
    """Numbered lines as text: source file, line number and line, separated by tabs."""
    return lines.select(F.concat_ws("\t", "file_path", F.col("line_no").cast("string"), "line").alias("value"))


def read_tagged_text(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered lines (``file_path, line_no, line``) of text files written from ``tagged_text``."""
    parts = F.split("value", "\t", 3)
    return read_lines(spark, folder).select(
        parts[0].alias("file_path"), parts[1].cast("long").alias("line_no"), parts[2].alias("line"))


def rolling_text_write(stream: DataFrame, text_col: str, folder: str, checkpoint: str, trigger: dict):
    """Write one text column as lines; each trigger interval starts new files.

    The file sink records committed files in its log, so a restart writes no line twice.
    """
    out = stream.select(F.col(text_col).alias("value"))
    w = out.writeStream.format("text").outputMode("append").option("lineSep", "\n").option("path", folder)
    return w.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files, split at ``\\n`` only."""
    return spark.read.option("lineSep", "\n").text(folder)
