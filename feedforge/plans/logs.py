"""Reports over ingested log lines: ISO time, host, service[pid], level and message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.plans import feeds
from feedforge.session import new_work_dir
from feedforge.streaming.sinks import folder_names, write_once

LOG_COLUMNS = "file_path string, line_no long, line string"
QUIET = "30 minutes"  # the longest pause between two errors of one incident


def parsed_log_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``at`` (the line's own UTC time), ``host``, ``service`` and ``level``; all NULL if the line is malformed.

    Fields are separated by runs of spaces, tabs and carriage returns.
    """
    words = lines.withColumn("_words", F.array_remove(F.split(line, r"[ \t\r]+"), ""))
    time, host, service, level = (F.get("_words", i) for i in range(4))
    iso = time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z\z")
    at = F.when(iso, F.try_to_timestamp(F.concat(F.substring(time, 1, 19), F.lit("Z"))))
    name = F.regexp_extract(service, r"^([^\[\]]+)\[[0-9]+\]:\z", 1)
    good = at.isNotNull() & (name != "") & level.rlike(r"^[A-Z]+\z")
    columns = {"at": at, "host": host, "service": name, "level": level}
    return words.withColumns({c: F.when(good, value) for c, value in columns.items()}).drop("_words")


def level_counts(lines: DataFrame) -> DataFrame:
    """Messages per host, service, level and UTC hour of the lines' own times; malformed lines in one row of NULLs."""
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("at") / 3600) * 3600)
    parsed = parsed_log_lines(lines)
    return parsed.groupBy("host", "service", "level", hour.alias("hour")).agg(F.count("*").alias("messages"))


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log messages per host, service, level and hour."""
    return level_counts(spark.read.parquet(feeds.table_path(data_dir, "log_lines")).select("line"))


def error_lines(lines: DataFrame) -> DataFrame:
    """The ``host``, ``service`` and time (``at``) of every well-formed line of level ERROR."""
    words = F.array_remove(F.split("line", r"[ \t\r]+"), "")
    time, host, service, level = (F.get(words, i) for i in range(4))
    iso = time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z\z")
    name = F.regexp_extract(service, r"^([^\[\]]+)\[[0-9]+\]:\z", 1)
    errors = lines.filter(level == "ERROR").select(F.when(iso, F.try_to_timestamp(time)).alias("at"), host.alias("host"), name.alias("service"))
    return errors.filter("at IS NOT NULL AND service <> ''")


def incidents_job(spark: SparkSession, stream: DataFrame, work: str, trigger: dict) -> DataFrame:
    """Join the errors of each host and service into incidents, as streaming state; returns those known so far.

    Every micro-batch writes the table of all incidents anew, as a late error may join two of them. The state has one
    row per incident, and there is no watermark, so an error counts however late it comes.
    """
    window = F.session_window("at", QUIET)
    incidents = error_lines(stream).groupBy("host", "service", window).agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count("*").alias("errors"))
    table = incidents.select("host", "service", "started", "ended", "errors")
    write = lambda batch, number: write_once(batch, f"{work}/incidents/batch-{number:09d}")
    query = table.writeStream.outputMode("complete").foreachBatch(lambda batch, number: (write(batch, number), None)[1])
    query.option("checkpointLocation", f"{work}/checkpoint").trigger(**trigger).start().awaitTermination()
    newest = sorted(folder_names(spark, f"{work}/incidents/batch-*"))[-1:]
    columns = spark.createDataFrame([], "host string, service string, started timestamp, ended timestamp, errors long")
    return spark.read.schema(columns.schema).parquet(*newest) if newest else columns


def log_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of all services in the rotated logs."""
    # A stream takes a path without a glob for a single folder.
    lines = spark.readStream.schema(LOG_COLUMNS).parquet(feeds.table_path(data_dir, "{log_lines}"))
    return incidents_job(spark, lines, new_work_dir(spark, "log-incidents"), {"availableNow": True})
