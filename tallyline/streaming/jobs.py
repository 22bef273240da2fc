"""Streaming word counts, host means, hourly traffic, log validation and pair frequencies.

Each ``start_*`` function takes a streaming DataFrame of lines (``file,
offset, line``), an output folder and a checkpoint folder, and returns the
running ``StreamingQuery``. After each batch the totals that it changed are
published; the matching ``read_*`` function gives the whole current table.
Starting again with the same checkpoint resumes after the last committed
micro-batch: Spark replays an unfinished batch from the same offsets and state
version, and the publication replaces that batch's output, so no row is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.cooccurrence import pair_report, split_sequences
from tallyline.operators.errors import serious_error_counts
from tallyline.operators.logs import VALID, rejection_summary, with_outcome
from tallyline.operators.requests import hourly_traffic
from tallyline.operators.text import words
from tallyline.sources.lines import LINE_SCHEMA
from tallyline.streaming.publish import batch_path, publisher, read_batches, read_current

# The columns that name a row of each published table.
WORD, HOST, PAIR, FILE_OUTCOME, SERVER_HOUR = ("word",), ("key",), ("item", "neighbor"), ("file", "outcome"), ("server", "hour")
SERVER_WINDOW = ("server", "window_start")

# Serious errors within ten minutes that raise an alert.
ALERT_ERRORS = 5

QUARANTINE_SCHEMA = "file string, offset bigint, line string, reason string"
MEASUREMENT_SCHEMA = "file string, offset bigint, key string, value int"


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet line files landing in a folder, read as a stream in arrival (modification) order."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _start(df: DataFrame, sink, checkpoint: str, name: str, mode: str = "update",
           trigger: dict | None = None) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_word_count(lines: DataFrame, output: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running token counts."""
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return _start(counts, publisher(output, WORD), checkpoint, "word_count", trigger=trigger)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_current(spark, output, WORD)


def start_host_mean(lines: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Running per-host count, sum and mean of valid values."""
    valid = with_outcome(lines).where(F.col("outcome") == VALID)
    sums = (valid.groupBy("key")
            .agg(F.count("value").alias("n"), F.sum(F.col("value").cast("bigint")).alias("total")))
    means = sums.select("key", "n", "total", F.expr("total div n").cast("bigint").alias("mean"))
    return _start(means, publisher(output, HOST), checkpoint, "host_mean", trigger=trigger)


def read_host_means(spark: SparkSession, output: str) -> DataFrame:
    return read_current(spark, output, HOST)


def start_log_quarantine(lines: DataFrame, clean: str, quarantine: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Route every arriving line to the clean table or the quarantine table, once."""
    routed = with_outcome(lines)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.where(F.col("outcome") == VALID)
             .select("file", "offset", "key", "value")
             .write.mode("overwrite").parquet(batch_path(clean, batch_id)))
            (batch.where(F.col("outcome") != VALID)
             .select("file", "offset", "line", F.col("outcome").alias("reason"))
             .write.mode("overwrite").parquet(batch_path(quarantine, batch_id)))
        finally:
            batch.unpersist()

    return _start(routed, route, checkpoint, "log_quarantine", mode="append", trigger=trigger)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA).drop("batch_id")


def read_clean(spark: SparkSession, clean: str) -> DataFrame:
    return read_batches(spark, clean, MEASUREMENT_SCHEMA).drop("batch_id")


def start_pair_frequencies(lines: DataFrame, output: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running pair counts and item totals (rows with a null neighbor).

    Each batch counts its own lines and publishes the counts, to be added to
    those before it. The published counts are the job's state: no batch looks up
    or rewrites the pairs it does not have. :func:`read_pair_frequencies` divides
    the counts by the totals.
    """
    add = publisher(output, PAIR, add=True)

    def count(batch: DataFrame, batch_id: int) -> None:
        add(pair_report(split_sequences(batch, keep=())).select("item", "neighbor", "cnt"), batch_id)

    return _start(lines, count, checkpoint, "pair_frequencies", mode="append", trigger=trigger)


def read_pair_frequencies(spark: SparkSession, output: str) -> DataFrame:
    """``item, neighbor, rel_freq`` of all pairs so far."""
    counts = read_current(spark, output, PAIR, add=True)
    totals = counts.where(F.col("neighbor").isNull()).select("item", F.col("cnt").alias("total"))
    return (counts.where(F.col("neighbor").isNotNull()).join(totals, "item")
            .select("item", "neighbor", (F.col("cnt") / F.col("total")).alias("rel_freq")))


def start_validation_counts(lines: DataFrame, output: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Running ``file, outcome, lines``: valid and rejected log lines of every file so far."""
    return _start(rejection_summary(lines), publisher(output, FILE_OUTCOME), checkpoint, "validation_counts", trigger=trigger)


def read_validation_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_current(spark, output, FILE_OUTCOME)


def start_hourly_traffic(lines: DataFrame, manifest: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running ``server, hour, requests, mean``; late lines count in their own hour, however late."""
    return _start(hourly_traffic(lines, manifest), publisher(output, SERVER_HOUR), checkpoint, "hourly_traffic", trigger=trigger)


def read_hourly_traffic(spark: SparkSession, output: str) -> DataFrame:
    return read_current(spark, output, SERVER_HOUR)


def start_error_alerts(lines: DataFrame, manifest: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None, least: int = ALERT_ERRORS) -> StreamingQuery:
    """Alerts ``server, window_start, errors``: ten minutes in which a server logged ``least`` serious errors or more."""
    alerts = serious_error_counts(lines, manifest).where(F.col("errors") >= least)
    return _start(alerts, publisher(output, SERVER_WINDOW), checkpoint, "error_alerts", trigger=trigger)


def read_error_alerts(spark: SparkSession, output: str) -> DataFrame:
    return read_current(spark, output, SERVER_WINDOW)
