"""Validation and per-client means for web server access logs.

A log line is split at every single space (trailing empty fields dropped). A
line with two or more fields yields ``key`` (first field, exact text) and the
last field; it is a *measurement* when the last field is a signed 32-bit
integer written as an optional sign and ASCII digits. Means are exact 64-bit
sums divided by counts, truncated toward zero (``-7 div 2`` is ``-3``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.logs import (VALID, first_field, has_two_fields,
                                      last_field, line_outcome, parse_int32)


def log_fields(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """``keep..., key, raw_value`` for non-null lines with at least two fields."""
    text = F.col(line)
    return lines.where(has_two_fields(text)).select(
        *keep, first_field(text).alias("key"), last_field(text).alias("raw_value"))


def log_measurements(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """``keep..., key, value int`` for the lines whose last field is a 32-bit integer."""
    return (log_fields(lines, line, keep)
            .select(*keep, "key", parse_int32(F.col("raw_value")).alias("value"))
            .where(F.col("value").isNotNull()))


def with_outcome(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``outcome``: ``valid``, ``too_few_fields`` or ``not_an_integer``, plus ``key``/``value``.

    Every input row keeps exactly one outcome, so valid and rejected rows
    partition the input.
    """
    text, outcome = F.col(line), F.col("outcome")
    return (lines.withColumn("outcome", line_outcome(text))
            .withColumn("key", F.when(outcome != "too_few_fields", first_field(text)))
            .withColumn("value", F.when(outcome == VALID, parse_int32(last_field(text)))))


def rejected_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """``keep..., line, reason`` for every row that yields no measurement."""
    return (with_outcome(lines, line)
            .where(F.col("outcome") != VALID)
            .select(*keep, line, F.col("outcome").alias("reason")))


def rejection_summary(lines: DataFrame, file: str = "file", line: str = "line") -> DataFrame:
    """``file, outcome, lines``: how many rows of each file have each outcome."""
    return (with_outcome(lines.select(file, line), line)
            .groupBy(file, "outcome").agg(F.count(F.lit(1)).alias("lines")))


def key_sums(measurements: DataFrame, by: tuple[str, ...] = ("key",), value: str = "value") -> DataFrame:
    """``by..., n, total``: count and exact 64-bit sum of the values per group."""
    return (measurements.groupBy(*by)
            .agg(F.count(value).alias("n"), F.sum(F.col(value).cast("bigint")).alias("total")))


def merge_key_sums(sums: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``by..., n, total``: partial counts and sums added up per group."""
    return sums.groupBy(*by).agg(F.sum("n").cast("bigint").alias("n"), F.sum("total").cast("bigint").alias("total"))


def mean_expr(total: str = "total", n: str = "n") -> Column:
    """Truncated mean ``total div n`` as ``bigint``."""
    return F.expr(f"{total} div {n}").cast("bigint")


def mean_by_key(measurements: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, mean``: truncated mean per key. Keys without a value have no row.

    Partial aggregation carries (count, sum) per key to the shuffle, so a hot
    key costs one row per task; nothing buffers a key's values.
    """
    return key_sums(measurements, (key,), value).select(key, mean_expr().alias("mean"))


def shard_means(measurements: DataFrame, shard: str = "file", key: str = "key",
                value: str = "value") -> DataFrame:
    """``shard, key, mean``: truncated mean per key within each shard (input file)."""
    return key_sums(measurements, (shard, key), value).select(shard, key, mean_expr().alias("mean"))


def mean_of_means(means: DataFrame, key: str = "key", mean: str = "mean") -> DataFrame:
    """``key, mean``: unweighted, truncated mean of per-shard means.

    Each shard counts once whatever its size, so this can differ from
    :func:`mean_by_key`; with one shard they agree.
    """
    return (means.groupBy(key)
            .agg(F.sum(F.col(mean).cast("bigint")).alias("total"), F.count(mean).alias("n"))
            .select(key, mean_expr().alias(mean)))


def mean_split_dependence(measurements: DataFrame, shard: str = "file", key: str = "key",
                          value: str = "value") -> DataFrame:
    """``key, mean, mean_of_means, files``: the overall mean beside the mean of shard means.

    One pass: the per-(shard, key) sums feed both the overall mean (summing
    sums and counts) and the mean of the truncated shard means.
    """
    per_shard = key_sums(measurements, (shard, key), value).withColumn("shard_mean", mean_expr())
    return (per_shard.groupBy(key)
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"),
                 F.sum("shard_mean").alias("mean_total"), F.count(F.lit(1)).alias("files"))
            .select(key, mean_expr().alias("mean"),
                    mean_expr("mean_total", "files").alias("mean_of_means"),
                    F.col("files").cast("bigint").alias("files")))


def hosts_without_measurements(lines: DataFrame, line: str = "line") -> DataFrame:
    """``key, lines``: keys of two-field lines none of which holds a valid value."""
    fields = log_fields(lines, line, keep=())
    return (fields.groupBy("key")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.max(parse_int32(F.col("raw_value")).isNotNull()).alias("_any_valid"))
            .where(~F.col("_any_valid"))
            .select("key", "lines"))
