"""Attaching the file manifest to line tables.

The manifest has one row per delivered file. Joins on ``file`` are left for
the planner: with adaptive execution a manifest whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, and a larger one falls
back to a shuffled join. Only the needed manifest columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_delivery(file: Column) -> Column:
    """The name under which a file was first delivered: second copies end in ``.1``."""
    return F.regexp_replace(file, r"\.1\z", "")


def with_origin(lines: DataFrame, manifest: DataFrame, name: str = "origin", kind: str | None = None) -> DataFrame:
    """Inner-join each line with its file's ``origin`` (renamed ``name``); unlisted files drop out."""
    m = manifest
    if kind is not None:
        m = m.where(F.col("kind") == kind)
    m = m.select("file", F.col("origin").alias(name))
    return lines.join(m, "file", "inner")


def arrived_by(lines: DataFrame, manifest: DataFrame, cutoff: str | Column) -> DataFrame:
    """Lines of files listed with ``arrived_at`` at or before ``cutoff`` (a semi join)."""
    cut = F.lit(cutoff).cast("timestamp_ntz") if isinstance(cutoff, str) else cutoff
    arrived = manifest.where(F.col("arrived_at") <= cut).select("file")
    return lines.join(arrived, "file", "left_semi")


def arrival_rank(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Distinct files of ``lines`` with ``arrived_at`` (null for unlisted files), in arrival order.

    Files with a null or missing arrival sort last; ties break by path.
    """
    files = lines.select("file").distinct()
    m = manifest.select("file", "arrived_at")
    return (files.join(m, "file", "left")
            .orderBy(F.col("arrived_at").asc_nulls_last(), F.col("file")))


def copied_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``kind, file, copy_of, lines``: files whose content equals that of an earlier file of their kind.

    ``lines`` has ``kind, file, offset, line``. A file's content is its set of
    distinct ``(offset, line)`` rows, compared by their number and two 64-bit
    hashes. The earliest file to arrive is the original; files without an
    arrival come last, ties go by path.
    """
    present = F.col("line").isNotNull()
    rows = lines.select("kind", "file", F.xxhash64("offset", "line", present).alias("a"),
                        F.xxhash64(F.lit("row"), present, "line", "offset").alias("b")).distinct()
    content = ["kind", "lines", "a", "b"]
    files = (rows.groupBy("kind", "file")
             .agg(F.count(F.lit(1)).alias("lines"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
             .join(manifest.select("file", "arrived_at"), "file", "left"))
    order = F.struct(F.col("arrived_at").isNull(), "arrived_at", "file")
    originals = (files.groupBy(*content).agg(F.min_by("file", order).alias("copy_of"), F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 1))
    return (files.join(originals, content).where(F.col("file") != F.col("copy_of"))
            .select("kind", "file", "copy_of", "lines"))
