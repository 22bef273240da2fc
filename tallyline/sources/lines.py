"""Line sources.

Every operator consumes a *line table*: ``file`` (the source file, which plays
the role of an input split), ``offset`` (byte offset of the line in its file)
and ``line`` (the text without its terminator, possibly null). A line table is
either stored as Parquet or read from a folder of raw text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "file string, offset bigint, line string"
MANIFEST_SCHEMA = "file string, kind string, origin string, arrived_at timestamp_ntz"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet line table (``file, offset, line``)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text file or of every file in a folder.

    LF, CR and CRLF all end a line and are removed, as a line reader does.
    ``file`` is the file's path; ``offset`` is null because the text reader
    does not report byte positions, and no operator needs it.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.lit(None).cast("bigint").alias("offset"),
                    F.col("value").alias("line")))


def read_lines(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """Read a line table stored as ``parquet`` or as raw ``text`` files."""
    if input_format == "parquet":
        return read_line_table(spark, path)
    if input_format == "text":
        return read_text_files(spark, path)
    raise ValueError(f"unknown input format {input_format!r}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The file manifest: one row per delivered file with its kind, origin and arrival."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
