"""Incremental merges into a stored table, exactly once per input file.

A store is a folder with immutable files and a commit log::

    <store>/versions/<attempt>/table/division=<d>   the rows of one division
    <store>/versions/<attempt>/divisions            for each division, the attempt that holds it
    <store>/versions/<attempt>/merged               every input file merged so far
    <store>/commits/version=<n>/attempt=<attempt>   the commit marker

Rows are divided by a hash of their key. A run reads the latest committed
version, aggregates the input files not merged yet, and rewrites only the
divisions that have one of their keys; for the others the new version refers to
the files it found. Only then does it write the commit marker. A run that stops
part-way leaves an attempt nobody refers to, so the next run starts again from
the last commit: no file is lost or counted twice. One writer at a time is
assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyline.operators.cooccurrence import count_stripes, merge_stripes, split_sequences
from tallyline.operators.logs import key_sums, log_measurements, mean_expr, merge_key_sums
from tallyline.operators.ordering import number_rows
from tallyline.operators.text import merge_counts, word_count
from tallyline.session import remove_own_folder, stored

# Divisions of a new store. More of them mean smaller rewrites and more files.
DIVISIONS = 32
DIVISION_SCHEMA = "division int, attempt string"
COMMIT_SCHEMA = "committed boolean, version long, attempt string"


@dataclass(frozen=True)
class Version:
    number: int
    attempt: str


class VersionedStore:
    """A stored table that advances by atomically committed versions; ``key`` names its rows."""

    def __init__(self, spark: SparkSession, root: str, table_schema: str, key: str, divisions: int = DIVISIONS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_schema = table_schema
        self.key = key
        self.n_divisions = divisions

    def latest(self) -> Version | None:
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits")
            row = commits.orderBy(F.desc("version"), F.asc("attempt")).first()
        except AnalysisException:
            return None
        return None if row is None else Version(row["version"], row["attempt"])

    def _path(self, attempt: str, part: str) -> str:
        return f"{self.root}/versions/{attempt}/{part}"

    def divisions(self, version: Version | None) -> dict[int, str]:
        """For each division with rows, the attempt that wrote it."""
        if version is None:
            return {}
        found = self.spark.read.schema(DIVISION_SCHEMA).parquet(self._path(version.attempt, "divisions"))
        return {r["division"]: r["attempt"] for r in found.collect()}

    def _rows(self, divisions: dict[int, str]) -> DataFrame:
        if not divisions:
            return self.spark.createDataFrame([], self.table_schema)
        return self.spark.read.schema(self.table_schema).parquet(
            *(self._path(attempt, f"table/division={d}") for d, attempt in divisions.items()))

    def table(self, version: Version | None = None) -> DataFrame:
        return self._rows(self.divisions(version or self.latest()))

    def merged_files(self, version: Version | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], "file string")
        return self.spark.read.schema("file string").parquet(self._path(version.attempt, "merged"))

    def commit(self, version: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(True,)], "committed boolean")
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/commits/version={version}/attempt={attempt}")

    def pending_files(self, lines: DataFrame) -> DataFrame:
        """``file, row_no``: the files of ``lines`` not merged yet, numbered in path order."""
        files = lines.select("file").distinct()
        return number_rows(files.join(self.merged_files(self.latest()), "file", "left_anti"), ["file"])

    def merge(self, lines: DataFrame, files: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
              combine: Callable[[DataFrame], DataFrame]) -> Version:
        """Merge the pending ``files`` of ``lines`` and return the version that holds them.

        ``aggregate`` turns the new files' lines into rows of the table, and
        ``combine`` makes one of all rows with the same key. The scan of
        ``lines`` is limited to the paths between the first and last new file.
        """
        current = self.latest()
        new = Version(0 if current is None else current.number + 1, uuid.uuid4().hex)
        self.merged_files(current).unionByName(files.select("file")).write.parquet(self._path(new.attempt, "merged"))
        batch = stored(files.select("file"), "new-files")
        first, last = batch.agg(F.min("file"), F.max("file")).first()
        division = F.pmod(F.xxhash64(self.key), F.lit(self.n_divisions)).cast("int")
        delta = stored(aggregate(lines.where(F.col("file").between(first, last)).join(batch, "file", "left_semi"))
                       .withColumn("division", division), "new-rows")
        touched = [r[0] for r in delta.select("division").distinct().collect()]
        before = self.divisions(current)
        rows = self._rows({d: before[d] for d in touched if d in before}).unionByName(delta.drop("division"))
        (combine(rows).withColumn("division", division).repartition(len(touched) or 1, "division")
         .write.partitionBy("division").parquet(self._path(new.attempt, "table")))
        after = before | dict.fromkeys(touched, new.attempt)
        self.spark.createDataFrame(list(after.items()), DIVISION_SCHEMA).coalesce(1).write.parquet(self._path(new.attempt, "divisions"))
        self.commit(new.number, new.attempt)
        if self.latest() != new:
            raise RuntimeError(f"another writer committed to {self.root} concurrently")
        return new

    def merge_all(self, lines: DataFrame, aggregate, combine, max_files: int | None = None) -> DataFrame:
        """Merge all pending files, at most ``max_files`` at a time, in path order; return the stored table.

        Files written by this call stay while either of its last two versions refers to them.
        """
        pending = self.pending_files(lines)
        n_files, written, kept = pending.count(), [], set()
        step = max_files or max(n_files, 1)
        for done in range(0, n_files, step):
            files = pending.where(F.col("row_no").between(done + 1, done + step))
            version = self.merge(lines, files, aggregate, combine)
            used = set(self.divisions(version).items())
            written += [(d, a) for d, a in used if a == version.attempt]
            for division, attempt in [w for w in written if w not in used | kept]:
                written.remove((division, attempt))
                remove_own_folder(self.spark, self._path(attempt, f"table/division={division}"))
            kept = used
        return self.table()


WORD_COUNT_SCHEMA = "word string, cnt bigint"
HOST_MEAN_SCHEMA = "key string, n bigint, total bigint, mean bigint"
STRIPE_COUNT_SCHEMA = "item string, stripe map<string,bigint>"


def upsert_word_counts(spark: SparkSession, lines: DataFrame, store: str,
                       max_files: int | None = None) -> DataFrame:
    """Merge the word counts of files not yet merged into the store at ``store``."""
    vs = VersionedStore(spark, store, WORD_COUNT_SCHEMA, "word")
    return vs.merge_all(lines, word_count, merge_counts, max_files)


def _host_sums(lines: DataFrame) -> DataFrame:
    return key_sums(log_measurements(lines, keep=())).withColumn("mean", mean_expr())


def _combine_host_sums(rows: DataFrame) -> DataFrame:
    return merge_key_sums(rows, ("key",)).withColumn("mean", mean_expr())


def upsert_host_means(spark: SparkSession, lines: DataFrame, store: str,
                      max_files: int | None = None) -> DataFrame:
    """Keep per-host valid count, exact sum and truncated mean current."""
    vs = VersionedStore(spark, store, HOST_MEAN_SCHEMA, "key")
    return vs.merge_all(lines, _host_sums, _combine_host_sums, max_files)


def _stripe_delta(lines: DataFrame) -> DataFrame:
    return count_stripes(split_sequences(lines, keep=()))


def upsert_stripe_counts(spark: SparkSession, lines: DataFrame, store: str,
                         max_files: int | None = None) -> DataFrame:
    """Add the window count maps of new sequence files into the stored maps."""
    vs = VersionedStore(spark, store, STRIPE_COUNT_SCHEMA, "item")
    return vs.merge_all(lines, _stripe_delta, merge_stripes, max_files)
