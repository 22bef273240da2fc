"""Queries over a folder of line tables.

``tables_dir`` holds one Parquet table per name: ``access_lines``,
``error_lines``, ``text_lines``, ``item_lines`` (each ``file, offset, line``)
and ``source_files`` (the manifest). Each function takes a session and the
folder and returns a DataFrame; jobs that write output put it in a fresh
folder under the session's checkpoint folder.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import cooccurrence as co
from tallyline.operators import errors, item_models, logs, requests, sketches, text, traffic, word_index
from tallyline.operators.manifest import arrived_by, copied_files, with_origin
from tallyline.operators.ordering import number_rows
from tallyline.plans import jobs, upsert
from tallyline.session import fresh_path, stored
from tallyline.sources.lines import read_line_table, read_manifest

# Reference SQL (see tallyline/plans/sql) for the queries it can state exactly.
REFERENCE_SQL = {
    "word_count_job": "word_counts",
    "word_count_in_mapper_job": "word_counts",
    "word_count_upsert": "word_counts",
    "host_mean_bytes_job": "host_means",
    "host_mean_of_means_job": "host_mean_of_file_means",
    "host_mean_upsert": "host_sums",
    "pair_frequencies_job": "pair_frequencies",
    "stripe_frequencies_job": "item_stripe_frequencies",
    "hybrid_stripes_job": "nonempty_stripe_frequencies",
    "stripe_count_upsert": "item_stripe_counts",
    "neighbor_pairs": "neighbor_pairs",
    "occurrence_stripes": "position_stripes",
    "pair_counts": "pair_counts",
    "pair_marginals": "pair_marginals",
    "pair_report": "pair_report",
    "merge_stripes": "item_stripe_counts",
    "isolated_items": "isolated_items",
    "top_neighbors": "top_neighbors",
    "hosts_without_measurements": "hosts_without_valid_values",
    "mean_split_dependence": "host_mean_beside_mean_of_means",
    "collection_word_counts": "collection_word_counts",
    "server_host_means": "server_host_means",
    "store_pair_frequencies": "store_pair_frequencies",
    "word_top_neighbors": "word_top_neighbors",
    "word_count_as_of": "word_counts_as_of_default_cutoff",
    "tokenize": "token_positions",
    "split_sequences": "item_sequences",
    "shard_word_counts": "shard_word_counts",
    "word_pair_frequencies": "word_pair_frequencies",
    "word_stripe_frequencies": "word_stripe_frequencies",
    "log_fields": "log_fields",
    "log_measurements": "log_measurements",
    "rejected_log_lines": "rejected_log_lines",
    "shard_means": "file_host_means",
    "rejection_summary": "line_outcome_counts",
    "request_table_job": "typed_requests",
    "corpus_index_job": "word_positions",
    "corpus_phrases": "phrases",
    "traffic_report_job": "traffic_report",
    "daily_active_clients": "daily_clients",
    "error_request_trace": "errors_with_requests",
}

TOP_K = 10
# Arrival time that parts early files from late ones unless another is given.
DEFAULT_CUTOFF = "2026-03-15 00:00:00"
# Frequent items: the share a word or pair must reach, and the allowed error.
HEAVY_WORD_SUPPORT, HEAVY_WORD_TOLERANCE = 0.001, 0.00005
FREQUENT_PAIR_SUPPORT, FREQUENT_PAIR_TOLERANCE = 0.0001, 0.000005


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lines_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, name))


def manifest_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_manifest(spark, table_path(tables_dir, "source_files"))


def sequences_of(spark: SparkSession, tables_dir: str, name: str = "item_lines",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    return co.split_sequences(lines_of(spark, tables_dir, name), keep=keep)


# --- jobs over the line tables -------------------------------------------------------

def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_word_count(spark, table_path(tables_dir, "text_lines"), fresh_path(spark, "word_count"))


def word_count_in_mapper_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_word_count_in_mapper(spark, table_path(tables_dir, "text_lines"),
                                         fresh_path(spark, "word_count_in_mapper"))


def host_mean_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_host_mean(spark, table_path(tables_dir, "access_lines"), fresh_path(spark, "host_mean"))


def host_mean_of_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_host_mean_of_means(spark, table_path(tables_dir, "access_lines"),
                                       fresh_path(spark, "host_mean_of_means"))


def pair_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_pair_frequencies(spark, table_path(tables_dir, "item_lines"),
                                     fresh_path(spark, "pair_frequencies"))


def stripe_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_stripe_frequencies(spark, table_path(tables_dir, "item_lines"),
                                       fresh_path(spark, "stripe_frequencies"))


def hybrid_stripes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_hybrid_stripes(spark, table_path(tables_dir, "item_lines"),
                                   fresh_path(spark, "hybrid_stripes"))


def request_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = jobs.run_request_table(spark, table_path(tables_dir, "access_lines"), fresh_path(spark, "request_table"))
    return table.drop("day")


def corpus_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_word_index(spark, table_path(tables_dir, "text_lines"), fresh_path(spark, "word_index"))


# --- incremental merges ------------------------------------------------------------

def _runs_of(lines: DataFrame, runs: int) -> int:
    """Files per run so that the pending files are merged in about ``runs`` runs."""
    n_files = lines.select("file").distinct().count()
    return max(1, math.ceil(n_files / runs))


def word_count_upsert(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    lines = lines_of(spark, tables_dir, "text_lines")
    return upsert.upsert_word_counts(spark, lines, fresh_path(spark, "word_count_store"),
                                     max_files=_runs_of(lines, runs))


def host_mean_upsert(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    lines = lines_of(spark, tables_dir, "access_lines")
    return upsert.upsert_host_means(spark, lines, fresh_path(spark, "host_mean_store"),
                                    max_files=_runs_of(lines, runs))


def stripe_count_upsert(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    lines = lines_of(spark, tables_dir, "item_lines")
    return upsert.upsert_stripe_counts(spark, lines, fresh_path(spark, "stripe_count_store"),
                                       max_files=_runs_of(lines, runs))


# --- word operators ----------------------------------------------------------------

def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize(lines_of(spark, tables_dir, "text_lines"))


def shard_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.shard_word_counts(lines_of(spark, tables_dir, "text_lines"))


def collection_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = with_origin(lines_of(spark, tables_dir, "text_lines"), manifest_of(spark, tables_dir), "collection")
    return text.word_count(lines, by=("collection",))


def word_count_as_of(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    lines = arrived_by(lines_of(spark, tables_dir, "text_lines"), manifest_of(spark, tables_dir), cutoff)
    return text.word_count(lines)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct(text.words(lines_of(spark, tables_dir, "text_lines")), "word",
                                    "distinct_words", lg_k=16)


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.frequent_items(text.words(lines_of(spark, tables_dir, "text_lines")), "word",
                                   HEAVY_WORD_SUPPORT, HEAVY_WORD_TOLERANCE)


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.file_keywords(lines_of(spark, tables_dir, "text_lines"), TOP_K)


def word_count_by_case_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.merge_word_forms(text.word_count(lines_of(spark, tables_dir, "text_lines")))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_index.phrases(lines_of(spark, tables_dir, "text_lines"))


# --- log operators -----------------------------------------------------------------

def log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_fields(lines_of(spark, tables_dir, "access_lines"))


def log_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_measurements(lines_of(spark, tables_dir, "access_lines"))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.rejected_lines(lines_of(spark, tables_dir, "access_lines"))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    both = lines_of(spark, tables_dir, "access_lines").unionByName(lines_of(spark, tables_dir, "error_lines"))
    return logs.rejection_summary(both)


def shard_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.shard_means(logs.log_measurements(lines_of(spark, tables_dir, "access_lines"), keep=("file",)))


def mean_split_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.mean_split_dependence(
        logs.log_measurements(lines_of(spark, tables_dir, "access_lines"), keep=("file",)))


def hosts_without_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.hosts_without_measurements(lines_of(spark, tables_dir, "access_lines"))


def server_host_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    measured = logs.log_measurements(lines_of(spark, tables_dir, "access_lines"), keep=("file",))
    sums = logs.key_sums(measured, ("file", "key"))
    return logs.merge_key_sums(with_origin(sums, manifest_of(spark, tables_dir), "server"),
                               ("server", "key")).select("server", "key", logs.mean_expr().alias("mean"))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.client_visits(lines_of(spark, tables_dir, "access_lines"))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.line_lateness(lines_of(spark, tables_dir, "access_lines"), manifest_of(spark, tables_dir))


def daily_active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_clients(lines_of(spark, tables_dir, "access_lines"))


def traffic_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.traffic_report(lines_of(spark, tables_dir, "access_lines"), manifest_of(spark, tables_dir))


def error_request_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return errors.errors_with_requests(lines_of(spark, tables_dir, "error_lines"),
                                       lines_of(spark, tables_dir, "access_lines"), manifest_of(spark, tables_dir))


def duplicate_file_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    kinds = {"access": "access_lines", "error": "error_lines", "text": "text_lines", "items": "item_lines"}
    lines = [lines_of(spark, tables_dir, table).withColumn("kind", F.lit(kind)) for kind, table in kinds.items()]
    return copied_files(reduce(DataFrame.unionByName, lines), manifest_of(spark, tables_dir))


def approx_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = logs.log_fields(lines_of(spark, tables_dir, "access_lines"), keep=())
    return sketches.approx_distinct(keys, "key", "distinct_hosts", lg_k=16)


# --- sequence operators ------------------------------------------------------------

def split_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.split_sequences(lines_of(spark, tables_dir, "item_lines"))


def neighbor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.neighbor_pairs(sequences_of(spark, tables_dir, keep=("file", "offset")))


def occurrence_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.occurrence_stripes(sequences_of(spark, tables_dir, keep=("file", "offset")))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.pair_counts(sequences_of(spark, tables_dir))


def pair_marginals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.pair_marginals(sequences_of(spark, tables_dir))


def pair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Numbering sorts, which reads its input twice.
    report = stored(co.pair_report(sequences_of(spark, tables_dir)), "pair-report")
    numbered = number_rows(report, [F.col("item"), F.col("is_total").desc(), F.col("neighbor")])
    return numbered.select("row_no", "item", "neighbor", "is_total", "cnt")


def merge_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.count_stripes(sequences_of(spark, tables_dir))


def isolated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.isolated_items(sequences_of(spark, tables_dir))


def top_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.top_neighbors(sequences_of(spark, tables_dir), TOP_K)


def store_pair_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = with_origin(lines_of(spark, tables_dir, "item_lines"), manifest_of(spark, tables_dir), "store")
    seqs = co.split_sequences(lines, keep=("store",))
    return co.pair_frequencies(seqs, by=("store",))


def approx_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = co.distinct_neighbor_occurrences(sequences_of(spark, tables_dir))
    return sketches.approx_distinct_by(occ, "item", "neighbor", "distinct_neighbors")


def frequent_pairs_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = co.neighbor_occurrences(sequences_of(spark, tables_dir))
    # Items contain no space, so "item neighbor" identifies the pair.
    keyed = occ.select(F.concat_ws(" ", "item", "neighbor").alias("pair"))
    found = sketches.frequent_items(keyed, "pair", FREQUENT_PAIR_SUPPORT, FREQUENT_PAIR_TOLERANCE)
    return found.select(F.substring_index("pair", " ", 1).alias("item"),
                        F.substring_index("pair", " ", -1).alias("neighbor"), "est_cnt")


def next_item_backtest(spark: SparkSession, tables_dir: str, split: str = DEFAULT_CUTOFF) -> DataFrame:
    lines, manifest = lines_of(spark, tables_dir, "item_lines"), manifest_of(spark, tables_dir)
    early = F.col("arrived_at") < F.lit(split).cast("timestamp_ntz")
    training = lines.join(manifest.where(early).select("file"), "file", "left_semi")
    test = with_origin(lines, manifest.where(~early), "store")
    return item_models.next_item_hits(co.split_sequences(training, keep=()),
                                      co.split_sequences(test, keep=("store",)), "store", TOP_K)


def frequent_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_models.frequent_item_sets(sequences_of(spark, tables_dir))


def item_walk_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_models.walk_scores(sequences_of(spark, tables_dir))


# --- words as sequences ------------------------------------------------------------

def word_pair_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.pair_frequencies(sequences_of(spark, tables_dir, "text_lines"))


def word_stripe_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.stripe_frequencies(sequences_of(spark, tables_dir, "text_lines"))


def word_top_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.top_neighbors(sequences_of(spark, tables_dir, "text_lines"), TOP_K)
