"""Laws between queries, and error bounds of the estimates, on the generated tables."""

import os

import pytest
from pyspark.sql import functions as F

from tallyline.operators import cooccurrence as co
from tallyline.operators import logs, sketches, text
from tallyline.plans import tables
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_in_mapper_and_repartitioned_counts_agree(spark, sf):
    lines = tables.lines_of(spark, sf, "text_lines")
    plain = rows_of(text.word_count(lines))
    assert rows_of(text.merge_counts(text.shard_word_counts(lines))) == plain
    assert rows_of(text.word_count(lines.repartition(13))) == plain


def test_measurements_and_rejections_partition_the_input(spark, sf):
    lines = tables.lines_of(spark, sf, "access_lines")
    assert logs.log_measurements(lines).count() + logs.rejected_lines(lines).count() == lines.count()
    summary = logs.rejection_summary(lines).groupBy("file").agg(F.sum("lines").alias("n"))
    per_file = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    assert rows_of(summary) == rows_of(per_file)


def test_single_shard_mean_of_means_equals_mean(spark, sf):
    m = logs.log_measurements(tables.lines_of(spark, sf, "access_lines"), keep=("file",))
    one = m.withColumn("file", F.lit("all"))
    assert rows_of(logs.mean_of_means(logs.shard_means(one))) == rows_of(logs.mean_by_key(m))


def test_stripes_sum_to_one_and_agree_with_pairs(spark, sf):
    seqs = tables.sequences_of(spark, sf)
    stripes = co.normalize_stripes(co.count_stripes(seqs))
    sums = stripes.where(F.size("stripe") > 0).select(
        F.aggregate(F.map_values("stripe"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    exploded = stripes.select("item", F.explode("stripe").alias("neighbor", "rel_freq"))
    assert rows_of(exploded) == rows_of(co.pair_frequencies(seqs))
    empty = {r["item"] for r in stripes.where(F.size("stripe") == 0).collect()}
    assert empty == {r["item"] for r in co.isolated_items(seqs).collect()}


def test_distinct_estimates_within_five_percent(spark, sf):
    words = text.words(tables.lines_of(spark, sf, "text_lines"))
    exact = words.select("word").distinct().count()
    est = tables.approx_distinct_words(spark, sf).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact
    keys = logs.log_fields(tables.lines_of(spark, sf, "access_lines"), keep=())
    exact_h = keys.select("key").distinct().count()
    est_h = tables.approx_distinct_hosts(spark, sf).first()["distinct_hosts"]
    assert abs(est_h - exact_h) <= 0.05 * exact_h
    occ = co.neighbor_occurrences(tables.sequences_of(spark, sf))
    exact_n = occ.groupBy("item").agg(F.countDistinct("neighbor").alias("d"))
    est_n = tables.approx_neighbor_counts(spark, sf)
    joined = exact_n.join(est_n, "item", "full")
    assert joined.where(F.col("d").isNull() | F.col("distinct_neighbors").isNull()).count() == 0
    assert joined.where(F.abs(F.col("distinct_neighbors") - F.col("d")) > 0.05 * F.col("d")).count() == 0


def _check_frequent(found, exact, key, support, tolerance):
    n = exact.agg(F.sum("cnt")).first()[0]
    got = {tuple(r[k] for k in key): r["est_cnt"] for r in found.collect()}
    truth = {tuple(r[k] for k in key): r["cnt"] for r in exact.collect()}
    for k, c in truth.items():
        if c >= support * n:
            assert k in got
    for k, e in got.items():
        assert truth[k] >= (support / 2) * n
        assert abs(e - truth[k]) <= tolerance * n


def test_heavy_hitters_and_frequent_pairs_meet_their_bounds(spark, sf):
    exact_words = text.word_count(tables.lines_of(spark, sf, "text_lines"))
    _check_frequent(tables.heavy_hitter_words(spark, sf), exact_words, ["word"], 0.001, 0.00005)
    exact_pairs = co.pair_counts(tables.sequences_of(spark, sf))
    _check_frequent(tables.frequent_pairs_approx(spark, sf), exact_pairs, ["item", "neighbor"],
                    0.0001, 0.000005)


def test_misra_gries_bound_holds_when_counters_overflow(spark):
    # A tiny capacity forces the summary to shed counters many times.
    values = [f"w{i % 37}" for i in range(3000)] + ["hot"] * 900
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(3)
    found = {r["word"]: r["est_cnt"] for r in sketches.frequent_items(df, "word", 0.2, 0.05).collect()}
    assert set(found) == {"hot"}
    assert abs(found["hot"] - 900) <= 0.05 * len(values)


def test_word_count_as_of_grows_with_cutoff(spark, sf):
    early = rows_of(tables.word_count_as_of(spark, sf, "2026-03-05 00:00:00"))
    late = rows_of(tables.word_count_as_of(spark, sf, "2026-03-25 00:00:00"))
    early_map = {k[0]: k[1] for k in early}
    late_map = {k[0]: k[1] for k in late}
    assert all(late_map.get(w, 0) >= c for w, c in early_map.items())
    assert tables.word_count_as_of(spark, sf, "2000-01-01 00:00:00").count() == 0
