"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import os

import pytest

from tallyline.operators import cooccurrence as co
from tallyline.operators import logs, text
from tallyline.plans import tables, upsert

PLAIN = ["pair_counts", "pair_marginals", "merge_stripes",
         "top_neighbors", "isolated_items", "collection_word_counts", "server_host_means",
         "store_pair_frequencies", "log_measurements", "rejected_log_lines", "mean_split_dependence",
         "word_pair_frequencies", "approx_neighbor_counts", "neighbor_pairs", "occurrence_stripes"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("query", PLAIN)
def test_no_python_and_no_cartesian(spark, sf, query):
    plan = _plan(getattr(tables, query)(spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, sf):
    plan = _plan(tables.log_measurements(spark, sf).select("key", "value"))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(tables.word_count_as_of(spark, sf))
    assert "ReadSchema: struct<file:string,arrived_at:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(arrived_at)" in plan


def test_jobs_aggregate_before_they_shuffle(spark, sf):
    for df in (text.word_count(tables.lines_of(spark, sf, "text_lines")),
               logs.mean_by_key(logs.log_measurements(tables.lines_of(spark, sf, "access_lines"), keep=()))):
        plan = _plan(df)
        assert plan.count("HashAggregate") == 2 and plan.count("Exchange") == 1
        assert "Python" not in plan and "split(" not in plan


def test_totals_build_no_pairs_and_frequencies_need_no_window(spark, sf):
    assert _plan(tables.pair_marginals(spark, sf)).count("Generate explode") == 1
    assert "Window" not in _plan(co.pair_frequencies(tables.sequences_of(spark, sf)))


SPLIT_ALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}


@pytest.mark.parametrize("join", [
    # One item has all pairs, and one word is in every file.
    lambda spark: co.pair_frequencies(spark.range(20000).selectExpr("array('hot', uuid()) AS items")),
    lambda spark: text.file_keywords(spark.range(20000).selectExpr("uuid() AS file", "concat('hot own', id) AS line"))])
def test_a_hot_key_is_split(spark, join):
    before = {k: spark.conf.get(k, None) for k in SPLIT_ALL}
    try:
        for k, v in SPLIT_ALL.items():
            spark.conf.set(k, v)
        found = join(spark)
        found.write.format("noop").mode("overwrite").save()
        found.collect()
        assert "skew=true" in _plan(found)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_upserts_pick_files_in_parallel_and_prune_the_scan(spark, sf, tmp_path):
    plans = []
    lines = tables.lines_of(spark, sf, "text_lines")

    def aggregate(new):
        plans.append(_plan(new))
        return text.word_count(new)

    store = upsert.VersionedStore(spark, str(tmp_path / "store"), upsert.WORD_COUNT_SCHEMA, "word")
    assert "TakeOrderedAndProject" not in _plan(store.pending_files(lines))
    store.merge_all(lines, aggregate, text.merge_counts)
    assert "GreaterThanOrEqual(file," in plans[0] and "LessThanOrEqual(file," in plans[0]
