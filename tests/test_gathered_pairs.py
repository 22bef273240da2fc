"""Pair counting over tasks that each hold all rows of their items, except for frequent items."""

from collections import Counter

import pytest

from tallyline.operators import cooccurrence as co
from tests.helpers import line_table, rows_of

# "the" has far more than a hundredth of all window members; the other items have less.
LINES = ([f"the w{i}  w{i + 1} the w{i + 2}" for i in range(150)] + ["w3 w4 w3 w5", "", "last", "   ", None, "the w3 w4"])


def _windows(lines):
    """Window members counted position by position."""
    counts = Counter()
    for line in lines:
        items = [] if line is None or (line and not line.strip(" ")) else line.rstrip(" ").split(" ")
        for pos, item in enumerate(items):
            for later in items[pos + 1:]:
                if later == item:
                    break
                counts[item, later] += 1
    return counts


@pytest.fixture
def seqs(spark, monkeypatch):
    monkeypatch.setattr(co, "PAIRS_PER_TASK", 50)
    return co.split_sequences(line_table(spark, LINES), keep=())


def test_both_parts_give_all_pairs(seqs):
    expected = _windows(LINES)
    assert {(r["item"], r["neighbor"]): r["cnt"] for r in co.pair_counts(seqs).collect()} == expected
    stripes = {r["item"]: r["stripe"] for r in co.count_stripes(seqs).collect()}
    assert {(a, b): n for a, stripe in stripes.items() for b, n in stripe.items()} == expected
    assert stripes["last"] == {}


def test_tasks_grow_with_the_pairs_and_frequent_items_are_apart(seqs):
    rare, frequent = co.gathered_occurrences(seqs, co.pair_marginals(seqs))
    assert rare.rdd.getNumPartitions() >= sum(_windows(LINES).values()) / 50
    assert {r["item"] for r in frequent.select("item").distinct().collect()} == {"the", ""}
    assert rare.where("item IN ('the', '')").count() == 0


def test_pairs_of_other_items_are_shuffled_once(seqs):
    rare, _ = co.gathered_occurrences(seqs, co.pair_marginals(seqs))
    counts = rare.groupBy("item", "neighbor").count().groupBy("item").sum("count")
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_pairs_are_counted_without_a_row_for_each_window_member(seqs):
    counts = co.pair_counts(seqs.where("NOT array_contains(items, 'the')"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "split(_text" not in plan


def test_items_may_go_on_in_the_next_batch(seqs):
    spark, expected = seqs.sparkSession, _windows(LINES)
    totals = Counter()
    for (item, _), n in expected.items():
        totals[item] += n
    for rows in ("1", "3"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
        try:
            counts = [tuple(r) for r in co.pair_counts(seqs).select("item", "neighbor", "cnt").collect()]
            shares = [tuple(r) for r in co.pair_frequencies(seqs).collect()]
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert sorted(counts) == sorted((a, b, n) for (a, b), n in expected.items())
        assert sorted(shares) == sorted((a, b, n / totals[a]) for (a, b), n in expected.items())


def test_estimates_see_each_neighbor_once_per_line(seqs):
    once = co.distinct_neighbor_occurrences(co.split_sequences(line_table(seqs.sparkSession, ["a b c b a b"]), keep=()))
    assert rows_of(once) == Counter([("a", "b"), ("a", "c"), ("b", "c"), ("b", "a"), ("c", "b"), ("c", "a")])


def test_merging_stripes_shuffles_them_once(seqs):
    stripes = co.merge_stripes(co.occurrence_stripes(seqs, keep=()))
    assert stripes._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
