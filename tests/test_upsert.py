"""Incremental stores merge each file exactly once, across stops and restarts."""

import os
import tempfile

import pytest

from tallyline.operators import cooccurrence as co
from tallyline.operators import text
from tallyline.plans import upsert
from tests.helpers import line_table, rows_of

TEXT = [("c/1", "a b a"), ("c/1", "a b a"), ("c/2", "B b,"), ("c/2", None), ("c/3", "a"),
        ("c/1.1", "a b a"), ("c/4", "   ")]


def _store():
    return os.path.join(tempfile.mkdtemp(prefix="tallyline-store-"), "store")


def test_word_counts_equal_batch_in_any_batching(spark):
    lines = line_table(spark, TEXT)
    for max_files in (None, 1, 2):
        got = upsert.upsert_word_counts(spark, lines, _store(), max_files=max_files)
        assert rows_of(got) == rows_of(text.word_count(lines))


def test_new_files_are_added_to_stored_counts(spark):
    store = _store()
    first = line_table(spark, TEXT[:3])
    upsert.upsert_word_counts(spark, first, store)
    grown = line_table(spark, TEXT)
    got = upsert.upsert_word_counts(spark, grown, store)
    assert rows_of(got) == rows_of(text.word_count(grown))
    # Running again with nothing new changes nothing.
    assert rows_of(upsert.upsert_word_counts(spark, grown, store)) == rows_of(got)


def test_stop_before_commit_neither_loses_nor_doubles(spark, monkeypatch):
    store = _store()
    lines = line_table(spark, TEXT)
    upsert.upsert_word_counts(spark, lines, store, max_files=2)
    real_commit = upsert.VersionedStore.commit

    def failing_commit(self, version, attempt):
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert.VersionedStore, "commit", failing_commit)
    extra = line_table(spark, TEXT + [("c/5", "a z")])
    with pytest.raises(RuntimeError):
        upsert.upsert_word_counts(spark, extra, store, max_files=2)
    monkeypatch.setattr(upsert.VersionedStore, "commit", real_commit)
    got = upsert.upsert_word_counts(spark, extra, store, max_files=2)
    assert rows_of(got) == rows_of(text.word_count(extra))


def test_host_sums_and_stripes(spark):
    logs_lines = line_table(spark, [("a/1", "h 10"), ("a/1", "h -"), ("a/2", "h 21"), ("a/2", "g +3"), ("a/3", "x")])
    got = upsert.upsert_host_means(spark, logs_lines, _store(), max_files=1)
    rows = {r["key"]: (r["n"], r["total"], r["mean"]) for r in got.collect()}
    assert rows == {"h": (2, 31, 15), "g": (1, 3, 3)}
    items = line_table(spark, [("s/1", "a b b a c"), ("s/2", "q q"), ("s/3", "a c")])
    stripes = upsert.upsert_stripe_counts(spark, items, _store(), max_files=1)
    assert rows_of(stripes) == rows_of(co.count_stripes(co.split_sequences(items)))
    assert {r["item"]: r["stripe"] for r in stripes.collect()}["q"] == {}


def test_a_run_rewrites_only_the_divisions_it_touches(spark):
    store = _store()
    first = [("c/1", " ".join(f"w{i}" for i in range(300)))]
    upsert.upsert_word_counts(spark, line_table(spark, first), store)
    table = upsert.VersionedStore(spark, store, upsert.WORD_COUNT_SCHEMA, "word")
    before = table.divisions(table.latest())
    lines = line_table(spark, [*first, ("c/2", "w7 w7 w8")])
    assert rows_of(upsert.upsert_word_counts(spark, lines, store)) == rows_of(text.word_count(lines))
    after = table.divisions(table.latest())
    assert len(before) == upsert.DIVISIONS and len(after.items() - before.items()) <= 2
    written = os.listdir(os.path.join(store, "versions", table.latest().attempt, "table"))
    assert len([d for d in written if d.startswith("division=")]) == len(after.items() - before.items())


def test_files_of_older_versions_of_a_call_are_removed(spark):
    store = _store()
    lines = line_table(spark, [(f"c/{i}", f"w{i} w{i + 1}") for i in range(6)])
    upsert.upsert_word_counts(spark, lines, store, max_files=1)
    table = upsert.VersionedStore(spark, store, upsert.WORD_COUNT_SCHEMA, "word")
    held = {(d, a) for a in os.listdir(os.path.join(store, "versions"))
            for d in os.listdir(os.path.join(store, "versions", a, "table")) if d.startswith("division=")}
    used = {(f"division={d}", a) for d, a in table.divisions(table.latest()).items()}
    assert used <= held and len(held) <= len(used) + 2
