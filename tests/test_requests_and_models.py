"""Visits, lateness, keywords, word forms, file copies and item models on rows worked out by hand."""

from datetime import datetime
from itertools import combinations

import pytest

from tallyline import cli
from tallyline.operators import cooccurrence as co
from tallyline.operators import item_models, text
from tallyline.operators.manifest import copied_files
from tallyline.plans import tables
from tests.helpers import line_table


def _request(client, clock, size="5"):
    return f'{client} - - [07/Mar/2026:{clock} -0800] "GET /" 200 {size}'


def test_keywords_and_word_forms(spark):
    lines = line_table(spark, [("f", "all x x y"), ("g", "all"), ("h", None)])
    got = [tuple(r) for r in text.file_keywords(lines, 2).orderBy("file", "rank").collect()]
    assert got == [("f", 1, "x", 2, 1, 1.386294), ("f", 2, "y", 1, 1, 0.693147), ("g", 1, "all", 1, 2, 0.0)]
    counts = text.word_count(line_table(spark, ["Maß, MASS mass' a-b ... !"]))
    got = {r["word"]: (r["folded"], r["folded_cnt"], r["forms"]) for r in text.merge_word_forms(counts).collect()}
    assert got == {"Maß,": ("mass", 3, 3), "MASS": ("mass", 3, 3), "mass'": ("mass", 3, 3),
                   "a-b": ("a-b", 1, 1), "...": ("", 2, 2), "!": ("", 2, 2)}


def test_copies_name_the_earliest_file(spark):
    rows = [("text", "b", 0, "x"), ("text", "b", 0, "x"), ("text", "a", 0, "x"), ("text", "c", 0, "x"),
            ("text", "n", 0, None), ("text", "e", 0, ""), ("items", "z", 0, "x")]
    lines = spark.createDataFrame(rows, "kind string, file string, offset bigint, line string")
    manifest = spark.createDataFrame([("b", datetime(2026, 3, 1)), ("c", datetime(2026, 3, 2)), ("a", None)],
                                     "file string, arrived_at timestamp_ntz")
    got = sorted(tuple(r) for r in copied_files(lines, manifest).collect())
    assert got == [("text", "a", "b", 1), ("text", "c", "b", 1)]


def test_next_items_sets_and_walk(spark):
    seqs = co.split_sequences(line_table(spark, ["a b", "a b c", "c"]), keep=())
    test = co.split_sequences(line_table(spark, [("s1", "a b b c a"), ("s2", "a")]), keep=("file",))
    assert [tuple(r) for r in item_models.next_item_hits(seqs, test, "file", 1).collect()] == [("s1", 3, 2, 2 / 3)]
    sets = {tuple(r["items"]): r["cnt"] for r in item_models.frequent_item_sets(seqs, 50).collect()}
    assert sets == {("a", "b"): 2}
    shares = {"a": {"b": 2 / 3, "c": 1 / 3}, "b": {"c": 1.0}, "c": {}}
    want = dict.fromkeys(shares, 1 / 3)
    for _ in range(200):
        want = {i: 0.05 + 0.85 * (want["c"] / 3 + sum(want[a] * s.get(i, 0) for a, s in shares.items())) for i in shares}
    got = {r["item"]: r["score"] for r in item_models.walk_scores(seqs).collect()}
    assert got == pytest.approx(want, rel=1e-4)


def test_shares_of_an_item_travel_in_one_row(spark):
    rows = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("a", "d", 0.25)]
    runs = item_models._share_runs(spark.createDataFrame(rows, "item string, neighbor string, rel_freq double").coalesce(1))
    assert [tuple(r) for r in runs.collect()] == [("a", ["b", "c"], [0.5, 0.5]), ("b", ["c"], [1.0]), ("a", ["d"], [0.25])]
    weights = spark.createDataFrame([("a", 2.0), ("b", 3.0)], "item string, weight double")
    passed = item_models._passed_on(runs.join(weights, "item")).groupBy("item").sum("weight")
    assert {r[0]: r[1] for r in passed.collect()} == {"b": 1.0, "c": 4.0, "d": 0.5}


def test_sets_are_counted_in_blocks_of_bits(spark, monkeypatch):
    monkeypatch.setattr(item_models, "SETS_PER_CHUNK", 2)
    lines = [" ".join(w for w, step in zip("abcdé", (1, 2, 3, 4, 5)) if n % step == 0) for n in range(150)] + ["   ", None, "a a b"]
    seqs = co.split_sequences(line_table(spark, lines), keep=())
    held = [set(line.split()) for line in lines if line is not None]
    want = {}
    for size in range(2, 6):
        for items in combinations("abcdé", size):
            cnt = sum(h.issuperset(items) for h in held)
            if 100 * cnt >= 3 * len(held):
                want[items] = (cnt, cnt / len(held))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {tuple(r["items"]): (r["cnt"], r["share"]) for r in item_models.frequent_item_sets(seqs, 3).collect()}
        # A row of bits, in whole words, for each name.
        assert {len(r["bits"]) for r in item_models._bit_blocks(seqs, ["a", "b", "c"]).collect()} == {24}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == want and max(map(len, got)) > 2
    assert item_models.frequent_item_sets(seqs.where("false")).collect() == []


def test_merged_position_stripes_keep_empty_maps(spark):
    seqs = co.split_sequences(line_table(spark, ["a b b a c", "q q", "a c"]))
    stripes = {r["item"]: r["stripe"] for r in co.merge_stripes(co.occurrence_stripes(seqs)).collect()}
    assert stripes == {"a": {"b": 2, "c": 2}, "b": {"a": 1, "c": 1}, "c": {}, "q": {}}


@pytest.fixture
def listed_tables(spark, tmp_path):
    """Tables with an unlisted file, a null arrival, a second copy and a repeated row."""
    rows = {"text_lines": [("t1", "x y"), ("t1.1", "x y"), ("late", "x"), ("unlisted", "x")],
            "access_lines": [("l1", "h 10"), ("l1.1", "h 15"), ("late", "h -"), ("unlisted", "h 99")],
            "item_lines": [("i1", "a b"), ("i1.1", "a c"), ("late", "a b"), ("unlisted", "a z")]}
    for name, lines in rows.items():
        table = line_table(spark, lines)
        table.unionByName(table.where("offset = 0")).write.parquet(f"{tmp_path}/{name}.parquet")
    files = [(f, "k", "o", datetime(2026, 3, 1)) for f in ("t1", "t1.1", "l1", "l1.1", "i1", "i1.1")]
    spark.createDataFrame([*files, ("late", "k", "o", None)],
                          "file string, kind string, origin string, arrived_at timestamp_ntz").write.parquet(
        f"{tmp_path}/source_files.parquet")
    return str(tmp_path)


def test_manifest_queries(spark, listed_tables):
    def rows(query):
        return sorted(tuple(r) for r in query(spark, listed_tables).collect())
    assert rows(tables.collection_word_counts) == [("o", "x", 4), ("o", "y", 3)]
    assert rows(tables.word_count_as_of) == [("x", 3), ("y", 3)]
    assert rows(tables.server_host_means) == [("o", "h", 11)]
    assert rows(tables.store_pair_frequencies) == [("o", "a", "b", 0.75), ("o", "a", "c", 0.25)]


def test_command_line_job(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("b a\nb\n")
    cli.main(["word-count", str(tmp_path / "in"), str(tmp_path / "out"), "--format", "text"])
    assert [r["value"] for r in spark.read.text(str(tmp_path / "out")).collect()] == ["a\t1", "b\t2"]
