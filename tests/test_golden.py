"""Worked examples: sample sentences, sample sequences and edge cases of each rule."""

import pytest
from pyspark.sql import functions as F

from tallyline.operators import cooccurrence as co
from tallyline.operators import logs, text
from tests.helpers import line_table, rows_of

SENTENCES = [("file0", "Hadoop is an elephant"), ("file1", "Hadoop is as yellow as can be"),
             ("file2", "Oh what a yellow fellow is Hadoop")]

SEQUENCES = ["B11 C31 A10 D76 A12 B12 C31 D76 C31 A10 B12 D76 C31 B11",
             "A10 D76 D76 B12 B11 C31 D76 B12 C31 B11 A12 C31 B12 B11"]

# Expected window counts of the two sample sequences: item -> neighbor -> count.
SEQUENCE_COUNTS = {
    "A10": {"A12": 2, "B11": 4, "B12": 5, "C31": 6, "D76": 6},
    "A12": {"A10": 1, "B11": 2, "B12": 3, "C31": 4, "D76": 2},
    "B11": {"A10": 2, "A12": 2, "B12": 4, "C31": 7, "D76": 4},
    "B12": {"A10": 1, "A12": 1, "B11": 4, "C31": 6, "D76": 3},
    "C31": {"A10": 2, "A12": 2, "B11": 3, "B12": 4, "D76": 4},
    "D76": {"A10": 1, "A12": 2, "B11": 4, "B12": 5, "C31": 6},
}


def test_sample_word_count_and_in_mapper_variant(spark):
    lines = line_table(spark, SENTENCES)
    expected = {"Hadoop": 3, "Oh": 1, "a": 1, "an": 1, "as": 2, "be": 1, "can": 1, "elephant": 1,
                "fellow": 1, "is": 3, "what": 1, "yellow": 2}
    got = {r["word"]: r["cnt"] for r in text.word_count(lines).collect()}
    assert got == expected
    merged = {r["word"]: r["cnt"] for r in text.merge_counts(text.shard_word_counts(lines)).collect()}
    assert merged == expected
    # Per-file counts emit one row per distinct word per file: 17 instead of 18 tokens.
    assert text.shard_word_counts(lines).count() == 17
    assert text.words(lines).count() == 18


@pytest.mark.parametrize("line,tokens,items", [
    ("", [], [""]),
    ("   ", [], []),
    (" a", ["a"], ["", "a"]),
    ("a  b", ["a", "b"], ["a", "", "b"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("a\tb c", ["a", "b", "c"], ["a\tb", "c"]),
    ("x\x0by z\rw\fv", ["x\x0by z", "w", "v"], ["x\x0by z\rw\fv"]),
])
def test_tokenizer_and_sequence_split(spark, line, tokens, items):
    lines = line_table(spark, [line])
    got_tokens = [r["word"] for r in text.tokenize(lines).orderBy("pos").collect()]
    assert got_tokens == tokens
    assert co.split_sequences(lines).first()["items"] == items


def test_null_lines_give_nothing(spark):
    lines = line_table(spark, [None, "a b"])
    assert text.tokenize(lines).count() == 2
    assert co.split_sequences(lines).count() == 1


def test_sample_sequences_pair_counts_and_frequencies(spark):
    seqs = co.split_sequences(line_table(spark, SEQUENCES))
    counts = co.pair_counts(seqs)
    got = {}
    for r in counts.collect():
        got.setdefault(r["item"], {})[r["neighbor"]] = r["cnt"]
    assert got == SEQUENCE_COUNTS
    totals = {r["item"]: r["total"] for r in co.pair_marginals(seqs).collect()}
    assert totals == {"A10": 23, "A12": 12, "B11": 19, "B12": 15, "C31": 15, "D76": 18}
    freqs = {(r["item"], r["neighbor"]): r["rel_freq"] for r in co.pair_frequencies(seqs).collect()}
    assert len(freqs) == 30
    for item, row in SEQUENCE_COUNTS.items():
        for nb, c in row.items():
            assert freqs[(item, nb)] == c / totals[item]
    # Direct per-position windows give the same counts as the suffix rule.
    direct = co.neighbor_pairs(seqs).groupBy("item", "neighbor").count()
    assert rows_of(direct, ["item", "neighbor", "count"]) == rows_of(counts, ["item", "neighbor", "cnt"])
    assert co.neighbor_pairs(seqs).count() == 102


def test_window_example(spark):
    seqs = co.split_sequences(line_table(spark, ["a b b a c"]))
    pairs = [(r["pos"], r["item"], r["neighbor_pos"], r["neighbor"])
             for r in co.neighbor_pairs(seqs).orderBy("pos", "neighbor_pos").collect()]
    assert pairs == [(0, "a", 1, "b"), (0, "a", 2, "b"), (2, "b", 3, "a"), (2, "b", 4, "c"), (3, "a", 4, "c")]
    stripes = [r["stripe"] for r in co.occurrence_stripes(seqs).orderBy("pos").collect()]
    assert stripes == [{"b": 2}, {}, {"a": 1, "c": 1}, {"c": 1}, {}]


@pytest.mark.parametrize("line,expected", [
    ("a b b a c", {("a", "b"): 2 / 3, ("a", "c"): 1 / 3, ("b", "a"): 1 / 2, ("b", "c"): 1 / 2}),
    ("q q", {}),
    ("a ! b", {("a", "!"): 1 / 2, ("a", "b"): 1 / 2, ("!", "b"): 1.0}),
    ("a * b", {("a", "*"): 1 / 2, ("a", "b"): 1 / 2, ("*", "b"): 1.0}),
])
def test_symbol_items_are_ordinary(spark, line, expected):
    seqs = co.split_sequences(line_table(spark, [line]))
    freqs = {(r["item"], r["neighbor"]): r["rel_freq"]
             for r in co.pair_frequencies(seqs).collect()}
    assert freqs == pytest.approx(expected)


def test_empty_stripes_kept_by_stripes_dropped_by_hybrid(spark):
    seqs = co.split_sequences(line_table(spark, ["a b b a c", "q q"]))
    stripes = {r["item"]: r["stripe"] for r in co.normalize_stripes(co.count_stripes(seqs)).collect()}
    assert stripes["c"] == {} and stripes["q"] == {}
    assert stripes["a"] == pytest.approx({"b": 2 / 3, "c": 1 / 3})
    hybrid = {r["item"]: r["stripe"] for r in co.pairs_to_stripes(co.pair_counts(seqs)).collect()}
    assert set(hybrid) == {"a", "b"}
    isolated = {r["item"]: r["occurrences"] for r in co.isolated_items(seqs).collect()}
    assert isolated == {"c": 1, "q": 2}


LOG_LINES = ["h1 x 10\r", "h1 x 10", "h1 x 15", "h1 x -", "h2 x -", "h3 0", "h4 -3", "h4 -4",
             "h5 +5", "h5 007", "h6 1.0", "h6 2147483648", "h7 2147483647", "h7 2147483647", "42", "",
             "   ", None, "h8 1,024", "h8 ٣", " lead 5", "h9 -2147483648", "h9 -2147483648"]


def test_log_validation_edge_cases(spark):
    lines = line_table(spark, LOG_LINES)
    means = {r["key"]: r["mean"] for r in logs.mean_by_key(logs.log_measurements(lines, keep=())).collect()}
    assert means == {"h1": 12, "h3": 0, "h4": -3, "h5": 6, "h7": 2147483647, "": 5, "h9": -2147483648}
    rejected = {r["offset"]: r["reason"] for r in logs.rejected_lines(lines).collect()}
    assert rejected[0] == "not_an_integer"        # trailing CR
    assert rejected[14] == "too_few_fields" and rejected[15] == "too_few_fields"
    assert rejected[16] == "too_few_fields" and rejected[17] == "too_few_fields"
    assert rejected[18] == "not_an_integer" and rejected[19] == "not_an_integer"
    assert lines.count() == logs.log_measurements(lines).count() + logs.rejected_lines(lines).count()
    missing = {r["key"]: r["lines"] for r in logs.hosts_without_measurements(lines).collect()}
    assert missing == {"h2": 1, "h6": 2, "h8": 2}


def test_mean_of_means_depends_on_the_split(spark):
    lines = line_table(spark, [("s1", "k 10"), ("s1", "k 20"), ("s1", "k 31"), ("s2", "k 100")])
    m = logs.log_measurements(lines, keep=("file",))
    assert logs.mean_by_key(m).first()["mean"] == 40
    shard = {r["file"]: r["mean"] for r in logs.shard_means(m).collect()}
    assert shard == {"s1": 20, "s2": 100}
    assert logs.mean_of_means(logs.shard_means(m)).first()["mean"] == 60
    both = logs.mean_split_dependence(m).first()
    assert (both["mean"], both["mean_of_means"], both["files"]) == (40, 60, 2)


def test_pair_report_order_and_numbers(spark):
    from tallyline.operators.ordering import number_rows
    seqs = co.split_sequences(line_table(spark, SEQUENCES))
    report = co.pair_report(seqs)
    numbered = number_rows(report, [F.col("item"), F.col("is_total").desc(), F.col("neighbor")])
    rows = numbered.orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == list(range(1, 37))
    assert (rows[0]["item"], rows[0]["neighbor"], rows[0]["is_total"], rows[0]["cnt"]) == ("A10", None, True, 23)
    assert (rows[1]["item"], rows[1]["neighbor"], rows[1]["cnt"]) == ("A10", "A12", 2)
    assert (rows[6]["item"], rows[6]["is_total"]) == ("A12", True)


def test_top_neighbors_ties_break_by_neighbor(spark):
    seqs = co.split_sequences(line_table(spark, ["a c b", "a b c", "a d"]))
    top = [(r["rank"], r["neighbor"], r["cnt"]) for r in
           co.top_neighbors(seqs, 2).where("item = 'a'").orderBy("rank").collect()]
    assert top == [(1, "b", 2), (2, "c", 2)]
