"""Periodic runs against a search of every period."""

import random

from tallyline.llm import word_runs
from tallyline.llm.word_runs import MIN_WORDS, build_grammar, find_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(MIN_WORDS, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 6, 50])) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            if len(words) > 4:
                at, period, times = rng.randrange(len(words)), rng.randrange(1, 20), rng.randrange(1, 6)
                words[at:at + period * times] = words[at:at + period] * times
        assert [tuple(r) for r in find_runs(words).tolist()] == every_run(words)


def test_words_of_very_many_runs():
    shorter, longer = [b"a"], [b"a", b"b"]
    while len(longer) < 1500:
        shorter, longer = longer, longer + shorter
    assert [tuple(r) for r in find_runs(longer).tolist()] == every_run(longer)


def test_a_long_text():
    rng = random.Random(2)
    words = [b"%d" % rng.randrange(5000) for _ in range(100_000)]
    words[40_000:] = words[40_000:43_000] * 20
    assert find_runs(words).tolist() == [[40_000, 60_000, 3000]]
    assert find_runs([b"x"] * 100_000).tolist() == [[0, 100_000, 1]]


def test_the_grammar_derives_its_text():
    text = [0, 1, 0, 1, 2, 0, 1, 0, 1, 2, 3, 3, 3, 3, 3]
    rules = build_grammar(text)

    def derived(symbol):
        return [symbol] if symbol < 4 else [s for part in rules[symbol - 4] for s in derived(part)]

    assert derived(3 + len(rules)) == text and len(rules) < len(text) - 1


def test_repeats_are_left_out(spark):
    said = "so it goes again "
    rows = [(1, "first " + said * 5 + "last", 7), (2, None, 7), (3, "", 7), (None, "one\ttwo", 7), (1, "a " * 11, 7), (1, "a " * 12, 7)]
    found = word_runs.collapse_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs int"))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    assert [(r["collapsed"], [tuple(x) for x in r["runs"]]) for r in found.collect()] == [
        ("first so it goes again last", [(1, 20, 4)]), ("", []), ("", []), ("one two", []), (" ".join("a" * 11), []), ("a", [(0, 12, 1)])]
    assert found.limit(0).count() == 0
