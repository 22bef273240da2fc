"""Streaming jobs give the batch result whatever the batching, and survive restarts."""

import os
import tempfile

import pytest

from tallyline import streaming
from tallyline.operators import cooccurrence as co
from tallyline.operators import logs, text
from tallyline.streaming.jobs import read_clean
from tallyline.streaming import publish as publish_module
from tallyline.streaming.publish import publish, publisher, read_current
from tests.helpers import line_table, rows_of

TEXT_WAVES = [[("t/a.txt", "the cat  sat"), ("t/a.txt", None), ("t/b.txt", "the dog\tran")],
              [("t/c.txt", "The cat, the hat"), ("t/c.txt", "")],
              [("t/a.txt.1", "the cat  sat"), ("t/d.txt", "x\x0by the")]]
LOG_WAVES = [[("l/1", "h1 - - [t] \"GET /\" 200 10"), ("l/1", "h1 x 15"), ("l/1", "h2 x -"), ("l/1", "42")],
             [("l/2", "h1 x -4"), ("l/2", None), ("l/2", " lead 7"), ("l/2", "h3 x 2147483648")],
             [("l/3", "h3 x 5"), ("l/3", "h1 x 512\r"), ("l/3", "h1 x 10")]]
ITEM_WAVES = [[("s/1", "a b b a c"), ("s/1", "q q")], [("s/2", "a ! b"), ("s/2", "")],
              [("s/3", "a * b"), ("s/3", " a  c")]]


def _run_waves(spark, waves, start):
    """Land each wave as new Parquet files and run the job once per wave (each run resumes)."""
    landing = tempfile.mkdtemp(prefix="tallyline-landing-")
    first_offset = 0
    for wave in waves:
        line_table(spark, wave, start=first_offset).write.mode("append").parquet(landing)
        first_offset += len(wave)
        query = start(streaming.line_stream(spark, landing))
        query.awaitTermination()
        assert query.exception() is None
    return line_table(spark, [row for wave in waves for row in wave])


def _fresh():
    root = tempfile.mkdtemp(prefix="tallyline-stream-")
    return os.path.join(root, "out"), os.path.join(root, "ckpt")


def test_stream_word_count_equals_batch(spark):
    out, ckpt = _fresh()
    everything = _run_waves(spark, TEXT_WAVES, lambda s: streaming.start_word_count(s, out, ckpt))
    assert rows_of(streaming.read_word_counts(spark, out)) == rows_of(text.word_count(everything))


def test_stream_host_mean_equals_batch(spark):
    out, ckpt = _fresh()
    everything = _run_waves(spark, LOG_WAVES, lambda s: streaming.start_host_mean(s, out, ckpt))
    got = streaming.read_host_means(spark, out).select("key", "mean")
    assert rows_of(got) == rows_of(logs.mean_by_key(logs.log_measurements(everything, keep=())))


def test_stream_quarantine_routes_every_row_once(spark):
    root = tempfile.mkdtemp(prefix="tallyline-q-")
    clean, quarantine, ckpt = (os.path.join(root, p) for p in ("clean", "quarantine", "ckpt"))
    everything = _run_waves(spark, LOG_WAVES,
                            lambda s: streaming.start_log_quarantine(s, clean, quarantine, ckpt))
    assert rows_of(streaming.read_quarantine(spark, quarantine)) == rows_of(logs.rejected_lines(everything))
    assert rows_of(read_clean(spark, clean)) == rows_of(logs.log_measurements(everything))


def test_stream_pair_frequencies_equals_batch(spark):
    out, ckpt = _fresh()
    everything = _run_waves(spark, ITEM_WAVES, lambda s: streaming.start_pair_frequencies(s, out, ckpt))
    expected = co.pair_frequencies(co.split_sequences(everything))
    assert rows_of(streaming.read_pair_frequencies(spark, out)) == rows_of(expected)
    # Batches add to the published counts and look up no earlier pair.
    assert not os.path.exists(os.path.join(ckpt, "state"))


def _counts(spark, rows):
    return spark.createDataFrame(rows, "word string, cnt bigint")


def test_only_changes_are_written_and_replays_replace_theirs(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tallyline-pub-"), "out")
    start = [(f"w{i}", i) for i in range(100)]
    publish(_counts(spark, start), out, ("word",), 0)
    publish(_counts(spark, [("w1", 8)]), out, ("word",), 1)
    assert spark.read.parquet(f"{out}/changes").count() == 1 and os.listdir(f"{out}/tables") == ["batch_id=0"]
    for _ in range(2):
        publish(_counts(spark, [("w1", 9), ("new", 1)]), out, ("word",), 2)
        assert rows_of(read_current(spark, out, ("word",))) == rows_of(_counts(spark, [*start[:1], ("w1", 9), *start[2:], ("new", 1)]))
    assert spark.read.parquet(f"{out}/changes").count() == 3


@pytest.mark.parametrize("limit", [1, 100])
def test_whole_tables_are_written_as_changes_add_up(spark, monkeypatch, limit):
    monkeypatch.setattr(publish_module, "MAX_CHANGES", limit)
    out = os.path.join(tempfile.mkdtemp(prefix="tallyline-pub-"), "out")
    run, want = publisher(out, ("word",)), {}
    for batch in range(9):
        changed = {f"w{i % 7}": 10 * batch + i for i in range(batch, batch + 3)}
        want |= changed
        run(_counts(spark, list(changed.items())), batch)
        assert {r["word"]: r["cnt"] for r in read_current(spark, out, ("word",)).collect()} == want
    tables = sorted(p for p in os.listdir(f"{out}/tables") if p.startswith("batch"))
    assert tables == (["batch_id=7", "batch_id=8"] if limit == 1 else ["batch_id=4", "batch_id=7"])


def test_frequencies_are_current_after_every_batch(spark):
    out, ckpt = _fresh()
    seen, landing = [], tempfile.mkdtemp(prefix="tallyline-landing-")
    for wave in ITEM_WAVES:
        seen += wave
        line_table(spark, wave, start=10 * len(seen)).write.mode("append").parquet(landing)
        streaming.start_pair_frequencies(streaming.line_stream(spark, landing), out, ckpt).awaitTermination()
        table = streaming.read_pair_frequencies(spark, out)
        assert table.columns == ["item", "neighbor", "rel_freq"]
        assert rows_of(table) == rows_of(co.pair_frequencies(co.split_sequences(line_table(spark, seen))))


def test_validation_counts_and_hourly_traffic(spark):
    waves = [[("w1/access_log.1", 'h - - [07/Mar/2026:16:05:49 -0800] "GET /" 200 10'), ("w1/access_log.1", "x")],
             [("w1/access_log.2", 'h - - [07/Mar/2026:16:59:59 -0800] "GET /" 200 13'),
              ("w1/access_log.2", 'h - - [07/Mar/2026:17:00:00 -0800] "GET /" 200 -'),
              ("unlisted", 'h - - [07/Mar/2026:17:00:00 -0800] "GET /" 200 5')]]
    manifest = spark.createDataFrame([("w1/access_log.1", "web-01"), ("w1/access_log.2", "web-01")],
                                     "file string, origin string")
    out, ckpt = _fresh()
    _run_waves(spark, waves, lambda s: streaming.start_hourly_traffic(s, manifest, out, ckpt))
    rows = {(r["server"], str(r["hour"])): (r["requests"], r["mean"])
            for r in streaming.read_hourly_traffic(spark, out).collect()}
    assert rows == {("web-01", "2026-03-07 16:00:00"): (2, 11), ("web-01", "2026-03-07 17:00:00"): (1, None)}
    out, ckpt = _fresh()
    everything = _run_waves(spark, LOG_WAVES, lambda s: streaming.start_validation_counts(s, out, ckpt))
    assert rows_of(streaming.read_validation_counts(spark, out)) == rows_of(logs.rejection_summary(everything))
