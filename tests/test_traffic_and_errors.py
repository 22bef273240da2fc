"""Traffic reports, request tables, error traces, alerts and the word index on rows worked out by hand.

All log lines and names are made up for the tests.
"""

import math
import os
from datetime import date, datetime

import pytest

from tallyline import streaming
from tallyline.operators import  traffic, word_index
from tests.helpers import line_table


def _request(client, day, size="5", clock="10:00:00"):
    return f'{client} - - [{day}/Mar/2026:{clock} -0800] "GET /a b HTTP/1.1" 200 {size}'


def _manifest(spark, *files):
    return spark.createDataFrame([(f, "k", "web-01") for f in files], "file string, kind string, origin string")


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_clients_leave_a_span_when_it_has_passed(spark):
    lines = line_table(spark, [_request("a", "01"), _request("a", "01"), _request("b", "01"), _request("a", "07"),
                               _request("c", "08"), _request("b", "28"), _request("c", "29"), "no request", None])
    assert _rows(traffic.daily_clients(lines), "day") == [
        (date(2026, 3, 1), 2, 2, 2, 2), (date(2026, 3, 7), 1, 0, 2, 2), (date(2026, 3, 8), 1, 1, 2, 3),
        (date(2026, 3, 28), 1, 0, 1, 3), (date(2026, 3, 29), 1, 0, 2, 3)]
    assert traffic.daily_clients(lines.limit(0)).count() == 0


def test_percentiles_are_sizes_that_occur(spark):
    sizes = ["-70000", "1", "2", "70000", "2147483647", "-", "1.5"]
    lines = line_table(spark, [("f", _request(f"c{i % 2}", "01", s)) for i, s in enumerate(sizes)]
                       + [("g", _request("c0", "02", "-")), ("unlisted", _request("c9", "01"))])
    manifest = _manifest(spark, "f", "g")
    got = {(r["server"], r["day"]): tuple(r)[2:] for r in traffic.traffic_report(lines, manifest).collect()}
    first, every = (7, 2, 2147483650, 2, 2147483647), (8, 2, 2147483650, 2, 2147483647)
    assert got == {("web-01", date(2026, 3, 1)): first, (None, date(2026, 3, 1)): first,
                   ("web-01", date(2026, 3, 2)): (1, 1, 0, None, None), (None, date(2026, 3, 2)): (1, 1, 0, None, None),
                   ("web-01", None): every, (None, None): every}


def test_alerts_count_late_errors_and_no_copies(spark, tmp_out):
    def landed(*rows):
        frame = spark.createDataFrame(rows, "file string, offset bigint, line string")
        frame.write.mode("append").parquet(f"{tmp_out}-landing")
        stream = streaming.line_stream(spark, f"{tmp_out}-landing")
        streaming.start_error_alerts(stream, _manifest(spark, "e", "e.1", "late"), tmp_out, f"{tmp_out}-state").awaitTermination()
        return _rows(streaming.read_error_alerts(spark, tmp_out), "window_start")

    def error(minute, level="error"):
        return f"[Sat Mar  7 10:{minute:02}:00 2026] [{level}] broke"

    first = [("e", i, error(i + 4)) for i in range(4)]
    assert landed(*first, ("e", 9, error(5, "warn"))) == []
    assert landed(*(("e.1", offset, line) for _, offset, line in first)) == []
    assert landed(("late", 0, error(9, "crit"))) == [("web-01", datetime(2026, 3, 7, 10, 0), 5)]
    assert landed(("late", 1, error(0, "alert"))) == [("web-01", datetime(2026, 3, 7, 10, 0), 6)]


def test_phrases_recur_more_than_chance_explains(spark):
    lines = line_table(spark, ["new york"] * 8 + ["a b", "b a", "a a", "b b"] * 6 + ["once only", "alone", None])
    got = word_index.phrases(lines).collect()
    assert [(r["first"], r["second"], r["cnt"]) for r in got] == [("new", "york", 8)]
    # The table of counts is 8, 0, 0, 25.
    assert got[0]["score"] == pytest.approx(2 * (8 * math.log(33 / 8) + 25 * math.log(33 / 25)), abs=1e-6)
    assert word_index.phrases(lines.limit(0)).count() == 0
