"""Text sinks: exact bytes, key order, refusal to overwrite, and round trips."""

import glob
import os

import pytest

from tallyline.operators import cooccurrence as co
from tallyline.sinks import text as sinks
from tests.helpers import line_table, rows_of


def _written(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, "rb") as fh:
            out.extend(fh.read().split(b"\n")[:-1])
    return out


def test_pairs_and_stripes_round_trip_awkward_items(spark, tmp_out):
    # Items with commas, colons, tabs, brackets and the empty item.
    lines = line_table(spark, ["a, :b (x) \t, a ,", " a b", ":  : x\ty", "a, , b"])
    seqs = co.split_sequences(lines, keep=())
    freqs = co.pair_frequencies(seqs)
    sinks.write_pairs(freqs, tmp_out)
    assert rows_of(sinks.read_pairs(spark, tmp_out)) == rows_of(freqs)
    stripes = co.normalize_stripes(co.count_stripes(seqs))
    sinks.write_stripes(stripes, tmp_out + "-s")
    assert rows_of(sinks.read_stripes(spark, tmp_out + "-s")) == rows_of(stripes)


def test_stripe_layout(spark, tmp_out):
    seqs = co.split_sequences(line_table(spark, ["a c b", "q q"]), keep=())
    sinks.write_stripes(co.normalize_stripes(co.count_stripes(seqs)), tmp_out)
    assert _written(tmp_out) == [b"a, b : 0.5, c : 0.5", b"b", b"c, b : 1.0", b"q"]
    sinks.write_pairs(co.pair_frequencies(seqs), tmp_out + "-p")
    assert _written(tmp_out + "-p") == [b"(a, b)\t0.5", b"(a, c)\t0.5", b"(c, b)\t1.0"]
