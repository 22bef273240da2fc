"""Removal of byte strings that a corpus holds more than once.

Every start of a ``length``-byte string is a suffix, and only the order of
suffixes by their first ``length`` bytes matters: a suffix with a neighbor of
equal prefix has a match. With the neighbors in order of position, the one
before is the previous smaller position, an earlier match.

The suffixes of a corpus are too many to be ordered at once, so they are first
dealt out by content:

* The smallest hash of a 64-byte string inside a prefix is its anchor. Equal
  prefixes have equal anchors, wherever they stand. Neighboring suffixes with
  the same anchor form a run, on average about 170 starts long.
* An anchor met once has no match. A run whose whole text is met again has
  matches for all of its suffixes.
* Only where runs with equal anchors differ, as at the edges of copied
  passages, are their starts compared, one run for each distinct text. Each
  prefix holds all of a fixed stretch before its anchor or all of one after it,
  so starts whose stretch no other run shares are left out.
* The starts left are taken in blocks of ``BLOCK_STARTS`` at equal distances
  from the anchor. All prefixes of a block hold its core; what else they hold
  lies in the few bytes on both sides of it. Blocks of equal core and sides
  match as a whole, blocks of a core met once not at all, and only the others
  are ordered start by start.

Prefixes are ordered by a hash of their bytes instead of the bytes. That keeps
equal ones together, which is all that is asked of the order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import fresh_path

LENGTH = 400
ANCHOR_BYTES = 64
HASHED_STARTS = 1 << 18
BLOCK_STARTS = 16

_rng = np.random.default_rng(20)
_BYTES = _rng.integers(0, 1 << 64, 256, np.uint64)
_FACTORS = _rng.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)

RUNS = "array<struct<anchor: bigint, whole: bigint, before: bigint, after: bigint, start: int, last: int, turn: int>>"
_RUN_FIELDS = [*(pa.field(c, pa.int64()) for c in ("anchor", "whole", "before", "after")),
               *(pa.field(c, pa.int32()) for c in ("start", "last", "turn"))]

BLOCKS = ("array<struct<slot: int, core: bigint, left: binary, right: binary, single: boolean, edge: int, "
          "start: int, last: int>>")
_BLOCK_FIELDS = [pa.field("slot", pa.int32()), pa.field("core", pa.int64()), pa.field("left", pa.binary()),
                 pa.field("right", pa.binary()), pa.field("single", pa.bool_()),
                 *(pa.field(c, pa.int32()) for c in ("edge", "start", "last"))]


def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length``-byte string of ``data``, by joining those of doubled lengths."""
    size, level, have = 1, _BYTES[data], 0
    result = None
    for step in range(length.bit_length()):
        if length & size:
            if result is None:
                result, have = level, size
            else:
                n = len(data) - have - size + 1
                result = result[:n] * _FACTORS[step + 32] + level[have:have + n]
                have += size
        if 2 * size <= length:
            level = level[:-size] * _FACTORS[step] + level[size:]
            size *= 2
    result = (result ^ (result >> np.uint64(31))) * _FACTORS[63]
    return result ^ (result >> np.uint64(29))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def runs_of(text: bytes, length: int = LENGTH) -> list[np.ndarray]:
    """Runs of starts with one anchor, as columns named like the fields of ``RUNS``.

    ``whole`` is a hash of the run's text, ``before`` and ``after`` are hashes of
    the stretches beside the anchor. Prefixes that start at ``turn`` or earlier
    hold all of the first, those that start there or later all of the second.
    """
    data, anchors, firsts, places = np.frombuffer(text, np.uint8), [], [], []
    width = length - ANCHOR_BYTES + 1
    starts = len(data) - length + 1
    for at in range(0, starts, HASHED_STARTS):
        hashes = _rolling(data[at:at + HASHED_STARTS + length - 1], ANCHOR_BYTES)
        # The place in the lower bits makes the first of equal hashes the smallest.
        packed = (hashes & ~np.uint64(2 * HASHED_STARTS - 1)) | np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_minimum(packed, width)
        change = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        place = (least[change] & np.uint64(2 * HASHED_STARTS - 1)).astype(np.int64)
        anchors.append(hashes[place].view(np.int64))
        places.append(place + at)
        firsts.append(change + at)
    if not anchors:
        return [np.empty(0, f.type.to_pandas_dtype()) for f in _RUN_FIELDS]
    first, place, anchor = np.concatenate(firsts), np.concatenate(places), np.concatenate(anchors)
    new = np.append(True, place[1:] != place[:-1])
    first, place, anchor = first[new], place[new], anchor[new]
    last, turn, end = np.append(first[1:], starts) - 1, place - (length - ANCHOR_BYTES) // 2, place + ANCHOR_BYTES

    def hashed(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        pieces = (view[a:b] for a, b in zip(begins.tolist(), ends.tolist()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(first)).view(np.int64)

    view = memoryview(text)
    return [anchor, hashed(first, last + length), hashed(np.maximum(turn, 0), place),
            hashed(end, turn + length), *(c.astype(np.int32) for c in (first, last, turn))]


def _runs_column(length: int):
    @F.arrow_udf(RUNS)
    def runs(texts: pa.Array) -> pa.Array:
        found = [runs_of(t.as_py() or b"", length) for t in texts]
        ends = np.cumsum([0, *(len(f[0]) for f in found)], dtype=np.int32)
        columns = [pa.array(np.concatenate([np.empty(0, f.type.to_pandas_dtype()), *c]), f.type)
                   for f, c in zip(_RUN_FIELDS, zip(*found) if found else [()] * len(_RUN_FIELDS))]
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=_RUN_FIELDS))

    return runs


def blocks_of(text: bytes, runs: list[dict], length: int = LENGTH) -> list[tuple]:
    """Blocks of the starts in given runs of a text, as tuples in the order of ``BLOCKS``.

    ``edge`` is the last start that the block may have, ``start`` and ``last``
    are the first and last that it has in its run.
    """
    view, blocks = memoryview(text), []
    for run in runs:
        place = run["turn"] + (length - ANCHOR_BYTES) // 2
        for slot in range((place - run["last"]) // BLOCK_STARTS, (place - run["start"]) // BLOCK_STARTS + 1):
            edge = place - slot * BLOCK_STARTS
            first = edge - BLOCK_STARTS + 1
            core = xxhash.xxh3_64_intdigest(view[edge:first + length])
            blocks.append((slot, core - (1 << 64) if core >> 63 else core, text[max(first, 0):edge],
                           text[first + length:edge + length], run["single"], edge, max(first, run["start"]),
                           min(edge, run["last"])))
    return blocks


def _blocks_column(length: int):
    @F.arrow_udf(BLOCKS)
    def blocks(texts: pa.Array, runs: pa.Array) -> pa.Array:
        found = [blocks_of(t.as_py(), r.as_py(), length) for t, r in zip(texts, runs)]
        columns = list(zip(*(b for f in found for b in f))) or [()] * len(_BLOCK_FIELDS)
        rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _BLOCK_FIELDS)], fields=_BLOCK_FIELDS)
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), rows)

    return blocks


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, mark, start, end``: stretches of bytes covered by strings met elsewhere too.

    ``mark`` is a hash of the text, which tells rows with equal ids apart.
    Stretches of a text may overlap.
    """
    text = F.col("text").cast("binary")
    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"), text.alias("text"))
    runs = _stored(marked.select("doc_id", "mark", F.explode(_runs_column(length)(F.col("text"))).alias("r"))
                   .select("doc_id", "mark", "r.*"), "text-runs")
    again = _stored(_met_again(runs), "repeated-anchors")
    texts = _stored(again.groupBy("anchor", "whole", "mixed").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "mark", "start", "last", "turn", "before", "after")).alias("first")), "run-texts")
    copied = (again.join(texts.where("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
              .select("doc_id", "mark", "start", (F.col("last") + length).alias("end")))
    compared = (_comparable(texts.where("mixed").select("first.*", "anchor", (F.col("n") == 1).alias("single")))
                .groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"))
                .agg(F.collect_list(F.struct("single", "start", "last", "turn")).alias("runs")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("mark") == F.col("_mark"))
    blocks = _stored(marked.join(compared, same)
                     .select("doc_id", "mark", F.explode(_blocks_column(length)(F.col("text"), F.col("runs"))).alias("b"))
                     .select("doc_id", "mark", "b.*", F.xxhash64("b.left", "b.right").alias("sides")), "text-blocks")
    return copied.unionByName(_matched_starts(blocks, length))


def _met_again(runs: DataFrame) -> DataFrame:
    """The ``runs`` whose anchor another run has too, with ``mixed``: whether the texts of those runs differ.

    The anchors are written before the join, so that the planner can split the
    runs of a very common one.
    """
    anchors = _stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
                      .where("n > 1").select("anchor", "mixed"), "shared-anchors")
    return runs.join(anchors, "anchor")


def _matched_starts(blocks: DataFrame, length: int) -> DataFrame:
    """The stretches of single runs in ``blocks`` whose starts have a match, by whole blocks or one by one."""
    texts = _stored(blocks.groupBy("slot", "core", "sides").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(
        "doc_id", "mark", "single", "edge", "start", "last", "left", "right")).alias("first")), "block-texts")
    whole = (blocks.where("single").join(texts.where("n > 1").select("slot", "core", "sides"), ["slot", "core", "sides"], "left_semi")
             .select("doc_id", "mark", "start", (F.col("last") + length).alias("end")))
    mixed = texts.groupBy("slot", "core").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # A prefix takes its last bytes of the left side and its first of the right, BLOCK_STARTS - 1 in all.
    taken = F.sequence(BLOCK_STARTS - 1 - F.length("right"), F.length("left"))
    starts = _stored(texts.join(mixed, ["slot", "core"], "left_semi").select("slot", "core", "n", "first.*")
                     .select("*", F.explode(taken).alias("taken"))
                     .select("doc_id", "mark", "core", (F.col("edge") - F.col("taken")).alias("at"), F.xxhash64(
                         "slot", "taken", F.expr("substring(left, length(left) - taken + 1, taken)"),
                         F.expr(f"substring(right, 1, {BLOCK_STARTS - 1} - taken)")).alias("prefix"),
                         F.expr("single and n = 1 and edge - taken between start and last").alias("asked")), "block-starts")
    matched = starts.groupBy("core", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (whole.unionByName(starts.where("asked").join(matched, ["core", "prefix"], "left_semi")
                              .select("doc_id", "mark", F.col("at").alias("start"), (F.col("at") + length).alias("end"))))


def _comparable(runs: DataFrame) -> DataFrame:
    """``runs`` cut down to the starts whose stretch beside the anchor stands in another run too."""
    for side in ("before", "after"):
        shared = (runs.groupBy("anchor", side).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                  .select("anchor", side, F.lit(True).alias(f"{side}_shared")))
        runs = runs.join(shared, ["anchor", side], "left")
    return (runs.withColumn("start", F.expr("if(before_shared, start, greatest(start, turn + 1))"))
            .withColumn("last", F.expr("if(after_shared, last, least(last, turn - 1))")).where("start <= last"))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal stretches covered by the given ones; stretches that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else order
    return list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist())) if len(first) else []


def drop_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of each text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a ``length``-byte string over it also starts anywhere else,
    in the same text or another; all copies go, and matches never cross
    documents. Null texts count as empty, repeated rows are copies of each
    other, and columns named like the new ones are replaced.
    """
    spans = (repeated_spans(docs, length).groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"))
             .agg(F.collect_list(F.struct("start", "end")).alias("_spans")))

    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            raw, gone = text.as_py() or b"", []
            if found.is_valid:
                gone = merge_spans(*(found.values.field(i).to_numpy() for i in range(2)))
            ends = [0, *(e for _, e in gone)]
            kept = b"".join(raw[a:b] for a, b in zip(ends, [*(s for s, _ in gone), len(raw)]))
            rows.append({"kept": kept, "n_removed": len(raw) - len(kept), "n_spans": len(gone)})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_mark"))
    raw = F.col("text").cast("binary")
    return (docs.join(spans, same, "left").withColumn("_cut", cut(raw, F.col("_spans")))
            .withColumns({"n_bytes": F.coalesce(F.length(raw), F.lit(0)).cast("long"),
                          **{c: F.col(f"_cut.{c}") for c in ("kept", "n_removed", "n_spans")}})
            .drop("_doc", "_mark", "_spans", "_cut"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the bytes before and after removing passages of 400 bytes met more than once."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                           F.sha2("kept", 256).alias("kept_sha256"))
