"""Models over item sequences: next-item suggestions, frequent sets and a random-walk score."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.cooccurrence import pair_frequencies, top_neighbors
from tallyline.session import fresh_path, stored

# Candidate sets that are counted in a block in one go.
SETS_PER_CHUNK = 2000
# Steps of the walk before its weights are mixed.
STEPS_PER_ROUND = 8


def next_item_hits(training: DataFrame, test: DataFrame, by: str, k: int = 10) -> DataFrame:
    """``by, asked, hits, hit_rate``: how often an item's top neighbors hold the item that comes next.

    Suggestions are the ``k`` most frequent window neighbors in ``training``.
    Every position of ``test`` that a different item follows asks once. Equal
    questions are counted before they are looked up.
    """
    following = F.arrays_zip(F.col("items").alias("item"),
                             F.slice("items", 2, F.size("items")).alias("neighbor"))
    asked = (test.select(by, F.explode(following).alias("q")).select(by, "q.item", "q.neighbor")
             .where(F.col("item") != F.col("neighbor"))
             .groupBy(by, "item", "neighbor").agg(F.count(F.lit(1)).alias("n")))
    known = top_neighbors(training, k).select("item", "neighbor", F.lit(1).alias("hit"))
    return (asked.join(known, ["item", "neighbor"], "left").groupBy(by)
            .agg(F.sum("n").alias("asked"), F.sum(F.col("n") * F.coalesce("hit", F.lit(0))).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("asked")))


def frequent_item_sets(seqs: DataFrame, percent: int = 1) -> DataFrame:
    """``items, cnt, share``: sets of two or more items that at least ``percent`` % of the sequences hold.

    Only frequent items can be in such a set. Blocks of sequences are kept as
    one row of bits for each of them, so that a block's sequences with a set are
    the bits that all rows of its items share. Sets grow by one item at a time:
    two frequent sets that differ in their last item make a candidate, which is
    counted in every block.
    """
    spark, total = seqs.sparkSession, seqs.count()
    least = -(-total * percent // 100)
    names = [r["item"] for r in seqs.select(F.explode(F.array_distinct("items")).alias("item")).groupBy("item").count()
             .where(F.col("count") >= least).orderBy("item").select("item").collect()]
    blocks = stored(_bit_blocks(seqs, names), "set-blocks")
    # Items are numbered in order of their names, and sets list them in that order.
    found, level = [], spark.range(len(names)).select(F.array(F.col("id").cast("int")).alias("set"))
    while True:
        head, last = F.slice("set", 1, F.size("set") - 1).alias("head"), F.element_at("set", -1)
        pairs = level.select(head, last.alias("a")).join(level.select(head, last.alias("b")), "head").where("a < b")
        candidates = stored(pairs.select(F.concat("head", F.array("a", "b")).alias("set")), "set-candidates")
        asked = candidates.count()
        if not asked:
            break
        chunk = F.pmod(F.xxhash64("set"), F.lit(-(-asked // SETS_PER_CHUNK)))
        chunks = candidates.groupBy(chunk.alias("chunk")).agg(F.collect_list("set").alias("sets"))
        counted = (blocks.crossJoin(chunks).select("sets", _holders(len(names))("bits", "sets").alias("cnt"))
                   .select(F.explode(F.arrays_zip("sets", "cnt")).alias("c")).groupBy(F.col("c.sets").alias("set"))
                   .agg(F.sum("c.cnt").alias("cnt")))
        level = stored(counted.where(F.col("cnt") >= least), "item-sets")
        found.append(level)
    if not found:
        return spark.createDataFrame([], "items array<string>, cnt bigint, share double")
    name = F.lit(names)
    return reduce(DataFrame.unionByName, found).select(F.transform("set", lambda i: name[i]).alias("items"), "cnt",
                                                       (F.col("cnt") / total).alias("share"))


def _bit_blocks(seqs: DataFrame, names: list[str]) -> DataFrame:
    """``bits``: blocks of sequences, each with a row of bits per name that tells which sequences hold it."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            item = pc.fill_null(pc.index_in(lists.flatten(), value_set=pa.array(names, pa.string())), -1).to_numpy()
            line = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            # Whole words of 64 sequences.
            holds = np.zeros((len(names), -(-len(lists) // 64) * 64), bool)
            holds[item[item >= 0], line[item >= 0]] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(holds, axis=1).tobytes()])], ["bits"])

    return seqs.select("items").mapInArrow(packed, "bits binary")


def _holders(items: int) -> Callable[..., Column]:
    """A function that counts the sequences of a block of ``items`` rows of bits with each of some sets of equal size."""
    @F.arrow_udf("array<bigint>")
    def holders(bits: pa.Array, sets: pa.Array) -> pa.Array:
        counts = []
        for block, wanted in zip(bits, sets):
            members = np.array(wanted.as_py())
            rows = np.frombuffer(block.as_py(), np.uint64).reshape(items, -1)
            held = rows[members[:, 0]]
            for k in range(1, members.shape[1]):
                held &= rows[members[:, k]]
            counts.append(np.bitwise_count(held).sum(axis=1, dtype=np.int64))
        return pa.array(counts, pa.list_(pa.int64()))

    return holders


def walk_scores(seqs: DataFrame, damping: float = 0.85, tolerance: float = 5e-6) -> DataFrame:
    """``item, score``: how often an endless random walk along the neighbor frequencies visits each item.

    With probability ``1 - damping``, and from items without neighbors, the walk
    jumps to any item. Jumps reach all items alike, so every item starts with a
    weight of one and adds what the others pass on; the weights, scaled to a sum
    of 1, are the scores. They are final when a step changes none of them by
    more than ``tolerance`` of itself.

    Plain steps lose as little as 15 % of the error each. A round of them is
    therefore followed by the mix of its weights that a further step would
    change least, and the next round starts there.
    """
    spark = seqs.sparkSession
    runs = stored(_share_runs(stored(pair_frequencies(seqs), "walk-shares")), "walk-runs")
    items = stored(seqs.select(F.explode("items").alias("item")).distinct().withColumn("weight", F.lit(1.0)), "walk-items")
    weights, change = items, 1.0
    while change > tolerance:
        path = fresh_path(spark, "walk-steps")
        weights.select("item", "weight").write.parquet(f"{path}/step=0")
        for step in range(1, STEPS_PER_ROUND + 1):
            before = spark.read.parquet(f"{path}/step={step - 1}")
            passed = _passed_on(runs.join(before, "item").withColumn("weight", damping * F.col("weight")))
            (items.unionByName(passed).groupBy("item").agg(F.sum("weight").alias("weight"))
             .write.parquet(f"{path}/step={step}"))
        weights, change = _least_changing_mix(spark.read.parquet(path))
    return weights.select("item", (F.col("weight") / weights.agg(F.sum("weight")).scalar()).alias("score"))


def _share_runs(shares: DataFrame) -> DataFrame:
    """``item, neighbors, shares``: ``item, neighbor, rel_freq`` rows, with consecutive ones of an item in one row.

    Rows of one item may come apart, and none grows beyond a batch.
    """
    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, neighbor, share = batch.columns
            codes = item.dictionary_encode().indices.to_numpy()
            firsts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            ends = pa.array(np.append(firsts, len(codes)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [item.take(pa.array(firsts)), *(pa.ListArray.from_arrays(ends, c) for c in (neighbor, share))],
                ["item", "neighbors", "shares"])

    return (shares.select("item", "neighbor", "rel_freq")
            .mapInArrow(folded, "item string, neighbors array<string>, shares array<double>"))


def _passed_on(runs: DataFrame) -> DataFrame:
    """``item, weight``: what neighbors get of the ``weight`` of items, summed up within each batch."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, neighbors, shares = batch.columns
            words = neighbors.flatten().dictionary_encode()
            parts = np.repeat(weight.to_numpy(), pc.list_value_length(neighbors).to_numpy()) * shares.flatten().to_numpy()
            sums = np.bincount(words.indices.to_numpy(), parts, len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(sums)], ["item", "weight"])

    return runs.select("weight", "neighbors", "shares").mapInArrow(summed, "item string, weight double")


def _least_changing_mix(steps: DataFrame) -> tuple[DataFrame, float]:
    """The best mix of a round's weights (``item, step, weight``), and the largest change of its last step.

    Only the products of the steps' changes, one number for each two steps, are
    sent to the driver.
    """
    last = STEPS_PER_ROUND
    by_item = steps.groupBy("item").agg(*(F.max(F.when(F.col("step") == k, F.col("weight"))).alias(f"w{k}")
                                          for k in range(last + 1)))
    changes = [F.col(f"w{k + 1}") - F.col(f"w{k}") for k in range(last)]
    row = by_item.agg(F.max(F.abs(changes[-1] / F.col(f"w{last}"))), *(F.sum(a * b) for a in changes for b in changes)).first()
    change, products = row[0] or 0.0, np.array([x or 0.0 for x in row[1:]]).reshape(last, last)
    sizes = np.sqrt(products.diagonal())
    if not sizes.all():
        # A step without any change: its weights are final.
        return by_item.select("item", F.col(f"w{last}").alias("weight")), change
    parts = np.linalg.lstsq(products / np.outer(sizes, sizes), 1 / sizes, rcond=1e-14)[0] / sizes
    parts /= parts.sum()
    mix = sum((float(p) * F.col(f"w{k + 1}") for k, p in enumerate(parts)), F.lit(0.0))
    return by_item.select("item", mix.alias("weight")), change
