"""Bounded-memory estimates: distinct counts and frequent items.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``); each task
keeps one sketch per group and sketches merge in the final aggregate. With
``lg_k`` = 14 the relative standard error is about 0.8%, and small sets are
counted nearly exactly.

Frequent items use mergeable Misra-Gries summaries (Agarwal et al., 2012):
each task keeps at most ``capacity`` counters, so a count is underestimated by
at most the task's items divided by ``capacity + 1``; summing the task
summaries per item (a distributed aggregation, not one task) keeps the bound
at ``N / (capacity + 1)`` for the whole input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import ensure_checkpoint_dir

DEFAULT_LG_K = 14


def _sketch_input(column: str):
    # The sketch skips empty strings, so every value gets the same one-character
    # suffix: distinct values stay distinct and '' is counted like any other.
    return F.concat(F.col(column), F.lit("."))


def approx_distinct(df: DataFrame, column: str, alias: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row, ``alias double``: estimated number of distinct non-null values."""
    sketch = F.hll_sketch_agg(_sketch_input(column), lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def approx_distinct_by(df: DataFrame, key: str, column: str, alias: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``key, alias double``: estimated distinct non-null values of ``column`` per key."""
    sketch = F.hll_sketch_agg(_sketch_input(column), lg_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def _misra_gries(capacity: int):
    """A ``mapInArrow`` function: one Misra-Gries summary per task.

    Input batches hold one ``key`` column; output rows are ``key, est, items``
    where ``est`` is the summary's (under)estimate, and one extra row with a
    null key carries the task's number of items in ``items``. Counting,
    merging and pruning run in Arrow's compute kernels, batch by batch.
    """

    def merge(tables: list[pa.Table]) -> pa.Table:
        return (pa.concat_tables(tables).group_by("key")
                .aggregate([("est", "sum")]).rename_columns(["key", "est"]))

    def prune(summary: pa.Table) -> pa.Table:
        # Subtract the (capacity+1)-th largest count from every counter and
        # drop those that reach zero: each cut removes at least
        # (capacity + 1) * cut from the total, so the amount taken from any
        # one key stays at most seen / (capacity + 1).
        if summary.num_rows <= capacity:
            return summary
        top = pc.select_k_unstable(summary, k=capacity + 1, sort_keys=[("est", "descending")])
        cut = pc.min(pc.take(summary["est"], top)).as_py()
        kept = summary.filter(pc.greater(summary["est"], cut))
        return kept.set_column(1, "est", pc.subtract(kept["est"], cut))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pa.table({"key": pa.array([], pa.string()), "est": pa.array([], pa.int64())})
        pending, pending_rows, seen = [], 0, 0
        for batch in batches:
            keys = batch.column(0)
            seen += len(keys)
            counted = pc.value_counts(keys)
            pending.append(pa.table({"key": counted.field("values").cast(pa.string()),
                                     "est": counted.field("counts").cast(pa.int64())}))
            pending_rows += len(counted)
            if pending_rows > capacity:
                summary = prune(merge([summary, *pending]))
                pending, pending_rows = [], 0
        summary = prune(merge([summary, *pending]))
        schema = pa.schema([("key", pa.string()), ("est", pa.int64()), ("items", pa.int64())])
        counters = pa.table({"key": summary["key"], "est": summary["est"],
                             "items": pa.array([0] * summary.num_rows, pa.int64())}, schema=schema)
        task_total = pa.table({"key": pa.array([None], pa.string()), "est": pa.array([0], pa.int64()),
                               "items": pa.array([seen], pa.int64())}, schema=schema)
        yield from pa.concat_tables([counters, task_total]).to_batches()

    return summarize


def frequent_items(df: DataFrame, key: str, support: float, tolerance: float) -> DataFrame:
    """``key, est_cnt double``: items making up at least ``support`` of all rows.

    Every item with a count of at least ``support * N`` is returned, none
    below ``support * N - tolerance * N`` is, and ``est_cnt`` is within
    ``tolerance * N / 2`` of the true count. Each task holds at most
    ``ceil(1 / tolerance)`` counters whatever the input size.
    """
    capacity = math.ceil(1.0 / tolerance)
    summaries = (df.select(F.col(key).alias("key"))
                 .mapInArrow(_misra_gries(capacity), "key string, est long, items long"))
    # The merged summaries are small (at most ``capacity`` rows per task) and
    # are read twice, for N and for the filter, so they are checkpointed once
    # to the shared checkpoint folder instead of being recomputed.
    ensure_checkpoint_dir(df.sparkSession)
    merged = (summaries.groupBy("key").agg(F.sum("est").alias("est"), F.sum("items").alias("items"))
              .checkpoint(eager=True))
    n = merged.where(F.col("key").isNull()).select(F.col("items").cast("double").alias("n")).scalar()
    slack = n / F.lit(capacity + 1)
    return (merged.where(F.col("key").isNotNull())
            .where(F.col("est") >= F.lit(support) * n - slack)
            .select(F.col("key").alias(key), (F.col("est") + slack / 2).cast("double").alias("est_cnt")))
