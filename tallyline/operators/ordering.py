"""Ordering and global row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import ensure_checkpoint_dir


def sort_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Order rows by the key columns; strings compare in UTF-8 byte order."""
    return df.orderBy(*keys)


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no") -> DataFrame:
    """Add a gap-free 1-based row number in ``order`` without a single-task window.

    The rows are range-partitioned and sorted, then checkpointed to the shared
    checkpoint folder so that the partitioning is fixed. One small job counts
    the rows of each partition (one row per partition reaches the driver, not
    the data); each row's number is its partition's offset plus its place in
    the partition, taken from ``monotonically_increasing_id``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mid"))
    sizes = {r["_part"]: r["n"] for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for part in range(ordered.rdd.getNumPartitions()):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1) \
        if offsets else F.lit(0).cast("bigint")
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's place within the partition in the lower 33 bits.
    place = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.select(*[c for c in ordered.columns],
                         (offset + place + 1).cast("bigint").alias(name))
