"""Publication of micro-batch results, safe to repeat.

A job with running totals publishes the rows that each batch changed::

    <root>/changes/batch_id=<n>      rows that batch n added or changed
    <root>/tables/batch_id=<n>       the whole table after batch n, written now and then
    <root>/published/batch_id=<n>    written last: the whole table to start from, and row counts

Readers take the newest publication, its whole table and the changes since, and
keep the last row of each key, or add up its rows if batches publish amounts to
add instead of new values. A new whole table is written once the changes
since the last one outnumber its rows, so what a job writes follows the changes
and what a reader reads stays within twice the table. A batch that is replayed
after a failure starts from the publication before it and replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyline.session import remove_own_folder

# Batches of changes that a reader puts together at most.
MAX_CHANGES = 100


@dataclass(frozen=True)
class Publication:
    """The state of an output folder after a batch."""

    batch_id: int
    table: int
    table_rows: int
    changed_rows: int


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def latest_publication(spark: SparkSession, root: str, before: int | None = None) -> Publication | None:
    """The newest publication under ``root``, or the newest one before a batch."""
    try:
        found = spark.read.schema("table long, table_rows long, changed_rows long, batch_id long").parquet(f"{root}/published")
    except AnalysisException:
        return None
    if before is not None:
        found = found.where(F.col("batch_id") < before)
    row = found.orderBy(F.desc("batch_id")).first()
    return None if row is None else Publication(row["batch_id"], row["table"], row["table_rows"], row["changed_rows"])


def _write(df: DataFrame, path: str) -> int:
    """Write ``df`` and return how many rows it had."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return seen.get["rows"]


def _whole_table(spark: SparkSession, root: str, keys: tuple[str, ...], table: int, until: int, add: bool = False) -> DataFrame:
    """The table after batch ``until``: a whole one with the changes since."""
    base = spark.read.parquet(batch_path(f"{root}/tables", table))
    if until == table:
        return base
    paths = [batch_path(f"{root}/changes", n) for n in range(table + 1, until + 1)]
    changes = spark.read.schema(f"{base._jdf.schema().toDDL()}, batch_id long").option("basePath", f"{root}/changes").parquet(*paths)
    values = [c for c in base.columns if c not in keys]
    newest = (base.withColumn("batch_id", F.lit(table).cast("long")).unionByName(changes).groupBy(*keys)
              .agg(*((F.sum(c) if add else F.max_by(c, "batch_id")).alias(c) for c in values)))
    return newest.select(*base.columns)


def publish(changed: DataFrame, root: str, keys: tuple[str, ...], batch_id: int, last: Publication | None = None,
            add: bool = False) -> Publication:
    """Bring the table of ``root`` up to date with the rows that a batch changed, one for each key.

    With ``add=True`` their values are added to those of the table.
    """
    spark, root = changed.sparkSession, root.rstrip("/")
    if last is None or last.batch_id != batch_id - 1:
        last = latest_publication(spark, root, before=batch_id)
    if last is None:
        new = Publication(batch_id, batch_id, _write(changed, batch_path(f"{root}/tables", batch_id)), 0)
    else:
        rows = last.changed_rows + _write(changed, batch_path(f"{root}/changes", batch_id))
        new = Publication(batch_id, last.table, last.table_rows, rows)
        if rows > last.table_rows or batch_id - last.table >= MAX_CHANGES:
            whole = _whole_table(spark, root, keys, last.table, batch_id, add)
            new = Publication(batch_id, batch_id, _write(whole, batch_path(f"{root}/tables", batch_id)), 0)
    done = spark.range(1).select(*(F.lit(v).cast("long").alias(c) for c, v in zip(("table", "table_rows", "changed_rows"), astuple(new)[1:])))
    done.write.mode("overwrite").parquet(batch_path(f"{root}/published", batch_id))
    return new


def publisher(root: str, keys: tuple[str, ...], add: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes changed rows.

    With each whole table it removes the files of its own run that came before
    the last one, which readers may still be reading.
    """
    last: Publication | None = None
    written: list[list[str]] = [[]]

    def run(changed: DataFrame, batch_id: int) -> None:
        nonlocal last
        last = publish(changed, root, keys, batch_id, last, add)
        if last.table == batch_id:
            written.append([batch_path(f"{root.rstrip('/')}/tables", batch_id)])
            for path in written.pop(0) if len(written) > 2 else ():
                remove_own_folder(changed.sparkSession, path)
        else:
            written[-1].append(batch_path(f"{root.rstrip('/')}/changes", batch_id))

    return run


def read_current(spark: SparkSession, root: str, keys: tuple[str, ...], add: bool = False) -> DataFrame:
    """The table as of the newest publication; ``add`` as in :func:`publish`."""
    newest = latest_publication(spark, root.rstrip("/"))
    if newest is None:
        raise FileNotFoundError(f"nothing was published to {root}")
    return _whole_table(spark, root.rstrip("/"), keys, newest.table, newest.batch_id, add)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows that were routed to ``root``, batch by batch, with their ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id long").parquet(root)
