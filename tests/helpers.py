"""Shared helpers: building line tables from literal rows and comparing results."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.lines import LINE_SCHEMA


def line_table(spark: SparkSession, lines, file: str = "f0", start: int = 0) -> DataFrame:
    """A line table from ``lines`` (strings or None), all in one file unless given as tuples.

    Offsets count up from ``start``.
    """
    rows = []
    for i, item in enumerate(lines, start):
        if isinstance(item, tuple):
            rows.append((item[0], i, item[1]))
        else:
            rows.append((file, i, item))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 12) if math.isfinite(v) else v
    return v


def rows_of(df: DataFrame, columns=None) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(_norm(rec[c]) for c in columns)] += 1
    return out
