"""Tab-separated text output, sorted by key.

Each writer renders one text line per row with built-in string expressions,
sorts globally by the key columns (a range-partitioned sort, so part files are
in key order) and writes with ``errorifexists``: an existing output folder is
an error, never overwritten. Strings sort in UTF-8 byte order, Spark's default
binary collation.

Items and hosts never contain a space (they come from splitting at spaces),
which is what makes the pair and stripe layouts parse back unambiguously.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.ordering import sort_by_key


def _write_sorted(rendered: DataFrame, order: list[Column | str], path: str) -> None:
    sort_by_key(rendered, *order).select("value").write.mode("errorifexists").text(path)


def write_key_values(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write ``key<TAB>value`` lines ordered by key; no header, no quoting."""
    rendered = df.select(F.col(key).alias("_k"),
                         F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
    _write_sorted(rendered, ["_k"], path)


def write_pairs(df: DataFrame, path: str, value: str = "rel_freq") -> None:
    """Write ``(item, neighbor)<TAB>value`` lines ordered by item, then neighbor."""
    rendered = df.select(
        "item", "neighbor",
        F.concat(F.lit("("), F.col("item"), F.lit(", "), F.col("neighbor"), F.lit(")\t"),
                 F.col(value).cast("string")).alias("value"))
    _write_sorted(rendered, ["item", "neighbor"], path)


def render_stripe(item: Column, stripe: Column) -> Column:
    """``item, n1 : v1, n2 : v2`` with entries in neighbor byte order; the bare item if empty."""
    entries = F.transform(F.sort_array(F.map_entries(stripe)),
                          lambda e: F.concat(e["key"], F.lit(" : "), e["value"].cast("string")))
    return F.concat_ws(", ", F.array_prepend(entries, item))


def write_stripes(df: DataFrame, path: str) -> None:
    """Write one line per item: the item, then ``, neighbor : value`` per entry."""
    rendered = df.select("item", render_stripe(F.col("item"), F.col("stripe")).alias("value"))
    _write_sorted(rendered, ["item"], path)


def read_key_values(spark: SparkSession, path: str, key: str = "key", value: str = "value",
                    value_type: str = "bigint") -> DataFrame:
    """Parse ``key<TAB>value`` lines; the value follows the last tab."""
    text = spark.read.text(path, lineSep="\n")
    raw_value = F.substring_index("value", "\t", -1)
    key_col = F.expr("substring(value, 1, length(value) - length(substring_index(value, '\t', -1)) - 1)")
    return text.select(key_col.alias(key), raw_value.cast(value_type).alias(value))


def read_pairs(spark: SparkSession, path: str, value: str = "rel_freq") -> DataFrame:
    """Parse ``(item, neighbor)<TAB>value`` lines.

    The value follows the last tab. The key holds exactly one space, the one
    after the comma, because neither item contains a space.
    """
    text = spark.read.text(path, lineSep="\n").select(
        F.expr("substring(value, 1, length(value) - length(substring_index(value, '\\t', -1)) - 1)").alias("_pair"),
        F.substring_index("value", "\t", -1).cast("double").alias(value))
    return text.select(
        F.expr("substring(_pair, 2, instr(_pair, ' ') - 3)").alias("item"),
        F.expr("substring(_pair, instr(_pair, ' ') + 1, length(_pair) - instr(_pair, ' ') - 1)").alias("neighbor"),
        value)


def read_stripes(spark: SparkSession, path: str) -> DataFrame:
    """Parse stripe lines back into ``item, stripe map<string, double>``.

    Neither items nor values contain a space, so splitting a line at spaces
    gives ``item,`` followed by one ``neighbor``, ``:``, ``value,`` triple per
    entry (the last value has no comma). A bare item is a line with no space.
    """
    parts = spark.read.text(path, lineSep="\n").select(F.split(F.col("value"), " ").alias("_p"))
    p = F.col("_p")
    n_entries = ((F.size(p) - 1) / 3).cast("int")
    head = F.element_at(p, 1)
    item = F.when(F.size(p) == 1, head).otherwise(F.expr("substring(_p[0], 1, length(_p[0]) - 1)"))
    entries = F.transform(
        F.sequence(F.lit(0), F.greatest(n_entries - 1, F.lit(0))),
        lambda k: F.struct(p[1 + 3 * k].alias("key"),
                           F.regexp_replace(p[3 + 3 * k], ",$", "").cast("double").alias("value")))
    stripe = F.when(n_entries == 0, F.create_map().cast("map<string,double>")).otherwise(F.map_from_entries(entries))
    return parts.select(item.alias("item"), stripe.alias("stripe"))
