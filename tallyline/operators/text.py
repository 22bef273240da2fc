"""Word counting over line tables.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed, kept exactly as written (case, punctuation, accents). Null lines have no
tokens. Counts are 64-bit.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import word_tokens
from tallyline.session import stored


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (0-based) and ``word``.

    A narrow transformation: no shuffle, the scan only reads ``keep`` and ``line``.
    """
    return lines.select(*keep, F.posexplode(word_tokens(line)).alias("pos", "word"))


def words(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Token occurrences without positions (cheaper than :func:`tokenize`)."""
    return lines.select(*keep, F.explode(word_tokens(line)).alias("word"))


def word_count(lines: DataFrame, line: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """``by..., word, cnt``: occurrences of each token over all lines (per ``by`` group).

    Plan: scan -> Generate -> partial HashAggregate -> Exchange(by, word) ->
    final HashAggregate. The partial aggregate combines repeated words inside
    each task, so a hot word costs one shuffled row per task.
    """
    return (words(lines, line, by).groupBy(*by, "word")
            .agg(F.count(F.lit(1)).alias("cnt")))


def shard_word_counts(lines: DataFrame, shard: str = "file", line: str = "line") -> DataFrame:
    """``shard, word, cnt``: counts within each input file (the in-mapper partial counts)."""
    return word_count(lines, line, by=(shard,))


def merge_counts(counts: DataFrame, key: str = "word", cnt: str = "cnt") -> DataFrame:
    """Sum partial counts per key. ``merge_counts(shard_word_counts(x))`` equals ``word_count(x)``."""
    return counts.groupBy(key).agg(F.sum(cnt).cast("bigint").alias(cnt))


def file_keywords(lines: DataFrame, k: int = 10, file: str = "file", line: str = "line") -> DataFrame:
    """``file, rank, word, cnt, files, weight``: the ``k`` words that mark each file out.

    ``weight`` is ``cnt * ln(N / files)`` to six decimals, where ``files`` of the
    ``N`` files with a word hold this one. Ties rank by word in byte order.
    """
    counts = shard_word_counts(lines, file, line)
    spread = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")), "word-files")
    n_files = counts.agg(F.countDistinct(file)).scalar()
    weight = F.round(F.col("cnt") * F.log(n_files / F.col("files")), 6)
    order = Window.partitionBy(file).orderBy(F.desc("weight"), F.asc("word"))
    return (counts.join(spread, "word").withColumn("weight", weight)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(file, "rank", "word", "cnt", "files", "weight"))


def fold_word(word: str) -> str:
    """``word`` under full Unicode case folding, without punctuation at its ends."""
    folded = word.casefold()
    inner = [i for i, c in enumerate(folded) if not unicodedata.category(c).startswith("P")]
    return folded[inner[0]:inner[-1] + 1] if inner else ""


def merge_word_forms(counts: DataFrame) -> DataFrame:
    """``word, cnt, folded, folded_cnt, forms``: exact counts beside those of all words that fold alike.

    Spark has no full case folding, so distinct words (not their occurrences)
    pass through Python in Arrow batches.
    """
    @F.arrow_udf("string")
    def folded(words: pa.Array) -> pa.Array:
        return pa.array(map(fold_word, words.to_pylist()), pa.string())

    exact = counts.select("word", "cnt", folded("word").alias("folded"))
    merged = exact.groupBy("folded").agg(F.sum("cnt").alias("folded_cnt"), F.count(F.lit(1)).alias("forms"))
    return exact.join(merged, "folded").select("word", "cnt", "folded", "folded_cnt", "forms")
