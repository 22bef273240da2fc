"""A positional word index of a corpus, and the phrases that its words form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import word_tokens
from tallyline.session import stored

# Lines of a file are numbered in blocks of so many bytes, so that no task needs a whole file.
BLOCK_BYTES = 1 << 24
# Chi-square value that chance exceeds once in a thousand cases.
LEAST_SCORE = 10.83


def word_positions(lines: DataFrame) -> DataFrame:
    """``word, file, positions``: where each word stands among the words of each file, counted from 0.

    Words are numbered in order of their lines' offsets. Rows that repeat a file
    and offset count once.
    """
    rows = (lines.where(F.col("line").isNotNull()).dropDuplicates(["file", "offset"])
            .select("file", "offset", F.expr(f"offset div {BLOCK_BYTES}").alias("block"), word_tokens("line").alias("words")))
    words = F.size("words").cast("bigint")

    def before(count: Column, order: str, *group: str) -> Column:
        window = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(window), F.lit(0))

    blocks = rows.groupBy("file", "block").agg(F.sum(words).alias("n"))
    starts = blocks.select("file", "block", before(F.col("n"), "block", "file").alias("start"))
    numbered = rows.withColumn("first", before(words, "offset", "file", "block")).join(starts, ["file", "block"])
    return (numbered.select("file", (F.col("start") + F.col("first")).alias("first"), F.posexplode("words").alias("pos", "word"))
            .groupBy("word", "file").agg(F.sort_array(F.collect_list(F.col("first") + F.col("pos"))).alias("positions")))


def phrase_places(index: DataFrame, phrase: str) -> DataFrame:
    """``file, position``: where the words of ``phrase`` stand one after the other, by the word index.

    Only the index rows of these words are read.
    """
    words = phrase.split()
    if not words:
        raise ValueError("a phrase needs a word")
    places = None
    for i, word in enumerate(words):
        found = (index.where(F.col("word") == word)
                 .select("file", F.explode("positions").alias("position")).withColumn("position", F.col("position") - i))
        places = found if places is None else places.join(found, ["file", "position"], "left_semi")
    return places


def phrases(lines: DataFrame, least_count: int = 2, least_score: float = LEAST_SCORE) -> DataFrame:
    """``first, second, cnt, score``: adjacent words that stand together more often than chance explains.

    ``score`` is the log-likelihood ratio of the two-by-two table of pairs with
    and without each word, rounded to six decimals. Every cell differs from its
    expected count by the same amount, so its logarithm is taken of that
    difference: large corpora would lose digits in the plain ratio.
    """
    tokens = lines.select(word_tokens("line").alias("words")).where(F.size("words") > 1)
    pairs = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first"),
                         F.slice("words", 2, F.size("words") - 1).alias("second"))
    counts = stored(tokens.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt")), "word-pairs")
    # Written first, so that the planner can split a common word in the joins.
    firsts = stored(counts.groupBy("first").agg(F.sum("cnt").alias("with_first")), "first-words")
    seconds = stored(counts.groupBy("second").agg(F.sum("cnt").alias("with_second")), "second-words")
    total = F.coalesce(firsts.agg(F.sum("with_first")).scalar(), F.lit(0)).cast("double")
    table = (counts.where(F.col("cnt") >= least_count).join(firsts, "first").join(seconds, "second")
             .withColumns({"n": total, "a": F.col("with_first").cast("double"), "b": F.col("with_second").cast("double")})
             .withColumn("excess", F.col("cnt") - F.col("a") * F.col("b") / F.col("n")))

    def cell(count: Column, row: Column, column: Column, sign: int) -> Column:
        expected = row * column / F.col("n")
        return F.when(count > 0, count * F.log1p(sign * F.col("excess") / expected)).otherwise(0.0)

    n, a, b, cnt = (F.col(c) for c in ("n", "a", "b", "cnt"))
    score = 2 * (cell(cnt, a, b, 1) + cell(a - cnt, a, n - b, -1) + cell(b - cnt, n - a, b, -1)
                 + cell(n - a - b + cnt, n - a, n - b, 1))
    return (table.where("excess > 0").select("first", "second", "cnt", F.round(score, 6).alias("score"))
            .where(F.col("score") >= least_score))
