"""Rejects documents whose text statistics are out of line with their language and source.

Every group of a language and a source gets a minimum-covariance-determinant
estimate: the mean and covariance of the three quarters of its documents that
lie closest to them. Concentration steps find it: measure all documents'
Mahalanobis distances, keep the closest three quarters, estimate again. They run
from three starts, and the estimate of least determinant wins. Each step is two
grouped aggregates over all documents, so a group of any size is spread over the
cluster. Distances far beyond what the bulk shows are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import fresh_path, stored

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: The transformed statistics, and the least deviation that each is given, so that one which hardly varies in a group cannot reject by itself.
VECTOR = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("ln(1 + 100 * n_symbols / n_words)", 0.5),
    "duplicate_lines": ("ln(1 + n_dup_lines)", 0.5),
    "repetition": ("ln(1 + 100 * n_repeat_words / n_words)", 0.5),
}
KEPT_SHARE = 0.75
STEPS = 4
MIN_GROUP = 100
MEDIAN_CHI_SQUARE = 4.351  # of five degrees of freedom
QUARTILE_RANGE = 1.349  # of normal data with a deviation of one
CUTOFF = 60.0

STATISTICS = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint>"
_STATISTICS_ARROW = pa.struct([(c, pa.int64()) for c in
                               ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])


def statistics_of(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated three-word windows."""
    words = text.split()
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), chars, sum(map(text.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS))))),
            len(lines) - len(set(lines)), _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    windows = (ids[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ ids[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ ids[2:]
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(words), bool)
    for place in (order[1:][equal], order[:-1][equal]):
        for i in range(3):
            twice[place + i] = True
    return int(twice.sum())


def text_statistics(text: Column) -> Column:
    """The statistics of a text column as a struct; a null or empty text has zeros."""
    @F.arrow_udf(STATISTICS)
    def measured(texts: pa.Array) -> pa.Array:
        columns = np.array([statistics_of(t.as_py() or b"") for t in texts], np.int64).reshape(-1, 5).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_STATISTICS_ARROW))

    return measured(text.cast("binary"))


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group and start the mean, the inverse of the covariance with its least deviations added, and its log determinant."""
    names = list(VECTOR)
    floors = np.diag([floor ** 2 for _, floor in VECTOR.values()])

    @F.arrow_udf("struct<inverse: array<double>, volume: double>")
    def inverted(covariances: pa.Array) -> pa.Array:
        full = np.array(covariances.to_pylist(), float).reshape(-1, len(names), len(names)) + floors
        return pa.StructArray.from_arrays(
            [pa.array(np.linalg.inv(full).reshape(len(full), -1).tolist(), pa.list_(pa.float64())),
             pa.array(np.linalg.slogdet(full)[1])], names=["inverse", "volume"])

    moments = rows.groupBy("bin", "start").agg(
        F.array(*[F.avg(c) for c in names]).alias("mean"),
        F.array(*[F.covar_pop(a, b) for a in names for b in names]).alias("covariance"))
    return moments.select("bin", "start", "mean", inverted("covariance").alias("e")).select("bin", "start", "mean", "e.*")


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """The rows with ``distance``, their squared Mahalanobis distance to each estimate of their group."""
    names, joined = list(VECTOR), rows.join(estimates, "bin")
    off = {c: F.col(c) - F.col("mean")[i] for i, c in enumerate(names)}
    total = sum((off[a] * off[b] * F.col("inverse")[i * len(names) + j]
                 for i, a in enumerate(names) for j, b in enumerate(names)), F.lit(0.0))
    return joined.withColumn("distance", total).drop("mean", "inverse", "volume")


def _starting_rows(rows: DataFrame) -> DataFrame:
    """The rows once for each start: as they are, and twice with their outliers drawn in.

    A cluster of outliers moves the mean and covariance of all rows so far that
    concentration may never leave it. Two more starts weaken them: one cuts all
    values at two deviations from the median, the other puts every row at the
    same distance from the medians and keeps only its direction.
    """
    names = list(VECTOR)
    quartiles = stored(rows.groupBy("bin").agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"{c}_q") for c in names)),
                       "quartiles")
    mid = {c: F.col(f"{c}_q")[1] for c in names}
    spread = {c: F.greatest((F.col(f"{c}_q")[2] - F.col(f"{c}_q")[0]) / QUARTILE_RANGE, F.lit(floor))
              for c, (_, floor) in VECTOR.items()}
    scaled = rows.join(quartiles, "bin").withColumns({f"{c}_z": (F.col(c) - mid[c]) / spread[c] for c in names})
    scaled = scaled.withColumn("away", F.greatest(F.sqrt(sum((F.col(f"{c}_z") ** 2 for c in names), F.lit(0.0))), F.lit(1e-9)))

    def start(number: int, value: Callable[[str], Column]) -> Column:
        return F.struct(F.lit(number).alias("start"), *(value(c).alias(c) for c in names))

    return scaled.select("bin", F.inline(F.array(
        start(0, F.col),
        start(1, lambda c: mid[c] + spread[c] * F.greatest(F.least(F.col(f"{c}_z"), F.lit(2.0)), F.lit(-2.0))),
        start(2, lambda c: mid[c] + spread[c] * F.col(f"{c}_z") * len(names) ** 0.5 / F.col("away")))))


def robust_distances(rows: DataFrame) -> DataFrame:
    """Squared distances of ``rows`` (``bin`` and the transformed statistics) by group.

    Every start is concentrated by itself; the estimate of least determinant is
    used. Distances are scaled so that each group's median is that of normal
    data. A group may hold most rows. Its few numbers are written before they
    are joined, so that the planner broadcasts them if they are small and splits
    large groups otherwise.
    """
    estimates = stored(_estimate(_starting_rows(rows)), "estimates")
    for _ in range(STEPS):
        near = _distances(rows, estimates)
        limits = stored(near.groupBy("bin", "start").agg(F.percentile_approx("distance", KEPT_SHARE, 1000).alias("limit")), "limits")
        estimates = stored(_estimate(near.join(limits, ["bin", "start"]).where("distance <= limit")), "estimates")
    least = F.min_by(F.struct("mean", "inverse"), F.struct("volume", "start")).alias("e")
    last = _distances(rows, stored(estimates.groupBy("bin").agg(least).select("bin", "e.*"), "least-estimates"))
    scale = stored(last.groupBy("bin").agg((F.percentile_approx("distance", 0.5, 1000) / MEDIAN_CHI_SQUARE).alias("scale")), "scales")
    return last.join(scale, "bin").withColumn("distance", F.col("distance") / F.greatest("scale", F.lit(1.0))).drop("scale")


def judge_texts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    A text fails the base rules with fewer than 50 words or with more than half
    of its words in repeated windows; null and empty texts fail. The others are
    measured against their language and source (nulls are a group of their
    own), groups of fewer than 100 against all such groups of their language.
    Where those are fewer than 100 too, they are measured against their whole
    language, and against all documents if that has fewer than 100 as well.
    Repeated rows are judged alike, each as a row of its own.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "text-statistics")
    measured = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("_s"))
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    (measured.select("doc_id", "lang", "source", "_s.*").withColumn("base_failed", F.expr(failed))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    table = spark.read.parquet(path)
    sound = (table.where("not base_failed")
             .select("row", "lang", "source", *[F.expr(e).alias(c) for c, (e, _) in VECTOR.items()]))
    return table.join(_group_distances(sound), "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"), "distance")


def _group_distances(sound: DataFrame) -> DataFrame:
    """``row, distance`` of every row, measured against the nearest group that is large enough.

    Larger groups also hold the rows that have a group of their own. Languages
    differ in the length of their words, so among all documents a text's word
    length counts from the median of its language.
    """
    spark, small = sound.sparkSession, F.col("n") < MIN_GROUP
    sizes = sound.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    rest = sizes.groupBy("lang").agg(F.sum(F.when(small, F.col("n")).otherwise(0)).alias("rest"))
    languages = sound.groupBy(F.col("lang").alias("_lang")).agg(
        F.count(F.lit(1)).alias("total"), F.percentile_approx("word_length", 0.5, 1000).alias("median"))
    against = (F.when((F.col("rest") == 0) | (F.col("rest") >= MIN_GROUP), "rest")
               .when(F.col("total") >= MIN_GROUP, "language").otherwise("all"))
    path = fresh_path(spark, "languages")
    (rest.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))
     .select("_lang", "median", against.alias("against")).write.parquet(path))
    languages = spark.read.parquet(path)
    rare = F.lit(not languages.where("against = 'all'").isEmpty())

    def group(kind: str, holds: Column, judges: Column, *key: Column) -> Column:
        return F.when(holds, F.struct(F.xxhash64(F.lit(kind), *key).alias("bin"), judges.alias("judged"),
                                      (F.col("median") if kind == "all" else F.lit(0.0)).alias("origin")))

    lang, kind = F.col("lang"), F.col("against")
    groups = F.array_compact(F.array(
        group("own", ~small, F.lit(True), lang, F.lit("/"), F.col("source")),
        group("rest", small & (kind == "rest"), F.lit(True), lang),
        group("language", kind == "language", small, lang),
        group("all", rare, kind == "all")))
    path = fresh_path(spark, "groups")
    (sizes.join(languages, lang.eqNullSafe(F.col("_lang"))).select("_lang", F.col("source").alias("_source"), F.explode(groups).alias("g"))
     .select("_lang", "_source", "g.*").write.parquet(path))
    same = lang.eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    rows = (sound.join(spark.read.parquet(path), same).withColumn("word_length", F.col("word_length") - F.col("origin"))
            .select("row", "bin", "judged", *VECTOR))
    return robust_distances(rows).where("judged").select("row", "distance")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
