"""Toxicity scores by logistic regression over hashed words, word beginnings, word pairs and skip-grams.

The model is trained with FTRL-proximal: every weight has its own learning
rate, and the L1 penalty leaves the weights of uninformative features at
exactly zero. Features of fewer than ``MIN_DOCS`` training texts are left out.
What is sent to the tasks is the short list of features with a weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAIN_DOCS = 12_000
HASH_RANGE = 1 << 30
MIN_DOCS = 4
EPOCHS = 10
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.001
THRESHOLD = 0.3
# Beginnings of words, in bytes, that count as features: many insults are inflected or compounded.
BEGINNINGS = (5, 7)

# A-Z become a-z; ASCII characters other than letters, digits and marks inside words separate words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() or b == 39 else 32 for b in range(256))


def features(text: bytes | None) -> np.ndarray:
    """Hashed features of a UTF-8 text, repeats included: words, their beginnings, word pairs, and pairs around one word."""
    words = (text or b"").translate(_FOLD).split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = [(one[:-gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap)) ^ (one[gap:] * np.uint64(0xC2B2AE3D27D4EB4F))
             for gap in (1, 2)]
    starts = [np.fromiter((zlib.crc32(w[:size], size) for w in words if len(w) > size), np.uint64) for size in BEGINNINGS]
    mixed = np.concatenate([one, *starts, *pairs]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)).astype(np.uint32)


class FtrlProximal:
    """Per-coordinate state of the online learner; the intercept is a coordinate without penalty."""

    def __init__(self, coordinates: int) -> None:
        self.z, self.n = np.zeros(coordinates + 1), np.zeros(coordinates + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def intercept(self) -> float:
        return float(-self.z[-1] / ((BETA + np.sqrt(self.n[-1])) / ALPHA))

    def learn(self, active: np.ndarray, label: int) -> None:
        """One step on a text with the distinct features ``active``."""
        weights = self.weights(active)
        error = _logistic(weights.sum() + self.intercept()) - label
        old = self.n[active]
        new = old + error * error
        self.z[active] += error - (np.sqrt(new) - np.sqrt(old)) / ALPHA * weights
        self.n[active] = new
        old_n, w = self.n[-1], self.intercept()
        self.n[-1] += error * error
        self.z[-1] += error - (np.sqrt(self.n[-1]) - np.sqrt(old_n)) / ALPHA * w


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight, in ascending order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS) -> ToxicityModel:
    """A model of ``toxic`` (0 or 1) in ``labels`` from the texts of ``docs``, joined by ``doc_id``.

    About ``max_docs`` labels are learned from, of each class a share that is
    picked by a hash of the ids; they alone are sent to the texts, and only the
    distinct features of their texts reach the learner. A rare class fills up to
    half of the sample, and the intercept makes up for that. Rows with a null id
    or label are left out. Without any row every text scores 0.5.
    """
    @F.arrow_udf("binary")
    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(features(t.as_py())).tobytes() for t in texts], pa.binary())

    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    have = {int(r["toxic"]): r["count"] for r in usable.groupBy("toxic").count().collect()}
    fewest = min(have.get(0, 0), have.get(1, 0), max_docs // 2)
    most = {label: min(n, max(max_docs - fewest, max_docs // 2)) for label, n in have.items()}
    share = {label: most[label] / n for label, n in have.items()}
    wanted = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)) < wanted * HASH_RANGE)
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("toxic", distinct(F.col("text").cast("binary")).alias("f")))
    rows = [(np.frombuffer(bytes(r["f"]), np.uint32), int(r["toxic"])) for r in found.toLocalIterator()]
    seen, counts = np.unique(np.concatenate([np.empty(0, np.uint32), *(f for f, _ in rows)]), return_counts=True)
    known = seen[counts >= MIN_DOCS]
    rows = [(places[known.take(places, mode="clip") == f], label)
            for f, label in rows for places in [np.searchsorted(known, f)]] if len(known) else []
    learner, rng = FtrlProximal(len(known)), np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            learner.learn(*rows[i])
    weights = learner.weights(slice(0, -1))
    shift = np.log(share[0]) - np.log(share[1]) if fewest else 0.0
    return ToxicityModel(known[weights != 0], weights[weights != 0], learner.intercept() + float(shift))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score between 0 and 1 of a text column; a null or empty text scores the intercept alone."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        possible = np.zeros(1 << 20, bool)  # by a feature's upper 20 bits
        possible[model.features >> 12] = True
        for texts in batches:
            found = (features(t.as_py()) for t in texts)
            held = (np.isin(model.features, f[possible[f >> 12]]) for f in found)
            yield pa.array([_logistic(model.weights[h].sum() + model.intercept) for h in held], pa.float64())

    return scores(text.cast("binary"))


def with_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on); such columns are replaced."""
    return (docs.withColumn("score", toxicity(F.col("text"), model))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def held_out_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that a quarter of the documents never taught."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = train(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2))
    return with_toxicity(docs, model).drop("text")
