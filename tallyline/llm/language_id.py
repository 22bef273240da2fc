"""Language identification with a small convolutional network over bytes.

A text is cut into windows of 256 bytes. Filters of two widths slide over each
window, the largest response of each filter is kept, and a softmax layer turns
them into language probabilities. The windows' log probabilities are averaged
over the whole text.

The first layer sees one-hot bytes, so its product is a table lookup. For
prediction the tables of neighboring bytes are added up beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 16
TRAIN_DOCS = 6_000
HASH_RANGE = 1 << 30
WINDOWS_PER_DOC = 3
STEPS = 900
BATCH = 64
UNKNOWN = "und"
BLOCK_WINDOWS = 256


def windows_of(text: bytes) -> np.ndarray:
    """The text as rows of ``WINDOW`` byte values, the last one filled up with spaces."""
    return np.frombuffer(text + b" " * (-len(text) % WINDOW), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteConvolution:
    """``tables[i]`` is (width, 256, filters): what each byte adds to each filter at each place."""

    languages: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteConvolution:
        rng = np.random.default_rng(seed)
        return cls(languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                   rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def fit(self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = STEPS,
            seed: int = 7) -> None:
        """Adam on the weighted cross entropy; only the winning place of a filter gets a gradient."""
        rng, params = np.random.default_rng(seed), [*self.tables, self.dense, self.bias]
        first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), BATCH)
            x, rate = windows[chosen], 0.01 * (1 - step / (steps + 1))
            pooled, places = [], []
            for table in self.tables:
                span = WINDOW - len(table) + 1
                response = sum(table[j][x[:, j:j + span]] for j in range(len(table)))
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
            features = np.concatenate(pooled, axis=1)
            active = np.maximum(features, 0)
            error = _softmax(active @ self.dense + self.bias)
            error[np.arange(BATCH), labels[chosen]] -= 1
            error *= weights[chosen][:, None] / BATCH
            back = (error @ self.dense.T) * (features > 0)
            gradients = []
            for i, table in enumerate(self.tables):
                gradient = np.zeros_like(table)
                own = back[:, i * FILTERS:(i + 1) * FILTERS]
                for j in range(len(table)):
                    seen = np.take_along_axis(x, places[i] + j, 1)
                    np.add.at(gradient[j], (seen, np.arange(FILTERS)[None]), own)
                gradients.append(gradient)
            gradients += [active.T @ error, error.sum(axis=0)]
            for p, g, m, v in zip(params, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Per width, the responses to two neighboring bytes at places 0-1, 2-3, ..."""
        return [[(t[j][:, None] + t[j + 1][None]).reshape(65536, FILTERS) for j in range(0, len(t), 2)]
                for t in self.tables]

    def log_probabilities(self, windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        """One row of log probabilities for each window."""
        out = []
        for at in range(0, len(windows), BLOCK_WINDOWS):
            x = windows[at:at + BLOCK_WINDOWS].astype(np.int32)
            both = (x[:, :-1] << 8) | x[:, 1:]
            pooled = []
            for table in pairs:
                span = WINDOW - 2 * len(table) + 1
                response = table[0].take(both[:, :span], axis=0)
                for j in range(1, len(table)):
                    response += table[j].take(both[:, 2 * j:2 * j + span], axis=0)
                pooled.append(response.max(axis=1))
            out.append(np.log(_softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.dense + self.bias) + 1e-9))
        return np.concatenate(out)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, max_docs: int = TRAIN_DOCS) -> ByteConvolution | None:
    """A network for the values of ``lang`` in ``labelled`` (``text, lang``).

    It learns from about ``max_docs`` different texts, of each language as many,
    picked by a hash, and from ``WINDOWS_PER_DOC`` windows spread over
    each. A language with fewer texts is learned from all of them. Rows without
    text or language are left out; without any row there is no network.
    """
    def window(i: int) -> Column:
        raw = "cast(text as binary)"
        return F.expr(f"substring({raw}, cast(length({raw}) * {i} / {WINDOWS_PER_DOC} as int) + 1, {WINDOW})")

    usable = labelled.where("text <> '' and lang is not null").withColumn("_h", F.xxhash64("text"))
    # One count for each language, as the network has one output for each.
    texts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("_h").alias("n")).collect()}
    if not texts:
        return None
    shares = F.create_map(*(F.lit(v) for lang, n in texts.items() for v in (lang, min(1.0, max_docs / len(texts) / max(n, 1)))))
    rows = (usable.where(F.pmod("_h", F.lit(HASH_RANGE)) < shares[F.col("lang")] * HASH_RANGE).groupBy("_h")
            .agg(F.min(F.struct("lang", F.array(*map(window, range(WINDOWS_PER_DOC))).alias("w"))).alias("r"))
            .orderBy("_h").select("r.*").collect())
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    windows = np.concatenate([windows_of(bytes(w)) for r in rows for w in r["w"]])
    labels = np.repeat([languages.index(r["lang"]) for r in rows], WINDOWS_PER_DOC)
    weights = (len(labels) / len(languages) / np.bincount(labels, minlength=len(languages)))[labels]
    network = ByteConvolution.fresh(languages)
    network.fit(windows, labels, weights.astype(np.float32))
    return network


def predict_language(text: Column, network: ByteConvolution | None) -> Column:
    """A struct of ``lang`` and ``score``, the language's mean probability, for a text column.

    Null texts, texts without a letter, and all texts where there is no network
    are ``und`` with score 0.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = network.pair_tables()
        for texts in batches:
            rows = []
            for text in texts:
                raw = text.as_py()
                if not raw:
                    rows.append({"lang": UNKNOWN, "score": 0.0})
                    continue
                chances = _softmax(network.log_probabilities(windows_of(raw), pairs).mean(axis=0)[None])[0]
                best = int(chances.argmax())
                rows.append({"lang": network.languages[best], "score": float(chances[best])})
            yield pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.when(text.rlike(r"\p{L}"), predicted(text.cast("binary"))).otherwise(unknown)


def with_language(docs: DataFrame, network: ByteConvolution | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    return (docs.withColumn("_found", predict_language(F.col("text"), network))
            .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found"))


def held_out_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a network that a third of the documents never taught."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = train(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), network).drop("text")
