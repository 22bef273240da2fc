"""From raw documents to token ids, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. Its result is written as Parquet and read again, so a lost
executor never sets the work back by more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import byte_pairs, decontamination, language_id, line_dedup, simhash
from tallyline.session import fresh_path


# Texts can be long: fewer of them travel to Python together, and less of them is in one piece of a file.
TEXTS_PER_BATCH, FILE_BLOCK_BYTES = 500, 16 << 20


def _in_small_pieces(spark: SparkSession) -> None:
    """Bound the memory that a task needs, for this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    spark.conf.set("parquet.block.size", str(FILE_BLOCK_BYTES))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language, null texts and texts without a letter; set ``lang`` of the others.

    The network learns from the language column of ``docs``, where ``und`` names
    no language, and its answers replace that column. Without any label there is
    no network; the same texts stay as they are.
    """
    _in_small_pieces(spark)
    network = language_id.train(docs.where(F.col("lang") != language_id.UNKNOWN))
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    if network is None:
        return written
    return written.withColumn("lang", language_id.predict_language(F.col("text"), network)["lang"])


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that at least five documents share from all but the last of them; drop emptied documents."""
    _in_small_pieces(spark)
    cleaned = line_dedup.drop_shared_lines(docs)
    kept = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return _with_length(kept, docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    _in_small_pieces(spark)
    return simhash.keep_one_per_component(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    _in_small_pieces(spark)
    return decontamination.without_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text; return the documents' token ids with digests of ids and decoded bytes."""
    _in_small_pieces(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    return byte_pairs.token_digests(byte_pairs.encode_documents(docs, vocabulary), "token_ids")


def _with_length(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars``, where there is one, counted anew."""
    counted = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType)) \
        if "n_chars" in like.columns else docs
    return counted.select(*like.columns)


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_shared_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
