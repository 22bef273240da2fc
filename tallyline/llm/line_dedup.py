"""Removal of lines that many documents share, kept reversible.

The index of a corpus has three parts, each a table:

* ``postings``: one row per document and distinct line key;
* ``references``: per key the exact number of documents and the largest doc_id;
* ``filters``: cuckoo filters over the keys with at least ``min_docs``
  references, one per shard of the key space.

Adding documents adds their postings and counts and inserts keys that reach the
threshold into their shard's filter. Deleting documents recounts the keys they
held and removes those that fall below it, so the lines come back.

To clean documents, the filters screen all postings inside the tasks; only
possible hits are shuffled to the exact reference counts, which decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.cuckoo import CuckooFilter
from tallyline.session import fresh_path

MIN_CHARS = 40
MIN_DOCS = 5
KEYS_PER_SHARD = 200_000
SCREEN_BYTES = 64 << 20

FILTER_SCHEMA = "shard int, filter binary"


@dataclass(frozen=True)
class LineIndex:
    """The three tables of an index, and the settings they were built with."""

    postings: DataFrame
    references: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of a line without outer ASCII white space, A-Z lower-cased.

    None for a line of fewer than ``min_chars`` code points.
    """
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def line_postings(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, key`` for every distinct line key of every row."""
    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        found = ({line_key(x, min_chars) for x in (t.as_py() or b"").split(b"\n")} for t in texts)
        return pa.array([sorted(k for k in line if k) for line in found], pa.list_(pa.binary()))

    return docs.select("doc_id", F.explode(keys(F.col("text").cast("binary"))).alias("key"))


def count_references(postings: DataFrame) -> DataFrame:
    """``key, n_docs, last_doc``: how many rows hold the key, and the largest doc_id."""
    return postings.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _hashes(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _update_filters(filters: DataFrame, joined: DataFrame, left: DataFrame, shards: int) -> DataFrame:
    """Filters after inserting the keys ``joined`` and removing the keys ``left``."""
    changes = (joined.select("key", F.lit(True).alias("joins"))
               .union(left.select("key", F.lit(False).alias("joins")))
               .withColumn("shard", _shard(F.col("key"), shards)))

    def update(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        held = (CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old)
                else CuckooFilter.sized_for(max(2 * len(new), 1024)))
        held.remove(_hashes(new["key"][~new["joins"]]))
        held.insert(_hashes(new["key"][new["joins"]]))
        return pd.DataFrame({"shard": [int(key[0])], "filter": [held.to_bytes()]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, FILTER_SCHEMA)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_index(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> LineIndex:
    """Index ``docs``; the tables are written under the session's shared folder."""
    spark = docs.sparkSession
    postings = _stored(line_postings(docs, min_chars), "line-postings")
    references = _stored(count_references(postings), "line-references")
    frequent = references.where(F.col("n_docs") >= min_docs)
    shards = frequent.count() // KEYS_PER_SHARD + 1
    none = spark.createDataFrame([], FILTER_SCHEMA)
    filters = _update_filters(none, frequent, frequent.limit(0), shards)
    return LineIndex(postings, references, _stored(filters, "line-filters"), shards, min_chars, min_docs)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with the rows of ``docs`` added."""
    added = _stored(line_postings(docs, index.min_chars), "line-postings")
    merged = _stored(index.references.withColumn("before", F.col("n_docs"))
                     .unionByName(count_references(added).withColumn("before", F.lit(0)))
                     .groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"),
                                         F.sum("before").alias("before")), "line-references")
    reached = merged.where((F.col("before") < index.min_docs) & (F.col("n_docs") >= index.min_docs))
    filters = _stored(_update_filters(index.filters, reached, reached.limit(0), index.shards), "line-filters")
    return LineIndex(index.postings.unionByName(added), merged.drop("before"), filters,
                     index.shards, index.min_chars, index.min_docs)


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents whose ``doc_id`` is in ``doc_ids``."""
    gone = doc_ids.select("doc_id").distinct()
    touched = _stored(index.postings.join(gone, "doc_id", "left_semi").select("key").distinct(), "line-keys")
    postings = _stored(index.postings.join(gone, "doc_id", "left_anti"), "line-postings")
    recounted = _stored(count_references(postings.join(touched, "key", "left_semi")), "line-recounts")
    references = _stored(index.references.join(touched, "key", "left_anti").unionByName(recounted), "line-references")
    frequent = F.col("n_docs") >= index.min_docs
    fallen = (index.references.where(frequent).join(touched, "key", "left_semi")
              .join(recounted.where(frequent), "key", "left_anti"))
    filters = _stored(_update_filters(index.filters, fallen.limit(0), fallen, index.shards), "line-filters")
    return LineIndex(postings, references, filters, index.shards, index.min_chars, index.min_docs)


def possible_hits(index: LineIndex, postings: DataFrame, screen_bytes: int = SCREEN_BYTES) -> DataFrame:
    """The postings whose key may have ``min_docs`` references, by the filters.

    At most ``screen_bytes`` of filters are sent to the tasks. Keys of shards
    beyond that pass unscreened, so the exact counts still see every hit.
    """
    sizes = index.filters.select("shard", F.length("filter").alias("bytes")).orderBy("shard")
    last, total = -1, 0
    for row in sizes.toLocalIterator():
        total += row["bytes"]
        if total > screen_bytes:
            break
        last = row["shard"]
    sent = {r["shard"]: bytes(r["filter"]) for r in index.filters.where(F.col("shard") <= last).collect()}
    filters = postings.sparkSession.sparkContext.broadcast(sent)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {shard: CuckooFilter.from_bytes(data) for shard, data in filters.value.items()}
        for batch in batches:
            hashes, shards = _hashes(batch["key"].to_pylist()), batch["shard"].to_numpy()
            maybe = shards > last
            for shard in np.unique(shards[~maybe]):
                if shard in held:
                    own = shards == shard
                    maybe[own] = held[shard].contains(hashes[own])
            yield batch.select(["doc_id", "key"]).filter(pa.array(maybe))

    keyed = postings.select("doc_id", "key", _shard(F.col("key"), index.shards).alias("shard"))
    return keyed.mapInArrow(screen, postings.select("doc_id", "key").schema)


def lines_to_drop(index: LineIndex) -> DataFrame:
    """``doc_id, keys``: the line keys that each indexed document must give up."""
    frequent = index.references.where(F.col("n_docs") >= index.min_docs).select("key", "last_doc")
    return (possible_hits(index, index.postings).join(frequent, "key")
            .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, and ``n_lines, n_dropped``.

    A line goes if its key has at least ``min_chars`` code points and stands in
    at least ``min_docs`` rows, except in rows with the largest doc_id holding
    it. Null and empty texts have one empty line and stay as they are. Rows with
    equal doc_ids (null ones too) lose the same lines; if all rows holding a key
    have a null doc_id, all keep it. Input columns named n_lines or n_dropped
    are replaced. An empty table gives an empty result.
    """
    drops = lines_to_drop(build_index(docs, min_chars, min_docs))

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def cleaned(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts, keys):
            raw, gone = text.as_py(), set(gone.as_py() or ())
            lines = (raw or b"").split(b"\n")
            kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
            rows.append({"text": None if raw is None else b"\n".join(kept).decode("utf-8", "replace"),
                         "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    joined = docs.join(drops.select(F.col("doc_id").alias("_doc"), F.col("keys").alias("_keys")),
                       F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    done = joined.withColumn("_clean", cleaned(F.col("text").cast("binary"), "_keys"))
    return (done.withColumns({c: F.col(f"_clean.{c}") for c in ("text", "n_lines", "n_dropped")})
            .drop("_doc", "_keys", "_clean"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of lines, of dropped lines, and the kept text's SHA-256."""
    kept = drop_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
