"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ by at most ``2`` bits are cut into two 32-bit
segments; one segment then differs by at most one bit. Each fingerprint is
indexed under both segments with each of their bits deleted in turn, so linked
fingerprints share a variant and meet in an equality join, after which the
whole distance is verified.

A variant shared by three or more fingerprints is not expanded into pairs.
Its members are indexed by the fingerprints one bit away instead: two of them
share such a neighbor exactly when they differ by at most two bits, and no
neighbor has more than 65 members.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.session import fresh_path

SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint_bytes(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one UTF-8 text; 0 without a word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column: each bit is the majority over XXH64 of its shingles.

    A-Z are lower-cased, words are runs without ASCII white space, repeated
    shingles count each time. A shorter text is one shingle; a null text or one
    without words has fingerprint 0.
    """
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_bytes(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _deletion_variants(fp: Column) -> Column:
    """64 keys: segment number, deleted bit, and the segment without that bit."""
    def variants(segment: int) -> Column:
        part = F.shiftrightunsigned(fp, 32 * segment).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.array(*[part.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit)))
                         .bitwiseOR(F.lit((32 * segment + bit) << 32)) for bit in range(32)])
    return F.concat(variants(0), variants(1))


def _one_bit_away(fp: Column) -> Column:
    flips = [1 << bit for bit in range(63)] + [-(1 << 63), 0]
    return F.array(*[fp.bitwiseXOR(F.lit(flip).cast("long")) for flip in flips])


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``(u, v)`` whose components equal those of all pairs at most two bits apart.

    ``fingerprints`` has distinct values in a column ``fp``.
    """
    variants = fingerprints.select("fp", F.explode(_deletion_variants(F.col("fp"))).alias("key"))
    shared = (variants.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("u"), F.max("fp").alias("v"))
              .where("n > 1"))
    path = fresh_path(fingerprints.sparkSession, "shared-variants")
    shared.write.parquet(path)
    shared = fingerprints.sparkSession.read.parquet(path)
    pairs = shared.where(f"n = 2 and bit_count(u ^ v) <= {MAX_BITS}").select("u", "v").distinct()
    crowded = (variants.join(shared.where("n > 2").select("key"), "key", "left_semi")
               .select("fp").distinct())
    around = crowded.select("fp", F.explode(_one_bit_away(F.col("fp"))).alias("near"))
    stars = (around.groupBy("near").agg(F.collect_list("fp").alias("members"))
             .where("size(members) > 1")
             .select(F.array_min("members").alias("u"), F.explode("members").alias("v"))
             .where("u <> v").distinct())
    return pairs.union(stars)


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    component_id is the smallest doc_id reachable over links of at most two
    differing bits, the row's own included. Repeated rows and exact copies have
    one fingerprint and so one component; texts without words (null and empty
    ones too) share fingerprint 0 and are linked like any others. Null doc_ids
    are ignored when looking for the smallest; a component of only such rows
    has a null id. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "fingerprints")
    docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")).write.parquet(path)
    marked = spark.read.parquet(path)
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    links = link_fingerprints(classes.select("fp"))
    roots = connected_components(links).withColumnRenamed("node", "fp")
    rooted = (classes.join(roots, "fp", "left")
              .select("fp", "first_doc", F.coalesce("root", "fp").alias("root")))
    least = (rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")))
    members = rooted.join(least, "root").select("fp", "component_id")
    return marked.join(members, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_component(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their component.

    Rows with a null doc_id stay only where no row of the component has an id.
    """
    kept = (near_duplicate_components(docs, shingle_words)
            .where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept")).distinct())
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
