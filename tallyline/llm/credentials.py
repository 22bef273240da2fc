"""Secrets in texts, and weaker parts of credentials that stand together.

Some strings are secrets on their own: long values assigned to a password or a
token, cloud access keys, long hexadecimal strings. Others are not: a short
password, a user name or a server address is reported only near the parts that
make a credential of it.

Parts belong together within a scope: at most ``SCOPE_CHARS`` characters apart,
with no blank line in between. Each text is searched once; its parts, not the
text, meet in an interval join over stretches of ``SCOPE_CHARS`` characters, so a
text with very many parts is spread over tasks like many short ones.
"""

from __future__ import annotations

import re
from bisect import bisect

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import fresh_path

SCOPE_CHARS = 300
MIN_ASSIGNED, MIN_SHORT = 12, 6

_IS = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNED = re.compile(rf"(?:password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
SHORT_SECRET = re.compile(rf"\b(?:pwd|pass|passphrase|credentials?){_IS}([^\s\"',;]{{{MIN_SHORT},}})", re.I | re.A)
IDENTIFIER = re.compile(rf"\b(?:user(?:_?name)?|login|account|client_?id|key_?id){_IS}([A-Za-z0-9@._-]{{3,}})", re.I | re.A)
ENDPOINT = re.compile(rf"\b(?:[a-z][a-z0-9+.-]{{1,15}}://|(?:host(?:name)?|endpoint|server){_IS})([A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+)+(?::[0-9]+)?)",
                      re.I | re.A)
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

# Kinds in the order in which those with one start are listed; the first three are secrets on their own.
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
# What the parts are to a credential. Hexadecimal strings are too often something else to vouch for a neighbor.
ROLES = {"assign": "secret", "access": "identifier", "secret": "secret", "identifier": "identifier", "endpoint": "endpoint"}

PART = "struct<start: int, kind: int, end: int, scope: int>"
_PARTS = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "kind", "end", "scope")]))


def parts_of(text: str) -> list[tuple[int, int, int, int]]:
    """``start, kind, end, scope`` of all parts in a text, kind as a place in ``KINDS``, in order."""
    assigned = [(m.start(), m.end(), m.end(1) - m.start(1)) for m in ASSIGNED.finditer(text)]
    own = [(a, 0, b) for a, b, size in assigned if size >= MIN_ASSIGNED]
    own += [(*m.span()[:1], kind, m.end()) for kind, pattern in ((1, ACCESS_KEY), (2, HEXADECIMAL)) for m in pattern.finditer(text)]
    weak = [(a, 3, b) for a, b, size in assigned if MIN_SHORT <= size < MIN_ASSIGNED]
    # Each of the weaker kinds needs one of these characters, which few texts have.
    if ":" in text or "=" in text:
        weak += [(m.start(), kind, m.end()) for kind, pattern in ((3, SHORT_SECRET), (4, IDENTIFIER), (5, ENDPOINT))
                 for m in pattern.finditer(text)]
    weak = [w for w in weak if not any(a < w[2] and w[0] < b for a, _, b in own)]
    if not own and not weak:
        return []
    gaps = [m.start() for m in BLANK_LINE.finditer(text)] if weak else []
    return sorted((a, kind, b, bisect(gaps, a)) for a, kind, b in own + weak)


def credential_parts(text: Column) -> Column:
    """``array<struct<start, kind, end, scope>>`` of a text column; empty for a null text."""
    @F.arrow_udf(f"array<{PART}>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "kind", "end", "scope"), p)) for p in parts_of(t.as_py() or "")] for t in texts], _PARTS)

    return found(text)


def link_parts(parts: DataFrame) -> DataFrame:
    """The weak rows of ``parts`` that others complete to a credential.

    ``parts`` has ``start, kind, end, scope`` and any columns that tell texts
    apart. A secret needs an identifier or an endpoint in its scope, an
    identifier a secret, and an endpoint both of them.
    """
    texts = [c for c in parts.columns if c not in ("start", "kind", "end", "scope")]
    role = F.element_at(F.array(*(F.lit(ROLES.get(k)) for k in KINDS)), F.col("kind") + 1)
    parts = parts.distinct().withColumn("role", role).where("role is not null")
    weak = parts.where("kind > 2").withColumn("stretch", F.explode(F.expr(
        f"sequence(greatest(start - {SCOPE_CHARS}, 0) div {SCOPE_CHARS}, (end + {SCOPE_CHARS}) div {SCOPE_CHARS})")))
    others = parts.select(*(F.col(c).alias(f"_{c}") for c in [*texts, "scope"]), F.col("start").alias("from"), F.col("end").alias("to"),
                          F.col("role").alias("partner"), F.expr(f"start div {SCOPE_CHARS}").cast("long").alias("_stretch"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*texts, "scope"]]
    near = F.expr(f"stretch = _stretch and role <> partner and from <= end + {SCOPE_CHARS} and to >= start - {SCOPE_CHARS}")
    found = weak.join(others, [*same, near]).groupBy(*texts, "start", "kind", "end", "role").agg(F.collect_set("partner").alias("partners"))
    return found.where("case role when 'secret' then true when 'identifier' then array_contains(partners, 'secret') "
                       "else size(partners) = 2 end").select(*texts, "start", "kind", "end")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, plain, linked`` for every row: secrets on their own, and parts that others complete.

    Both are arrays of ``start, kind, end`` in characters, kind as a place in
    ``KINDS``, in order. Null and empty texts have none; rows with equal ids are
    told apart by their texts.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "credential-parts")
    docs.select("doc_id", F.xxhash64("text").alias("mark"), credential_parts(F.col("text")).alias("parts")).write.parquet(path)
    stored = spark.read.parquet(path)
    linked = (link_parts(stored.where("exists(parts, p -> p.kind > 2)").select("doc_id", "mark", F.inline("parts")))
              .groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"))
              .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("linked")))
    plain = F.expr("transform(filter(parts, p -> p.kind < 3), p -> struct(p.start, p.kind, p.end))")
    return (stored.join(linked, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("mark") == F.col("_mark")), "left")
            .select("doc_id", plain.alias("plain"), F.coalesce("linked", F.array().cast(linked.schema["linked"].dataType)).alias("linked")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many secrets of each kind it has, a digest of their places, and all places."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.expr(f"bigint(size(filter(plain, s -> s.kind = {k})))").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("plain", "linked"))).alias("spans"))
