"""URL filtering by listed rules, and by rules mined from labelled URLs.

A listed rule names a host, with all its subdomains, and the start of a path;
the longest fitting rule decides. Where none fits, mined rules do: URL tokens
that nearly always come with unwanted pages, and combinations of the other
tokens that do. FP-growth finds the combinations among unwanted pages alone, so
a host needs equally many of them in a small and a large table; all labelled
pages then tell how sure each is. A rule is indexed by its rarest token, so a
URL meets only the rules that hold one of its tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import fresh_path

MIN_COUNT = 20
MIN_CONFIDENCE = 0.95
UNWANTED = "unwanted"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: host, path, verdict
LISTED = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
          ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """The host with each of its parent domains, its labels, and the segments of the path, each once."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.concat(F.lit("domain:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    named = F.transform(labels, lambda x: F.concat(F.lit("label:"), x))
    segments = F.transform(F.filter(F.split(path, "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.concat(domains, named, segments))


def listed_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, listed`` for the distinct ``urls`` that a rule (``host, path, verdict``) fits."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), F.col("verdict").alias("listed"),
                         F.concat("host", "path").alias("rule"))
    fitting = (urls.select("host", "path", F.explode(domains).alias("domain")).join(named, "domain")
               .where(F.startswith("path", "start")))
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "listed")).alias("best")
    return fitting.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.listed")


def mine_rules(labelled: DataFrame, min_count: int = MIN_COUNT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``tokens, indexed``: token sets that mean an unwanted page, and the rarest token of each.

    ``labelled`` has ``host, path, unwanted`` (boolean; null rows are left
    out). A rule must hold on at least ``min_count`` unwanted rows, however
    many rows there are, and be right on ``min_confidence`` of the rows with
    its tokens. Tokens that stand on the same pages make one rule, not one for
    each of their combinations.
    """
    pages = _stored(labelled.where("unwanted is not null").select(
        F.monotonically_increasing_id().alias("page"), "unwanted", url_tokens(F.col("host"), F.col("path")).alias("held")),
        "labelled-urls")
    tokens = pages.select("page", "unwanted", F.explode("held").alias("token"))
    pages_hash = F.struct(F.bit_xor(F.xxhash64("page")), F.bit_xor(F.xxhash64(F.lit("page"), "page"))).alias("on_pages")
    counts = _stored(tokens.groupBy("token").agg(F.count_if("unwanted").alias("freq"), F.count(F.lit(1)).alias("n"), pages_hash)
                     .where(F.col("freq") >= min_count).withColumn("sure", F.col("freq") >= min_confidence * F.col("n")),
                     "url-tokens")
    baskets = (tokens.where("unwanted").join(_combinable(counts.where("not sure")), "token")
               .groupBy("page").agg(F.collect_list("token").alias("items")))
    # Half a row less, so that rounding never asks for one more.
    support = min(1.0, (min_count - 0.5) / max(1, baskets.count()))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    sets = (found.where((F.size("items") > 1) & (F.col("freq") >= min_count))
            .select(F.array_sort("items").alias("tokens"), F.col("freq").alias("right")))
    indexed = _stored(sets.select("*", F.explode("tokens").alias("token")).join(counts, "token")
                      .groupBy("tokens", "right").agg(F.min_by("token", F.struct("n", "token")).alias("indexed")), "url-token-sets")
    wrong = _held_rules(pages.where("not unwanted"), indexed).groupBy("tokens").agg(F.count(F.lit(1)).alias("wrong"))
    sure = (indexed.join(wrong, "tokens", "left")
            .where(F.col("right") >= min_confidence * (F.col("right") + F.coalesce("wrong", F.lit(0)))))
    return (counts.where("sure").select(F.array("token").alias("tokens"), F.col("token").alias("indexed"))
            .union(sure.select("tokens", "indexed")))


def _combinable(counts: DataFrame) -> DataFrame:
    """One token of each group of tokens that stand on the same pages.

    Sets with one of them are as sure as sets with several, and fit more URLs.
    Without this, a path of n folders that only some pages share would give 2^n
    sets. Domains come last, as each holds less than its first label.
    """
    order = F.struct(F.startswith("token", F.lit("domain:")), "token")
    return counts.groupBy("n", "on_pages").agg(F.min_by("token", order).alias("token")).select("token")


def _held_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with their tokens in ``held``) beside each of the ``rules`` whose tokens they all hold."""
    met = urls.withColumn("indexed", F.explode("held")).join(rules, "indexed")
    return met.where(F.size(F.array_except("tokens", "held")) == 0)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unwanted_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``host, path`` of ``urls`` that hold all tokens of a mined rule."""
    tokens = urls.select("host", "path", url_tokens(F.col("host"), F.col("path")).alias("held"))
    return _held_rules(tokens, rules).select("host", "path").distinct()


def judge_urls(pages: DataFrame, listed: DataFrame, labelled: DataFrame) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` (allow or block); such columns are replaced.

    ``rule`` is the listed rule that decided, else null. A url that is null or
    has no ``://`` has an empty host and path and is allowed. Repeated rows are
    judged alike.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")))
    split = pages.select(kept.alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = split.select("host", "path").distinct()
    mined = unwanted_urls(urls, mine_rules(labelled)).withColumn("mined", F.lit("block"))
    return (split.join(listed_verdicts(urls, listed), ["host", "path"], "left").join(mined, ["host", "path"], "left")
            .select("page.*", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page by the listed rules and by rules learned from labelled documents.

    A page's path names the document made from it; the page is unwanted if that
    document is labelled toxic or of low quality.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    named = pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    number = F.expr("try_cast(regexp_extract(path, '^/[a-z]+/([0-9]+)', 1) as bigint)")
    labelled = named.withColumn("doc_id", number).join(labels, "doc_id").drop("doc_id")
    listed = spark.createDataFrame(LISTED, "host string, path string, verdict string")
    return judge_urls(pages, listed, labelled).select("page_id", "host", "path", "rule", "verdict")
