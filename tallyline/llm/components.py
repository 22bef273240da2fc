"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import ensure_checkpoint_dir


def _to_minimum(edges: DataFrame) -> DataFrame:
    """Rows (u, v, m) for links u-v, m being the smallest of u and its partners."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every partner above u to the smallest node around u."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller partners to the smallest of them."""
    near = _to_minimum(edges)
    return (near.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(near.select("u", F.col("m").alias("v"))).where("u <> v"))


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``(u, v)`` to ``(node, root)``, root the smallest node reachable.

    Links may repeat, point either way or join a node to itself; nodes without
    a link to another node get no row. Every round is checkpointed to the
    shared folder, so a lost executor costs at most one round. The number of
    rounds grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .where("u <> v").distinct().checkpoint())
    seen = None
    while True:
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
