"""Connected components with the alternating large-star / small-star method.

Each round is two aggregations and two joins over the edge list, and the
number of rounds grows with the logarithm of the component size, not with
its diameter. Lineage is cut with a reliable checkpoint every round, so a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (nb.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges)
    lower = nb.where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame):
    """A value that changes whenever the set of distinct edges does."""
    h = F.xxhash64("u", "v")
    return edges.agg(F.count("*"), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v`` (any
    direction, repeats allowed). Rounds go on until one changes nothing.
    """
    checkpoint_root(spark)
    e = (edges.where(F.col("u") != F.col("v"))
         .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    e = e.checkpoint()
    before = _fingerprint(e)
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    both = _both_ways(e)
    label = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("_m"))
    return (nodes.select("node").distinct().join(label, "node", "left")
            .select("node", F.least(F.col("node"), F.coalesce(F.col("_m"), F.col("node"))).alias("component")))
