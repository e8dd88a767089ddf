"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it knows."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node with a link.

    ``links`` has two integer columns. Steps repeat until the links no longer
    change: each node then hangs on its component's smallest node. A node with
    very many neighbours is pre-aggregated to one minimum, and its rows are
    joined back with Spark's skew handling, so no group is gathered in one
    place. Links are stored in the checkpoint folder after each pair of steps.
    Null ends and self-links are ignored.
    """
    x, y = (F.col(c).cast("long") for c in links.columns[:2])
    edges = materialize(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                        .where(x.isNotNull() & y.isNotNull()).where("a > b").distinct())
    before = _state(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        after = _state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
