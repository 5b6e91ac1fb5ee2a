"""Connected components of an edge table by alternating star contractions.

Every round rewires edges towards smaller nodes in two steps.  The large-star step connects
each node's larger neighbours to the least node it sees; the small-star step does the same for
its smaller neighbours.  A component of any shape, long chains included, becomes a star around
its least node in a number of rounds that grows with the logarithm of its size, so no round
limit is needed.  Each step is a grouped minimum joined back to the edges: no group is ever
gathered in one task, and a node with very many neighbours is split by adaptive skew joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.session import ensure_checkpoint_dir


def _towards_least(edges: DataFrame) -> DataFrame:
    """For rows (u, v): u with the least of u and all its v."""
    return edges.groupBy("u").agg(F.min("v").alias("_v")).select("u", F.least("u", "_v").alias("m"))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """node, component: each node of the edges with the least node it can reach.

    Edges with a null end and edges from a node to itself link nothing; a node that has only
    such edges is not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = _state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_towards_least(both), "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        small = large.join(_towards_least(large), "u")
        current = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u != v")
            .unionByName(small.select("u", F.col("m").alias("v")))
            .distinct()
            .checkpoint()
        )
        after = _state(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
