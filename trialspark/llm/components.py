"""Distributed union-find: connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.storage import brief_shuffles
from trialspark.session import checkpoint_root


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node reachable from each node: columns ``node``, ``component``.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Both need only a minimum per node and a join, so a
    node with very many neighbours is never gathered in one place, and the number of rounds grows
    with the logarithm of the longest chain. Each round is checkpointed. Nodes without an edge to
    another node are not returned; null nodes are ignored.
    """
    checkpoint_root(edges.sparkSession)
    state = None
    with brief_shuffles(edges.sparkSession):
        links = (
            edges.where(F.col(left) != F.col(right))
            .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
            .distinct()
            .checkpoint()
        )
        while True:
            links = _small_star(_large_star(links)).checkpoint()
            seen = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
            if seen == state:
                break
            state = seen
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the smallest node among itself and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return (
        links.join(least, "a")
        .where("b != m")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(least.select("a", F.col("m").alias("b")))
        .distinct()
    )
