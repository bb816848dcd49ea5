"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources.sinks import checkpoint_table


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give every linked node the smallest node reachable from it.

    ``links`` holds one undirected link per row; repeated links and links from
    a node to itself are allowed, null ends are ignored. Returns ``node`` and
    ``root``; nodes without a link to another node have no row.

    Alternates two steps that hang neighbours below the smallest node they
    see, until nothing moves. That takes a number of passes that grows with
    the logarithm of the node count, and never gathers a component in one
    place. Every pass is checkpointed.
    """
    stars = checkpoint_table(
        links.where(F.col(left) != F.col(right))
        .select(
            F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
        )
        .distinct(),
        "links",
    )
    before = _fingerprint(stars)
    while before[0]:
        stars = checkpoint_table(_hang_low(_hang_high(stars)), "stars")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars


def _hang_high(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("node", F.col("root").alias("other")).unionByName(
        edges.select(F.col("root").alias("node"), F.col("node").alias("other"))
    )
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.join(lowest, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "low").alias("root"))
        .distinct()
    )


def _hang_low(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = (
        edges.join(lowest, "node")
        .where(F.col("root") != F.col("low"))
        .select(F.col("root").alias("node"), F.col("low").alias("root"))
    )
    return moved.unionByName(lowest.withColumnRenamed("low", "root")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    )
