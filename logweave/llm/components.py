"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``root``) of every ``node`` in the links ``a``, ``b``; nodes are numbers.

    Alternates two steps until the links no longer change: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. Links
    become stars around the roots in about log(nodes) rounds. The minimum of a
    node is aggregated before the shuffle, so a node with very many links is no
    single task's work. All sides of its joins grow with the links, so none is
    broadcast. An empty table gives an empty result.
    """
    links = checkpointed(_ordered(links.select("a", "b")).distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        links = _ordered(_to_smallest(both).where("a > near").select("a", "least")).distinct()
        # Each link now points from a larger to a smaller node.
        low = links.groupBy("a").agg(F.min("b").alias("least"))
        links = _ordered(
            links.join(low.hint("merge"), "a").select("b", "least").union(low.select("a", "least"))
        ).distinct()
        links = checkpointed(links)
        if state == (state := _state(links)):
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )


def _ordered(pairs: DataFrame) -> DataFrame:
    """Pairs as ``a`` > ``b``, without loops."""
    a, b = (F.col(f"`{c}`") for c in pairs.toDF("x", "y").columns)
    return pairs.toDF("x", "y").where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))


def _to_smallest(both: DataFrame) -> DataFrame:
    """Every neighbour ``a`` of a node ``near`` with the least node of that neighbourhood."""
    near = both.toDF("a", "near")
    least = near.groupBy("near").agg(F.least(F.min("a"), F.col("near")).alias("least"))
    return near.join(least.hint("merge"), "near")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
