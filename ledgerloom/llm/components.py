"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved


def _hook(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (rows u > v)."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()


def _raise(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``) that has a partner: node and root, its smallest reachable node.

    Alternates two steps, each a grouped minimum and a join on the node, until
    every component is a star around its smallest node. The number of rounds
    grows with the logarithm of the largest component. Links are stored after
    each round; the driver sees only two totals. Rows with a null end and links
    from a node to itself connect nothing.
    """
    u, v = F.greatest(a, b), F.least(a, b)
    now = saved(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                .select(u.alias("u"), v.alias("v")).distinct(), "links")
    before, found = None, _state(now)
    while found != before:
        now = saved(_hook(_raise(now)), "links")
        before, found = found, _state(now)
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.unionAll(stars.select(F.col("root").alias("node"), "root").distinct())


def _state(links: DataFrame) -> tuple:
    mixed: Column = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())
