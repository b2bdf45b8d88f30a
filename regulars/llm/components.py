"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.session import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """For each ``u``, the smallest node among itself and its neighbours.
    Stored, so that the join that follows sees two plain shuffles and Spark can
    split a node with very many links."""
    return stored(links.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "component_lows")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; ``root`` is the
    smallest node of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    links never grows and paths shorten geometrically.  Self-links, repeated
    links and nulls are ignored; no links give no rows.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = stored(links.where("u <> v").distinct(), "component_links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_lowest_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = stored(larger.where("u <> v").distinct(), "component_links")
        lows = _lowest_neighbour(larger)
        smaller = larger.join(lows, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            lows.select("u", F.col("low").alias("v"))
        )
        links = stored(smaller.where("u <> v").distinct(), "component_links")
