"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.session import write_once


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For each node, link its neighbours and itself to the smallest of them."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = pairs.join(smallest, "a")
    return (
        moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .union(smallest.select("a", F.col("low").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b), where
    ``component`` is the smallest node that it reaches.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours to its smallest neighbour, then its smaller neighbours too. The
    number of turns grows with the logarithm of the longest chain. Each turn
    writes its links to the shared folder. Nulls and self-links are ignored; no
    links give no rows.
    """
    edges = write_once(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a != b")
        .distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = write_once(_to_smallest(larger.where("a != b").distinct()), "links")
        # A forest of stars is a fixed point: the links no longer change.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
