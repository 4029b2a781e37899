"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import reliable_checkpoint


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each linked node; the root is the component's smallest node.

    ``links`` holds integer pairs (a, b) in any order. Rounds of star
    contraction replace links by links to the smallest neighbour until every
    node hangs on its root: first each node's larger neighbours move to its
    smallest one, then the node and its smaller neighbours do. The number of
    rounds grows with the logarithm of the longest chain, and a node with very
    many neighbours is only ever reduced to a minimum, never gathered.
    """
    low_first = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = reliable_checkpoint(links.filter("a <> b").select(low_first.alias("x")).select("x.*").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (both.join(_lowest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = large.join(_lowest(large), "a")
        links = reliable_checkpoint(
            small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", "low")).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
