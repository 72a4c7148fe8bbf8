"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``.

    ``edges`` has integer columns ``a`` and ``b``.  Each round links all larger neighbours
    of a node to its smallest neighbour, then all smaller ones, which turns every component
    into a star around its smallest node in about log n rounds.  Nodes without edges to
    others are not returned.
    """
    def linked_to_least(pairs: DataFrame) -> DataFrame:
        """``a`` has ``b`` as neighbour; adds the least of them and ``a`` itself."""
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return pairs.join(least, "a")

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = linked_to_least(larger.distinct())
        edges = cut_lineage(smaller.select("a", F.col("least").alias("b"))
                            .unionAll(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .distinct())
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
