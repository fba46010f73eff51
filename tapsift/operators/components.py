"""Connected components of an undirected graph.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). The iteration count grows with the logarithm of the node count rather than
with path length, the edge count never grows, and no task collects a node's adjacency list.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.operators.joins import lookup_join
from tapsift.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node``, with the smallest node connected to it as its ``component``.

    ``edges`` is read twice, so it should be materialized. Its endpoints must not be null.
    """
    endpoints = (src_col, dst_col)
    oriented = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    links = materialize(
        oriented.filter(F.col("high") != F.col("low")).distinct(), within=edges
    )
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(links):
        links = materialize(next(steps)(links).distinct(), within=links)

    nodes = edges.select(F.explode(F.array(*endpoints)).alias("high")).distinct()
    return nodes.join(links, "high", "left").select(
        F.col("high").alias("node"), F.coalesce("low", "high").alias("component")
    )


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return materialize(
        links.groupBy("high").agg(F.min("low").alias("lowest")), within=links
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(links, _find_min_neighbours(links), ["high"])
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("high", "low")
    joined = lookup_join(links, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
        "node", "is_high"
    )
    by_node = links.select(endpoints).groupBy("node")
    violation_flags = by_node.agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
