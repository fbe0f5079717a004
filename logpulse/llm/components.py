"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tables import settled


def _link_to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each vertex's larger (or its smaller) neighbours to the least vertex it knows.

    Applied in turn, the two steps turn every component into a star around its
    least vertex in a logarithmic number of rounds. The least neighbour is an
    aggregate joined back, so a vertex with very many edges is summed in parts.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy(F.col("a").alias("v")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        linked = edges.where("b > a").join(least, F.col("a") == F.col("v")).select(F.col("b").alias("a"), "least")
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("least"))
        linked = down.join(least, F.col("a") == F.col("v")).select(F.col("b").alias("a"), "least")
        linked = linked.unionByName(least.select(F.col("v").alias("a"), "least"))
    return linked.where("a <> least").select("a", F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(vertex, component)`` for every vertex of ``edges (a long, b long)``.

    ``component`` is the least vertex reachable. Self-links, repeated and
    two-way edges are fine; vertices only in self-links are left out.
    """
    edges = settled(edges.where("a <> b").distinct())
    state = None
    while True:
        edges = settled(_link_to_least(_link_to_least(edges, larger=True), larger=False))
        mark = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == state:
            break
        state = mark
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    )
