"""Connected components of any undirected graph, for graphs of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.session import cut_lineage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each vertex of ``links`` with the smallest vertex of its component.

    Returns ``vertex`` and ``component``. Self-links make a vertex known; rows
    with a null end are left out.

    Every round first hands each vertex's larger neighbours to the smallest
    vertex it sees, then hangs each vertex's smaller neighbours below the
    smallest of them. Chains shrink by a factor each time, so the number of
    rounds grows with the logarithm of the graph's size, not its diameter. It
    runs until a round changes nothing. A hub's rows meet one row in the join,
    which adaptive execution splits; minima are combined before each shuffle.
    """
    a, b = F.col(left), F.col(right)
    given = cut_lineage(links.where(a.isNotNull() & b.isNotNull()).select(a.alias("a"), b.alias("b")).distinct())
    edges = given.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        edges = cut_lineage(edges)
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
        edges = _hang_small(_hang_large(edges))
    vertices = given.select(F.col("a").alias("vertex")).union(given.select("b")).distinct()
    return vertices.join(edges, vertices["vertex"] == edges["high"], "left").select(
        "vertex", F.coalesce("low", "vertex").alias("component")
    )


def _hang_large(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex it sees."""
    seen = edges.select(F.col("high").alias("v"), F.col("low").alias("n")).union(edges.select("low", "high"))
    smallest = seen.groupBy("v").agg(F.least(F.first("v"), F.min("n")).alias("m"))
    return seen.where("n > v").join(smallest, "v").select(F.col("n").alias("high"), F.col("m").alias("low")).distinct()


def _hang_small(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("m"))
    passed_on = edges.join(smallest, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return passed_on.union(smallest).distinct()
