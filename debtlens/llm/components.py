"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.corpus import materialise
from debtlens.operators.joins import skew_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in `pairs` (node, other) to `root`, the minimum node of its component.

    Roots themselves have no row. Long paths shrink geometrically and the edge count never grows.
    Each step is materialised, so an executor failure only recomputes one step.
    """
    edges = pairs.selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = materialise(edges.where("high != low").distinct(), "edges")
    while True:
        needs_small_star, needs_large_star = _check_star_violations(edges)
        if not needs_small_star and not needs_large_star:
            return edges.selectExpr("high AS node", "low AS root")
        if needs_small_star:
            edges = materialise(_small_star(edges), "edges")
        if needs_large_star:
            edges = materialise(_large_star(edges), "edges")


def _check_star_violations(edges: DataFrame) -> tuple[bool, bool]:
    """Check if any node has multiple lower neighbours, and if any has both a lower and a higher."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lower"), F.count("*").alias("total")
    )
    return degrees.selectExpr(
        "any(lower > 1)", "any(lower > 0 AND total > lower)"
    ).first()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined_df = skew_join(edges, _min_neighbours(edges), "high")
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = skew_join(edges, min_neighbours_df, "low", "left")
    return joined_df.selectExpr("high", "nvl(least, low) AS low").distinct()
