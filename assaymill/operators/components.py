"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations is logarithmic in the length of the longest path, the number of edges never
grows, and a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = lookup_join(
        edges_df, min_neighbours_df, ["low"], "left", salt_by=["high"]
    )
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df), ["high"], salt_by=["low"]
    )
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected node to the smallest node in its component, as ``(node, component)``.

    The result excludes that smallest node itself, as well as isolated nodes.
    """
    oriented_df = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges_df = materialize(oriented_df.filter("high > low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.selectExpr("high AS node", "low AS component")
