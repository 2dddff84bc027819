"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration
count grows with the logarithm of a component's size rather than with its diameter. The edge count
never increases, and no adjacency list is ever collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from riskloom.operators.joins import with_group_aggregates
from riskloom.scratch import release_materialized, materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in that component.

    ``df`` is an edge list with two columns of the same orderable type. Edge direction, duplicate
    edges and self-loops are ignored.
    """
    high = greatest(*df.columns).alias("high")
    low = least(*df.columns).alias("low")
    edges_df = materialize(df.select(high, low).filter("high <> low").distinct())
    while not _is_star_forest(edges_df):
        large_star_df = materialize(_large_star(edges_df))
        release_materialized(edges_df)
        edges_df = materialize(_small_star(large_star_df).distinct())
        release_materialized(large_star_df)
    members_df = edges_df.toDF("node", "component")
    return members_df.union(edges_df.select("low").distinct().select("low", "low"))


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour`` columns."""
    src, dst = edges_df.columns
    return edges_df.selectExpr(
        f"stack(2, {src}, {dst}, {dst}, {src}) AS (node, neighbour)"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(symmetrize_edges(edges_df))
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, smallest) AS low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges_df.toDF("node", "neighbour")).selectExpr(
        "if(neighbour = smallest, node, neighbour) AS high", "smallest AS low"
    )


def _with_min_neighbour(neighbours_df: DataFrame) -> DataFrame:
    min_neighbour = F.min("neighbour").alias("smallest")
    return with_group_aggregates(
        neighbours_df, ["node"], [min_neighbour], spread_by=["neighbour"]
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    return (
        symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(neighbour < node)").alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
