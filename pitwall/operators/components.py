"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
shortens paths by a factor rather than by a single edge, and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import null_safe_join
from pitwall.scratch import LoopState


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    src_col, dst_col = edges.columns
    state = LoopState()
    directed_edges = state.stage(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = state.stage(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbor of its target."""
    min_neighbors = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return (
        null_safe_join(edges, min_neighbors, ["root"], "left")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other targets to its smallest target."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        null_safe_join(edges, min_neighbors, ["node"])
        .select(new_src.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.select("node", F.lit(1).alias("outward")).union(
        edges.select("root", F.lit(0))
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("outward") + F.max(1 - F.col("outward"))).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()
