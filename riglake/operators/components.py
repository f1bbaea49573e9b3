"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than its diameter, and the edge set
never grows. A node's neighbours are only ever reduced to their minimum, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from riglake.operators.rows import join_lookup, explode_variants
from riglake.scratch import Workspace, materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots themselves have no row."""
    with Workspace(edges.sparkSession) as workspace:
        current_edges = workspace.materialize(
            edges.filter(col(src_col) != col(dst_col))
            .select(
                greatest(src_col, dst_col).alias("high"),
                least(src_col, dst_col).alias("low"),
            )
            .distinct()
        )
        while not _is_star_forest(current_edges):
            current_edges = workspace.materialize(
                _small_star(_large_star(current_edges))
            )
        return materialize(
            current_edges.select(col("high").alias("node"), col("low").alias("root"))
        )


def _min_lower_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_lower_neighbour(edges).withColumnRenamed("high", "low")
    joined_df = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_lookup(edges, _min_lower_neighbour(edges), ["high"])
        .select(source_node.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge."""
    endpoints = edges.select(
        explode_variants(
            [
                {"node": col("high"), "points_down": lit(True)},
                {"node": col("low"), "points_down": lit(False)},
            ]
        )
    )
    is_unconverged = bool_or("points_down") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
