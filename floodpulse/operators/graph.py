"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from floodpulse.operators.joins import attach
from floodpulse.storage import materialize_iteration, materialize


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` of an edge list to its ``root``, the smallest node in its component.

    Root nodes, including isolated nodes, have no row of their own in the result.
    """
    edges_df = materialize(
        df.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize_iteration(
            edges_df, lambda prev_df: _small_star(materialize(_large_star(prev_df)))
        )
    return edges_df.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("neighbour", "node"))


def _neighbourhood_min(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        F.min(least("node", "neighbour")).alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its closed neighbourhood."""
    reversed_df = edges_df.select(
        col("neighbour").alias("node"), col("node").alias("larger")
    )
    joined_df = attach(
        reversed_df, _neighbourhood_min(_symmetrize_edges(edges_df)), ["node"], "inner"
    )
    return joined_df.select("larger", "smallest").toDF("node", "neighbour").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = attach(edges_df, _neighbourhood_min(edges_df), ["node"], "inner")
    is_smallest = col("neighbour") == col("smallest")
    src_node = when(is_smallest, col("node")).otherwise(col("neighbour"))
    return joined_df.select(src_node, "smallest").toDF("node", "neighbour").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return degrees_df.where(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()
