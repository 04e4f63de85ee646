"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Each step reconnects nodes to the smallest node in a neighbourhood and never increases the edge
count. Even a long chain converges to a star in a number of steps logarithmic in its length.
Neighbourhoods are only aggregated and joined, never collected into lists, so a high-degree node
does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregates
from tallyhouse.session import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges_df = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node to the smallest node in its parent's neighbourhood."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined_df = join_aggregates(edges_df, min_roots_df, "root")
    return joined_df.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root, and connect its other roots to that root."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_aggregates(edges_df, min_roots_df, "node")
    return joined_df.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("hangs") == 1) & (F.col("links") > 1)).isEmpty()
