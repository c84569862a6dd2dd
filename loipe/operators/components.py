"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count grows logarithmically with the longest path, and the edge count never grows.
Each step is a partial aggregation and a join, so no adjacency list is ever collected.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.operators.joins import null_safe_join
from loipe.scratch import IterationCheckpoint


def with_connected_component(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the smallest node ID in each node's connected component.

    `edges_df` must have two columns, one per endpoint.
    """
    endpoint_cols = edges_df.columns
    links = edges_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    checkpoint = IterationCheckpoint(nodes_df.sparkSession)
    links = checkpoint.advance(links.filter(F.col("high") != F.col("low")).distinct)
    while not _is_star_forest(links):
        links = checkpoint.advance(partial(_small_star, _large_star(links)))
    labelled_df = null_safe_join(
        nodes_df, links.toDF(node_col, output_col), [node_col], "left"
    )
    return labelled_df.withColumn(output_col, F.coalesce(output_col, node_col))


def _get_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest of the node and its neighbours."""
    parents_df = _get_parents(links).withColumnRenamed("high", "low")
    joined_df = null_safe_join(links, parents_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("parent", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = null_safe_join(links, _get_parents(links), ["high"])
    return joined_df.select(
        child.alias("high"), F.col("parent").alias("low")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a star's centre or a leaf with exactly one edge."""
    endpoints_df = links.unpivot([], ["high", "low"], "end", "node")
    is_inner = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
