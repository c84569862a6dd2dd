"""Pairwise comparison within candidate groups of any size, using tiles of bounded size.

Members are (group, node, part, size) rows. Members of the same `part` are not compared with each
other, and `size` is the number of values a member contributes to its tile. Each tile is processed
in a single task, which emits only its matches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.llm.batches import ship_package
from loipe.llm.steps import stored
from loipe.operators.components import with_connected_component
from loipe.operators.joins import null_safe_join

MAX_TILE_ROWS = "spark.loipe.maxTileRows"
_SLICE_VALUES = 1 << 20
# Smaller tiles reduce task skew and need no extra row replication in the prepass.
_SCOUTS_PER_SLICE = 4


def build_covering_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover each pair of a group's members from different parts exactly once.

    Large groups are split into slices, and each tile pairs two slices. Slices of the largest part
    are not paired with each other, so the cost is linear for a group dominated by one part.
    """
    group_count = F.sum("count")
    max_part_count = F.max("count")
    slice_rows = _rows_per_slice(members)
    groups = (
        members.groupBy("group", "part")
        .agg(F.count("*").alias("count"), F.max("size").alias("size"))
        .groupBy("group")
        .agg(
            F.count("*").alias("parts"),
            F.when(
                group_count > slice_rows, F.max(F.struct("count", "part"))["part"]
            ).alias("main_part"),
            F.when(group_count > slice_rows, F.ceil(max_part_count / slice_rows))
            .otherwise(0)
            .alias("main_slices"),
            F.ceil((group_count - max_part_count) / slice_rows).alias("other_slices"),
        )
        .filter("parts > 1")
    )
    is_main = F.col("part").eqNullSafe(F.col("main_part"))
    member_hash = F.xxhash64("group", "node")
    n_main = F.col("main_slices")
    n_other = F.col("other_slices")
    slice_id = F.when(is_main, n_other + F.pmod(member_hash, n_main)).otherwise(
        F.pmod(member_hash, n_other)
    )
    paired_slices = F.sequence(
        F.lit(0), F.when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    joined = null_safe_join(members, groups, ["group"])
    return _placed(
        joined.select(
            "*", slice_id.alias("own"), F.explode(paired_slices).alias("partner")
        )
    )


def with_slice_counts(members: DataFrame) -> DataFrame:
    """Drop singleton groups and add `slices`, the number of prepass slices in each group."""
    slice_rows = F.greatest(
        F.floor(_rows_per_slice(members) / _SCOUTS_PER_SLICE), F.lit(2)
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("count"), F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    return null_safe_join(members, groups.filter("count > 1").drop("count"), ["group"])


def build_prepass_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that connect most of a group's matching members at linear cost.

    `members` must come from `with_slice_counts`. A single-slice group is compared exhaustively;
    a larger one is hash-partitioned twice with different salts, so that its slices overlap.
    """
    salts = F.explode(F.sequence(F.lit(0), F.least(F.col("slices"), F.lit(2)) - 1))
    slice_id = F.col("deal") * F.col("slices") + F.pmod(
        F.xxhash64("group", "node", "deal"), "slices"
    )
    return _placed(
        members.withColumn("deal", salts).withColumns(
            {"own": slice_id, "partner": slice_id}
        )
    )


def compare(
    tiles: DataFrame,
    content: DataFrame,
    find: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join `tiles` to `content` on `node` and apply `find` to each tile."""
    ship_package(tiles.sparkSession)
    grouped_tiles = tiles.join(content, "node").groupBy("group", "row", "column")
    return grouped_tiles.applyInArrow(lambda tile: find(tile), schema)


def candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a square boolean mask that marks each candidate pair in the tile exactly once."""
    is_row, is_column, parts = (
        tile[name].to_numpy() for name in ("is_row", "is_column", "part")
    )
    mask = is_row[:, None] & is_column & (parts[:, None] != parts)
    return np.triu(mask) if (is_row & is_column).all() else mask


def with_component_id(nodes: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each row's connected component."""
    labelled = stored(with_connected_component(nodes, node, edges, "component"))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return null_safe_join(labelled, component_ids, ["component"]).drop("component")


def _rows_per_slice(members: DataFrame) -> Column:
    """Return an aggregate expression for a group's rows per slice (one side of a tile)."""
    max_rows = int(members.sparkSession.conf.get(MAX_TILE_ROWS, "256"))
    return F.least(
        F.lit(max_rows), F.greatest(F.lit(2), F.floor(_SLICE_VALUES / F.max("size")))
    )


def _placed(members: DataFrame) -> DataFrame:
    return members.select(
        "group",
        F.least("own", "partner").alias("row"),
        F.greatest("own", "partner").alias("column"),
        (F.col("own") <= F.col("partner")).alias("is_row"),
        (F.col("own") >= F.col("partner")).alias("is_column"),
        "node",
        "part",
    )
