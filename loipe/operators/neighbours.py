"""Exact nearest neighbours of points in a few dimensions, without comparing all pairs.

Points next to each other on a Z-order curve give each point a radius that is sure to hold its
nearest neighbours. The point then joins the few cells that its radius touches, on a grid whose
cells are about that wide. Dense regions thus use fine grids and sparse ones coarse grids, and a
point meets about the same number of candidates wherever it lies.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loipe.operators.groups import SkewAwareGroups
from loipe.scratch import materialise

_Z_ORDER_BITS = 60
_Z_ORDER_BLOCK_SIZE = 4_096
_MIN_GRID_LEVEL = -40
# The queries of a grid level are broadcast if they are no more than this many.
_QUERY_COUNT_THRESHOLD = 1_000
# Widens a search a little, so that rounding cannot hide a point that lies exactly on the radius.
_TOLERANCE = 1e-12


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Each unique `key`'s `k` nearest other points: `neighbour_no`, `neighbour`, `distance`."""
    bounds = materialise(_z_order_neighbours(points, key, axes, k))
    # Copies of a point are adjacent on the curve, so a crowd of them is settled without a search.
    settled = bounds.filter(F.col("radius") == 0).select(key, F.inline("nearest"))
    searched = _find_within_radius(bounds, key, axes, k)
    # As a limited row number, this window is cut down in every task before the shuffle.
    number = F.row_number().over(
        Window.partitionBy(key).orderBy("distance", "neighbour")
    )
    return (
        settled.unionByName(searched)
        .select(key, number.alias("neighbour_no"), "neighbour", "distance")
        .filter(F.col("neighbour_no") <= k)
    )


def _z_order_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Each point with the `nearest` k of its neighbours on the curve, and their `radius`."""
    count, reach = points.agg(
        F.count("*"), F.max(reduce(add, map(F.abs, axes)))
    ).first()
    on_curve = points.select(key, *axes, _z_order(axes, reach or 1.0).alias("_curve"))
    numbered = SkewAwareGroups.of(on_curve).row_number("place", "_curve", key).rows()
    # The last, short block joins the one before it, so that every block has enough points.
    size = max(_Z_ORDER_BLOCK_SIZE, 4 * k)
    block = F.least(
        F.floor((F.col("place") - 1) / size), F.lit(max(count // size - 1, 0))
    )
    beside = Window.partitionBy(block).orderBy("place").rowsBetween(-2 * k, 2 * k)

    def measured(other: Column) -> Column:
        return F.struct(
            _euclidean_distance(other, axes).alias("distance"),
            other[key].alias("neighbour"),
        )

    others = F.filter("beside", lambda other: other[key] != F.col(key))
    return (
        numbered.withColumn("beside", F.collect_list(F.struct(key, *axes)).over(beside))
        .withColumn(
            "nearest", F.slice(F.sort_array(F.transform(others, measured)), 1, k)
        )
        .select(key, *axes, "nearest", F.array_max("nearest.distance").alias("radius"))
    )


def _find_within_radius(
    bounds: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """The other points within a point's positive `radius`. Cells at `level` are 2^level wide."""
    level = F.greatest(F.ceil(F.log2("radius")).cast("int"), F.lit(_MIN_GRID_LEVEL))
    queries = bounds.filter(F.col("radius") > 0).withColumn("level", level)
    # One row per power of two that occurs among the radii.
    counts = queries.groupBy("level").count().collect()
    rare = [level for level, count in counts if count <= _QUERY_COUNT_THRESHOLD]
    usual = [level for level, count in counts if count > _QUERY_COUNT_THRESHOLD]

    def cell(position: Column) -> Column:
        return F.floor(position / F.pow(2.0, "level"))

    cells = {f"cell_{axis}": F.col(axis) for axis in axes}
    reach = F.col("radius") + _TOLERANCE
    for name, position in cells.items():
        touched = F.sequence(cell(position - reach), cell(position + reach))
        queries = queries.withColumn(name, F.explode(touched))
    # Ties go to the smaller key, so of a crowd of copies only the first k can be anyone's nearest.
    copy_no = F.row_number().over(Window.partitionBy(*axes).orderBy(key))
    eligible = bounds.withColumn("copy_no", copy_no).filter(F.col("copy_no") <= k)

    def asking(levels: list[int]) -> DataFrame:
        return queries.filter(F.col("level").isin(levels)).drop("nearest")

    def targets(levels: list[int]) -> DataFrame:
        return eligible.withColumn(
            "level", F.explode(F.lit(levels).cast("array<int>"))
        ).select(
            "level",
            *(cell(position).alias(name) for name, position in cells.items()),
            F.struct(key, *axes).alias("other"),
        )

    other = F.col("other")
    same_cell = ["level", *cells]
    # A few outliers can ask for cells that hold most points, so they go to the points. For other
    # levels the planner must not broadcast, as it cannot see how the explodes enlarge both sides.
    return (
        F.broadcast(asking(rare))
        .join(targets(rare), same_cell)
        .unionByName(asking(usual).join(targets(usual).hint("merge"), same_cell))
        .withColumn("distance", _euclidean_distance(other, axes))
        .filter((F.col("distance") <= F.col("radius")) & (other[key] != F.col(key)))
        .select(key, "distance", other[key].alias("neighbour"))
    )


def _euclidean_distance(other: Column, axes: Sequence[str]) -> Column:
    gaps = [other[axis] - F.col(axis) for axis in axes]
    return F.sqrt(reduce(add, (gap * gap for gap in gaps)))


def _z_order(axes: Sequence[str], reach: float) -> Column:
    """The bits of the coordinates, each scaled from plus or minus `reach`, taken in turn."""
    bits = _Z_ORDER_BITS // len(axes)
    steps = [
        f"CAST((`{axis}` / {reach!r}D + 1) / 2 * {2**bits - 1} AS BIGINT)"
        for axis in axes
    ]
    return F.expr(
        " | ".join(
            f"shiftleft(shiftright({step}, {bit}) & 1, {bit * len(axes) + turn})"
            for turn, step in enumerate(steps)
            for bit in range(bits)
        )
    )
