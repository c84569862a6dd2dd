"""Cup scoring. Cups are defined by points-by-rank lookup tables, so new scales need only data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PointsScale:
    """Points for ranks 1, 2, ... in the given disciplines; ranks beyond the scale score nothing."""

    disciplines: tuple[str, ...]
    points: tuple[int, ...]
    teams_only: bool = False

    def applies(self) -> Column:
        """Return whether this scale applies to a row, based on `discipline_id` and `is_team`."""
        in_discipline = F.col("discipline_id").isin(*self.disciplines)
        return in_discipline & F.col("is_team") if self.teams_only else in_discipline


Cup = Sequence[PointsScale]


def _descending_range(first: int, last: int, step: int = 1) -> tuple[int, ...]:
    return tuple(range(first, last - 1, -step))


# Uniform scales used to rescore all seasons. The negative points at the end of the mass start
# scale and for ranks 74 to 80, and the jump at rank 81, match the published figures.
_TOP_21_POINTS = (90, 75, 60, 50, 45, 40, 36, 34, 32) + _descending_range(31, 20)
WORLD_CUP: Cup = (
    PointsScale(
        ("IN", "SP", "PU", "SI", "TM", "RL", "SR"),
        _TOP_21_POINTS + _descending_range(19, 1),
    ),
    PointsScale(("MS",), _TOP_21_POINTS + _descending_range(14, -2, 2)),
)
NATIONS_CUP: Cup = (
    PointsScale(
        ("IN", "SP"),
        (160, 154, 148)
        + _descending_range(143, 125, 3)
        + _descending_range(124, -14, 2)
        + _descending_range(80, 1),
    ),
    PointsScale(
        ("RL", "TM"),
        (420, 390, 360, 330, 310, 290, 270, 250, 230, 220)
        + _descending_range(210, 170, 10),
        teams_only=True,
    ),
    PointsScale(
        ("SR",), (210, 195, 180, 165, 155, 145, 135, 125, 115, 110), teams_only=True
    ),
)


def without_negatives(cup: Cup) -> Cup:
    """Return a copy of the cup with negative points clamped to 0."""
    return tuple(
        replace(scale, points=tuple(max(p, 0) for p in scale.points)) for scale in cup
    )


def is_eligible(cup: Cup) -> Column:
    """Return whether any of the cup's scales applies to a row, regardless of rank."""
    return F.coalesce(reduce(or_, (scale.applies() for scale in cup)), F.lit(False))


def cup_points(cup: Cup) -> Column:
    """Look up points by `rank`, `discipline_id` and, for team scales, `is_team`; default to 0."""
    scores = [
        F.when(scale.applies(), F.get(_points_by_rank(scale), "rank")) for scale in cup
    ]
    return F.coalesce(*scores, F.lit(0))


def _points_by_rank(scale: PointsScale) -> Column:
    """Build an array literal of points indexed by rank."""
    return F.expr(
        f"array({', '.join(str(int(points)) for points in (0, *scale.points))})"
    )
