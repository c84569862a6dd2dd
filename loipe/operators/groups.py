"""Skew-aware row numbers, ranks, medians and running aggregates within groups.

A window function processes each group in a single task. That is the cheapest plan for a race of
eighty athletes, but stalls the job for an open race of millions. `SkewAwareGroups` detects
oversized groups and uses plain windows for the rest. For oversized groups, it computes the same
exact results from value counts and bounded-size slices. These intermediate results are materialised
before being joined back, so Spark can see how small they are and avoid shuffling the input rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loipe.functions import ColumnOrName
from loipe.operators.joins import null_safe_join, one_of, union_by_name
from loipe.operators.scans import Scan, scan_slices, scan_window, sum_before
from loipe.scratch import materialise, materialise_and_clean_up
from loipe.session import max_group_rows, slice_rows

Transform = Callable[[DataFrame], DataFrame]

# Above this many oversized groups, treat all groups as oversized instead of filtering by key.
_MOST_LISTED_GROUPS = 10_000


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by `keys` (including null keys), split by whether their group fits in one task.

    Each method adds columns and returns a new instance, so chained steps share one size check and,
    for ordinary groups, one shuffle. Call `rows()` to get the result. An empty subset is None.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame | None
    oversized: DataFrame | None
    _is_oversized: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, *keys: str, sizes: DataFrame | None = None
    ) -> SkewAwareGroups:
        """Split `df` by group size, counting rows in one job over the key columns.

        With no keys, all rows form a single oversized group.

        Later steps recompute `df`, so materialise it first if it is expensive. Alternatively, pass
        `sizes`: a subset of the key columns and a `count` that is an upper bound on group size.
        """
        if not keys:
            return cls(keys, None, df)
        sizes = df.groupBy(*keys).count() if sizes is None else sizes
        hot_keys_df = sizes.filter(
            F.col("count") > max_group_rows(df.sparkSession)
        ).drop("count")
        hot_keys = hot_keys_df.take(_MOST_LISTED_GROUPS + 1)
        if not hot_keys:
            return cls(keys, df, None)
        if len(hot_keys) > _MOST_LISTED_GROUPS:
            return cls(keys, None, df)
        # Filtering each key column separately may match extra groups, but allows file skipping.
        is_oversized = reduce(and_, map(one_of, hot_keys_df.columns, zip(*hot_keys)))
        return cls(
            keys, df.filter(~is_oversized), df.filter(is_oversized), is_oversized
        )

    @classmethod
    def known_small(cls, df: DataFrame, *keys: str) -> SkewAwareGroups:
        """Skip the size check when the caller already knows that every group fits in one task."""
        return cls(keys, df, None)

    def regroup(self, df: DataFrame) -> SkewAwareGroups:
        """Apply the existing split to another DataFrame with the same groups, without recounting."""
        if self._is_oversized is None:
            return self.apply(lambda _: df)
        df = materialise(df)
        return self.apply(
            lambda _: df.filter(~self._is_oversized),
            lambda _: df.filter(self._is_oversized),
        )

    def rows(self) -> DataFrame:
        """Return the union of both subsets, including all added columns."""
        return union_by_name(
            df for df in (self.ordinary, self.oversized) if df is not None
        )

    def apply(
        self, transform: Transform, oversized_transform: Transform | None = None
    ) -> SkewAwareGroups:
        """Transform both subsets. Transforms must preserve the keys and not increase group sizes."""
        return replace(
            self,
            ordinary=None if self.ordinary is None else transform(self.ordinary),
            oversized=(
                None
                if self.oversized is None
                else (oversized_transform or transform)(self.oversized)
            ),
        )

    def scan(
        self, order_by: Sequence[ColumnOrName], *passes: Mapping[str, Scan]
    ) -> SkewAwareGroups:
        """Add running aggregates ordered by `order_by`. A pass may use earlier passes' columns."""

        def scan_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy(*order_by)
            for scans in passes:
                df = scan_window(df, window, scans)
            return df

        return self.apply(
            scan_with_window, lambda df: _scan_sorted(df, self.keys, order_by, *passes)
        )

    def row_number(self, name: str, *order_by: ColumnOrName) -> SkewAwareGroups:
        """Add a 1-based row number per group, ordered by `order_by`. Ties get consecutive numbers."""

        def number_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy(*order_by)
            return df.withColumn(name, F.row_number().over(window).cast("long"))

        def number_with_offsets(df: DataFrame) -> DataFrame:
            # Sort positions are consecutive within each partition, so the row number is the
            # position plus an offset per group and partition.
            sorted_df = _with_sort_position(df, self.keys, order_by)
            offset_keys = [*self.keys, "_task"]
            running_count = F.sum(F.count("*")).over(
                Window.partitionBy(*self.keys).orderBy("_task")
            )
            offsets_df = sorted_df.groupBy(*offset_keys).agg(
                (running_count - F.max("_place")).alias("_offset")
            )
            joined_df = null_safe_join(sorted_df, offsets_df, offset_keys)
            return joined_df.select(
                *df.columns, (F.col("_place") + F.col("_offset")).alias(name)
            )

        return self.apply(number_with_window, number_with_offsets)

    def position(
        self, name: str, *by: str, descending: bool = False
    ) -> SkewAwareGroups:
        """Rank each group's rows on the `by` columns. Ties share a rank, as in SQL `RANK`."""
        direction = F.desc_nulls_last if descending else F.asc_nulls_last
        order_by = [direction(column) for column in by]

        def rank_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy(*order_by)
            return df.withColumn(name, F.rank().over(window).cast("long"))

        def rank_with_counts(df: DataFrame) -> DataFrame:
            counts_df = _tie_group_counts(df, self.keys, by, order_by).rows()
            ranks_df = counts_df.select(
                *self.keys, *by, (F.col("_ahead") + 1).alias(name)
            )
            return null_safe_join(df, materialise(ranks_df), [*self.keys, *by])

        return self.apply(rank_with_window, rank_with_counts)

    def median(self, **columns: str) -> SkewAwareGroups:
        """Add exact per-group medians, ignoring nulls. `columns` maps output to input columns."""

        def add_medians_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {
                    name: F.percentile(column, 0.5).over(window)
                    for name, column in columns.items()
                }
            )

        def add_medians_with_counts(df: DataFrame) -> DataFrame:
            result_df = df
            for name, column in columns.items():
                medians_df = materialise(_compute_medians(df, self.keys, column, name))
                result_df = null_safe_join(result_df, medians_df, self.keys, "left")
            return result_df

        return self.apply(add_medians_with_window, add_medians_with_counts)

    def aggregate(self, **aggregates: Column) -> SkewAwareGroups:
        """Add group-level aggregates, such as a sum or minimum, to every row in the group."""

        def aggregate_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )

        def aggregate_with_join(df: DataFrame) -> DataFrame:
            agg_exprs = (agg.alias(name) for name, agg in aggregates.items())
            return null_safe_join(
                df, materialise(df.groupBy(*self.keys).agg(*agg_exprs)), self.keys
            )

        return self.apply(aggregate_with_window, aggregate_with_join)


def _with_sort_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Run a distributed sort, adding an increasing position `_place` and partition ID `_task`.

    A row ID is the final sort key, so even duplicate rows are spread across partitions. Both row
    IDs are derived from or written to a materialised table, so they are stable across task retries.
    """

    def sort() -> DataFrame:
        return (
            materialise(df)
            .withColumn("_place", F.monotonically_increasing_id())
            .orderBy(*keys, *order_by, "_place")
            .withColumns(
                {
                    "_place": F.monotonically_increasing_id(),
                    "_task": F.spark_partition_id(),
                }
            )
        )

    return materialise_and_clean_up(df.sparkSession, sort)


def _scan_sorted(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *passes: Mapping[str, Scan],
) -> DataFrame:
    """Compute running aggregates over groups of any size using bounded-size slices."""
    slice_size = slice_rows(df.sparkSession)
    for pass_index, scans in enumerate(passes):
        materialised_df = (
            materialise(df)
            if pass_index
            else _with_sort_position(df, keys, order_by).drop("_task")
        )
        df = scan_slices(materialised_df, keys, F.col("_place"), slice_size, scans)
    return df.drop("_place")


def _tie_group_counts(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> SkewAwareGroups:
    """Count each group's rows equal to (`_tied`) and preceding (`_ahead`) each distinct value."""
    counts_df = df.groupBy(*keys, *by).agg(F.count("*").alias("_tied"))
    grouped_counts = (
        SkewAwareGroups.of(materialise(counts_df), *keys)
        if keys
        else SkewAwareGroups.of(counts_df)
    )
    return grouped_counts.scan(order_by, {"_ahead": sum_before("_tied")})


def _compute_medians(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Compute each group's median by averaging the one or two distinct values at its midpoint."""
    return (
        _tie_group_counts(
            df.filter(F.col(column).isNotNull()), keys, [column], [column]
        )
        .aggregate(_rows=F.sum("_tied"))
        .rows()
        .filter(
            (F.col("_rows") / 2).between(
                F.col("_ahead"), F.col("_ahead") + F.col("_tied")
            )
        )
        .groupBy(*keys)
        .agg(F.avg(column).alias(name))
    )
