"""Running aggregates (prefix and suffix scans) that can be computed in parallel slices.

A scan computes a value for each row from the preceding or following rows. It also defines a partial
aggregate per slice and how to combine other slices' aggregates with a row's slice-local result.
This lets a long ordered sequence be distributed across many tasks while keeping results exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loipe.functions import ColumnOrName, as_column
from loipe.operators.joins import null_safe_join


@dataclass(frozen=True)
class Scan:
    """Definition of a running aggregate.

    `along(value, window)` evaluates it over a window. `summary(value, position)` reduces a slice
    to a single partial aggregate. `combine(local, carry)` merges a row's slice-local result with
    the result carried over from the other slices.
    """

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> Scan:
    """Build a scan that sums all preceding rows, yielding 0 for the first row."""
    return Scan(
        as_column(value),
        along=lambda col, window: F.coalesce(
            F.sum(col).over(_preceding_frame(window)), F.lit(0)
        ),
        summary=lambda col, position: F.sum(col),
        combine=add,
    )


def count_before(condition: Column | None = None) -> Scan:
    """Build a scan that counts preceding rows, optionally only those matching `condition`."""
    return sum_before(F.lit(1) if condition is None else F.when(condition, 1))


def max_before(value: ColumnOrName) -> Scan:
    """Build a scan for the maximum over preceding rows, yielding null for the first row."""
    return Scan(
        as_column(value),
        along=lambda col, window: F.max(col).over(_preceding_frame(window)),
        summary=lambda col, position: F.max(col),
        combine=F.greatest,
    )


def last_non_null_before(value: ColumnOrName) -> Scan:
    """Build a scan for the last non-null value in the preceding rows."""
    return Scan(
        as_column(value),
        along=lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda col, position: F.max_by(col, F.when(col.isNotNull(), position)),
        combine=F.coalesce,
    )


def first_non_null_after(value: ColumnOrName) -> Scan:
    """Build a scan for the first non-null value in the following rows."""
    return Scan(
        as_column(value),
        along=lambda col, window: _offset_ignore_nulls("lead", col, 1).over(window),
        summary=lambda col, position: F.min_by(col, F.when(col.isNotNull(), position)),
        combine=F.coalesce,
    )


def last_n_before(value: ColumnOrName, n: int) -> Scan:
    """Build a scan for an array of the last `n` preceding non-null values, most recent first."""

    def collect_over_window(array_col: Column, window: WindowSpec) -> Column:
        lagged = (
            _offset_ignore_nulls("lag", array_col, i + 1).over(window) for i in range(n)
        )
        return F.slice(F.flatten(F.array_compact(F.array(*lagged))), 1, n)

    def summarise_slice(array_col: Column, position: Column) -> Column:
        entries = F.collect_list(
            F.when(array_col.isNotNull(), F.struct(position, array_col.alias("values")))
        )
        latest_entries = F.slice(F.sort_array(entries, asc=False), 1, n)
        return F.when(F.count(array_col) > 0, F.flatten(latest_entries["values"]))

    value = as_column(value)
    return Scan(
        F.when(value.isNotNull(), F.array(value)),
        collect_over_window,
        summarise_slice,
        combine=lambda local, carry: F.slice(F.concat(local, carry), 1, n),
    )


def scan_window(
    df: DataFrame, window: WindowSpec, scans: Mapping[str, Scan]
) -> DataFrame:
    """Add one column per scan, processing each `window` partition in a single task."""
    return df.withColumns(
        {name: scan.along(scan.value, window) for name, scan in scans.items()}
    )


def scan_slices(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    slice_size: int,
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Add one column per scan, processing each group in slices of at most `slice_size` rows.

    `position` is an integer sort key that must be unique within a group. The group-wide window
    processes only one summary row per slice.
    """
    df = df.withColumn("_slice", F.floor(position / slice_size))
    slice_keys = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = Window.partitionBy(*slice_keys).orderBy(position)
    carry_cols = {name: f"_carried_{name}" for name in scans}

    carry_df = (
        df.groupBy(*slice_keys)
        .agg(
            *(
                scan.summary(scan.value, position).alias(name)
                for name, scan in scans.items()
            )
        )
        .select(
            *slice_keys,
            *(
                scan.along(F.col(name), group_window).alias(carry_cols[name])
                for name, scan in scans.items()
            ),
        )
    )
    result_cols = {
        name: scan.combine(
            scan.along(scan.value, slice_window), F.col(carry_cols[name])
        )
        for name, scan in scans.items()
    }
    return (
        null_safe_join(df, carry_df, slice_keys)
        .withColumns(result_cols)
        .drop("_slice", *carry_cols.values())
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_ignore_nulls(function_name: str, value: Column, offset: int) -> Column:
    """Call `lag` or `lead` with IGNORE NULLS, which the PySpark wrappers do not expose."""
    return F.call_function(
        function_name, value, F.lit(offset), F.lit(None), F.lit(True)
    )
