"""Helpers for null-safe lookup joins, key filters and unions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` on `join_keys` using null-safe equality.

    There is no broadcast hint, so Spark broadcasts `lookup_df` only if it is under the session's
    threshold. Otherwise, null-safe keys force a separate shuffle on each side, even if `lookup_df`
    was just aggregated by those keys. Adaptive query execution needs this plan shape to split a hot
    key. Plain equality would reuse the aggregate's partitioning and leave the key in a single task.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def null_safe_shuffle_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` as a sort-merge join, so no rows are broadcast through the driver.

    Spark estimates size from compressed files and ignores exploded rows, so it may mistake millions
    of rows for a small table. In a loop, it would also collect them again on every iteration.
    """
    return null_safe_join(df, lookup_df.hint("merge"), join_keys, how)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have a match in `keys_df`, joining on all `keys_df` columns.

    Spark cannot split a hot key on the `keys_df` side, so deduplicate it first if keys may repeat.
    """
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have no match in `keys_df`, joining on all `keys_df` columns."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def one_of(column: str, values: Collection[Any]) -> Column:
    """Build a null-safe `isin` predicate for a small set of values, which may include None.

    The result is never null. Unlike a join, the predicate is pushed down to the Parquet scan, which
    can then skip row groups.
    """
    is_in_values = F.col(column).isin(
        sorted({value for value in values if value is not None})
    )
    return (
        F.isnull(column) | is_in_values
        if None in values
        else F.isnotnull(column) & is_in_values
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
