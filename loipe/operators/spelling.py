"""Fuzzy string matching using an equi-join instead of a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_fuzzy_matches(
    left_df: DataFrame, right_df: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return distinct string pairs that match after deleting at most one character from each.

    This symmetric delete approach finds every pair one insertion, deletion, substitution or
    transposition apart, and some that are two edits apart. The result has the `within` blocking
    keys, which must match exactly, the left `text_col`, the right one as `other_<text_col>`, and
    their Levenshtein distance as `edits`. Regardless of row count, at most (string length *
    alphabet size) distinct strings share a join key.
    """
    other_col = f"other_{text_col}"
    # Prevent a broadcast: the planner cannot estimate either side's size after exploding variants.
    candidates_df = (
        _deletion_variant_hashes(right_df, text_col, within)
        .withColumnRenamed(text_col, other_col)
        .hint("merge")
    )
    return (
        _deletion_variant_hashes(left_df, text_col, within)
        .join(candidates_df, [*within, "_variant"])
        .select(
            *within,
            text_col,
            other_col,
            F.levenshtein(text_col, other_col, 2).alias("edits"),
        )
        .filter(F.col("edits") >= 0)
        .distinct()
    )


def _deletion_variant_hashes(
    df: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Hash every single-character deletion of each string.

    The extra position past the end deletes nothing, so the original string is hashed too.
    """
    positions = F.sequence(F.lit(1), F.length(text_col) + 1)
    hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(text_col, F.lit(""), pos, 1))
    )
    distinct_df = df.select(*within, text_col).distinct()
    return distinct_df.withColumn("_variant", F.explode(F.array_distinct(hashes)))
