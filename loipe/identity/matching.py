"""Suggest ids for manually entered athletes using fuzzy matching, subject to human review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.functions.names import normalize_name
from loipe.functions.text import is_present, null_if_missing
from loipe.models.starts import is_athlete
from loipe.operators.spelling import find_fuzzy_matches
from loipe.scratch import materialise


def propose_ids(archive_results_df: DataFrame, all_results_df: DataFrame) -> DataFrame:
    """Match each archive athlete without an id to the closest identified one of the same nation.

    Names match if their edit distance is at most 1, ignoring spaces and case. The result has the
    best match's `ibu_id` and `edits` (null if unmatched) and the number of `candidates`.
    """
    unidentified_df = (
        _select_athletes(archive_results_df)
        .filter(F.col("ibu_id").isNull())
        .drop("ibu_id")
        .distinct()
    )
    identified_df = materialise(
        _select_athletes(all_results_df).dropna(subset="ibu_id").drop("name").distinct()
    )
    matches_df = (
        find_fuzzy_matches(unidentified_df, identified_df, "spelling", within=["nat"])
        .filter(F.col("edits") <= 1)
        .join(
            identified_df.withColumnRenamed("spelling", "other_spelling"),
            ["nat", "other_spelling"],
        )
        .groupBy("nat", "spelling")
        .agg(
            F.min(F.struct("edits", "ibu_id")).alias("best"),
            F.count_distinct("ibu_id").alias("candidates"),
        )
    )
    return (
        unidentified_df.join(matches_df, ["nat", "spelling"], "left")
        .select("name", "nat", "best.ibu_id", "best.edits", "candidates")
        .fillna(0, "candidates")
    )


def _select_athletes(results_df: DataFrame) -> DataFrame:
    return results_df.filter(
        is_athlete() & is_present("name") & is_present("nat")
    ).select(
        "name",
        "nat",
        normalize_name("name").alias("spelling"),
        null_if_missing("ibu_id").alias("ibu_id"),
    )
