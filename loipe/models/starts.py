"""Cleaned fact table shared by the analyses, with one row per athlete and individual race.

Unlike the marts, it has no join fan-out, parses times longer than an hour, and treats every
missing-value token as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.codes import INDIVIDUAL_DISCIPLINES
from loipe.functions.durations import parse_duration_micros, micros_to_seconds
from loipe.functions.instants import MICROS_PER_SECOND, parse_timestamp
from loipe.functions.text import is_present, place, null_if_missing, parse_unsigned_int
from loipe.operators.joins import null_safe_join


def is_athlete() -> Column:
    """Return whether a raw feed or archive result is explicitly flagged as an athlete result."""
    return F.col("is_team").isin("False", "0")


def is_team() -> Column:
    """Return whether a raw feed or archive result is explicitly flagged as a team result."""
    return F.col("is_team").isin("True", "1")


def finish_micros() -> Column:
    """Convert `seconds` back to whole microseconds for exact sums and comparisons."""
    return F.rint(F.col("seconds") * MICROS_PER_SECOND)


def individual_races(competitions_df: DataFrame) -> DataFrame:
    """Return one row per individual race with a parseable start time.

    Duplicates are resolved by taking the minimum of each column.
    """
    return (
        competitions_df.filter(F.col("discipline_id").isin(*INDIVIDUAL_DISCIPLINES))
        .withColumn("race_start", parse_timestamp("start_time"))
        .filter(is_present("race_id") & F.col("race_start").isNotNull())
        .groupBy("race_id")
        .agg(
            *(
                F.min(null_if_missing(name)).alias(name)
                for name in ("season_id", "event_id", "cat_id")
            ),
            F.min("discipline_id").alias("discipline_id"),
            F.min("race_start").alias("race_start"),
        )
    )


def athlete_starts(results_df: DataFrame, competitions_df: DataFrame) -> DataFrame:
    """Build athlete starts from raw results and races, deduplicating by each column's minimum.

    Taking the minimum before or after the join gives the same result, so both sides are first
    aggregated to one row per key to avoid join fan-out.
    """
    athlete_results_df = (
        results_df.filter(is_athlete() & is_present("ibu_id"))
        .groupBy("race_id", "ibu_id")
        .agg(
            F.min(null_if_missing("name")).alias("name"),
            F.min(null_if_missing("nat")).alias("nationality"),
            F.min(place("rank")).alias("rank"),
            F.min(null_if_missing("irm")).alias("irm"),
            F.min(parse_unsigned_int("shooting_total")).alias("misses"),
            micros_to_seconds(F.min(parse_duration_micros("total_time"))).alias(
                "seconds"
            ),
            F.min(parse_unsigned_int("wc")).alias("awarded_points"),
        )
    )
    return null_safe_join(
        athlete_results_df, individual_races(competitions_df), ["race_id"]
    ).select(
        "race_id",
        "ibu_id",
        "name",
        "nationality",
        "season_id",
        "event_id",
        "cat_id",
        "discipline_id",
        "race_start",
        "rank",
        "irm",
        "misses",
        "seconds",
        "awarded_points",
    )
