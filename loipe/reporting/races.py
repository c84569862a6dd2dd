"""Race and venue reports: margins, pursuit gains, relay legs and venue profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loipe.functions.durations import parse_duration_micros, micros_to_seconds
from loipe.functions.instants import MICROS_PER_SECOND
from loipe.functions.text import is_present, whole
from loipe.models.starts import finish_micros, is_athlete
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join
from loipe.operators.scans import last_non_null_before
from loipe.scratch import materialise


def compute_margins(starts: DataFrame) -> DataFrame:
    """Compute each race's winning margin, median time and finishers within 60s of the winner."""
    finish_time = F.when(F.col("rank").isNotNull(), finish_micros())
    times = materialise(starts.select("race_id", finish_time.alias("time")))
    with_race_stats = (
        SkewAwareGroups.of(times, "race_id")
        .aggregate(best=F.min("time"))
        .median(median="time")
        .rows()
    )

    gap = F.col("time") - F.col("best")
    margin = F.when(F.count_if(gap == 0) > 1, 0.0).otherwise(
        F.min(F.when(gap > 0, gap))
    )
    return (
        with_race_stats.filter(F.col("best").isNotNull())
        .groupBy("race_id")
        .agg(
            F.count("*").alias("starters"),
            F.count("time").alias("finishers"),
            micros_to_seconds(F.min("time")).alias("best_seconds"),
            micros_to_seconds(margin).alias("margin_seconds"),
            micros_to_seconds(F.min("median")).alias("median_seconds"),
            F.count_if(gap <= 60 * MICROS_PER_SECOND).alias("within_minute"),
        )
    )


def pursuit_gains(starts: DataFrame) -> DataFrame:
    """Match each pursuit result to the sprint that set its start order and compute places gained.

    An ordered scan over each athlete's races in an event finds the latest preceding sprint
    without a self-join. Pursuits sort before sprints with the same start time.
    """
    partition_keys = ("ibu_id", "event_id", "cat_id")
    is_sprint = F.col("is_sprint")
    entries = (
        starts.filter(F.col("discipline_id").isin("SP", "PU"))
        .select(
            *partition_keys,
            "race_id",
            "race_start",
            "rank",
            (F.col("discipline_id") == "SP").alias("is_sprint"),
        )
        .dropna()
    )
    matched = (
        SkewAwareGroups.of(materialise(entries), *partition_keys)
        .scan(
            ["race_start", "is_sprint", "race_id"],
            {
                "sprint": last_non_null_before(
                    F.when(is_sprint, F.struct("race_id", "rank"))
                )
            },
        )
        .rows()
        .filter(~is_sprint & F.col("sprint").isNotNull())
        .select(
            "race_id",
            "ibu_id",
            F.col("sprint.race_id").alias("sprint_race_id"),
            F.col("sprint.rank").alias("sprint_rank"),
            F.col("rank").alias("pursuit_rank"),
            (F.col("sprint.rank") - F.col("rank")).alias("places_gained"),
        )
    )
    pursuits = SkewAwareGroups.of(materialise(matched), "race_id")
    return pursuits.position("gain_position", "places_gained", descending=True).rows()


def relay_legs(results: DataFrame) -> DataFrame:
    """Derive leg times and exchange positions from relay members' stored cumulative times."""
    member = F.struct("clock", F.isnull("ibu_id").alias("is_unknown"), "ibu_id")
    legs = (
        results.filter(is_athlete() & F.col("leg").rlike(whole("[1-9]")))
        .filter(is_present("race_id") & is_present("nat"))
        .withColumn("clock", parse_duration_micros("total_time"))
        .filter(F.col("clock").isNotNull())
        .groupBy("race_id", "nat", F.col("leg").cast("int").alias("leg"))
        .agg(F.min(member).alias("member"))
        .select("race_id", "nat", "leg", "member.ibu_id", "member.clock")
    )
    ranked = (
        SkewAwareGroups.of(materialise(legs), "race_id", "leg")
        .position("position", "clock")
        .rows()
    )

    # This window cannot be skewed: a team has at most nine legs.
    team_window = Window.partitionBy("race_id", "nat").orderBy("leg")
    leg, elapsed = F.col("leg"), F.col("clock")
    is_consecutive = F.lag("leg").over(team_window) == leg - 1
    leg_time = F.when(leg == 1, elapsed).when(
        is_consecutive, elapsed - F.lag("clock").over(team_window)
    )
    return ranked.select(
        "race_id",
        "nat",
        "leg",
        "ibu_id",
        micros_to_seconds(elapsed).alias("clock_seconds"),
        micros_to_seconds(leg_time).alias("leg_seconds"),
        "position",
        F.when(
            is_consecutive, F.lag("position").over(team_window) - F.col("position")
        ).alias("places_gained"),
    )


def venue_profile(starts: DataFrame, events: DataFrame) -> DataFrame:
    """Summarise altitude, finish times and shooting per venue, category and discipline."""
    hosted_events = events.filter(is_present("organizer_id"))
    venues = (
        hosted_events.groupBy("event_id")
        .agg(F.min("organizer_id").alias("organizer_id"))
        .dropna()
    )
    altitudes = hosted_events.groupBy("organizer_id").agg(
        F.max("altitude").alias("altitude")
    )
    race_stats = (
        starts.dropna(subset=["rank", "seconds", "misses"])
        .groupBy("race_id", "event_id", "cat_id", "discipline_id")
        .agg(
            F.count("*").alias("finishes"),
            F.min("seconds").alias("best"),
            F.sum("seconds").alias("seconds"),
            F.sum("misses").alias("misses"),
            F.count_if(F.col("misses") == 0).alias("clean"),
        )
    )
    total_finishes = F.sum("finishes")
    return (
        null_safe_join(
            race_stats,
            null_safe_join(venues, altitudes, ["organizer_id"]),
            ["event_id"],
        )
        .groupBy("organizer_id", "cat_id", "discipline_id", "altitude")
        .agg(
            F.count("*").alias("races"),
            total_finishes.alias("finishes"),
            F.min("best").alias("record_seconds"),
            (F.sum("seconds") / total_finishes).alias("mean_seconds"),
            (F.sum("misses") / total_finishes).alias("mean_misses"),
            (F.sum("clean") / total_finishes).alias("clean_share"),
        )
    )
