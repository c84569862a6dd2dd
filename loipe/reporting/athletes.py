"""Athlete reports: careers, streaks, form, identity history, cohorts and home advantage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loipe.functions.instants import MICROS_PER_DAY, utc_date
from loipe.functions.names import normalize_name
from loipe.functions.points import WORLD_CUP, cup_points
from loipe.functions.seasons import season_year
from loipe.functions.text import null_if_missing
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join
from loipe.operators.scans import (
    count_before,
    first_non_null_after,
    last_non_null_before,
    last_n_before,
)
from loipe.operators.versions import versions
from loipe.scratch import materialise

_CAREER_ORDER = ("race_start", "race_id")


def summarise_careers(starts: DataFrame) -> DataFrame:
    """Return one row per athlete with career totals on the uniform points scale."""

    def latest_non_null(col_name: str) -> Column:
        sort_key = F.when(F.col(col_name).isNotNull(), F.struct(*_CAREER_ORDER))
        return F.max_by(col_name, sort_key).alias(col_name)

    totals = starts.groupBy("ibu_id").agg(
        latest_non_null("name"),
        latest_non_null("nationality"),
        F.min("race_start").alias("first_start"),
        F.max("race_start").alias("last_start"),
        F.count_distinct("season_id").alias("seasons"),
        F.count("*").alias("starts"),
        F.count_if(F.col("rank") == 1).alias("wins"),
        F.count_if(F.col("rank") <= 3).alias("podiums"),
        F.min("rank").alias("best_rank"),
        F.sum(cup_points(WORLD_CUP)).alias("points"),
    )
    global_group = SkewAwareGroups.of(materialise(totals))
    return global_group.position("all_time_position", "points", descending=True).rows()


def find_streaks(
    starts: DataFrame, max_rank: int = 10, min_length: int = 3
) -> DataFrame:
    """Find each athlete's streaks of at least `min_length` finishes in the top `max_rank`.

    Uses gaps and islands: finishes in one streak share a count of earlier non-qualifying results.
    """
    is_qualifying = (F.col("rank") <= max_rank).eqNullSafe(True)
    sort_key = F.struct(*_CAREER_ORDER)
    results = materialise(starts.select("ibu_id", *_CAREER_ORDER, "rank"))
    scanned = SkewAwareGroups.of(results, "ibu_id").scan(
        _CAREER_ORDER,
        {
            "setbacks": count_before(~is_qualifying),
            "next_race": first_non_null_after("race_id"),
        },
    )
    return (
        scanned.rows()
        .filter(is_qualifying)
        .groupBy("ibu_id", "setbacks")
        .agg(
            F.min_by("race_id", sort_key).alias("first_race_id"),
            F.max_by("race_id", sort_key).alias("last_race_id"),
            F.min("race_start").alias("started_at"),
            F.max("race_start").alias("ended_at"),
            F.count("*").alias("races"),
            F.count_if(F.col("rank") == 1).alias("wins"),
            F.bool_or(F.col("next_race").isNull()).alias("is_open"),
        )
        .filter(F.col("races") >= min_length)
        .drop("setbacks")
    )


def compute_recent_form(starts: DataFrame, recent_races: int = 5) -> DataFrame:
    """Compute the athlete's point-in-time workload and form before each start.

    Each start is exploded into three timeline rows: a snapshot 30 days before the race, a snapshot
    at race start, and the outcome. Snapshots sort before outcomes with the same timestamp, which
    prevents leakage from the race itself or a simultaneous one. The 30-day count is the difference
    between the running counts at the two snapshots.
    """
    window_start, at_race, outcome = range(3)
    start_micros = F.unix_micros("race_start")
    kind = F.col("kind")
    timeline = (
        materialise(starts.select("ibu_id", *_CAREER_ORDER, "rank", "misses"))
        .withColumn("kind", F.explode(F.lit([window_start, at_race, outcome])))
        .withColumn(
            "at",
            start_micros
            - F.when(kind == window_start, 30 * MICROS_PER_DAY).otherwise(0),
        )
    )
    is_outcome = kind == outcome
    finish = F.when(is_outcome & F.col("rank").isNotNull(), F.struct("rank", "misses"))
    scanned = SkewAwareGroups.of(timeline, "ibu_id").scan(
        ["at", "kind", "race_id"],
        {
            "started": count_before(is_outcome),
            "last_start": last_non_null_before(F.when(is_outcome, F.col("race_start"))),
            "recent": last_n_before(finish, recent_races),
        },
    )

    def value_at(snapshot_kind: int, value: Column) -> Column:
        return F.max(F.when(kind == snapshot_kind, value))

    start_count = F.col("started")
    rest_days = F.datediff(utc_date("race_start"), utc_date("last_start"))
    return (
        scanned.rows()
        .filter(~is_outcome)
        .groupBy("race_id", "ibu_id")
        .agg(
            value_at(at_race, start_count).alias("prior_starts"),
            (
                value_at(at_race, start_count) - value_at(window_start, start_count)
            ).alias("starts_30_days"),
            value_at(at_race, rest_days).alias("rest_days"),
            value_at(at_race, _array_mean(F.col("recent.rank"))).alias("form_rank"),
            value_at(at_race, _array_mean(F.col("recent.misses"))).alias("form_misses"),
        )
    )


def _array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null values, or null if there are none."""
    non_null = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), F.size(non_null)
    )


def identity_history(starts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each athlete's name and nationality."""
    identities = starts.select("ibu_id", *_CAREER_ORDER, "name", "nationality").dropna()
    history = versions(
        materialise(identities),
        "ibu_id",
        _CAREER_ORDER,
        state=[normalize_name("name"), "nationality"],
        keep=["name", "nationality"],
    )
    return history.withColumnRenamed("observations", "starts")


def debut_cohorts(starts: DataFrame) -> DataFrame:
    """Compute active athletes, scorers and retention by debut cohort and seasons since debut."""
    athlete_years = starts.groupBy(
        "ibu_id", season_year("race_start").alias("year")
    ).agg(F.bool_or(cup_points(WORLD_CUP) > 0).alias("scored"))
    # Partitions of both windows hold at most one row per year.
    debut_year = F.min("year").over(Window.partitionBy("ibu_id"))
    cohort_size = F.max("athletes").over(Window.partitionBy("debut_year"))
    return (
        athlete_years.withColumn("debut_year", debut_year)
        .groupBy(
            "debut_year", (F.col("year") - F.col("debut_year")).alias("years_since")
        )
        .agg(F.count("*").alias("athletes"), F.count_if("scored").alias("scorers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("athletes") / F.col("cohort_size"))
    )


def home_advantage(starts: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the same athletes' mean placing (rank / last rank) at home and abroad, per nation."""
    ranked = materialise(
        starts.dropna(subset="rank").select(
            "race_id", "event_id", "ibu_id", "nationality", "rank"
        )
    )
    hosts = (
        events.groupBy("event_id")
        .agg(F.min(null_if_missing("nat")).alias("host"))
        .dropna()
    )
    last_ranks = ranked.groupBy("race_id", "event_id").agg(
        F.max("rank").alias("last_rank")
    )
    races = null_safe_join(last_ranks, hosts, ["event_id"]).drop("event_id")

    relative_rank = F.col("rank") / F.col("last_rank")
    is_home = F.col("nationality") == F.col("host")
    athletes = (
        null_safe_join(ranked.dropna(subset="nationality"), races, ["race_id"])
        .groupBy("ibu_id", "nationality")
        .agg(
            F.count_if(is_home).alias("home_starts"),
            F.count_if(~is_home).alias("away_starts"),
            F.avg(F.when(is_home, relative_rank)).alias("home_placing"),
            F.avg(F.when(~is_home, relative_rank)).alias("away_placing"),
        )
        .dropna()
    )
    return athletes.groupBy("nationality").agg(
        F.count("*").alias("athletes"),
        *(F.sum(name).alias(name) for name in ("home_starts", "away_starts")),
        *(F.avg(name).alias(name) for name in ("home_placing", "away_placing")),
    )
