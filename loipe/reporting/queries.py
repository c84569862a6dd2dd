"""Reporting queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loipe.models.catalog import Models
from loipe.reporting import (
    athletes,
    dashboards,
    races,
    rivals,
    shooting,
    splits,
    standings,
)
from loipe.scratch import new_output_path
from loipe.sources.exports import export_by_season
from loipe.sources.warehouse import Dataset


def world_cup_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's individual World Cup standings, overall and by discipline."""
    return standings.world_cup(Models.at(spark, data_dir).athlete_starts)


def nations_cup_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's Nations Cup standings."""
    models = Models.at(spark, data_dir)
    return standings.nations_cup(
        models.athlete_starts, models.bronze_results, models.mart_races
    )


def weekly_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall standings after each race week."""
    return standings.weekly(Models.at(spark, data_dir).athlete_starts)


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's all-time Olympic and World Championship medal counts."""
    models = Models.at(spark, data_dir)
    return standings.medal_table(models.bronze_results, models.mart_races)


def rescoring_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare season standings under the awarded points and the uniform points scale."""
    return standings.rescoring_impact(Models.at(spark, data_dir).athlete_starts)


def season_digest_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each season's top ten to `folder` as CSV and read the export back."""
    leaders = standings.season_leaders(Models.at(spark, data_dir).athlete_starts)
    return export_by_season(
        leaders, folder or new_output_path(spark, "exports"), "season_digest"
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggregates for every combination of season, discipline and nation."""
    return dashboards.cube(Models.at(spark, data_dir).athlete_starts)


def approx_active_athletes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct athletes per season and nation from sketches written to `folder`."""
    results = Models.at(spark, data_dir).stored_results
    return dashboards.estimate_active_athletes(
        results, folder or new_output_path(spark, "sketches")
    )


def shooting_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's prone and standing hit rates per season."""
    read = Dataset(spark, data_dir).read
    return shooting.accuracy(read("raw_results"), read("raw_competitions"))


def shooting_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shooting bout's position, misses and times, compared to the rest of the field."""
    read = Dataset(spark, data_dir).read
    return shooting.bouts(
        read("raw_results"), read("raw_competitions"), read("raw_splits")
    )


def team_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spare rounds and penalty loops in team races by nation, season and position."""
    read = Dataset(spark, data_dir).read
    return shooting.team_shooting(read("raw_results"), read("raw_competitions"))


def athlete_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per athlete with career totals."""
    return athletes.summarise_careers(Models.at(spark, data_dir).athlete_starts)


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive top-ten finishes."""
    return athletes.find_streaks(Models.at(spark, data_dir).athlete_starts)


def athlete_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each starter's form and workload before the race."""
    return athletes.compute_recent_form(Models.at(spark, data_dir).athlete_starts)


def athlete_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's name and nationality history."""
    return athletes.identity_history(Models.at(spark, data_dir).athlete_starts)


def debut_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athlete retention by debut season."""
    return athletes.debut_cohorts(Models.at(spark, data_dir).athlete_starts)


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's mean placing at home and abroad."""
    models = Models.at(spark, data_dir)
    return athletes.home_advantage(models.athlete_starts, models.bronze_events)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of every pair of athletes who met at least three times."""
    return rivals.head_to_head(Models.at(spark, data_dir).athlete_starts)


def race_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning margin and finish time statistics of each individual race."""
    return races.compute_margins(Models.at(spark, data_dir).athlete_starts)


def pursuit_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places each athlete gained in a pursuit relative to their sprint result."""
    return races.pursuit_gains(Models.at(spark, data_dir).athlete_starts)


def relay_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relay leg times and positions at each exchange."""
    return races.relay_legs(Models.at(spark, data_dir).stored_results)


def venue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's altitude, finish times and shooting difficulty."""
    models = Models.at(spark, data_dir)
    return races.venue_profile(models.athlete_starts, models.bronze_events)


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each start's time into course, range, shooting and other time."""
    models = Models.at(spark, data_dir)
    return splits.time_profile(models.athlete_starts, models.tables.read("raw_splits"))


def athlete_skill_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's ski time, shooting time and misses relative to race medians."""
    models = Models.at(spark, data_dir)
    return splits.skill_profiles(
        models.athlete_starts, models.tables.read("raw_splits")
    )


def lap_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's position by cumulative ski time after every lap."""
    return splits.lap_positions(Dataset(spark, data_dir).read("raw_splits"))


def split_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier split times that are likely measurement errors."""
    return splits.outliers(Dataset(spark, data_dir).read("raw_splits"))


def approx_split_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate time quantiles (fast, typical and slow) per split type and season."""
    return splits.benchmark_times(Dataset(spark, data_dir).read("raw_splits"))
