"""ML queries over the tables in a data directory. `folder` is where a fitted model is saved."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loipe.functions.seasons import current_season
from loipe.learning import forecasts, miss_cost, styles, titles
from loipe.models.catalog import Models
from loipe.plans.queries import SNAPSHOT_TIME
from loipe.reporting.queries import athlete_skill_profiles
from loipe.scratch import new_output_path

# Default train/test cut-off: the start of the held-out season.
HELD_OUT_FROM = datetime(2025, 7, 1, tzinfo=timezone.utc)


def top_ten_model(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoff: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Predict each held-out starter's probability of a top-ten finish."""
    starts = Models.at(spark, data_dir).athlete_starts
    folder = folder or new_output_path(spark, "model")
    return forecasts.predict_top_ten(starts, cutoff, folder).predictions


def finish_time_model(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoff: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Predict each held-out finisher's time."""
    models = Models.at(spark, data_dir)
    folder = folder or new_output_path(spark, "model")
    return forecasts.predict_finish_times(
        models.athlete_starts,
        models.bronze_competitions,
        models.bronze_events,
        cutoff,
        folder,
    ).predictions


def miss_cost_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seconds lost per miss for each category and discipline."""
    return miss_cost.seconds_per_miss(Models.at(spark, data_dir).athlete_starts)


def similar_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each athlete's five nearest neighbours by skill profile."""
    return styles.find_similar_athletes(athlete_skill_profiles(spark, data_dir))


def athlete_style_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster athletes into four styles by skill profile."""
    profiles = athlete_skill_profiles(spark, data_dir)
    return styles.cluster_styles(profiles, folder or new_output_path(spark, "model"))


def title_odds(
    spark: SparkSession,
    data_dir: str,
    season_id: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Estimate each athlete's overall cup win probability for a season (default: current)."""
    models = Models.at(spark, data_dir)
    calendar = models.tables.read("raw_competitions")
    return titles.title_odds(
        models.athlete_starts, calendar, season_id or current_season(as_of)
    )
