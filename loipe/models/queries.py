"""Queries that build bronze tables and marts from the source tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loipe.functions.points import NATIONS_CUP, WORLD_CUP, is_eligible
from loipe.models import bronze, marts
from loipe.models.catalog import CORRECTED, Models
from loipe.operators.joins import union_by_name
from loipe.quality.values import log_violations
from loipe.sources.warehouse import Dataset

NATION_TOP_FINISHES = """
    SELECT season_id, race_type, count(*) AS result_rows, count(DISTINCT ibu_id) AS entrants,
           min(rank) AS best_rank, sum(new_wc) AS points
    FROM results_with_points
    WHERE nationality = :nationality AND gender = :gender AND rank BETWEEN 1 AND :max_rank
    GROUP BY season_id, race_type
"""
_DASHBOARD_DEFAULTS = {"nationality": "VRK", "gender": "Мужская", "max_rank": 10}


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed feed and archive events, logging unparseable timestamps."""
    return _load_checked_models(spark, data_dir, bronze.EVENTS).bronze_events


def bronze_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed feed and archive races, logging unparseable integers and timestamps."""
    return _load_checked_models(
        spark, data_dir, bronze.COMPETITIONS
    ).bronze_competitions


def bronze_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed feed and archive results, logging unparseable start and result orders."""
    return _load_checked_models(spark, data_dir, bronze.RESULTS).bronze_results


def mart_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's date range, event and host nation counts, and major event flags."""
    return Models.at(spark, data_dir).mart_seasons


def mart_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages, numbered within each season."""
    return Models.at(spark, data_dir).mart_stages


def mart_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return races with their stage and display labels."""
    return Models.at(spark, data_dir).mart_races


def results_with_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main mart: results with race details, rank within nationality and cup points."""
    return Models.at(spark, data_dir).results_with_points


def corrected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main mart's affected columns with all known defects corrected."""
    return Models.at(spark, data_dir, CORRECTED).scored_results.select(
        "race_id",
        "ibu_id",
        "rank",
        "stage_num",
        "location",
        "total_time_seconds",
        "behind_seconds",
        "new_wc",
        "new_nc",
    )


def athlete_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one cleaned row per athlete and individual race."""
    return Models.at(spark, data_dir).athlete_starts


def athlete_team_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's rank within their nationality for each race."""
    return results_with_points(spark, data_dir).select(
        "race_id", "nationality", "ibu_id", "discipline_id", "rank", "athlete_team_num"
    )


def parse_race_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source result's finish time and gap into seconds and display text."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        bronze.typed_results(dataset.read(bronze.RESULTS.table(source)), source).select(
            F.lit(source.name).alias("source"),
            "race_id",
            "ibu_id",
            "total_time_seconds",
            "total_time",
            "behind_seconds",
            "behind",
        )
        for source in bronze.DATA_SOURCES
    )


def world_cup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed results with recomputed World Cup points."""
    return _rescore_feed_results(spark, data_dir).drop("is_team", "new_nc")


def nations_cup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed results with recomputed Nations Cup points."""
    return _rescore_feed_results(spark, data_dir).drop("new_wc")


def points_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each feed result is eligible for World Cup and Nations Cup points."""
    eligibility_cols = {
        "is_wc_race": is_eligible(WORLD_CUP),
        "is_nc_race": is_eligible(NATIONS_CUP),
    }
    return (
        _rescore_feed_results(spark, data_dir)
        .drop("rank", "new_wc", "new_nc")
        .withColumns(eligibility_cols)
    )


def parameterised_query(
    spark: SparkSession,
    data_dir: str,
    text: str = NATION_TOP_FINISHES,
    parameters: Mapping[str, Any] = _DASHBOARD_DEFAULTS,
) -> DataFrame:
    """Run parameterised SQL over tables and marts. Defaults to one nation's top-ten finishes."""
    return Models.at(spark, data_dir).sql(text, parameters)


def _load_checked_models(
    spark: SparkSession, data_dir: str, typing: bronze.CastSpec
) -> Models:
    catalog = Models.at(spark, data_dir)
    log_violations(catalog.tables, [typing])
    return catalog


def _rescore_feed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute both cups' points for feed results, joining only the discipline from each race."""
    dataset = Dataset(spark, data_dir)
    disciplines_df = (
        dataset.read("raw_competitions").select("race_id", "discipline_id").distinct()
    )
    results_df = bronze.typed_results(dataset.read("raw_results"), bronze.FEED)
    return marts.with_points(
        results_df.join(disciplines_df, "race_id").select(
            "race_id", "ibu_id", "discipline_id", "is_team", "rank"
        )
    )
