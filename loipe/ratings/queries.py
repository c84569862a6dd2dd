"""Rating queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loipe.models.catalog import Models
from loipe.ratings import effects, elo, graph


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time PageRank scores based on whom each athlete beat to the podium."""
    return graph.win_graph_rank(Models.at(spark, data_dir).athlete_starts)


def comparable_athlete_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools of athletes within which ratings are comparable."""
    return graph.pools(Models.at(spark, data_dir).athlete_starts)


def athlete_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each athlete's strength from full finishing orders."""
    return effects.strengths(Models.at(spark, data_dir).athlete_starts)


def course_adjusted_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each athlete's pace factor and each race's typical time."""
    return effects.adjusted_pace(Models.at(spark, data_dir).athlete_starts)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's Elo rating after every season."""
    return elo.elo_ratings(Models.at(spark, data_dir).athlete_starts)
