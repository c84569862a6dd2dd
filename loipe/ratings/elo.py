"""Elo ratings that carry over from season to season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loipe.functions.seasons import season_year
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join, union_by_name
from loipe.scratch import materialise, self_contained
from loipe.session import max_group_rows
from loipe.sources.tables import empty_table

INITIAL_RATING = 1500.0

_RATINGS_SCHEMA = (
    "ibu_id string, season_year int, next_year int, races bigint, rating double"
)
# Actual score minus the expected score against the opponents' mean rating.
_SCORE_RESIDUAL_SQL = (
    "score - 1 / (1 + pow(10, ((field_total - rating) / rivals - rating) / 400))"
)


@self_contained
def elo_ratings(starts: DataFrame, k_factor: float = 200.0) -> DataFrame:
    """Return each athlete's rating after every season in which they were ranked against others.

    Each start counts as one game against the opponents' mean rating, scored by the fraction of
    opponents beaten. Ratings update once per season year, so the loop rates all of a year's starts
    in one batch. Each iteration reads only that year's starts and the ratings of athletes with a
    remaining start, so retired athletes add no cost.
    """
    games = materialise(_prepare_games(starts), by="season_year")
    ratings = empty_table(starts.sparkSession, StructType.fromDDL(_RATINGS_SCHEMA))
    history = [ratings]
    # Collects only one row per season year.
    for year, game_count in sorted(games.groupBy("season_year").count().collect()):
        to_update = ratings.filter(f"next_year = {year}")
        carried_over = ratings.filter(f"next_year > {year}")
        updated = _update_ratings_for_year(
            games.filter(f"season_year = {year}"), game_count, to_update, k_factor
        )
        ratings = materialise(updated.unionByName(carried_over))
        history.append(ratings.filter(f"season_year = {year}"))
    return union_by_name(history).drop("next_year")


def _prepare_games(starts: DataFrame) -> DataFrame:
    """Return ranked starts with the rating-independent `rivals`, `score` and `next_year`."""
    year = season_year("race_start").alias("season_year")
    ranked = materialise(
        starts.dropna(subset="rank").select("race_id", "ibu_id", "rank", year)
    )
    opponent_count = F.col("field") - 1
    scored = materialise(
        SkewAwareGroups.of(ranked, "race_id")
        .aggregate(field=F.count("*"))
        .position("from_front", "rank")
        .position("from_back", "rank", descending=True)
        .rows()
        .filter(opponent_count > 0)
        .select(
            "race_id",
            "ibu_id",
            "season_year",
            opponent_count.alias("rivals"),
            (
                0.5 + (F.col("from_back") - F.col("from_front")) / (2 * opponent_count)
            ).alias("score"),
        )
    )
    # The window input is one row per athlete and year.
    next_year = F.lead("season_year").over(
        Window.partitionBy("ibu_id").orderBy("season_year")
    )
    athlete_years = (
        scored.select("ibu_id", "season_year")
        .distinct()
        .withColumn("next_year", next_year)
    )
    return null_safe_join(
        scored, materialise(athlete_years.dropna()), ["ibu_id", "season_year"], "left"
    )


def _update_ratings_for_year(
    games: DataFrame, game_count: int, ratings: DataFrame, k_factor: float
) -> DataFrame:
    """Apply one year's games to the athletes' previous `ratings` and return the new ratings."""
    rated_games = null_safe_join(
        games, ratings.select("ibu_id", "rating"), ["ibu_id"], "left"
    )
    rated_games = rated_games.fillna(INITIAL_RATING, "rating")
    # The year's game count bounds every race's size, which often avoids computing group sizes.
    is_small = game_count <= max_group_rows(games.sparkSession)
    races = (
        SkewAwareGroups.known_small(rated_games, "race_id")
        if is_small
        else SkewAwareGroups.of(rated_games, "race_id")
    )
    return (
        races.aggregate(field_total=F.sum("rating"))
        .rows()
        .groupBy("ibu_id", "season_year", "next_year")
        .agg(
            F.count("*").alias("races"),
            (F.max("rating") + k_factor * F.avg(F.expr(_SCORE_RESIDUAL_SQL))).alias(
                "rating"
            ),
        )
    )
