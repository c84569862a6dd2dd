"""Cup standings and medal counts. Tied scores share a position in all rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loipe.codes import TEAM_DISCIPLINES
from loipe.functions.instants import utc_date
from loipe.functions.points import NATIONS_CUP, WORLD_CUP, cup_points, is_eligible
from loipe.functions.text import is_present
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join, union_by_name
from loipe.scratch import materialise

OVERALL = "ALL"
_CUP_KEY = ("season_id", "cat_id")
_SCORERS_PER_NATION = 3
_MEDALS = ("gold", "silver", "bronze")


def world_cup(starts: DataFrame) -> DataFrame:
    """Compute overall and per-discipline World Cup standings for each season and category."""
    totals = (
        starts.withColumn("points", cup_points(WORLD_CUP))
        .withColumn("cup", F.explode(F.array(F.lit(OVERALL), "discipline_id")))
        .groupBy(*_CUP_KEY, "cup", "ibu_id")
        .agg(
            F.count("*").alias("starts"),
            F.count_if(F.col("rank") == 1).alias("wins"),
            F.sum("points").alias("points"),
        )
    )
    return _with_position(totals, [*_CUP_KEY, "cup"], "points")


def nations_cup(starts: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute Nations Cup standings from each nation's top three athletes or best team per race.

    Team data is only available from `results` (the typed results) and `races` (the race mart).
    """
    # Filtering on row_number lets Spark keep only the top three rows per group in each task
    # before the shuffle, so this window is safe for races of any size.
    nation_window = Window.partitionBy("race_id", "nationality").orderBy("rank")
    athlete_points = (
        starts.withColumn("is_team", F.lit(False))
        .filter(is_eligible(NATIONS_CUP))
        .dropna(subset=["rank", "nationality"])
        .withColumn("place_in_nation", F.row_number().over(nation_window))
        .filter(F.col("place_in_nation") <= _SCORERS_PER_NATION)
        .select(
            *_CUP_KEY, "nationality", cup_points(NATIONS_CUP).alias("individual_points")
        )
    )
    team_results = results.filter(F.col("is_team") & is_present("nationality"))
    team_races = races.filter(F.col("discipline_id").isin(*TEAM_DISCIPLINES))
    team_points = (
        team_results.select("race_id", "nationality", "is_team", "rank")
        .distinct()
        .join(
            team_races.select("race_id", *_CUP_KEY, "discipline_id").distinct(),
            "race_id",
        )
        .groupBy("race_id", *_CUP_KEY, "nationality")
        .agg(F.max(cup_points(NATIONS_CUP)).alias("team_points"))
        .drop("race_id")
    )
    totals = (
        union_by_name([athlete_points, team_points])
        .fillna(0)
        .groupBy(*_CUP_KEY, "nationality")
        .agg(
            *(F.sum(name).alias(name) for name in ("individual_points", "team_points"))
        )
        .withColumn("points", F.col("individual_points") + F.col("team_points"))
    )
    return _with_position(totals, _CUP_KEY, "points")


def weekly(starts: DataFrame) -> DataFrame:
    """Compute overall standings after each race week for athletes who have scored by then."""
    points = cup_points(WORLD_CUP)
    athlete_keys = [*_CUP_KEY, "ibu_id"]
    weekly_points = materialise(
        starts.groupBy(
            *athlete_keys, F.trunc(utc_date("race_start"), "week").alias("week_start")
        ).agg(F.sum(points).alias("earned"), F.bool_or(points > 0).alias("scored"))
    )
    # The collected arrays and per-athlete windows below stay small: one entry per week of a season.
    calendars = weekly_points.groupBy(*_CUP_KEY).agg(
        F.collect_set("week_start").alias("weeks")
    )
    scorers = (
        weekly_points.groupBy(*athlete_keys)
        .agg(
            F.min(F.when(F.col("scored"), F.col("week_start"))).alias("entered"),
            F.collect_list(F.struct("week_start", "earned")).alias("earnings"),
        )
        .filter(F.col("entered").isNotNull())
    )
    weeks_to_date = F.filter(
        "earnings", lambda week: week["week_start"] <= F.col("week_start")
    )
    running_total = F.aggregate(
        weeks_to_date, F.lit(0).cast("long"), lambda acc, week: acc + week["earned"]
    )
    weekly_totals = (
        null_safe_join(scorers, calendars, _CUP_KEY)
        .withColumn("week_start", F.explode("weeks"))
        .filter(F.col("week_start") >= F.col("entered"))
        .select(*_CUP_KEY, "week_start", "ibu_id", running_total.alias("points"))
    )
    ranked = (
        SkewAwareGroups.of(materialise(weekly_totals), *_CUP_KEY, "week_start")
        .position("position", "points", descending=True)
        .aggregate(behind_leader=F.max("points"))
        .rows()
    )
    previous_position = F.lag("position").over(
        Window.partitionBy(*athlete_keys).orderBy("week_start")
    )
    return ranked.withColumns(
        {
            "behind_leader": F.col("behind_leader") - F.col("points"),
            "places_gained": previous_position - F.col("position"),
        }
    )


def rescoring_impact(starts: DataFrame) -> DataFrame:
    """Compare season standings under the originally awarded points and the uniform scale."""
    totals = starts.groupBy(*_CUP_KEY, "ibu_id").agg(
        F.ifnull(F.sum("awarded_points"), F.lit(0)).alias("awarded"),
        F.sum(cup_points(WORLD_CUP)).alias("rescored"),
        F.count("awarded_points").alias("awards"),
    )
    return (
        SkewAwareGroups.of(materialise(totals), *_CUP_KEY)
        .aggregate(awards_in_cup=F.sum("awards"))
        .apply(
            lambda df: df.filter(F.col("awards_in_cup") > 0).drop(
                "awards", "awards_in_cup"
            )
        )
        .position("awarded_position", "awarded", descending=True)
        .position("rescored_position", "rescored", descending=True)
        .rows()
        .withColumn(
            "places_gained", F.col("awarded_position") - F.col("rescored_position")
        )
    )


def medal_table(results: DataFrame, races: DataFrame) -> DataFrame:
    """Count Olympic and World Championship medals per nation; a team medal counts once."""
    games_type = F.when(F.col("is_olympic_games"), "olympic").when(
        F.col("is_world_championship"), "championship"
    )
    is_team_race = F.col("discipline_id").isin(*TEAM_DISCIPLINES).eqNullSafe(True)
    race_types = races.select(
        "race_id", games_type.alias("games"), is_team_race.alias("for_teams")
    )
    podiums = results.filter(
        F.col("rank").between(1, len(_MEDALS)) & is_present("nationality")
    )
    medal_counts = (
        podiums.select("race_id", "nationality", "ibu_id", "rank", "is_team")
        .distinct()
        .join(race_types.dropna(subset="games").distinct(), "race_id")
        .filter(~F.col("for_teams") | F.col("is_team"))
        .select("games", "race_id", "nationality", "ibu_id", "rank")
        .distinct()
        .groupBy("games", "nationality")
        .agg(
            *(
                F.count_if(F.col("rank") == rank).alias(name)
                for rank, name in enumerate(_MEDALS, 1)
            )
        )
    )
    return _with_position(medal_counts, ["games"], *_MEDALS)


def season_leaders(starts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each overall cup's leaders, with the name and nationality from their latest start."""
    latest_details = F.max_by(
        F.struct("name", "nationality"), F.struct("race_start", "race_id")
    )
    # The rank filter lets Spark apply a window group limit in each task before the shuffle.
    position = F.rank().over(Window.partitionBy(*_CUP_KEY).orderBy(F.desc("points")))
    return (
        starts.filter(F.col("season_id").isNotNull())
        .groupBy(*_CUP_KEY, "ibu_id")
        .agg(
            latest_details.alias("latest"), F.sum(cup_points(WORLD_CUP)).alias("points")
        )
        .filter(F.col("points") > 0)
        .withColumn("position", position)
        .filter(F.col("position") <= top_n)
        .select(
            *_CUP_KEY, "ibu_id", "latest.*", F.col("position").cast("long"), "points"
        )
    )


def _with_position(
    totals: DataFrame, partition_keys: Sequence[str], *score_columns: str
) -> DataFrame:
    groups = SkewAwareGroups.of(materialise(totals), *partition_keys)
    return groups.position("position", *score_columns, descending=True).rows()
