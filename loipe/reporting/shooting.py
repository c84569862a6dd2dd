"""Prone and standing shooting statistics, parsed from shooting strings in stored feed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.codes import INDIVIDUAL_DISCIPLINES, TEAM_DISCIPLINES
from loipe.functions.durations import parse_duration_micros, micros_to_seconds
from loipe.functions.text import is_present, whole
from loipe.operators.groups import SkewAwareGroups
from loipe.scratch import materialise

_SHOTS_PER_BOUT = 5
_BOUT_KEY = ["race_id", "ibu_id", "bout"]
# Split type templates for a bout's preceding lap time, range time and shooting time.
_BOUT_SPLIT_TYPES = {
    "approach_seconds": "CRS%d",
    "range_seconds": "RNG%d",
    "shooting_seconds": "S%dTM",
}
# Format of a team member's bout: <penalty loops>+<spare cartridges used>.
_TEAM_BOUT_PATTERN = r"[0-5]\+[0-3]"


def accuracy(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Compute each athlete's prone and standing hit rate per season from stored feed tables."""
    bout = F.col("bout")
    misses = F.substring("digits", bout, 1).cast("int")
    shots = F.col("bouts") * _SHOTS_PER_BOUT
    return (
        _get_shooting_records(results, competitions)
        .withColumn("bout", F.explode(F.sequence(F.lit(1), F.length("digits"))))
        .groupBy("season_id", "ibu_id", _shooting_position(bout))
        .agg(
            F.count("*").alias("bouts"),
            F.count_if(misses == 0).alias("clean_bouts"),
            F.sum(misses).alias("misses"),
        )
        .withColumn("hit_rate", (shots - F.col("misses")) / shots)
    )


def bouts(results: DataFrame, competitions: DataFrame, splits: DataFrame) -> DataFrame:
    """Return one row per athlete and bout, with split times and a comparison to the other starters.

    Conflicting shooting records for an athlete in a race are deduplicated by keeping the longest,
    with ties broken by the lexicographically smallest.
    """
    preferred_record = F.min(
        F.struct(-F.length("digits"), "digits", "shooting_positions")
    )
    records = _get_shooting_records(results, competitions)
    records = records.groupBy("race_id", "ibu_id").agg(preferred_record.alias("card"))
    bout = F.col("bout")
    miss_counts = F.split("digits", "").cast("array<int>")
    misses_before = F.aggregate(
        F.slice(miss_counts, 1, bout - 1), F.lit(0), lambda acc, x: acc + x
    )
    athlete_bouts = (
        records.select("race_id", "ibu_id", "card.digits", "card.shooting_positions")
        .withColumn("bout", F.explode(F.sequence(F.lit(1), F.length("digits"))))
        .select(
            *_BOUT_KEY,
            _shooting_position(bout),
            F.element_at(miss_counts, bout).alias("misses"),
            misses_before.alias("misses_before"),
        )
    )
    with_times = materialise(
        athlete_bouts.join(_get_bout_times(splits), _BOUT_KEY, "left")
    )
    return (
        SkewAwareGroups.of(with_times, "race_id", "bout")
        .aggregate(field=F.count("*"), all_misses=F.sum("misses"))
        .position("by_speed", "shooting_seconds")
        .rows()
        .select(
            *with_times.columns,
            F.expr("try_divide(all_misses - misses, field - 1)").alias("field_misses"),
            F.when(F.isnotnull("shooting_seconds"), F.col("by_speed")).alias(
                "speed_rank"
            ),
        )
    )


def team_shooting(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Sum spare cartridges and penalty loops in team races by season, nation and position.

    Parses the members' shooting strings (e.g. '0+2 1+3'), since team rows only hold totals.
    """
    records = (
        results.filter((F.col("is_team") == "False") & is_present("nat"))
        .filter(
            F.col("shootings").rlike(
                whole(f"{_TEAM_BOUT_PATTERN}(?: {_TEAM_BOUT_PATTERN})*+")
            )
        )
        .select("race_id", "nat", "ibu_id", "leg", "shootings")
        .distinct()
    )
    bout_scores = F.split("shootings", " ")
    penalties, spares = (F.substring("bout", pos, 1).cast("int") for pos in (1, 3))
    return (
        records.join(_get_shooting_sequences(competitions, TEAM_DISCIPLINES), "race_id")
        .filter(F.size(bout_scores) <= F.length("shooting_positions"))
        .select("*", F.posexplode(bout_scores).alias("before", "bout"))
        .groupBy("season_id", "nat", _shooting_position(F.col("before") + 1))
        .agg(
            F.count("*").alias("bouts"),
            F.count_if(penalties + spares == 0).alias("clean_bouts"),
            F.sum(spares).alias("spares"),
            F.sum(penalties).alias("penalty_loops"),
        )
    )


def _get_shooting_records(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Join athletes' distinct miss strings (`digits`) to the shooting sequences that cover them."""
    records = (
        results.filter((F.col("is_team") == "False") & is_present("ibu_id"))
        .filter(F.col("shootings").rlike(whole(r"[0-5](?:\+[0-5])*+")))
        .select("race_id", "ibu_id", F.translate("shootings", "+", "").alias("digits"))
        .distinct()
    )
    joined = records.join(
        _get_shooting_sequences(competitions, INDIVIDUAL_DISCIPLINES), "race_id"
    )
    return joined.filter(F.length("digits") <= F.length("shooting_positions"))


def _get_bout_times(splits: DataFrame) -> DataFrame:
    """Return the minimum parseable time for each of `_BOUT_SPLIT_TYPES`, per athlete and bout."""
    bout_number = F.regexp_extract("type_id", "[1-9][0-9]*", 0).try_cast("int")

    def min_seconds(type_template: str) -> Column:
        matches_type = F.format_string(type_template, "bout") == F.col("type_id")
        return micros_to_seconds(
            F.min(F.when(matches_type, parse_duration_micros("total_time")))
        )

    time_columns = (
        min_seconds(template).alias(name)
        for name, template in _BOUT_SPLIT_TYPES.items()
    )
    return (
        splits.withColumn("bout", bout_number)
        .dropna(subset="bout")
        .groupBy(_BOUT_KEY)
        .agg(*time_columns)
    )


def _get_shooting_sequences(
    competitions: DataFrame, disciplines: Sequence[str]
) -> DataFrame:
    return (
        competitions.filter(F.col("discipline_id").isin(*disciplines))
        .filter(F.col("shooting_positions").rlike(whole("[PS]+")))
        .select("race_id", "season_id", "shooting_positions")
        .distinct()
    )


def _shooting_position(bout: Column) -> Column:
    return F.substring("shooting_positions", bout, 1).alias("position")
