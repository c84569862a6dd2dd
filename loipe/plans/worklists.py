"""Select the seasons, events and races due for a refresh, using only the stored feed tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loipe.codes import FINISHED
from loipe.functions.instants import as_utc, parse_timestamp
from loipe.functions.seasons import history_years, season_of_year, season_year
from loipe.functions.text import parse_int
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import one_of, semi_join
from loipe.sources.ingest import split_types


def is_finished() -> Column:
    """Return whether a stored race has the final status, or null if it has no status."""
    return F.col("status_id") == str(FINISHED)


def season_events(events: DataFrame, seasons: Collection[str]) -> DataFrame:
    """Return the ids of stored events in the given seasons."""
    return events.filter(one_of("season_id", seasons)).select("event_id").distinct()


def season_finished_races(
    competitions: DataFrame, seasons: Collection[str]
) -> DataFrame:
    """Return the ids of finished races in the given seasons."""
    finished = competitions.filter(is_finished() & F.col("race_id").isNotNull())
    return finished.filter(one_of("season_id", seasons)).select("race_id").distinct()


def active_events(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ids of events in progress at the start of the UTC day of `as_of`."""
    is_active = F.lit(_start_of_utc_day(as_of)).between(
        parse_timestamp("start_date"), parse_timestamp("end_date")
    )
    return events.filter(is_active).select("event_id").distinct()


def started_unfinished_races(
    competitions: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return unfinished races of active events that started between UTC midnight and `as_of`."""
    started_today = parse_timestamp("start_time").between(
        _start_of_utc_day(as_of), as_utc(as_of)
    )
    in_progress = competitions.filter(started_today & ~is_finished())
    return semi_join(in_progress, active_events(events, as_of)).select(
        "event_id", "race_id"
    )


def events_without_races(events: DataFrame, competitions: DataFrame) -> DataFrame:
    """Return the ids of stored events that have no stored races."""
    event_ids, loaded_ids = (
        df.select("event_id").distinct() for df in (events, competitions)
    )
    return event_ids.join(loaded_ids, "event_id", "left_anti")


def expected_splits(competitions: DataFrame) -> DataFrame:
    """Return the expected split types for each finished race that has timing analysis."""
    return split_types(
        competitions.filter(is_finished() & (F.col("has_analysis") == "True"))
        .filter(F.col("race_id").isNotNull())
        .groupBy("race_id")
        .agg(
            F.greatest(F.max(parse_int("nr_legs", "tinyint")), F.lit(0)).alias("legs"),
            F.greatest(F.max(parse_int("nr_shootings", "tinyint")), F.lit(0)).alias(
                "shootings"
            ),
        )
    )


def loaded_races(results: DataFrame) -> DataFrame:
    """Return the ids of races that have stored results."""
    return results.select("race_id").distinct()


def races_without_results(competitions: DataFrame, results: DataFrame) -> DataFrame:
    """Return finished races with no stored results, each with its latest `start_time` string."""
    return (
        competitions.filter(is_finished() & F.col("race_id").isNotNull())
        .groupBy("race_id")
        .agg(F.max("start_time").alias("start_time"))
        .join(loaded_races(results), "race_id", "left_anti")
    )


def newest_races(races: DataFrame, k: int | None = 1) -> DataFrame:
    """Return the first `k` rows of `races_without_results` in load order, or all if `k` is None."""
    return races if k is None else races.orderBy(*_load_order()).limit(k)


def with_load_order(races: DataFrame) -> DataFrame:
    """Add a `load_order` row number to the output of `races_without_results`."""
    return SkewAwareGroups.of(races).row_number("load_order", *_load_order()).rows()


def season_freshness(competitions: DataFrame) -> DataFrame:
    """Return the race count and oldest load timestamp for each stored season."""
    return competitions.groupBy("season_id").agg(
        F.count("*").alias("stored_races"), F.min("updated_at").alias("oldest_update")
    )


def stalest_seasons(competitions: DataFrame, k: int = 1) -> DataFrame:
    """Return the `k` least recently refreshed seasons."""
    return season_freshness(competitions).orderBy(*_refresh_order()).limit(k)


def season_calendar(competitions: DataFrame, as_of: datetime) -> DataFrame:
    """Return every season with its race counts, by season id and by start date, and staleness."""
    years = history_years(as_of)
    seasons = competitions.sparkSession.range(
        years.start, years.stop, numPartitions=1
    ).select(
        season_of_year("id").alias("season_id"),
        F.col("id").cast("int").alias("start_year"),
    )
    counts_by_year = competitions.groupBy(
        season_year(parse_timestamp("start_time")).alias("start_year")
    ).agg(F.count("*").alias("dated_races"))
    is_stored = F.col("oldest_update").isNotNull()
    # The window input is one row per season, regardless of the number of races.
    refresh_rank = F.row_number().over(
        Window.partitionBy(is_stored).orderBy(*_refresh_order())
    )
    return (
        seasons.join(season_freshness(competitions), "season_id", "left")
        .join(counts_by_year, "start_year", "left")
        .fillna(0, ["stored_races", "dated_races"])
        .select(
            "season_id",
            "start_year",
            "stored_races",
            "dated_races",
            "oldest_update",
            F.when(is_stored, refresh_rank).alias("refresh_order"),
        )
    )


def _start_of_utc_day(as_of: datetime) -> datetime:
    return as_utc(as_of).replace(hour=0, minute=0, second=0, microsecond=0)


def _load_order() -> list[Column]:
    return [F.desc_nulls_last("start_time"), F.asc("race_id")]


def _refresh_order() -> list[Column]:
    return [F.asc_nulls_last("oldest_update"), F.asc_nulls_last("season_id")]
