"""Dry runs of the jobs against a snapshot of tables in a directory.

The snapshot is never modified. Each run writes to a new scratch warehouse in the session's shared
directory, initialised from the snapshot, and returns the resulting data.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loipe.functions.seasons import all_seasons
from loipe.models.catalog import MAIN_MART, Models
from loipe.operators.joins import null_safe_join, union_by_name
from loipe.plans import maintenance, publish, reports, requests, retention, worklists
from loipe.plans.refresh import Loads, Refresh
from loipe.sources import archive, schemas
from loipe.sources.warehouse import Dataset, Warehouse

# Dry runs need a fixed `as_of`; this is when the sample snapshot was taken.
SNAPSHOT_TIME = datetime(2026, 1, 17, 14, tzinfo=timezone.utc)


def refresh_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every season that has a response and return the stored events."""
    return _run_and_read_table(spark, data_dir, "raw_events", Refresh.events)


def refresh_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every event that has a response and return the stored races."""
    return _run_and_read_table(
        spark, data_dir, "raw_competitions", Refresh.competitions
    )


def refresh_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every race that has a response and return the stored results."""
    return _run_and_read_table(spark, data_dir, "raw_results", Refresh.results)


def refresh_race_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every race that has a result response and return the stored splits."""
    return _run_and_read_table(spark, data_dir, "raw_splits", Refresh.splits)


def refresh_live_status(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reload the events that have a race in progress and return the stored races."""
    return _run_and_read_table(
        spark, data_dir, "raw_competitions", lambda jobs: jobs.live_status(as_of)
    )


def refresh_season(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Refresh all feed tables for the current season and return the load report."""
    return _run_and_report(
        spark, data_dir, schemas.FEED_TABLES, lambda jobs: jobs.season(as_of)
    )


def refresh_calendar(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reload the current season's events and the active events' races; return the load report."""
    tables = ("raw_events", "raw_competitions")
    return _run_and_report(spark, data_dir, tables, lambda jobs: jobs.calendar(as_of))


def fill_missing_results(
    spark: SparkSession, data_dir: str, k: int | None = 1
) -> DataFrame:
    """Load the `k` latest finished races that have no results and return the load report."""
    tables = ("raw_results", "raw_splits")
    return _run_and_report(
        spark, data_dir, tables, lambda jobs: jobs.missing_results(k)
    )


def refresh_stalest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the least recently refreshed season and return the load report."""
    return _run_and_report(spark, data_dir, schemas.FEED_TABLES, Refresh.stalest_season)


def backfill_history(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill all seasons from the responses and return the loaded keys with their row counts."""
    jobs = _create_scratch_refresh(spark, data_dir)
    return reports.loaded_keys(jobs.warehouse, jobs.backfill(as_of))


def reload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the archive from landed CSV lines; return the rows with file name and line number."""
    lines = Dataset(spark, data_dir).read("archive_lines")
    kinds_df = (
        lines.filter(F.col("kind").isin(*archive.KINDS)).select("kind").distinct()
    )
    landed_kinds = [row.kind for row in kinds_df.collect()]
    maintenance.reload_archive_lines(lines, Warehouse.scratch(spark), landed_kinds)
    return union_by_name(
        archive.pack_cells(
            archive.parse_lines(lines, kind), kind, "file_name", "line_no"
        )
        for kind in archive.KINDS
    )


def lossless_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all keys with `extra_fields` enabled and return every stored undeclared field."""
    jobs = replace(_create_scratch_refresh(spark, data_dir), extra_fields=True)
    for refresh in (jobs.events, jobs.competitions, jobs.races):
        refresh()
    return reports.extra_fields(jobs.warehouse)


def retire_old_responses(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    keep_days: int = 30,
) -> DataFrame:
    """Move old superseded and invalid responses to cold tables; return each response's state."""
    warehouse = _create_scratch_refresh(spark, data_dir).warehouse
    return retention.retire_responses(warehouse, warehouse, as_of, keep_days)


def sweep_withdrawn_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the calendar, quarantine orphaned rows and return kept and moved counts per key."""
    jobs = _create_scratch_refresh(spark, data_dir)
    jobs.events()
    jobs.competitions()
    return retention.sweep_withdrawn(jobs.warehouse)


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven models and return row counts per model and season."""
    models = publish.rebuild_marts(Dataset(spark, data_dir), Warehouse.scratch(spark))
    return publish.row_counts(models)


def race_day_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the race-day jobs and return main mart totals per race, flagging new races."""
    jobs = _create_scratch_refresh(spark, data_dir)
    models = publish.race_day(jobs.landing, jobs.warehouse, jobs.warehouse, as_of)
    existing_races = worklists.loaded_races(Models(jobs.landing).stored_results)
    totals = _point_totals(models.results_with_points, "race_id")
    return _with_race_flag(totals, existing_races, "is_new", if_listed=False)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh results, update the mart incrementally and return totals per race and nation."""
    jobs = _create_scratch_refresh(spark, data_dir)
    warehouse = jobs.warehouse
    warehouse.table(MAIN_MART).overwrite(Models(warehouse).results_with_points)
    replaced_races = publish.refresh_results_and_mart(jobs, warehouse)[
        "raw_results"
    ].select("race_id")
    totals = _point_totals(warehouse.read(MAIN_MART), "race_id", "nationality")
    return _with_race_flag(totals, replaced_races, "was_replaced", if_listed=True)


def append_result_history(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Append responses fetched before the `as_of` year, then all of them; return the history."""
    responses = Dataset(spark, data_dir).read("result_payloads")
    year_start = datetime(as_of.year, 1, 1, tzinfo=timezone.utc)
    warehouse = Warehouse.scratch(spark)
    for batch in (responses.filter(F.col("fetched_at") < year_start), responses):
        maintenance.append_result_history(batch, warehouse)
    return warehouse.read(maintenance.HISTORY_TABLE)


def compact_raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's result counts before and after dropping exact duplicates."""
    return maintenance.compact_results(
        _create_scratch_refresh(spark, data_dir).warehouse
    )


def season_calendar(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return every season with its stored race count and refresh order."""
    return worklists.season_calendar(
        Dataset(spark, data_dir).read("raw_competitions"), as_of
    )


def races_missing_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full backlog of finished races without results, numbered in load order."""
    return worklists.with_load_order(_backlog(spark, data_dir))


def newest_missing_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race that the hourly job would load next."""
    return worklists.newest_races(_backlog(spark, data_dir))


def loaded_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races that have stored results."""
    return worklists.loaded_races(Dataset(spark, data_dir).read("raw_results"))


def season_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest load timestamp of each stored season."""
    return worklists.season_freshness(Dataset(spark, data_dir).read("raw_competitions"))


def stalest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season that the daily job would reload next."""
    return worklists.stalest_seasons(Dataset(spark, data_dir).read("raw_competitions"))


def active_events(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the events in progress at `as_of`."""
    return worklists.active_events(Dataset(spark, data_dir).read("raw_events"), as_of)


def started_unfinished_races(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the started but unfinished races that trigger a status refresh of their event."""
    read_table = Dataset(spark, data_dir).read
    return worklists.started_unfinished_races(
        read_table("raw_competitions"), read_table("raw_events"), as_of
    )


def season_events(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the events whose races a refresh of all seasons would request."""
    events = Dataset(spark, data_dir).read("raw_events")
    return worklists.season_events(events, all_seasons(as_of))


def season_finished_races(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the races whose results a refresh of all seasons would request."""
    competitions = Dataset(spark, data_dir).read("raw_competitions")
    return worklists.season_finished_races(competitions, all_seasons(as_of))


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed requests needed to fill the gaps in the stored tables."""
    snapshot = Dataset(spark, data_dir)
    return requests.pending(snapshot, snapshot)


def _create_scratch_refresh(spark: SparkSession, data_dir: str) -> Refresh:
    snapshot = Dataset(spark, data_dir)
    return Refresh(snapshot, Warehouse.scratch(spark, base=snapshot))


def _run_and_read_table(
    spark: SparkSession, data_dir: str, table: str, job: Callable[[Refresh], Loads]
) -> DataFrame:
    jobs = _create_scratch_refresh(spark, data_dir)
    job(jobs)
    return jobs.warehouse.read(table)


def _run_and_report(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str],
    job: Callable[[Refresh], Loads],
) -> DataFrame:
    jobs = _create_scratch_refresh(spark, data_dir)
    return reports.run_with_report(jobs.warehouse, tables, lambda: job(jobs))


def _backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    read_table = Dataset(spark, data_dir).read
    return worklists.races_without_results(
        read_table("raw_competitions"), read_table("raw_results")
    )


def _point_totals(mart: DataFrame, *keys: str) -> DataFrame:
    return mart.groupBy(*keys).agg(
        F.count("*").alias("result_rows"),
        F.sum("new_wc").alias("wc_points"),
        F.sum("new_nc").alias("nc_points"),
    )


def _with_race_flag(
    df: DataFrame, races: DataFrame, name: str, if_listed: bool
) -> DataFrame:
    flagged_races = races.withColumn(name, F.lit(if_listed))
    return null_safe_join(df, flagged_races, ["race_id"], "left").fillna(
        not if_listed, name
    )
