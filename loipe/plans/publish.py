"""Publish the typed tables and marts, in full or incrementally for reloaded races."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.functions.seasons import season_of_id
from loipe.models import bronze, starts
from loipe.models.catalog import (
    AS_PUBLISHED,
    MAIN_MART,
    PUBLISHED_MODELS,
    STARTS_MODEL,
    MartOptions,
    Models,
)
from loipe.operators.joins import union_by_name
from loipe.plans.refresh import Keys, Loads, Refresh
from loipe.quality import values
from loipe.session import run_concurrently
from loipe.sources.tables import Table, overwrite_table
from loipe.sources.warehouse import Dataset, Warehouse


def rebuild_marts(
    source: Dataset, target: Warehouse, options: MartOptions = AS_PUBLISHED
) -> Models:
    """Hourly: overwrite the seven published models and register a temp view for each.

    Each model is computed once, from the persisted output of its upstream models. Other tables in
    `target` are left unchanged. The returned catalog reads from the written tables.
    """
    spark = target.spark

    def write_model(name: str, df: DataFrame) -> DataFrame:
        # Only the main mart is updated by key, so the others skip the keyed layout and its shuffle.
        table = (
            target.table(name) if name == MAIN_MART else Table(spark, target.path, name)
        )
        table.overwrite(df)
        written_df = table.read()
        written_df.createOrReplaceTempView(name)
        return written_df

    models = Models(source, options, keep=write_model)

    def build_calendar_models() -> None:
        run_concurrently(
            spark, lambda: models.bronze_events, lambda: models.bronze_competitions
        )
        run_concurrently(spark, lambda: models.mart_seasons, lambda: models.mart_races)

    run_concurrently(
        spark,
        build_calendar_models,
        lambda: models.bronze_results,
        lambda: values.log_violations(source, bronze.CAST_SPECS),
    )
    models.build(MAIN_MART)
    return models


def publish_starts(source: Dataset, target: Warehouse) -> DataFrame:
    """Write `athlete_starts`. Reports on `target` read this copy until it is republished."""
    models = Models(source)
    starts_df = starts.athlete_starts(models.stored_results, models.stored_competitions)
    return overwrite_table(starts_df, target.path, STARTS_MODEL)


def register_views(target: Warehouse, database: str) -> None:
    """Register the published models as catalog views so dashboard sessions can query them."""
    spark = target.spark
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
    )
    escaped_database = database.replace("`", "``")
    for name in PUBLISHED_MODELS:
        df, path = target.read(name), Table(spark, target.path, name).path.replace(
            "`", "``"
        )
        query = f"SELECT {', '.join(df.columns)} FROM parquet.`{path}`"
        if not df.inputFiles():
            # Spark cannot infer the view's schema without a data file.
            typed_nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in df.dtypes
            )
            query = f"SELECT {typed_nulls} WHERE false"
        spark.sql(f"CREATE OR REPLACE VIEW `{escaped_database}`.{name} AS {query}")


def row_counts(models: Models) -> DataFrame:
    """Return the row count of each published model per season."""

    def select_model_seasons(name: str) -> DataFrame:
        df = models.build(name)
        season = (
            F.col("season_id") if "season_id" in df.columns else season_of_id("race_id")
        )
        return df.select(F.lit(name).alias("model"), season.alias("season_id"))

    model_seasons = union_by_name(
        select_model_seasons(name) for name in PUBLISHED_MODELS
    )
    return model_seasons.groupBy("model", "season_id").agg(
        F.count("*").alias("row_count")
    )


def refresh_results_and_mart(
    jobs: Refresh,
    target: Warehouse,
    races: Keys = None,
    options: MartOptions = AS_PUBLISHED,
) -> Loads:
    """Refresh the given races' results and recompute the main mart for the replaced races only.

    A race's rows do not depend on other races' results, so this is equivalent to a full rebuild
    as long as the calendar is unchanged. Races whose results were deleted are removed from the
    mart. If the mart does not exist yet, it is built in full.
    """
    loads = jobs.results(races)
    mart = target.table(MAIN_MART)
    replaced_races = loads.get("raw_results")
    if not mart.exists():
        mart.overwrite(Models(jobs.warehouse, options).results_with_points)
    elif replaced_races is not None:
        models = Models(jobs.warehouse, options, only_races=replaced_races)
        mart.replace(replaced_races, models.results_with_points)
    # A view caches its file listing, so re-register it to pick up the new files.
    mart.read().createOrReplaceTempView(MAIN_MART)
    return loads


def race_day(
    landing: Dataset,
    warehouse: Warehouse,
    target: Warehouse,
    as_of: datetime,
    options: MartOptions = AS_PUBLISHED,
) -> Models:
    """Run the race-day jobs in order with the same `as_of`, from landed responses to marts."""
    jobs = Refresh(landing, warehouse)
    jobs.calendar(as_of)
    jobs.live_status(as_of)
    jobs.missing_results(k=None)
    return rebuild_marts(warehouse, target, options)
