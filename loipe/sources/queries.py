"""Predefined queries that run the sources and sinks against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loipe.operators.joins import union_by_name
from loipe.sources import feed, ingest
from loipe.sources.warehouse import Dataset, Warehouse


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events of all tiers from each season's latest event list."""
    return ingest.event_rows(_read_latest_responses(spark, data_dir, feed.EVENTS))


def top_tier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-tier events, which are the ones a refresh keeps."""
    return ingest.filter_top_tier(ingest_events(spark, data_dir))


def ingest_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all races from each event's latest race list."""
    return ingest.competition_rows(
        _read_latest_responses(spark, data_dir, feed.COMPETITIONS)
    )


def ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results from each race's latest result list."""
    return ingest.result_rows(_read_latest_responses(spark, data_dir, feed.RESULTS))


def race_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leg and shooting counts from each race's latest result list."""
    return ingest.race_headers(
        _read_latest_responses(spark, data_dir, feed.RESULTS, with_bodies=False)
    )


def expected_split_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected split types for each race."""
    return ingest.split_types(race_headers(spark, data_dir))


def ingest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the latest response for each race and expected split type."""
    return ingest.split_rows(_read_latest_splits(spark, data_dir))


def merge_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `ingest_splits` with undeclared fields in an `extra_fields` map."""
    return ingest.split_rows(_read_latest_splits(spark, data_dir), extra_fields=True)


def response_log_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's metadata and validation status in the stored string format."""
    landing = Dataset(spark, data_dir)
    log_df = union_by_name(
        feed.validate_responses(landing.read(endpoint.landed_table), endpoint)
        for endpoint in feed.ENDPOINTS
    )
    log_df = log_df.drop("body", "header").withColumn(
        "is_usable", log_df["reason"].isNull()
    )
    return ingest.to_stored_strings(log_df.drop("record_count"))


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored results, then the latest landed ones, to a scratch table and return it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("raw_results").append(Dataset(spark, data_dir).read("raw_results"))
    warehouse.table("raw_results").append(ingest_results(spark, data_dir))
    return warehouse.read("raw_results")


def overwrite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored results overwritten with the latest landed results, if any."""
    table = Warehouse.scratch(spark).table("raw_results")
    table.overwrite(Dataset(spark, data_dir).read("raw_results"))
    table.overwrite(ingest_results(spark, data_dir), keep_if_empty=True)
    return table.read()


def replace_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored results with races replaced by their latest landed results."""
    table = Warehouse.scratch(spark).table("raw_results")
    table.overwrite(Dataset(spark, data_dir).read("raw_results"))
    latest_responses = _read_latest_responses(spark, data_dir, feed.RESULTS)
    table.replace(latest_responses, ingest.result_rows(latest_responses))
    return table.read()


def delete_results_where(
    spark: SparkSession, data_dir: str, condition: str = "irm = 'DNS' OR rank = '0'"
) -> DataFrame:
    """Return a copy of the stored results with matching rows deleted (non-starters by default)."""
    table = Warehouse.scratch(spark).table("raw_results")
    table.overwrite(Dataset(spark, data_dir).read("raw_results"))
    table.delete_where(condition)
    return table.read()


def _read_latest_responses(
    spark: SparkSession,
    data_dir: str,
    endpoint: feed.Endpoint,
    with_bodies: bool = True,
) -> DataFrame:
    responses = Dataset(spark, data_dir).read(endpoint.landed_table)
    return feed.select_latest_responses(responses, endpoint, with_bodies).chosen


def _read_latest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = Dataset(spark, data_dir).read(feed.SPLITS.landed_table)
    headers = _read_latest_responses(spark, data_dir, feed.RESULTS, with_bodies=False)
    return ingest.select_latest_splits(responses, headers).chosen
