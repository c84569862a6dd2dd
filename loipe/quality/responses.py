"""Checks on landed responses: invalid payloads, schema drift and change detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from loipe.functions.text import is_present, null_if_missing
from loipe.operators.joins import null_safe_join, union_by_name, semi_join
from loipe.operators.versions import versions
from loipe.scratch import materialise
from loipe.sources import feed, ingest, schemas
from loipe.sources.tables import overwrite_table
from loipe.sources.warehouse import Dataset

QUARANTINE_TABLE = "quarantined_responses"
_COMPARED_COLUMNS = ("rank", "irm", "total_time")


def quarantine(landing: Dataset, folder: str) -> DataFrame:
    """Write invalid responses, with body and rejection reason, to `folder` and read them back."""
    rejected = union_by_name(
        feed.get_rejected_responses(
            feed.validate_responses(landing.read(endpoint.landed_table), endpoint),
            endpoint,
            "body",
        )
        for endpoint in feed.ENDPOINTS
    )
    return overwrite_table(rejected.distinct(), folder, QUARANTINE_TABLE)


def schema_drift(landing: Dataset) -> DataFrame:
    """Report whether each endpoint field is in the stored schema, and how often and when seen."""
    usage = materialise(
        union_by_name(
            _field_usage(landing.read(endpoint.landed_table), endpoint)
            for endpoint in feed.ENDPOINTS
        )
    )
    is_total = F.col("field").isNull()
    totals = usage.filter(is_total).select(
        "source", F.col("records_with").alias("records")
    )
    return null_safe_join(usage.filter(~is_total), totals, ["source"]).select(
        "source",
        "field",
        "is_known",
        "records_with",
        "records_null",
        (F.col("records") - F.col("records_with")).alias("records_without"),
        "first_seen",
        "last_seen",
    )


def _field_usage(responses: DataFrame, endpoint: feed.Endpoint) -> DataFrame:
    """Count an endpoint's records per field. A null field added to each record gives the total."""
    record_maps = endpoint.record_list(MapType(StringType(), StringType()))
    entries = F.concat(F.map_entries("record"), F.array(F.lit(None)))
    known_fields = [
        name.replace("_", "") for name in schemas.TABLES[endpoint.stored_table].names
    ]
    return (
        feed.filter_valid_responses(feed.deduplicate_responses(responses), endpoint)
        .select("fetched_at", F.explode(record_maps).alias("record"))
        .select("fetched_at", F.inline(entries).alias("field", "value"))
        .groupBy("field")
        .agg(
            F.count("*").alias("records_with"),
            F.count_if(F.isnull("value")).alias("records_null"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("source", F.lit(endpoint.landed_table))
        .withColumn(
            "is_known", F.lower(F.translate("field", "_", "")).isin(known_fields)
        )
    )


def race_status_history(responses: DataFrame) -> DataFrame:
    """Build each race's status and start time history (SCD type 2), lost when replacing by key."""
    tracked_columns = ("status_id", "start_time")
    latest_state = F.max_by(
        F.struct(*tracked_columns), F.struct("payload_id", "position")
    )
    observations = (
        ingest.race_observations(responses)
        .groupBy("race_id", "fetched_at")
        .agg(latest_state.alias("state"))
        .select("race_id", "fetched_at", "state.*")
    )
    history = versions(
        materialise(observations),
        "race_id",
        ["fetched_at"],
        tracked_columns,
        keep=tracked_columns,
    )
    return history.drop("observations")


def result_corrections(stored_results: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the entrants that a refresh of already stored races would add, remove or change."""
    latest = feed.select_latest_responses(
        semi_join(responses, stored_results.select("race_id").distinct()), feed.RESULTS
    )
    sides = {
        "old": semi_join(stored_results, latest.chosen.select("race_id")),
        "new": ingest.result_rows(latest.chosen),
    }
    combined = union_by_name(
        df.select("race_id", "ibu_id", *_COMPARED_COLUMNS, F.lit(side).alias("side"))
        for side, df in sides.items()
    )

    def is_side(side: str) -> Column:
        return F.col("side") == side

    def get_compared_values(side: str) -> Column:
        return F.array(*(f"{side}_{name}" for name in _COMPARED_COLUMNS))

    aggregates = {
        f"{side}_{name}": F.min(F.when(is_side(side), null_if_missing(name)))
        for name in _COMPARED_COLUMNS
        for side in sides
    }
    change_type = (
        F.when(~F.col("is_old"), "added")
        .when(~F.col("is_new"), "removed")
        .when(get_compared_values("old") != get_compared_values("new"), "changed")
    )
    return (
        combined.filter(is_present("ibu_id"))
        .groupBy("race_id", "ibu_id")
        .agg(
            *(F.bool_or(is_side(side)).alias(f"is_{side}") for side in sides),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("race_id", "ibu_id", change_type.alias("change"), *aggregates)
        .filter(F.col("change").isNotNull())
    )
