"""Transform valid feed responses into rows for the stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from loipe.codes import FEED_NULL_TOKEN
from loipe.functions.instants import format_load_timestamp
from loipe.functions.seasons import season_of_id
from loipe.functions.text import parse_int
from loipe.operators.joins import null_safe_join
from loipe.session import shuffle_partitions
from loipe.sources import feed, schemas

# The feed's split types as (id, name) templates, grouped by granularity. %d is a 1-based index.
# The spelling 'Les' is kept for compatibility with the stored tables.
SPLIT_TYPES = {
    "race": (
        ("CRST", "Total Course Time"),
        ("RNGT", "Total Range Time"),
        ("STTM", "Total Shooting Time"),
        ("SKIT", "Ski Time"),
    ),
    "leg": (
        ("FI%dL", "Results Les %d"),
        ("CRST%d", "Course Time Leg %d"),
        ("RNGT%dT", "Range Time Leg %d"),
    ),
    "lap": (("CRS%d", "Course Time Lap %d"),),
    "shooting": (("RNG%d", "Range Time %d"), ("S%dTM", "Shooting Time %d")),
}
_TYPES_PER_BLOCK = 1 << 18


def event_rows(responses: DataFrame, extra_fields: bool = False) -> DataFrame:
    """Parse events of all tiers, adding the request's season as `requested_season`."""
    requested_season = F.col("season_id").alias("requested_season")
    df = feed.records(
        responses,
        feed.EVENTS,
        requested_season,
        _updated_at(),
        extra_fields=extra_fields,
    )
    return _select_stored_columns(df, schemas.EVENTS, "requested_season")


def filter_top_tier(events: DataFrame) -> DataFrame:
    """Filter the output of `event_rows` to top-tier events of the requested season."""
    prefix = F.concat(F.lit("BT"), "requested_season", F.lit("SWRL"))
    return events.filter(F.col("event_id").startswith(prefix) & (F.col("level") == "1"))


def competition_rows(responses: DataFrame, extra_fields: bool = False) -> DataFrame:
    """Parse races, adding the event id, the event's season and the fetch timestamp."""
    metadata_columns = (
        "event_id",
        season_of_id("event_id").alias("season_id"),
        _updated_at(),
    )
    df = feed.records(
        responses, feed.COMPETITIONS, *metadata_columns, extra_fields=extra_fields
    )
    return _select_stored_columns(df, schemas.COMPETITIONS)


def result_rows(
    responses: DataFrame, *passthrough_columns: str, extra_fields: bool = False
) -> DataFrame:
    """Parse each entrant's result, keeping the response's `race_id` and `passthrough_columns`."""
    df = feed.records(
        responses,
        feed.RESULTS,
        "race_id",
        *passthrough_columns,
        extra_fields=extra_fields,
    )
    return _select_stored_columns(df, schemas.RESULTS, *passthrough_columns)


def select_latest_splits(
    responses: DataFrame, latest_results: DataFrame
) -> feed.ResponseSelection:
    """Select the latest response per race and expected split type, adding `type_name`.

    Landed types are checked against the header's counts without enumerating the expected types,
    so large counts add no cost.
    """
    split_index = F.ifnull(
        F.regexp_extract("type_id", "[1-9][0-9]*", 0).try_cast("long"), F.lit(1)
    )
    candidate_names = (
        F.when(
            (F.format_string(id_template, split_index) == F.col("type_id"))
            & (split_index <= count),
            F.format_string(name_template, split_index),
        )
        for id_template, name_template, count in _split_type_counts()
    )
    expected_responses = (
        null_safe_join(responses, race_headers(latest_results), ["race_id"])
        .select(*responses.columns, F.coalesce(*candidate_names).alias("type_name"))
        .filter(F.isnotnull("type_name"))
    )
    return feed.select_latest_responses(expected_responses, feed.SPLITS)


def split_rows(
    responses: DataFrame,
    record_schema: StructType = schemas.SPLIT_RECORD,
    extra_fields: bool = False,
) -> DataFrame:
    """Parse the selected split responses into a single DataFrame covering all split types."""
    endpoint = replace(feed.SPLITS, record=record_schema)
    keys = ("race_id", "type_id", "type_name")
    return feed.records(responses, endpoint, *keys, extra_fields=extra_fields).drop(
        "record_no"
    )


def race_headers(latest_results: DataFrame) -> DataFrame:
    """Extract `legs` and `shootings` from validated result responses; 0 if missing or negative."""
    return latest_results.select(
        "race_id",
        F.greatest(parse_int("header.NrLegs"), F.lit(0)).alias("legs"),
        F.greatest(parse_int("header.NrShootings"), F.lit(0)).alias("shootings"),
    )


def split_types(headers: DataFrame) -> DataFrame:
    """Generate one row per expected split type from each race's `legs` and `shootings`.

    Index ranges are divided into blocks and repartitioned before being exploded, so a header with
    extreme counts cannot produce an oversized row or a skewed task.
    """
    type_specs = [
        F.struct(
            F.lit(id_template).alias("id"),
            F.lit(name_template).alias("name"),
            count.alias("count"),
        )
        for id_template, name_template, count in _split_type_counts()
    ]
    block_starts = F.sequence(F.lit(1), "count", F.lit(_TYPES_PER_BLOCK))
    split_indices = F.sequence(
        "first", F.least(F.col("first") + _TYPES_PER_BLOCK - 1, "count")
    )
    return (
        headers.select("race_id", F.inline(F.array(*type_specs)))
        .filter(F.col("count") > 0)
        .withColumn("first", F.explode(block_starts))
        .repartition(shuffle_partitions(headers.sparkSession), "race_id", "id", "first")
        .withColumn("number", F.explode(split_indices))
        .select(
            "race_id",
            F.printf("id", "number").alias("type_id"),
            F.printf("name", "number").alias("type_name"),
        )
    )


def _split_type_counts() -> list[tuple[str, str, Column]]:
    """Return each `SPLIT_TYPES` entry with its expected count, given `legs` and `shootings`."""
    legs = F.col("legs").cast("long")
    shootings = F.col("shootings").cast("long")
    skiers = F.greatest(legs, F.lit(1))
    counts = {
        "race": F.lit(1).cast("long"),
        "leg": legs,
        "lap": (shootings + 1) * skiers,
        "shooting": shootings * skiers,
    }
    return [
        (*split_type, counts[unit])
        for unit, types in SPLIT_TYPES.items()
        for split_type in types
    ]


def race_observations(responses: DataFrame) -> DataFrame:
    """Extract each race's status and start time from every valid race list, including duplicates.

    Unlike in the stored tables, null or missing fields remain null.
    """
    record_schema = schemas.record_schema("RaceId StatusId StartTime")
    exploded_records = F.posexplode(feed.COMPETITIONS.record_list(record_schema)).alias(
        "position", "record"
    )
    return (
        feed.filter_valid_responses(responses, feed.COMPETITIONS)
        .select("payload_id", "fetched_at", exploded_records)
        .select(
            F.col("record.RaceId").alias("race_id"),
            "fetched_at",
            "payload_id",
            "position",
            parse_int("record.StatusId", "bigint").alias("status_id"),
            F.col("record.StartTime").alias("start_time"),
        )
        .filter(F.col("race_id").isNotNull())
    )


def to_stored_strings(df: DataFrame, null_token: str = FEED_NULL_TOKEN) -> DataFrame:
    """Convert every column to the string format used by the stored tables."""

    def format_column(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, BooleanType):
            formatted = F.initcap(value.cast("string"))
        elif isinstance(field.dataType, TimestampType):
            formatted = format_load_timestamp(value)
        else:
            formatted = value.cast("string")
        return F.when(value.isNull(), null_token).otherwise(formatted).alias(field.name)

    return df.select(*(format_column(field) for field in df.schema))


def _select_stored_columns(
    df: DataFrame, table_schema: StructType, *extra_columns: str
) -> DataFrame:
    optional_columns = [name for name in df.columns if name == schemas.EXTRA_FIELDS]
    return df.select(*table_schema.names, *optional_columns, *extra_columns)


def _updated_at() -> Column:
    return format_load_timestamp("fetched_at").alias("updated_at")
