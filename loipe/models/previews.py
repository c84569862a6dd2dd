"""Previews of individual model transformations, for tracing an unexpected value to its rule.

Most return each distinct source value with its transformed value and row count.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loipe.functions import durations, labels, seasons
from loipe.functions.instants import parse_timestamp, utc_date
from loipe.models import bronze, marts
from loipe.models.bronze import ARCHIVE, FEED, CastSpec
from loipe.models.catalog import Models
from loipe.operators.joins import union_by_name
from loipe.sources.warehouse import Dataset

# Integer columns that describe a venue or a start position rather than an outcome.
_SETTINGS = ("altitude", "level", "utc_offset", "start_row", "start_lane")


def typed_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed events from the feed."""
    return bronze.typed_events(Dataset(spark, data_dir).read("raw_events"), FEED)


def typed_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed events from the archive."""
    return bronze.typed_events(Dataset(spark, data_dir).read("archive_events"), ARCHIVE)


def typed_feed_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed races from the feed."""
    return bronze.typed_competitions(
        Dataset(spark, data_dir).read("raw_competitions"), FEED
    )


def typed_archive_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed races from the archive."""
    return bronze.typed_competitions(
        Dataset(spark, data_dir).read("archive_competitions"), ARCHIVE
    )


def typed_feed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed results from the feed."""
    return bronze.typed_results(Dataset(spark, data_dir).read("raw_results"), FEED)


def typed_archive_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed results from the archive."""
    return bronze.typed_results(
        Dataset(spark, data_dir).read("archive_results"), ARCHIVE
    )


def cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview null token replacement in string columns."""
    return _preview_casts(Dataset(spark, data_dir), ["string"])


def required_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casts of integer columns that should always parse."""
    return _preview_integer_casts(
        spark, data_dir, lambda spec, name: name in spec.required
    )


def setting_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casts of integer columns that describe a venue or a start position."""
    return _preview_integer_casts(spark, data_dir, lambda spec, name: name in _SETTINGS)


def optional_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casts of integer columns that are often missing, such as ranks and points."""
    return _preview_integer_casts(
        spark, data_dir, lambda spec, name: name not in spec.required + _SETTINGS
    )


def decoded_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casts of boolean columns."""
    return _preview_casts(Dataset(spark, data_dir), ["boolean"])


def parsed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casts of timestamp columns."""
    return _preview_casts(Dataset(spark, data_dir), ["timestamp"])


def finish_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each finish time to seconds, both with the mart defaults and with hours enabled."""
    return _evaluate_distinct_values(
        Models.at(spark, data_dir).stored_results.select("total_time"),
        seconds=durations.parse_finish_seconds("total_time"),
        seconds_with_hours=durations.parse_finish_seconds("total_time", hours=True),
    )


def gap_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each gap to seconds, both with the mart defaults and with hours enabled."""
    return _evaluate_distinct_values(
        Models.at(spark, data_dir).stored_results.select("behind"),
        seconds=durations.gap_seconds("behind"),
        seconds_with_hours=durations.gap_seconds("behind", hours=True),
    )


def displayed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each gap as it appears in the marts."""
    gaps = Models.at(spark, data_dir).stored_results.select("behind")
    return _evaluate_distinct_values(
        gaps, shown=durations.format_duration(durations.gap_seconds("behind"))
    )


def archive_trimesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimester derived from each archive event's start date."""
    return typed_archive_events(spark, data_dir).select(
        "event_id", "start_date", "trimester"
    )


def race_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date and year of each start time, as used by the race-day jobs."""
    race_date = utc_date(parse_timestamp("start_time"))
    start_times = Models.at(spark, data_dir).stored_competitions.select("start_time")
    return _evaluate_distinct_values(start_times, day=race_date, year=F.year(race_date))


def seasons_of_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season derived from each start time alongside the race's stored season."""
    races = Models.at(spark, data_dir).stored_competitions.select(
        "start_time", "season_id"
    )
    return _evaluate_distinct_values(
        races, derived_season=seasons.season_of_instant(parse_timestamp("start_time"))
    )


def seasons_of_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event start year to the ID of the season that starts in that year."""
    year = F.year(utc_date("start_date")).alias("start_year")
    years = Models.at(spark, data_dir).bronze_events.select(year)
    return _evaluate_distinct_values(
        years, derived_season=seasons.season_of_year("start_year")
    )


def seasons_of_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season extracted from each event ID alongside the event's stored season."""
    events = Models.at(spark, data_dir).stored_events.select("event_id", "season_id")
    return _evaluate_distinct_values(
        events, derived_season=seasons.season_of_id("event_id")
    )


def major_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Olympic and championship flags for each event title."""
    titles = _evaluate_distinct_values(
        Models.at(spark, data_dir).stored_events.select("description")
    )
    return titles.select("*", *labels.major_games_flags("description"))


def gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender label for each category code."""
    categories = Models.at(spark, data_dir).stored_competitions.select("cat_id")
    return _evaluate_distinct_values(categories, gender=labels.gender("cat_id"))


def race_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race type for each discipline and category. Unknown codes default to relay."""
    race_codes = Models.at(spark, data_dir).stored_competitions.select(
        "discipline_id", "cat_id"
    )
    return _evaluate_distinct_values(
        race_codes, race_type=labels.race_type("discipline_id", "cat_id")
    )


def competitions_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each race to every distinct version of its event, as when building stages."""
    models = Models.at(spark, data_dir)
    races = models.bronze_competitions.select(
        "race_id", "season_id", "event_id", "location"
    )
    return marts.join_events(races, models.bronze_events)


def stage_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's sequence number within its season."""
    stages = Models.at(spark, data_dir).mart_stages
    return stages.select(
        "season_id", "stage_num", "event_id", "location", "start_stage"
    )


def stage_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's status: planned, current or finished."""
    stages = Models.at(spark, data_dir).mart_stages
    return stages.select("season_id", "event_id", "location", "stage_status")


def season_host_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of host countries per season."""
    return Models.at(spark, data_dir).mart_seasons.select(
        "season_id", "count_countries"
    )


def season_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Olympic and championship flags for each season."""
    flag_columns = ("is_olympic_season", "is_championship_season")
    return Models.at(spark, data_dir).mart_seasons.select("season_id", *flag_columns)


def _evaluate_distinct_values(df: DataFrame, **exprs: Column) -> DataFrame:
    return (
        df.groupBy(*df.columns).agg(F.count("*").alias("row_count")).withColumns(exprs)
    )


def _preview_integer_casts(
    spark: SparkSession, data_dir: str, is_wanted: Callable[[CastSpec, str], bool]
) -> DataFrame:
    return _preview_casts(
        Dataset(spark, data_dir), ["tinyint", "int", "bigint"], is_wanted
    )


def _preview_casts(
    tables: Dataset,
    target_types: Collection[str],
    is_wanted: Callable[[CastSpec, str], bool] = lambda spec, name: True,
) -> DataFrame:
    """Return the `stored` and `typed` values of columns that a rule casts to `target_types`."""
    previews = []
    for spec in bronze.CAST_SPECS:
        for origin in bronze.DATA_SOURCES:
            stored, rules = tables.read(spec.table(origin)), bronze.column_rules(
                spec, origin
            )
            structs = [
                F.struct(
                    F.lit(name).alias("name"), F.col(name).alias("text"), rules[name]
                )
                for name, data_type in stored.withColumns(rules).dtypes
                if name in rules and data_type in target_types and is_wanted(spec, name)
            ]
            if structs:
                unpivoted = stored.select(
                    F.lit(spec.table(origin)), F.inline(F.array(*structs))
                )
                previews.append(
                    unpivoted.toDF("table_name", "column_name", "stored", "typed")
                )
    return _evaluate_distinct_values(union_by_name(previews))
