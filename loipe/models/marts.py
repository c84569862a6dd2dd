"""The four marts: seasons, stages, races, and results with cup points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loipe.codes import FINISHED, INDIVIDUAL_DISCIPLINES, PLANNED
from loipe.functions import labels
from loipe.functions.instants import utc_date
from loipe.functions.points import NATIONS_CUP, WORLD_CUP, Cup, cup_points
from loipe.functions.text import contains_ignore_case
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join
from loipe.scratch import materialise
from loipe.session import slice_rows

# These columns identify a stage within a season and break ties on start time.
_STAGE_KEYS = ("event_id", "location", "event_name", "nat", "nat_long")
# Sort order for numbering results. It is deterministic except between duplicates of one entrant.
_RESULT_SORT_COLUMNS = (
    "rank result_order ibu_id discipline_id stage_num race_start_time".split()
)


def seasons(
    events: DataFrame, championship_word: str = labels.SEASON_CHAMPIONSHIP_KEYWORD
) -> DataFrame:
    """Aggregate events by season: date range, event and host counts, and major games flags."""
    return events.groupBy("season_id").agg(
        F.min("start_date").alias("start_season"),
        F.max("end_date").alias("end_season"),
        F.count("*").alias("count_events"),
        F.count_distinct("nat").alias("count_countries"),
        F.bool_or(contains_ignore_case("description", labels.OLYMPIC_KEYWORD)).alias(
            "is_olympic_season"
        ),
        F.bool_or(contains_ignore_case("description", championship_word)).alias(
            "is_championship_season"
        ),
        F.year(utc_date(F.min("start_date"))).alias("start_year_season"),
        F.year(utc_date(F.max("end_date"))).alias("end_year_season"),
    )


def join_events(races: DataFrame, events: DataFrame) -> DataFrame:
    """Join races to events to add `event_name`, `nat` and `nat_long`, dropping unmatched races.

    Events are deduplicated to avoid join fan-out; `event_rows` holds the original row count.
    """
    distinct_events = events.groupBy(
        "event_id", F.col("description").alias("event_name"), "nat", "nat_long"
    ).agg(F.count("*").alias("event_rows"))
    return null_safe_join(
        races, distinct_events.filter(F.col("event_id").isNotNull()), ["event_id"]
    )


def stages(competitions: DataFrame, events: DataFrame) -> DataFrame:
    """Build one numbered stage per season, event and location.

    Both sides are aggregated before the join, so duplicates multiply counts without adding rows.
    """
    min_status = F.min("status_id")
    max_status = F.max("status_id")
    status = (
        F.when((min_status > PLANNED) & (max_status == FINISHED), "finished")
        .when((min_status == PLANNED) & (max_status == PLANNED), "planned")
        .otherwise("current")
    )
    venues = competitions.groupBy("season_id", "event_id", "location").agg(
        F.min("start_time").alias("start_stage"),
        F.max("start_time").alias("end_stage"),
        F.count("*").alias("race_rows"),
        status.alias("stage_status"),
    )
    sort_order = (F.asc_nulls_last(name) for name in ("start_stage", *_STAGE_KEYS))
    by_season = SkewAwareGroups.of(
        materialise(join_events(venues, events)), "season_id"
    )
    return (
        by_season.row_number("stage_num", *sort_order)
        .rows()
        .select(
            "season_id",
            F.col("stage_num").cast("int"),
            "event_id",
            "event_name",
            "nat",
            "nat_long",
            "location",
            "start_stage",
            "end_stage",
            (F.col("race_rows") * F.col("event_rows")).alias("count_races"),
            *labels.major_games_flags("event_name"),
            "stage_status",
        )
    )


def races(
    competitions: DataFrame, stage_mart: DataFrame, match_location: bool = False
) -> DataFrame:
    """Enrich races with their stage number, stage flags and display labels.

    A race joins to every stage of its event, so an event with two locations yields two rows per
    race. Set `match_location` to add the location to the join keys and prevent this.
    """
    join_keys = ["season_id", "event_id", *(["location"] if match_location else [])]
    stage_details = stage_mart.dropna(subset=["season_id", "event_id"]).select(
        *join_keys, "stage_num", "is_olympic_games", "is_world_championship"
    )
    return null_safe_join(competitions, stage_details, join_keys).select(
        "race_id",
        "status_text",
        "cat_id",
        "discipline_id",
        "start_time",
        "description",
        "short_description",
        "start_mode",
        "nr_shootings",
        "shooting_positions",
        "stage_num",
        "location",
        "is_olympic_games",
        "is_world_championship",
        "season_id",
        labels.gender("cat_id").alias("gender"),
        labels.race_type("discipline_id", "cat_id").alias("race_type"),
    )


def join_races(results: DataFrame, race_mart: DataFrame, *extra_keys: str) -> DataFrame:
    """Join typed results to all matching race rows, dropping unmatched results.

    Uses a plain equi-join so that row numbering within a race can reuse the join's shuffle.
    """
    join_keys = ["race_id", *extra_keys]
    race_details = race_mart.withColumnRenamed("start_time", "race_start_time")
    race_columns = [name for name in race_details.columns if name not in join_keys]
    return results.join(race_details, join_keys).select(*results.columns, *race_columns)


def with_team_numbers(
    results: DataFrame, race_mart: DataFrame, lazy: bool = False
) -> DataFrame:
    """Apply `join_races` and add `athlete_team_num`, the rank within race and nationality.

    The value is 1 for unranked results and non-individual disciplines.

    Results are split into rank buckets (`band`): one for a typical race, many for an open race.
    The join and per-bucket row numbering share a single shuffle, and each row number is offset by
    the nation's ranked results in earlier buckets. Unranked results sort last in any bucket, so
    they are distributed by `result_order`.

    Bucket counts are computed eagerly by default. If `lazy`, they come from an outer join that
    Spark prunes unless `athlete_team_num` is read, and buckets are never split further, regardless
    of how many results tie on rank.
    """
    position = F.coalesce("rank", "result_order", F.lit(0))
    bucketed = results.withColumn(
        "band", F.floor(position / slice_rows(results.sparkSession))
    )
    counts = _rank_bucket_counts(bucketed, race_mart)
    keys = ["race_id", "band"]
    if lazy:
        joined = join_races(bucketed, race_mart)
        joined = joined.join(counts, keys, "left").select(*joined.columns, "ahead")
        groups = SkewAwareGroups.known_small(joined, *keys, "nationality")
    else:
        counts = materialise(null_safe_join(race_mart, counts, ["race_id"]))
        joined = join_races(bucketed, counts.drop("count"), "band")
        # Only an extreme number of ties can make a bucket too large for one task.
        groups = SkewAwareGroups.of(
            joined, *keys, "nationality", sizes=counts.select(*keys, "count")
        )
    rank_offset = F.ifnull(F.try_element_at("ahead", _nation_key()), F.lit(0))
    numbered = groups.apply(lambda df: df.withColumn("ahead", rank_offset)).row_number(
        "in_band", *map(F.asc_nulls_last, _RESULT_SORT_COLUMNS)
    )
    is_eligible = (
        F.col("discipline_id").isin(*INDIVIDUAL_DISCIPLINES) & F.col("rank").isNotNull()
    )
    team_num = F.when(
        is_eligible, (F.col("ahead") + F.col("in_band")).cast("int")
    ).otherwise(1)
    return (
        numbered.rows()
        .withColumn("athlete_team_num", team_num)
        .drop("band", "ahead", "in_band")
    )


def _rank_bucket_counts(bucketed: DataFrame, race_mart: DataFrame) -> DataFrame:
    """Compute the mart row `count` and per-nation rank offsets (`ahead`) by race and bucket."""
    race_row_counts = race_mart.groupBy("race_id").agg(F.count("*").alias("versions"))
    # Each window partition has one row per bucket, and the map one entry per nation in a bucket.
    cumulative_window = Window.partitionBy("race_id", "nation").orderBy("band")
    map_entry = F.when(
        F.col("ahead") > 0, F.struct("nation", F.col("ahead") * F.col("versions"))
    )
    return (
        bucketed.groupBy("race_id", "band", _nation_key().alias("nation"))
        .agg(F.count("*").alias("entrants"), F.count("rank").alias("ranked"))
        .repartition("race_id")
        .withColumn("ahead", F.sum("ranked").over(cumulative_window) - F.col("ranked"))
        .join(race_row_counts, "race_id")
        .groupBy("race_id", "band")
        .agg(
            F.sum(F.col("entrants") * F.col("versions")).alias("count"),
            F.map_from_entries(F.collect_list(map_entry)).alias("ahead"),
        )
    )


def _nation_key() -> Column:
    """Encode nationality as a non-null string, since map keys cannot be null."""
    return F.concat_ws("=", F.lit(""), "nationality")


def with_points(
    results: DataFrame, world_cup: Cup = WORLD_CUP, nations_cup: Cup = NATIONS_CUP
) -> DataFrame:
    """Add cup points as `new_wc` and `new_nc`, using the same scales for all seasons."""
    return results.withColumns(
        {"new_wc": cup_points(world_cup), "new_nc": cup_points(nations_cup)}
    )
