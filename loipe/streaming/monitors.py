"""Streaming feed monitors: race status, feed health, result latency and split loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loipe.codes import FINISHED
from loipe.functions.instants import MICROS_PER_SECOND, floor_timestamp
from loipe.functions.seasons import season_of_instant
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join, union_by_name
from loipe.operators.scans import count_before, last_non_null_before
from loipe.scratch import materialise
from loipe.session import run_concurrently
from loipe.sources import feed, ingest
from loipe.sources.keyed import BY_RACE, Layout
from loipe.streaming.runner import Streams

RACE_STATUS = "race_status"
FEED_HEALTH = "feed_health"
RESULT_LATENCY = "result_latency"
SPLIT_LOADS = "split_loads"

_BY_HOUR = Layout("hour_start", season_of_instant)


def race_status(streams: Streams) -> StreamingQuery:
    """Maintain `race_status`: each race's latest status and when it was first seen as finished.

    Min and max are unaffected by ordering or duplicates, so each micro-batch is merged directly
    with the stored rows for its races and the stream is stateless.
    """

    def aggregate_by_race(df: DataFrame) -> DataFrame:
        return df.groupBy("race_id").agg(
            F.max("latest").alias("latest"),
            *(F.min(name).alias(name) for name in ("first_seen", "first_finished")),
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        state_table = streams.warehouse.table(f"{RACE_STATUS}_sightings")
        races = materialise(aggregate_by_race(batch_df))
        if state_table.exists():
            races = materialise(
                aggregate_by_race(union_by_name([races, state_table.read_keys(races)]))
            )
        last_seen = F.col("latest.fetched_at").alias("last_seen")
        statuses = races.select(
            "race_id", "latest.status_id", "first_seen", last_seen, "first_finished"
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(state_table.replace, races, races),
            partial(streams.warehouse.table(RACE_STATUS).replace, races, statuses),
        )

    observations = ingest.race_observations(
        streams.responses(feed.COMPETITIONS)
    ).select(
        "race_id",
        F.struct("fetched_at", "payload_id", "position", "status_id").alias("latest"),
        F.col("fetched_at").alias("first_seen"),
        F.when(_has_finished_status(), F.col("fetched_at")).alias("first_finished"),
    )
    return streams.start(RACE_STATUS, observations, upsert_batch)


def feed_health(streams: Streams) -> StreamingQuery:
    """Maintain `feed_health`: total responses, invalid responses and bytes per endpoint and hour.

    Only each body's validation result and size are kept. Hours that receive data are recomputed.
    """
    response_metrics = union_by_name(
        feed.validate_responses(streams.responses(endpoint), endpoint).select(
            F.lit(endpoint.landed_table).alias("source"),
            "payload_id",
            floor_timestamp("fetched_at", 3600).alias("hour_start"),
            "reason",
            F.ifnull(F.octet_length("body"), F.lit(0)).alias("bytes"),
        )
        for endpoint in feed.ENDPOINTS
    )

    def aggregate_by_hour(responses: DataFrame) -> DataFrame:
        return responses.groupBy("source", "hour_start").agg(
            F.count("*").alias("responses"),
            F.count("reason").alias("bad_responses"),
            F.sum("bytes").alias("body_bytes"),
        )

    return _start_summary_stream(
        streams,
        FEED_HEALTH,
        _BY_HOUR,
        response_metrics,
        ["source", "payload_id"],
        aggregate_by_hour,
    )


def result_latency(streams: Streams, wait_seconds: int = 24 * 3600) -> StreamingQuery:
    """Maintain `result_latency`: the delay from each race's observed finish to its first results.

    A late race list can move the finish time to before results that were previously excluded, so
    all result observations are retained and a race is rejoined whenever either side gets new data.
    """
    race_observations = ingest.race_observations(streams.responses(feed.COMPETITIONS))
    results = feed.filter_valid_responses(streams.responses(feed.RESULTS), feed.RESULTS)
    observations = union_by_name(
        df.select("race_id", "fetched_at", F.lit(observation_type).alias("seen"))
        for observation_type, df in (
            ("finish", race_observations.filter(_has_finished_status())),
            ("results", results.filter(F.col("record_count") > 0)),
        )
    )

    def compute_latency(history: DataFrame) -> DataFrame:
        finish_times = (
            history.filter(F.col("seen") == "finish")
            .groupBy("race_id")
            .agg(F.min("fetched_at").alias("finished_at"))
        )
        delay = (
            F.unix_micros("fetched_at") - F.unix_micros("finished_at")
        ) / MICROS_PER_SECOND
        is_result_in_window = (F.col("seen") == "results") & delay.between(
            0, wait_seconds
        )
        return (
            null_safe_join(history, finish_times, ["race_id"])
            .groupBy("race_id", "finished_at")
            .agg(
                F.min(F.when(is_result_in_window, F.col("fetched_at"))).alias(
                    "results_at"
                ),
                F.min(F.when(is_result_in_window, F.floor(delay))).alias(
                    "delay_seconds"
                ),
            )
        )

    return _start_summary_stream(
        streams,
        RESULT_LATENCY,
        BY_RACE,
        observations,
        ["fetched_at", "seen"],
        compute_latency,
    )


def split_loads(streams: Streams, pause_seconds: int = 600) -> StreamingQuery:
    """Maintain `split_loads`: each race's split responses, sessionised with a `pause_seconds` gap.

    A late response can merge two sessions, so a race's sessions are recomputed on new data.
    """

    def sessionise(responses: DataFrame) -> DataFrame:
        gap_micros = F.unix_micros("fetched_at") - F.unix_micros("previous")
        is_new_session = (gap_micros > pause_seconds * MICROS_PER_SECOND).eqNullSafe(
            True
        )
        ordered = SkewAwareGroups.of(responses, "race_id").scan(
            ["fetched_at", "payload_id"],
            {"previous": last_non_null_before("fetched_at")},
            {"opened": count_before(is_new_session)},
        )
        return (
            ordered.rows()
            .groupBy(
                "race_id", (F.col("opened") + is_new_session.cast("int")).alias("run")
            )
            .agg(
                F.min("fetched_at").alias("run_start"),
                F.max("fetched_at").alias("run_end"),
                F.count("*").alias("responses"),
                F.count_distinct("type_id").alias("split_types"),
            )
            .drop("run")
        )

    responses = streams.responses(feed.SPLITS).drop("body")
    return _start_summary_stream(
        streams, SPLIT_LOADS, BY_RACE, responses, ["payload_id"], sessionise
    )


def _start_summary_stream(
    streams: Streams,
    name: str,
    layout: Layout,
    stream_df: DataFrame,
    dedup_columns: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Log deduplicated records and recompute the summary for every key in each micro-batch.

    Without a watermark, streaming state would hold every record in memory indefinitely and send
    all records for a key to one task, so the log is stored in a table instead.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_records = materialise(batch_df.distinct())
        log_table = streams.warehouse.table(f"{name}_log", layout)
        is_first_batch = not log_table.exists()
        log_table.append_new(batch_records, dedup_columns)
        history = (
            batch_records if is_first_batch else log_table.read_keys(batch_records)
        )
        streams.warehouse.table(name, layout).replace(batch_records, summarise(history))

    return streams.start(name, stream_df, upsert_batch)


def _has_finished_status() -> Column:
    return F.col("status_id") == FINISHED
