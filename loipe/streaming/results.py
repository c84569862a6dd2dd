"""Streaming jobs that maintain live tables from each race's latest result list."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loipe.codes import INDIVIDUAL_DISCIPLINES
from loipe.files import JsonStateFile
from loipe.functions.points import WORLD_CUP, cup_points
from loipe.functions.seasons import season_of_id
from loipe.functions.text import place
from loipe.operators.joins import null_safe_join, union_by_name, semi_join, anti_join
from loipe.plans.refresh import record_rejected
from loipe.scratch import materialise
from loipe.session import run_concurrently
from loipe.sources import feed, ingest, schemas
from loipe.sources.keyed import Layout
from loipe.streaming.runner import Streams

LIVE_RESULTS = "live_results"
LIVE_STANDINGS = "live_standings"

_SCORING_FIELDS = schemas.record_schema("IBUId IsTeam Rank")
_BY_ATHLETE_IN_SEASON = Layout(
    "ibu_id", lambda key: F.col("season_id"), within=("season_id",)
)


def upsert_results(streams: Streams) -> StreamingQuery:
    """Upsert each race's latest valid result list, with its `payload_id`, into `live_results`."""

    def upsert_batch(responses: DataFrame) -> None:
        results = ingest.result_rows(responses, "payload_id")
        streams.warehouse.table(LIVE_RESULTS).replace(responses, results)

    return _stream_latest_results(streams, LIVE_RESULTS, upsert_batch)


def live_standings(streams: Streams) -> StreamingQuery:
    """Maintain each athlete's cup total in `live_standings`, retracting points on corrections.

    Scores are also stored per race. Each micro-batch subtracts its races' old scores from the totals
    and adds the new ones, reading only the partitions for those races and athletes. Replaying an
    interrupted batch this way would double-count, so its totals are recomputed from the season's
    scores. Totals are written first, while the old scores still show who was removed from a list.
    """
    season = season_of_id("race_id").alias("season_id")

    def to_deltas(scores: DataFrame, sign: int = 1) -> DataFrame:
        starts = F.lit(sign).alias("starts")
        points = (sign * F.col("points")).alias("points")
        return scores.select(season, "cat_id", "ibu_id", starts, points)

    def upsert_batch(responses: DataFrame) -> None:
        standings_table = streams.warehouse.table(LIVE_STANDINGS, _BY_ATHLETE_IN_SEASON)
        scores_table = streams.warehouse.table(f"{LIVE_STANDINGS}_scores")
        in_progress_marker = JsonStateFile.about(
            responses.sparkSession, streams.warehouse.path, f"{LIVE_STANDINGS}.batch"
        )
        new_scores = materialise(_race_scores(responses))
        old_scores = (
            scores_table.read_keys(responses)
            if scores_table.exists()
            else new_scores.limit(0)
        )
        athletes = materialise(
            union_by_name([new_scores, old_scores]).select(season, "ibu_id").distinct()
        )
        contributions = [to_deltas(new_scores)]
        if scores_table.exists() and in_progress_marker.read():
            # Collects only one row per season in the batch.
            seasons = [
                row.season_id for row in responses.select(season).distinct().collect()
            ]
            unchanged_scores = anti_join(
                scores_table.read_seasons(seasons), responses.select("race_id")
            )
            contributions += [semi_join(to_deltas(unchanged_scores), athletes)]
        elif scores_table.exists():
            contributions += [
                standings_table.read_keys(athletes),
                to_deltas(old_scores, sign=-1),
            ]
        totals = (
            union_by_name(contributions)
            .groupBy("season_id", "cat_id", "ibu_id")
            .agg(*(F.sum(name).alias(name) for name in ("starts", "points")))
        )
        in_progress_marker.write(started=True)
        standings_table.replace(athletes, totals.filter("starts > 0"))
        scores_table.replace(responses, new_scores)
        in_progress_marker.clear()

    return _stream_latest_results(streams, LIVE_STANDINGS, upsert_batch)


def _race_scores(responses: DataFrame) -> DataFrame:
    """Compute points per athlete and individual race from the selected result responses."""
    return (
        responses.filter(F.col("header.DisciplineId").isin(*INDIVIDUAL_DISCIPLINES))
        .select(
            "race_id",
            F.col("header.catId").alias("cat_id"),
            F.col("header.DisciplineId").alias("discipline_id"),
            F.inline(feed.RESULTS.record_list(_SCORING_FIELDS)),
        )
        .filter((F.col("IsTeam") == "false") & F.col("IBUId").isNotNull())
        .groupBy("race_id", "cat_id", "discipline_id", F.col("IBUId").alias("ibu_id"))
        .agg(F.min(place("Rank")).alias("rank"))
        .select("race_id", "cat_id", "ibu_id", cup_points(WORLD_CUP).alias("points"))
    )


def _stream_latest_results(
    streams: Streams, name: str, write_batch: Callable[[DataFrame], None]
) -> StreamingQuery:
    """Call `write_batch` with the responses that are newer than their race's stored version.

    Versions are tracked in a separate table because an empty result list produces no output rows.
    That table is written last, so an interrupted batch is still treated as new when replayed.
    """
    version = F.struct("fetched_at", "payload_id")

    def write_if_newer(responses: DataFrame) -> None:
        versions_table = streams.warehouse.table(f"{name}_versions")
        if versions_table.exists():
            joined = null_safe_join(
                responses, versions_table.read_keys(responses), ["race_id"], "left"
            )
            is_newer = F.col("version").isNull() | (version > F.col("version"))
            responses = materialise(joined.filter(is_newer).drop("version"))
        write_batch(responses)
        versions_table.replace(
            responses, responses.select("race_id", version.alias("version"))
        )

    def process_batch(batch_df: DataFrame) -> None:
        selection = feed.select_latest_responses(batch_df, feed.RESULTS)
        run_concurrently(
            batch_df.sparkSession,
            partial(write_if_newer, selection.chosen),
            partial(
                record_rejected,
                streams.warehouse,
                selection.rejected,
                f"{name}_rejected",
            ),
        )

    return streams.start(name, streams.responses(feed.RESULTS), process_batch)
