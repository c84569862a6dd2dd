"""Feed requests still pending for the downloader, which is not part of this library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.operators.joins import union_by_name, semi_join, anti_join
from loipe.plans import worklists
from loipe.scratch import materialise
from loipe.sources import feed
from loipe.sources.warehouse import Dataset


def pending(landing: Dataset, stored: Dataset) -> DataFrame:
    """Return requests that would fill a gap in the stored tables and have no valid response yet.

    Gaps are events without races, finished races without results and missing split types. Each
    request includes its `failures` count and `last_failure` timestamp for retry backoff.
    """
    races = stored.read("raw_competitions")
    gaps = {
        feed.COMPETITIONS: worklists.events_without_races(
            stored.read("raw_events"), races
        ),
        feed.RESULTS: worklists.races_without_results(
            races, stored.read("raw_results")
        ),
        feed.SPLITS: anti_join(
            worklists.expected_splits(races),
            stored.read("raw_splits").select(*feed.SPLITS.keys).distinct(),
        ),
    }
    return union_by_name(
        _find_pending_requests(
            missing_keys, landing.read(endpoint.landed_table), endpoint
        )
        for endpoint, missing_keys in gaps.items()
    ).select("source", "request_key", "type_id", "failures", "last_failure")


def _find_pending_requests(
    missing_keys: DataFrame, responses: DataFrame, endpoint: feed.Endpoint
) -> DataFrame:
    key_columns = list(endpoint.keys)
    missing_keys = materialise(missing_keys.select(key_columns))
    attempts = (
        feed.validate_responses(semi_join(responses, missing_keys), endpoint)
        .groupBy(key_columns)
        .agg(
            F.bool_or(F.isnull("reason")).alias("is_answered"),
            F.count_distinct("payload_id").alias("failures"),
            F.max("fetched_at").alias("last_failure"),
        )
    )
    return (
        missing_keys.join(attempts, key_columns, "left")
        .fillna({"is_answered": False, "failures": 0})
        .filter(~F.col("is_answered"))
        .withColumnRenamed(key_columns[0], "request_key")
        .withColumn("source", F.lit(endpoint.landed_table))
    )
