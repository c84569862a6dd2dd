"""Manual and occasional maintenance jobs: archive reloads, result history and compaction."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.functions.seasons import season_of_id
from loipe.operators.joins import anti_join
from loipe.scratch import materialise
from loipe.session import run_concurrently
from loipe.sources import archive, feed, schemas
from loipe.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HISTORY_TABLE = "result_history"


def reload_archive_files(folder: str, warehouse: Warehouse) -> None:
    """Overwrite the three archive tables from the CSV files in a folder.

    The tables load independently. If a kind has no file, the job raises FileNotFoundError, but
    that table is left unchanged and the others are still loaded.
    """
    _reload_archive(warehouse, partial(archive.read_files, warehouse.spark, folder))


def reload_archive_lines(
    lines: DataFrame, warehouse: Warehouse, kinds: Collection[str] = archive.KINDS
) -> None:
    """Overwrite the archive tables from landed CSV lines; an empty kind counts as a missing file."""

    def parse_landed_lines(kind: str) -> DataFrame:
        if lines.filter(F.col("kind") == kind).isEmpty():
            raise FileNotFoundError(f"No archive file of {kind} has landed.")
        return archive.parse_lines(lines, kind).drop("file_name", "line_no")

    _reload_archive(warehouse, parse_landed_lines, kinds)


def _reload_archive(
    warehouse: Warehouse,
    read_source: Callable[[str], DataFrame],
    kinds: Collection[str] = archive.KINDS,
) -> None:
    def reload_table(kind: str) -> None:
        warehouse.table(archive.table_name(kind)).overwrite(read_source(kind))

    run_concurrently(warehouse.spark, *(partial(reload_table, kind) for kind in kinds))


def build_history_rows(responses: DataFrame) -> DataFrame:
    """Deduplicate the result responses and return one row per record of each valid response."""
    valid_responses = feed.filter_valid_responses(
        feed.deduplicate_responses(responses), feed.RESULTS
    )
    records = feed.records(
        valid_responses, feed.RESULTS, "payload_id", "fetched_at", "race_id"
    )
    return records.select(
        "payload_id", "record_no", "fetched_at", *schemas.RESULTS.names
    )


def append_result_history(responses: DataFrame, warehouse: Warehouse) -> int:
    """Append new result responses to the history table and return the number of rows added.

    The append is idempotent: responses already in the history are filtered out by `payload_id`
    before any body is parsed.
    """
    history = warehouse.table(HISTORY_TABLE)
    if history.exists():
        existing_ids = (
            history.read().filter(F.col("record_no") == 1).select("payload_id")
        )
        responses = anti_join(responses, existing_ids)
    new_rows = build_history_rows(responses)
    appended_count = history.append(new_rows)
    if not history.exists():
        history.overwrite(new_rows.limit(0))
    log.info("Appended %d rows to %s.", appended_count, history.path)
    return appended_count


def compact_results(warehouse: Warehouse) -> DataFrame:
    """Drop exact duplicates from the stored results; return per-season counts before and after."""
    table = warehouse.table("raw_results")
    season = season_of_id("race_id").alias("season_id")
    counts_before = materialise(
        table.read().groupBy(season).agg(F.count("*").alias("rows_before"))
    )
    # Deduplicate with `groupBy` because `distinct` does not support the extra fields map column.
    table.rewrite(lambda df: df.groupBy(*df.columns).count().drop("count"))
    counts_after = (
        table.read()
        .groupBy(season)
        .agg(
            F.count("*").alias("rows_after"), F.count_distinct("race_id").alias("races")
        )
    )
    return counts_before.join(counts_after, "season_id")
