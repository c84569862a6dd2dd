"""Retention jobs that move expired responses and withdrawn races out of the working tables.

Both jobs write to the destination idempotently before deleting from the source, so rerunning
after an interruption neither loses nor duplicates rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.functions.instants import as_utc
from loipe.functions.seasons import season_of_instant
from loipe.operators.joins import null_safe_join, union_by_name, anti_join
from loipe.scratch import materialise
from loipe.session import run_concurrently
from loipe.sources import feed
from loipe.sources.keyed import Layout
from loipe.sources.warehouse import Warehouse

# Tables to check for orphans, in processing order, mapped to their possible parent tables.
PARENT_TABLES = {
    "raw_competitions": ("raw_events", "archive_events"),
    "raw_results": ("raw_competitions", "archive_competitions"),
    "raw_splits": ("raw_competitions", "archive_competitions"),
}

_RESPONSE_LAYOUT = Layout("payload_id", lambda key: season_of_instant("fetched_at"))


def cold_table_name(landed_table: str) -> str:
    """Return the name of the cold storage table for a landing table."""
    return f"cold_{landed_table}"


def swept_table_name(stored_table: str) -> str:
    """Return the table name for a stored table's withdrawn rows, tagged per run by `sweep_id`."""
    return f"swept_{stored_table}"


def retire_responses(
    landing: Warehouse, cold: Warehouse, as_of: datetime, keep_days: int = 30
) -> DataFrame:
    """Move responses older than `keep_days` to `cold`, unless a refresh would still load them.

    Afterwards every response is stored exactly once. Returns all responses, read back from the
    tables, each with its `state`: 'current' if a refresh would load it, 'recent' or 'retired'.
    """
    cutoff = as_utc(as_of) - timedelta(days=keep_days)
    jobs = (
        partial(_move_to_cold_storage, landing, cold, cutoff, endpoint)
        for endpoint in feed.ENDPOINTS
    )
    return union_by_name(run_concurrently(landing.spark, *jobs))


def _move_to_cold_storage(
    landing: Warehouse, cold: Warehouse, cutoff: datetime, endpoint: feed.Endpoint
) -> DataFrame:
    name = endpoint.landed_table
    landing_table = landing.table(name, _RESPONSE_LAYOUT)
    cold_table = cold.table(cold_table_name(name), _RESPONSE_LAYOUT)
    landing_table.refuse_if_foreign()
    responses = landing.read(name)
    current_ids = feed.select_latest_responses(
        responses, endpoint, with_bodies=False
    ).chosen.select("payload_id")
    expired = anti_join(responses.filter(F.col("fetched_at") < cutoff), current_ids)
    expired = materialise(expired.dropDuplicates(["payload_id"]))
    cold_table.append_new(expired, [])
    moved_ids = expired.select("payload_id")
    landing_table.rewrite(
        lambda df: anti_join(df, moved_ids).dropDuplicates(["payload_id"])
    )

    states = current_ids.withColumn("state", F.lit("current"))
    report_dfs = [
        null_safe_join(landing_table.read(), states, ["payload_id"], "left").fillna(
            "recent", "state"
        )
    ]
    if cold_table.exists():
        report_dfs.append(cold_table.read().withColumn("state", F.lit("retired")))
    body_bytes = (
        F.ifnull(F.octet_length("body"), F.lit(0)).cast("long").alias("body_bytes")
    )
    source = F.lit(name).alias("source")
    return union_by_name(report_dfs).select(
        source, "payload_id", "fetched_at", "state", body_bytes
    )


def sweep_withdrawn(warehouse: Warehouse) -> DataFrame:
    """Move races without an event, then results and splits without a race, to the swept tables.

    Returns `rows_kept` and this run's `rows_swept` per table and key, read back from the tables.
    An interrupted sweep resumes with its original id.
    """
    run_state = warehouse.note("sweep")
    if run_state.read() is None:
        run_state.write(sweep_id=uuid4().hex)
    sweep_table = partial(_sweep_orphans, warehouse, run_state.read()["sweep_id"])
    race_table, *child_tables = PARENT_TABLES
    counts = [
        sweep_table(race_table),
        *run_concurrently(
            warehouse.spark, *(partial(sweep_table, name) for name in child_tables)
        ),
    ]
    run_state.clear()
    return union_by_name(counts)


def _sweep_orphans(warehouse: Warehouse, sweep_id: str, name: str) -> DataFrame:
    table = warehouse.table(name)
    table.finish_pending()
    key, df = table.layout.key, warehouse.read(name)
    parent_keys = union_by_name(
        warehouse.read(parent).select(key) for parent in PARENT_TABLES[name]
    ).distinct()
    orphan_keys = materialise(
        df.select(key).distinct().join(parent_keys, key, "left_anti")
    )
    sweep_columns = {"sweep_id": F.lit(sweep_id)}
    swept_table = warehouse.table(
        swept_table_name(name), Layout(key, within=("sweep_id",))
    )
    orphan_rows = warehouse.read(name, orphan_keys)
    swept_table.replace(
        orphan_keys.withColumns(sweep_columns), orphan_rows.withColumns(sweep_columns)
    )
    table.replace(orphan_keys, df.limit(0))

    combined = union_by_name(
        [warehouse.read(name), swept_table.read().filter(F.col("sweep_id") == sweep_id)]
    )
    return combined.groupBy(
        F.lit(name).alias("table_name"), F.col(key).alias("key_value")
    ).agg(
        F.count_if(F.isnull("sweep_id")).alias("rows_kept"),
        F.count("sweep_id").alias("rows_swept"),
    )
