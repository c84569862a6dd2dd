"""Load reports: the effect of a refresh on each key, based on row counts in the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loipe.operators.joins import union_by_name
from loipe.plans.refresh import Loads
from loipe.scratch import materialise
from loipe.sources.schemas import EXTRA_FIELDS
from loipe.sources.tables import empty_table
from loipe.sources.warehouse import STORED_LAYOUTS, Warehouse

_RECORD_IDS = {
    "raw_events": "event_id",
    "raw_competitions": "race_id",
    "raw_results": "ibu_id",
    "raw_splits": "ibu_id",
}


def run_with_report(
    warehouse: Warehouse, tables: Collection[str], job: Callable[[], Loads]
) -> DataFrame:
    """Run a job and return one row per table and key that had rows, has rows or was replaced.

    `fetched_at` comes from the loaded response and is null for keys that the job did not replace.
    """
    counts_before = materialise(_row_counts(warehouse, tables, "rows_before"))
    loads = job()
    counts_after = _row_counts(warehouse, tables, "rows_after")
    return _merge_counts_and_loads(
        [counts_before, counts_after], loads, ["rows_before", "rows_after"]
    )


def loaded_keys(warehouse: Warehouse, loads: Loads) -> DataFrame:
    """Return the current row count for each table and key that a job loaded."""
    report = _merge_counts_and_loads(
        [_row_counts(warehouse, loads, "rows_after")], loads, ["rows_after"]
    )
    return report.filter(F.col("fetched_at").isNotNull())


def extra_fields(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored row and undeclared field, skipping rows loaded without any."""
    optional_schema = StructType.fromDDL(
        f"type_id string, {EXTRA_FIELDS} map<string, string>"
    )

    def explode_extra_fields(table: str, id_column: str) -> DataFrame:
        df = union_by_name(
            [warehouse.read(table), empty_table(warehouse.spark, optional_schema)]
        )
        fields = F.explode(EXTRA_FIELDS).alias("field", "value")
        return _select_report_keys(
            df, table, F.col(id_column).alias("record_id"), "type_id", fields
        )

    return union_by_name(
        explode_extra_fields(table, id_column)
        for table, id_column in _RECORD_IDS.items()
    )


def _select_report_keys(
    df: DataFrame, table: str, *extra_columns: Column | str
) -> DataFrame:
    key = F.col(STORED_LAYOUTS[table].key)
    return df.select(
        F.lit(table).alias("table_name"), key.alias("replace_key"), *extra_columns
    )


def _row_counts(
    warehouse: Warehouse, tables: Collection[str], count_column: str
) -> DataFrame:
    keys = union_by_name(
        _select_report_keys(warehouse.read(table), table) for table in tables
    )
    return keys.groupBy("table_name", "replace_key").agg(
        F.count("*").alias(count_column)
    )


def _merge_counts_and_loads(
    counts: list[DataFrame], loads: Loads, count_columns: list[str]
) -> DataFrame:
    """Merge counts and loads by key with one aggregation instead of a chain of outer joins."""
    combined_counts = union_by_name(counts).withColumn(
        "fetched_at", F.lit(None).cast("timestamp")
    )
    replaced_keys = (
        _select_report_keys(keys, table, "fetched_at") for table, keys in loads.items()
    )
    return (
        union_by_name([combined_counts, *replaced_keys])
        .groupBy("table_name", "replace_key")
        .agg(
            *(F.ifnull(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
