"""Column profiling and cast validation for the stored tables, whose columns are all strings."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.codes import NULL_TOKENS
from loipe.functions.text import whole
from loipe.models import bronze
from loipe.operators.joins import union_by_name
from loipe.sources import schemas
from loipe.sources.tables import overwrite_table
from loipe.sources.warehouse import Dataset

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "unreadable_values"
_PROFILED_TOKENS = (*NULL_TOKENS, "NONE")


class CastViolationError(ValueError):
    """Raised when a stored string cannot be cast to its column's required type."""


def find_cast_violations(
    tables: Dataset, cast_specs: Iterable[bronze.CastSpec] = bronze.CAST_SPECS
) -> DataFrame:
    """Return one row per required value that casting turns into null, with its source row as JSON.

    The check reuses the typed tables' cast expressions, so the two stay in sync.
    """

    def find_table_violations(
        spec: bronze.CastSpec, source: bronze.DataSource
    ) -> DataFrame:
        cast_exprs = bronze.column_rules(spec, source)
        raw_df = tables.read(spec.table(source))
        invalid_values = [
            F.when(cast_exprs[name].isNull(), F.col(name)).alias(name)
            for name in spec.required
        ]
        return (
            raw_df.select(F.struct("*").alias("stored_row"), *invalid_values)
            .unpivot("stored_row", None, "column_name", "bad_value")
            .filter(F.col("bad_value").isNotNull())
            .select(
                F.lit(spec.table(source)).alias("table_name"),
                "column_name",
                "bad_value",
                F.to_json("stored_row", {"ignoreNullFields": "false"}).alias(
                    "stored_row"
                ),
            )
        )

    return union_by_name(
        find_table_violations(spec, source)
        for spec in cast_specs
        for source in bronze.DATA_SOURCES
    )


def log_violations(tables: Dataset, cast_specs: Iterable[bronze.CastSpec]) -> None:
    """Log a warning per required column with cast violations. Only required columns are read."""
    for row in (
        find_cast_violations(tables, cast_specs)
        .groupBy("table_name", "column_name")
        .count()
        .collect()
    ):
        log.warning("%s.%s has %d unreadable values, which become null.", *row)


def quarantine_violations(
    tables: Dataset, folder: str, strict: bool = False
) -> DataFrame:
    """Write rows with cast violations to `folder` and return counts per table, column and value.

    If `strict` is set, any violation raises `CastViolationError` after the rows are written.
    """
    violations = overwrite_table(find_cast_violations(tables), folder, QUARANTINE_TABLE)
    if strict and not violations.isEmpty():
        raise CastViolationError(
            f"{violations.count()} stored values are unreadable; see {folder}."
        )
    return violations.groupBy("table_name", "column_name", "bad_value").agg(
        F.count("*").alias("row_count")
    )


def profile_columns(tables: Dataset) -> DataFrame:
    """Return null, null token, integer and distinct counts and max length per stored column.

    Rows are pre-aggregated by value, so each distinct string is evaluated once and a heavily
    skewed value reaches the shuffle as one row per task.
    """

    def count_values(name: str, columns: list[str]) -> DataFrame:
        df = tables.read(name).select(F.lit(1).alias("rows"), *columns)
        # An all-null row with zero weight keeps an empty table's columns in the output.
        placeholder = tables.spark.range(1, numPartitions=1).select(
            F.lit(0).alias("rows")
        )
        unpivoted = union_by_name([df, placeholder]).unpivot(
            "rows", columns, "column_name", "value"
        )
        value_counts = unpivoted.groupBy("column_name", "value").agg(
            F.sum("rows").alias("rows")
        )
        return value_counts.withColumn("table_name", F.lit(name))

    value = F.col("value")
    count_conditions = {
        "row_count": F.lit(True),
        "null_rows": value.isNull(),
        "token_rows": value.isin(*_PROFILED_TOKENS),
        "integer_rows": value.rlike(whole("[+-]?[0-9]+")),
    }
    return (
        union_by_name(
            count_values(name, schema.names)
            for name, schema in schemas.STORED_TABLES.items()
        )
        .groupBy("table_name", "column_name")
        .agg(
            *(
                F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
