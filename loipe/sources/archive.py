"""Read the manually entered CSV archive of early games from files or ingested raw lines."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loipe import files
from loipe.codes import ARCHIVE_NULL_TOKEN
from loipe.functions.text import capitalise_flag
from loipe.operators.joins import null_safe_join
from loipe.scratch import materialise
from loipe.sources import schemas

log = logging.getLogger(__name__)

KINDS = ("events", "competitions", "results")

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MAX_LOGGED_HEADERS = 20


def table_name(kind: str) -> str:
    """Return the name of the archive table for files of the given kind."""
    return f"archive_{kind}"


def get_schema(kind: str) -> StructType:
    """Return the all-string schema for `kind`, with columns in CSV field order."""
    return schemas.ARCHIVE_TABLES[table_name(kind)]


def read_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read an archive table from the CSV files in `folder` whose names contain `kind`.

    Columns are mapped by each file's header, ignoring case and underscores. Missing columns are
    filled with 'nan' and unknown columns are dropped; both log a warning. Quoted line breaks are
    preserved. Raises FileNotFoundError if no file matches.
    """
    pattern = f"{folder}/*{kind}*.csv"
    paths = files.glob_paths(spark, pattern)
    if not paths:
        raise FileNotFoundError(f"No archive file matches {pattern}.")
    columns = {name.replace("_", ""): name for name in get_schema(kind).names}
    records, headers = _read_records_and_headers(spark, paths, 2 * len(columns))
    _warn_on_unexpected_headers(headers, F.lit(list(columns)))

    column_indices = F.transform(
        F.lit(list(columns)), lambda name: F.array_position("names", name) - 1
    )
    layouts = headers.select(
        "file", "header_order", column_indices.cast("array<int>").alias("places")
    )
    cells = (
        F.get("cells", F.get("places", i)).alias(c)
        for i, c in enumerate(columns.values())
    )
    data_rows = null_safe_join(records, layouts, ["file"]).filter(
        F.col("order") != F.col("header_order")
    )
    return data_rows.select(*cells).select(*map(_to_stored_string, columns.values()))


def _read_records_and_headers(
    spark: SparkSession, paths: list[str], num_columns: int
) -> tuple[DataFrame, DataFrame]:
    """Read records as `cells` arrays that fit the widest header, and each file's header `names`."""
    schema = ", ".join(f"cell{i} string" for i in range(num_columns))
    records = materialise(
        spark.read.csv(paths, schema, multiLine=True, **_CSV_OPTIONS).select(
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("order"),
            F.array("*").alias("cells"),
        )
    )
    header_keys = records.groupBy("file").agg(F.min("order").alias("order"))
    names = F.transform(
        "cells", lambda name: F.regexp_replace(F.lower(name), "[_\\s\ufeff]", "")
    )
    headers = null_safe_join(
        records, materialise(header_keys), ["file", "order"]
    ).select("file", "order", names)
    headers = materialise(headers.toDF("file", "header_order", "names"))
    if headers.filter(F.get("names", num_columns - 1).isNotNull()).isEmpty():
        return records, headers
    return _read_records_and_headers(spark, paths, 2 * num_columns)


def _warn_on_unexpected_headers(headers: DataFrame, expected: Column) -> None:
    differences = headers.select(
        "file",
        F.array_except(expected, "names").alias("missing"),
        F.array_except(F.array_compact("names"), expected).alias("unknown"),
    )
    mismatches = differences.filter(F.size("missing") + F.size("unknown") > 0)
    sample = mismatches.take(_MAX_LOGGED_HEADERS)
    for header in sample:
        log.warning(
            "The header of %s lacks the columns %s and has the unknown ones %s.",
            *header,
        )
    if len(sample) == _MAX_LOGGED_HEADERS:
        log.warning("In all, %d files have such headers.", mismatches.count())


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Parse raw CSV lines into archive rows, keeping the source `file_name` and `line_no`.

    Headers and empty lines are skipped. Fields map to columns by position: extra fields are
    dropped, and empty, 'null' or missing values become 'nan'.
    """
    schema = get_schema(kind)
    is_data = (F.col("kind") == kind) & (F.col("line_no") != 1) & (F.col("line") != "")
    cells = F.from_csv("line", schema.simpleString(), _CSV_OPTIONS)
    return (
        lines.filter(is_data)
        .select("file_name", "line_no", F.inline(F.array(cells)))
        .select(
            *(_to_stored_string(name) for name in schema.names), "file_name", "line_no"
        )
    )


def pack_cells(df: DataFrame, kind: str, *keep_columns: str) -> DataFrame:
    """Convert an archive table to the common schema of `keep_columns`, `kind` and `cells`."""
    cells = F.array(*get_schema(kind).names)
    return df.select(*keep_columns, F.lit(kind).alias("kind"), cells.alias("cells"))


def _to_stored_string(name: str) -> Column:
    cell = F.col(name)
    has_value = ~cell.isin("", "null")
    return (
        F.when(has_value, capitalise_flag(cell))
        .otherwise(ARCHIVE_NULL_TOKEN)
        .alias(name)
    )
