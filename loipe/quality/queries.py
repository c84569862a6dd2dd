"""Entry points that run the data quality checks on the tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loipe.models.catalog import Models
from loipe.quality import editions, responses, values
from loipe.scratch import new_output_path
from loipe.sources.warehouse import Dataset


def payload_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return invalid responses and rejection reasons, writing them with bodies to `folder`."""
    folder = folder or new_output_path(spark, "quarantine")
    return responses.quarantine(Dataset(spark, data_dir), folder).drop("body")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's record fields, with their frequency and first and last seen times."""
    return responses.schema_drift(Dataset(spark, data_dir))


def race_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of status and start time changes for each race."""
    return responses.race_status_history(
        Dataset(spark, data_dir).read("competition_payloads")
    )


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that a refresh would make to the stored race results."""
    read_table = Dataset(spark, data_dir).read
    return responses.result_corrections(
        read_table("raw_results"), read_table("result_payloads")
    )


def cast_violations(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the stored values that fail to cast, writing their rows to `folder`."""
    folder = folder or new_output_path(spark, "quarantine")
    return values.quarantine_violations(Dataset(spark, data_dir), folder, strict)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the stored tables."""
    return values.profile_columns(Dataset(spark, data_dir))


def archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that reloading the archive from the landed CSV lines would make."""
    tables = Dataset(spark, data_dir)
    return editions.archive_changes(tables.read("archive_lines"), tables)
