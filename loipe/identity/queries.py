"""Identity matching queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loipe.identity import matching, persons
from loipe.models.catalog import Models


def match_archive_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an id for each manually entered name and nation that lacks one."""
    models = Models.at(spark, data_dir)
    return matching.propose_ids(
        models.tables.read("archive_results"), models.stored_results
    )


def resolve_athlete_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each combination of id, name and nation in the results to a person."""
    models = Models.at(spark, data_dir)
    return persons.resolve_persons(models.stored_results, models.stored_competitions)
