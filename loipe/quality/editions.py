"""Diff a new version of the archive files against the loaded tables before reloading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.operators.joins import union_by_name
from loipe.sources import archive
from loipe.sources.warehouse import Dataset


def archive_changes(lines: DataFrame, tables: Dataset) -> DataFrame:
    """Return the events and races that a reload from `lines` would add, remove or correct.

    All columns are compared and duplicates count, so a corrected row is one removed and one added.
    """

    def union_versions(kind: str) -> DataFrame:
        old_df = tables.read(archive.table_name(kind))
        new_df = archive.parse_lines(lines, kind)
        return union_by_name(
            df.select(
                F.lit(kind).alias("kind"),
                F.col("event_id" if kind == "events" else "race_id").alias("key_value"),
                F.array(*archive.get_schema(kind).names).alias("cells"),
                F.lit(is_new).alias("is_new"),
            )
            for is_new, df in ((False, old_df), (True, new_df))
        )

    count_delta = F.col("new") - F.col("old")
    zero = F.lit(0)
    change_type = F.when(F.sum("old") == 0, "added").when(F.sum("new") == 0, "removed")
    return (
        union_by_name(map(union_versions, archive.KINDS))
        .groupBy("kind", "key_value", "cells")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .groupBy("kind", "key_value")
        .agg(
            change_type.otherwise("corrected").alias("change"),
            F.sum(F.greatest(count_delta, zero)).alias("rows_added"),
            F.sum(F.greatest(-count_delta, zero)).alias("rows_removed"),
        )
        .filter(F.col("rows_added") + F.col("rows_removed") > 0)
    )
