"""Test helpers that capture a job's writes to scratch and keyed tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from typing import NamedTuple
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from loipe import scratch
from loipe.sources.keyed import PARTITION_COLUMNS


class ScratchWrite(NamedTuple):
    """Row count of a scratch table and the number of broadcast exchanges in its query plan."""

    rows: int
    broadcasts: int


def capture_scratch_writes(job: Callable[[], object]) -> list[ScratchWrite]:
    """Run a job and return metrics for each scratch table it writes."""
    writes, original_write = [], scratch._written

    def record_write(df, *args):
        with redirect_stdout(StringIO()) as plan:
            df.explain()
        written_df = original_write(df, *args)
        writes.append(
            ScratchWrite(written_df.count(), plan.getvalue().count("BroadcastExchange"))
        )
        return written_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_written", record_write)
        job()
    return writes


class KeyedWrite(NamedTuple):
    """Query plan, task count and whole-stage codegen method size limit of a keyed table write."""

    plan: str
    tasks: int
    method_bytes: int


def capture_keyed_writes(job: Callable[[], object]) -> list[KeyedWrite]:
    """Run a job and return details of each write to a keyed table or its staging directory."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        df = writer._df
        table_name = f"planned_{uuid4().hex}"
        if set(PARTITION_COLUMNS) < set(df.columns):
            # Only SQL can explain a write, so plan an INSERT into an empty table with the same schema.
            spark = df.sparkSession
            df.limit(0).write.partitionBy(*PARTITION_COLUMNS).saveAsTable(table_name)
            df.createOrReplaceTempView(f"{table_name}_rows")
            plan = (
                spark.sql(f"EXPLAIN INSERT INTO {table_name} TABLE {table_name}_rows")
                .first()
                .plan
            )
            method_bytes = int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
            writes.append(
                KeyedWrite(plan, df.select("*").rdd.getNumPartitions(), method_bytes)
            )
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        job()
    return writes
