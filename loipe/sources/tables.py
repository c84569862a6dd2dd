"""Parquet tables that are always written and overwritten in full."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loipe import files

# Column name and value of the single partition used for full-table overwrites.
_PART, _WHOLE = "part_of_table", "whole"


class TableError(RuntimeError):
    """Raised when a table does not exist."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


class Table:
    """A Parquet table stored in the directory `name`.parquet under `root`.

    Schema metadata is committed only after a write completes, so partial output from an interrupted
    write is never mistaken for the table. Later writes use dynamic partition overwrite: Spark
    writes to a staging directory and swaps it in on completion, so the old rows stay readable
    until then.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark = spark
        self.name = name
        self._output = files.OutputDirectory(spark, root, f"{name}.parquet")
        self._pending = files.JsonStateFile.about(spark, root, f"{name}.pending")
        self.path = self._output.path

    def exists(self) -> bool:
        """Return whether at least one write to the table has completed."""
        return self._latest_note() is not None

    def is_foreign(self) -> bool:
        """Return whether the directory contains externally written files, which are read-only."""
        return self._output.is_foreign()

    def refuse_if_foreign(self) -> None:
        """Raise FileExistsError if the table was written externally and is therefore read-only."""
        self._output.refuse_if_foreign()

    def is_keyed(self) -> bool:
        """Return whether the existing table was written by a `KeyedTable`."""
        return "shards" in self._definition()

    def read(self) -> DataFrame:
        """Read the full table."""
        schema = StructType.fromJson(self._definition()["schema"])
        return self.spark.read.schema(schema).parquet(self.path).drop(_PART)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must not read from this table."""
        self._output.claim()
        partition_path = f"{self.path}/{_PART}={_WHOLE}"
        old_files = self._data_files(partition_path) if self.exists() else set()
        writer = (
            df.withColumn(_PART, F.lit(_WHOLE))
            .write.partitionBy(_PART)
            .mode("overwrite")
        )
        writer.save(
            self.path,
            "parquet",
            partitionOverwriteMode="dynamic" if old_files else "static",
        )
        # Dynamic overwrite leaves a partition untouched if there are no new rows for it.
        if old_files and old_files & self._data_files(partition_path):
            df.limit(0).write.mode("overwrite").parquet(partition_path)
        self._define(schema=df.schema.jsonValue())

    def _data_files(self, dir_pattern: str) -> set[str]:
        return set(files.glob_paths(self.spark, f"{dir_pattern}/part-*"))

    def _define(self, **metadata: Any) -> None:
        """Write table metadata, keeping a pending copy readable while the main file is rewritten."""
        existed = self.exists()
        if existed:
            self._pending.write(**metadata)
        self._output.note.write(**metadata)
        if existed:
            self._pending.clear()

    def _latest_note(self) -> dict[str, Any] | None:
        return self._pending.read() or self._output.note.read()

    def _definition(self) -> dict[str, Any]:
        metadata = self._latest_note()
        if metadata is None:
            raise TableError(f"There is no table at {self.path}.")
        return metadata


def overwrite_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the table `name` in the directory `root` and read it back."""
    table = Table(df.sparkSession, root, name)
    table.overwrite(df)
    return table.read()
