"""Directories of named tables: read-only datasets and the warehouse that jobs write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loipe import files
from loipe.operators.joins import semi_join
from loipe.scratch import new_output_path
from loipe.session import apply_defaults
from loipe.sources import schemas
from loipe.sources.keyed import BY_EVENT, BY_RACE, BY_SEASON, KeyedTable, Layout
from loipe.sources.tables import Table, TableError, empty_table

# Each stored table's layout, which defines the key used to replace its rows.
STORED_LAYOUTS = {
    "raw_events": BY_SEASON,
    "raw_competitions": BY_EVENT,
    "raw_results": BY_RACE,
    "raw_splits": BY_RACE,
    "archive_events": BY_SEASON,
    "archive_competitions": BY_EVENT,
    "archive_results": BY_RACE,
}


class Dataset:
    """A directory in which each table is a Parquet file or directory named NAME.parquet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.path = str(path).rstrip("/")

    def in_session(self, spark: SparkSession) -> Dataset:
        """Return a copy of this dataset bound to another Spark session."""
        return Dataset(spark, self.path)

    def names(self) -> set[str]:
        """Return the names of all tables available through `read`."""
        paths = files.glob_paths(self.spark, f"{self.path}/*.parquet")
        existing_names = {
            path.rpartition("/")[2].removesuffix(".parquet") for path in paths
        }
        return existing_names | set(filter(self._may_be_absent, schemas.TABLES))

    def find(self, name: str, keys: DataFrame | None = None) -> DataFrame | None:
        """Like `read`, but return None if the table does not exist."""
        table = Table(self.spark, self.path, name)
        layout = STORED_LAYOUTS.get(name, BY_RACE)
        if table.is_foreign():
            reader = self.spark.read
            schema = schemas.TABLES.get(name)
            df = (reader.schema(schema) if schema else reader).parquet(table.path)
        elif not table.exists():
            df = self._unwritten(name)
        elif not table.is_keyed():
            df = table.read()
        else:
            keyed_table = KeyedTable(self.spark, self.path, name, layout)
            return keyed_table.read() if keys is None else keyed_table.read_keys(keys)
        return (
            df if df is None or keys is None else semi_join(df, keys.select(layout.key))
        )

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtering a stored table to the given `keys`.

        Archive tables are optional: a missing one is read as empty.
        """
        df = self.find(name, keys)
        if df is not None:
            return df
        if self._may_be_absent(name):
            return empty_table(self.spark, schemas.TABLES[name])
        raise TableError(f"There is no table {name} in {self.path}.")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a landing table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.path}/{name}.parquet"
        # The file source requires a directory or a glob, so pass a single file as a glob.
        pattern = f"{self.path}/{{{name}}}.parquet"
        return reader.parquet(path if files.is_directory(self.spark, path) else pattern)

    def _unwritten(self, name: str) -> DataFrame | None:
        """Return the fallback, if any, for a table that is missing from the directory."""
        return None

    def _may_be_absent(self, name: str) -> bool:
        return name in schemas.ARCHIVE_TABLES


class Warehouse(Dataset):
    """A writable dataset. A stored table that was never loaded is read as empty.

    With a `base`, tables are copy-on-write: each is read from the base until it is first modified.
    This lets jobs adopt existing tables, or be tested against them, without changing the originals.
    """

    def __init__(
        self, spark: SparkSession, path: str, base: Dataset | None = None
    ) -> None:
        super().__init__(spark, path)
        self.base = base

    @classmethod
    def scratch(cls, spark: SparkSession, base: Dataset | None = None) -> Warehouse:
        """Create a warehouse in the session's shared scratch directory."""
        return cls(spark, new_output_path(spark, "warehouse"), base)

    def in_session(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.path, self.base and self.base.in_session(spark))

    def names(self) -> set[str]:
        return super().names() | (self.base.names() if self.base else set())

    def table(self, name: str, layout: Layout | None = None) -> KeyedTable:
        """Return a keyed table. `layout` defaults to its `STORED_LAYOUTS` entry, or `BY_RACE`."""
        layout = layout or STORED_LAYOUTS.get(name, BY_RACE)
        return KeyedTable(
            self.spark, self.path, name, layout, lambda: self._unwritten(name)
        )

    def note(self, job_name: str) -> files.JsonStateFile:
        """Return the file in which a job persists state across restarts."""
        return files.JsonStateFile.about(self.spark, self.path, f"{job_name}.job")

    def _unwritten(self, name: str) -> DataFrame | None:
        return self.base.find(name) if self.base else None

    def _may_be_absent(self, name: str) -> bool:
        return name in schemas.STORED_TABLES
