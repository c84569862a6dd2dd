"""Parquet tables that support append, upsert by key and delete.

A table is partitioned by the key's season and sharded by a hash of the key, so updating a few keys
rewrites only a few partitions. A season whose shards exceed `spark.loipe.maxShardBytes` is
resharded on its next rewrite, which keeps that cost bounded as the table grows.

A change is first written to a staging directory and recorded in a pending marker. Only then are
the table's partitions overwritten. While the marker exists, readers load the affected partitions
from staging and the next writer completes the commit, so an interruption at any point leaves
either the old or the new table. Assumes a single writer at a time.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from loipe import files
from loipe.functions.seasons import season_of_id
from loipe.functions.text import whole
from loipe.operators.joins import union_by_name, semi_join, anti_join
from loipe.scratch import materialise
from loipe.session import max_shard_bytes, shards_per_season, temporary_defaults
from loipe.sources.tables import Table, empty_table

log = logging.getLogger(__name__)

SEASON, SHARD = PARTITION_COLUMNS = ("part_season", "part_shard")
_PARTITION_FIELDS = [
    StructField(SEASON, StringType()),
    StructField(SHARD, IntegerType()),
]
# Keys without a four-digit season share one partition value, which bounds the partition count.
_FALLBACK_SEASON = "other"
# `append_new` compacts a partition once it has this many small files.
_MAX_SMALL_FILES = 8

# Spark's defaults suit narrow rows, but a write passes every column through every operator.
_WRITE_DEFAULTS = {
    # Whole-stage codegen fuses these operators into one huge method, which runs slowly for the
    # many seconds the JVM takes to JIT-compile it.
    "spark.sql.codegen.hugeMethodLimit": "1500",
    # Rows compress about 10x, so a task with a larger input split loads whole seasons and spills.
    "spark.sql.files.maxPartitionBytes": "16m",
}

Partition = tuple[str, int]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """The key used to partition and replace a table's rows, and how to derive its season.

    `within` lists additional columns that must match for a row to be replaced.
    """

    key: str
    season_of: Callable[[str], Column] = season_of_id
    within: tuple[str, ...] = ()

    def keys_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys in `df`."""
        return df.select(self.key, *self.within).distinct()


BY_SEASON = Layout("season_id", F.col)
BY_EVENT = Layout("event_id")
BY_RACE = Layout("race_id")


class KeyedTable(Table):
    """A table whose rows are replaced by the key defined in its `layout`.

    `initial` returns the seed rows to use until the first write, or None if there are none.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        layout: Layout = BY_RACE,
        initial: Callable[[], DataFrame | None] = lambda: None,
    ) -> None:
        super().__init__(spark, root, name)
        self.layout = layout
        self._initial = initial
        self._staging = f"{root}/_staging"

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._current().drop(*PARTITION_COLUMNS)

    def read_seasons(self, seasons: Collection[str]) -> DataFrame:
        """Read the given seasons without listing or opening other seasons' files."""
        df = self._current(
            {season if _is_season(season) else _FALLBACK_SEASON for season in seasons}
        )
        in_seasons = self.layout.season_of(self.layout.key).isin(list(seasons))
        return df.filter(in_seasons).drop(*PARTITION_COLUMNS)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching `keys`, scanning only the partitions that can contain them."""
        keys = self.layout.keys_of(keys)
        return semi_join(self._rows_in(self._partitions_of(keys)), keys)

    def overwrite(self, df: DataFrame, keep_if_empty: bool = False) -> None:
        """Overwrite the entire table with `df`, which must not read from this table."""
        if keep_if_empty and df.isEmpty():
            return
        if not self.exists():
            self._write_whole(df)
            return
        self.finish_pending()
        partition_glob = self._folder("*", "*")
        previous_files = self._data_files(partition_glob)
        writer = self._writer(self._placed(df)).option(
            "partitionOverwriteMode", "dynamic"
        )
        self._save(writer.mode("overwrite"), self.path)
        stale_files = previous_files & self._data_files(partition_glob)
        self._empty({path.rpartition("/")[0] for path in stale_files}, df)
        self._define(**self._definition() | {"schema": df.schema.jsonValue()})

    def append(self, df: DataFrame) -> int:
        """Append `df` without rewriting existing rows and return its row count; no-op if empty."""
        observation = Observation()
        if not self.exists():
            if df.isEmpty():
                return 0
            initial_df = self._initial()
            if initial_df is None:
                self._write_whole(df, observation)
                return observation.get["rows"]
            self._write_whole(initial_df)
        self.finish_pending()
        aligned_df = self._rows_in([]).unionByName(df)
        writer = self._writer(self._placed(aligned_df), observation)
        # A unique attempt id stops this commit from picking up orphaned files that a killed append
        # left in the committer's working directory.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        self._save(writer.mode("append"), self.path)
        return observation.get["rows"]

    def append_new(self, df: DataFrame, id_columns: Sequence[str]) -> int:
        """Idempotently append the rows whose key and `id_columns` are not yet in the table.

        Target partitions that have accumulated too many small files are compacted first.
        """
        if self._has_content():
            partitions = self._partitions_of(df)
            if not partitions:
                return 0
            if fragmented := [part for part in partitions if self._is_fragmented(part)]:
                self.finish_pending()
                self._rewrite(fragmented, lambda existing_df: existing_df)
                partitions = self._partitions_of(df)
            existing_keys = self._rows_in(partitions).select(
                self.layout.key, *id_columns
            )
            df = anti_join(df, existing_keys)
        return self.append(df)

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete all rows matching `keys` and insert `df`, which must contain only those keys.

        Keys are passed separately so that a key with no replacement rows is still deleted. A
        missing table is created; an existing one is not rewritten if `keys` is empty.
        """
        if not self._has_content():
            self._write_whole(df)
            return
        self.finish_pending()
        # Materialise the keys so Spark knows their size and can pick a broadcast or shuffle join.
        keys = materialise(self.layout.keys_of(keys))
        if partitions := self._partitions_of(keys):
            self._rewrite(
                partitions,
                lambda existing_df: union_by_name([anti_join(existing_df, keys), df]),
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, replacing all existing rows with matching keys. `df` is evaluated once."""
        df = materialise(df)
        self.replace(df, df)

    def delete_where(self, condition: Column | str) -> None:
        """Delete the rows where `condition` is true; rows where it is null are kept."""
        if not self._has_content():
            self.refuse_if_foreign()
            log.warning("Nothing to delete: there is no table at %s.", self.path)
            return
        self.finish_pending()
        condition = F.expr(condition) if isinstance(condition, str) else condition
        if partitions := _distinct_partitions(self._current().filter(condition)):
            self._rewrite(
                partitions,
                lambda existing_df: existing_df.filter(~condition.eqNullSafe(True)),
            )

    def rewrite(self, transform: Transform) -> None:
        """Rewrite the table with `transform`, which may drop rows but must not change keys."""
        self.finish_pending()
        self._rewrite(
            _distinct_partitions(self._current()) if self.exists() else [], transform
        )

    def finish_pending(self) -> None:
        """Commit any staged change, from this run or an interrupted one, to the table."""
        metadata = self._latest_note() or {}
        if "staged" not in metadata:
            return
        staged_df, partitions = self._staged_change(metadata)
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        self._save(writer.partitionBy(*PARTITION_COLUMNS).mode("overwrite"), self.path)
        staging_path = f"{self._staging}/{metadata['staged']}"
        stale_partitions = [
            p
            for p in partitions
            if not files.exists(self.spark, self._folder(*p, staging_path))
        ]
        self._empty(
            {self._folder(*partition) for partition in stale_partitions}, staged_df
        )
        del metadata["staged"], metadata["partitions"]
        self._output.note.write(**metadata)
        self._pending.clear()

    def _empty(self, partition_dirs: Collection[str], df: DataFrame) -> None:
        """Truncate the partitions that a dynamic overwrite skips because they have no new rows."""
        for partition_dir in partition_dirs:
            df.drop(*PARTITION_COLUMNS).limit(0).write.mode("overwrite").parquet(
                partition_dir
            )

    def _folder(self, season: str, shard: int | str, root: str | None = None) -> str:
        return f"{root or self.path}/{SEASON}={season}/{SHARD}={shard}"

    def _is_fragmented(self, partition: Partition) -> bool:
        sizes = files.get_file_sizes(self.spark, f"{self._folder(*partition)}/part-*")
        small_file_threshold = max_shard_bytes(self.spark) // _MAX_SMALL_FILES
        return sum(size < small_file_threshold for size in sizes) >= _MAX_SMALL_FILES

    def _has_content(self) -> bool:
        return self.exists() or self._initial() is not None

    def _write_whole(
        self, df: DataFrame, observation: Observation | None = None
    ) -> None:
        metadata = {
            "schema": df.schema.jsonValue(),
            "shards": shards_per_season(self.spark),
        }
        writer = self._writer(self._placed(df, metadata), observation)
        self._save(writer.mode("overwrite"), self._output.claim())
        self._define(**metadata)

    def _rewrite(self, partitions: Sequence[Partition], transform: Transform) -> None:
        """Rewrite `partitions` with `transform`; on the first write, apply it to all seed rows."""
        if not self.exists():
            self._write_whole(transform(self.read()))
            return
        metadata, partitions = self._with_splits(partitions)
        df = transform(self._rows_in(partitions))
        staging_dir = files.TempDirectory(self.spark, self._staging, self.name)
        self._save(self._writer(self._placed(df, metadata)), staging_dir.path)
        # Schema evolution: the transform may add columns, which read as null from older files.
        metadata["schema"] = df.schema.jsonValue()
        self._pending.write(**metadata, staged=staging_dir.name, partitions=partitions)
        self.finish_pending()
        staging_dir.remove()

    def _with_splits(
        self, affected: Sequence[Partition]
    ) -> tuple[dict[str, Any], list[Partition]]:
        """Plan any resharding and return the updated metadata and the partitions to rewrite.

        Oversized seasons get enough shards for each to be about half the maximum size.
        """
        metadata = self._definition()
        partitions = set(affected)
        max_bytes = max_shard_bytes(self.spark)
        shard_overrides = metadata.setdefault("split_seasons", {})
        for season in {season for season, _ in affected}:
            num_shards = shard_overrides.get(season, metadata["shards"])
            season_bytes = files.get_directory_size(
                self.spark, f"{self.path}/{SEASON}={season}"
            )
            if season_bytes > num_shards * max_bytes:
                partitions |= {(season, shard) for shard in range(num_shards)}
                shard_overrides[season] = 2 * season_bytes // max_bytes
        return metadata, sorted(partitions)

    def _staged_change(
        self, metadata: dict[str, Any]
    ) -> tuple[DataFrame, list[Partition]]:
        df = self._scan(f"{self._staging}/{metadata['staged']}", metadata)
        return df, [tuple(partition) for partition in metadata["partitions"]]

    def _rows_in(self, partitions: Collection[Partition]) -> DataFrame:
        df = self._current({season for season, _ in partitions})
        return df.filter(_partition_filter(partitions)).drop(*PARTITION_COLUMNS)

    def _current(self, seasons: Collection[str] | None = None) -> DataFrame:
        """Read the current rows with partition columns. Rows outside `seasons` may be pruned."""
        if not self.exists() and (initial_df := self._initial()) is not None:
            return self._placed(initial_df)
        metadata = self._definition()
        df = self._scan(self.path, metadata, seasons)
        if "staged" not in metadata:
            return df
        staged_df, partitions = self._staged_change(metadata)
        return df.filter(~_partition_filter(partitions)).unionByName(staged_df)

    def _scan(
        self,
        path: str,
        metadata: dict[str, Any],
        seasons: Collection[str] | None = None,
    ) -> DataFrame:
        """Read with the saved schema; partition type inference would turn season '0001' into 1."""
        schema = StructType(
            StructType.fromJson(metadata["schema"]).fields + _PARTITION_FIELDS
        )
        reader = self.spark.read.schema(schema).option("basePath", path)
        if seasons is None:
            return reader.parquet(path)
        season_dirs = (f"{path}/{SEASON}={season}" for season in sorted(seasons))
        existing_dirs = [
            season_dir
            for season_dir in season_dirs
            if files.exists(self.spark, season_dir)
        ]
        return (
            reader.parquet(*existing_dirs)
            if existing_dirs
            else empty_table(self.spark, schema)
        )

    def _placed(
        self, df: DataFrame, metadata: dict[str, Any] | None = None
    ) -> DataFrame:
        metadata = metadata or self._latest_note() or {"shards": 1}
        season = self.layout.season_of(self.layout.key)
        # Make the season non-nullable; otherwise Spark's writer makes an extra copy of each row.
        season = F.coalesce(
            F.when(season.rlike(whole("[0-9]{4}")), season), F.lit(_FALLBACK_SEASON)
        )
        num_shards = F.lit(metadata["shards"])
        if shard_overrides := metadata.get("split_seasons"):
            shards_by_season = F.map_from_arrays(
                F.lit(list(shard_overrides)), F.lit(list(shard_overrides.values()))
            )
            num_shards = F.ifnull(
                F.try_element_at(shards_by_season, season), num_shards
            )
        shard = F.pmod(F.xxhash64(self.layout.key), num_shards).cast("int")
        return df.withColumns({SEASON: season, SHARD: shard})

    def _partitions_of(self, keys: DataFrame) -> list[Partition]:
        return _distinct_partitions(self._placed(keys))

    def _writer(
        self, partitioned_df: DataFrame, observation: Observation | None = None
    ) -> DataFrameWriter:
        """Build a writer that produces a small number of sorted files per partition.

        Rebalancing spreads large partitions across multiple tasks.
        """
        df = partitioned_df.hint("rebalance", *PARTITION_COLUMNS)
        df = df.sortWithinPartitions(*PARTITION_COLUMNS, self.layout.key)
        if observation is not None:
            # Count after the shuffle so that task retries are not double-counted.
            df = df.observe(observation, F.count("*").alias("rows"))
        return df.write.option("partitionOverwriteMode", "static").partitionBy(
            *PARTITION_COLUMNS
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        with temporary_defaults(self.spark, _WRITE_DEFAULTS):
            writer.parquet(path)


def _is_season(name: str) -> bool:
    return len(name) == 4 and name.isascii() and name.isdigit()


def _distinct_partitions(partitioned_df: DataFrame) -> list[Partition]:
    """Collect the distinct partitions: at most seasons times shards, regardless of row count."""
    return sorted(
        tuple(row)
        for row in partitioned_df.select(*PARTITION_COLUMNS).distinct().collect()
    )


def _partition_filter(partitions: Collection[Partition]) -> Column:
    """Build a predicate on the partition columns only, to enable partition pruning."""
    in_list = ", ".join(f"'{season}/{shard}'" for season, shard in partitions)
    return (
        F.expr(f"concat({SEASON}, '/', {SHARD}) IN ({in_list})")
        if in_list
        else F.lit(False)
    )
