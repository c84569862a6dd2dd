"""SparkSession helpers and library configuration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_GROUP_ROWS = "spark.loipe.maxGroupRows"
SHARDS_PER_SEASON = "spark.loipe.shardsPerSeason"
MAX_SHARD_BYTES = "spark.loipe.maxShardBytes"
_SHUFFLE_PARTITIONS_PER_SHARD = 200

# Joins on hot keys rely on AQE to split skewed partitions, even if that adds a shuffle.
_RUNTIME_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use a hash join if all of one side's partitions fit this size, to avoid sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active `temporary_defaults` blocks using each (session, config key) pair.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


def build_session(
    app_name: str = "loipe",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime defaults that the jobs rely on, without overriding existing values."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of a block, without overriding user-set values.

    The settings are visible to other threads, so they must not affect results. If blocks overlap,
    the last one to exit unsets them.
    """
    with _ref_counts_lock:
        acquired_keys = [
            k
            for k in settings
            if _ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in acquired_keys:
            spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group to sort in a single task; larger groups are sliced."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def slice_rows(spark: SparkSession) -> int:
    """Return the rows per slice of an oversized group, sized so one task can process several."""
    return max(1, max_group_rows(spark) // 4)


def shards_per_season(spark: SparkSession) -> int:
    """Return the number of shards per season for a new table; a load rewrites whole shards.

    The default scales with the shuffle partition count, which reflects the data volume.
    """
    default = max(1, shuffle_partitions(spark) // _SHUFFLE_PARTITIONS_PER_SHARD)
    return int(spark.conf.get(SHARDS_PER_SEASON, str(default)))


def max_shard_bytes(spark: SparkSession) -> int:
    """Return the mean size above which a season's shards are split, bounding the rewrite cost."""
    return int(spark.conf.get(MAX_SHARD_BYTES, str(16 << 20)))


def clone_session(spark: SparkSession) -> SparkSession:
    """Return an isolated session with a copy of this session's settings and views."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all steps to finish, then raises the first failure, if any, in argument order.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
