"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loipe.files import TempDirectory

CHECKPOINT_DIR = "spark.checkpoint.dir"

_pending_cleanup: ContextVar[list[TempDirectory] | None] = ContextVar(
    "to_release", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors must be able to access.

    It may only be unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loipe-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return _create_scratch_dir(spark, label).path


def materialise(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Eagerly write `rows` to Parquet in the shared directory and read the result back.

    This truncates the lineage. Unlike an RDD checkpoint, Parquet supports column pruning and gives
    the planner accurate size statistics, so later joins only broadcast the table if it is small.
    `by` names a low-cardinality column to partition by, which enables partition pruning.
    """
    return _written(rows, new_output_path(rows.sparkSession, "step"), by)


def materialise_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build` and remove its intermediate scratch tables."""
    path = new_output_path(spark, "step")
    with released():
        return _written(build(), path)


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialise its result and remove intermediate tables."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        return materialise_and_clean_up(
            rows.sparkSession, lambda: job(rows, *args, **kwargs)
        )

    return wrapper


class IterationCheckpoint:
    """Checkpoint for an iterative job that retains only the latest iteration's state."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: TempDirectory | None = None

    def advance(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Materialise like `materialise_and_clean_up`, then remove the previous checkpoint."""
        scratch_dir = _create_scratch_dir(self._spark, "step")
        with released():
            df = _written(build(), scratch_dir.path)
        if self._folder is not None:
            self._folder.remove()
        self._folder = scratch_dir
        return df


@contextmanager
def released() -> Iterator[None]:
    """Remove the scratch directories created inside the block on exit.

    DataFrames built in the block may read from them, so write or collect results before exiting.
    """
    scratch_dirs: list[TempDirectory] = []
    token = _pending_cleanup.set(scratch_dirs)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def _create_scratch_dir(spark: SparkSession, label: str) -> TempDirectory:
    scratch_dir = TempDirectory(spark, get_shared_dir(spark), f"loipe-{label}")
    scratch_dirs = _pending_cleanup.get()
    if scratch_dirs is not None:
        scratch_dirs.append(scratch_dir)
    return scratch_dir


def _written(rows: DataFrame, path: str, by: str | None = None) -> DataFrame:
    writer = rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
