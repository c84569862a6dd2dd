"""Shared operator helpers for materialisation, size-aware joins and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loipe.operators.joins import null_safe_join
from loipe.scratch import materialise, materialise_and_clean_up

MAX_BROADCAST_ROWS = "spark.loipe.maxBroadcastRows"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEVELS_PER_HALVING = 8


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared scratch directory and delete its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialise(df)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build` and delete its intermediate tables and shuffle files."""
    with freeing_shuffles(spark):
        return materialise_and_clean_up(spark, build)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast row limit. Assumes a few fixed-width columns."""
    return df.count() <= int(df.sparkSession.conf.get(MAX_BROADCAST_ROWS, "1000000"))


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialised lookup, broadcasting it if small to avoid shuffling `df`."""
    return null_safe_join(
        df, F.broadcast(lookup) if is_broadcastable(lookup) else lookup, keys, how
    )


def bounded_sample(
    df: DataFrame, group_cols: Sequence[str], max_rows: int, max_bytes: int
) -> DataFrame:
    """Deterministically sample distinct rows, up to `max_rows` and `max_bytes` per group.

    The byte limit applies to `text`; texts over a quarter of `max_bytes` are excluded. Rows are
    bucketed into levels by hash, and the sample includes as many whole levels as the limits allow.
    """
    df = df.filter(F.octet_length("text") <= max_bytes // 4)
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 2)
    df = df.withColumns(
        {"draw": row_hash, "level": F.ceil(_LEVELS_PER_HALVING * F.log2(row_hash + 1))}
    )
    cumulative_window = Window.partitionBy(*group_cols or [F.lit(0)]).orderBy("level")
    levels = (
        df.select(*group_cols, "level", "draw", F.octet_length("text").alias("n_bytes"))
        .distinct()
        .groupBy(*group_cols, "level")
        .agg(F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("n_rows", "n_bytes")
            }
        )
        .filter((F.col("n_rows") <= max_rows) & (F.col("n_bytes") <= max_bytes))
        .select(*group_cols, "level")
    )
    sampled = join_lookup(df, stored(levels), levels.columns, "left_semi")
    return sampled.drop("draw", "level").distinct()
