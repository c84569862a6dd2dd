"""Build slowly changing dimension (SCD Type 2) history from a series of observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.operators.groups import SkewAwareGroups
from loipe.operators.scans import (
    count_before,
    first_non_null_after,
    last_non_null_before,
)


def versions(
    observations_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    state: Sequence[Column | str],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per `key` and consecutive run of equal `state`, using null-safe equality.

    The first `order_by` column must be the observation time. Each row has a 1-based `version`, the
    `keep` columns from the version's first observation, `valid_from`, `valid_to` (null for the
    current version) and the count of `observations`.
    """
    is_new_version = ~F.col("_state").eqNullSafe(F.col("_previous"))
    observed_at = F.col(order_by[0])
    scanned_df = (
        SkewAwareGroups.of(observations_df.withColumn("_state", F.struct(*state)), key)
        .scan(
            order_by,
            {"_previous": last_non_null_before("_state")},
            {
                "_opened": count_before(is_new_version),
                "valid_to": first_non_null_after(F.when(is_new_version, observed_at)),
            },
        )
        .rows()
    )
    version = (
        (F.col("_opened") + is_new_version.cast("int")).cast("int").alias("version")
    )
    return scanned_df.groupBy(key, version).agg(
        *(F.max(F.when(is_new_version, F.col(name))).alias(name) for name in keep),
        F.min(observed_at).alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.count("*").alias("observations"),
    )
