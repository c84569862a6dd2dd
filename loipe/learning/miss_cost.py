"""Regression estimate of the time lost per missed shot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def seconds_per_miss(starts: DataFrame) -> DataFrame:
    """Fit the least-squares slope of time on misses per race type, with race fixed effects.

    With an intercept per race, the slope depends only on within-race variation, so two
    aggregations give the exact fit regardless of the number of races.
    """

    def has_variance(col_name: str) -> Column:
        """Compare min and max, as merged moments leave rounding error for a constant column."""
        return F.min(col_name) < F.max(col_name)

    finish_count = F.count("*")
    cross_product_sum = finish_count * F.covar_pop("misses", "seconds")
    race_stats = (
        starts.dropna(subset=["rank", "seconds", "misses"])
        .groupBy("cat_id", "discipline_id", "race_id")
        .agg(
            finish_count.alias("finishes"),
            F.when(has_variance("misses"), finish_count * F.var_pop("misses")).alias(
                "xx"
            ),
            F.when(has_variance("seconds"), finish_count * F.var_pop("seconds")).alias(
                "yy"
            ),
            F.when(has_variance("misses") & has_variance("seconds"), cross_product_sum)
            .otherwise(0.0)
            .alias("xy"),
        )
    )
    slope = F.sum("xy") / F.sum("xx")
    return race_stats.groupBy("cat_id", "discipline_id").agg(
        F.sum("finishes").alias("finishes"),
        F.count("*").alias("races"),
        slope.alias("seconds_per_miss"),
        (slope * F.sum("xy") / F.sum("yy")).alias("r_squared"),
    )
