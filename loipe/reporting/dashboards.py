"""Precomputed aggregates for every combination of dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.functions.seasons import season_of_id
from loipe.functions.text import is_present
from loipe.models.starts import is_athlete
from loipe.sources.tables import overwrite_table

SKETCH_TABLE = "athlete_sketches"
_DIMENSION_BITS = {"season_id": 4, "discipline_id": 2, "nationality": 1}
# 2^14 registers: a standard error of about 0.8% in at most 16 kB per sketch.
_SKETCH_BITS = 14


def cube(starts: DataFrame) -> DataFrame:
    """Build a cube of starts, athletes, podiums and shooting by season, discipline and nation.

    `rolled_up` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively) that
    distinguishes subtotals from actual nulls. Each athlete's few pre-aggregated rows are moved to
    one partition before being exploded into the eight grouping sets, so exact distinct athlete
    counts need no shuffle of the exploded rows.
    """
    measures = {
        "starts": F.count("*"),
        "podiums": F.count_if(F.col("rank") <= 3),
        "unranked": F.count_if(F.col("rank").isNull()),
        "misses": F.sum("misses"),
        "shot": F.count("misses"),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in _DIMENSION_BITS.items()
    }
    return (
        starts.groupBy(*_DIMENSION_BITS, "ibu_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .repartition("ibu_id")
        .withColumn(
            "rolled_up",
            F.explode(F.sequence(F.lit(0), F.lit(sum(_DIMENSION_BITS.values())))),
        )
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *_DIMENSION_BITS, "ibu_id")
        .agg(*sums)
        .groupBy("rolled_up", *_DIMENSION_BITS)
        .agg(*sums, F.count("*").alias("athletes"))
        .withColumn("mean_misses", F.try_divide("misses", "shot"))
        .select(
            "rolled_up",
            *_DIMENSION_BITS,
            "starts",
            "athletes",
            "podiums",
            "unranked",
            "mean_misses",
        )
    )


def athlete_sketches(results: DataFrame) -> DataFrame:
    """Compute the result count and a HyperLogLog sketch of athlete ids per season and nation."""
    is_complete = is_present("race_id") & is_present("ibu_id") & is_present("nat")
    return (
        results.filter(is_athlete() & is_complete)
        .groupBy(season_of_id("race_id").alias("season_id"), "nat")
        .agg(
            F.count("*").alias("result_rows"),
            F.hll_sketch_agg("ibu_id", _SKETCH_BITS).alias("athletes"),
        )
    )


def estimate_active_athletes(results: DataFrame, sketch_dir: str) -> DataFrame:
    """Estimate distinct athletes per season and nation, labelling rolled-up dimensions 'ALL'.

    The sketches are written to `sketch_dir` and all estimates are merged from there, so neither
    these totals nor later aggregations over other groupings rescan the results.
    """
    return (
        overwrite_table(athlete_sketches(results), sketch_dir, SKETCH_TABLE)
        .cube("season_id", "nat")
        .agg(
            F.sum("result_rows").alias("result_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("athletes")).alias("athletes"),
        )
        .fillna("ALL")
    )
