"""Split time reports: time breakdowns, skill profiles, lap positions and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loipe.functions.durations import parse_duration_micros, micros_to_seconds
from loipe.functions.seasons import season_of_id
from loipe.functions.text import is_present, null_if_missing, whole
from loipe.models.starts import finish_micros
from loipe.operators.groups import SkewAwareGroups
from loipe.scratch import materialise

SKILL_COLUMNS = ("ski_ratio", "shooting_ratio", "extra_misses")
# Split types for the total course, range and shooting times in a race.
_TOTAL_SPLIT_TYPES = {"course": "CRST", "range": "RNGT", "shooting": "STTM"}
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _with_totals(starts: DataFrame, splits: DataFrame) -> DataFrame:
    """Join starts to their split totals in microseconds; drop starts with no parseable total."""
    totals = (
        splits.filter(F.col("type_id").isin(*_TOTAL_SPLIT_TYPES.values()))
        .withColumn("time", parse_duration_micros("total_time"))
        .groupBy("race_id", "ibu_id")
        .agg(
            *(
                F.min(F.when(F.col("type_id") == type_id, F.col("time"))).alias(name)
                for name, type_id in _TOTAL_SPLIT_TYPES.items()
            )
        )
        .dropna(how="all", subset=list(_TOTAL_SPLIT_TYPES))
    )
    return starts.join(totals, ["race_id", "ibu_id"])


def time_profile(starts: DataFrame, splits: DataFrame) -> DataFrame:
    """Break each start down into course, range, shooting and other time (mostly penalties)."""
    other_time = finish_micros() - F.col("course") - F.col("range")
    return _with_totals(starts, splits).select(
        "race_id",
        "ibu_id",
        "rank",
        "seconds",
        *(
            micros_to_seconds(name).alias(f"{name}_seconds")
            for name in _TOTAL_SPLIT_TYPES
        ),
        F.round(micros_to_seconds(other_time), 3).alias("other_seconds"),
    )


def skill_profiles(starts: DataFrame, splits: DataFrame) -> DataFrame:
    """Compare each athlete's ski time, shooting time and misses with the medians of their races.

    Starts with a time below half or above twice the median are excluded as timing errors.
    """

    def is_plausible(name: str) -> Column:
        median = F.col(f"median_{name}")
        return F.col(name).between(median / 2, median * 2)

    is_valid = (
        is_plausible("course") & is_plausible("shooting") & F.col("misses").isNotNull()
    )
    totals = _with_totals(starts, splits).select(
        "race_id", "ibu_id", "course", "shooting", "misses"
    )
    return (
        SkewAwareGroups.of(materialise(totals), "race_id")
        .median(median_course="course", median_shooting="shooting")
        .apply(lambda df: df.filter(is_valid))
        .median(median_misses="misses")
        .rows()
        .groupBy("ibu_id")
        .agg(
            F.count("*").alias("races"),
            F.avg(F.col("course") / F.col("median_course")).alias("ski_ratio"),
            F.avg(F.col("shooting") / F.col("median_shooting")).alias("shooting_ratio"),
            F.avg(F.col("misses") - F.col("median_misses")).alias("extra_misses"),
        )
    )


def lap_positions(splits: DataFrame) -> DataFrame:
    """Compute cumulative course time, position and gap per lap, until an athlete's first missing lap."""
    laps = (
        splits.filter(F.col("type_id").startswith("CRS"))
        .filter(F.col("type_id").rlike(whole("CRS[1-9][0-9]?")))
        .filter(null_if_missing("leg").isNull() & is_present("ibu_id"))
        .groupBy(
            "race_id", "ibu_id", F.substring("type_id", 4, 2).cast("int").alias("lap")
        )
        .agg(F.min(parse_duration_micros("total_time")).alias("time"))
        .dropna(subset="time")
    )
    # This window cannot be skewed: an athlete has at most 99 laps in a race.
    lap_window = Window.partitionBy("race_id", "ibu_id").orderBy("lap")
    consecutive_laps = (
        laps.withColumn("elapsed", F.sum("time").over(lap_window))
        .withColumn("laps_timed", F.count("*").over(lap_window))
        .filter(F.col("laps_timed") == F.col("lap"))
    )
    return (
        SkewAwareGroups.of(materialise(consecutive_laps), "race_id", "lap")
        .aggregate(fastest=F.min("elapsed"))
        .position("position", "elapsed")
        .rows()
        .select(
            "race_id",
            "ibu_id",
            "lap",
            micros_to_seconds("time").alias("lap_seconds"),
            micros_to_seconds("elapsed").alias("elapsed_seconds"),
            "position",
            micros_to_seconds(F.col("elapsed") - F.col("fastest")).alias("gap_seconds"),
        )
    )


def outliers(
    splits: DataFrame, mad_threshold: int = 8, min_readings: int = 10
) -> DataFrame:
    """Find readings more than `mad_threshold` median absolute deviations from the race median."""
    readings = (
        splits.filter(is_present("ibu_id"))
        .select(
            "race_id",
            "type_id",
            "ibu_id",
            parse_duration_micros("total_time").alias("time"),
        )
        .dropna(subset="time")
        .distinct()
    )
    abs_deviation = F.abs(F.col("time") - F.col("median"))
    mad = F.col("spread")
    return (
        SkewAwareGroups.of(materialise(readings), "race_id", "type_id")
        .median(median="time")
        .apply(lambda df: df.withColumn("distance", abs_deviation))
        .median(spread="distance")
        .aggregate(readings=F.count("*"))
        .rows()
        .filter((F.col("readings") >= min_readings) & (mad > 0))
        .filter(abs_deviation > mad_threshold * mad)
        .select(
            "race_id",
            "type_id",
            "ibu_id",
            micros_to_seconds("time").alias("seconds"),
            micros_to_seconds("median").alias("median_seconds"),
            micros_to_seconds(mad).alias("spread_seconds"),
        )
    )


def benchmark_times(splits: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate time quantiles per season and split type using mergeable sketches.

    Each quantile is an observed reading, with a relative rank error of at most `1 / accuracy`.
    """
    quantiles = F.percentile_approx("seconds", list(_QUANTILES.values()), accuracy)
    return (
        splits.withColumn(
            "seconds", micros_to_seconds(parse_duration_micros("total_time"))
        )
        .groupBy(season_of_id("race_id").alias("season_id"), "type_id")
        .agg(F.count("seconds").alias("readings"), quantiles.alias("quantiles"))
        .filter(F.col("readings") > 0)
        .withColumns({name: F.get("quantiles", i) for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )
