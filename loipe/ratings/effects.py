"""Athlete strength and pace models, adjusted for opponents and courses.

Both models materialise the starts once, replacing long ids with numeric surrogate keys. Each
iteration joins them to the latest estimates and aggregates new ones, its only carried state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join, null_safe_shuffle_join, union_by_name
from loipe.scratch import IterationCheckpoint, materialise, self_contained
from loipe.session import slice_rows

# Iterations between lineage truncations, which bounds recomputation after an executor is lost.
# The iterations between two checkpoints reuse one shuffle of the starts.
_CHECKPOINT_INTERVAL = 4
_SLICE_KEYS = ["race", "band", "part"]


@self_contained
def strengths(starts: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit Plackett-Luce strengths to full finishing orders using Hunter's (2004) MM algorithm.

    A start's `pool` is the total strength of athletes ranked equal or worse, and its `load` is the
    sum of 1/pool over athletes ranked equal or better. A prior of one neutral race shrinks the
    strengths of athletes with few starts towards 1.
    """
    ranked = materialise(
        starts.dropna(subset="rank").select("race_id", "ibu_id", "rank")
    )
    race_lookup = _assign_surrogate_ids(ranked, "race_id", "race")
    athlete_lookup = _assign_surrogate_ids(ranked, "ibu_id", "athlete")
    entries = null_safe_join(ranked, race_lookup.drop("count"), ["race_id"])
    entries = null_safe_shuffle_join(entries, athlete_lookup, ["ibu_id"])
    races = SkewAwareGroups.of(
        materialise(entries.select("race", "athlete", "rank")),
        "race",
        sizes=race_lookup.drop("race_id"),
    ).apply(lambda df: df, _slice_large_races)

    checkpoint = IterationCheckpoint(starts.sparkSession)
    current = athlete_lookup.select("athlete", F.lit(1.0).alias("strength"))
    for iteration in range(1, iterations + 1):
        if races.oversized is None and iteration % _CHECKPOINT_INTERVAL:
            current = _update_strengths(races, current)
        else:
            # With oversized races, several branches of the next iteration read the strengths.
            current = checkpoint.advance(partial(_update_strengths, races, current))
    fitted = null_safe_shuffle_join(athlete_lookup, current, ["athlete"])
    return fitted.drop("athlete").withColumnRenamed("count", "races")


def _update_strengths(races: SkewAwareGroups, current: DataFrame) -> DataFrame:
    # Oversized races are read three times, so materialise them to run the strength join only once.
    return (
        races.apply(
            lambda entries: null_safe_shuffle_join(entries, current, ["athlete"])
        )
        .apply(_with_loads, lambda entries: _with_loads_by_slice(materialise(entries)))
        .rows()
        .groupBy("athlete")
        .agg(F.expr("(1 + count(*)) / (1 + sum(load))").alias("strength"))
    )


def _with_loads(
    entries: DataFrame, field: Sequence[str] = ("race",), behind: Column | int = 0
) -> DataFrame:
    """Add `pool` and `load` per `field` partition; `behind` is the trailing strength outside it."""
    window = Window.partitionBy(*field)
    pool = F.sum("strength").over(window.orderBy(F.desc("rank"))) + behind
    load = F.sum(1 / F.col("pool")).over(window.orderBy("rank"))
    return entries.withColumn("pool", pool).withColumn("load", load)


def _slice_large_races(entries: DataFrame) -> DataFrame:
    """Split oversized races into rank bands. A large tie gets its own band, salted into parts."""
    slice_size = slice_rows(entries.sparkSession)
    large_ties = (
        entries.groupBy("race", "rank").count().filter(F.col("count") > slice_size)
    )
    with_positions = (
        SkewAwareGroups.of(entries, "race").position("place", "rank").rows()
    )
    band = 2 * F.floor(F.col("place") / slice_size) + F.isnotnull("count").cast("int")
    salt = F.ifnull(
        F.pmod(F.xxhash64("athlete"), F.ceil(F.col("count") / slice_size)), F.lit(0)
    )
    with_tie_counts = null_safe_join(
        with_positions, materialise(large_ties), ["race", "rank"], "left"
    )
    return materialise(
        with_tie_counts.select(*entries.columns, band.alias("band"), salt.alias("part"))
    )


def _with_loads_by_slice(entries: DataFrame) -> DataFrame:
    """Compute `pool` and `load` within each slice, adding the other slices' contributions."""
    entries = _with_other_slice_totals(entries, F.col("strength"), F.desc("band"))
    slice_loads = _with_loads(entries, _SLICE_KEYS, F.col("others")).select(
        *_SLICE_KEYS, "athlete", "pool", "load"
    )
    slice_loads = _with_other_slice_totals(
        slice_loads, 1 / F.col("pool"), F.asc("band")
    )
    return slice_loads.withColumn("load", F.col("load") + F.col("others"))


def _with_other_slice_totals(
    entries: DataFrame, value: Column, band_order: Column
) -> DataFrame:
    """Add `others`: the sum of `value` over the other slices in the same or preceding bands.

    Only the slice totals are materialised; the entries are re-read rather than copied.
    """
    # The window input is one row per slice.
    running_total = F.sum("own").over(Window.partitionBy("race").orderBy(band_order))
    slice_totals = entries.groupBy(_SLICE_KEYS).agg(F.sum(value).alias("own"))
    offsets = slice_totals.select(
        *_SLICE_KEYS, (running_total - F.col("own")).alias("others")
    )
    return entries.join(materialise(offsets), _SLICE_KEYS)


@self_contained
def adjusted_pace(starts: DataFrame, iterations: int = 15) -> DataFrame:
    """Model finish time as a race baseline in seconds times an athlete factor (below 1 is faster).

    Race and athlete effects on log time are fitted alternately, with the athlete effect shrunk by
    a prior of one average race. Pursuits are excluded because their times include start gaps.

    The model is linear, so each race's single-finish athletes are exactly equivalent to one row
    with their mean log time and total `weight`. This keeps most of an open race out of the loop.
    """
    finishes = materialise(
        starts.dropna(subset=["rank", "seconds"])
        .filter(F.col("discipline_id") != "PU")
        .select("race_id", "ibu_id", F.log("seconds").alias("y"))
    )
    race_lookup = _assign_surrogate_ids(finishes, "race_id", "race")
    repeat_athletes = _assign_surrogate_ids(
        finishes, "ibu_id", "athlete", fewest_rows=2
    )
    finishes = null_safe_join(finishes, race_lookup.drop("count"), ["race_id"])
    entries = materialise(
        null_safe_join(finishes, repeat_athletes, ["ibu_id"], "left")
        .groupBy("race", F.coalesce("athlete", -1 - F.col("race")).alias("athlete"))
        .agg(F.avg("y").alias("y"), F.count("*").alias("weight"))
    )

    race_effect = F.expr("sum(weight * (y - effect)) / sum(weight)").alias("effect")
    athlete_effect = F.expr("sum(y - effect) / (count(*) + 1)").alias("effect")
    races = entries.withColumn("effect", F.lit(0.0)).groupBy("race").agg(race_effect)
    for iteration in range(2, iterations + 1):
        athletes = (
            null_safe_join(entries, races, ["race"])
            .groupBy("athlete")
            .agg(athlete_effect)
        )
        races = (
            null_safe_join(entries, athletes, ["athlete"])
            .groupBy("race")
            .agg(race_effect)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            races = materialise(races)

    athletes = null_safe_join(finishes, races, ["race"]).groupBy("ibu_id")
    fitted = {
        ("athlete", "ibu_id"): athletes.agg(
            athlete_effect, F.count("*").alias("count")
        ),
        ("race", "race_id"): race_lookup.join(races, "race"),
    }
    return union_by_name(
        effects.select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("id"),
            F.col("count").alias("finishes"),
            F.exp("effect").alias("factor"),
        )
        for (kind, key), effects in fitted.items()
    )


def _assign_surrogate_ids(
    df: DataFrame, key: str, id_column: str, fewest_rows: int = 1
) -> DataFrame:
    """Return each key with its row `count` and a surrogate id, materialised to keep ids stable."""
    counts = df.groupBy(key).count().filter(F.col("count") >= fewest_rows)
    return materialise(counts.withColumn(id_column, F.monotonically_increasing_id()))
