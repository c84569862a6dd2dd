"""Monte Carlo simulation of the overall cup, resampling remaining races from completed ones."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.codes import CANCELLED, INDIVIDUAL_DISCIPLINES
from loipe.functions.points import WORLD_CUP, cup_points
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join, null_safe_shuffle_join, anti_join
from loipe.scratch import materialise, self_contained
from loipe.session import shuffle_partitions, slice_rows

# Trials run in batches with one column per trial, few enough to stay within Spark's codegen limits.
_SLOT_COLUMNS = [f"slot_{number}" for number in range(50)]
_BATCH_KEYS = ["cat_id", "batch"]


@self_contained
def title_odds(
    starts: DataFrame, competitions: DataFrame, season_id: str, trials: int = 2500
) -> DataFrame:
    """Return points, exact `expected_points` and simulated `title_chance` per athlete and category.

    Sampling is hash-based, so reruns are deterministic. Tied leaders split a trial's title. The
    standard error of a probability p is at most sqrt(p / trials).
    """
    scores = materialise(
        starts.filter((F.col("season_id") == season_id) & F.isnotnull("cat_id")).select(
            "cat_id",
            "race_id",
            "ibu_id",
            cup_points(WORLD_CUP).cast("long").alias("points"),
        )
    )
    held_races = SkewAwareGroups.of(
        materialise(scores.select("cat_id", "race_id").distinct()), "cat_id"
    )
    held_races = materialise(held_races.row_number("race_no", "race_id").rows())
    race_counts = materialise(
        _count_held_and_remaining_races(held_races, competitions, season_id)
    )
    athletes = scores.groupBy("cat_id", "ibu_id").agg(
        F.sum("points").alias("points"),
        F.bool_or(F.col("points") != 0).alias("has_scored"),
    )
    # Athletes who never scored get zero points in every trial, so they share one null-keyed entry.
    entry = F.when(F.col("has_scored"), F.col("ibu_id"))
    athletes = materialise(athletes.withColumn("entry", entry))

    race_scores = null_safe_join(
        scores.filter("points != 0"), held_races, ["cat_id", "race_id"]
    )
    titles = _count_simulated_titles(
        athletes, race_scores.withColumnRenamed("ibu_id", "entry"), race_counts, trials
    )
    return null_safe_join(
        null_safe_join(athletes, race_counts, ["cat_id"]),
        titles,
        ["cat_id", "entry"],
        "left",
    ).select(
        "cat_id",
        "ibu_id",
        "points",
        "races_held",
        "races_left",
        F.expr("points * (1 + races_left / races_held)").alias("expected_points"),
        (F.ifnull("titles", F.lit(0.0)) / trials).alias("title_chance"),
    )


def _count_held_and_remaining_races(
    held_races: DataFrame, competitions: DataFrame, season_id: str
) -> DataFrame:
    scheduled_races = competitions.filter(
        (F.col("season_id") == season_id)
        & F.col("discipline_id").isin(*INDIVIDUAL_DISCIPLINES)
        & ~F.col("status_id").eqNullSafe(str(CANCELLED))
    )
    remaining_races = anti_join(
        scheduled_races, held_races.select("cat_id", "race_id")
    ).groupBy("cat_id")
    return (
        held_races.groupBy("cat_id")
        .agg(F.count("*").alias("races_held"))
        .join(
            remaining_races.agg(F.count_distinct("race_id").alias("races_left")),
            "cat_id",
            "left",
        )
        .fillna(0, "races_left")
    )


def _count_simulated_titles(
    athletes: DataFrame, race_scores: DataFrame, race_counts: DataFrame, trials: int
) -> DataFrame:
    """Count the `titles` won per athlete over all trials, keyed by category and entry."""
    trial_keys = ["cat_id", "trial"]
    totals = _simulate_total_points(
        _entry_scores(athletes, race_scores),
        race_counts,
        ceil(trials / len(_SLOT_COLUMNS)),
    )
    # The totals are by far the largest table, so they are computed twice rather than materialised.
    max_totals = materialise(
        totals.groupBy(_BATCH_KEYS).agg(
            F.array(*map(F.max, _SLOT_COLUMNS)).alias("best")
        )
    )
    winning_slots = [
        F.when(F.col(name) == F.col("best")[slot], slot)
        for slot, name in enumerate(_SLOT_COLUMNS)
    ]
    leaders = materialise(
        null_safe_join(totals, max_totals, _BATCH_KEYS)
        .filter(F.coalesce(*winning_slots).isNotNull())
        .select(
            *_BATCH_KEYS,
            "entry",
            "athletes",
            F.explode(F.array(winning_slots)).alias("slot"),
        )
        .filter(_trial_number() <= trials)
        .select("cat_id", _trial_number().alias("trial"), "entry", "athletes")
    )
    tie_counts = leaders.groupBy(*trial_keys).agg(F.sum("athletes").alias("tied"))
    # Use decimals so the sum does not depend on aggregation order.
    share = (1 / F.col("tied")).cast("decimal(28, 20)")
    return (
        null_safe_join(leaders, tie_counts, trial_keys)
        .groupBy("cat_id", "entry")
        .agg(F.sum(share).cast("double").alias("titles"))
    )


def _entry_scores(athletes: DataFrame, race_scores: DataFrame) -> DataFrame:
    """Return each entry's `points` per race and number of `athletes`; the null entry scores 0."""
    unscored = (
        athletes.filter(F.isnull("entry"))
        .groupBy("cat_id", "entry", "points")
        .agg(F.count("*").alias("athletes"))
        .withColumn("race_no", F.lit(1))
    )
    scored = race_scores.withColumn("athletes", F.lit(1)).select(unscored.columns)
    return materialise(scored.unionByName(unscored))


def _simulate_total_points(
    scores: DataFrame, race_counts: DataFrame, num_batches: int
) -> DataFrame:
    """Compute the final points per batch and entry, with one column per trial.

    Entries are partitioned into bounded-size blocks that tend to co-locate a race's scorers. A
    race's counts are sent once to each block that scored in it and exploded to the entries only
    after repartitioning, so neither the simulated per-race points nor the totals are shuffled.
    """
    spark = scores.sparkSession
    entry_keys = ["cat_id", "entry"]
    block_size = slice_rows(spark)
    entries = materialise(
        scores.groupBy(entry_keys).agg(F.min("race_no").alias("first_race"))
    )
    numbered = (
        SkewAwareGroups.of(entries, "cat_id")
        .row_number("number", "first_race", "entry")
        .rows()
    )
    blocks = numbered.select(
        *entry_keys, F.floor(F.col("number") / block_size).alias("block")
    )
    scorers = materialise(
        null_safe_shuffle_join(scores, blocks, entry_keys)
        .groupBy("cat_id", "race_no", "block")
        .agg(F.collect_list(F.struct("entry", "athletes", "points")).alias("scorers"))
    )
    min_partitions = num_batches * ceil(entries.count() / block_size)
    total_aggs = [
        F.sum(F.col("points") * F.col("counts")[slot]).alias(name)
        for slot, name in enumerate(_SLOT_COLUMNS)
    ]
    return (
        null_safe_shuffle_join(
            _sample_race_counts(race_counts, num_batches),
            scorers,
            ["cat_id", "race_no"],
        )
        .repartition(
            max(min_partitions, shuffle_partitions(spark)), *_BATCH_KEYS, "block"
        )
        .select(*_BATCH_KEYS, "block", "counts", F.inline("scorers"))
        .groupBy(*_BATCH_KEYS, "block", "entry", "athletes")
        .agg(*total_aggs)
    )


def _sample_race_counts(race_counts: DataFrame, num_batches: int) -> DataFrame:
    """Return per-trial `counts` for each batch and held race: 1 plus the times it was sampled."""
    # An extra null slot enumerates all held races, so races that are never sampled still get a row.
    is_null_slot = F.isnull("slot")
    num_draws = F.when(is_null_slot, F.col("races_held")).otherwise(F.col("races_left"))
    sampled_race_no = 1 + F.pmod(
        F.xxhash64("cat_id", _trial_number(), "draw"), "races_held"
    )
    counts = [
        (1 + F.count_if(F.col("slot") == slot)).cast("int")
        for slot in range(len(_SLOT_COLUMNS))
    ]
    return materialise(
        race_counts.withColumn(
            "batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
        )
        .repartition(shuffle_partitions(race_counts.sparkSession), *_BATCH_KEYS)
        .withColumn("slot", F.explode(F.lit([None, *range(len(_SLOT_COLUMNS))])))
        .filter(num_draws > 0)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), num_draws)))
        .groupBy(
            *_BATCH_KEYS,
            F.when(is_null_slot, F.col("draw"))
            .otherwise(sampled_race_no)
            .alias("race_no"),
        )
        .agg(F.array(counts).alias("counts"))
    )


def _trial_number() -> Column:
    """Return the 1-based trial number for a `batch` and `slot`."""
    return F.col("batch") * len(_SLOT_COLUMNS) + F.col("slot") + 1
