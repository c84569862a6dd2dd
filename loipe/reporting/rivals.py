"""Head-to-head records of athletes who have met repeatedly.

A full self-join on race is quadratic in field size, which is too costly for an open race with
millions of entries. This module uses the prefix filter from set-similarity joins instead
(Chaudhuri, Ganti and Kaushik, 2006). Races are ordered by field size and each athlete's
`min_meetings - 1` largest are deferred. If two athletes share `min_meetings` races, neither defers
the smallest of them. Self-joining the remaining entries therefore finds every qualifying pair, and
deferred races are looked up only for those candidates. The result is exact and counts every race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loipe.operators.joins import null_safe_join, union_by_name, semi_join, anti_join
from loipe.scratch import materialise
from loipe.session import shuffle_partitions

_PAIR_KEY = ("ibu_id_a", "ibu_id_b")
_COUNT_COLUMNS = ("meetings", "a_ahead", "b_ahead", "tied")


def head_to_head(
    starts: DataFrame, min_meetings: int = 3, block_size: int = 256
) -> DataFrame:
    """Return one row per pair of athletes ranked in at least `min_meetings` common races.

    `block_size` only affects performance. Races up to that size are cheaper to self-join than to
    defer. Larger races that still need a self-join are split across tasks in blocks of about that
    size.
    """
    ranked = materialise(
        starts.dropna(subset="rank").select("race_id", "ibu_id", "rank", "race_start")
    )
    eligible_athletes = (
        ranked.groupBy("ibu_id")
        .count()
        .filter(F.col("count") >= min_meetings)
        .select("ibu_id")
    )
    entries = materialise(semi_join(ranked, eligible_athletes))

    athlete_window = Window.partitionBy("ibu_id").orderBy(F.desc("field"), "race_id")
    large_race_entries = materialise(
        null_safe_join(entries, _find_large_races(entries, block_size), ["race_id"])
    )
    deferred = materialise(
        large_race_entries.withColumn("nth", F.row_number().over(athlete_window))
        .filter(F.col("nth") < min_meetings)
        .select("race_id", "ibu_id")
    )
    pair_stats = _aggregate_meetings(
        _self_join_in_blocks(anti_join(entries, deferred), block_size)
    )
    if not deferred.isEmpty():
        pair_stats = _add_deferred_meetings(
            materialise(pair_stats), large_race_entries.drop("field"), deferred
        )
    return pair_stats.filter(F.col("meetings") >= min_meetings)


def _find_large_races(entries: DataFrame, size_threshold: int) -> DataFrame:
    field_sizes = entries.groupBy("race_id").agg(F.count("*").alias("field"))
    return field_sizes.filter(F.col("field") > size_threshold)


def _alias_for_side(entries: DataFrame, side: str) -> DataFrame:
    renamed = entries.withColumnsRenamed(
        {"ibu_id": f"ibu_id_{side}", "rank": f"rank_{side}"}
    )
    return renamed if side == "a" else renamed.drop("race_start")


def _self_join_in_blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Self-join `entries` into athlete pairs, with one join key per race and pair of blocks."""
    num_blocks = F.ifnull(F.ceil(F.col("field") / block_size), F.lit(1))
    block_id = F.pmod(F.xxhash64("ibu_id"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    with_field_size = null_safe_join(
        entries, _find_large_races(entries, block_size), ["race_id"], "left"
    )
    join_keys = ["race_id", "block_a", "block_b"]
    # The join's output is far larger than its input, so AQE must not coalesce its partitions.
    num_partitions = shuffle_partitions(entries.sparkSession)
    side_a = (
        with_field_size.withColumn("block_a", block_id)
        .withColumn("block_b", all_block_ids)
        .repartition(num_partitions, *join_keys)
    )
    side_b = with_field_size.withColumn("block_a", all_block_ids).withColumn(
        "block_b", block_id
    )
    return (
        _alias_for_side(side_a, "a")
        .join(_alias_for_side(side_b, "b"), join_keys)
        .filter(F.col("ibu_id_a") < F.col("ibu_id_b"))
    )


def _add_deferred_meetings(
    pair_stats: DataFrame, entries: DataFrame, deferred: DataFrame
) -> DataFrame:
    """Add each pair's meetings from races that were deferred for either athlete."""
    deferred_athletes = deferred.select("ibu_id").distinct()
    pairs = pair_stats.select(*_PAIR_KEY)
    for id_column in _PAIR_KEY:
        pairs = semi_join(pairs, deferred_athletes.toDF(id_column))
    candidates = union_by_name(
        null_safe_join(
            pairs, deferred.withColumnRenamed("ibu_id", id_column), [id_column]
        )
        for id_column in _PAIR_KEY
    ).distinct()
    meetings = null_safe_join(
        candidates, _alias_for_side(entries, "a"), ["race_id", "ibu_id_a"]
    )
    meetings = null_safe_join(
        meetings, _alias_for_side(entries, "b"), ["race_id", "ibu_id_b"]
    )
    return (
        union_by_name([pair_stats, _aggregate_meetings(meetings)])
        .groupBy(*_PAIR_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("last_meeting").alias("last_meeting"),
        )
    )


def _aggregate_meetings(meetings: DataFrame) -> DataFrame:
    rank_a, rank_b = F.col("rank_a"), F.col("rank_b")
    return meetings.groupBy(*_PAIR_KEY).agg(
        F.count("*").alias("meetings"),
        F.count_if(rank_a < rank_b).alias("a_ahead"),
        F.count_if(rank_b < rank_a).alias("b_ahead"),
        F.count_if(rank_a == rank_b).alias("tied"),
        F.max("race_start").alias("last_meeting"),
    )
