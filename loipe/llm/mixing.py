"""Interleave sources according to target weights using Pfair scheduling (Baruah et al., 1996).

Each source is randomly ordered and split into blocks. For a source with share `w`, zero-based block
`j` is released at slot floor(j / w) and has deadline ceil((j + 1) / w). Each slot is assigned the
released block with the earliest deadline, so a source always deviates from its share by less than
one block.

With integer weights the schedule's period is their sum, so only one period is computed and each
block's slot is derived from it. Sources of equal weight have the same releases and deadlines and
are scheduled round-robin, so the cost depends on the distinct weights, not the number of sources.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loipe.llm.steps import join_lookup, stored
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join
from loipe.operators.scans import scan_slices, sum_before
from loipe.session import shuffle_partitions, slice_rows

MAX_DISTINCT_WEIGHT = 10_000
MIXTURE_COLUMNS = ("epoch", "block", "release", "deadline", "slot", "position")

_SLICES_PER_TASK = 8
_SLICES_PER_SUM_GROUP = 64


def tempered_weights(
    documents: DataFrame, exponent: float = 0.5, max_weight: int = 100
) -> DataFrame:
    """Return (source, weight), scaling row count ** `exponent` to integers from 1 to `max_weight`.

    An exponent below 1 downweights large sources. Null is treated as a regular source.
    """
    raw_weights = stored(
        documents.groupBy("source").agg(F.pow(F.count("*"), exponent).alias("pull"))
    )
    relative_weight = F.col("pull") / raw_weights.agg(F.max("pull")).first()[0]
    weight = F.greatest(F.round(max_weight * relative_weight), F.lit(1)).cast("long")
    return raw_weights.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    block_rows: int = 8,
    length: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a mixture of `length` rows (default: the input row count) with `MIXTURE_COLUMNS`.

    `position` is a contiguous zero-based index. A source with more rows than its share is randomly
    downsampled, and one with fewer is repeated in another `epoch`. `weights` has (source, weight)
    rows with integer weights, which are summed per source. There may be any number of sources, but
    their distinct weights must sum to at most `MAX_DISTINCT_WEIGHT`.

    Sources with no rows or no positive weight are excluded; null is treated as a regular source.
    Deadline ties are broken by descending weight, then ascending source name. Text content is
    unrestricted, and rows are not deduplicated.
    """
    if block_rows < 1:
        raise ValueError("A block needs at least one row.")
    spark = documents.sparkSession
    counts = stored(documents.groupBy("source").agg(F.count("*").alias("n_rows")))
    n_rows = counts.agg(F.sum("n_rows")).first()[0] or 0
    length = n_rows if length is None else length
    target_weights = (
        weights.groupBy("source")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    sources = stored(null_safe_join(counts, target_weights, ["source"]))
    schedule, period = _schedule_period(sources)
    sources = sources.withColumn("weight", F.col("weight").cast("long"))

    target_slice_size = n_rows // (_SLICES_PER_TASK * shuffle_partitions(spark))
    ranked = _rank_within_source(
        documents, sources, max(1, min(slice_rows(spark), target_slice_size)), seed
    )
    weight, block = F.col("weight"), F.col("block")
    # A source exceeds its share by less than one block, which bounds the rows it must supply.
    max_rows = block_rows * (
        1 + _int_div(weight * -(-length // block_rows), F.lit(period))
    )
    epochs = F.sequence(
        F.lit(0).cast("long"), _int_div(max_rows - F.col("rank") - 1, "n_rows")
    )
    sample_index = F.col("epoch") * F.col("n_rows") + F.col("rank")
    blocks = (
        ranked.filter(F.col("rank") < max_rows)
        .withColumn("epoch", F.explode(epochs))
        .withColumn("block", _int_div(sample_index, F.lit(block_rows)))
        .withColumn("turn", block % weight)
    )
    return (
        join_lookup(blocks, schedule, ["source", "turn"])
        .withColumn("release", _release_slot(block, weight, period))
        .withColumn("deadline", _deadline_slot(block, weight, period))
        .withColumn("slot", _int_div(block, weight) * period + F.col("first_slot"))
        .withColumn("position", F.col("slot") * block_rows + sample_index % block_rows)
        .filter(F.col("position") < length)
        .select("row.*", *MIXTURE_COLUMNS)
    )


def _schedule_period(sources: DataFrame) -> tuple[DataFrame, int]:
    """Return one period's (source, turn, first_slot) schedule and length. `turn` is zero-based."""
    weight = F.col("weight")
    weight_stats = sources.agg(
        F.sum(weight), F.sum_distinct(weight), F.count_if(weight % 1 != 0)
    ).first()
    period, distinct_sum, n_fractional = (int(value or 0) for value in weight_stats)
    if n_fractional or distinct_sum > MAX_DISTINCT_WEIGHT:
        raise ValueError(
            f"Distinct weights must be whole and total at most {MAX_DISTINCT_WEIGHT}."
        )
    sources = sources.select("source", weight.cast("long"))
    # A run ends when its weight class completes a round, or at any weight class's next release.
    runs = _schedule_edf_runs(
        sources.groupBy("weight").count(), period, most_runs=2 * distinct_sum
    )
    n_scheduled = F.col("served") + F.col("step")
    slots = runs.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    ).select(
        "weight",
        (n_scheduled % F.col("count") + 1).alias("member"),
        _int_div(n_scheduled, "count").alias("turn"),
        (F.col("slot") + F.col("step")).alias("first_slot"),
    )
    members = (
        SkewAwareGroups.of(sources, "weight").row_number("member", "source").rows()
    )
    schedule = slots.join(members, ["weight", "member"]).select(
        "source", "turn", "first_slot"
    )
    return stored(schedule), max(period, 1)


def _schedule_edf_runs(
    weight_classes: DataFrame, period: int, most_runs: int
) -> DataFrame:
    """Run earliest-deadline-first scheduling over classes of `count` sources of equal `weight`.

    Each output row assigns a class `length` consecutive slots starting at `slot`. `served` is the
    number of blocks already scheduled for that class.
    """

    def schedule_next_run(state: Column, _: Column) -> Column:
        current_slot = state["slot"]

        def build_candidate(weight_class: Column, n_scheduled: Column) -> Column:
            block = _int_div(n_scheduled, weight_class["count"])
            weight = weight_class["weight"]
            return F.struct(
                (_release_slot(block, weight, period) > current_slot).alias(
                    "is_waiting"
                ),
                _deadline_slot(block, weight, period).alias("deadline"),
                (-weight).alias("lightness"),
                _release_slot(block, weight, period).alias("release"),
                *(weight_class[name].alias(name) for name in ("weight", "count")),
                n_scheduled.alias("served"),
            )

        def advance_state(run: Column) -> Column:
            def update_count(weight_class: Column, n_scheduled: Column) -> Column:
                return (
                    n_scheduled
                    + (weight_class["weight"] == run["weight"]).cast("long")
                    * run["length"]
                )

            return F.struct(
                (current_slot + run["length"]).alias("slot"),
                F.zip_with("classes", state["served"], update_count).alias("served"),
                F.array_append(state["runs"], run).alias("runs"),
            )

        def select_run(candidates: Column) -> Column:
            selected = F.array_min(candidates)
            future_releases = F.filter(
                candidates["release"], lambda release: release > current_slot
            )
            remaining_in_round = (
                selected["count"] - selected["served"] % selected["count"]
            )
            length = F.least(
                remaining_in_round, F.array_min(future_releases) - current_slot
            )
            class_fields = (
                selected[name].alias(name) for name in ("weight", "count", "served")
            )
            return F.struct(
                *class_fields, current_slot.alias("slot"), length.alias("length")
            )

        run = _evaluate_once(
            F.zip_with("classes", state["served"], build_candidate), select_run
        )
        return F.when(
            current_slot < period, _evaluate_once(run, advance_state)
        ).otherwise(state)

    run_type = (
        "struct<weight: long, count: long, served: long, slot: long, length: long>"
    )
    initial_state = F.struct(
        F.lit(0), F.array_repeat(F.lit(0), F.size("classes")), F.array()
    )
    initial_state = initial_state.cast(
        f"struct<slot: long, served: array<long>, runs: array<{run_type}>>"
    )
    final_state = F.aggregate(
        F.array_repeat(F.lit(0), most_runs), initial_state, schedule_next_run
    )
    collected_classes = weight_classes.agg(
        F.collect_list(F.struct("weight", "count")).alias("classes")
    )
    return collected_classes.select(F.inline(final_state["runs"]))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _rank_within_source(
    documents: DataFrame, sources: DataFrame, slice_size: int, seed: int
) -> DataFrame:
    """Return each `row` with its source's columns and a random zero-based `rank` in that source.

    The sort key is range-partitioned into separately ranked slices, so no task sorts a whole source.
    """
    payload_cols = [
        name for name in documents.columns if name.lower() not in MIXTURE_COLUMNS
    ]
    rows = documents.select(
        "source",
        "doc_id",
        (F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5).alias("draw"),
        (F.xxhash64("text") if "text" in payload_cols else F.lit(0)).alias("content"),
        F.struct(*(f"`{name.replace('`', '``')}`" for name in payload_cols)).alias(
            "row"
        ),
    )
    rows = join_lookup(rows, sources, ["source"])
    rows = rows.withColumn(
        "slice", F.floor(F.col("draw") * F.col("n_rows") / slice_size)
    )
    keys = ["source", "slice"]
    prefix_sums = {"offset": sum_before("count")}
    counts = stored(rows.groupBy(*keys).count())
    offsets = scan_slices(
        counts, ["source"], F.col("slice"), _SLICES_PER_SUM_GROUP, prefix_sums
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy(*keys).orderBy("draw", "doc_id", "content")
    )
    rank = (F.col("offset") + rank_in_slice - 1).alias("rank")
    return join_lookup(rows, stored(offsets), keys).select(
        *sources.columns, "row", rank
    )


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _int_div(block * period, weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return _int_div((block + 1) * period + weight - 1, weight)


def _int_div(dividend: Column, divisor: Column | str) -> Column:
    return F.call_function("div", dividend, divisor)
