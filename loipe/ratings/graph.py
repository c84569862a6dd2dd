"""Graph algorithms over athletes who raced each other: connected components and PageRank.

Athletes are connected through races instead of pairwise edges, so the cost scales with the number
of starts rather than the number of athlete pairs in a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.operators.components import with_connected_component
from loipe.operators.joins import null_safe_join, null_safe_shuffle_join, union_by_name
from loipe.scratch import materialise, self_contained

_PODIUM_RANKS = (1, 2, 3)


@self_contained
def pools(starts: DataFrame) -> DataFrame:
    """Assign each ranked athlete to a pool, the connected component formed by shared races.

    Ratings are only comparable within a pool. A race's `hub` is its minimum athlete id, and an
    athlete's `home` is their minimum hub. Components are computed on the much smaller graph whose
    edges connect each athlete's `home` to their other hubs.
    """
    ranked = materialise(starts.dropna(subset="rank").select("race_id", "ibu_id"))
    race_hubs = materialise(ranked.groupBy("race_id").agg(F.min("ibu_id").alias("hub")))
    athlete_hubs = null_safe_join(ranked, race_hubs, ["race_id"])
    athletes = materialise(
        athlete_hubs.groupBy("ibu_id").agg(F.min("hub").alias("home"))
    )
    edges = null_safe_join(athlete_hubs, athletes, ["ibu_id"]).select("home", "hub")
    components = materialise(
        with_connected_component(
            athletes.groupBy("home").count(), "home", edges, "pool_id"
        )
    )
    pool_sizes = components.groupBy("pool_id").agg(F.sum("count").alias("pool_size"))
    athlete_pools = null_safe_join(
        athletes,
        materialise(null_safe_join(components, pool_sizes, ["pool_id"])),
        ["home"],
    )
    return athlete_pools.select("ibu_id", "pool_id", "pool_size")


@self_contained
def win_graph_rank(
    starts: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank over edges from each athlete to podium finishers who beat them.

    Every iteration gives all athletes the same base score. The final score is therefore the last
    base score plus, for each hop count k, the base score from k iterations earlier times the amount
    propagated over k hops from initial scores of 1. Only podium finishers have incoming edges, so
    all other athletes drop out after the first hop. Scores sum to the number of athletes.
    """
    capped_rank = F.least("rank", F.lit(len(_PODIUM_RANKS) + 1)).alias("step")
    ranked = materialise(
        starts.dropna(subset="rank").select("race_id", "ibu_id", capped_rank)
    )
    podiums = materialise(ranked.filter(F.col("step").isin(*_PODIUM_RANKS)))
    athletes = materialise(_out_weights(ranked, podiums))
    sources = null_safe_shuffle_join(
        ranked, athletes.filter(F.col("weight") > 0), ["ibu_id"]
    )
    podium_sources = materialise(sources.filter("receives"))

    source_scores = sources.withColumn("amount", F.lit(1.0))
    hop_contributions = []
    for hops in range(1, iterations + 1):
        propagated = materialise(_propagate_scores(source_scores, podiums, damping))
        hop_contributions.append(propagated.withColumn("hops", F.lit(hops)))
        source_scores = null_safe_shuffle_join(podium_sources, propagated, ["ibu_id"])
    initial_scores = athletes.select(
        "ibu_id", F.lit(1.0).alias("amount"), F.lit(0).alias("hops")
    )
    contributions = union_by_name([initial_scores, *hop_contributions])

    base_score = F.get(
        F.lit(_compute_base_scores(contributions, iterations)),
        iterations - F.col("hops"),
    )
    return contributions.groupBy("ibu_id").agg(
        F.sum(F.col("amount") * base_score).alias("score")
    )


def _propagate_scores(
    source_scores: DataFrame, podiums: DataFrame, damping: float
) -> DataFrame:
    """Propagate scores by one hop and return the damped `amount` each podium finisher receives."""
    sums_by_rank = [
        F.expr(f"sum(amount / weight) FILTER (WHERE step > {n})") for n in _PODIUM_RANKS
    ]
    races = source_scores.groupBy("race_id").agg(
        F.array(sums_by_rank).alias("to_steps")
    )
    return (
        null_safe_shuffle_join(podiums, races, ["race_id"])
        .groupBy("ibu_id")
        .agg((damping * F.expr("sum(element_at(to_steps, step))")).alias("amount"))
    )


def _compute_base_scores(contributions: DataFrame, iterations: int) -> list[float]:
    """Return the base score that keeps the mean score at 1 after 0, 1, ... iterations.

    This also redistributes the scores of unbeaten athletes (dangling nodes) uniformly.
    """
    # Collects only one row per hop count.
    totals_by_hops = dict(
        contributions.groupBy("hops").agg(F.sum("amount")).dropna().collect()
    )
    base_scores = [1.0]
    for _ in range(iterations):
        propagated = sum(
            totals_by_hops.get(hops, 0.0) * base
            for hops, base in enumerate(reversed(base_scores), 1)
        )
        base_scores.append(1 - propagated / totals_by_hops.get(0, 1.0))
    return base_scores


def _out_weights(ranked: DataFrame, podiums: DataFrame) -> DataFrame:
    """Count each athlete's losses to podium finishers and flag athletes with any podium finish."""
    ahead_counts = F.array(
        *(F.count_if(F.col("step") <= n) for n in (0, *_PODIUM_RANKS))
    )
    races = podiums.groupBy("race_id").agg(ahead_counts.alias("ahead"))
    return (
        null_safe_join(ranked, races, ["race_id"], "left")
        .groupBy("ibu_id")
        .agg(
            F.sum(F.element_at("ahead", F.col("step"))).alias("weight"),
            F.bool_or(F.col("step").isin(*_PODIUM_RANKS)).alias("receives"),
        )
    )
