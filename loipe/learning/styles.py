"""Athlete similarity search and style clustering on ski speed, shooting speed and misses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.files import JsonStateFile
from loipe.operators.neighbours import nearest_neighbours
from loipe.reporting.splits import SKILL_COLUMNS
from loipe.scratch import materialise
from loipe.session import run_concurrently


@dataclass(frozen=True)
class SkillScaler:
    """The mean and population standard deviation of each skill, in `SKILL_COLUMNS` order."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, profiles: DataFrame) -> SkillScaler:
        """Fit the scaler to the profiles. A constant skill gets a deviation of exactly 0."""
        deviations = (
            F.when(F.min(skill) < F.max(skill), F.stddev_pop(skill)).otherwise(0.0)
            for skill in SKILL_COLUMNS
        )
        return cls(
            *profiles.agg(
                F.array(*map(F.avg, SKILL_COLUMNS)), F.array(*deviations)
            ).first()
        )

    def points(self, profiles: DataFrame) -> DataFrame:
        """Return the profiles with each skill standardised to a z-score."""
        scaled = (
            ((F.col(skill) - mean) / deviation if deviation else F.lit(0.0)).alias(
                skill
            )
            for skill, mean, deviation in zip(
                SKILL_COLUMNS, self.means, self.deviations
            )
        )
        return profiles.select("ibu_id", *scaled)


def find_similar_athletes(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each athlete's exact `k` nearest neighbours by standardised skill profile."""
    profiles = materialise(profiles)
    neighbours = nearest_neighbours(
        SkillScaler.fit(profiles).points(profiles), "ibu_id", SKILL_COLUMNS, k
    )
    return neighbours.withColumnRenamed("neighbour", "similar_id")


def cluster_styles(
    profiles: DataFrame, model_dir: str, k: int = 4, num_runs: int = 4
) -> DataFrame:
    """Return each athlete's cluster (numbered fastest skiers first) and distance to its centroid.

    K-means can converge to a poor local optimum, so the best of `num_runs` fits is kept. The scaler
    and centroids are saved in `styles.json`, which is enough to assign a new athlete to a cluster.
    """
    profiles = materialise(profiles)
    scaler = SkillScaler.fit(profiles)
    points = scaler.points(profiles).withColumn(
        "features", array_to_vector(F.array(*SKILL_COLUMNS))
    )
    if profiles.isEmpty():
        return points.select(
            "ibu_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    labelled = _fit_best_kmeans(points, k, num_runs).transform(points)
    # At most k rows. Recompute the centroids because k-means may stop before fully converging.
    centroids_df = labelled.groupBy("prediction").agg(
        F.array(*map(F.avg, SKILL_COLUMNS)).alias("centre")
    )
    centroid_rows = sorted(centroids_df.collect(), key=lambda row: row.centre)
    centroids = [row.centre for row in centroid_rows]
    JsonStateFile(profiles.sparkSession, f"{model_dir}/styles.json").write(
        skills=SKILL_COLUMNS,
        means=scaler.means,
        deviations=scaler.deviations,
        centres=centroids,
    )

    labels = F.lit([row.prediction for row in centroid_rows])
    cluster = (F.array_position(labels, F.col("prediction")) - 1).cast("int")
    centroid = F.get(F.lit(centroids), cluster)
    return labelled.select(
        "ibu_id",
        cluster.alias("cluster"),
        _distance_to_centroid(centroid).alias("distance"),
    )


def _fit_best_kmeans(points: DataFrame, k: int, num_runs: int) -> KMeansModel:
    def fit_with_seed(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(k=k, seed=seed, maxIter=30, tol=0.01).fit(points)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return -num_non_empty, model.summary.trainingCost, model

    runs = run_concurrently(
        points.sparkSession, *(partial(fit_with_seed, seed) for seed in range(num_runs))
    )
    return min(runs, key=lambda run: run[:2])[2]


def _distance_to_centroid(centroid: Column) -> Column:
    return F.sqrt(
        reduce(
            add,
            (
                (F.col(skill) - centroid[i]) ** 2
                for i, skill in enumerate(SKILL_COLUMNS)
            ),
        )
    )
