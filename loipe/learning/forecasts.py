"""Pre-race forecasts of top-ten probability and finish time.

Both models are trained on the races before a cut-off, then saved and reloaded to score the rest.
To avoid leakage, features use only the calendar, the start list and strictly earlier outcomes.
Without training data, predictions fall back to uniform probabilities and the default pace.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.codes import INDIVIDUAL_DISCIPLINES
from loipe.files import OutputDirectory
from loipe.functions.instants import as_utc
from loipe.functions.seasons import season_year
from loipe.functions.text import null_if_missing, whole
from loipe.operators.groups import SkewAwareGroups
from loipe.operators.joins import null_safe_join
from loipe.operators.scans import count_before, last_non_null_before, sum_before
from loipe.scratch import materialise

log = logging.getLogger(__name__)

# The names under which the fitted models are saved in the model directory.
TOP_TEN_MODEL = "top_ten_model"
FINISH_TIME_MODEL = "finish_time_model"

_TOP_N = 10
# Caps a race's total training weight at this many starts, so one open race cannot dominate the fit.
_FULL_FIELD_SIZE = 100
# Pseudo-count of average races used to shrink historical means towards zero.
_PRIOR_RACES = 1
# Outlier threshold for the pace feature: the absolute log ratio of a time to its race's median.
_MAX_RELATIVE_GAP = 0.2
# Defaults for races where no better estimate is available.
_USUAL_KM = 12.5
_USUAL_ALTITUDE_KM = 0.8
_USUAL_SECONDS_PER_KM = 170.0
_DISCIPLINE_FLAGS = {f"is_{code.lower()}": code for code in INDIVIDUAL_DISCIPLINES}


@dataclass(frozen=True)
class Forecast:
    """Held-out predictions and their evaluation metric, which is None if there are no rows."""

    predictions: DataFrame
    quality: float | None


def predict_top_ten(starts: DataFrame, cutoff: datetime, model_dir: str) -> Forecast:
    """Predict each held-out starter's `probability` of a top-ten finish; `quality` is ROC AUC."""
    features_df = build_top_ten_features(starts)
    feature_cols = [
        "field_odds",
        "placing",
        "edge",
        "top_rate",
        "unranked",
        "experience",
    ]
    classifier = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
    )
    output_dir = OutputDirectory(starts.sparkSession, model_dir, TOP_TEN_MODEL)
    held_out, is_fitted = _fit_and_score(
        classifier, feature_cols, features_df, cutoff, output_dir
    )
    probability = (
        vector_to_array("probability")[1] if is_fitted else _baseline_probability()
    )
    scored = materialise(
        held_out.select("race_id", "ibu_id", "label", probability.alias("probability"))
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if scored.isEmpty() else evaluator.evaluate(scored)
    log.info("Area under the ROC curve on the held-out races: %s", auc)
    in_top_ten = F.col("label").cast("boolean").alias("in_top_ten")
    return Forecast(scored.select("race_id", "ibu_id", in_top_ten, "probability"), auc)


def build_top_ten_features(starts: DataFrame) -> DataFrame:
    """Return each start with its `label`, sample `weight` and pre-race features."""
    df = materialise(starts.select("race_id", "ibu_id", "race_start", "rank"))
    race_groups = SkewAwareGroups.of(df, "race_id")
    rank, field_size = F.col("rank"), F.col("field")
    in_top_ten = (rank <= _TOP_N).eqNullSafe(True).cast("double")
    baseline = _baseline_probability()
    with_history = _with_historical_means(
        race_groups.aggregate(field=F.count("*")).rows(),
        "ibu_id",
        placing=F.when(
            rank.isNotNull(), F.least((rank - 0.5) / field_size, F.lit(1.0)) - 0.5
        ),
        top_rate=in_top_ten - baseline,
        unranked=rank.isNull().cast("double"),
    )
    return (
        race_groups.regroup(with_history)
        .aggregate(field_placing=F.avg("placing"))
        .rows()
        .withColumns(
            {
                "label": in_top_ten,
                "weight": _sample_weight(),
                "field_odds": F.log(baseline / (1 - baseline)),
                "edge": F.col("field_placing") - F.col("placing"),
                "experience": F.log1p("placing_count"),
            }
        )
    )


def predict_finish_times(
    starts: DataFrame,
    competitions: DataFrame,
    events: DataFrame,
    cutoff: datetime,
    model_dir: str,
) -> Forecast:
    """Compute `predicted_seconds` for each held-out finisher; `quality` is the mean relative error.

    `competitions` and `events` are the typed tables. The model is linear in log time per
    kilometre, so predictions are always positive and an unseen race type gets a mid-range pace.
    Huber loss makes the fit robust to mistyped times and distances.
    """
    features_df = build_finish_time_features(starts, competitions, events).dropna(
        subset="label"
    )
    feature_cols = [
        *_DISCIPLINE_FLAGS,
        "sex",
        "altitude_km",
        "decades",
        "pace",
        "field_pace",
    ]
    regressor = LinearRegression(
        loss="huber", weightCol="weight", regParam=1e-4, maxIter=40, tol=1e-4
    )
    output_dir = OutputDirectory(starts.sparkSession, model_dir, FINISH_TIME_MODEL)
    held_out, is_fitted = _fit_and_score(
        regressor, feature_cols, features_df, cutoff, output_dir
    )
    predicted = (
        F.col("km") * _USUAL_SECONDS_PER_KM * (F.exp("prediction") if is_fitted else 1)
    )
    scored = held_out.select(
        "race_id", "ibu_id", "seconds", predicted.alias("predicted_seconds")
    )
    error = scored.agg(
        F.avg(F.abs(F.col("predicted_seconds") / F.col("seconds") - 1))
    ).first()[0]
    log.info("Mean relative error on the held-out races: %s", error)
    return Forecast(scored, error)


def build_finish_time_features(
    starts: DataFrame, competitions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each start with its `label` (null if unfinished), `weight` and pre-race features."""
    seconds = F.when(F.col("rank").isNotNull(), F.col("seconds")).alias("seconds")
    df = materialise(starts.select("race_id", "ibu_id", "race_start", seconds))
    race_groups = SkewAwareGroups.of(df, "race_id")
    with_race_stats = (
        race_groups.aggregate(field=F.count("*")).median(typical="seconds").rows()
    )
    log_ratio = F.log(F.try_divide("seconds", "typical"))
    with_history = _with_historical_means(
        with_race_stats,
        "ibu_id",
        pace=F.when(F.abs(log_ratio) < _MAX_RELATIVE_GAP, log_ratio),
    )
    df = (
        race_groups.regroup(with_history.drop("typical"))
        .aggregate(field_pace=F.avg("pace"))
        .rows()
    )
    return null_safe_join(
        df, materialise(_build_race_features(competitions, events)), ["race_id"]
    ).withColumns(
        {
            "label": F.log(F.col("seconds") / F.col("km") / _USUAL_SECONDS_PER_KM),
            "weight": _sample_weight(),
            "decades": (season_year("race_start") - 2000) / 10,
        }
    )


def _build_race_features(competitions: DataFrame, events: DataFrame) -> DataFrame:
    """Build one row of calendar features per race, imputing nulls and resolving conflicts.

    A race id normally ends in its category and discipline. That suffix is used to choose among
    duplicate rows and to fill a missing category. A missing distance gets the race type's median.
    """
    is_valid_km = F.col("km").rlike(whole(r"[1-9][0-9]{0,2}(?:\.[0-9]+)?"))
    category = F.coalesce(null_if_missing("cat_id"), F.substring("race_id", -4, 2))
    sex = (
        F.when(category.endswith("W"), 1).when(category.endswith("M"), -1).otherwise(0)
    )
    race_attributes = F.struct(
        F.col("race_id").endswith(F.concat(category, "discipline_id")).alias("fits_id"),
        F.when(is_valid_km, F.col("km").cast("double")).alias("km"),
        sex.alias("sex"),
        "discipline_id",
        "event_id",
    )
    races = competitions.groupBy("race_id").agg(F.max(race_attributes).alias("stated"))
    races = materialise(races.select("race_id", "stated.*"))
    race_type_keys = ["sex", "discipline_id"]
    median_distances = races.groupBy(race_type_keys).agg(
        F.percentile_approx("km", 0.5).alias("usual_km")
    )
    altitudes = events.groupBy("event_id").agg(
        (F.max("altitude") / 1000).alias("altitude_km")
    )
    valid_altitudes = altitudes.filter(
        F.col("altitude_km").between(0, 5) & F.col("event_id").isNotNull()
    )
    return null_safe_join(
        null_safe_join(races, median_distances, race_type_keys),
        valid_altitudes,
        ["event_id"],
        "left",
    ).select(
        "race_id",
        "sex",
        F.coalesce("km", "usual_km", F.lit(_USUAL_KM)).alias("km"),
        F.ifnull("altitude_km", F.lit(_USUAL_ALTITUDE_KM)).alias("altitude_km"),
        *(
            F.col("discipline_id").eqNullSafe(code).alias(flag)
            for flag, code in _DISCIPLINE_FLAGS.items()
        ),
    )


def _with_historical_means(df: DataFrame, key: str, **metrics: Column) -> DataFrame:
    """Add each metric's smoothed mean and count over the key's rows with an earlier `race_start`.

    Rows with the same timestamp share the running totals of the first, preventing leakage.
    """
    running_totals = {name: sum_before(metric) for name, metric in metrics.items()}
    running_totals |= {
        f"{name}_count": count_before(metric.isNotNull())
        for name, metric in metrics.items()
    }
    totals_if_first = F.when(
        ~F.col("race_start").eqNullSafe(F.col("previous")), F.struct(*running_totals)
    )
    scanned = SkewAwareGroups.of(materialise(df), key).scan(
        ["race_start"],
        running_totals | {"previous": last_non_null_before("race_start")},
        {"of_first": last_non_null_before(totals_if_first)},
    )
    prior_totals = F.coalesce(totals_if_first, "of_first")
    means = {
        name: F.col(name) / (F.col(f"{name}_count") + _PRIOR_RACES) for name in metrics
    }
    with_totals = scanned.rows().select(
        *df.columns, *(prior_totals[name].alias(name) for name in running_totals)
    )
    return with_totals.withColumns(means)


def _baseline_probability() -> Column:
    return F.least(_TOP_N / F.col("field"), F.lit(0.95))


def _sample_weight() -> Column:
    return F.least(_FULL_FIELD_SIZE / F.col("field"), F.lit(1.0))


def _fit_and_score(
    estimator: Estimator,
    feature_cols: list[str],
    df: DataFrame,
    cutoff: datetime,
    output_dir: OutputDirectory,
) -> tuple[DataFrame, bool]:
    """Return the held-out rows, scored if training data exists, and whether a model was fitted."""
    df = materialise(df)
    is_train = F.col("race_start") < as_utc(cutoff)
    if df.filter(is_train).isEmpty():
        log.warning(
            "There are no races before %s to learn from; predicting the priors.", cutoff
        )
        return df.filter(~is_train), False
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
    )
    pipeline.fit(df.filter(is_train)).write().overwrite().save(output_dir.claim())
    return PipelineModel.load(output_dir.path).transform(df.filter(~is_train)), True
