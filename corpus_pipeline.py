"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. Its
output is checkpointed to Parquet before the next stage reads it. Every stage accepts null, empty
and very long texts, duplicate rows, extra columns and empty input; see the individual operators
for how these are handled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loipe.llm import decontamination, jaccard, mixing, secret_scan
from loipe.llm.corpus import Corpus
from loipe.scratch import IterationCheckpoint
from loipe.session import apply_defaults


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents; no-op without labels."""
    return Corpus(spark, sf_dir).quality_classifier(docs).drop_rejected(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id; texts with no words are all kept."""
    apply_defaults(spark)
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item."""
    return decontamination.drop_contaminated(
        docs, Corpus(spark, sf_dir).read("benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text, keeping all rows and leaving clean texts unchanged."""
    return secret_scan.redact_secrets(docs)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources weighted by sqrt(size), preserving the row count and ordering by position."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).orderBy("position")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each checkpoint is kept in the session's shared directory until the next one is complete.
    """
    docs = Corpus(spark, sf_dir).read("documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.advance(partial(stage, spark, docs, sf_dir))
    return docs
