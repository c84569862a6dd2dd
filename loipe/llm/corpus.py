"""Access to a directory of corpus tables, and the train/holdout split for each model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loipe.llm.quality_classifier import QualityClassifier, TrainingConfig
from loipe.llm.steps import join_lookup
from loipe.session import apply_defaults


@dataclass(frozen=True)
class HoldoutFold:
    """Documents excluded from training, selected by `crc32(str(doc_id)) % modulus == remainder`."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        """Return a boolean column marking rows in this fold. It is false for a null doc_id."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder).alias("held_out")


QUALITY_FOLD = HoldoutFold(3, 1)
TOXICITY_FOLD = LANGUAGE_FOLD = HoldoutFold(4, 2)

# Oversample labels, since some refer to duplicate or removed documents.
_LABELS_PER_EXAMPLE = 20


class Corpus:
    """A directory with the Parquet tables `documents`, `labels`, `benchmark` and `embeddings`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        apply_defaults(spark)
        self._spark = spark
        self._path = path

    def read(self, name: str) -> DataFrame:
        """Read the named table with all its columns."""
        return self._spark.read.parquet(f"{self._path}/{name}.parquet")

    def examples(
        self,
        documents: DataFrame,
        label_col: str,
        fold: HoldoutFold,
        sample_size: int | None = None,
    ) -> DataFrame:
        """Return (text, label) for documents outside `fold` with a `label_col` value in `labels`.

        For models that train on a sample anyway, the labels can first be downsampled to roughly
        `sample_size` rows, so that joining them to their texts does not shuffle the corpus.
        """
        labels = self.read("labels").select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        )
        labels = labels.dropna().filter(~fold.held_out())
        if sample_size is not None:
            labels = labels.filter(
                F.pmod(F.xxhash64("doc_id"), max(labels.count(), 1)) < sample_size
            )
        return join_lookup(documents.select("doc_id", "text"), labels, ["doc_id"]).drop(
            "doc_id"
        )

    def quality_classifier(
        self, documents: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> QualityClassifier:
        """Fit a quality classifier on a sample of labeled documents outside the holdout fold."""
        sample_size = _LABELS_PER_EXAMPLE * config.max_texts
        examples = self.examples(documents, "quality", QUALITY_FOLD, sample_size)
        return QualityClassifier.fit(examples, config)
