"""Queries that run each corpus operator on full tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loipe.llm import (
    cross_entropy,
    decontamination,
    embedding_dedup,
    jaccard,
    mixing,
    secret_scan,
)
from loipe.llm.corpus import LANGUAGE_FOLD, QUALITY_FOLD, TOXICITY_FOLD, Corpus
from loipe.llm.language_id import LanguageModel
from loipe.llm.token_counts import TokenCache
from loipe.llm.toxicity import ToxicityModel
from loipe.scratch import new_output_path

TOXICITY_THRESHOLD = 0.3
TOXICITY_LABELS = 500_000
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
BASE_SECRET_KINDS = ("assign", "access", "hex")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by five-word shingle Jaccard similarity >= 0.8."""
    return jaccard.find_similar_groups(Corpus(spark, data_dir).read("documents"))


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between high-quality examples and the corpus."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.read("documents")
    target = corpus.examples(documents, "quality", QUALITY_FOLD).filter("label = 1")
    return cross_entropy.cross_entropy_difference(documents, target)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-length sampling order, weighting sources by the square root of their size."""
    documents = Corpus(spark, data_dir).read("documents").select("doc_id", "source")
    return mixing.mix_sources(documents, mixing.tempered_weights(documents))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the three base kinds."""
    documents = Corpus(spark, data_dir).read("documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.find_secrets(documents).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and component within its label, at cosine similarity >= 0.93."""
    return embedding_dedup.find_near_duplicate_vectors(
        Corpus(spark, data_dir).read("embeddings")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, n_labels: int | None = TOXICITY_LABELS
) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages.

    The model is trained on a random sample of about `n_labels` labels, or on all labels if None.
    """
    corpus = Corpus(spark, data_dir)
    documents = corpus.read("documents").select("doc_id", "text")
    model = ToxicityModel.fit(
        corpus.examples(documents, "toxic", TOXICITY_FOLD, n_labels)
    )
    return model.score(documents).select(
        "doc_id",
        TOXICITY_FOLD.held_out(),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on declared languages outside the holdout set."""
    documents = Corpus(spark, data_dir).read("documents")
    model = LanguageModel.fit(documents.filter(~LANGUAGE_FOLD.held_out()))
    predictions = model.identify(documents.select("doc_id", "text"))
    return predictions.select("doc_id", LANGUAGE_FOLD.held_out(), "lang_pred", "score")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and the items matched."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.read("documents").select("doc_id", "text")
    return decontamination.find_contamination(
        documents, corpus.read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    Without `cache_dir`, the cache starts empty. `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    cache = TokenCache(
        spark, cache_dir or new_output_path(spark, "token-counts"), tokenizer_path
    )
    counts = cache.count_tokens(Corpus(spark, data_dir).read("documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.read("documents").select("doc_id", "text")
    scored = corpus.quality_classifier(documents).classify(documents)
    return scored.select("doc_id", QUALITY_FOLD.held_out(), "score", "predicted")
