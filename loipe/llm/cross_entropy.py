"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are trained, one on the target texts and one on all documents. They share
tokenization, vocabulary and smoothing, so their losses can be subtracted token by token:

    P(w | v) = (max(c(v, w) - 1, 0) + spare(v) * P(w)) / c(v),    P(w) = (c(w) + 1) / (N + V)

`spare(v)` is the number of distinct tokens seen after `v`, and P(w | v) = P(w) if `v` is unknown
or unseen. The vocabulary is every token that occurs at least twice in either corpus, plus an
unknown token. A discount of one also removes a document's own occurrence from the bigram counts
used to score it.

A token's loss is a sum of terms that each depend on one word or one bigram, so both models are
stored in one table of n-gram weights. The most frequent n-grams are broadcast and the rest are
joined, which avoids shuffling hot keys without pruning the models.

Tokens are identified by a 32-bit hash, so a bigram packs into one 64-bit key. Tokens whose hashes
collide (about one in 4,000 per million distinct tokens) are counted as the same token.
"""

from __future__ import annotations

import math
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.llm.batches import Columns, flat_map_batches
from loipe.llm.steps import stored, materialize_and_clean_up
from loipe.llm.words import ALPHANUMERIC_OR_SYMBOLS, TokenizedTexts, mix, run_starts
from loipe.operators.joins import null_safe_join, union_by_name

_MODELS = ("target", "background")
_EVERY_TOKEN, _BOUNDARY = 0, 1
_ID_BITS = 32
_COUNT_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_SHARD = 8 << 20


def cross_entropy_difference(
    documents: DataFrame, target: DataFrame, broadcast_ngrams: int = 1_000_000
) -> DataFrame:
    """Return (doc_id, n_tokens, target_entropy, background_entropy, score), in bits per token.

    `score` is target entropy minus background entropy; lower means more similar to the `text`
    column of `target`. Tokens are runs of alphanumerics or of symbols, with A-Z lowercased, plus an
    end-of-text token, so a null or empty text has one token. Rows with the same doc_id, including
    null, are scored as one document. An empty target yields a uniform target model. Other columns
    are ignored, and `broadcast_ngrams` affects only the query plan.
    """
    spark = documents.sparkSession

    def compute_entropies() -> DataFrame:
        weights = materialize_and_clean_up(
            spark, lambda: _compute_ngram_weights(_count_bigrams(documents, target))
        )
        unknown_loss = weights.where(F.col("key") == _EVERY_TOKEN).first()
        losses = _compute_loss_terms(documents, weights, broadcast_ngrams).groupBy(
            "doc_id"
        )
        n_tokens = F.sum("n_tokens")
        entropies = (
            (F.sum(model) / n_tokens + unknown_loss[model]).alias(f"{model}_entropy")
            for model in _MODELS
        )
        return losses.agg(n_tokens.alias("n_tokens"), *entropies)

    score = F.col("target_entropy") - F.col("background_entropy")
    return materialize_and_clean_up(spark, compute_entropies).withColumn("score", score)


class _TokenBatch:
    """Token ids and bigram keys for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts(texts, ALPHANUMERIC_OR_SYMBOLS)
        self.counts = words.counts + 1
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        token_ids = np.maximum(words.hashes() >> (64 - _ID_BITS), _BOUNDARY + 1).view(
            np.int64
        )
        self.words = np.insert(token_ids, words.firsts[1:], _BOUNDARY)
        self.bigrams = np.roll(self.words, 1) << _ID_BITS | self.words

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and key of every unigram and bigram."""
        return np.tile(self.owners, 2), np.concatenate([self.words, self.bigrams])


class _BroadcastWeights:
    """Lookup table for the broadcast n-gram weights."""

    def __init__(self, table: pa.Table) -> None:
        self._keys = table["key"].to_numpy()
        self.weights = {
            model: np.append(table[model].to_numpy(), 0) for model in _MODELS
        }

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the weight arrays. Missing keys map to -1, a zero weight."""
        return self._index.get_indexer(keys)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._keys)


def _count_bigrams(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Return bigram counts as (key, target, background).

    Bigrams that occur at most once in each corpus are aggregated by context. Each batch is
    pre-aggregated map-side, and its keys are shuffled as one array per shard.
    """
    corpora = dict(zip(_MODELS, (target, documents)))
    all_texts = union_by_name(df.select("text") for df in corpora.values())
    n_bytes = all_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = 1 + n_bytes // _TEXT_BYTES_PER_SHARD

    def count_batch(texts: pa.Array) -> Columns:
        keys, counts = np.unique(_TokenBatch(texts).bigrams, return_counts=True)
        shards = (mix(keys.view(np.uint64)) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shards, kind="stable")
        starts = run_starts(shards[order])
        offsets = np.append(starts, len(order))
        return {
            "shard": shards[order[starts]],
            "keys": pa.ListArray.from_arrays(offsets, keys[order]),
            "counts": pa.ListArray.from_arrays(offsets, counts[order].astype(np.int32)),
        }

    schema = "shard long, keys array<long>, counts array<int>"
    partial_counts = union_by_name(
        flat_map_batches(
            df, count_batch, schema, slice_bytes=_COUNT_BATCH_BYTES
        ).withColumn("model", F.lit(model))
        for model, df in corpora.items()
    )
    by_shard = partial_counts.groupBy("shard")
    return stored(
        by_shard.applyInArrow(_merge_counts, "key long, target long, background long")
    )


def _merge_counts(shard: pa.Table) -> pa.Table:
    keys, inverse = np.unique(
        pc.list_flatten(shard["keys"]).to_numpy(), return_inverse=True
    )
    counts = pc.list_flatten(shard["counts"]).to_numpy()
    row_indices = pc.list_parent_indices(shard["keys"])
    totals = {
        model: np.bincount(
            inverse,
            counts * pc.equal(shard["model"], model).take(row_indices).to_numpy(),
        )
        for model in _MODELS
    }
    is_repeated = np.maximum(*totals.values()) > 1
    contexts = keys >> _ID_BITS << _ID_BITS
    keys, inverse = np.unique(
        np.where(is_repeated, keys, contexts), return_inverse=True
    )
    sums = {
        model: np.bincount(inverse, total).astype(np.int64)
        for model, total in totals.items()
    }
    return pa.table({"key": keys, **sums})


def _compute_ngram_weights(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's loss term. The `_EVERY_TOKEN` row holds the unknown-token loss."""
    context = F.shiftrightunsigned("key", _ID_BITS)
    word = F.pmod("key", F.lit(1 << _ID_BITS))
    bigrams = counts.withColumns({"context": context, "word": word})
    is_bigram = F.col("word") != _EVERY_TOKEN
    spare_cols = [f"{model}_spare" for model in _MODELS]
    successor_counts = (
        F.when(is_bigram, F.least(m, F.lit(1))).otherwise(F.col(m)) for m in _MODELS
    )
    # Context counts equal unigram counts, since the end token doubles as the start token.
    unigrams = stored(
        bigrams.groupBy(F.col("context").alias("key")).agg(
            *map(_sum_or_zero, _MODELS),
            *(F.sum(n).alias(name) for n, name in zip(successor_counts, spare_cols)),
        )
    )
    is_repeated = F.greatest(*_MODELS) > 1
    totals = unigrams.agg(
        F.count_if(is_repeated).alias("known"),
        *map(_sum_or_zero, _MODELS),
        *(
            F.count_if(~is_repeated & (F.col(m) > 0)).alias(f"{m}_unknown")
            for m in _MODELS
        ),
    ).first()
    smoothed_totals = {model: totals[model] + totals["known"] + 1 for model in _MODELS}
    unknown_counts = {model: totals[f"{model}_unknown"] + 1 for model in _MODELS}

    def unigram_weight(model: str) -> Column:
        count = F.col(model)
        backoff_loss = F.when(
            count > 0, F.log2(count / F.col(f"{model}_spare"))
        ).otherwise(0.0)
        return (F.log2(unknown_counts[model] / (count + 1)) + backoff_loss).alias(model)

    def bigram_weight(model: str) -> Column:
        backoff_count = F.col(f"{model}_spare") * (
            (F.col(f"{model}_word") + 1) / smoothed_totals[model]
        )
        discounted = F.col(model) - 1
        return (
            F.when(discounted > 0, -F.log2(1 + discounted / backoff_count))
            .otherwise(0.0)
            .alias(model)
        )

    vocab = unigrams.where(is_repeated)
    context_stats = vocab.select(F.col("key").alias("context"), *spare_cols)
    word_counts = vocab.select("key", *_MODELS).toDF(
        "word", *(f"{model}_word" for model in _MODELS)
    )
    bigram_stats = null_safe_join(bigrams.where(is_bigram), context_stats, ["context"])
    level = F.floor(4 * F.log2("background")).alias("level")
    weights = vocab.select("key", level, *map(unigram_weight, _MODELS)).union(
        null_safe_join(bigram_stats, word_counts, ["word"]).select(
            "key", level, *map(bigram_weight, _MODELS)
        )
    )
    unknown_loss = counts.sparkSession.range(1).select(
        F.lit(_EVERY_TOKEN).alias("key"),
        *(
            F.lit(math.log2(smoothed_totals[model] / unknown_counts[model])).alias(
                model
            )
            for model in _MODELS
        ),
    )
    return union_by_name([weights.where(F.isnotnull("level")), unknown_loss])


def _compute_loss_terms(
    documents: DataFrame, weights: DataFrame, broadcast_ngrams: int
) -> DataFrame:
    """Return rows that sum by doc_id to each document's token count and total n-gram weights."""
    level_counts = sorted(
        weights.groupBy("level").count().dropna().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in level_counts)
    broadcast_levels = [
        level
        for (level, _), n_rows in zip(level_counts, running_totals)
        if n_rows <= broadcast_ngrams
    ]
    is_frequent = F.col("level") >= min(broadcast_levels, default=math.inf)
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        _BroadcastWeights(weights.where(is_frequent).drop("level").toArrow())
    )

    def sum_frequent_weights(texts: pa.Array, doc_ids: pa.Array) -> Columns:
        tokens = _TokenBatch(texts)
        text_indices, keys = tokens.ngrams()
        weight_indices = broadcast_weights.value.places(keys)
        sums = {
            m: np.bincount(
                text_indices, broadcast_weights.value.weights[m][weight_indices]
            )
            for m in _MODELS
        }
        return {"doc_id": doc_ids, "n_tokens": tokens.counts, **sums}

    def extract_rare_ngrams(texts: pa.Array, doc_ids: pa.Array) -> Columns:
        text_indices, keys = _TokenBatch(texts).ngrams()
        is_rare = broadcast_weights.value.places(keys) < 0
        return {"doc_id": doc_ids.take(text_indices[is_rare]), "key": keys[is_rare]}

    sums_schema = "doc_id long, n_tokens long, target double, background double"
    rare_ngrams = flat_map_batches(
        documents, extract_rare_ngrams, "doc_id long, key long", "doc_id"
    )
    rare_weights = null_safe_join(
        rare_ngrams, weights.where(~is_frequent), ["key"]
    ).select("doc_id", *_MODELS)
    return union_by_name(
        [
            flat_map_batches(documents, sum_frequent_weights, sums_schema, "doc_id"),
            rare_weights,
        ]
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)
