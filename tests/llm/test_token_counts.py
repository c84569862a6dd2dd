"""Test cached token counts against the underlying tokenizer libraries."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loipe.llm.token_counts import TokenCache
from loipe.llm.tokenizer_files import load_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    with_clashing_columns,
)

FRAGMENTS = [*"  ▁\n\tÁﬁ😀\x00.", "   ", "the", "ing", "<s>", "12"]


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def expected_token_counts(rows, encode):
    return row_multiset(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


def test_word_deduplication_preserves_token_counts(spark, pieces):
    tokenizer = load_tokenizer(spark, tokenizer_path("piece_bpe_32k.model"))
    assert tokenizer.splits_at_words

    @settings(max_examples=1000, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_counts_match(texts):
        assert tokenizer.count(pa.array(texts)).tolist() == [
            len(pieces.encode(t)) for t in texts
        ]

    assert_counts_match()


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_appends_only_distinct_cache_misses(request, session, tmp_path, pieces):
    spark = request.getfixturevalue(session)
    cache = TokenCache(spark, str(tmp_path), tokenizer_path("piece_bpe_32k.model"))
    assert cache.count_tokens(documents(spark, [])).isEmpty()
    for rows in (EDGE_CASE_ROWS[:5], EDGE_CASE_ROWS, EDGE_CASE_ROWS):
        df = with_clashing_columns(documents(spark, rows))
        assert row_multiset(cache.count_tokens(df)) == expected_token_counts(
            rows, pieces.encode
        )
        assert cache.entries().count() == len({text or "" for _, text in rows})


def test_cached_counts_are_reused_only_for_same_tokenizer(spark, tmp_path):
    df = documents(spark, [(1, "one <|endoftext|>"), (2, " one <|endoftext|>  ")])
    cache = TokenCache(spark, str(tmp_path), tokenizer_path("piece_bpe_32k.model"))
    cache_entry_df = df.filter("doc_id = 1").select(
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.lit(77).cast("long").alias("n_tokens"),
    )
    cache_entry_df.union(cache_entry_df).write.parquet(cache.path)
    assert row_multiset(cache.count_tokens(df, F.trim)) == row_multiset(
        [(1, 17, 77), (2, 17, 77)]
    )

    other_tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    counts_df = TokenCache(
        spark, str(tmp_path), tokenizer_path("word_bpe_49k.json")
    ).count_tokens(df)
    assert row_multiset(counts_df) == expected_token_counts(
        df.collect(),
        lambda text: other_tokenizer.encode(text, add_special_tokens=False),
    )
