"""Tests for tokenization, token hashing and the steps shared by the operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loipe.llm import words
from loipe.llm.steps import bounded_sample
from tests.llm.corpora import row_multiset, documents

PATTERNS = {
    words.NON_WHITESPACE: r"[^\x20\x09-\x0D]+",
    words.ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXTS = st.lists(st.text("aaaaaaAZ9_.\x00\x1c \t\n\x0bÉ 𝒳", max_size=60), min_size=1)


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokens_spans_and_hashes_match_regex_reference(texts, char_classes):
    tokenized = words.TokenizedTexts(pa.array(["skipped", *texts])[1:], char_classes)
    matches_by_text = [
        list(re.finditer(PATTERNS[char_classes], t.encode().lower().decode()))
        for t in texts
    ]
    matches = [match for text_matches in matches_by_text for match in text_matches]
    tokens = [match[0].encode() for match in matches]
    assert tokenized.counts.tolist() == list(map(len, matches_by_text))
    assert tokenized.spelled().to_pylist() == tokens
    indices = np.arange(len(matches))
    assert list(zip(*tokenized.span(indices, indices))) == [
        match.span() for match in matches
    ]
    hashes = tokenized.hashes().tolist()
    assert len({*hashes}) == len({*tokens}) == len({*zip(hashes, tokens)})


def test_bounded_sample_respects_stratum_limits_regardless_of_partitioning(spark):
    rows = [(n, f"{n:04}", "many") for n in range(900)] + [(1, "few", "few")] * 500
    rows += [(n, f"{n:0100}", "long") for n in range(200)]
    df = documents(spark, rows, "lang string")
    sample = row_multiset(bounded_sample(df, ["lang"], max_rows=50, max_bytes=2000))
    strata = [lang for _, _, lang in sample.elements()]
    assert 35 <= strata.count("many") <= 50 and 10 <= strata.count("long") <= 20
    assert strata.count("few") == 1
    assert row_multiset(bounded_sample(df.repartition(3), ["lang"], 50, 2000)) == sample
