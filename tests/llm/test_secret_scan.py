"""Test the prefiltered secret scan against a full-text regex scan. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loipe.llm import checksums, queries, secret_scan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    row_multiset,
    documents,
    with_clashing_columns,
)

KEYWORD = "(password|passwd|secret|token|api_?key)"
ASSIGN = rf"""(?ai){KEYWORD}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = (
    ("assign", ASSIGN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
FRAGMENTS = """token TOKEN paſſwd Passwd api_key apiKey secret : = " ' abc abcdef012345
    ABCDEF012345 AKIA akia QWERTY12 é 𝒳 - \x00""".split() + [" ", "\n"]
SCANNER = secret_scan.SecretScanner()


def reference_scan(text):
    findings = (
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(BASE)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def digits(number, alphabet, length):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(length))
    )


def generate_fake_keys():
    body = "MadeUpForThisTest0" + "x" * 12
    yield "registry_token", f"ghp_{body}{digits(zlib.crc32(body.encode()), checksums.BASE62, 6)}"
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    yield "wallet_key", digits(int.from_bytes(payload), checksums.BASE58, 111)
    checksum = checksums.bech32_polymod("age-secret-key-", "z" * 52 + "q" * 6) ^ 1
    yield "age_key", f"age-secret-key-1{'z' * 52}{digits(checksum, checksums.BECH32, 6)}".upper()


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=40).map("".join))
def test_prefiltered_scan_matches_reference(text):
    assert SCANNER.find(text) == reference_scan(text)


def test_match_below_min_length_still_consumes_input():
    assert (
        SCANNER.find("token:token:abcdefg")
        == reference_scan("token:token:abcdefg")
        == []
    )


@pytest.mark.parametrize(("kind", "key"), list(generate_fake_keys()))
def test_reports_only_keys_with_valid_checksum(kind, key):
    assert SCANNER.find(f"é {key}.") == [(kind, 2, 2 + len(key))]
    assert (
        SCANNER.find(f"é {key[:25]}{'3' if key[25] != '3' else '4'}{key[26:]}.") == []
    )


def test_bech32_accepts_spec_test_vector():
    assert checksums.has_valid_bech32_checksum(
        "A12UEL5L"
    ) and not checksums.has_valid_bech32_checksum("A12UEL5M")


def test_report_counts_and_hashes_base_findings_over_full_text(spark, tmp_path):
    registry_token = dict(generate_fake_keys())["registry_token"]
    text_with_trailing_secrets = (
        f"{VERY_LONG_TEXT} 𝒳 token = '{'c0ffee' * 5}' AKIA{'X' * 16}"
    )
    rows = [*EDGE_CASE_ROWS, (1, text_with_trailing_secrets), (2, registry_token)]
    df = with_clashing_columns(documents(spark, rows))
    df.write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        kinds = [kind for kind, _, _ in reference_scan(text)]
        base_spans = ",".join(
            ":".join(map(str, finding)) for finding in reference_scan(text)
        )
        counts = (kinds.count(kind) for kind, *_ in BASE)
        spans = "registry_token:0:40" if text == registry_token else base_spans
        return doc_id, *counts, hashlib.sha256(base_spans.encode()).hexdigest(), spans

    assert row_multiset(queries.secret_report(spark, str(tmp_path))) == row_multiset(
        build_expected_row(*row) for row in rows
    )


def test_redaction_updates_text_and_length_only_for_rows_with_secrets(spark):
    pem_block = (
        f"-----BEGIN PRIVATE KEY-----\n{'MadeUp' * 8}\n-----END PRIVATE KEY-----"
    )
    original = f"é secret={'ab' * 20} and {pem_block}!"
    redacted = "é [REDACTED] and [REDACTED]!"

    def build_df(text):
        rows = [(1, text, len(text)), *((*row, None) for row in EDGE_CASE_ROWS)]
        return with_clashing_columns(documents(spark, rows, "n_chars long"))

    assert row_multiset(secret_scan.redact_secrets(build_df(original))) == row_multiset(
        build_df(redacted)
    )
    assert secret_scan.redact_secrets(documents(spark, [])).isEmpty()
