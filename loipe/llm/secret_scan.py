"""Secret detection using an Aho-Corasick prefilter, anchored regexes and checksum validation.

The automaton scans a case-folded copy of the text in which all hexadecimal digits map to one
symbol. A long hexadecimal run then becomes an ordinary keyword, so a single pass finds every
candidate start offset and no regex has to search the text.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.llm import checksums
from loipe.llm.batches import Columns, add_batch_columns

MASK = "[REDACTED]"

_FOLD_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Every match of `pattern` must start with a keyword, ignoring case."""

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[re.Match[str]], bool] = bool


RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]{24,}"),
    SecretRule(
        "registry_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(gh[pousr]|npm)_[0-9A-Za-z]{36}",
        lambda match: checksums.has_valid_crc32(match[0]),
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{checksums.BASE58}]{{107}}",
        lambda match: checksums.has_valid_base58_checksum(match[0]),
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        lambda match: checksums.has_valid_bech32_checksum(match[0]),
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]{32,}+-----END \1-----",
    ),
)


class Finding(NamedTuple):
    """The span of a full match, in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Finds and redacts secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            # Truncate a rule's keywords to the same length so hits are ordered by start offset.
            length = min(map(len, rule.keywords))
            for keyword in {_fold_text(keyword[:length]) for keyword in rule.keywords}:
                rule_ids_by_keyword[keyword].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[Finding]:
        """Find each rule's leftmost non-overlapping matches and return the valid ones.

        Findings are sorted by start offset, then by rule order.
        """
        matches, next_start = [], [0] * len(self._rules)
        for last_index, (length, rule_ids) in self._automaton.iter(_fold_text(text)):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                if start >= next_start[rule_id] and (
                    match := self._patterns[rule_id].match(text, start)
                ):
                    next_start[rule_id] = match.end()
                    if self._rules[rule_id].is_valid(match):
                        matches.append((start, rule_id, match.end()))
        return [
            Finding(self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]

    def redact(self, text: str) -> str | None:
        """Replace each run of overlapping findings with `MASK`; return None if there are none."""
        parts, cursor = [], 0
        for _, start, end in self.find(text):
            if start >= cursor:
                parts += [text[cursor:start], MASK]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) as returned by `SecretScanner.find`.

    The array is empty for null or empty text. Each text is scanned in full, regardless of length.
    """
    scanner = SecretScanner(rules)

    def scan_batch(texts: pa.Array) -> Columns:
        return {"secrets": [scanner.find(text) for text in texts.to_pylist()]}

    return add_batch_columns(
        documents,
        scan_batch,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Mask secrets in `text` and update `n_chars` if present, keeping all rows and columns.

    Rows without secrets, including those with null text, are unchanged.
    """
    scanner = SecretScanner(rules)

    def redact_batch(texts: pa.Array) -> Columns:
        return {"redacted": [scanner.redact(text) for text in texts.to_pylist()]}

    scanned = add_batch_columns(
        documents.select("text", F.struct("*").alias("row")),
        redact_batch,
        "redacted string",
    )
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in documents.columns:
        n_chars = F.length("redacted").cast(documents.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", n_chars)
    row = F.when(F.isnull("redacted"), F.col("row")).otherwise(redacted_row)
    return scanned.select(row.alias("row")).select("row.*")


def _fold_text(text: str) -> str:
    """Normalise case and hex digits, emitting one symbol per code point to preserve offsets."""
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")
