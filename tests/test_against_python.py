"""Differential tests of the text parsers against Python references, using fuzzed input."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from loipe.functions import durations
from loipe.functions.instants import parse_timestamp
from loipe.sources import archive, feed
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows


def mutate_texts(texts, replacements, count=4000):
    """Return the texts and distinct variants with up to two insertions, deletions or replacements."""
    rng, variants = random.Random(9), set(texts)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(text))
            end = start + rng.choice([0, 0, 1, 2, len(text)])
            text = text[:start] + rng.choice(["", *replacements]) + text[end:]
        variants.add(text)
    return sorted(variants)


def expected_rejection_reason(body, endpoint):
    if not body.strip():
        return feed.NO_BODY
    try:
        records = json.loads(body)
    except ValueError:
        return feed.NOT_JSON
    if endpoint.enveloped:
        has_header = isinstance(records, dict) and isinstance(
            records.get("Competition"), dict
        )
        records = records.get("Results") if has_header else None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return None if is_valid else feed.WRONG_SHAPE


@pytest.mark.parametrize(
    "endpoint", [feed.EVENTS, feed.RESULTS], ids=["array", "envelope"]
)
def test_rejection_reasons_match_reference_on_fuzzed_bodies(spark, endpoint):
    seed_bodies = [
        '[{"a":[1,{}],"b":"\\u0416"},{}]',
        "[{}]",
        '{"Competition":{"NrLegs":4},"Results":[{"a":null},{}]}',
        '{"Results":[],"Competition":{},"More":[""]}',
    ]
    bodies = mutate_texts(
        seed_bodies, [*'{}[]",:\\ \n0-', "{}", "[]", '""', "null", ",{}", ",1", '"x":']
    )
    validated_df = feed.validate_responses(
        make_df(spark, "body string", zip(bodies)), endpoint
    )
    actual = dict(collect_sorted_rows(validated_df.select("body", "reason")))
    assert actual == {
        body: expected_rejection_reason(body, endpoint) for body in bodies
    }


def test_archive_parser_round_trips_csv_fields(spark):
    rng, lines, rows = random.Random(10), [], []
    alphabet = "aЖ0 \t,\"\\#'"
    for line_no in range(2, 1000):
        rows.append(
            ["".join(rng.choices(alphabet, k=rng.randint(0, 3))) for _ in range(4)]
        )
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(line := io.StringIO(), lineterminator="", quoting=quoting).writerow(
            rows[-1]
        )
        lines.append(("f.csv", "events", line_no, line.getvalue()))
    schema = "file_name string, kind string, line_no int, line string"
    parsed = collect_sorted_rows(
        archive.parse_lines(make_df(spark, schema, lines), "events")
    )
    actual = {lines[row[-1] - 2][3]: list(row[:4]) for row in parsed}
    assert actual == {
        line[3]: [field or "nan" for field in row] for line, row in zip(lines, rows)
    }


def test_duration_and_gap_parsers_match_reference(spark):
    def parse_seconds(text, pattern):
        if not re.fullmatch(rf"{pattern}(\.\d+)?", text):
            return None
        return sum(
            Decimal(field) * 60**n for n, field in enumerate(reversed(text.split(":")))
        )

    def expected_row(text):
        finish = parse_seconds(text, r"[0-5]?\d:[0-5]\d")
        gap = parse_seconds(text, r"\+?(\d+:)?\d+")
        duration = parse_seconds(text, r"(\d+:){0,2}\d+")
        return (
            text,
            None if finish is None else math.floor(finish * 10) / 10,
            None if gap is None else float(gap),
            float(duration) if duration else None,
        )

    texts = mutate_texts(
        ["23:45.67", "+1:02.5", "1:13:45.6", "0.0", "+59.96"], "0159:.+- e"
    )
    parsed_df = make_df(spark, "x string", zip(texts)).select(
        "x",
        durations.parse_finish_seconds("x"),
        durations.gap_seconds("x"),
        durations.micros_to_seconds(durations.parse_duration_micros("x")),
    )
    assert_same_rows(collect_sorted_rows(parsed_df), list(map(expected_row, texts)))


def test_parse_timestamp_matches_reference_across_precisions_and_time_zones(spark):
    rng, expected = random.Random(11), {}
    for _ in range(2000):
        tz = rng.choice([None, timezone(timedelta(minutes=15 * rng.randint(-48, 56)))])
        timestamp = datetime(1957, 1, 1, tzinfo=tz) + timedelta(
            days=rng.uniform(0, 26_000)
        )
        precision = rng.choice(["minutes", "seconds", "milliseconds", "microseconds"])
        text = timestamp.isoformat(rng.choice("T "), precision).replace("+00:00", "Z")
        parsed = datetime.fromisoformat(text)
        adjustment = timedelta(microseconds=parsed.microsecond % 1000) + (
            parsed.utcoffset() or timedelta()
        )
        expected[text] = parsed.replace(tzinfo=None) - adjustment
    input_df = make_df(spark, "x string", zip(expected))
    assert (
        dict(collect_sorted_rows(input_df.select("x", parse_timestamp("x"))))
        == expected
    )
