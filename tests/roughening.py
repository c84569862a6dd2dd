"""Fuzz the sample tables with nulls, duplicates, malformed strings and skew."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from loipe.sources import schemas
from tests.builders import append_to_tables

# Synthetic, deliberately corrupt values.
_EDGE_CASE_STRINGS = [
    None,
    None,
    None,
    "",
    "None",
    "nan",
    " 3",
    "3.0",
    "+4",
    "-1",
    "0",
    "007",
    "1\n",
]
_EDGE_CASE_STRINGS += [
    "99999999999",
    "2026-02-30",
    "1:13:45.6",
    "59:60.0",
    "0:00.0",
    "false",
    "Ёß 😀",
]
_EDGE_CASE_BODIES = [
    None,
    "",
    " \n",
    "null",
    "[]",
    "{}",
    "[1]",
    "[{}",
    '{"Results": []}',
    "<html>",
]

_NON_NULL_COLUMNS = {
    "raw_events": {"event_id", "updated_at"},
    "raw_competitions": {"event_id", "season_id", "updated_at"},
    "raw_results": {"race_id"},
    "raw_splits": {"race_id", "type_id", "type_name"},
}


def write_fuzzed_dataset(source_dir: Path, output_dir: Path, seed: int = 0) -> str:
    """Write fuzzed copies of the tables in `source_dir` to `output_dir`.

    In the skewed tables, copies of a single row make up a third of all rows.
    """
    rng = random.Random(seed)
    for name in schemas.TABLES:
        rows = pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        if name in schemas.STORED_TABLES:
            rows += _fuzz_rows(rows, _NON_NULL_COLUMNS.get(name, set()), rng)
        elif name != "archive_lines":
            rows += [
                rng.choice(rows) | {"payload_id": 10**6 + i, "body": body}
                for i, body in enumerate(_EDGE_CASE_BODIES)
            ]
        if name != "archive_lines":
            rows += rng.sample(rows, 1 + len(rows) // 20)
        if name in ("raw_results", "raw_splits", "result_payloads"):
            rows += rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        append_to_tables(output_dir, **{name: rows})
    return str(output_dir)


def _fuzz_rows(
    rows: list[dict], non_null_columns: set[str], rng: random.Random
) -> list[dict]:
    columns = [name for name in rows[0] if name not in non_null_columns]
    return [
        row
        | {
            name: rng.choice(_EDGE_CASE_STRINGS)
            for name in rng.sample(columns, len(columns) // 6)
        }
        for row in rng.sample(rows, 1 + len(rows) // 4)
    ]
