"""Builders for small test tables. All names, ids and results are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loipe.sources import schemas

NOW = datetime(2026, 1, 17, 14, tzinfo=timezone.utc)
EVENT = "BT2526SWRLCP01"
RACE = f"{EVENT}SMSP"

STARTS_SCHEMA = """race_id string, ibu_id string, name string, nationality string, season_id string,
    event_id string, cat_id string, discipline_id string, race_start timestamp, rank int,
    irm string, misses int, seconds double, awarded_points int"""

_id_counter = count(1)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def append_to_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file of rows to each of the named tables in `data_dir`."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, data_dir / f"{name}.parquet" / f"{next(_id_counter):06}.parquet"
        )
    return str(data_dir)


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to `data_dir`, leaving unspecified ones empty."""
    return append_to_tables(data_dir, **(dict.fromkeys(schemas.TABLES, ()) | tables))


def event(event_id: str = EVENT, **values: str | None) -> dict:
    """Build a stored event row."""
    defaults = {
        "event_id": event_id,
        "season_id": event_id[2:6],
        "updated_at": "2025-12-01 00:00:00",
    }
    return dict.fromkeys(schemas.EVENTS.names, "None") | defaults | values


def competition(race_id: str = RACE, **values: str | None) -> dict:
    """Build a stored competition row for a finished race."""
    defaults = {
        "race_id": race_id,
        "season_id": race_id[2:6],
        "event_id": race_id[:-4],
        "cat_id": race_id[-4:-2],
        "discipline_id": race_id[-2:],
        "status_id": "11",
        "start_time": "2026-01-10T10:00:00Z",
        "updated_at": "2025-12-01 00:00:00",
    }
    return dict.fromkeys(schemas.COMPETITIONS.names, "None") | defaults | values


def result(ibu_id: str | None, race_id: str = RACE, **values: str | None) -> dict:
    """Build a stored result row for an athlete."""
    defaults = {"ibu_id": ibu_id, "race_id": race_id, "is_team": "False", "nat": "VRK"}
    return dict.fromkeys(schemas.RESULTS.names, "None") | defaults | values


def response(body: Any, minute: float = 0, **keys: Any) -> dict:
    """Build a response fetched `minute` minutes into 2026; JSON-encode `body` unless str or None."""
    return {
        "payload_id": next(_id_counter),
        "fetched_at": datetime(2026, 1, 1, tzinfo=timezone.utc)
        + timedelta(minutes=minute),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **keys,
    }


def result_list(
    athletes: Iterable[str], minute: float = 0, race_id: str = RACE, **header: Any
) -> dict:
    """Build a result response that ranks athletes in the given order."""
    body = {
        "Competition": {
            "catId": race_id[-4:-2],
            "DisciplineId": race_id[-2:],
            **header,
        },
        "Results": [
            {"IBUId": athlete, "Rank": str(rank), "IsTeam": False, "Nat": "VRK"}
            for rank, athlete in enumerate(athletes, 1)
        ],
    }
    return response(body, minute, race_id=race_id)


def random_starts(seed: int, years: Iterable[int] = (1968, 2023, 2025)) -> list[dict]:
    """Generate starts with tied, skipped and null ranks, one-athlete races and one large race."""
    rng = random.Random(seed)
    athletes = [f"A{i:02}" for i in range(40)]
    rows = []
    for year in years:
        for race_index, n_starters in enumerate(
            (1, 2, 5, 6, 8, 30 if year == 2023 else 4)
        ):
            race = {
                "race_id": f"R{year}-{race_index}",
                "discipline_id": rng.choice(["SP", "SP", "IN", "PU"]),
                "race_start": datetime(year, 12, 29, tzinfo=timezone.utc)
                + timedelta(days=race_index),
            }
            for athlete in rng.sample(
                athletes if n_starters > 8 else athletes[:12], n_starters
            ):
                rank = rng.choice([None, *range(1, n_starters + 2), 2, 3])
                seconds = rng.choice([None, *(1400 + 7.3 * n for n in range(12))])
                rows.append(
                    {**race, "ibu_id": athlete, "rank": rank, "seconds": seconds}
                )
    return rows
