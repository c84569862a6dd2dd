"""Tests for athlete entity resolution. The names and misspellings are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from loipe.codes import NULL_TOKENS
from loipe.identity import queries
from tests.builders import competition, write_dataset, result
from tests.comparing import collect_sorted_rows

# (ID, name, nation, year, category, expected person, expected match method)
CASES = [
    ("ID1", "ORMÁŘ Gavrik", "BRM", 1960, "SM", "ID1", "id"),
    ("ID1", "NEWNAME Gavrik", "VRK", 1961, "SM", "ID1", "id"),
    ("nan", "Ормар  Гаврик", "BRM", 1962, "SM", "ID1", "name"),
    ("nan", "ORMAR Gavirk", "BRM", 1963, "SM", "ID1", "name"),
    ("nan", "ORMMAR Gavirk", "BRM", 1964, "SM", "ID1", "chain"),
    ("nan", "ORMAR Gavrik", "CDR", 1965, "SM", "ID1", "name_abroad"),
    # Similar names that must not match: same race, different gender, different era.
    ("ID2", "LUND Lelvo", "BRM", 1970, "SM", "ID2", "id"),
    ("nan", "LUND Lelvor", "BRM", 1970, "SM", "rival", "unidentified"),
    ("nan", "LUND Lelva", "BRM", 1971, "SW", "woman", "unidentified"),
    ("nan", "Lund Lelvo", "BRM", 2020, "SM", "grandson", "unidentified"),
    # Ambiguous match: equal edit distance to two athletes, who must not be merged.
    ("ID3", "STED Anno", "VRK", 1972, "SM", "ID3", "id"),
    ("ID4", "STED Arno", "VRK", 1973, "SM", "ID4", "id"),
    ("nan", "STED Alno", "VRK", 1974, "SM", "unsure", "unidentified"),
    # Spelling variants of an athlete who never had an ID.
    ("nan", "QUIST Sizel", "VRK", 1975, "SM", "quist", "unidentified"),
    (None, "QUIST Sizzel", "VRK", 1976, "SM", "quist", "unidentified"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    races = [
        competition(f"BT{case[3]}{case[4]}SP", start_time=f"{case[3]}-02-01")
        for case in CASES
    ]
    results = [
        result(ibu_id, race["race_id"], name=name, nat=nat, is_team="0")
        for (ibu_id, name, nat, *_), race in zip(CASES, races)
    ]
    excluded_rows = [
        result("nan", name="ORMAR Gavrik", is_team="1"),
        result("nan", name="nan", is_team="0"),
    ]
    tables = {
        "archive_competitions": races,
        "archive_results": results * 2 + excluded_rows,
    }
    return write_dataset(tmp_path_factory.mktemp("entrants"), **tables)


def test_resolves_entrants_to_person_ids(spark, folder):
    identities_df = queries.resolve_athlete_identities(spark, folder).select(
        "name", "person_id", "matched_by"
    )
    matches = {name: rest for name, *rest in collect_sorted_rows(identities_df)}
    assert {name: matched_by for name, (_, matched_by) in matches.items()} == {
        c[1]: c[6] for c in CASES
    }

    id_pairs = {(case[5], matches[case[1]][0]) for case in CASES}
    assert (
        len(id_pairs)
        == len({expected for expected, _ in id_pairs})
        == len({actual for _, actual in id_pairs})
    )
    assert all(
        expected == actual for expected, actual in id_pairs if expected.startswith("ID")
    )


def test_fuzzy_match_allows_one_edit_within_same_nation(spark, folder):
    matches = {
        row[0]: row[2:]
        for row in collect_sorted_rows(queries.match_archive_athletes(spark, folder))
    }
    assert matches["Lund Lelvo"] == ("ID2", 0, 1)
    assert matches["STED Alno"] == ("ID3", 1, 2)
    assert matches["ORMAR Gavrik"] == matches["ORMAR Gavirk"] == (None, None, 0)


def test_recovers_masked_ids_with_high_precision_and_recall(spark, samples, tmp_path):
    tables = {
        name: pq.read_table(samples / "sf0.1" / f"{name}.parquet").to_pylist()
        for name in ("archive_results", "archive_competitions")
    }
    # Mask each athlete's ID except on rows with their first-seen name and nation.
    first_seen, masked_ids = {}, {}
    for row in tables["archive_results"]:
        alias = (row["name"], row["nat"])
        is_identified = row["is_team"] == "0" and row["ibu_id"] not in (
            None,
            *NULL_TOKENS,
        )
        if is_identified and first_seen.setdefault(row["ibu_id"], alias) != alias:
            masked_ids[alias], row["ibu_id"] = row["ibu_id"], "nan"

    identities_df = queries.resolve_athlete_identities(
        spark, write_dataset(tmp_path, **tables)
    )
    matched_df = identities_df.filter("ibu_id IS NULL AND matched_by <> 'unidentified'")
    predictions = [
        row
        for row in collect_sorted_rows(matched_df.select("name", "nat", "person_id"))
        if row[:2] in masked_ids
    ]
    true_positives = sum(
        masked_ids[name, nat] == person_id for name, nat, person_id in predictions
    )
    assert len(masked_ids) > 100
    assert true_positives > 0.98 * len(predictions) and true_positives > 0.85 * len(
        masked_ids
    )
