"""Tests for table writes, replacements and deletes, including crash recovery."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from loipe import scratch
from loipe.files import JsonStateFile
from loipe.session import MAX_SHARD_BYTES, SHARDS_PER_SEASON, temporary_defaults
from loipe.sources.exports import export_by_season
from loipe.sources.keyed import KeyedTable
from loipe.sources.tables import Table, TableError, overwrite_table
from loipe.sources.warehouse import Dataset, Warehouse
from tests.builders import make_df, append_to_tables, result
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.stopping import stopped_at
from tests.watching import capture_keyed_writes

A, B, OLD = "BT2526A", "BT2526B", "BT0001C"
ROWS = [
    (A, "1"),
    (A, "1"),
    (A, "2"),
    (B, "1"),
    (B, None),
    (OLD, "0"),
    ("a/b=c", "9"),
    (None, "9"),
]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "race_id string, rank string", values)


@pytest.fixture
def absent(spark, tmp_path):
    return Warehouse(spark, tmp_path).table("scores")


@pytest.fixture
def table(absent, rows):
    absent.overwrite(rows(*ROWS))
    return absent


def data_files(table):
    return set(Path(table.path).rglob("part-*.parquet"))


def test_replace_removes_stale_rows_and_preserves_other_keys(table, rows):
    other_season_files = {
        path for path in data_files(table) if "=2526" not in str(path)
    }
    for _ in range(2):
        table.replace(rows((A, None)), rows((A, "7"), (A, "7")))
        assert_same_rows(
            collect_sorted_rows(table.read()), [(A, "7"), (A, "7"), *ROWS[3:]]
        )
    assert other_season_files < data_files(table)
    assert not list(Path(table.path).parent.glob("_staging/*"))


def test_replace_with_no_rows_deletes_key_even_if_last_in_partition(table, rows):
    table.replace(rows((OLD, None), (None, None)), rows())
    assert_same_rows(collect_sorted_rows(table.read()), [*ROWS[:5], ("a/b=c", "9")])


def test_new_columns_are_null_in_existing_rows(spark, table):
    new_column_df = make_df(spark, "race_id string, lane int", [(OLD, 4)])
    table.replace(new_column_df, new_column_df)
    expected = [(OLD, None, 4), *((*row, None) for row in ROWS if row[0] != OLD)]
    assert_same_rows(collect_sorted_rows(table.read()), expected)


def test_empty_writes_and_unmatched_deletes_are_noops(table, rows):
    files_before = data_files(table)
    table.replace(rows(), rows())
    table.delete_where("rank = 'none such'")
    table.overwrite(rows(), keep_if_empty=True)
    assert table.append(rows()) == 0
    assert data_files(table) == files_before


def test_append_creates_table_and_returns_row_count_without_rewriting_files(
    absent, rows
):
    assert absent.append(rows()) == 0 and not Path(absent.path).exists()
    assert absent.append(rows(*ROWS[:3])) == 3
    initial_files = data_files(absent)
    assert absent.append_new(rows(*ROWS), ["rank"]) == 5
    assert absent.append_new(rows(*ROWS), ["rank"]) == 0
    assert initial_files < data_files(absent)
    assert_same_rows(collect_sorted_rows(absent.read()), ROWS)


def test_delete_keeps_rows_where_predicate_is_null(table):
    table.delete_where("rank < '9'")
    assert_same_rows(collect_sorted_rows(table.read()), [(B, None), *ROWS[-2:]])


def test_delete_from_missing_table_is_noop(absent):
    absent.delete_where("true")
    assert not absent.exists()


def test_reads_by_season_and_key_prune_partitions(table, rows):
    for pruned_df in (table.read_seasons(["0001"]), table.read_keys(rows((OLD, None)))):
        assert collect_sorted_rows(pruned_df) == [(OLD, "0")]
        assert all("part_season=0001" in path for path in pruned_df.inputFiles())
    assert collect_sorted_rows(table.read_seasons(["b=c", "1011"])) == [("a/b=c", "9")]


def test_upsert_preserves_shard_count_and_rewrites_only_affected_shard(
    spark, tmp_path, rows
):
    session = spark.newSession()
    session.conf.set(SHARDS_PER_SEASON, "4")
    initial_rows = [(f"BT2526R{i}", "1") for i in range(20)]
    Warehouse(session, tmp_path).table("scores").overwrite(
        make_df(session, "race_id string, rank string", initial_rows)
    )
    table = Warehouse(spark, tmp_path).table("scores")
    files_before = data_files(table)
    table.upsert(rows(("BT2526R0", "2")))
    assert (len(files_before), len(files_before & data_files(table))) == (4, 3)
    assert_same_rows(
        collect_sorted_rows(table.read()), [("BT2526R0", "2"), *initial_rows[1:]]
    )


def test_crash_before_staged_change_is_recorded_leaves_table_unchanged(table, rows):
    with stopped_at(
        JsonStateFile, "write", lambda state_file, **values: "staged" in values
    ):
        table.replace(rows((A, None)), rows((A, "7")))
    assert_same_rows(collect_sorted_rows(table.read()), ROWS)


def test_crash_during_replace_loses_no_rows(table, rows):
    with stopped_at(JsonStateFile, "clear", lambda state_file: True):
        table.replace(rows((A, None)), rows((A, "7")))
    # Worse than any real crash: truncate the season's data files and the table's metadata file.
    for path in Path(table.path).glob("part_season=2526/*/part-*.parquet"):
        path.write_bytes(b"")
    JsonStateFile.about(
        table.spark, str(Path(table.path).parent), "scores.parquet"
    ).clear()

    assert_same_rows(collect_sorted_rows(table.read()), [(A, "7"), *ROWS[3:]])
    table.append(rows((OLD, "5")))
    assert_same_rows(
        collect_sorted_rows(table.read()), [(A, "7"), (OLD, "5"), *ROWS[3:]]
    )
    assert not any("_staging" in path for path in table.read().inputFiles())


def test_interrupted_initial_write_is_not_visible_to_readers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), "scores")
    dataset = Dataset(spark, tmp_path)
    with stopped_at(
        JsonStateFile, "write", lambda state_file, **values: "schema" in values
    ):
        table.overwrite(rows((A, "half")))
    assert dataset.find("scores") is None
    table.overwrite(rows((B, "1")))
    assert collect_sorted_rows(dataset.read("scores")) == [(B, "1")]


@pytest.mark.parametrize("kind", [Table, KeyedTable])
def test_failed_overwrite_preserves_existing_rows_for_all_readers(
    spark, tmp_path, rows, kind
):
    table = kind(spark, str(tmp_path), "scores")
    table.overwrite(rows(*ROWS))
    failing_col = F.raise_error("made-up failure").cast("string")
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(rows(*ROWS).repartition(2).withColumn("rank", failing_col))
    for actual_df in (
        table.read(),
        spark.read.parquet(table.path).select("race_id", "rank"),
    ):
        assert_same_rows(collect_sorted_rows(actual_df), ROWS)
    for new_rows in ([(B, "1")], []):
        table.overwrite(rows(*new_rows))
        assert collect_sorted_rows(table.read()) == new_rows


def test_oversized_season_is_resharded_so_upsert_rewrites_one_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_SHARD_BYTES, "20000")
    table = Warehouse(session, tmp_path).table("scores")
    scores_df = session.range(1000).selectExpr(
        "'BT2526R' || id % 100 AS race_id", "sha2(string(id), 256) AS rank"
    )
    table.overwrite(scores_df)
    table.upsert(scores_df.filter("race_id = 'BT2526R0'"))
    files_before = data_files(table)
    table.upsert(scores_df.filter("race_id = 'BT2526R1'"))
    assert len(files_before) >= 4 and len(files_before - data_files(table)) == 1
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(scores_df)
    assert table.read_keys(scores_df.filter("race_id = 'BT2526R7'")).count() == 10


def test_staged_write_limits_codegen_method_size_and_avoids_extra_row_copy(table, rows):
    staging_write, copy_write = capture_keyed_writes(
        lambda: table.upsert(rows((A, "7"), (OLD, "8")))
    )
    assert (
        staging_write.plan.count("Sort [") == 1
        and "empty2null" not in staging_write.plan
    )
    assert staging_write.method_bytes == copy_write.method_bytes == 1500
    assert_same_rows(
        collect_sorted_rows(table.read()), [(A, "7"), (OLD, "8"), *ROWS[3:5], *ROWS[6:]]
    )


def test_large_upsert_is_copied_in_parallel_and_preserves_key_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    table = Warehouse(session, tmp_path).table("scores")
    scores_df = session.range(1200).selectExpr(
        "'BT' || (2500 + id % 12) || 'R' || id % 97 AS race_id"
    )
    table.overwrite(scores_df)
    _, copy_write = capture_keyed_writes(lambda: table.upsert(scores_df))
    assert copy_write.tasks >= 3 and len(data_files(table)) == 12
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(scores_df)
    for path in data_files(table):
        keys = session.read.parquet(str(path)).collect()
        assert keys == sorted(keys)


def test_temporary_defaults_respect_user_config_and_reset_after_last_context_exits(
    spark,
):
    session = spark.newSession()
    user_key = MAX_SHARD_BYTES
    default_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(user_key, "7")
    first_context = ExitStack()
    first_context.enter_context(
        temporary_defaults(session, {user_key: "1", default_key: "1"})
    )
    with pytest.raises(TableError), temporary_defaults(
        session, {user_key: "1", default_key: "1"}
    ):
        first_context.close()
        assert (session.conf.get(user_key), session.conf.get(default_key)) == ("7", "1")
        raise TableError("made-up failure")
    assert (session.conf.get(user_key), session.conf.get(default_key, None)) == (
        "7",
        None,
    )


def test_small_appends_are_compacted(absent, rows):
    for i in range(11):
        absent.append_new(rows((A, str(i))), ["rank"])
        assert len(data_files(absent)) <= 8
    assert_same_rows(
        collect_sorted_rows(absent.read()), [(A, str(i)) for i in range(11)]
    )


def test_external_files_are_readable_but_never_overwritten(spark, tmp_path, rows):
    append_to_tables(tmp_path, raw_results=[result("A1")])
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(FileExistsError):
        warehouse.table("raw_results").replace(rows((A, None)), rows((A, "1")))
    with pytest.raises(FileExistsError):
        warehouse.table("raw_results").delete_where("true")
    with pytest.raises(FileExistsError):
        overwrite_table(rows(), str(tmp_path), "raw_results")
    assert collect_sorted_rows(warehouse.read("raw_results").select("ibu_id")) == [
        ("A1",)
    ]


def test_only_archive_table_is_optional_in_dataset(spark, tmp_path):
    assert Dataset(spark, tmp_path).read("archive_results").isEmpty()
    with pytest.raises(TableError):
        Dataset(spark, tmp_path).read("raw_results")


def test_export_round_trips_text_and_overwrites_only_its_own_output(spark, tmp_path):
    schema = "season_id string, name string, points long"
    # Synthetic names covering CSV quoting, escaping, encoding and null edge cases.
    names = [
        ' Ö, "Ж" ',
        "",
        None,
        "two\r\nlines\n",
        "back\\slash\\",
        '\\"',
        "#1",
        "null",
        '""',
    ]
    leaders = [("0001", name, 1) for name in names] + [("a/b", "x", None)]
    (tmp_path / "keep.txt").write_text("not ours")
    export_by_season(
        make_df(spark, schema, [("9900", "earlier", 2)]), str(tmp_path), "digest"
    )
    exported_df = export_by_season(
        make_df(spark, schema, leaders), str(tmp_path), "digest"
    )
    assert_same_rows(collect_sorted_rows(exported_df), leaders)
    assert (tmp_path / "digest/season=0001").is_dir() and (
        tmp_path / "keep.txt"
    ).exists()


def test_scratch_tables_use_shared_dir_and_cleanup_is_scoped_to_context(spark, rows):
    outer_df = scratch.materialise(rows(*ROWS))
    with scratch.released():
        path = scratch.materialise(rows(*ROWS)).inputFiles()[0].removeprefix("file://")
        assert Path(path).is_relative_to(
            scratch.get_shared_dir(spark).removeprefix("file:")
        )
    assert not Path(path).exists()
    assert outer_df.count() == len(ROWS)


def test_iteration_checkpoint_keeps_only_latest_state(spark, rows):
    checkpoint = scratch.IterationCheckpoint(spark)
    initial_df = checkpoint.advance(lambda: rows(*ROWS))
    path = initial_df.inputFiles()[0].removeprefix("file://")
    assert (
        checkpoint.advance(initial_df.distinct).count() == len(set(ROWS))
        and not Path(path).exists()
    )


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_shared_dir(cluster_session)
