"""Tests for FileTable: atomic, idempotent writes that rewrite only the affected partitions."""

import re
from datetime import date
from pathlib import Path

import pytest

from nightfare.sources.files import Folder
from nightfare.sources.table import FileTable, PartitionLayout
from tests.support import assert_same_rows, make_df, get_physical_plan, rows

JUNE = date(2024, 6, 30)
JULY = date(2024, 7, 1)
AUGUST = date(2024, 8, 2)
STORED_ROWS = [(JUNE, 1), (JULY, 2), (JULY, 3), (None, 4)]


def nights(spark, values):
    return make_df(spark, "night date, rooms int", values)


@pytest.fixture
def stored(spark, tmp_path):
    return FileTable(spark, str(tmp_path), PartitionLayout.by_month("night")).replace(
        nights(spark, STORED_ROWS)
    )


def test_upsert_replaces_matching_rows_and_rewrites_only_affected_partitions(
    spark, stored
):
    folders_before = stored.current_folders()
    stored.upsert(nights(spark, [(JULY, None), (AUGUST, 5)]), ["night"])
    assert_same_rows(
        rows(stored.read()), [(JUNE, 1), (JULY, None), (AUGUST, 5), (None, 4)]
    )
    rewritten = set(folders_before) - set(stored.current_folders())
    assert [Path(folder).name for folder in rewritten] == ["stay_month=2024-07-01"]


def test_merge_updates_null_date_partition(spark, stored):
    stored.merge(nights(spark, [(None, 9)]), lambda existing_df, updates_df: updates_df)
    assert_same_rows(rows(stored.read()), [*STORED_ROWS[:3], (None, 9)])


@pytest.mark.parametrize("write", [FileTable.replace, FileTable.append])
def test_failed_write_leaves_table_unchanged(spark, stored, write):
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        f"DATE '{JULY}' AS night", "int(if(id = 99, raise_error('lost'), id)) AS rooms"
    )
    with pytest.raises(Exception, match="lost"):
        write(stored, failing_df)
    assert_same_rows(rows(stored.read()), STORED_ROWS)


def test_uncommitted_files_are_ignored_after_crash(spark, stored, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_text", lambda *_: 1 / 0)
        stored.append(nights(spark, [(JULY, 9)]), "first")
    assert_same_rows(rows(stored.read()), STORED_ROWS)

    stored.append(nights(spark, [(JULY, 9)]), "first")
    assert_same_rows(rows(stored.read()), [*STORED_ROWS, (JULY, 9)])
    assert len(stored.superseded_folders()) == 1


def test_labelled_write_is_idempotent(spark, stored):
    for label in ("first", "second", "first"):
        stored.append(nights(spark, [(JULY, 9)]), label)
    assert_same_rows(rows(stored.read()), [*STORED_ROWS, (JULY, 9), (JULY, 9)])


def test_label_is_retained_after_more_than_1000_commits(spark, stored, monkeypatch):
    batch_df = nights(spark, [(JULY, 9)])
    stored.append(batch_df, "first")
    with monkeypatch.context() as patch:
        # To keep the test fast, these commits write no rows and bypass the JVM.
        log_dir = Path(stored.path, "_commits")
        patch.setattr(FileTable, "_write", lambda *_: [])
        patch.setattr(Folder, "holds", lambda _, name: (log_dir / name).exists())
        patch.setattr(Folder, "read_text", lambda _, name: (log_dir / name).read_text())
        patch.setattr(
            Folder,
            "create_text",
            lambda _, name, text: (log_dir / name).write_text(text),
        )
        for run_number in range(1001):
            stored.append(batch_df, f"run {run_number}")
    stored.append(batch_df, "first")
    assert_same_rows(rows(stored.read()), [*STORED_ROWS, (JULY, 9)])
    assert_same_rows(rows(stored.read_before("first")), STORED_ROWS)
    assert rows(stored.read_written("first")) == [(JULY, 9)]


def test_append_skips_batch_ids_at_or_below_high_water_mark(spark, stored):
    for batch_id in (0, 0, 1, 2, 1):
        stored.append(nights(spark, [(AUGUST, batch_id)]), batch_id)
    assert_same_rows(
        rows(stored.read()), [*STORED_ROWS, (AUGUST, 0), (AUGUST, 1), (AUGUST, 2)]
    )


def test_date_filters_prune_partitions(spark, stored):
    stored.append(nights(spark, [(JULY, 5), (AUGUST, 6)]))
    reopened = FileTable(spark, stored.path)
    single_day_df = reopened.read().filter(f"night = DATE '{JULY}'")
    for df in (single_day_df, reopened.read_between(JULY, JULY)):
        assert re.search(r"PartitionFilters: \[[^\]]*stay_month", get_physical_plan(df))
        assert_same_rows(rows(df), [(JULY, 2), (JULY, 3), (JULY, 5)])


def test_table_can_be_overwritten_from_its_own_snapshot(stored):
    snapshot_df = stored.read()
    stored.replace(snapshot_df.filter("rooms > 3"))
    assert rows(stored.read()) == [(None, 4)]
    assert_same_rows(rows(snapshot_df), STORED_ROWS)


def test_empty_overwrite_preserves_schema(stored):
    empty_df = stored.replace(stored.read().filter("rooms < 0")).read()
    assert empty_df.dtypes == [("night", "date"), ("rooms", "int")]
    assert rows(empty_df) == []


def test_append_rejects_schema_mismatch(spark, stored):
    with pytest.raises(ValueError, match="holds columns"):
        stored.append(make_df(spark, "night date, rooms string", [(JULY, "two")]))


def test_conflicting_write_fails_without_overwriting_concurrent_commit(spark, stored):
    def merge_with_concurrent_append(existing_df, updates_df):
        stored.append(nights(spark, [(JUNE, 8)]))
        return updates_df

    with pytest.raises(FileExistsError):
        stored.merge(nights(spark, [(JULY, 9)]), merge_with_concurrent_append)
    assert_same_rows(rows(stored.read()), [*STORED_ROWS, (JUNE, 8)])


def test_upsert_with_two_partition_levels_rewrites_only_affected_partitions(
    spark, tmp_path
):
    layouts = PartitionLayout.by_month("night"), PartitionLayout.by_range(
        "rooms", 10, 3
    )
    values = [
        (night, rooms)
        for night in (JUNE, JULY, None)
        for rooms in (5, 15, 35, -15, None)
    ]
    table = FileTable(spark, str(tmp_path), *layouts).replace(nights(spark, values))
    folders_before = set(table.current_folders())
    table.upsert(nights(spark, [(JULY, 6), (JUNE, 15)]), ["night", "rooms"])
    assert_same_rows(rows(table.read()), [*values, (JULY, 6)])
    assert {
        Path(folder).parts[-2:]
        for folder in folders_before - set(table.current_folders())
    } == {
        ("stay_month=2024-07-01", "rooms_range=0"),
        ("stay_month=2024-06-01", "rooms_range=1"),
    }
    plan = get_physical_plan(table.read().filter("rooms = 15"))
    assert re.search(r"PartitionFilters: \[[^\]]*rooms_range", plan)
