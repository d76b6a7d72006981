"""Tests for the output tables written by the load and maintenance jobs."""

import json
from collections import Counter
from pathlib import Path

import pytest

from nightfare.plans.extracts import holiday_adjusted_prices
from nightfare.plans.loads import booking_nights, load_prior_year, load_snapshots
from nightfare.plans.maintenance import (
    compact_price_history,
    reprice_changed_hotels,
    rollback_price_version,
)
from nightfare.plans.publishing import append_price_history
from nightfare.plans.validation import validate_sources
from nightfare.sources.catalog import open_sources
from nightfare.sources.table import FileTable
from tests.cases import band, record
from tests.support import assert_matches_definition, assert_same_rows, rows, sources


def open_output_table(spark, output_dir, name):
    return FileTable(spark, str(output_dir / name))


def is_partitioned_by_stay_month(table):
    partitions = [Path(folder).name for folder in table.current_folders()]
    return (
        "stay_month=2024-07-01" in partitions
        and len(set(partitions)) == len(partitions) > 1
    )


def test_snapshot_load_is_lossless_and_idempotent(spark, messy, tmp_path):
    for _ in range(2):
        load_snapshots(spark, messy, str(tmp_path))
    raw_df = open_sources(spark, messy)["snapshots"]
    clean_table = open_output_table(spark, tmp_path, "snapshots")
    quarantine_df = open_output_table(spark, tmp_path, "snapshots_quarantine").read()
    assert_same_rows(
        rows(clean_table.read()) + rows(quarantine_df, *raw_df.columns), rows(raw_df)
    )
    assert is_partitioned_by_stay_month(clean_table)


def test_booking_nights_are_partitioned_by_stay_month(spark, messy, tmp_path):
    booking_nights(spark, messy, str(tmp_path))
    assert is_partitioned_by_stay_month(
        open_output_table(spark, tmp_path, "booking_nights")
    )


def test_quarantined_prior_year_rows_preserve_raw_values(spark, tmp_path):
    raw_values = {"considered_date": " 2024-07-01", "adr_previous_year": "9,5\n"}
    row = {"hotel_id": 1, "line_no": 2, **raw_values}
    load_prior_year(spark, sources(spark, prior_year=[row]), str(tmp_path))
    assert rows(open_output_table(spark, tmp_path, "prior_year_quarantine").read()) == [
        (1, 2, " 2024-07-01", None, None, "9,5\n", 4, None, "bad_number")
    ]


def test_violations_are_written_with_their_rule_and_row(spark, tmp_path):
    tables = sources(
        spark, price_bands=[{"room_type_id": 3, "min_price": 9, "max_price": 1}]
    )
    summary = rows(validate_sources(spark, tables, str(tmp_path)))
    assert Counter(counts[1:] for counts in summary) == {(0, 0): 13, (1, 1): 2}
    violations = rows(
        open_output_table(spark, tmp_path, "violations").read(), "rule", "record"
    )
    assert {
        rule: json.loads(record)["room_type_id"] for rule, record in violations
    } == {
        "band_room_type": 3,
        "band_order": 3,
    }


def test_compaction_preserves_rows_and_prices_and_is_idempotent(spark, messy, tmp_path):
    tables = open_sources(spark, messy)
    first_run_rows = rows(compact_price_history(spark, tables, str(tmp_path)))
    rerun_df = compact_price_history(spark, tables, str(tmp_path))
    archive_df = open_output_table(spark, tmp_path, "price_history_archive").read()

    assert_same_rows(rows(rerun_df), first_run_rows)
    assert_same_rows(first_run_rows + rows(archive_df), rows(tables["price_history"]))
    adjusted_df = holiday_adjusted_prices(spark, tables.replace(price_history=rerun_df))
    assert_matches_definition(adjusted_df, messy, "holiday_adjusted_prices")


def test_incremental_repricing_matches_full_run(spark, sample, tmp_path):
    repriced_df = reprice_changed_hotels(spark, sample, output=str(tmp_path))
    stored_df = open_output_table(spark, tmp_path, "prices/2024-07-01").read()
    assert set(rows(repriced_df, "hotel_id")) < set(rows(stored_df, "hotel_id"))
    assert_matches_definition(stored_df, sample, "dynamic_prices")

    rerun_df = reprice_changed_hotels(spark, sample, output=str(tmp_path))
    assert (True,) in rows(repriced_df, "moved")
    assert_same_rows(rows(rerun_df), rows(repriced_df))


def fail(*_):
    raise OSError("power cut")


def test_interrupted_compaction_recovers_after_intervening_append(
    spark, messy, tmp_path, monkeypatch
):
    tables = open_sources(spark, messy)
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileTable, "replace", fail)
        compact_price_history(spark, tables, output_dir)
    appended = rows(append_price_history(spark, tables, output=output_dir))

    retained = rows(compact_price_history(spark, tables, output_dir))
    archived = rows(open_output_table(spark, tmp_path, "price_history_archive").read())
    assert_same_rows(retained + archived, rows(tables["price_history"]) + appended)


def test_compaction_retains_one_record_of_superseded_max_version(spark, tmp_path):
    superseded = [
        record("2024-07-10", "2024-06-01", index, 9) for index in (0.7, 0.7, 0.8, None)
    ]
    tables = sources(
        spark, price_history=[*superseded, record("2024-07-10", "2024-06-02", 1.0, 3)]
    )
    for _ in range(2):
        compacted_df = compact_price_history(spark, tables, str(tmp_path))
        assert sorted(rows(compacted_df, "version", "price_index")) == [
            (3, 1.0),
            (9, 0.7),
        ]


def test_rollback_restores_previous_version_and_is_resumable(
    spark, tmp_path, monkeypatch
):
    nights = (
        "2024-06-30",
        "2024-07-10",
        "2024-07-10",
        "2024-07-11",
        "2024-07-12",
        None,
    )
    serving_row = {"hotel_id": 1, "price_index": 9, "dynamic_price": 9}
    bad_run = [record(night, "2024-06-02", 9, version=2) for night in nights[:4]]
    tables = sources(
        spark,
        hotels=[{"id": 1, "room_type_id": 10}],
        room_types=[{"id": 10}],
        price_bands=[band(night) for night in nights],
        price_history=[record("2024-07-10", "2024-06-01", 0.75), *bad_run],
        pricing_state=[{**serving_row, "considered_date": night} for night in nights],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileTable, "upsert", fail)
        rollback_price_version(spark, tables, output=str(tmp_path))

    state = rollback_price_version(spark, tables, output=str(tmp_path))
    assert_same_rows(
        rows(state, "price_index", "dynamic_price", "affected"),
        [(0.75, 150.0, True)] * 2 + [(None, None, True)] + [(9.0, 9.0, False)] * 3,
    )
    history = rows(
        open_output_table(spark, tmp_path, "price_history").read(),
        "version",
        "price_index",
    )
    assert_same_rows(history, [(1, 0.75)] + [(2, None)] * 4)
    assert open_output_table(spark, tmp_path, "price_history").commit_count() == 2
