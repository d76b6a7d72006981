"""Tests that streams match batch results in any arrival order and recover from mid-batch crashes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from nightfare.sources.schemas import SCHEMAS
from nightfare.sources.table import FileTable
from nightfare.streaming import jobs
from tests.support import make_arrow_table, assert_matches_definition, rows, sources

STREAMS = [
    (jobs.stream_stay_night_kpis, "bookings", "stay_night_kpis", "after"),
    (jobs.stream_hotel_days, "snapshots", "hotel_days", "before"),
    (jobs.stream_occupancy_pace, "snapshots", "occupancy_pace", "before"),
    (jobs.stream_sellout_alerts, "snapshots", "sellout_alerts", "after"),
    (jobs.stream_feed_activity, "snapshots", "feed_activity", "before"),
    (jobs.stream_adjusted_prices, "price_history", "best_adjusted_prices", "before"),
]


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "landing").mkdir()
    return {"output": str(tmp_path / "output"), "landing": str(tmp_path / "landing")}


@pytest.mark.parametrize(
    "job, table, definition, moment", STREAMS, ids=[s[2] for s in STREAMS]
)
def test_stream_recovers_from_crash_before_or_after_write(
    spark, messy, folders, monkeypatch, job, table, definition, moment
):
    unordered = pq.read_table(f"{messy}/{table}.parquet")
    pq.write_table(
        unordered[: len(unordered) // 2], f"{folders['landing']}/first.parquet"
    )
    original_merge = FileTable.merge

    def failing_merge(target, *args):
        is_output_table = target.path.endswith("/table")
        if moment == "after" or not is_output_table:
            original_merge(target, *args)
        if is_output_table:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FileTable, "merge", failing_merge)
        job(spark, messy, **folders)

    pq.write_table(
        unordered[len(unordered) // 2 :], f"{folders['landing']}/second.parquet"
    )
    assert_matches_definition(job(spark, messy, **folders), messy, definition)


def test_late_arriving_earlier_threshold_breach_corrects_sellout_alert(spark, folders):
    tables = sources(spark, hotels=[{"id": 1, "company_id": 7}])
    snapshot_key = {"company_id": 7, "considered_date": "2024-07-20"}
    arrivals = [
        ("07-10", 90, (0.9, 10)),
        ("07-12", 20, (0.9, 10)),
        ("07-05", 86, (0.86, 15)),
    ]
    for day, occupancy_pct, expected_alert in arrivals:
        snapshot = {
            **snapshot_key,
            "created_date": f"2024-{day}",
            "cf_occ": occupancy_pct,
        }
        pq.write_table(
            make_arrow_table(SCHEMAS["snapshots"], [snapshot]),
            f"{folders['landing']}/{day}",
        )
        alerts = jobs.stream_sellout_alerts(spark, tables, **folders)
        assert rows(alerts, "occupancy", "lead_days") == [expected_alert]


def test_pace_includes_every_date_with_band_before_any_snapshot_arrives(spark, folders):
    tables = sources(
        spark,
        hotels=[{"id": 1, "company_id": 7, "room_type_id": 10}],
        price_bands=[{"room_type_id": 10, "base_date": "2024-07-20"}],
    )
    pace = jobs.stream_occupancy_pace(spark, tables, **folders)
    assert rows(pace, "hotel_id", "occupancy_rates", "occupancy_rates_past") == [
        (1, None, None)
    ]


def test_backfill_is_idempotent_and_resumed_stream_ingests_old_files(spark, folders):
    snapshot = {"company_id": 7, "created_date": "2024-07-01 08:00"}
    load_dates = ["2024-07-01", "2024-07-02", "2024-07-09", None]
    tables = sources(
        spark, snapshots=[{**snapshot, "loaded_date": day} for day in load_dates]
    )
    for _ in range(2):
        activity = jobs.stream_feed_activity(spark, tables, folders["output"])
        assert rows(activity.drop("company_id", "week_start")) == [(4, 1, 1, 8)]

    late_file_path = f"{folders['landing']}/old.parquet"
    pq.write_table(make_arrow_table(SCHEMAS["snapshots"], [snapshot]), late_file_path)
    os.utime(late_file_path, (1e9, 1e9))
    activity = jobs.stream_feed_activity(spark, tables, **folders)
    assert rows(activity, "row_count", "distinct_rows") == [(5, 1)]


def test_uncommitted_files_from_interrupted_write_are_ignored(
    spark, folders, monkeypatch
):
    snapshot = {"company_id": 7, "created_date": "2024-07-01 08:00"}
    tables = sources(spark, snapshots=[snapshot] * 2)

    def fail_after_one_task(_, path):
        task_dir = Path(path, "_temporary/0/task_202407010600000000_0001_m_000000")
        task_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(SCHEMAS["snapshots"], [snapshot]),
            task_dir / "part-00000.parquet",
        )
        raise OSError("killed")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(DataFrameWriter, "parquet", fail_after_one_task)
        jobs.stream_feed_activity(spark, tables, folders["output"])
    assert rows(
        jobs.stream_feed_activity(spark, tables, folders["output"]), "row_count"
    ) == [(2,)]
