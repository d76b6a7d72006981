"""Tests that retiring hotels loses no rows, rewrites only their partitions, and is resumable."""

import pytest

from nightfare.plans.maintenance import retire_hotels, rollback_price_version
from nightfare.plans.stores import (
    HOTELS_PER_RANGE_SETTING,
    build_hotel_range_layout,
    serving_table,
)
from nightfare.sources.table import FileTable
from tests.cases import assert_rows, record
from tests.support import assert_same_rows, rows, settings, sources, table

COLUMNS = (
    "table_name hotel_id retired kept_rows archived_rows kept_index archived_index"
)
EXPECTED = [
    ("pricing_state", 1, False, 1, 0, 1.5, None),
    ("pricing_state", 2, True, 0, 2, None, 3),
    ("pricing_state", 3, True, 0, 1, None, None),
    ("pricing_state", None, False, 1, 0, 1.5, None),
    ("price_history", 1, False, 1, 0, 1, None),
    ("price_history", 2, True, 1, 3, 0.5, 6),
    ("price_history", None, False, 1, 0, None, None),
]


@pytest.fixture
def tables(spark):
    """Build sources where hotel 1 is priced, 2 is no longer priced, and 3 has been removed."""
    served_fields = {"considered_date": "2024-07-10", "price_index": 1.5}
    history_values = [
        (1, 1, 1),
        (2, 1, 2),
        (2, 1, 2),
        (2, None, 2),
        (2, 7, 0.5),
        (None, 1, None),
    ]
    return sources(
        spark,
        hotels=[{"id": 1, "room_type_id": 10}, {"id": 2}],
        pricing_state=[
            {"hotel_id": hotel_id, **served_fields} for hotel_id in (1, 2, 2, None)
        ]
        + [{"hotel_id": 3, "price_index": float("nan")}],
        price_history=[
            record("2024-07-10", "2024-06-01", index, version, hotel_id=hotel_id)
            for hotel_id, version, index in history_values
        ],
    )


def inject_write_failure(monkeypatch, method_name, call_index):
    """Patch a ``FileTable`` write method to raise on call ``call_index`` (zero-based)."""
    original_write = getattr(FileTable, method_name)
    call_counter = iter(range(9))

    def failing_write(*args):
        if next(call_counter) == call_index:
            raise OSError("power cut")
        return original_write(*args)

    monkeypatch.setattr(FileTable, method_name, failing_write)


@pytest.mark.parametrize("write, number", [("merge", 0), ("append", 1)])
def test_interrupted_retirement_resumes_and_is_idempotent(
    spark, tables, tmp_path, monkeypatch, write, number
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_write_failure(patch, write, number)
        retire_hotels(spark, tables, str(tmp_path))
    assert_rows(retire_hotels(spark, tables, str(tmp_path)), COLUMNS, EXPECTED)
    files = set(tmp_path.rglob("*"))
    assert_rows(retire_hotels(spark, tables, str(tmp_path)), COLUMNS, EXPECTED)
    assert set(tmp_path.rglob("*")) == files

    for name in ("pricing_state", "price_history"):
        retained, archived = (
            FileTable(spark, f"{tmp_path}/{name}{suffix}")
            for suffix in ("", "_retired")
        )
        assert_same_rows(
            rows(retained.read()) + rows(archived.read()), rows(tables[name])
        )


def test_rollback_after_interrupted_retirement_creates_no_duplicates(
    spark, tables, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_write_failure(patch, "merge", 1)
        retire_hotels(spark, tables, str(tmp_path))
    rollback_price_version(spark, tables, output=str(tmp_path), version=1)
    summary = retire_hotels(spark, tables, str(tmp_path))
    assert_rows(
        summary, COLUMNS.partition(" kept_index")[0], [row[:5] for row in EXPECTED]
    )


def test_only_range_partitions_containing_retired_hotel_are_rewritten(spark, tmp_path):
    date_rows = [
        {"considered_date": stay_date} for stay_date in ("2024-07-10", "2024-08-10")
    ]
    tables = sources(
        spark,
        hotels=[
            {"id": hotel_id, "room_type_id": 10}
            for hotel_id in range(160)
            if hotel_id != 77
        ],
        pricing_state=[
            {"hotel_id": hotel_id, **row}
            for hotel_id in range(160)
            for row in date_rows
        ],
    )
    with settings(spark, {HOTELS_PER_RANGE_SETTING: "20"}):
        serving = serving_table(spark, tables, str(tmp_path))
    folders_before = set(serving.current_folders())
    retire_hotels(spark, tables, str(tmp_path))
    rewritten = spark.read.parquet(*(set(serving.current_folders()) - folders_before))
    assert (
        len(folders_before) == 16
        and len(folders_before - set(serving.current_folders())) == 2
    )
    assert rewritten.count() == 2 * 19 and serving.read().count() == 2 * 159


@pytest.mark.parametrize(
    "ids",
    [range(0, 2_000_000, 1000), [*range(1000), *range(10**12, 10**12 + 999), -(2**63)]],
    ids=["sparse", "far apart"],
)
def test_hotel_ranges_are_balanced_regardless_of_id_distribution(spark, ids):
    hotels = table(
        spark, "hotels", [{"id": hotel_id, "room_type_id": 1} for hotel_id in ids]
    )
    ranges = hotels.selectExpr("id AS hotel_id").selectExpr(
        build_hotel_range_layout(hotels, 100).expression
    )
    sizes = [size for _, size in rows(ranges.groupBy(ranges[0]).count())]
    assert len(sizes) <= 20 and max(sizes) <= 250
