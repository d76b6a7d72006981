"""Tests for the extract jobs against manually calculated results."""

from datetime import date

from nightfare.config import RunConfig
from nightfare.plans.extracts import (
    daily_performance,
    holiday_adjusted_prices,
    occupancy_pace,
    stay_night_kpis,
)
from tests.support import assert_same_rows, rows, sources

HOTEL = [{"id": 1, "company_id": 7, "room_type_id": 10}]
ROOM_TYPE = [{"id": 10, "hotel_id": 1, "category": "master_room", "capacity": 10}]


def make_snapshot(night, created_at, **fields):
    return {
        "company_id": 7,
        "considered_date": night,
        "created_date": created_at,
        **fields,
    }


def band(night, base_price=100):
    return {
        "room_type_id": 10,
        "base_date": night,
        "base_price": base_price,
        "min_price": 80,
        "max_price": 200,
    }


def test_tied_latest_snapshots_join_to_every_distinct_band(spark):
    night = "2024-07-05"
    reports = [("08:00", 1), ("09:00", 2), ("09:00", 3)]
    snapshots = [
        make_snapshot(night, f"2024-07-01 {time}", no_rooms=rooms)
        for time, rooms in reports
    ]
    snapshots.append(make_snapshot(night, None, no_rooms=4))
    snapshots.append(
        make_snapshot(night, "2024-07-02", no_rooms=5, hotel_booking_room_type_id=10)
    )
    bands = [band(night), band(night), band(night, 110)]
    tables = sources(
        spark,
        hotels=HOTEL,
        room_types=ROOM_TYPE,
        snapshots=snapshots,
        price_bands=bands,
    )

    actual = rows(
        daily_performance(spark, tables), "no_rooms", "base_price", "days_prior"
    )
    assert sorted(actual) == [(2, 100, 4), (2, 110, 4), (3, 100, 4), (3, 110, 4)]


def test_holiday_power_applies_to_last_event_day_unless_daily_is_enabled(spark):
    event_defaults = {"hotel_id": 1, "is_imported": True}
    events = [("2024-03-01", "2024-03-03", 5), ("2024-12-24", "2024-12-26", 2)]
    tables = sources(
        spark,
        hotels=HOTEL,
        snapshots=[
            make_snapshot(night, "2024-01-01") for night in ("2024-03-02", "2024-12-26")
        ],
        special_events=[
            {**event_defaults, "start_date": start, "end_date": end, "power": power}
            for start, end, power in events
        ],
    )

    def get_holiday_powers(config):
        days = rows(
            daily_performance(spark, tables, config), "considered_date", "holiday_power"
        )
        return [power for _, power in sorted(days)]

    assert get_holiday_powers(RunConfig()) == [None, 5]
    assert get_holiday_powers(RunConfig(daily_holiday_power=True)) == [5, 2]


def test_year_window_and_lead_time_are_relative_to_business_date(spark):
    nights = ("2023-12-31", "2024-01-01", "2025-12-31", "2026-01-01")
    snapshots = [make_snapshot(night, "2023-01-01") for night in nights]
    tables = sources(spark, hotels=HOTEL, snapshots=snapshots)
    performance_df = daily_performance(
        spark, tables, RunConfig(today=date(2025, 12, 30))
    )
    assert sorted(rows(performance_df, "days_prior")) == [(-729,), (1,)]


def test_pace_uses_end_of_day_cutoffs_for_today_and_eight_days_ago(spark):
    reports = {
        "06-23 23:59": 40,
        "06-24 00:00": 50,
        "07-01 23:00": 60,
        "07-02 00:00": 70,
    }
    tables = sources(
        spark,
        hotels=HOTEL,
        snapshots=[
            make_snapshot("2024-07-05", f"2024-{ts}", cf_occ=occ)
            for ts, occ in reports.items()
        ],
        price_bands=[band("2024-06-30"), band("2024-07-05"), band("2025-02-01")],
    )
    expected = [(1, date(2024, 7, 5), 0.6, 0.4), (1, date(2025, 2, 1), None, None)]
    assert_same_rows(rows(occupancy_pace(spark, tables)), expected)
    seven_day_lag_df = occupancy_pace(spark, tables, RunConfig(pace_lag_days=7))
    assert (0.5,) in rows(seven_day_lag_df, "occupancy_rates_past")


def test_invalid_record_is_included_only_when_tied_with_latest_valid_record(spark):
    key = {"hotel_id": 1, "room_type_id": 10, "date_day": "2024-07-05"}
    records = [
        ("06-01", 9, 0.7),
        ("06-02", 1, 1.0),
        ("06-02", None, 1.25),
        ("06-03", None, 3.0),
    ]
    tables = sources(
        spark,
        hotels=HOTEL,
        room_types=ROOM_TYPE,
        price_bands=[band("2024-07-05")],
        price_history=[
            {
                **key,
                "created_date": f"2024-{day}",
                "version": version,
                "price_index": price_index,
            }
            for day, version, price_index in records
        ],
    )
    assert sorted(rows(holiday_adjusted_prices(spark, tables), "dynamic_price")) == [
        (148,),
        (185,),
    ]


def compute_single_booking_kpis(spark, **overrides):
    booking = {
        "id": 5,
        "hotel_id": 1,
        "arrival_date": "2024-07-01",
        "departure_date": "2024-07-04",
        "room_count": 2,
        "guest_nights": [3],
        "special_offers": ["Standard"],
    }
    tables = sources(
        spark,
        room_types=ROOM_TYPE,
        bookings=[booking | overrides],
        booking_prices=[{"hotel_booking_id": 5, "total_price": 600}],
        booking_room_types=[{"hotel_booking_id": 5, "hotel_booking_room_type_id": 10}],
    )
    kpi_columns = ("no_rooms", "cf_occ", "cf_adr_by_room", "net_room_revenue", "revpar")
    return rows(stay_night_kpis(spark, tables), *kpi_columns)


def test_each_guest_of_a_booking_counts_as_a_room(spark):
    assert compute_single_booking_kpis(spark) == [(1, 0.1, 100, 100, 10)] * 3
    assert (
        compute_single_booking_kpis(spark, guest_nights=[3, 3])
        == [(2, 0.2, 100, 200, 20)] * 3
    )


def test_same_day_stay_has_one_night_and_reversed_dates_have_none(spark):
    assert len(compute_single_booking_kpis(spark, departure_date="2024-07-01")) == 1
    assert compute_single_booking_kpis(spark, departure_date="2024-06-28") == []


def test_excludes_bookings_without_a_paid_offer(spark):
    assert (
        compute_single_booking_kpis(spark, special_offers=[None, "Complimentary"]) == []
    )
