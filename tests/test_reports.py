"""Tests for snapshot, booking and event reports against hand-calculated expected rows."""

from datetime import date, timedelta

import pytest

from nightfare.models.price_response import rate_elasticity
from nightfare.models.tiers import tier_count_selection
from nightfare.plans import loads
from nightfare.reports import bookings, events, gaps, hindsight, pace, performance
from nightfare.steps.bookings import bookings_that_count, hotel_capacities
from tests.cases import (
    HOTEL,
    MASTER_ROOM,
    band,
    booked,
    make_event,
    assert_rows,
    record,
    make_snapshot,
    make_booking,
)
from tests.support import sources

SAME_COMPANY_HOTELS = [HOTEL, {"id": 2, "company_id": 7}]


@pytest.fixture
def run(spark):
    defaults = {"hotels": [HOTEL], "room_types": [MASTER_ROOM]}
    return lambda job, **tables: job(spark, sources(spark, **defaults | tables))


def test_hotel_days_use_entire_latest_snapshot_and_break_ties_by_highest_values(run):
    snapshots = [
        make_snapshot("2024-05-01", 9, made="2024-05-01", cf_occ=90),
        make_snapshot("2024-05-01", None, None, made="2025-01-01"),
        make_snapshot("2024-05-02", 9, 900),
        make_snapshot("2024-05-02", 1, 20, cf_occ=10),
        make_snapshot("2024-05-02", 2, 25, cf_occ=10),
        make_snapshot(
            "2024-05-02", 8, made="2024-06-02", hotel_booking_room_type_id=10
        ),
        make_snapshot("2024-05-03", 3, -70.5, 0),
        make_snapshot("2024-05-04", made=None),
    ]
    expected = [("2024-05-01", None, None, None), ("2024-05-02", 2, 0.1, 3)]
    expected += [("2024-05-03", 3, None, -71)]
    assert_rows(
        run(
            performance.hotel_days, hotels=SAME_COMPANY_HOTELS, snapshots=snapshots * 2
        ),
        "hotel_id considered_date no_rooms occupancy revpar",
        [(hotel_id, *row) for hotel_id in (1, 2) for row in expected],
    )


def test_kpi_rollup_uses_ratio_of_sums_and_counts_each_company_once(run):
    snapshots = [
        make_snapshot("2024-05-01", 10, 1000, 10),
        make_snapshot("2024-05-31", 0, 0, 30),
    ]
    snapshots += [
        make_snapshot("2024-06-01", 0, -100, 10),
        make_snapshot("2024-06-02", inventory=0),
    ]
    totals = run(
        performance.kpi_rollup, hotels=SAME_COMPANY_HOTELS, snapshots=snapshots
    )
    periods = [
        ("month", 2, 0.25, 100, 25),
        ("month", 1, 0, None, -10),
        ("year", 3, 0.2, 90, 18),
    ]
    scopes = [("hotel", 1), ("hotel", 2), ("portfolio", None)]
    expected = [
        (f"{scope}_{grain}", key, *kpis)
        for scope, key in scopes
        for grain, *kpis in periods
    ]
    assert_rows(totals, "level hotel_id days occupancy adr revpar", expected)


def test_year_over_year_matches_week_one_dates_at_both_year_ends_to_same_prior_date(
    run,
):
    snapshots = [
        make_snapshot(day)
        for day in ("2024-01-01", "2024-12-30", "2024-03-05", "2024-03-06")
    ]
    snapshots += [
        make_snapshot("2023-01-02", 2, 250),
        make_snapshot("2023-03-07", 0, 0),
    ]
    assert_rows(
        run(performance.year_over_year, snapshots=snapshots),
        "stay_month paired_days occupancy_last_year revpar_ratio",
        [
            ("2024-01-01", 1, 0.2, 2),
            ("2024-12-01", 1, 0.2, 2),
            ("2024-03-01", 1, 0, None),
        ],
    )


def test_rolling_windows_use_calendar_days(run):
    snapshots = [
        make_snapshot(f"2024-05-{day:02}", rooms)
        for day, rooms in [(1, 1), (7, 3), (8, 5), (29, 7)]
    ]
    assert_rows(
        run(performance.rolling_performance, snapshots=snapshots),
        "days_7 occupancy_7 days_28 occupancy_28",
        [(1, 0.1, 1, 0.1), (2, 0.2, 2, 0.2), (2, 0.4, 3, 0.3), (1, 0.7, 3, 0.5)],
    )


def test_revpar_index_compares_other_hotels_in_size_class_and_ties_share_rank(run):
    hotels = [
        *SAME_COMPANY_HOTELS,
        {"id": 3, "company_id": 8},
        {"id": 4, "company_id": 9},
    ]
    metrics = [(7, 3000, 30), (8, 4950, 99), (9, 100, 100)]
    snapshots = [
        make_snapshot("2024-05-01", 1, *rest, company_id=company)
        for company, *rest in metrics
    ]
    assert_rows(
        run(performance.portfolio_revpar_index, hotels=hotels, snapshots=snapshots),
        "size_class peers peer_revpar revpar_index revpar_rank",
        [("medium", 2, 75, 400 / 3, 1)] * 2
        + [("medium", 2, 100, 50, 3), ("large", 0, None, None, 1)],
    )


def test_missing_date_or_unknown_occupancy_ends_sold_out_streak(run):
    snapshots = [
        make_snapshot("2023-12-31", 12, cf_adr_by_room=80),
        make_snapshot("2024-01-01", 10),
    ]
    snapshots += [make_snapshot("2024-01-03", 10), make_snapshot("2024-01-04", None)]
    snapshots += [make_snapshot("2024-01-05", inventory=0)]
    assert_rows(
        run(performance.sold_out_streaks, snapshots=snapshots),
        "first_date nights overbooked_rooms mean_adr",
        [("2023-12-31", 2, 2, 80), ("2024-01-03", 1, 0, None)],
    )


def test_revpar_outliers_exceed_six_mads_and_require_ten_nights_per_month(run):
    revpars = [93, 99, 99, 99, 100, 100, 101, 101, 101, 106]
    snapshots = [
        make_snapshot(f"2024-05-{10 + i}", 1, value, 1)
        for i, value in enumerate(revpars)
    ]
    snapshots += [
        make_snapshot(f"2024-06-{10 + i}", 1, value, 1)
        for i, value in enumerate(revpars[:9])
    ]
    outliers = run(performance.revpar_outliers, snapshots=snapshots)
    assert_rows(
        outliers,
        "considered_date median_revpar mad score",
        [("2024-05-10", 100, 1, -7)],
    )


def test_invalid_latest_room_type_snapshot_does_not_fall_back_to_older_snapshot(run):
    room_types = [MASTER_ROOM, {"id": 11, "hotel_id": 1}, {"id": 12}]
    reports = [(10, 1, 3, 300), (11, 1, 0, 100), (11, 2, 9, 900), (12, 1, 9, 900)]
    snapshots = [
        make_snapshot(
            f"2024-05-0{day}",
            *rest,
            hotel_booking_room_type_id=room_type_id,
            company_id=None,
        )
        for room_type_id, day, *rest in reports
    ]
    snapshots += [snapshots[2] | {"created_date": "2024-06-02", "no_rooms": None}]
    assert_rows(
        run(
            performance.room_type_performance,
            room_types=room_types,
            snapshots=snapshots,
        ),
        "room_type_id days adr revenue_share",
        [(10, 1, 100, 0.75), (11, 1, None, 0.25)],
    )


def test_booking_curve_uses_calendar_day_lead_times_without_fallback(run):
    reports = [
        ("04-01", 1),
        ("05-06", None),
        ("05-13 23:59", 4),
        ("05-14", 12),
        ("05-21", 8),
    ]
    snapshots = [
        make_snapshot("2024-05-20", rooms, made=f"2024-{created}")
        for created, rooms in reports
    ]
    curve = run(pace.booking_curve, snapshots=snapshots * 2)
    assert_rows(
        curve,
        "day_of_week lead_days booked_share",
        [(0, 1, 1.5), (0, 7, 0.5), (0, 30, 0.125)],
    )


def test_pace_uses_prior_year_snapshot_as_of_364_days_ago(run):
    reports = [("2023-07-03 23:59", 2), ("2023-07-04", 9)]
    snapshots = [
        make_snapshot("2023-07-12", rooms, made=created) for created, rooms in reports
    ]
    snapshots += [
        make_snapshot("2024-07-10", 4),
        make_snapshot("2024-07-10", 6, made="2024-07-02"),
    ]
    snapshots += [
        make_snapshot("2024-12-31", 1),
        make_snapshot("2024-06-30"),
        make_snapshot("2024-08-01", None),
    ]
    assert_rows(
        run(pace.pace_vs_last_year, snapshots=snapshots),
        "rooms_now rooms_same_time rooms_final_last_year projected_rooms",
        [(4, 2, 9, 11), (1, None, None, None)],
    )


def test_pickup_reports_gains_and_losses_separately(run):
    reports = [
        ("01", 2),
        ("02 08:00", 1),
        ("02 08:00", 6),
        ("02 09:00", None),
        ("02 10:00", 5),
    ]
    snapshots = [
        make_snapshot("2024-07-10", rooms, made=f"2024-06-{created}")
        for created, rooms in reports
    ]
    assert_rows(
        run(
            pace.snapshot_pickup,
            snapshots=[*snapshots, make_snapshot("2024-07-10", made="2024-06-03")],
        ),
        "report_date step_count rooms_gained rooms_lost revenue_gained",
        [("2024-06-02", 2, 4, 1, 0), ("2024-06-03", 1, 0, 0, 0)],
    )


def test_reverted_values_start_new_snapshot_version_and_comparison_is_null_safe(run):
    counts = [5, None, None, 5]
    snapshots = [
        make_snapshot("2024-07-10", n, made=f"2024-06-0{day}")
        for day, n in enumerate(counts, 1)
    ]
    assert_rows(
        run(loads.snapshot_validity, snapshots=snapshots * 2),
        "valid_to no_rooms snapshot_count",
        [("2024-06-02", 5, 1), ("2024-06-04", None, 2), (None, 5, 1)],
    )


def test_merge_ignores_late_arriving_older_snapshot(run):
    snapshots = [
        make_snapshot("2024-07-10", 1, made="2024-05-02"),
        make_snapshot("2024-07-10", 2, made="2024-05-02", loaded_date="2024-06-01"),
        make_snapshot("2024-07-10", 9, made="2024-05-01", loaded_date="2024-07-02"),
        make_snapshot("2024-07-10", None, hotel_booking_room_type_id=10),
    ]
    merged = run(loads.merge_snapshot_loads, snapshots=snapshots)
    assert_rows(merged, "hotel_booking_room_type_id no_rooms", [(None, 2), (10, None)])


def test_no_shows_and_room_types_without_hotel_are_excluded(run):
    room_types = [
        MASTER_ROOM,
        {"id": 11, "hotel_id": 1, "category": "no_show", "capacity": 5},
    ]
    room_types += [{"id": 12, "capacity": 7}]
    links = [
        {"hotel_booking_id": booking_id, "hotel_booking_room_type_id": room_type_id}
        for booking_id, room_type_id in [(1, 11), (2, 11), (2, 10)]
    ]
    stays = [
        make_booking(booking_id, "2024-05-01", "2024-05-02") for booking_id in (1, 2, 3)
    ]
    eligible = run(
        bookings_that_count,
        room_types=room_types,
        bookings=stays,
        booking_room_types=links,
    )
    assert_rows(eligible, "booking_id", [(2,)])
    assert_rows(
        run(hotel_capacities, room_types=room_types), "hotel_id capacity", [(1, 10)]
    )


STAYS = booked(
    make_booking(1, "2024-05-30", "2024-06-01", 12),
    make_booking(2, "2024-06-02", "2024-06-02", 2),
    make_booking(3, "2024-06-03", "2024-06-09", 0),
)


def test_room_night_kpis_fill_date_gaps_between_bookings(run):
    assert_rows(
        run(bookings.room_night_kpis, **STAYS),
        "rooms_sold occupancy adr revpar",
        [(12, 1.2, 50 / 12, 5)] * 2 + [(0, 0, None, 0), (2, 0.2, 50, 10)],
    )


def test_reconciliation_sums_absolute_differences(run):
    snapshots = [
        make_snapshot("2024-05-30", 11),
        make_snapshot("2024-05-31", 13),
        make_snapshot("2024-06-05"),
    ]
    assert_rows(
        run(
            bookings.reconcile_bookings_snapshots,
            hotels=SAME_COMPANY_HOTELS,
            snapshots=snapshots,
            **STAYS,
        ),
        "matched_days booking_only_days snapshot_only_days booked_rooms reported_rooms room_gap",
        [(2, 0, 0, 24, 24, 2), (0, 2, 1, 0, 0, 0)],
    )


def test_booking_mix_uses_exact_string_matching(run):
    stays = [
        make_booking(
            1, "2024-05-10", "2024-05-10", status="canceled", created_date="2024-05-12"
        ),
        make_booking(2, "2024-05-10", "2024-05-13", created_date="2024-05-03 23:59"),
        make_booking(
            3, "2024-05-10", "2024-05-13", special_offers=[None, "Complimentary"]
        ),
        make_booking(4, "2024-06-01", "2024-06-02", status="CANCELED"),
        make_booking(5, "2024-06-02", "2024-06-01"),
    ]
    assert_rows(
        run(bookings.booking_mix, bookings=stays),
        "booking_count cancel_rate complimentary same_day mean_nights median_lead_days",
        [(3, 0, 1, 1, 2, 2.5), (1, 1, 0, 0, None, None)],
    )


def test_overbooking_orders_bookings_by_created_date_nulls_last_then_id(run):
    dated_stays = [
        make_booking(i, "2024-05-01", "2024-05-02", 5, created_date="2024-04-01")
        for i in (2, 3, 4)
    ]
    tables = booked(make_booking(1, "2024-05-01", "2024-05-03", 10), *dated_stays)
    overbooked = run(bookings.overbooked_room_types, **tables)
    assert_rows(
        overbooked, "stay_date excess first_excess_booking", [("2024-05-01", 15, 4)]
    )


def test_booking_joins_price_index_as_of_booking_time(run):
    stay_date = "2024-07-10"
    timestamps = ["2024-05-31", "2024-06-01 23:59", "2024-06-02", None]
    stays = [
        make_booking(i, stay_date, stay_date, 2, created_date=ts)
        for i, ts in enumerate(timestamps)
    ]
    points = [("2024-06-01", 0.1, 1), ("2024-06-02", 1, 2), ("2024-06-02", 1.25, 2)]
    history = [
        record(stay_date, *point) for point in [*points, ("2024-06-02", 9, None)]
    ]
    tables = {
        "price_history": history,
        "price_bands": [band(stay_date)],
        **booked(*stays),
    }
    comparison = run(bookings.booked_rate_vs_stored_price, **tables)
    assert_rows(
        comparison,
        "booking_id recommended_price paid_ratio",
        [(1, 100, 0.5), (2, 250, 0.2)],
    )


EVENTS = {
    "special_events": [
        make_event("2023-12-30", "2024-01-01", 2),
        make_event("2023-12-30", "2024-01-01", 2, event_name="again"),
        make_event("2024-01-01", "2024-01-02", 5),
        make_event("2024-01-03", "2024-01-03", None),
        make_event("2024-01-04", "2024-01-04", 6, is_imported=None),
        make_event("2024-01-05", "2024-01-05", None),
        make_event("2024-02-02", "2024-02-01", 6),
    ],
    "event_coefficients": [
        {"power": 2, "coefficient": value} for value in (1.1, 1.2, None)
    ],
}


def test_overlapping_events_use_highest_power_with_coefficient(run):
    assert_rows(
        run(events.event_calendar, **EVENTS),
        "event_count holiday_power hse coefficient",
        [(2, 5, 2, 1.2), (1, 5, None, 1)] + [(1, None, None, 1)] * 2,
    )


def test_adjacent_events_merge_into_one_period(run):
    periods = run(events.event_periods, **EVENTS)
    expected = [("2023-12-30", 5, 3, 5), ("2024-01-05", 1, 1, None)]
    assert_rows(periods, "start_date days event_count peak_power", expected)


def test_event_uplift_uses_median_of_comparable_nights_as_baseline(run):
    revpars = {"01-01": 90, "01-02": 999, "01-08": 20, "01-15": 40, "02-05": 999}
    snapshots = [
        make_snapshot(f"2024-{day}", 1, value, 1) for day, value in revpars.items()
    ]
    uplift = run(
        events.event_uplift, hotels=SAME_COMPANY_HOTELS, snapshots=snapshots, **EVENTS
    )
    assert_rows(
        uplift,
        "holiday_power nights observed_multiplier coefficient",
        [(5, 1, 3, None)],
    )


def test_band_problem_spans_group_dates_by_first_matching_problem(run):
    prices = [
        (1,),
        (1,),
        (2, None),
        (2, 99),
        (3, None),
        (4, 99, 9, 8),
        (5, 99),
        (6, 301),
        (7, 300),
    ]
    bands = [band(f"2024-07-0{day}", *rest) for day, *rest in prices]
    assert_rows(
        run(gaps.band_problem_spans, price_bands=bands),
        "problem days",
        [("conflict", 1), ("incomplete", 1), ("inverted", 1)]
        + [("base_outside", 2), ("missing", 177)],
    )


def test_price_revisions_are_ordered_by_time_and_skip_zero_changes(run):
    indexes = [1, 1.5, 1.5, 0.75, 1]
    history = [
        record("2024-07-10", f"2024-06-1{i}", index, 9 - i)
        for i, index in enumerate(indexes)
    ]
    history += [
        record("2024-07-10", "2024-06-11", 0.1),
        record("2024-07-11", "2024-06-11", 2),
    ]
    assert_rows(
        run(hindsight.price_revisions, price_history=history),
        "points first_index last_index largest_move total_move reversals",
        [(5, 1, 1, 0.75, 1.5, 2), (1, 2, 2, 0, 0, 0)],
    )


@pytest.mark.parametrize(
    "days, expected", [((1, 2, 3), (3, 2, -1)), ((1, 2), (2, 1.5, None))]
)
def test_index_vs_outcome_ignores_indexes_stored_after_stay_date(run, days, expected):
    day_by_date = {f"2024-06-0{day}": day for day in days}
    snapshots = [
        make_snapshot(stay_date, cf_occ=50 - day)
        for stay_date, day in day_by_date.items()
    ]
    history = [
        record(stay_date, f"{stay_date} 23:59", day)
        for stay_date, day in day_by_date.items()
    ]
    history += [record("2024-06-01", "2024-06-02", 99)]
    comparison = run(
        hindsight.index_vs_outcome, snapshots=snapshots, price_history=history
    )
    assert_rows(comparison, "nights mean_index correlation", [expected])


def test_elasticity_requires_thirty_non_event_nights(run):
    stay_dates = [date(2024, 5, 1) + timedelta(days=i) for i in range(30)]
    snapshots = [
        make_snapshot(day, 4 ** (day.day % 2), cf_adr_by_room=2 - day.day % 2)
        for day in stay_dates
    ]
    local_event = make_event("2024-05-30", "2024-05-30", 0, is_imported=False)
    fitted = run(
        rate_elasticity,
        hotels=SAME_COMPANY_HOTELS,
        snapshots=snapshots,
        special_events=[local_event],
    )
    assert_rows(fitted, "hotel_id nights elasticity", [(1, 29, None), (2, 30, -2)])


def test_inertia_is_zero_when_tier_count_reaches_distinct_value_count(run):
    snapshots = [
        make_snapshot(f"2024-05-1{i}", 1, value, 1)
        for i, value in enumerate([None, 2, 11, 11])
    ]
    assert_rows(
        run(tier_count_selection, snapshots=snapshots),
        "k tiers smallest_tier inertia unexplained",
        [(2, 2, 2, 2, 2 / 102), *((k, 3, 1, 0, 0) for k in range(3, 7))],
    )
