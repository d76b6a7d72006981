"""Tests for jobs that depend on newly computed prices, using one hotel with hand-calculated prices.

The hotel's three stay dates have identical metrics, so every scaled feature is 0 and the price
index consists only of the tier term (0.2) and the lead time term (0.1 for the nearest date, 0.05
for the furthest). With an anchor price of 200:

    10 July: index 0.3, price 60      20 July: no prior-year data or price band, so no price
    30 July: index 0.25, price 50 clamped to the floor of 100
"""

import pytest

from nightfare.plans import pricing, publishing
from nightfare.reports import gaps, hindsight, price_review
from nightfare.steps.publishing import served_hotels
from tests.cases import (
    HOTEL,
    MASTER_ROOM,
    band,
    booked,
    assert_rows,
    record,
    make_snapshot,
    make_booking,
)
from tests.support import sources

NEAR = "2024-07-10"
UNPRICED = "2024-07-20"
FAR = "2024-07-30"
NIGHTS = (NEAR, UNPRICED, FAR, "2023-07-12", "2023-08-01")


def make_served_row(hotel_id, stay_date, price):
    return {"hotel_id": hotel_id, "considered_date": stay_date, "dynamic_price": price}


def make_sheet_line(line_no, stay_date, rooms):
    cells = {"cf_occ_previous_year": "0.5", "adr_previous_year": "90"}
    cells |= {"considered_date": stay_date, "no_rooms_previous_year": rooms}
    return {"hotel_id": 1, "line_no": line_no, **cells}


TABLES = {
    "hotels": [HOTEL],
    "room_types": [MASTER_ROOM],
    "snapshots": [
        make_snapshot(stay_date, cf_occ=50, cf_adr_by_room=100) for stay_date in NIGHTS
    ],
    "price_bands": [band(NEAR, 120, 20, 300), band(FAR)],
    "price_history": [
        record(NEAR, "2024-06-30", 1),
        record(None, None, None, 6, hotel_id=9),
    ],
    "pricing_state": [
        make_served_row(1, NEAR, 50),
        make_served_row(1, NEAR, 80),
        make_served_row(1, None, 1),
        make_served_row(9, NEAR, 2),
    ],
    "prior_year": [
        make_sheet_line(1, NEAR, "3"),
        make_sheet_line(2, NEAR, "4"),
        make_sheet_line(3, FAR, "n/a"),
    ],
}


@pytest.fixture
def run(spark):
    return lambda job, **overrides: job(spark, sources(spark, **TABLES | overrides))


def test_fetch_includes_priced_hotels_without_data_and_global_max_version(run):
    hotels = [HOTEL, {"id": 2, "room_type_id": 11}, {"id": 3, "company_id": 7}]
    assert_rows(
        run(publishing.fetch_pricing_inputs, hotels=hotels),
        "hotel_id performance_rows pace_rows adjusted_rows first_date max_version",
        [(1, 5, 2, 1, "2023-07-12", 6), (2, 0, 0, 0, None, 6)],
    )


def test_served_hotels_excludes_removed_hotels(run):
    assert_rows(run(served_hotels), "hotel_id", [(1,)])


def test_index_terms_sum_to_price_index(run):
    terms = run(price_review.price_index_terms).filter(f"considered_date = '{FAR}'")
    expected = [(0, 0)] * 9 + [(1, 0.2), (0.5, 0.05)]
    assert_rows(terms, "factor contribution", expected)


def test_uplift_is_null_without_base_price(run):
    uplift = run(price_review.price_uplift)
    assert_rows(
        uplift, "dynamic_price base_vs_dynamic", [(60, -0.5), (None, None), (100, 0)]
    )


def test_clamp_rates_count_each_price_once(run):
    rates = run(price_review.band_clamp_rates)
    assert_rows(
        rates,
        "unpriced at_ceiling at_floor inside lifted clamp_rate",
        [(1, 0, 1, 1, 50, 0.5)],
    )


def test_top_price_moves_break_ties_by_date(run):
    state = [
        *TABLES["pricing_state"],
        make_served_row(1, FAR, 80),
        make_served_row(1, UNPRICED, 999),
    ]
    moves = run(price_review.top_price_moves, pricing_state=state)
    assert_rows(
        moves, "move_rank considered_date price_change", [(1, NEAR, -20), (2, FAR, 20)]
    )


def test_unpriced_dates_flag_every_missing_input(run):
    assert_rows(
        run(gaps.unpriced_dates),
        "no_snapshot no_band no_prior_year no_pace",
        [(False, True, True, True)] + [(True, True, True, True)] * 181,
    )


def test_drift_distinguishes_dropped_dates_from_stale_rows(run):
    assert_rows(
        run(price_review.serving_state_drift),
        "state_rows state_price run_price status",
        [(2, 80, 200, "changed"), (1, 2, None, "stale")]
        + [(0, None, None, "dropped")] * 2,
    )


def test_upsert_deduplicates_matched_rows_and_keeps_unmatched_rows(run):
    assert_rows(
        run(publishing.upsert_state),
        "hotel_id considered_date dynamic_price action",
        [
            (1, NEAR, 200, "updated"),
            (1, UNPRICED, None, "inserted"),
            (1, FAR, None, "inserted"),
            (1, None, 1, "kept"),
            (9, NEAR, 2, "kept"),
        ],
    )


def test_second_run_serves_price_index_from_first_run(run):
    assert_rows(
        run(publishing.consecutive_runs, pricing_state=[]),
        "days_prior price_index dynamic_price last_version",
        [(8, 0.3, 60, 8), (18, None, None, 8), (28, 0.25, 100, 8)],
    )


def test_prior_year_override_fans_out_per_sheet_line_without_computed_fallback(run):
    assert_rows(
        run(pricing.override_prior_year),
        "considered_date line_no no_rooms_previous_year",
        [(NEAR, 1, 3), (NEAR, 2, 4), (UNPRICED, None, None), (FAR, None, None)],
    )


def test_prices_from_sheets_scale_features_using_sheet_values(run):
    assert_rows(
        run(pricing.prices_from_prior_year_sheets),
        "price_index damped_index dynamic_price",
        [(0.3, 0.69, 60), (0.32, 0.697, 64)] + [(None, None, None)] * 2,
    )


def test_prices_from_bookings_use_only_booked_dates_for_current_and_prior_year(run):
    stays = [
        make_booking(i, stay_date, stay_date)
        for i, stay_date in enumerate([NEAR, FAR, "2023-07-12"])
    ]
    prices = run(pricing.prices_from_bookings, **booked(*stays))
    assert_rows(
        prices,
        "considered_date revpar dynamic_price",
        [(NEAR, 10, 60), (FAR, 10, None)],
    )


def test_rate_sheet_uses_highest_valid_band_per_sellable_room_type(run):
    room_types = [MASTER_ROOM, {"id": 11, "hotel_id": 1}]
    room_types += [{"id": 12, "hotel_id": 1, "category": "no_show"}]
    extra_bands = [
        (100, 50, 500, 11),
        (90, 50, 900, 11),
        (900, 9, 8, 11),
        (100, 50, 500, 12),
    ]
    bands = TABLES["price_bands"] + [band(NEAR, *args) for args in extra_bands]
    sheet = run(pricing.room_type_rate_sheet, room_types=room_types, price_bands=bands)
    assert_rows(sheet, "room_type_id dynamic_price", [(10, 60), (10, 100), (11, 89)])


def test_backtest_compares_point_in_time_prices_with_actuals(run):
    known_fields = {"made": "2024-05-01 23:59", "cf_occ": 50}
    snapshots = [
        make_snapshot(stay_date, **known_fields)
        for stay_date in ("2024-06-12", "2023-06-14")
    ]
    snapshots += [make_snapshot("2024-06-12", 9, made="2024-06-02", cf_adr_by_room=75)]
    assert_rows(
        run(
            hindsight.price_backtest,
            snapshots=snapshots,
            price_bands=[band("2024-06-12", 120, 20)],
        ),
        "as_of row_count priced_rows mean_price compared_rows mean_abs_error",
        [("2024-05-01", 1, 0, None, 0, None), ("2024-06-01", 1, 1, 60, 1, 15)],
    )
