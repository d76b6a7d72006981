"""Tests for pricing features, price overlays and serving table updates."""

import math
from datetime import date, timedelta

import pytest

from nightfare.config import RunConfig
from nightfare.operators.serving import (
    get_new_hotel_rows,
    overlay_by_row_number,
    overlay_stored_prices,
    get_updated_rows,
)
from nightfare.plans.pricing import dynamic_prices, pricing_features
from nightfare.sources.catalog import Sources, open_sources
from nightfare.steps.features import rooms_growth
from tests.support import (
    assert_same_rows,
    query_definition_records,
    defined_result,
    make_df,
    rows,
    settings,
    sources,
    table,
)


def make_hotel_sources(spark, nights_and_rooms):
    snapshots = [
        {
            "company_id": 7,
            "considered_date": night,
            "created_date": "2023-01-01",
            "no_rooms": rooms,
        }
        for night, rooms in nights_and_rooms
    ]
    hotel = {"id": 1, "company_id": 7, "room_type_id": 10}
    return sources(spark, hotels=[hotel], snapshots=snapshots)


def test_prior_year_uses_first_date_with_same_iso_week_and_weekday(spark):
    prior_year_dates = [date(2023, 1, 1) + timedelta(days=day) for day in range(365)]
    expected = {
        date(2024, 2, 29): date(2023, 3, 2),
        date(2024, 7, 1): date(2023, 7, 3),
        date(2024, 12, 29): date(2023, 1, 1),
        date(2024, 12, 30): date(2023, 1, 2),
    }
    nights = [*prior_year_dates, *expected]
    tables = make_hotel_sources(spark, [(night, night.toordinal()) for night in nights])
    actual = rows(
        pricing_features(spark, tables), "considered_date", "no_rooms_previous_year"
    )
    assert {night: date.fromordinal(rooms) for night, rooms in actual} == expected


def test_growth_skips_date_gaps_and_applies_to_only_one_duplicate(spark):
    rooms_by_day = [
        (1, 0),
        (2, 0),
        (3, 5),
        (4, 0),
        (5, 4),
        (20, 6),
        (20, 6),
        (20, 6),
        (21, 3),
    ]
    nights = [(date(2024, 1, day), rooms) for day, rooms in rooms_by_day]
    tables = make_hotel_sources(spark, [(date(2023, 12, 31), 9), *nights])
    actual = sorted(rows(rooms_growth(spark, tables), "considered_date", "daily_cagr"))
    assert [growth for _, growth in actual] == [0, 0, 0, -1, 0, 0, 0, 0.5, -0.5]


def test_infinite_metrics_are_treated_as_zero(spark):
    snapshot = {
        "company_id": 7,
        "considered_date": "2024-07-01",
        "created_date": "2024-06-01",
    }
    metrics = {"net_room_revenue": math.inf, "inventory_rooms": 5, "cf_occ": -math.inf}
    snapshots = table(spark, "snapshots", [snapshot | metrics])
    features = pricing_features(
        spark, make_hotel_sources(spark, []).replace(snapshots=snapshots)
    )
    assert rows(features, "net_room_revenue", "revpar", "cf_occ", "new_cluster") == [
        (0, 0, 0, 1)
    ]


def test_prices_are_independent_of_other_hotels_and_partitioning(spark, messy):
    tables = open_sources(spark, messy)
    repartitioned = Sources(lambda name: tables[name].repartition(5)).for_hotels([1, 4])
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        actual = rows(dynamic_prices(spark, repartitioned))
    _, all_prices = defined_result(messy, "dynamic_prices")
    assert_same_rows(actual, [row for row in all_prices if row[0] in (1, 4)])


def test_price_index_uses_configured_weights_and_scaling(spark, messy):
    config = RunConfig(
        weights={"cf_occ": 2, "holiday_power": 0.5}, unscaled_features=("cf_occ",)
    )
    max_power = {}
    for row in query_definition_records(messy, "pricing_features"):
        max_power[row["hotel_id"]] = max(
            max_power.get(row["hotel_id"], 1), row["holiday_power"]
        )
    prices = dynamic_prices(spark, messy, config)
    for hotel, occupancy, power, index in rows(
        prices, "hotel_id", *config.weights, "price_index"
    ):
        assert index == pytest.approx(2 * occupancy + 0.5 * power / max_power[hotel])


def test_missing_date_is_null_in_date_overlay_but_shifts_row_number_overlay(spark):
    nights = [(1, date(2024, 7, day)) for day in (1, 2, 3)]
    prices = make_df(spark, "hotel_id bigint, considered_date date", nights)
    adjusted = make_df(
        spark,
        "hotel_id bigint, date_day date, hse int, price_index double, dynamic_price double",
        [(1, "2024-07-01", None, 1.0, 110), (1, "2024-07-03", None, 1.0, 130)],
    )

    def collect_prices(df):
        return [
            price for _, price in sorted(rows(df, "considered_date", "dynamic_price"))
        ]

    assert collect_prices(overlay_stored_prices(prices, adjusted)) == [110, None, 130]
    assert collect_prices(overlay_by_row_number(prices, adjusted, ties=())) == [
        110,
        130,
        None,
    ]


def test_existing_hotels_are_only_updated_and_new_hotels_only_appended(spark):
    def make_state_df(*records):
        return table(
            spark,
            "pricing_state",
            [
                {
                    "hotel_id": hotel,
                    "considered_date": date(2024, 7, day),
                    "dynamic_price": price,
                }
                for hotel, day, price in records
            ],
        )

    state = make_state_df((1, 1, 90))
    incoming = make_state_df((1, 1, None), (1, 2, 120), (2, 1, 130))
    columns = ("hotel_id", "considered_date", "dynamic_price")
    assert rows(get_updated_rows(state, incoming), *columns) == [
        (1, date(2024, 7, 1), None)
    ]
    assert rows(get_new_hotel_rows(state, incoming), *columns) == [
        (2, date(2024, 7, 1), 130)
    ]
