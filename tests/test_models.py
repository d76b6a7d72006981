"""Tests for forecasts and fitted weights against reference calculations or holdout data."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightfare.config import INDEX_WEIGHTS
from nightfare.models.cancellations import cancellation_risk
from nightfare.models.forecast import occupancy_forecast, smoothed_occupancy
from nightfare.models.index_weights import fit_index_weights
from nightfare.models.price_response import revenue_optimal_prices, with_optimal_price
from nightfare.sources.catalog import open_sources
from tests.support import (
    assert_same_rows,
    override_broadcast_limit,
    query_definition_records,
    defined_result,
    make_df,
    rows,
    sources,
)


def test_exponential_smoothing_matches_reference_recurrence(spark, messy):
    levels = {}
    effects = defaultdict(float)
    expected = []
    for row in sorted(
        query_definition_records(messy, "hotel_days"),
        key=lambda row: row["considered_date"],
    ):
        hotel = row["hotel_id"]
        night = row["considered_date"]
        occupancy = row["occupancy"]
        if night < date(2024, 7, 1) and occupancy is not None:
            level = levels.get(hotel, occupancy)
            effect = effects[hotel, night.weekday()]
            levels[hotel] = 0.2 * (occupancy - effect) + 0.8 * level
            effects[hotel, night.weekday()] = (
                0.1 * (occupancy - levels[hotel]) + 0.9 * effect
            )
            expected.append((hotel, night, occupancy, level + effect, levels[hotel]))
    assert_same_rows(rows(smoothed_occupancy(spark, messy)), expected)


def test_fitted_weights_match_ridge_regression_solution(spark, messy):
    features, labels = map(
        np.array, zip(*defined_result(messy, "index_weight_examples")[1])
    )
    penalty = math.sqrt(0.001 * len(labels)) * np.eye(11)
    weights = np.linalg.lstsq(
        np.vstack([features, penalty]), np.append(labels, np.zeros(11))
    )[0]
    expected = [
        (term, INDEX_WEIGHTS[term], weight, len(labels))
        for term, weight in zip(sorted(INDEX_WEIGHTS), weights.tolist())
    ]
    assert_same_rows(rows(fit_index_weights(spark, messy)), expected)


def test_fitted_weights_are_zero_without_training_examples(spark):
    weights_df = fit_index_weights(spark, sources(spark))
    assert rows(weights_df, "fitted_weight", "examples") == [(0, 0)] * 11


def test_forecast_outperforms_on_books_baseline_on_holdout_month(
    spark, sample, tmp_path
):
    forecast = occupancy_forecast(spark, sample, output=str(tmp_path))
    on_books, actual, predicted = np.array(
        rows(forecast, "on_books", "actual", "predicted")
    ).T
    assert len(actual) > 500
    assert np.abs(predicted - actual).mean() < 0.4 * np.abs(on_books - actual).mean()
    assert list(tmp_path.glob("models/occupancy_forecast-*/metadata"))


def test_forecast_covers_expected_nights_without_data_leakage(spark, messy):
    history = defaultdict(list)
    for row in query_definition_records(messy, "whole_hotel_snapshots"):
        if row["created_date"].date() <= date(2024, 5, 31):
            percent = -math.inf if row["cf_occ"] is None else row["cf_occ"]
            history[row["company_id"], row["considered_date"]].append(
                (row["created_date"], percent)
            )
    expected = []
    for row in query_definition_records(messy, "hotel_days"):
        night = row["considered_date"]
        _, percent = max(history[row["company_id"], night], default=(None, -math.inf))
        if (
            f"{night:%Y-%m}" == "2024-06"
            and row["occupancy"] is not None
            and percent > -math.inf
        ):
            expected.append((row["hotel_id"], night, percent / 100, row["occupancy"]))

    tables = open_sources(spark, messy)
    forecast = occupancy_forecast(spark, tables)
    assert_same_rows(rows(forecast.drop("predicted")), expected)
    assert all(
        0 <= predicted < math.inf for (predicted,) in rows(forecast, "predicted")
    )

    perturbed_occ = F.expr("if(created_date >= '2024-06-01', cf_occ / 2, cf_occ)")
    perturbed_tables = tables.replace(
        snapshots=tables["snapshots"].withColumn("cf_occ", perturbed_occ)
    )
    rerun_forecast = occupancy_forecast(spark, perturbed_tables)
    assert_same_rows(rows(rerun_forecast.drop("actual")), rows(forecast.drop("actual")))


def test_forecast_falls_back_to_on_books_occupancy_without_history(spark):
    night = {"company_id": 7, "considered_date": "2024-06-09"}
    snapshot = {**night, "created_date": "2024-05-01", "cf_occ": 40}
    tables = sources(spark, hotels=[{"id": 1, "company_id": 7}], snapshots=[snapshot])
    assert rows(occupancy_forecast(spark, tables), "predicted") == [(0.4,)]


def test_cancellation_risk_auc_and_calibration_on_holdout_bookings(
    spark, sample, tmp_path
):
    scored = cancellation_risk(spark, sample, output=str(tmp_path))
    canceled, risk = np.array(rows(scored, "canceled", "risk"), dtype=float).T
    margins = np.subtract.outer(risk[canceled == 1], risk[canceled == 0])
    assert np.mean((np.sign(margins) + 1) / 2) > 0.68
    assert risk.mean() == pytest.approx(canceled.mean(), abs=0.04)
    assert list(tmp_path.glob("models/cancellation_risk-*/metadata"))


def test_cancellation_risk_scores_every_booking_without_label_leakage(spark, messy):
    tables = open_sources(spark, messy)
    bookings = tables["bookings"]
    is_scored = "arrival_date >= '2024-06-01'"
    risks = rows(cancellation_risk(spark, tables), "booking_id", "risk")
    assert len(risks) == bookings.filter(is_scored).count()
    assert all(0 < risk < 1 for _, risk in risks)

    all_canceled = bookings.withColumn(
        "status", F.expr(f"if({is_scored}, 'CANCELED', status)")
    )
    rescored = cancellation_risk(spark, tables.replace(bookings=all_canceled))
    assert_same_rows(rows(rescored, "booking_id", "risk"), risks)


def test_cancellation_risk_defaults_to_one_half_without_history(spark):
    tables = sources(spark, bookings=[{"id": 1, "arrival_date": "2024-06-09"}])
    assert rows(cancellation_risk(spark, tables)) == [(1, False, pytest.approx(0.5))]


def revenue_at(price, base_price, rooms_free, demand, elasticity):
    return price * min(
        rooms_free, demand * math.exp(elasticity * (price / base_price - 1))
    )


def assert_optimal_price_in_band(df):
    input_cols = ("base_price", "rooms_free", "base_demand", "elasticity")
    actual = rows(
        df, "min_price", "max_price", "optimal_price", "expected_revenue", *input_cols
    )
    assert actual
    for floor, ceiling, price, revenue, *inputs in actual:
        candidates = [floor, ceiling, *range(math.ceil(floor), math.floor(ceiling) + 1)]
        assert floor <= price <= ceiling
        assert revenue == pytest.approx(revenue_at(price, *inputs))
        assert revenue == pytest.approx(
            max(revenue_at(candidate, *inputs) for candidate in candidates)
        )


def test_optimal_price_maximizes_revenue_within_band(spark):
    rng = random.Random(2)
    nights = [
        (
            100,
            rng.choice([40, 70.5]),
            rng.choice([70.5, 260]),
            rooms_free,
            demand,
            -rng.uniform(0.1, 3),
        )
        for rooms_free in (0, 1, 10, 50)
        for demand in (0, 0.2, 9, 30, 400)
        for _ in range(10)
    ]
    band_ddl = "base_price double, min_price double, max_price double"
    demand_ddl = "rooms_free bigint, base_demand double, elasticity double"
    assert_optimal_price_in_band(
        with_optimal_price(make_df(spark, f"{band_ddl}, {demand_ddl}", nights))
    )


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_optimal_prices_are_unique_per_night_with_negative_elasticity(
    spark, request, tables
):
    prices = revenue_optimal_prices(spark, request.getfixturevalue(tables)).checkpoint()
    nights = rows(prices, "hotel_id", "considered_date")
    assert len(set(nights)) == len(nights)
    assert all(date(2024, 7, 1) <= night <= date(2024, 12, 31) for _, night in nights)
    assert all(elasticity < 0 for (elasticity,) in rows(prices, "elasticity"))
    assert_optimal_price_in_band(prices)


def test_optimal_prices_match_with_and_without_hotel_broadcast(spark, messy):
    expected = rows(revenue_optimal_prices(spark, messy))
    with override_broadcast_limit(spark, 0):
        assert_same_rows(rows(revenue_optimal_prices(spark, messy)), expected)


def test_rooms_free_reflects_same_day_snapshots_and_later_bookings(spark):
    def make_snapshot(night, created_at, rooms):
        metrics = {"no_rooms": rooms, "inventory_rooms": 20, "cf_occ": 5 * rooms}
        return {
            "company_id": 7,
            "considered_date": night,
            "created_date": created_at,
            **metrics,
        }

    stay = {"hotel_id": 1, "arrival_date": "2024-07-11", "departure_date": "2024-07-12"}
    stay |= {"room_count": 2, "special_offers": ["Standard"]}
    band = {"room_type_id": 10, "base_price": 100, "min_price": 50, "max_price": 200}
    tables = sources(
        spark,
        hotels=[{"id": 1, "company_id": 7, "room_type_id": 10}],
        room_types=[{"id": 10, "hotel_id": 1}],
        price_bands=[
            {**band, "base_date": night} for night in ("2024-07-10", "2024-07-11")
        ],
        snapshots=[
            make_snapshot("2024-07-10", "2024-06-30", 5),
            make_snapshot("2024-07-10", "2024-07-01 08:00", 18),
            make_snapshot("2024-07-11", "2024-07-01 08:00", 4),
        ],
        bookings=[
            {**stay, "id": n, "created_date": f"2024-07-01 0{n}:00"} for n in (8, 9)
        ],
        booking_room_types=[
            {"hotel_booking_id": n, "hotel_booking_room_type_id": 10} for n in (8, 9)
        ],
    )
    actual = rows(
        revenue_optimal_prices(spark, tables), "considered_date", "rooms_free"
    )
    assert sorted(actual) == [(date(2024, 7, 10), 2), (date(2024, 7, 11), 14)]
