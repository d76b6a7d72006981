"""Tests for the pricing formulas against manually calculated results."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightfare.config import INDEX_WEIGHTS, RunConfig
from nightfare.functions import pricing
from nightfare.functions.dates import with_each_day
from nightfare.operators.pricing import price_index
from tests.support import make_df, rows

BAND_SCHEMA = "base_price double, min_price double, max_price double"


def assert_formula_cases(spark, ddl, formula, cases):
    """Check the formula against each case, given as ``(*inputs, expected)``."""
    cases_df = make_df(spark, f"{ddl}, expected double", cases)
    for *inputs, expected, actual in rows(cases_df.withColumn("actual", formula)):
        assert actual == pytest.approx(expected), inputs


def test_revpar_rounds_half_away_from_zero_and_handles_missing_inventory(spark):
    cases = [
        (1000, 40, 25),
        (1000, 0, 1000),
        (0, None, 0),
        (10, None, None),
        (None, 0, None),
        (25, 10, 3),
        (-25, 10, -3),
    ]
    assert_formula_cases(
        spark, "revenue double, rooms bigint", pricing.revpar("revenue", "rooms"), cases
    )


def test_nightly_rate_treats_zero_or_null_nights_as_one(spark):
    cases = [(600, 2, 3, 100), (600, 2, 0, 300), (600, 2, None, 300), (600, 0, 3, None)]
    rate = pricing.nightly_rate("price", "rooms", "nights")
    assert_formula_cases(
        spark, "price double, rooms bigint, nights bigint", rate, cases
    )


def test_min_max_scaling_maps_constant_to_zero_and_is_invertible(spark):
    ddl = "value double, low double, high double"
    scale_cases = [
        (10, 10, 30, 0),
        (20, 10, 30, 0.5),
        (None, 10, 30, None),
        (7, 7, 7, 0),
    ]
    assert_formula_cases(
        spark, ddl, pricing.min_max_scale("value", "low", "high"), scale_cases
    )
    restore_cases = [
        (scaled, low, high, value) for value, low, high, scaled in scale_cases
    ]
    assert_formula_cases(
        spark, ddl, pricing.min_max_restore("value", "low", "high"), restore_cases
    )


def test_bounded_price_rounds_half_even_and_max_price_takes_precedence(spark):
    cases = [
        (100, 80, 200, 0.3, 80),
        (100, 80, 200, 1, 148),
        (100, 80, 200, 1.82, 200),
        (100, 80, 200, None, None),
        (100, 80, 200, 0.625, 92),
        (100, 200, 80, 1, 80),
        (0, 0, 0, 1.2, 0),
    ]
    assert_formula_cases(
        spark, f"{BAND_SCHEMA}, index double", pricing.bounded_price("index"), cases
    )


def test_event_price_rounds_half_up_and_min_price_takes_precedence(spark):
    cases = [
        (100, 80, 200, 1, None, 148),
        (100, 80, 200, 1, 1.25, 185),
        (100, 80, 200, 1, 1.5, 200),
        (100, 80, 200, 0.625, None, 93),
        (105, 80, 200, 0.57, None, 86),
        (100, 200, 80, 1, None, 200),
        (None, 80, 200, 1, None, None),
    ]
    price = pricing.event_price("index", "coefficient")
    assert_formula_cases(
        spark, f"{BAND_SCHEMA}, index double, coefficient double", price, cases
    )


def test_damping_adjusts_only_out_of_bounds_indexes(spark):
    cases = [
        (0.5, 0.76),
        (0.7, 0.7),
        (1.13, 1.13),
        (1.14, 1.008),
        (1.5, 1.17),
        (None, None),
    ]
    assert_formula_cases(spark, "index double", pricing.damped_index("index"), cases)
    damping = pricing.Damping(target=1, min_index=0.5, max_index=2)
    assert_formula_cases(
        spark,
        "index double",
        pricing.damped_index("index", damping),
        [(1.5, 1.5), (3, 1.9)],
    )


@pytest.mark.parametrize(
    "scaled, tier, expected", [(0, 1, 0.30), (1, 3, 1.82), (None, 2, None)]
)
def test_price_index_at_boundary_values(spark, scaled, tier, expected):
    values = {
        **dict.fromkeys(INDEX_WEIGHTS, scaled),
        "new_cluster": tier,
        "daily_cagr": 0,
    }
    for feature in INDEX_WEIGHTS:
        values |= {f"{feature}_min": 0, f"{feature}_max": 1}
    ddl = ", ".join(f"{name} double" for name in values)
    assert_formula_cases(
        spark, ddl, price_index(RunConfig()), [(*values.values(), expected)]
    )


integer_prices = st.integers(0, 2000)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(integer_prices, integer_prices, integer_prices, st.floats(-1, 9)),
        min_size=20,
    )
)
def test_prices_stay_within_valid_band(spark, cases):
    bands = make_df(
        spark,
        f"{BAND_SCHEMA}, index double",
        [(b, *sorted(bounds), i) for b, *bounds, i in cases],
    )
    prices = F.array(pricing.bounded_price("index"), pricing.event_price("index"))
    for floor, ceiling, price in rows(
        bands, "min_price", "max_price", F.explode(prices)
    ):
        assert floor <= price <= ceiling and price.is_integer()


@pytest.mark.parametrize(
    "setting", [{"tier_count": 0}, {"pace_lag_days": -1}, {"weights": {}}]
)
def test_run_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        RunConfig(**setting)


def test_date_ranges_of_any_length_explode_to_one_row_per_day(spark):
    start = date(2024, 1, 1)
    end_dates = [start, date(2024, 12, 31), date(2025, 1, 1), date(9999, 12, 31)]
    empty_ranges = [
        (start, date(2023, 12, 31)),
        (start, None),
        (None, date(2030, 1, 1)),
    ]
    ranges = make_df(
        spark,
        "start date, stop date",
        [(start, end) for end in end_dates] + empty_ranges,
    )
    days = with_each_day(ranges, "day", F.col("start"), F.col("stop"))
    actual = days.groupBy("stop").agg(
        F.count("*"), F.sum(F.datediff("day", "start")), F.max("day")
    )
    offset_ranges = [range((end - start).days + 1) for end in end_dates]
    expected = [
        (end, len(offsets), sum(offsets), end)
        for end, offsets in zip(end_dates, offset_ranges)
    ]
    assert sorted(rows(actual)) == expected
