"""Tests that sketch-based reports match exact results within their error bounds."""

from collections import defaultdict
from datetime import date

import pytest

from nightfare.reports.bookings import approx_band_suggestions
from nightfare.reports.feed import approx_feed_coverage, approx_rate_quantiles
from nightfare.sources.catalog import open_sources
from tests.support import query_definition_records, rows


@pytest.fixture(params=["sample", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(actual, groups, probabilities):
    """Assert that each estimate is a value from its group with a rank error of at most 1%."""
    assert {tuple(row[:2]): row[2] for row in actual} == {
        key: len(v) for key, v in groups.items()
    }
    for first_key, second_key, count, *estimates in actual:
        values = groups[first_key, second_key]
        assert estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            lower_rank = sum(value < estimate - 1e-9 for value in values)
            upper_rank = sum(value <= estimate + 1e-9 for value in values)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.01) * count
                and upper_rank >= (probability - 0.01) * count
            )


def test_rate_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in query_definition_records(folder, "clean_snapshots"):
        night = row["considered_date"]
        created_at = row["created_date"]
        rate = row["cf_adr_by_room"]
        if (
            row["hotel_booking_room_type_id"] is None
            and night
            and created_at
            and (rate or 0) > 0
        ):
            lead_days = (night - created_at.date()).days
            lead_class = (
                "past" if lead_days < 0 else "near" if lead_days <= 30 else "far"
            )
            groups[night.replace(day=1), lead_class].append(rate)
    assert_quantiles(
        rows(approx_rate_quantiles(spark, folder)), groups, (0.1, 0.5, 0.9)
    )


def test_band_suggestions(spark, folder):
    groups = defaultdict(list)
    for row in query_definition_records(folder, "booking_nights"):
        night = row["stay_date"]
        rooms = row["room_count"] or 0
        revenue = row["revenue"] or 0
        if night < date(2024, 7, 1) and rooms > 0 and revenue >= 0.01:
            groups[row["room_type_id"], (night.month + 2) // 3].append(revenue / rooms)
    groups = {key: rates for key, rates in groups.items() if len(rates) >= 20}
    assert_quantiles(
        rows(approx_band_suggestions(spark, folder)), groups, (0.05, 0.5, 0.95)
    )


def test_feed_coverage(spark, folder):
    keys_by_period = defaultdict(list)
    for row in query_definition_records(folder, "clean_snapshots"):
        if row["company_id"] and row["considered_date"] and row["created_date"]:
            for period in ("all", f"{row['created_date']:%Y-%m}"):
                keys_by_period[period].append(
                    (row["company_id"], row["considered_date"])
                )
    actual = rows(approx_feed_coverage(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        period: len(keys) for period, keys in keys_by_period.items()
    }
    for period, _, company_count, night_count in actual:
        assert night_count == pytest.approx(
            len(set(keys_by_period[period])), rel=0.03, abs=2
        )
        assert company_count == len(dict(keys_by_period[period]))


def test_coverage_estimates_ignore_duplicates_and_row_order(spark, sample):
    tables = open_sources(spark, sample)
    duplicated_df = tables["snapshots"].union(tables["snapshots"]).repartition(7)

    def get_estimates(source):
        return sorted(rows(approx_feed_coverage(spark, source).drop("row_count")))

    assert get_estimates(tables.replace(snapshots=duplicated_df)) == get_estimates(
        tables
    )
