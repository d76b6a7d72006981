"""Tests that pricing avoids unnecessary shuffles and staging of large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from nightfare.models.tiers import prices_from_feature_tiers
from nightfare.operators.serving import get_updated_rows
from nightfare.operators.skew import (
    deduplicate_groups,
    estimate_tie_bound,
    get_latest_by_rank,
    get_latest_rows,
)
from nightfare.plans import maintenance, publishing
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    override_group_limit,
    get_physical_plan,
    rows,
    settings,
    table,
)

NIGHT_KEYS = ["key", "night"]


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every write and checkpoint, with auto-broadcast disabled."""
    captured_plans = []

    def capture_plan(method):
        def wrapper(df):
            captured_plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(capture_plan(DataFrame.write.fget))
    )
    monkeypatch.setattr(DataFrame, "checkpoint", capture_plan(DataFrame.checkpoint))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield captured_plans


def assert_logs_are_ranked_in_one_shuffle(plans, expected_count):
    """Assert the number of log rankings, and that each is partitioned like its downstream joins."""
    partition_keys = re.findall(r"WindowGroupLimit \[(.*?)\].* Partial", "".join(plans))
    assert len(partition_keys) == expected_count
    assert all(
        keys.startswith("hotel_id") and "_salt" not in keys for keys in partition_keys
    ), partition_keys


def assert_priced_rows_not_reshuffled(plans):
    """Assert that each night's last row is selected once, with no shuffle by night on either side."""
    (changes_plan,) = (
        plan for plan in plans if "partial_max(struct(net_room_revenue" in plan
    )
    assert "Bucketed: true" in changes_plan
    assert not re.search(
        r"Exchange hashpartitioning\(hotel_id#\w+, considered_date", changes_plan
    )


def make_log_df(spark, key_expr, day_expr, created_expr):
    night_expr = f"date_from_unix_date(int({day_expr})) AS night"
    range_df = spark.range(3000, numPartitions=4)
    return range_df.selectExpr(
        f"{key_expr} AS key", night_expr, f"{created_expr} AS created_date", "id"
    )


def test_consecutive_runs_shuffle_each_log_once_per_run(spark, messy, plans):
    assert_matches_definition(
        publishing.consecutive_runs(spark, messy), messy, "consecutive_runs"
    )
    assert_logs_are_ranked_in_one_shuffle(plans, 4)


@pytest.mark.parametrize("counts", [None, "id % 7 < 2", "id < 20", "id >= 0"])
def test_get_latest_by_rank_matches_get_latest_rows(spark, counts):
    log_df = make_log_df(spark, "id % 11", "id % 5", "id DIV 200")
    counts = counts and F.expr(counts)
    expected = get_latest_rows(log_df, NIGHT_KEYS, counts)
    assert_same_rows(
        rows(get_latest_by_rank(log_df, NIGHT_KEYS, counts)), rows(expected.rows)
    )
    assert estimate_tie_bound(log_df, NIGHT_KEYS, counts) >= expected.largest


def test_only_ties_and_ineligible_rows_cause_ranking_skew(spark):
    revisions_df = make_log_df(spark, "0", "0", "id DIV 2")
    with override_group_limit(spark, 100):
        assert estimate_tie_bound(revisions_df, NIGHT_KEYS) == 2
        assert estimate_tie_bound(revisions_df.limit(0), NIGHT_KEYS) == 0
        assert estimate_tie_bound(revisions_df, NIGHT_KEYS, F.expr("id < 10")) is None
        assert (
            estimate_tie_bound(make_log_df(spark, "0", "0", "id DIV 50"), NIGHT_KEYS)
            is None
        )


@pytest.mark.parametrize(
    "day, fits", [("id % 600", True), ("0", False), ("NULL", False)]
)
def test_deduplication_partitions_by_key_only_without_skew(spark, day, fits):
    input_df = make_log_df(spark, "0", day, "id % 4").drop("id")
    with override_group_limit(spark, 200):
        deduplicated = deduplicate_groups(input_df, NIGHT_KEYS)
    assert ("Exchange" in get_physical_plan(deduplicated.rows)) == fits
    assert_same_rows(rows(deduplicated.rows), rows(input_df.distinct()))
    assert deduplicated.at_most >= deduplicated.largest


def test_nightly_run_shuffles_logs_and_pace_once(spark, messy, plans):
    assert_matches_definition(
        publishing.publish_prices(spark, messy), messy, "publish_prices"
    )
    assert_logs_are_ranked_in_one_shuffle(plans, 2)
    (pace_plan,) = (plan for plan in plans if "partial_max(CASE WHEN" in plan)
    assert pace_plan.count("REBALANCE") == 1


def test_old_and_new_prices_each_shuffle_snapshots_once(spark, messy, plans):
    price_changes_df = maintenance.reprice_changed_hotels(spark, messy)
    assert_matches_definition(price_changes_df, messy, "reprice_changed_hotels")
    assert_logs_are_ranked_in_one_shuffle(plans, 2)


def test_upsert_selects_rows_within_buckets(spark, sample, plans):
    assert_matches_definition(
        publishing.upsert_state(spark, sample), sample, "upsert_state"
    )
    assert_logs_are_ranked_in_one_shuffle(plans, 2)
    assert_priced_rows_not_reshuffled(plans)


def test_feature_tiers_are_ranked_and_priced_within_hotel_buckets(spark, sample, plans):
    pricing_plan = get_physical_plan(prices_from_feature_tiers(spark, sample))
    assert_logs_are_ranked_in_one_shuffle(plans, 1)
    assert "Bucketed: true" in pricing_plan
    exchange_subplans = re.findall(r"- Exchange (.*?)FileScan", pricing_plan, re.DOTALL)
    assert all("Aggregate" in subplan for subplan in exchange_subplans), pricing_plan


def test_serving_state_is_updated_within_hotel_buckets(spark, sample, plans):
    state_df = publishing.update_or_append_state(spark, sample)
    assert_matches_definition(state_df, sample, "update_or_append_state")
    assert_logs_are_ranked_in_one_shuffle(plans, 2)
    assert_priced_rows_not_reshuffled(plans)


@pytest.mark.parametrize("limit", [3, 100])
def test_updates_all_duplicate_state_rows_regardless_of_skew(spark, limit):
    def make_state_df(hotels, **values):
        records = [
            {"hotel_id": hotel, "considered_date": "2024-07-01", **values}
            for hotel in hotels
        ]
        return table(spark, "pricing_state", records)

    state_df = make_state_df([1, 1, 1, 1, 2, 2, 3, None], day=9)
    incoming_df = make_state_df([1, 2, 4], no_rooms=7)
    with override_group_limit(spark, limit):
        updated = rows(
            get_updated_rows(state_df, incoming_df), "hotel_id", "day", "no_rooms"
        )
    assert_same_rows(updated, [(1, 9, 7)] * 4 + [(2, 9, 7)] * 2)
