"""Tests that scoping to hotels returns the same rows with or without a broadcast join."""

import pytest
from pyspark.sql import functions as F

from nightfare.operators import bloom
from nightfare.operators.bloom import BloomFilter
from nightfare.operators.scope import Portfolio, scope_to_targets
from nightfare.plans.run import PricingRun
from nightfare.sources.catalog import open_sources
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    override_broadcast_limit,
    make_df,
    count_spark_jobs,
    get_physical_plan,
    rows,
    table,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-200_000, 200_000).selectExpr("id DIV 7 AS a", "int(id) AS b")
    is_member = F.col("b") % 8 == 0
    keys = df.filter(is_member).selectExpr("a", "bigint(b) AS b")
    candidates = df.filter(BloomFilter(keys, 50_000).might_contain())
    counts = dict(rows(candidates.groupBy(is_member).count()))
    assert counts[True] == 50_000 and counts[False] < 0.01 * 350_000


def test_scoping_is_exact_despite_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "_MAX_PAGES", 1)
    portfolio = Portfolio(
        spark.range(0, 200_000, 2).selectExpr("id", "id AS company_id")
    )
    df = spark.range(200_000).selectExpr("id AS company_id")
    with override_broadcast_limit(spark, 0):
        assert 110_000 < portfolio.sift(df, "company_id").count() < 200_000
        scoped = scope_to_targets(df, portfolio, "company_id")
        assert rows(scoped.groupBy(F.col("company_id") % 2).count()) == [(0, 100_000)]


@pytest.mark.parametrize("limit", [0, 100], ids=["too many to broadcast", "few"])
def test_scoping_preserves_duplicates_and_drops_null_keys(spark, limit):
    hotels = [{"id": 1, "room_type_id": 10}, {"id": 1, "room_type_id": 10}, {"id": 2}]
    values = [("a", 10, 1), ("a", 10, 1), ("b", 11, 1), ("c", None, 2), ("d", 10, None)]
    df = make_df(spark, "name string, room_type_id long, hotel_id long", values)
    with override_broadcast_limit(spark, limit):
        scoped = scope_to_targets(
            df, table(spark, "hotels", hotels), "hotel_id", "room_type_id"
        )
        assert rows(scoped) == values[:2]
        assert rows(scope_to_targets(df, table(spark, "hotels", []), "hotel_id")) == []


def test_unpriced_snapshots_are_filtered_before_shuffle_with_or_without_broadcast(
    spark, messy
):
    broadcast_df = open_sources(spark, messy).for_priced_hotels()["snapshots"]
    with override_broadcast_limit(spark, 0):
        sort_merge_df = open_sources(spark, messy).for_priced_hotels()["snapshots"]
    plan_above_scan = get_physical_plan(sort_merge_df).partition("FileScan")[0]
    assert "SortMergeJoin" in plan_above_scan and "Broadcast" not in plan_above_scan
    assert "xxhash64(company_id" in plan_above_scan.rpartition("Exchange")[2]
    assert "Exchange" not in get_physical_plan(broadcast_df).partition("FileScan")[0]
    assert_same_rows(rows(sort_merge_df), rows(broadcast_df))
    assert 0 < broadcast_df.count() < open_sources(spark, messy)["snapshots"].count()


def test_serving_copy_is_unchanged_when_hotels_exceed_broadcast_limit(spark, messy):
    with override_broadcast_limit(spark, 0):
        assert_matches_definition(
            PricingRun(spark, messy).serving_copy, messy, "serving_copy"
        )


def test_portfolio_statistics_are_cached_across_steps(spark, messy):
    tables = open_sources(spark, messy)
    priced = tables.for_priced_hotels()
    assert (
        priced.portfolio.size
        == tables["hotels"].filter("room_type_id IS NOT NULL").count()
    )
    portfolio = tables.for_priced_hotels().for_priced_hotels().portfolio
    assert (
        count_spark_jobs(spark, lambda: (portfolio.size, portfolio.largest_company))
        == 0
    )


def test_for_hotels_selects_exact_ids_from_large_or_empty_list(spark, messy):
    hotels = spark.range(20_000).selectExpr(
        "id", "id AS company_id", "id AS room_type_id"
    )
    tables = open_sources(spark, messy).replace(hotels=hotels)
    for ids in (range(0, 15_000, 3), []):
        assert sorted(rows(tables.for_hotels(ids)["hotels"], "id")) == [
            (hotel_id,) for hotel_id in ids
        ]
