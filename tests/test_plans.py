"""Tests for predicate pushdown, column pruning, shuffles and staging of intermediate data."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from nightfare.config import DEFAULT_RUN
from nightfare.operators import scope
from nightfare.plans.extracts import (
    daily_performance,
    holiday_adjusted_prices,
    occupancy_pace,
    stay_night_kpis,
)
from nightfare.plans.pricing import dynamic_prices, compute_fresh_prices
from nightfare.plans.run import fetch
from nightfare.session import (
    resolve_output_folder,
    scratch_scope,
    get_shared_folder,
    stage,
    stage_for_application,
    staged_for_now,
    run_concurrently,
)
from nightfare.sources.catalog import open_sources
from nightfare.steps.features import days_with_pace, prior_year_figures
from tests.support import (
    assert_matches_definition,
    assert_scalable_plan,
    count_spark_jobs,
    get_physical_plan,
    settings,
)


@pytest.fixture
def plans(spark, sample, monkeypatch):
    """Yield a function returning a job's staged and final plans, with auto-broadcast disabled."""
    staged_plans = []
    get_writer = DataFrame.write.fget

    def write_spy(df):
        staged_plans.append(get_physical_plan(df))
        return get_writer(df)

    def collect_plans(job):
        final_plan = get_physical_plan(job(spark, sample))
        return "".join([*staged_plans, final_plan])

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    full_metadata_conf = {"spark.sql.maxMetadataStringLength": "9999"}
    with settings(
        spark, {**full_metadata_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield collect_plans


def find_table_scans(plan, table_name):
    scans = re.findall(rf"FileScan.*/{table_name}\.parquet.*", plan)
    assert scans
    return scans


def test_date_filters_are_pushed_down_to_snapshot_and_band_scans(plans):
    plan = plans(daily_performance)
    for scan in find_table_scans(plan, "snapshots"):
        assert "GreaterThanOrEqual(considered_date,2023-01-01)" in scan
        assert "IsNull(hotel_booking_room_type_id)" in scan
    for scan in find_table_scans(plan, "price_bands"):
        assert "LessThanOrEqual(base_date,2024-12-31)" in scan


@pytest.mark.parametrize(
    "job, log, count",
    [
        (daily_performance, "snapshots", 1),
        (dynamic_prices, "snapshots", 2),
        (holiday_adjusted_prices, "price_history", 1),
    ],
)
def test_logs_have_expected_scan_count_and_are_reduced_before_shuffle(
    plans, job, log, count
):
    plan = plans(job)
    assert len(find_table_scans(plan, log)) == count
    for scan in find_table_scans(plan, log):
        pre_shuffle = plan[: plan.index(scan)].rpartition("Exchange hashpartitioning")[
            2
        ]
        assert re.search(
            r"WindowGroupLimit .* Partial|partial_max", pre_shuffle
        ), pre_shuffle


def test_occupancy_pace_scans_snapshots_once_with_column_pruning(plans):
    (scan,) = find_table_scans(plans(occupancy_pace), "snapshots")
    assert "GreaterThanOrEqual(considered_date,2024-07-01)" in scan
    assert "net_room_revenue" not in scan


def test_pricing_and_overlay_do_not_shuffle_bucketed_extracts(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(scope, "_MIN_HOTELS_PER_BUCKET", 4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        inputs = fetch(spark, sample)
        prices = compute_fresh_prices(
            inputs.performance, inputs.pace, DEFAULT_RUN, inputs.stored_prices
        )
        plan = get_physical_plan(prices)
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
    assert_matches_definition(
        prices.drop("stored_index", "stored_price"), sample, "dynamic_prices"
    )
    assert not spark.catalog.listTables(pattern="nightfare*")


@pytest.mark.parametrize("step", [prior_year_figures, days_with_pace])
def test_individual_steps_use_bucketed_joins_without_shuffle(
    spark, sample, step, monkeypatch
):
    monkeypatch.setattr(scope, "_MIN_HOTELS_PER_BUCKET", 4)
    assert "Exchange" not in get_physical_plan(step(spark, sample))


@pytest.mark.parametrize("job, most", [(daily_performance, 18), (dynamic_prices, 29)])
def test_size_checks_trigger_no_extra_spark_jobs(spark, sample, job, most):
    assert count_spark_jobs(spark, lambda: job(spark, sample).collect()) <= most


def test_remark_column_is_pruned_from_bookings_scan(plans):
    (scan,) = find_table_scans(plans(stay_night_kpis), "bookings")
    assert "remark" not in scan


def test_scalability_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(0, 9, numPartitions=2)
    ranked_df = df.select(F.expr("rank() OVER (ORDER BY -id)"))
    for unscalable_df in (df.crossJoin(df), ranked_df):
        with pytest.raises(AssertionError):
            assert_scalable_plan(unscalable_df)


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) == checkpoint_dir
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())
    assert resolve_output_folder(spark, None).startswith(checkpoint_dir)
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_explicit_skew_join_setting_is_not_overridden(spark, sample):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {conf_key: "false"}):
        open_sources(spark, sample)
        assert spark.conf.get(conf_key) == "false"
        spark.conf.unset(conf_key)
        open_sources(spark, sample)
        assert spark.conf.get(conf_key) == "true"


def test_run_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("nightfare.test", "inherited")
    steps = (lambda: 1, lambda: sc.getLocalProperty("nightfare.test"))
    assert run_concurrently(spark, *steps) == [1, "inherited"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, *steps, lambda: 1 / 0)


def is_on_disk(staged):
    return all(Path(urlparse(file).path).exists() for file in staged.inputFiles())


def test_scratch_scope_cleans_up_only_its_staged_data_across_threads(spark):
    df = spark.range(3)
    outer_df = stage(df)
    with scratch_scope():
        scoped_df, (thread_df,) = stage(df), run_concurrently(spark, lambda: stage(df))
        app_df = stage_for_application(df)
        assert is_on_disk(scoped_df) and is_on_disk(thread_df)
    assert list(map(is_on_disk, (outer_df, scoped_df, thread_df, app_df))) == [
        True,
        False,
        False,
        True,
    ]


def test_temporary_column_is_cleaned_up_and_remaining_columns_stay_bucketed(spark):
    df = spark.range(20).selectExpr("id", "array(id) AS kept", "-id AS large")
    with staged_for_now(df, "id", 4, "large") as (retained_df, temp_df):
        assert sorted(retained_df.join(temp_df, "id").collect()) == df.collect()
    retained_dir = Path(urlparse(retained_df.inputFiles()[0]).path).parent
    assert [path for path in retained_dir.parent.iterdir() if path.is_dir()] == [
        retained_dir
    ]
    assert (
        "Exchange" not in get_physical_plan(retained_df.groupBy("id").count())
        and retained_df.count() == 20
    )
