"""Tests that skew-aware operators match plain windows without sending a hot key to one task."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nightfare.operators.bands import attach_master_bands, get_sized_master_bands
from nightfare.operators.scope import Portfolio, attach_hotel
from nightfare.operators.series import HotelSeries, look_up_by_key, look_up_by_series
from nightfare.operators.skew import (
    SizedGroups,
    with_range_slices,
    join_groups,
    join_summary,
    left_join_groups,
    mark_first,
    stage_latest_candidates,
    get_latest_rows,
    with_previous,
    with_running_total,
)
from nightfare.operators.timelines import join_as_of
from nightfare.plans.extracts import daily_performance
from nightfare.steps.publishing import records_with_bands
from tests.cases import HOTEL, MASTER_ROOM, band, record, make_snapshot
from tests.support import (
    assert_same_rows,
    make_df,
    override_group_limit,
    count_spark_jobs,
    get_physical_plan,
    rows,
    settings,
    sources,
)


def unsalted_window():
    return Window.partitionBy("key").orderBy("step")


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with override_group_limit(spark, 100):
        yield


@pytest.fixture(scope="module")
def steps(spark):
    """Return a skewed, multi-partition DataFrame where one hot key has about half the rows."""
    rng = random.Random(5)
    values = [
        (rng.choice([0, rng.randrange(200)]), step, rng.choice([1, 4, None]))
        for step in range(3000)
    ]
    return (
        make_df(spark, "key int, step int, value int", values)
        .repartition(6)
        .checkpoint()
    )


@pytest.mark.parametrize("widths", [(), (100,), (10, 100, 1000)])
def test_with_previous_matches_lag(steps, widths):
    slices = [F.expr(f"nullif(step DIV {width}, 0)") for width in widths]
    lagged = with_previous(steps, ["key"], ["step"], ["value"], slices)
    expected = steps.withColumn(
        "previous", F.lag(F.struct("value")).over(unsalted_window())
    )
    assert_same_rows(rows(lagged), rows(expected))


def test_running_total_matches_cumulative_sum(steps):
    amount = F.coalesce("value", F.lit(0))
    order_by = [
        F.expr("nullif(step DIV 1000, 0)"),
        F.expr("step DIV 50"),
        F.col("step"),
    ]
    totals = with_running_total(steps, ["key"], order_by, amount, "total")
    expected = steps.withColumn("total", F.sum(amount).over(unsalted_window()))
    assert_same_rows(rows(totals, *expected.columns), rows(expected))


def test_mark_first_flags_exactly_one_row_among_duplicates(steps):
    duplicates = steps.drop("step")
    is_first = F.row_number().over(Window.partitionBy("key").orderBy("value")) == 1
    marked = mark_first(
        SizedGroups(duplicates, ["key"]), ["key"], F.col("value"), "is_first"
    )
    assert_same_rows(rows(marked), rows(duplicates.withColumn("is_first", is_first)))


@pytest.mark.parametrize("key, hot_key", [("key", 0), ("nullif(key, 0)", None)])
def test_only_hot_key_uses_skew_path(steps, key, hot_key):
    groups = SizedGroups(steps.selectExpr(f"{key} AS key"), ["key"])
    flagged = groups.apply(
        lambda regular_df: regular_df.withColumn("crowded", F.lit(False)),
        lambda skewed_df: skewed_df.withColumn("crowded", F.lit(True)),
    )
    assert_same_rows(
        rows(flagged), [(key, key == hot_key) for (key,) in rows(groups.rows)]
    )


def test_hot_key_stays_distributed_across_tasks(spark, steps):
    hot_df = steps.filter("key = 0")
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_conf):
        for result in (
            with_previous(
                hot_df, ["key"], ["step"], ["value"], [F.expr("step DIV 100")]
            ),
            with_running_total(
                hot_df,
                ["key"],
                [F.expr("step DIV 100"), hot_df.step],
                F.lit(1),
                "total",
            ),
            mark_first(SizedGroups(hot_df, ["key"]), ["key"], hot_df.value, "is_first"),
        ):
            tagged = result.withColumn("task", F.spark_partition_id())
            sizes = Counter(row[-1] for row in rows(tagged)).values()
            assert max(sizes) < 0.4 * sum(sizes)


def test_join_summary_lets_aqe_split_skewed_partition(spark):
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    summary = skewed_df.groupBy("key").agg(F.max("id").alias("highest"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        joined = join_summary(skewed_df, summary, ["key"])
        assert len(joined.toArrow()) == 300_000
        assert "skew=true" in get_physical_plan(joined)


@pytest.fixture
def bulk(spark):
    """Yield 300,000 rows with one key, using the default group limit and no AQE coalescing."""
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with override_group_limit(spark, 50_000), settings(spark, shuffle_conf):
        yield spark.range(0, 300_000, numPartitions=16).selectExpr(
            "id DIV 300000 AS key", "id"
        )


def count_rows_per_task(df, predicate):
    """Return the number of rows matching the SQL ``predicate`` in each partition."""
    tagged = df.select(
        F.spark_partition_id().alias("task"), F.expr(predicate).alias("is_right")
    )
    return [
        size for _, size in rows(tagged.groupBy("task").agg(F.count_if("is_right")))
    ]


@pytest.mark.parametrize(
    "moment", ["TIMESTAMP_NTZ '2024-07-01 08:00'", "CAST(NULL AS DATE)"]
)
def test_running_total_bounds_task_size_for_identical_or_null_timestamps(bulk, moment):
    totals = with_running_total(
        bulk, ["key"], [F.expr(moment), bulk.id], F.lit(1), "total"
    )
    sizes = count_rows_per_task(totals, "total = id + 1")
    assert sum(sizes) == 300_000 and max(sizes) <= 50_000


def test_as_of_join_bounds_task_size_for_identical_timestamps(spark, bulk):
    points = make_df(
        spark, "key long, created_date int, value int", [(0, n, -n) for n in (4, 5, 6)]
    )
    joined = join_as_of(
        bulk.withColumn("created_date", F.lit(5)), points, ["key"], "value"
    )
    sizes = count_rows_per_task(joined, "value = -5")
    assert sum(sizes) == 300_000 and max(sizes) <= 50_000


def test_range_slices_are_balanced_and_ordered_for_skewed_values(bulk):
    skewed_df = bulk.selectExpr("if(id % 1000 = 0, id * 1e12, id) AS value")
    ranges = (
        with_range_slices(skewed_df, ["value"])
        .groupBy("slice")
        .agg(F.min("value"), F.max("value"))
    )
    boundaries = [bound for _, *bounds in sorted(rows(ranges)) for bound in bounds]
    assert boundaries == sorted(boundaries) and len(boundaries) > 80


def test_heavily_duplicated_snapshot_is_ranked_across_tasks(bulk):
    duplicates = bulk.selectExpr("key", "id % 2 AS created_date")
    candidates = stage_latest_candidates(duplicates, ["key"]).rows
    counts_by_file = candidates.groupBy("created_date", F.input_file_name()).count()
    timestamps, _, sizes = zip(*rows(counts_by_file))
    assert set(timestamps) == {1} and sum(sizes) == 150_000 and max(sizes) <= 50_000


def test_attach_hotel_bounds_task_size_for_company_with_many_hotels(bulk):
    nights = bulk.filter("id < 100").selectExpr("key AS company_id", "id AS night")
    hotels = bulk.filter("id < 3000").selectExpr("id", "key AS company_id")
    sizes = count_rows_per_task(attach_hotel(nights, hotels), "hotel_id + night >= 0")
    assert sum(sizes) == 300_000 and max(sizes) <= 50_000


def test_left_join_groups_matches_plain_left_join(spark, steps):
    left = make_df(spark, "key int, name string", zip([0, 0, 7, -5, None], "aabcd"))
    joined = left_join_groups(left, SizedGroups(steps, ["key"]))
    expected = left.join(steps, "key", "left")
    assert joined.columns == expected.columns
    assert_same_rows(rows(joined), rows(expected))


def test_attach_master_bands_bounds_task_size_for_date_with_many_bands(spark, bulk):
    price_exprs = ("id AS base_price", "0 AS min_price", "id AS max_price")
    date_expr = "date_from_unix_date(int(key)) AS base_date"
    bands = bulk.selectExpr("key AS room_type_id", date_expr, *price_exprs)
    room_types = make_df(
        spark, "id long, hotel_id long, category string", [(0, 1, "master_room")]
    )
    hotel_dates = [(1, "1970-01-01"), (1, "1970-01-01"), (1, "1970-01-02")]
    days = make_df(spark, "hotel_id long, considered_date date", hotel_dates)
    joined = attach_master_bands(days, get_sized_master_bands(bands, room_types))
    sizes = count_rows_per_task(
        joined, "(base_price IS NULL) = (considered_date = '1970-01-02')"
    )
    assert sum(sizes) == 600_001 and max(sizes) <= 50_000


def test_staging_checks_group_sizes_without_extra_spark_job(spark, steps):
    stats = []

    def stage_and_record_stats():
        groups = SizedGroups.staged(steps.filter("key != 0"), ["key"])
        stats.extend((groups.all_fit, groups.at_most))

    assert count_spark_jobs(spark, stage_and_record_stats) == 1
    max_group_size = max(
        size for key, size in rows(steps.groupBy("key").count()) if key
    )
    assert stats[0] and max_group_size <= stats[1] <= 100


def test_staging_detects_skewed_null_key_and_handles_empty_input(steps):
    assert not SizedGroups.staged(
        steps.selectExpr("nullif(key, 0) AS key"), ["key"]
    ).all_fit
    assert SizedGroups.staged(steps.limit(0), ["key"]).at_most == 0


def test_group_sizing_falls_back_to_counting_when_sketch_is_too_coarse(spark):
    groups = SizedGroups.staged(spark.range(500_000), ["id"])
    assert groups.at_most > 100 and groups.all_fit


def test_latest_rows_match_window_result_for_skewed_and_regular_groups(steps):
    df = steps.selectExpr("*", "step DIV 400 AS created_date")
    is_eligible = F.expr("step % 700 < 150")
    latest_date = F.max(F.when(is_eligible, df.created_date)).over(
        Window.partitionBy("key")
    )
    expected = df.withColumn("newest", latest_date).filter("created_date = newest")
    assert_same_rows(
        rows(get_latest_rows(df, ["key"], is_eligible).rows),
        rows(expected, *df.columns),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_groups_matches_plain_join(spark, steps, how):
    keys = [0, 0, *[7] * 30, *[8] * 400, 9, -5, None]
    left = make_df(
        spark, "key int, name int", [(key, i % 3) for i, key in enumerate(keys)]
    )
    joined = join_groups(SizedGroups(left, ["key"]), SizedGroups(steps, ["key"]), how)
    expected = left.join(steps, "key", how)
    assert joined.columns == expected.columns
    assert_same_rows(rows(joined), rows(expected))


@pytest.mark.parametrize(
    "job, figure",
    [(records_with_bands, "price_index"), (daily_performance, "no_rooms")],
)
def test_many_to_many_join_of_tied_rows_and_bands_bounds_task_size(spark, job, figure):
    tables = sources(
        spark,
        hotels=[HOTEL],
        room_types=[MASTER_ROOM],
        snapshots=[make_snapshot("2024-07-10", rooms) for rooms in range(1500)],
        price_history=[
            record("2024-07-10", "2024-06-01", index) for index in range(1500)
        ],
        price_bands=[band("2024-07-10", base_price) for base_price in range(1500)],
    )
    with override_group_limit(spark, 50_000):
        sizes = count_rows_per_task(job(spark, tables), f"{figure} + base_price >= 0")
    assert sum(sizes) == 1500 * 1500 and max(sizes) <= 50_000


def test_lookup_by_series_matches_lookup_by_key(spark, steps):
    lookup_df = (
        steps.groupBy("key", "value")
        .agg(F.max("step").alias("last"))
        .filter("last % 3 > 0")
    )
    lookup_fns = (look_up_by_series, look_up_by_key)
    results = (
        rows(fn(steps, lookup_df, ["key"], "value"), *steps.columns, "last")
        for fn in lookup_fns
    )
    assert_same_rows(*results)


def test_hotel_series_shuffles_skewed_hotel_and_keeps_others_bucketed(spark, steps):
    def count_values(df):
        return df.groupBy("hotel_id", "value").count()

    def spy_count(df):
        has_shuffle.append("Exchange" in get_physical_plan(count_values(df)))
        return count_values(df)

    days = steps.withColumnRenamed("key", "hotel_id")
    has_shuffle = []
    portfolio = Portfolio(spark.range(200).selectExpr("id", "id AS company_id"))
    assert_same_rows(
        rows(HotelSeries(days, portfolio).apply(spy_count, spy_count)),
        rows(count_values(days)),
    )
    assert has_shuffle == [False, True]
