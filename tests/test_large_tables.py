"""Tests that large tables are filtered, flagged and copied without unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F

from nightfare.operators import skew
from nightfare.operators.skew import mark_days, get_latest_by_rank, prepare_for_ranking
from nightfare.plans import publishing
from nightfare.sources.table import FileTable, PartitionLayout
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    override_broadcast_limit,
    override_group_limit,
    get_physical_plan,
    rows,
    settings,
)

NIGHT_KEYS = ["key", "night"]


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the physical plan of every write, with automatic broadcast joins disabled."""
    df_class, write_plans = type(spark.range(0)), []
    get_writer = df_class.write.fget
    write_spy = property(
        lambda df: write_plans.append(get_physical_plan(df)) or get_writer(df)
    )
    monkeypatch.setattr(df_class, "write", write_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield write_plans


def nights(spark, key_expr, day, *extra_exprs):
    night_expr = f"date_from_unix_date(int({day})) AS night"
    return spark.range(4200, numPartitions=6).selectExpr(
        f"{key_expr} AS key", night_expr, "id", *extra_exprs
    )


@pytest.mark.parametrize("counts", [None, "id % 11 > 0 AND id < 3000"])
def test_prefilter_drops_most_stale_rows_and_keeps_latest_without_shuffle(
    spark, counts
):
    created_expr = "timestamp_seconds(id DIV 250) AS created_date"
    log_df, counts = nights(
        spark, "id DIV 70 % 3", "id % 70 - 35", created_expr
    ), counts and F.expr(counts)
    assert prepare_for_ranking(log_df, NIGHT_KEYS, counts)[0] is log_df
    with override_group_limit(spark, 100):
        filtered_df, _ = prepare_for_ranking(log_df, NIGHT_KEYS, counts)
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and filtered_df.count() < log_df.count() / 5
    )
    assert_same_rows(
        *(
            rows(get_latest_by_rank(df, NIGHT_KEYS, counts))
            for df in (filtered_df, log_df)
        )
    )


def test_prefiltering_logs_does_not_change_prices(spark, messy, monkeypatch):
    monkeypatch.setattr(skew, "_LIMITS_WORTH_SIFTING", 0)
    assert_matches_definition(
        publishing.publish_prices(spark, messy), messy, "publish_prices"
    )


@pytest.mark.parametrize("key, is_scattered", [("id DIV 500", False), ("id % 9", True)])
def test_copy_shuffles_only_to_avoid_small_files(
    spark, tmp_path, written, key, is_scattered
):
    source = nights(spark, f"nullif({key}, 0)", "0")
    target = FileTable(
        spark, str(tmp_path), PartitionLayout.by_number("key", "part")
    ).copy_from(source)
    assert ("Exchange" in written[-1]) == is_scattered
    assert len(target.read().inputFiles()) < 2 * len(target.current_folders())
    assert_same_rows(rows(target.read()), rows(source))


def assert_small_upsert_shuffles_once(spark, table_dir, write_plans, keys, limit):
    existing_df = nights(spark, "nullif(id % 7, 0)", "nullif(id % 200 - 70, 3)")
    updates_df = nights(spark, "nullif(id % 5, 0)", "nullif(id % 67 * 2 - 65, 3)")
    table = FileTable(
        spark, str(table_dir), PartitionLayout.by_range("key", 4, 2)
    ).replace(existing_df)
    with override_broadcast_limit(spark, limit):
        table.upsert(updates_df, keys)
    assert (write_plans[-1].count("Exchange hashpartitioning") == 1) == (limit > 0)
    expected = updates_df.unionByName(existing_df.join(updates_df, keys, "left_anti"))
    assert_same_rows(rows(table.read()), rows(expected))


@pytest.mark.parametrize("limit", [0, 20])
def test_upsert_by_hotel_shuffles_only_for_the_write(spark, tmp_path, written, limit):
    assert_small_upsert_shuffles_once(spark, tmp_path, written, ["key"], limit)


@pytest.mark.parametrize("limit", [0, 20])
def test_mark_days_matches_join_semantics(spark, written, limit):
    days_df = nights(spark, "nullif(id % 7, 0)", "nullif(id % 200 - 70, 3)")
    lookup_df = nights(spark, "nullif(id % 5, 0)", "nullif(id % 67 * 2 - 65, 3)")
    with override_broadcast_limit(spark, limit):
        marked_df = mark_days(days_df, lookup_df, NIGHT_KEYS, "is_listed")
    assert ("Exchange hashpartitioning" in get_physical_plan(marked_df)) == (limit == 0)
    lookup_keys = {key for key in rows(lookup_df, *NIGHT_KEYS) if None not in key}
    assert_same_rows(
        rows(marked_df), [(*row, row[:2] in lookup_keys) for row in rows(days_df)]
    )


def test_upsert_state_assigns_actions_without_shuffle(spark, messy, written):
    merged_df = publishing.upsert_state(spark, messy)
    assert "Exchange hashpartitioning" not in get_physical_plan(merged_df)
    assert_matches_definition(merged_df, messy, "upsert_state")


@pytest.mark.parametrize("limit", [0, 20])
def test_upsert_of_many_nights_shuffles_only_for_the_write(
    spark, tmp_path, written, limit
):
    assert_small_upsert_shuffles_once(spark, tmp_path, written, NIGHT_KEYS, limit)
