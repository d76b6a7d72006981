"""Tests that staging a log's latest rows gives a group size bound for any partition count."""

from nightfare.operators import skew
from nightfare.operators.skew import stage_latest_candidates
from nightfare.session import stage
from tests.support import override_group_limit, count_spark_jobs, get_physical_plan


def make_log_df(spark, key_expr, size=60_000):
    """Build a log with more partitions than salts and half its rows at the latest timestamp."""
    df = spark.range(size, numPartitions=20)
    return df.selectExpr(f"{key_expr} AS key", "id % 2 AS created_date")


def test_unskewed_groups_need_no_count_job_above_sketch_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_SKETCHED_TASKS", 0)
    with override_group_limit(spark, 100):
        groups = stage_latest_candidates(make_log_df(spark, "id DIV 6"), ["key"])
        assert count_spark_jobs(spark, lambda: groups.all_fit) == 0 and groups.all_fit
    assert groups.rows.columns == ["key", "created_date"]
    assert groups.at_most >= groups.largest == 3


def test_upper_bound_includes_ties_across_all_salts(spark):
    with override_group_limit(spark, 5000):
        groups = stage_latest_candidates(
            make_log_df(spark, "if(id % 3 = 0, -1, id)"), ["key"]
        )
        assert groups.at_most >= groups.largest == 10_000 and not groups.all_fit


def test_empty_log_has_no_groups(spark):
    assert (
        stage_latest_candidates(make_log_df(spark, "id", size=0), ["key"]).at_most == 0
    )
    assert (
        stage_latest_candidates(
            make_log_df(spark, "id").filter("key < 0"), ["key"]
        ).at_most
        == 0
    )


def test_stale_rows_are_dropped_before_single_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        skew, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    stage_latest_candidates(make_log_df(spark, "id DIV 6"), ["key"])
    (plan,) = plans
    assert (
        plan.count("Exchange") == 1
        and "WindowGroupLimit" in plan.partition("Exchange")[2]
    )
