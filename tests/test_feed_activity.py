"""Tests that feed duplicate detection keeps partition size bounded as the log grows."""

import re

import pytest

from nightfare.reports.feed import feed_activity
from nightfare.sources.catalog import open_sources
from tests.support import (
    assert_matches_definition,
    override_group_limit,
    get_physical_plan,
)


def test_larger_log_is_split_into_more_partitions_before_aggregation(spark, sample):
    def get_partition_count(log_df):
        plan = get_physical_plan(feed_activity(spark, tables.replace(snapshots=log_df)))
        post_shuffle, pre_shuffle = plan.split("Exchange")
        assert "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", pre_shuffle)[1])

    tables = open_sources(spark, sample)
    log_df = tables["snapshots"]
    with override_group_limit(spark, 1500):
        assert (
            get_partition_count(log_df.union(log_df))
            >= 2 * get_partition_count(log_df) - 1
        )


@pytest.mark.parametrize("limit", [4, 30])
def test_salting_skewed_weeks_preserves_counts(spark, messy, limit):
    tables = open_sources(spark, messy)
    repartitioned = tables.replace(snapshots=tables["snapshots"].repartition(3))
    with override_group_limit(spark, limit):
        activity = feed_activity(spark, repartitioned)
        assert "_salt" in get_physical_plan(activity)
        assert_matches_definition(activity, messy, "feed_activity")
