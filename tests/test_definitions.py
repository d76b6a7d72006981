"""Tests that each job's output matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nightfare.cli import find_jobs
from nightfare.sources.catalog import Sources, open_sources
from tests.support import assert_matches_definition, override_group_limit

# Jobs whose SQL definition has a different name.
DEFINITION_NAMES = {
    "append_price_history": "records_to_append",
    "export_price_report": "dynamic_prices",
    "performance_by_date": "daily_performance",
    "pricing_run": "serving_copy",
    "source_table": "clean_snapshots",
    "stream_adjusted_prices": "best_adjusted_prices",
    "stream_feed_activity": "feed_activity",
    "stream_hotel_days": "hotel_days",
    "stream_occupancy_pace": "occupancy_pace",
    "stream_sellout_alerts": "sellout_alerts",
    "stream_stay_night_kpis": "stay_night_kpis",
}

# Approximate, machine learning and database jobs, which have their own test modules.
TESTED_ELSEWHERE = {
    "approx_band_suggestions",
    "approx_feed_coverage",
    "approx_rate_quantiles",
    "cancellation_risk",
    "fit_index_weights",
    "hotel_segments",
    "multi_feature_tiers",
    "occupancy_forecast",
    "portfolio_demand_tiers",
    "prices_from_feature_tiers",
    "publish_to_database",
    "revenue_optimal_prices",
    "similar_hotels",
    "smoothed_occupancy",
}

JOBS = {name: job for name, job in find_jobs().items() if name not in TESTED_ELSEWHERE}

# Together, these jobs cover every step of the nightly run.
END_TO_END_JOBS = [
    "daily_performance",
    "occupancy_pace",
    "holiday_adjusted_prices",
    "stay_night_kpis",
    "dynamic_prices",
    "publish_prices",
]

# Jobs with skew handling, each with a row limit that only some groups in the messy data exceed.
GROUP_LIMITS = {
    "booked_rate_vs_stored_price": 12,
    "compact_price_history": 6,
    "daily_performance": 1,
    "dynamic_prices": 120,
    "load_snapshots": 12,
    "overbooked_room_types": 4,
    "overlay_by_position": 40,
    "override_prior_year": 2,
    "price_revisions": 4,
    "snapshot_pickup": 8,
    "snapshot_validity": 8,
}


@pytest.fixture(scope="class")
def comparisons(request, spark, messy):
    """Yield a comparison future per selected job, run in parallel as small jobs leave cores idle."""

    def compare(name):
        assert_matches_definition(
            JOBS[name](spark, messy), messy, DEFINITION_NAMES.get(name, name)
        )

    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    with ThreadPoolExecutor(max_workers=4) as pool:
        job_names = [test.callspec.params["name"] for test in selected_tests]
        yield {name: pool.submit(compare, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_matches_definition_on_realistic_data(spark, sample, name):
    assert_matches_definition(JOBS[name](spark, sample), sample, name)


@pytest.mark.parametrize("name", GROUP_LIMITS)
def test_job_matches_definition_with_skewed_groups(spark, messy, name):
    tables = open_sources(spark, messy)
    repartitioned = Sources(lambda table_name: tables[table_name].repartition(3))
    with override_group_limit(spark, GROUP_LIMITS[name]):
        assert_matches_definition(JOBS[name](spark, repartitioned), messy, name)
