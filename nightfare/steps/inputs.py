"""Pipeline steps from the snapshot log, price bands and events to performance and pace."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.dates import within
from nightfare.operators import bands, events, snapshots
from nightfare.operators.scope import attach_hotel
from nightfare.operators.serving import HOTEL_NIGHT_KEY, order_by_date
from nightfare.operators.sheets import get_accepted_sheet_rows
from nightfare.plans.extracts import (
    get_upcoming_multipliers,
    daily_performance,
    get_latest_metrics,
    get_year_window_bands,
    filter_year_window,
)
from nightfare.session import materialize
from nightfare.sources.catalog import Source, open_sources
from nightfare.sources.delimited import read_sheets


def source_table(
    spark: SparkSession, source: Source, table: str = "snapshots"
) -> DataFrame:
    """Read a source table as all jobs do: validated, cast to its schema and free of NaN."""
    return open_sources(spark, source)[table]


def prior_year_sheet_metrics(
    spark: SparkSession, source: Source, sheets: str | None = None
) -> DataFrame:
    """Return valid, typed pricing metrics from the prior-year table or a folder of sheets."""
    raw_df = (
        read_sheets(spark, sheets)
        if sheets
        else source_table(spark, source, "prior_year")
    )
    return get_accepted_sheet_rows(raw_df)


def whole_hotel_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid hotel-level snapshots."""
    return snapshots.filter_hotel_level_snapshots(source_table(spark, source))


def two_year_snapshots(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return hotel-level snapshots for nights in the current and prior year."""
    return filter_year_window(whole_hotel_snapshots(spark, source), config)


def latest_company_snapshots(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the latest snapshots per company and night in the two-year window, keeping ties."""
    return snapshots.get_latest_snapshots(two_year_snapshots(spark, source, config))


def latest_snapshots_by_hotel(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Join each company's latest snapshots to every hotel in that company."""
    tables = open_sources(spark, source)
    return attach_hotel(
        latest_company_snapshots(spark, tables, config), tables.portfolio
    )


def reported_revpar(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return nightly revenue per available room (RevPAR) with its revenue and inventory inputs."""
    metrics_df = get_latest_metrics(open_sources(spark, source), config)
    return metrics_df.select(
        *HOTEL_NIGHT_KEY, "net_room_revenue", "inventory_rooms", "revpar"
    )


def distinct_master_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return each hotel's distinct master-room bands. Multiple bands per date are a conflict."""
    tables = open_sources(spark, source)
    return bands.get_master_bands(tables["price_bands"], tables["room_types"])


def nights_with_bands(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Join nightly metrics to every master-room price band for the same date."""
    tables = open_sources(spark, source)
    metrics_df = get_latest_metrics(tables, config)
    return bands.attach_master_bands(metrics_df, get_year_window_bands(tables, config))


def pricing_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events that can affect pricing."""
    return events.filter_imported_events(source_table(spark, source, "special_events"))


def pricing_event_days(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Explode each distinct pricing event into one row per day it covers in the current year."""
    return events.explode_event_days(
        pricing_events(spark, source), config.year_start, config.year_end
    )


def holiday_peaks(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each hotel's last event date and maximum event power for the year."""
    return events.holiday_peak(
        pricing_events(spark, source), config.year_start, config.year_end
    )


def upcoming_event_multipliers(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the distinct event powers and coefficients for each hotel's upcoming nights."""
    return get_upcoming_multipliers(open_sources(spark, source), config)


def nights_with_events(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Join nightly metrics to the maximum power of current-year events on the same date."""
    tables = open_sources(spark, source)
    events_df = pricing_events(spark, tables)
    power_df = events.daily_holiday_power(events_df, config.year_start, config.year_end)
    return events.attach_events(
        get_latest_metrics(tables, config), power_df, "considered_date"
    )


def performance_by_date(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the daily performance extract sorted by hotel and date for inspection."""
    return order_by_date(materialize(daily_performance(spark, source, config)))


def _get_upcoming_snapshots(
    spark: SparkSession, source: Source, config: RunConfig
) -> DataFrame:
    return whole_hotel_snapshots(spark, source).filter(
        within("considered_date", config.today)
    )


def pace_snapshots(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the latest snapshots for upcoming nights as of today and as of the pace cutoff."""
    cutoffs = [config.today, config.today - timedelta(days=config.pace_lag_days)]
    latest_df = snapshots.get_latest_snapshots_as_of(
        _get_upcoming_snapshots(spark, source, config), cutoffs
    )
    return latest_df.withColumn("as_of", F.explode("as_of"))


def company_pace(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return occupancy per company and upcoming night as of today and as of the pace cutoff."""
    upcoming_df = _get_upcoming_snapshots(spark, source, config)
    return snapshots.snapshot_occupancy(
        upcoming_df, F.lit(config.today), config.pace_lag_days
    )


def pace_changes(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return pace and occupancy gain since the cutoff for each hotel and date with a price band."""
    tables = open_sources(spark, source)
    dates = bands.get_price_dates(tables["hotels"], tables["price_bands"], config.today)
    pace = bands.join_pace_to_price_dates(dates, company_pace(spark, tables, config))
    return pace.withColumn("gain", F.expr("occupancy_rates - occupancy_rates_past"))
