"""Reports on holiday and event dates and their revenue uplift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.operators.events import (
    attach_events,
    explode_event_days,
    get_max_coefficients,
    filter_imported_events,
    merge_events,
    summarize_event_days,
)
from nightfare.operators.scope import attach_hotel
from nightfare.plans.extracts import get_reported_days
from nightfare.sources.catalog import Source, open_sources


def event_calendar(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the run year's event days per hotel, with their holiday power and price multiplier."""
    tables = open_sources(spark, source)
    event_days = explode_event_days(
        filter_imported_events(tables["special_events"]),
        config.year_start,
        config.year_end,
    )
    return summarize_event_days(event_days, tables["event_coefficients"])


def event_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each hotel's overlapping or adjacent events into high-demand periods."""
    return merge_events(
        filter_imported_events(open_sources(spark, source)["special_events"])
    )


def event_uplift(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compare the year-to-date RevPAR uplift for each event power with its configured multiplier.

    The baseline is the median RevPAR of non-event nights for the same hotel, month and weekday.
    """
    tables = open_sources(spark, source)
    reported_days = get_reported_days(tables, config.year_start, config.yesterday)
    baseline_window = Window.partitionBy(
        "hotel_id", F.month("considered_date"), F.weekday("considered_date")
    )
    coefficients = get_max_coefficients(tables["event_coefficients"])
    return (
        attach_hotel(
            reported_days.filter("revpar IS NOT NULL AND inventory_rooms > 0"),
            tables.portfolio,
        )
        .transform(
            attach_events, event_calendar(spark, tables, config), "considered_date"
        )
        .withColumn(
            "baseline",
            F.expr("median(if(event_count IS NULL, revpar, NULL))").over(
                baseline_window
            ),
        )
        .filter(all_not_null("holiday_power", "baseline"))
        .groupBy("holiday_power")
        .agg(
            *aliased_exprs(
                nights="count(*)",
                hotel_count="count(DISTINCT hotel_id)",
                event_revpar="avg(revpar)",
                baseline_revpar="avg(baseline)",
                observed_multiplier="try_divide(avg(revpar), avg(baseline))",
            )
        )
        .join(
            coefficients.withColumnRenamed("power", "holiday_power"),
            "holiday_power",
            "left",
        )
    )
