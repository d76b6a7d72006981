"""Holidays, special events, and the price multipliers for each event power."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.functions.dates import explode_date_range
from nightfare.operators.skew import join_summary


def filter_imported_events(events: DataFrame) -> DataFrame:
    """Keep imported events, the only ones used for pricing."""
    return events.filter("is_imported")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep events with a hotel and a valid date range, and deduplicate them ignoring their names."""
    return (
        events.filter("hotel_id IS NOT NULL AND start_date <= end_date")
        .select("hotel_id", "start_date", "end_date", "power")
        .distinct()
    )


def _clip_events(events: DataFrame, first: date, last: date) -> DataFrame:
    """Clip events to ``first`` through ``last``, since open-ended events can span decades."""
    start = F.greatest("start_date", F.lit(first))
    end = F.least("end_date", F.lit(last))
    return (
        events.filter(all_not_null("hotel_id", "start_date", "end_date"))
        .withColumns({"start_date": start, "end_date": end})
        .filter("start_date <= end_date")
    )


def explode_event_days(events: DataFrame, first: date, last: date) -> DataFrame:
    """Explode each distinct event to one row per ``date_day`` within ``first`` through ``last``."""
    day = explode_date_range(F.col("start_date"), F.col("end_date"))
    clipped_events = _clip_events(deduplicate_events(events), first, last)
    return clipped_events.select("hotel_id", day.alias("date_day"), "power")


def holiday_peak(events: DataFrame, first: date, last: date) -> DataFrame:
    """Return each hotel's last event day and highest power in the range, computed independently."""
    max_exprs = aliased_exprs(date_day="max(end_date)", holiday_power="max(power)")
    return _clip_events(events, first, last).groupBy("hotel_id").agg(*max_exprs)


def daily_holiday_power(events: DataFrame, first: date, last: date) -> DataFrame:
    """Return the highest power per hotel and event day in the date range."""
    event_days = explode_event_days(events, first, last)
    return event_days.groupBy("hotel_id", "date_day").agg(
        *aliased_exprs(holiday_power="max(power)")
    )


def get_event_multipliers(event_days: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return distinct powers (``hse``) and coefficients per hotel and day; drop unmatched powers."""
    matched_days = event_days.join(coefficients.distinct(), "power")
    return matched_days.selectExpr(
        "hotel_id", "date_day", "power AS hse", "coefficient"
    ).distinct()


def attach_events(rows: DataFrame, marked_days: DataFrame, day: str) -> DataFrame:
    """Left join ``marked_days`` onto ``rows`` by hotel and the date column named by ``day``."""
    return rows.join(
        marked_days.withColumnRenamed("date_day", day), ["hotel_id", day], "left"
    )


def get_max_coefficients(coefficients: DataFrame) -> DataFrame:
    """Return the highest coefficient for each power."""
    return coefficients.groupBy("power").agg(
        *aliased_exprs(coefficient="max(coefficient)")
    )


def summarize_event_days(event_days: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Aggregate by hotel and event day. The highest power with a coefficient sets the multiplier."""
    max_coefficients = get_max_coefficients(coefficients).withColumn(
        "hse", F.col("power")
    )
    return (
        join_summary(event_days, max_coefficients, ["power"], "left")
        .groupBy("hotel_id", "date_day")
        .agg(
            *aliased_exprs(
                event_count="count(*)",
                holiday_power="max(power)",
                hse="max(hse)",
                coefficient="coalesce(max_by(coefficient, hse), 1)",
            )
        )
    )


def merge_events(events: DataFrame) -> DataFrame:
    """Merge each hotel's overlapping or adjacent events into periods.

    Events are first aggregated by start date, so a window partition has at most one row per day.
    """
    events_by_start = (
        deduplicate_events(events)
        .groupBy("hotel_id", "start_date")
        .agg(
            *aliased_exprs(
                end_date="max(end_date)", events="count(*)", power="max(power)"
            )
        )
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        hotel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events_by_start.withColumn(
            "after_gap", F.datediff("start_date", previous_max_end) > 1
        )
        .withColumn("period", F.count_if("after_gap").over(hotel_window))
        .groupBy("hotel_id", "period")
        .agg(
            *aliased_exprs(
                start_date="min(start_date)",
                end_date="max(end_date)",
                days="datediff(max(end_date), min(start_date)) + 1",
                event_count="sum(events)",
                peak_power="max(power)",
            )
        )
        .drop("period")
    )
