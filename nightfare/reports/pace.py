"""Booking pace reports based on each night's snapshot history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import (
    highest,
    aliased_exprs,
    all_not_null,
    value_as_of,
)
from nightfare.functions.dates import lead_days, trunc_to_month, within
from nightfare.operators.scope import attach_hotel
from nightfare.operators.snapshots import (
    COMPANY_NIGHT_KEY,
    PRECEDENCE,
    filter_hotel_level_snapshots,
)
from nightfare.operators.timelines import compute_snapshot_deltas
from nightfare.sources.catalog import Source, open_sources

# Exactly 52 weeks, so that a night and its prior-year counterpart fall on the same weekday.
_PRIOR_YEAR_OFFSET = timedelta(days=364)


def pace_vs_last_year(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compare rooms on the books with the same time last year and project with last year's pickup."""
    tables = open_sources(spark, source)
    snapshots = filter_hotel_level_snapshots(tables["snapshots"])
    rooms_as_of_today = value_as_of("no_rooms", F.lit(config.today))
    this_year = (
        snapshots.filter(within("considered_date", config.today, config.year_end))
        .groupBy(*COMPANY_NIGHT_KEY)
        .agg(rooms_as_of_today.alias("rooms_now"))
        .filter(all_not_null("rooms_now"))
    )
    last_year = (
        snapshots.filter(
            within(
                "considered_date",
                config.today - _PRIOR_YEAR_OFFSET,
                config.year_end - _PRIOR_YEAR_OFFSET,
            )
        )
        .withColumn(
            "considered_date", F.date_add("considered_date", _PRIOR_YEAR_OFFSET.days)
        )
        .groupBy(*COMPANY_NIGHT_KEY)
        .agg(
            value_as_of("no_rooms", F.lit(config.today - _PRIOR_YEAR_OFFSET)).alias(
                "rooms_same_time"
            ),
            rooms_as_of_today.alias("rooms_final_last_year"),
        )
    )
    comparison = this_year.join(last_year, list(COMPANY_NIGHT_KEY), "left").withColumn(
        "projected_rooms", F.expr("rooms_now + rooms_final_last_year - rooms_same_time")
    )
    return attach_hotel(comparison, tables.portfolio)


def booking_curve(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    leads: tuple[int, ...] = (1, 7, 14, 30, 60, 90),
) -> DataFrame:
    """Compute the share of final rooms already booked at each lead time, per hotel and weekday."""
    tables = open_sources(spark, source)
    is_past = within("considered_date", last=config.yesterday)
    curve_points = [
        F.struct(
            F.lit(lead_time).alias("lead_days"),
            value_as_of("no_rooms", F.date_sub("considered_date", lead_time)).alias(
                "booked"
            ),
        )
        for lead_time in leads
    ]
    booked_shares = (
        filter_hotel_level_snapshots(tables["snapshots"].filter(is_past))
        .groupBy(*COMPANY_NIGHT_KEY)
        .agg(
            highest(*PRECEDENCE)["no_rooms"].alias("final"),
            F.array(*curve_points).alias("curve"),
        )
        .filter("final > 0")
        .selectExpr("*", "inline(curve)")
        .filter(all_not_null("booked"))
        .groupBy(
            "company_id",
            *aliased_exprs(day_of_week="weekday(considered_date)"),
            "lead_days",
        )
        .agg(
            *aliased_exprs(
                nights="count(*)",
                booked_rooms="sum(booked)",
                final_rooms="sum(final)",
                booked_share="sum(booked) / sum(final)",
            )
        )
    )
    return attach_hotel(booked_shares, tables.portfolio)


def snapshot_pickup(spark: SparkSession, source: Source) -> DataFrame:
    """Sum room and revenue gains and losses between snapshots by company, report date and stay month."""
    return (
        compute_snapshot_deltas(open_sources(spark, source)["snapshots"])
        .groupBy(
            "company_id",
            F.to_date("created_date").alias("report_date"),
            trunc_to_month("considered_date").alias("stay_month"),
        )
        .agg(
            *aliased_exprs(
                step_count="count(*)",
                rooms_gained="sum(greatest(rooms, 0))",
                rooms_lost="sum(greatest(-rooms, 0))",
                revenue_gained="sum(greatest(revenue, 0))",
                revenue_lost="sum(greatest(-revenue, 0))",
            )
        )
    )


def sellout_alerts(
    spark: SparkSession, source: Source, min_percent: float = 85, min_lead_days: int = 3
) -> DataFrame:
    """Return each hotel-night's first snapshot that meets the occupancy and lead time thresholds."""
    tables = open_sources(spark, source)
    first_alert_expr = (
        "min(struct(created_date, -cf_occ AS emptiness, cf_occ, lead_days))"
    )
    alerts = (
        filter_hotel_level_snapshots(tables["snapshots"])
        .withColumn("lead_days", lead_days("considered_date", "created_date"))
        .filter(f"cf_occ >= {min_percent} AND lead_days >= {min_lead_days}")
        .groupBy(*COMPANY_NIGHT_KEY)
        .agg(*aliased_exprs(first=first_alert_expr))
        .selectExpr(
            *COMPANY_NIGHT_KEY,
            "first.created_date AS alerted_at",
            "first.cf_occ / 100 AS occupancy",
            "first.lead_days",
        )
    )
    return attach_hotel(alerts, tables.portfolio)
