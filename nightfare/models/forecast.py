"""Nightly occupancy forecasting."""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.functions.dates import within
from nightfare.functions.kernels import seasonal_smoothing
from nightfare.models.fitting import build_prior_examples, save_and_load, with_features
from nightfare.operators.scope import attach_hotel
from nightfare.operators.snapshots import (
    COMPANY_NIGHT_KEY,
    filter_hotel_level_snapshots,
    filter_as_of,
)
from nightfare.plans.extracts import get_reported_days
from nightfare.session import materialize
from nightfare.sources.catalog import Source, open_sources

# Typical booking lead time in days. It only shapes a feature; the model fits the rest.
_BOOKING_LEAD_DAYS = 40

# Pickup is modelled as a linear combination of these terms. Each is proportional to "ahead", the
# share of bookings expected after the snapshot, so a snapshot on the stay date has zero pickup.
_PICKUP_TERMS = (
    "ahead * is_open",
    "ahead * on_books",
    "ahead * nearby",
    "ahead * ahead * is_open",
    "ahead * ahead * on_books",
    "ahead * ahead * nearby",
    "ahead * lateness * is_open",
    "ahead * lateness * on_books",
    "ahead * lateness * nearby",
)


def smoothed_occupancy(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    level_gain: float = 0.2,
    weekday_gain: float = 0.1,
) -> DataFrame:
    """Forecast each hotel's occupancy one night ahead by smoothing with weekday seasonality."""
    tables = open_sources(spark, source)
    columns = [*COMPANY_NIGHT_KEY, "occupancy"]

    def smooth_group(nights: pa.Table) -> pa.Table:
        nights = nights.sort_by("considered_date")
        forecasts, levels = seasonal_smoothing(
            nights["occupancy"].to_numpy(),
            nights["weekday"].to_numpy(),
            level_gain,
            weekday_gain,
        )
        smoothed = nights.select(columns).append_column("forecast", pa.array(forecasts))
        return smoothed.append_column("smoothed_level", pa.array(levels))

    smoothed_df = (
        get_reported_days(tables, last=config.yesterday)
        .filter(all_not_null("occupancy"))
        .selectExpr(*columns, "weekday(considered_date) AS weekday")
        .groupBy("company_id")
        .applyInArrow(
            smooth_group,
            "company_id bigint, considered_date date, occupancy double, forecast double, "
            "smoothed_level double",
        )
    )
    return attach_hotel(smoothed_df, tables.portfolio)


def build_pickup_examples(
    snapshots_df: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build examples per company and night: for training up to ``cutoff``, for scoring after it.

    Dates are split into periods of ``horizon_days``, the last of which follows the cutoff. Future
    nights use their latest snapshot. Past nights use their snapshot as of the day before their
    period, so training and scoring have the same lead times. The label ``pickup`` is the occupancy
    gained by the cutoff, clipped to [-1, 1] so that a misreported night cannot dominate the fit.
    """
    days_into_period = (
        f"pmod(datediff(considered_date, DATE '{cutoff}') - 1, {horizon_days}) + 1"
    )
    report = (
        "struct(to_date(created_date) AS day, created_date, cf_occ / 100 AS occupancy)"
    )
    is_future = f"considered_date > DATE '{cutoff}'"
    as_of_report = f"max(if({is_future} OR report.day <= eve, report, NULL))"
    lead_days = "greatest(datediff(considered_date, early.day), 0)"
    nights_df = (
        filter_hotel_level_snapshots(snapshots_df)
        .filter(f"{is_future} OR to_date(created_date) <= DATE '{cutoff}'")
        .filter(within("considered_date", last=cutoff + timedelta(days=horizon_days)))
        .withColumn("eve", F.expr(f"date_sub(considered_date, {days_into_period})"))
        .withColumn("report", F.expr(report))
        .groupBy(*COMPANY_NIGHT_KEY, "eve")
        .agg(*aliased_exprs(early=as_of_report, latest="max(report)"))
        .filter("early.occupancy IS NOT NULL")
        .selectExpr(
            *COMPANY_NIGHT_KEY,
            "eve",
            "early.occupancy AS on_books",
            "if(latest.day >= considered_date, latest.occupancy, NULL) AS final",
            f"1 - exp(-{lead_days} / {_BOOKING_LEAD_DAYS}) AS ahead",
        )
        .withColumn(
            "pickup",
            F.expr("signum(final - on_books) * least(abs(final - on_books), 1)"),
        )
    )
    company_window = Window.partitionBy("company_id")
    period_window = Window.partitionBy("company_id", "eve")

    def sum_other_periods(expression: str) -> Column:
        total = F.expr(f"sum(coalesce({expression}, 0))")
        return total.over(company_window) - total.over(period_window)

    # How late the company's guests book relative to the typical lead time. Add-one smoothing keeps
    # the ratio near 1 for a company with little history.
    lateness = (sum_other_periods("pickup") + 1) / (
        sum_other_periods("abs(final) * ahead") + 1
    )
    rolling_week_window = period_window.orderBy(
        F.unix_date("considered_date")
    ).rangeBetween(-3, 3)
    return (
        nights_df.withColumn(
            "lateness", F.greatest(F.lit(0), F.least(lateness, F.lit(2)))
        )
        .withColumn("nearby", F.avg("on_books").over(rolling_week_window))
        .withColumn("is_open", F.expr("int(nearby > 0)"))
    )


def forecast_occupancy(
    snapshots_df: DataFrame, cutoff: date, horizon_days: int, output: str | None
) -> DataFrame:
    """Return each company's ``on_books`` and ``predicted`` occupancy for nights after ``cutoff``.

    A single portfolio-wide regression is trained on the nights completed by the cutoff, saved, and
    reloaded for scoring. It predicts ``pickup``, which may exceed the remaining capacity.
    """
    spark = snapshots_df.sparkSession
    nights_df = materialize(build_pickup_examples(snapshots_df, cutoff, horizon_days))
    nights_df = with_features(nights_df, _PICKUP_TERMS)
    # An all-zero row does not affect the fit, and lets a portfolio without history predict 0 pickup.
    prior_df = build_prior_examples(spark, [0.0], len(_PICKUP_TERMS))
    training_df = (
        nights_df.filter(all_not_null("pickup"))
        .select("pickup", "features")
        .union(prior_df)
    )
    regression = LinearRegression(labelCol="pickup", fitIntercept=False, regParam=1e-4)
    model = save_and_load(
        spark, regression.fit(training_df), output, "occupancy_forecast"
    )
    return model.transform(
        nights_df.filter(F.col("considered_date") > cutoff)
    ).selectExpr(
        *COMPANY_NIGHT_KEY,
        "on_books",
        "prediction AS pickup",
        "greatest(0, least(on_books + prediction, greatest(on_books, 1))) AS predicted",
    )


def occupancy_forecast(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Backtest the forecast against last month's actuals, using data from before that month."""
    tables = open_sources(spark, source)
    start_date = config.last_month_start
    end_date = config.last_month_end
    cutoff = start_date - timedelta(days=1)
    forecast_df = forecast_occupancy(
        filter_as_of(tables["snapshots"], cutoff), cutoff, end_date.day, output
    )
    actual_df = get_reported_days(tables, start_date, end_date).selectExpr(
        *COMPANY_NIGHT_KEY, "occupancy AS actual"
    )
    holdout_df = forecast_df.join(
        actual_df.filter(all_not_null("actual")), list(COMPANY_NIGHT_KEY)
    )
    return attach_hotel(
        holdout_df.select(*COMPANY_NIGHT_KEY, "on_books", "actual", "predicted"),
        tables["hotels"],
    )
