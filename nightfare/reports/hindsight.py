"""Reports that evaluate historical prices against actual outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null, value_as_of
from nightfare.functions.dates import lead_days, within
from nightfare.operators.bands import join_pace_to_price_dates, get_price_dates
from nightfare.operators.features import build_features
from nightfare.operators.history import PRICE_KEY, filter_valid_price_records
from nightfare.operators.pricing import with_prices
from nightfare.operators.scope import attach_hotel, rename_hotel_key
from nightfare.operators.series import HotelSeries
from nightfare.operators.serving import HOTEL_NIGHT_KEY
from nightfare.operators.snapshots import (
    COMPANY_NIGHT_KEY,
    filter_hotel_level_snapshots,
    filter_as_of,
    get_latest_snapshots_as_of,
    snapshot_occupancy,
    with_ratios,
)
from nightfare.operators.timelines import summarize_index_revisions
from nightfare.plans.extracts import (
    get_achieved_rates,
    get_holiday_powers,
    get_reported_days,
    get_year_window_bands,
    with_pricing_context,
    filter_year_window,
)
from nightfare.sources.catalog import Source, Sources, open_sources


def price_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize how each night's stored price index changed between runs."""
    return summarize_index_revisions(open_sources(spark, source)["price_history"])


def index_vs_outcome(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Correlate the price index as of each stay date with actual occupancy, per hotel."""
    tables = open_sources(spark, source)
    indexes = (
        filter_valid_price_records(tables["price_history"])
        .filter(within("date_day", last=config.yesterday))
        .groupBy(*PRICE_KEY)
        .agg(value_as_of("price_index", F.col("date_day")).alias("price_index"))
        .filter(all_not_null("price_index"))
    )
    outcomes = (
        get_reported_days(tables, last=config.yesterday)
        .filter(all_not_null("occupancy"))
        .join(rename_hotel_key(tables["hotels"]), "company_id")
        .withColumnRenamed("considered_date", "date_day")
    )
    both_have_variance = (
        "min(price_index) < max(price_index) AND min(occupancy) < max(occupancy)"
    )
    stddev_product = "stddev_pop(price_index) * stddev_pop(occupancy)"
    pearson = f"try_divide(covar_pop(price_index, occupancy), {stddev_product})"
    return (
        outcomes.join(indexes, list(PRICE_KEY))
        .groupBy("hotel_id")
        .agg(
            *aliased_exprs(
                nights="count(*)",
                mean_index="avg(price_index)",
                mean_occupancy="avg(occupancy)",
                correlation=f"CASE WHEN count(*) >= 3 AND {both_have_variance} THEN {pearson} END",
            )
        )
    )


def replay_prices(
    tables: Sources, config: RunConfig, days: Sequence[date]
) -> DataFrame:
    """Recompute prices as of earlier ``days`` of the year, identified by the ``as_of`` column.

    Each as-of date uses only the snapshots created by then. All dates are priced in one pass, so
    adding dates does not add scans or shuffles of the snapshot log.
    """
    if not days or any(day.year != config.year for day in days):
        raise ValueError(
            f"A backtest needs at least one day, and only days of {config.year}"
        )
    as_of_dates = F.lit(sorted(set(days)))
    snapshots = filter_as_of(
        filter_hotel_level_snapshots(tables.sifted("snapshots")), max(days)
    )
    snapshots = filter_year_window(snapshots, config)

    latest = attach_hotel(
        with_ratios(get_latest_snapshots_as_of(snapshots, days)), tables.portfolio
    )
    bands = get_year_window_bands(tables, config)
    holidays = get_holiday_powers(tables, config)
    performance = (
        with_pricing_context(latest, bands, holidays, config)
        .withColumn("as_of", F.explode("as_of"))
        .withColumn("days_prior", lead_days("considered_date", "as_of"))
    )
    upcoming = snapshots.filter(within("considered_date", min(days)))
    upcoming = upcoming.withColumn("as_of", F.explode(as_of_dates)).filter(
        "considered_date >= as_of"
    )
    pace = join_pace_to_price_dates(
        get_price_dates(tables["hotels"], tables["price_bands"], min(days)),
        snapshot_occupancy(
            upcoming,
            F.col("as_of"),
            config.pace_lag_days,
            [*COMPANY_NIGHT_KEY, "as_of"],
        ),
    )
    series = HotelSeries(
        performance.drop("created_date"), tables.portfolio, ("as_of", "hotel_id")
    )
    features = build_features(series, pace, config)
    return with_prices(features, config).filter("considered_date >= as_of")


def price_backtest(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Replay pricing for past dates and compare the prices with the achieved rates.

    ``days`` defaults to the first day of each month of the year so far.
    """
    tables = open_sources(spark, source).for_priced_hotels()
    if days is None:
        month_starts = (date(config.year, month, 1) for month in range(1, 13))
        days = [day for day in month_starts if day < config.today]
    achieved_rates = get_achieved_rates(tables, config.year_start, config.yesterday)
    return (
        replay_prices(tables, config, days)
        .selectExpr(
            "as_of",
            *HOTEL_NIGHT_KEY,
            "if(dynamic_price > 0, dynamic_price, NULL) AS price",
        )
        .join(achieved_rates, list(HOTEL_NIGHT_KEY), "left")
        .groupBy("as_of", "hotel_id")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                priced_rows="count(price)",
                mean_price="avg(price)",
                compared_rows="count(price - adr)",
                mean_abs_error="avg(abs(price - adr))",
            )
        )
    )
