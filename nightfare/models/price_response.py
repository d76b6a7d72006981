"""Price elasticity estimation and revenue-optimal pricing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs
from nightfare.functions.dates import trunc_to_month, within
from nightfare.functions.pricing import PRICE_BAND_COLUMNS
from nightfare.models.forecast import forecast_occupancy
from nightfare.operators.bands import select_valid_bands
from nightfare.operators.events import merge_events
from nightfare.operators.scope import (
    attach_hotel,
    filter_priced_hotels,
    rename_hotel_key,
)
from nightfare.operators.serving import HOTEL_NIGHT_KEY, overlay_stored_prices
from nightfare.operators.snapshots import COMPANY_NIGHT_KEY
from nightfare.plans.extracts import (
    get_booked_nights,
    holiday_adjusted_prices,
    get_reported_days,
)
from nightfare.session import materialize
from nightfare.sources.catalog import Source, Sources, open_sources

_MIN_NIGHTS = 30
_MIN_RATE_VARIATION = 1e-6

# A hotel's elasticity is shrunk towards the portfolio's, and the portfolio's towards -1, at which
# the base price is optimal. The prior weight is in units of log-rate variation: about 100 nights.
_PRIOR_ELASTICITY = -1.0
_PRIOR_WEIGHT = 0.25
# Demand is assumed to fall at least this steeply, which keeps the optimal price finite.
_MAX_ELASTICITY = -0.1


def compute_rate_response_stats(tables: Sources, config: RunConfig) -> DataFrame:
    """Compute per-hotel statistics for regressing log rooms on log rate over past non-event nights.

    Both variables are demeaned by year, month and weekday to remove seasonal and weekday effects.
    The slope is ``covariation / variation``.
    """
    days_df = get_reported_days(tables, last=config.yesterday).filter(
        "no_rooms > 0 AND adr > 0"
    )
    days_df = attach_hotel(days_df, tables.portfolio).withColumn(
        "month", trunc_to_month("considered_date")
    )

    # Bin event periods by month so the range join compares each night with only a few periods.
    last_month = trunc_to_month(F.least("end_date", F.lit(config.yesterday)))
    months = F.sequence(
        trunc_to_month("start_date"), last_month, F.expr("INTERVAL 1 MONTH")
    )
    started_events_df = tables["special_events"].filter(
        within("start_date", last=config.yesterday)
    )
    periods_df = merge_events(started_events_df).select(
        *aliased_exprs(host="hotel_id"),
        F.explode(months).alias("listed"),
        "start_date",
        "end_date",
    )
    is_in_period = F.expr("considered_date BETWEEN start_date AND end_date")
    return (
        days_df.join(
            periods_df,
            F.expr("hotel_id = host AND month = listed") & is_in_period,
            "left_anti",
        )
        .groupBy("hotel_id", "month", F.weekday("considered_date"))
        .agg(
            *aliased_exprs(
                n="count(*)",
                xx="var_pop(ln(adr))",
                xy="covar_pop(ln(adr), ln(no_rooms))",
            )
        )
        .groupBy("hotel_id")
        .agg(
            *aliased_exprs(
                nights="sum(n)", variation="sum(n * xx)", covariation="sum(n * xy)"
            )
        )
    )


def rate_elasticity(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Estimate each hotel's elasticity: the percent change in rooms sold per 1% rate increase."""
    is_reliable = f"nights >= {_MIN_NIGHTS} AND variation >= {_MIN_RATE_VARIATION}"
    return compute_rate_response_stats(open_sources(spark, source), config).selectExpr(
        "hotel_id",
        "nights",
        f"CASE WHEN {is_reliable} THEN round(covariation / variation, 6) END AS elasticity",
    )


def _estimate_shrunk_elasticities(tables: Sources, config: RunConfig) -> DataFrame:
    """Estimate a negative elasticity for every hotel, shrunk towards the portfolio estimate.

    Shrinkage is stronger for hotels with less data.
    """

    def shrink_to_prior(covariation: Column, variation: Column, prior: float) -> Column:
        evidence = F.coalesce(covariation, F.lit(0))
        weight = F.coalesce(variation, F.lit(0))
        return (evidence + _PRIOR_WEIGHT * prior) / (weight + _PRIOR_WEIGHT)

    stats_df = materialize(compute_rate_response_stats(tables, config))
    pooled_estimate = shrink_to_prior(
        F.sum("covariation"), F.sum("variation"), _PRIOR_ELASTICITY
    )
    hotel_estimate = shrink_to_prior(
        F.col("covariation"),
        F.col("variation"),
        stats_df.agg(pooled_estimate).first()[0],
    )
    hotels_df = rename_hotel_key(tables["hotels"])
    elasticity = F.least(hotel_estimate, F.lit(_MAX_ELASTICITY)).alias("elasticity")
    return hotels_df.join(stats_df, "hotel_id", "left").select(
        *hotels_df.columns, elasticity
    )


def _count_rooms_booked_since_snapshot(
    snapshots_df: DataFrame, tables: Sources
) -> DataFrame:
    """Count the rooms ``taken`` by billable reservations made after each night's snapshot."""
    reservations_df = get_booked_nights(tables).selectExpr(
        "hotel_id",
        "stay_date AS considered_date",
        "room_count",
        "created_date AS booked_at",
    )
    return (
        reservations_df.join(snapshots_df, list(HOTEL_NIGHT_KEY))
        .filter("booked_at > created_date AND room_count > 0")
        .groupBy(*HOTEL_NIGHT_KEY)
        .agg(*aliased_exprs(taken="sum(room_count)"))
    )


def _rooms_sold_expr(price: str) -> str:
    return (
        f"least(rooms_free, base_demand * exp(elasticity * ({price} / base_price - 1)))"
    )


def with_optimal_price(nights: DataFrame) -> DataFrame:
    """Add the ``optimal_price`` within the band, with its expected rooms sold and revenue.

    Demand equals ``base_demand`` at the base price and decays exponentially, with ``elasticity`` at
    that price. Revenue is therefore unimodal, peaking at the higher of the unconstrained optimal
    price and the price that sells exactly ``rooms_free`` (Gallego and van Ryzin, 1994). The optimal
    price is the floor or ceiling of that peak, clamped to the band.
    """
    unconstrained_price = "-base_price / elasticity"
    sellout_price = (
        "base_price * (1 + ln(try_divide(rooms_free, base_demand)) / elasticity)"
    )
    peak_price = f"if(rooms_free > 0, least(greatest({unconstrained_price}, {sellout_price}), max_price), max_price)"
    clamped_price = "greatest(min_price, least(price, max_price))"
    candidates = f"transform(array(floor({peak_price}), ceil({peak_price})), price -> {clamped_price})"
    revenue = f"price * {_rooms_sold_expr('price')}"
    scored_candidates = (
        f"transform({candidates}, price -> struct({revenue}, price AS price))"
    )
    return (
        nights.withColumn(
            "optimal_price", F.expr(f"array_max({scored_candidates}).price")
        )
        .withColumn("expected_rooms", F.expr(_rooms_sold_expr("optimal_price")))
        .withColumn("expected_revenue", F.expr("optimal_price * expected_rooms"))
    )


def revenue_optimal_prices(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Find the price in each remaining night's band that maximizes revenue from available rooms.

    Availability comes from the night's latest snapshot, minus rooms booked since. Remaining demand
    at the base price is forecast, and its price response is the hotel's elasticity. Both are fitted
    on nights up to yesterday, with the forecast pooled across all companies. For comparison, the
    price that would be served today is evaluated with the same model. Only nights with a snapshot
    and a valid band with a positive base price are included.
    """
    tables = open_sources(spark, source)
    tables = tables.replace(hotels=filter_priced_hotels(tables["hotels"]))
    horizon_days = (config.year_end - config.yesterday).days
    forecast_df = forecast_occupancy(
        tables["snapshots"], config.yesterday, horizon_days, output
    )
    snapshots_df = materialize(
        get_reported_days(tables, config.today, config.year_end)
        .filter("inventory_rooms > 0 AND no_rooms >= 0")
        .join(forecast_df, list(COMPANY_NIGHT_KEY))
        .transform(attach_hotel, tables.portfolio)
    )
    demand_df = snapshots_df.join(
        _count_rooms_booked_since_snapshot(snapshots_df, tables),
        list(HOTEL_NIGHT_KEY),
        "left",
    ).selectExpr(
        *HOTEL_NIGHT_KEY,
        "coalesce(taken, 0) AS booked_since",
        "greatest(inventory_rooms - no_rooms - booked_since, 0) AS rooms_free",
        "greatest(pickup * inventory_rooms - booked_since, 0) AS base_demand",
    )
    bands_df = tables["price_bands"].filter(
        within("base_date", config.today, config.year_end)
    )
    bands_df = select_valid_bands(bands_df.filter("base_price > 0"))
    bands_df = bands_df.withColumnRenamed("date_day", "considered_date")
    return (
        demand_df.join(_estimate_shrunk_elasticities(tables, config), "hotel_id")
        .join(bands_df, ["room_type_id", "considered_date"])
        .transform(
            overlay_stored_prices, holiday_adjusted_prices(spark, tables, config)
        )
        .transform(with_optimal_price)
        .selectExpr(
            *HOTEL_NIGHT_KEY,
            *PRICE_BAND_COLUMNS,
            "booked_since",
            "rooms_free",
            "base_demand",
            "elasticity",
            "optimal_price",
            "expected_rooms",
            "expected_revenue",
            "dynamic_price AS served_price",
            f"dynamic_price * {_rooms_sold_expr('dynamic_price')} AS served_revenue",
        )
    )
