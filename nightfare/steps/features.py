"""Pipeline steps from daily performance to features, tiers, price index and dynamic price."""

from pyspark.sql import DataFrame, SparkSession

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.dates import in_years
from nightfare.functions.pricing import (
    PRICE_BAND_COLUMNS,
    anchor_price,
    asked_price,
    min_max_restore,
)
from nightfare.models.tiers import build_tier_points
from nightfare.operators import features, pricing, tiers
from nightfare.operators.features import PRIOR_YEAR_COLUMNS
from nightfare.operators.series import HOTEL_KEY, LookUp
from nightfare.operators.serving import HOTEL_NIGHT_KEY
from nightfare.operators.skew import SizedGroups
from nightfare.plans.extracts import daily_performance, occupancy_pace
from nightfare.plans.pricing import (
    dynamic_prices,
    build_performance_and_pace,
    build_performance_series,
    pricing_features,
)
from nightfare.session import materialize
from nightfare.sources.catalog import Source, open_sources


def filled_days(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return daily performance for the priced hotels, with missing metrics filled with 0."""
    tables = open_sources(spark, source).for_priced_hotels()
    return features.fill_missing(daily_performance(spark, tables, config))


def calendar_days(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Add calendar features to the zero-filled daily performance rows."""
    return features.calendar_features(filled_days(spark, source, config))


def pricing_year_days(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Filter the output of ``calendar_days`` to the pricing year."""
    return features.filter_year(calendar_days(spark, source, config), config.year)


def week_slots(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the first row per year, week and weekday, for use in prior-year lookups."""
    return features.get_first_per_week_slot(calendar_days(spark, source, config))


def prior_year_figures(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Look up prior-year rooms sold, occupancy and rate for each current-year row."""

    def join_prior_year(performance: DataFrame, lookup: LookUp) -> DataFrame:
        daily_df = features.calendar_features(features.fill_missing(performance))
        year_dfs = (
            features.filter_year(daily_df, year)
            for year in (config.year, config.year - 1)
        )
        return features.prior_year_values(*year_dfs, look_up=lookup)

    return (
        build_performance_series(spark, source, config)
        .joined(join_prior_year)
        .select(*HOTEL_NIGHT_KEY, *PRIOR_YEAR_COLUMNS)
    )


def pace_feature(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Select the pace columns used for pricing and rename them to their feature names."""
    return features.get_previous_week_occupancy(occupancy_pace(spark, source, config))


def days_with_pace(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each current-year row's occupancy and its occupancy as of a week earlier."""
    performance, pace = build_performance_and_pace(spark, source, config)
    pace = pace.filter(in_years("date_day", config.year))

    def join_pace(daily_df: DataFrame, lookup: LookUp) -> DataFrame:
        current_year_df = features.filter_year(
            features.fill_missing(daily_df), config.year
        )
        return features.attach_pace(current_year_df, pace, look_up=lookup)

    return performance.joined(join_pace).select(
        *HOTEL_NIGHT_KEY, "cf_occ", "cf_occ_previous_week"
    )


def rooms_growth(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return rooms sold and the growth from the previous row for each current-year row."""
    series = SizedGroups(
        materialize(pricing_year_days(spark, source, config)), HOTEL_KEY
    )
    return features.with_daily_growth(series).select(
        *HOTEL_NIGHT_KEY, "no_rooms", "daily_cagr"
    )


def tier_thresholds(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the minimum RevPAR for each hotel and demand tier."""
    floors = tiers.compute_tier_floors(
        build_tier_points(spark, source, config), [config.tier_count]
    )
    exploded_df = floors.selectExpr(
        "hotel_id", "posexplode(floors) AS (place, min_revpar)"
    )
    return exploded_df.selectExpr("hotel_id", "place + 1 AS new_cluster", "min_revpar")


def tiered_days(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the RevPAR and demand tier for each current-year row."""
    points = build_tier_points(spark, source, config)
    return tiers.assign_tiers(points, config.tier_count)


def scaled_features(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Min-max scale the configured price index features to [0, 1]."""
    ranges_df = features.with_feature_ranges(
        pricing_features(spark, source, config), config.scaled_features
    )
    return ranges_df.select(
        *HOTEL_NIGHT_KEY,
        *(pricing.scaled(name).alias(name) for name in config.scaled_features)
    )


def unscaled_revpar(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each row's scaled RevPAR and its inverse transform using the hotel's range."""
    ranges_df = features.with_feature_ranges(
        build_tier_points(spark, source, config).rows, ["revpar"]
    )
    scaled_df = ranges_df.withColumn("scaled_revpar", pricing.scaled("revpar"))
    restored_revpar = min_max_restore(
        "scaled_revpar", *pricing.feature_range_columns("revpar")
    )
    return scaled_df.select(
        *HOTEL_NIGHT_KEY, "scaled_revpar", restored_revpar.alias("revpar")
    )


def full_year_price_indexes(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the price index for every row of the year, including unpriced past nights."""
    prices_df = pricing.compute_prices_from_features(
        pricing_features(spark, source, config), config
    )
    return prices_df.select(*HOTEL_NIGHT_KEY, "price_index")


def band_anchors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each price band with its anchor price (the price at an index of 1)."""
    return open_sources(spark, source)["price_bands"].withColumn(
        "anchor_price", anchor_price()
    )


def raw_and_clamped_prices(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each dynamic price before and after clamping to its band and rounding."""
    raw_price = asked_price("price_index").alias("asked_price")
    return dynamic_prices(spark, source, config).select(
        *HOTEL_NIGHT_KEY, *PRICE_BAND_COLUMNS, raw_price, "dynamic_price"
    )
