"""Reports on missing or invalid inputs that prevent a night from being priced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import highest, min_struct, aliased_exprs, all_not_null
from nightfare.functions.dates import explode_date_range, within
from nightfare.functions.pricing import PRICE_BAND_COLUMNS
from nightfare.operators.bands import get_master_bands
from nightfare.operators.features import calendar_features, filter_year
from nightfare.operators.scope import rename_hotel_key, filter_priced_hotels
from nightfare.operators.serving import HOTEL_NIGHT_KEY
from nightfare.operators.skew import join_summary
from nightfare.operators.snapshots import filter_hotel_level_snapshots
from nightfare.operators.spans import aggregate_date_spans
from nightfare.plans.extracts import occupancy_pace
from nightfare.plans.pricing import dynamic_prices
from nightfare.sources.catalog import Source, open_sources


def _build_remaining_nights(hotels: DataFrame, config: RunConfig) -> DataFrame:
    """Build a date spine for each priced hotel, from today to the end of the year."""
    stay_date = explode_date_range(F.lit(config.today), F.lit(config.year_end))
    return rename_hotel_key(filter_priced_hotels(hotels)).withColumn(
        "considered_date", stay_date
    )


def unpriced_dates(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the remaining nights with no positive computed price and flag their missing inputs."""
    tables = open_sources(spark, source)
    prices = dynamic_prices(spark, tables, config)
    max_prices = prices.groupBy(*HOTEL_NIGHT_KEY).agg(
        *aliased_exprs(best_price="coalesce(max(dynamic_price), 0)")
    )

    upcoming_bands = tables["price_bands"].filter(
        within("base_date", config.today, config.year_end)
    )
    master_bands = get_master_bands(
        upcoming_bands.filter("max_price > 0"), tables["room_types"]
    )
    nights_with_band = master_bands.selectExpr(
        *HOTEL_NIGHT_KEY, "true AS has_band"
    ).distinct()

    pace = occupancy_pace(spark, tables, config).withColumnRenamed(
        "date_day", "considered_date"
    )

    calendar_key = ("company_id", "week_number", "day_of_week")
    last_year = filter_year(
        filter_hotel_level_snapshots(tables["snapshots"]), config.year - 1
    )
    last_year_keys = (
        calendar_features(last_year)
        .selectExpr(*calendar_key, "true AS has_prior_year")
        .distinct()
    )
    return (
        _build_remaining_nights(tables["hotels"], config)
        .join(max_prices, list(HOTEL_NIGHT_KEY), "left")
        .filter("best_price IS NULL OR best_price <= 0")
        .join(nights_with_band, list(HOTEL_NIGHT_KEY), "left")
        .join(pace, list(HOTEL_NIGHT_KEY), "left")
        .transform(calendar_features)
        .transform(join_summary, last_year_keys, calendar_key, "left")
        .selectExpr(
            *HOTEL_NIGHT_KEY,
            "best_price IS NULL AS no_snapshot",
            "has_band IS NULL AS no_band",
            "has_prior_year IS NULL AS no_prior_year",
            "occupancy_rates_past IS NULL AS no_pace",
        )
    )


def band_problem_spans(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Find date ranges where a hotel's priced room type has missing, conflicting or invalid bands."""
    tables = open_sources(spark, source)
    problem_type = (
        F.when(F.expr("band != lowest_band"), "conflict")
        .when(~all_not_null(*PRICE_BAND_COLUMNS), "incomplete")
        .when(F.expr("min_price > max_price"), "inverted")
        .when(F.expr("base_price NOT BETWEEN min_price AND max_price"), "base_outside")
        .otherwise("none")
    )
    classified_bands = (
        tables["price_bands"]
        .filter(within("base_date", config.today, config.year_end))
        .groupBy("room_type_id", *aliased_exprs(considered_date="base_date"))
        .agg(
            highest(*PRICE_BAND_COLUMNS).alias("band"),
            min_struct(*PRICE_BAND_COLUMNS).alias("lowest_band"),
        )
        .selectExpr("*", "band.*")
        .select("room_type_id", "considered_date", problem_type.alias("problem"))
    )
    problems = (
        _build_remaining_nights(tables["hotels"], config)
        .transform(
            join_summary, classified_bands, ["room_type_id", "considered_date"], "left"
        )
        .fillna("missing", ["problem"])
        .filter("problem != 'none'")
    )
    span_aggs = aliased_exprs(days="int(count(*))")
    spans = aggregate_date_spans(
        problems, ["hotel_id", "problem"], "considered_date", *span_aggs
    )
    return spans.select("hotel_id", "first_date", "last_date", "problem", "days")
