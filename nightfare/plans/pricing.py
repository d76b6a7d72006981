"""The dynamic pricing job, and variants that use alternative inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.functions.dates import lead_days, within
from nightfare.functions.pricing import (
    DEFAULT_DAMPING,
    Damping,
    damped_index,
    event_price,
    revpar,
)
from nightfare.operators.bands import select_valid_bands
from nightfare.operators.bookings import filter_sellable_room_types
from nightfare.operators.events import (
    explode_event_days,
    filter_imported_events,
    summarize_event_days,
)
from nightfare.operators.features import apply_prior_year_sheets, build_features
from nightfare.operators.history import PRICE_KEY
from nightfare.operators.pricing import compute_prices_from_features, with_prices
from nightfare.operators.series import HotelSeries
from nightfare.operators.sheets import get_accepted_sheet_rows
from nightfare.plans.extracts import (
    daily_performance,
    get_holiday_powers,
    occupancy_pace,
    stay_night_kpis,
    get_year_window_bands,
    with_pricing_context,
    filter_year_window,
)
from nightfare.session import (
    materialize,
    resolve_output_folder,
    stage,
    run_concurrently,
)
from nightfare.sources.catalog import Source, open_sources
from nightfare.sources.schemas import PRICED_COLUMNS
from nightfare.sources.table import FileTable


def build_performance_series(
    spark: SparkSession, source: Source, config: RunConfig
) -> HotelSeries:
    """Build the bucketed daily performance series for the priced hotels."""
    tables = open_sources(spark, source).for_priced_hotels()
    derived_columns = {
        "revpar": revpar("net_room_revenue", "inventory_rooms"),
        "days_prior": lead_days("considered_date", F.lit(config.today)),
    }
    return HotelSeries(
        daily_performance(spark, tables, config),
        tables.portfolio,
        derived=derived_columns,
    )


def build_performance_and_pace(
    spark: SparkSession, source: Source, config: RunConfig
) -> tuple[HotelSeries, DataFrame]:
    """Build the performance and pace extracts for the priced hotels, with matching buckets."""
    tables = open_sources(spark, source).for_priced_hotels()
    performance, pace = run_concurrently(
        spark,
        lambda: build_performance_series(spark, tables, config),
        lambda: tables.portfolio.in_buckets(occupancy_pace(spark, tables, config)),
    )
    return performance, pace


def pricing_features(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Build this year's nightly features per priced hotel: prior year, pace, growth and tier."""
    features = build_features(
        *build_performance_and_pace(spark, source, config), config
    )
    return features.selectExpr(
        *(name for name in PRICED_COLUMNS if name in features.columns)
    )


def compute_fresh_prices(
    performance: HotelSeries,
    pace: DataFrame,
    config: RunConfig,
    extra_data: DataFrame | None = None,
) -> DataFrame:
    """Price the nights from today on. Past nights still contribute to tiers and scaling ranges.

    Per-night columns from ``extra_data`` (see `build_features`) follow the standard columns.
    """
    prices = with_prices(build_features(performance, pace, config, extra_data), config)
    columns = dict.fromkeys(
        [*PRICED_COLUMNS, *(extra_data.columns if extra_data else ())]
    )
    return prices.filter(within("considered_date", config.today)).selectExpr(*columns)


def dynamic_prices(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compute a demand index and a price within the band per priced hotel and remaining night."""
    return compute_fresh_prices(
        *build_performance_and_pace(spark, source, config), config
    )


def override_prior_year(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the pricing features with prior-year metrics taken from the hotels' own sheets."""
    tables = open_sources(spark, source)
    features = pricing_features(spark, tables, config)
    sheet_rows = get_accepted_sheet_rows(tables["prior_year"])
    return apply_prior_year_sheets(features, sheet_rows, config.today)


def prices_from_prior_year_sheets(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    damping: Damping = DEFAULT_DAMPING,
) -> DataFrame:
    """Price the hotels that uploaded a sheet, which new hotels need in place of a year of data.

    Returns both the damped and undamped index; the price is based on the undamped one.
    """
    tables = open_sources(spark, source)
    hotels_with_sheets = tables["prior_year"].selectExpr("hotel_id AS id").distinct()
    tables = tables.for_hotels(
        tables["hotels"].join(hotels_with_sheets, "id", "left_semi")
    )
    prices = compute_prices_from_features(
        stage(override_prior_year(spark, tables, config)), config
    )
    return prices.filter(within("considered_date", config.today)).select(
        "hotel_id",
        "considered_date",
        "line_no",
        "price_index",
        damped_index("price_index", damping).alias("damped_index"),
        "dynamic_price",
    )


def prices_from_bookings(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Price hotels from their bookings instead of their reported snapshot metrics."""
    tables = open_sources(spark, source).for_priced_hotels()
    nightly_kpis = stay_night_kpis(spark, tables.for_hotels(tables["hotels"]))
    nightly_kpis = materialize(filter_year_window(nightly_kpis, config))
    bands = get_year_window_bands(tables, config)
    holidays = get_holiday_powers(tables, config)
    performance = with_pricing_context(nightly_kpis, bands, holidays, config)
    pace = occupancy_pace(spark, tables, config)
    return compute_fresh_prices(
        HotelSeries(performance, tables.portfolio), pace, config
    ).selectExpr(
        "hotel_id",
        "considered_date",
        "no_rooms",
        "revpar",
        "new_cluster",
        "price_index",
        "dynamic_price",
    )


def damp_price_index(
    spark: SparkSession, source: Source, damping: Damping = DEFAULT_DAMPING
) -> DataFrame:
    """Return each stored index with its damped value, which shrinks outliers towards a target."""
    history = open_sources(spark, source)["price_history"]
    stored_indexes = history.select(*PRICE_KEY, "version", "price_index")
    return stored_indexes.withColumn(
        "damped_index", damped_index("price_index", damping)
    )


def room_type_rate_sheet(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Write an event-adjusted price per sellable room type from its hotel's recomputed index."""
    tables = open_sources(spark, source)
    indexes = (
        dynamic_prices(spark, tables, config)
        .groupBy("hotel_id", F.col("considered_date").alias("date_day"))
        .agg(*aliased_exprs(price_index="max(price_index)"))
        .filter(all_not_null("price_index"))
    )
    event_days = explode_event_days(
        filter_imported_events(tables["special_events"]), config.today, config.year_end
    )
    event_calendar = summarize_event_days(event_days, tables["event_coefficients"])
    demand = indexes.join(event_calendar, ["hotel_id", "date_day"], "left").fillna(
        1.0, ["coefficient"]
    )

    bands = tables["price_bands"].filter(
        within("base_date", config.today, config.year_end)
    )
    room_types = filter_sellable_room_types(tables["room_types"]).selectExpr(
        "id AS room_type_id", "hotel_id"
    )
    rate_sheet = (
        select_valid_bands(bands)
        .join(room_types, "room_type_id")
        .join(materialize(demand), ["hotel_id", "date_day"])
        .withColumn("dynamic_price", event_price("price_index", "coefficient"))
        .selectExpr(
            "room_type_id",
            "date_day",
            "hotel_id",
            "price_index",
            "coefficient",
            "dynamic_price",
        )
    )
    return (
        FileTable(spark, f"{resolve_output_folder(spark, output)}/rate_sheet")
        .replace(rate_sheet)
        .read()
    )
