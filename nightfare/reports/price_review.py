"""Reports for reviewing today's prices before they are published."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.functions.dates import trunc_to_month, within
from nightfare.functions.pricing import asked_price, relative_change
from nightfare.operators.features import with_feature_ranges
from nightfare.operators.pricing import build_index_factors
from nightfare.operators.serving import (
    HOTEL_NIGHT_KEY,
    known_hotels,
    overlay_by_row_number,
    overlay_stored_prices,
)
from nightfare.plans.extracts import daily_performance, holiday_adjusted_prices
from nightfare.plans.pricing import dynamic_prices, pricing_features
from nightfare.sources.catalog import Source, Sources, open_sources


def price_uplift(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the relative difference between each computed price and its base price."""
    prices = dynamic_prices(spark, source, config)
    uplift = relative_change("dynamic_price", "base_price").alias("base_vs_dynamic")
    return prices.select(*HOTEL_NIGHT_KEY, "base_price", "dynamic_price", uplift)


def price_index_terms(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Break down each computed price index into one row per term, with the term's scaling range."""
    factors = {
        f"{term}_factor": factor for term, factor in build_index_factors(config).items()
    }
    stack_args = ", ".join(
        f"'{term}', double({term}), double({term}_min), double({term}_max), "
        f"double({term}_factor), {term}_factor * double({weight})"
        for term, weight in config.weights.items()
    )
    output_columns = "term, raw_value, range_min, range_max, factor, contribution"
    return (
        with_feature_ranges(pricing_features(spark, source, config), config.weights)
        .filter(within("considered_date", config.today))
        .withColumns(factors)
        .selectExpr(
            *HOTEL_NIGHT_KEY,
            f"stack({len(config.weights)}, {stack_args}) AS ({output_columns})",
        )
    )


def band_clamp_rates(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Measure how often, and by how much, a hotel's price bands clamp the demand-based price."""
    clamp_status = F.expr(
        "CASE WHEN asked IS NULL OR max_price <= 0 THEN 'unpriced' "
        "WHEN asked > max_price THEN 'ceiling' WHEN asked < min_price THEN 'floor' "
        "ELSE 'inside' END"
    )
    clamp_rate = F.expr(
        "try_divide(at_ceiling + at_floor, at_ceiling + at_floor + inside)"
    )
    return (
        dynamic_prices(spark, source, config)
        .withColumn("asked", asked_price("price_index"))
        .withColumn("place", clamp_status)
        .groupBy("hotel_id", trunc_to_month("considered_date").alias("stay_month"))
        .agg(
            *aliased_exprs(
                unpriced="count_if(place = 'unpriced')",
                at_ceiling="count_if(place = 'ceiling')",
                at_floor="count_if(place = 'floor')",
                inside="count_if(place = 'inside')",
                cut_off="sum(if(place = 'ceiling', asked - max_price, 0))",
                lifted="sum(if(place = 'floor', min_price - asked, 0))",
            )
        )
        .withColumn("clamp_rate", clamp_rate)
    )


def top_price_moves(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    per_hotel: int = 10,
) -> DataFrame:
    """Return each hotel's nights where the computed price differs most from the served price."""
    tables = open_sources(spark, source)

    def get_max_nightly_prices(df: DataFrame, output_column: str) -> DataFrame:
        upcoming = df.filter(within("considered_date", config.today))
        max_prices = upcoming.groupBy(*HOTEL_NIGHT_KEY).agg(
            F.max("dynamic_price").alias(output_column)
        )
        return max_prices.filter(f"{output_column} > 0")

    fresh_prices = get_max_nightly_prices(
        dynamic_prices(spark, tables, config), "fresh_price"
    )
    rank_window = Window.partitionBy("hotel_id").orderBy(
        F.abs("price_change").desc(), "considered_date"
    )
    return (
        fresh_prices.join(
            get_max_nightly_prices(tables["pricing_state"], "served_price"),
            list(HOTEL_NIGHT_KEY),
        )
        .filter("fresh_price != served_price")
        .withColumn("price_change", F.expr("fresh_price - served_price"))
        .withColumn("move_rank", F.row_number().over(rank_window))
        .filter(f"move_rank <= {per_hotel}")
        .select(
            "hotel_id",
            "move_rank",
            "considered_date",
            "served_price",
            "fresh_price",
            "price_change",
        )
    )


def _get_nights_to_price(
    spark: SparkSession, tables: Sources, config: RunConfig
) -> DataFrame:
    """Return the hotel and date of every row that a run would price, without computing prices."""
    performance = daily_performance(spark, tables.for_priced_hotels(), config)
    upcoming = performance.filter(
        within("considered_date", config.today, config.year_end)
    )
    return upcoming.select(*HOTEL_NIGHT_KEY)


def serving_state_drift(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Dry-run publishing to report what would change and which nights an update would drop."""
    tables = open_sources(spark, source)
    state_summary = (
        tables["pricing_state"]
        .filter(all_not_null("hotel_id") & within("considered_date", config.today))
        .groupBy(*HOTEL_NIGHT_KEY)
        .agg(*aliased_exprs(state_rows="count(*)", state_price="max(dynamic_price)"))
    )
    run_summary = (
        _get_nights_to_price(spark, tables, config)
        .groupBy(*HOTEL_NIGHT_KEY)
        .agg(*aliased_exprs(run_rows="count(*)"))
        .transform(
            overlay_stored_prices, holiday_adjusted_prices(spark, tables, config)
        )
        .withColumnRenamed("dynamic_price", "run_price")
    )
    existing_hotels = known_hotels(tables["pricing_state"]).withColumn(
        "is_known", F.lit(True)
    )
    status = (
        "CASE WHEN run_rows = 0 THEN 'stale' WHEN is_known IS NULL THEN 'new_hotel' "
        "WHEN state_rows = 0 THEN 'dropped' WHEN state_price <=> run_price THEN 'same' "
        "ELSE 'changed' END AS status"
    )
    return (
        state_summary.join(run_summary, list(HOTEL_NIGHT_KEY), "full")
        .join(existing_hotels, "hotel_id", "left")
        .fillna(0, ["state_rows", "run_rows"])
        .selectExpr(
            *HOTEL_NIGHT_KEY,
            "state_rows",
            "run_rows",
            "state_price",
            "run_price",
            status,
        )
    )


def overlay_by_position(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Flag stored prices that would be assigned to the wrong date if joined by row position."""
    tables = open_sources(spark, source)
    adjusted_prices = holiday_adjusted_prices(spark, tables, config)
    overlaid = overlay_by_row_number(
        _get_nights_to_price(spark, tables, config), adjusted_prices, ties=()
    )
    return overlaid.selectExpr(
        "hotel_id",
        "int(row_no) AS row_no",
        "considered_date",
        "source_date",
        "price_index",
        "dynamic_price",
        "source_date <=> considered_date AS aligned",
    )
