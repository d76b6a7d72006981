"""Pipeline steps from price history to served prices, and previews of a run's writes."""

from pyspark.sql import DataFrame, SparkSession

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.dates import within
from nightfare.operators import history, serving
from nightfare.operators.scope import scope_to_targets
from nightfare.plans.extracts import (
    get_records_with_bands,
    filter_forward_horizon,
    get_latest_metrics,
    reprice_records,
)
from nightfare.plans.run import PricingRun
from nightfare.sources.catalog import Source, open_sources


def priced_room_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return price history records for each hotel's currently priced room type."""
    tables = open_sources(spark, source)
    return scope_to_targets(
        tables["price_history"], tables.portfolio, "hotel_id", "room_type_id"
    )


def forward_horizon_records(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return price history records for nights from today through the end of the year."""
    return filter_forward_horizon(open_sources(spark, source)["price_history"], config)


def valid_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return price history records that have the fields required for latest-record selection."""
    return history.filter_valid_price_records(
        open_sources(spark, source)["price_history"]
    )


def latest_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price history records with the latest valid timestamp for each night."""
    return history.get_latest_price_records(
        open_sources(spark, source)["price_history"]
    )


def records_with_bands(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the stored records that today's run reprices, joined to their nightly price bands."""
    return get_records_with_bands(open_sources(spark, source), config)


def event_price_breakdown(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each event-adjusted price with the index, band and coefficient used to compute it."""
    return reprice_records(open_sources(spark, source), config)


def adjusted_prices_as_records(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Cast event-adjusted prices to the price history schema for consumers of that table."""
    return history.cast_price_records(event_price_breakdown(spark, source, config))


def serving_copy(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return a run's candidate rows for the serving table without writing them."""
    return PricingRun(spark, source, config).serving_copy


def served_hotels(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the hotels that a run would update rather than append."""
    tables = open_sources(spark, source)
    metrics_df = get_latest_metrics(tables.for_priced_hotels(), config)
    incoming_df = (
        metrics_df.filter(within("considered_date", config.today))
        .select("hotel_id")
        .distinct()
    )
    return incoming_df.join(
        serving.known_hotels(tables["pricing_state"]), "hotel_id", "left_semi"
    )


def rows_to_update(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the serving rows that a run would overwrite, with their new values."""
    tables = open_sources(spark, source)
    return serving.get_updated_rows(
        tables["pricing_state"], serving_copy(spark, tables, config)
    )


def rows_to_append(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the rows that a run would append to the serving table."""
    tables = open_sources(spark, source)
    return serving.get_new_hotel_rows(
        tables["pricing_state"], serving_copy(spark, tables, config)
    )


def highest_version(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current maximum version, after which the next run would append."""
    return open_sources(spark, source).max_version()


def records_to_append(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the records that a run would append to the price history."""
    return PricingRun(spark, source, config).records
