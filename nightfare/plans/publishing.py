"""Entry points for the nightly pricing pipeline, from input loading through publishing."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.functions.dates import timestamp_ntz_literal, within
from nightfare.operators.history import max_version
from nightfare.operators.scope import scope_to_targets
from nightfare.operators.serving import HOTEL_NIGHT_KEY, known_hotels, order_by_date
from nightfare.operators.skew import mark_days
from nightfare.plans.pricing import dynamic_prices
from nightfare.plans.run import PricingRun, fetch
from nightfare.plans.stores import (
    with_stored_history,
    history_table,
    pending_records,
    serving_table,
    open_price_history,
)
from nightfare.session import materialize, resolve_output_folder, run_concurrently
from nightfare.sources.catalog import Source, Sources, open_sources
from nightfare.sources.database import Database, DatabaseTable
from nightfare.sources.delimited import PriceReport
from nightfare.sources.id_ranges import IdRanges, prefilter_by_hotel_ids
from nightfare.sources.schemas import PRICED_COLUMNS
from nightfare.sources.table import FileTable


def fetch_pricing_inputs(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    hotel_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Validate the sources and return input row counts and date ranges per priced hotel."""
    inputs = fetch(spark, source, config, hotel_ids)
    performance_stats = inputs.performance.rows.groupBy("hotel_id").agg(
        *aliased_exprs(
            performance="count(*)",
            first="min(considered_date)",
            last="max(considered_date)",
        )
    )
    pace_counts = inputs.pace.groupBy("hotel_id").agg(*aliased_exprs(pace="count(*)"))
    adjusted_counts = inputs.adjusted_prices.groupBy("hotel_id").agg(
        *aliased_exprs(adjusted="count(*)")
    )
    return (
        inputs.hotels.selectExpr("id AS hotel_id")
        .join(performance_stats, "hotel_id", "left")
        .join(pace_counts, "hotel_id", "left")
        .join(adjusted_counts, "hotel_id", "left")
        .selectExpr(
            "hotel_id",
            "coalesce(performance, 0) AS performance_rows",
            "coalesce(pace, 0) AS pace_rows",
            "coalesce(adjusted, 0) AS adjusted_rows",
            "first AS first_date",
            "last AS last_date",
        )
        .withColumn("max_version", F.lit(inputs.max_version).cast("bigint"))
    )


def export_price_report(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the CSV price report with newly computed prices and return its contents."""
    prices = materialize(dynamic_prices(spark, source, config))
    report = PriceReport(spark, resolve_output_folder(spark, output))
    report.replace(order_by_date(prices))
    return report.read()


def pricing_run(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
    hotel_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Compute prices, write the report and return the serving rows without publishing them."""
    run = PricingRun(spark, source, config, hotel_ids)
    run.write_report(PriceReport(spark, resolve_output_folder(spark, output)))
    return run.serving_copy


def update_or_append_state(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Write only the serving table, updating existing hotels and appending new ones, and return it."""
    tables = open_sources(spark, source)
    serving = serving_table(spark, tables, resolve_output_folder(spark, output))
    PricingRun(spark, tables, config).write_serving_table(serving)
    return serving.read()


def upsert_state(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Upsert a run into the serving table, including new dates for existing hotels.

    Returns the table with an ``action`` per row: ``updated``, ``inserted`` or ``kept``.
    """
    tables = open_sources(spark, source)
    serving = serving_table(spark, tables, resolve_output_folder(spark, output))
    run = PricingRun(spark, tables, replace(config, insert_missing_dates=True))
    run.write_serving_table(serving)

    flagged_rows = (
        serving.read()
        .transform(mark_days, run.serving_copy, HOTEL_NIGHT_KEY, "is_merged")
        .transform(
            mark_days,
            serving.read_before(config.run_label),
            HOTEL_NIGHT_KEY,
            "was_served",
        )
    )
    action_expr = "if(is_merged, if(was_served, 'updated', 'inserted'), 'kept')"
    return flagged_rows.selectExpr(*PRICED_COLUMNS, f"{action_expr} AS action")


def append_price_history(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Write only the price history, appending one new version, and return that version's rows."""
    tables = open_sources(spark, source)
    history = history_table(spark, tables, resolve_output_folder(spark, output))
    PricingRun(spark, with_stored_history(tables, history), config).append_version(
        history
    )
    return history.read_back(config.run_label)


def publish(
    spark: SparkSession,
    tables: Sources,
    folder: str,
    config: RunConfig,
    hotel_ids: Sequence[int] | None = None,
) -> None:
    """Start or resume the nightly run, writing to an output folder."""
    history = open_price_history(spark, folder)
    run = PricingRun(spark, with_stored_history(tables, history), config, hotel_ids)
    tasks = [
        partial(open_table, spark, tables, folder)
        for open_table in (serving_table, history_table)
    ]
    if not history.exists():
        # On the first run, compute prices from the sources concurrently with the initial copy.
        tasks.insert(0, lambda: run.prices)
    *_, serving, history = run_concurrently(spark, *tasks)
    run.publish(
        PriceReport(spark, folder), serving, history, pending_records(spark, folder)
    )


def publish_prices(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
    hotel_ids: Sequence[int] | None = None,
) -> DataFrame:
    """The whole nightly run. Returns control totals per hotel, from the written tables."""
    tables = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    publish(spark, tables, folder, config, hotel_ids)
    serving = serving_table(spark, tables, folder)
    history = history_table(spark, tables, folder)
    version_rows = history.read_back(config.run_label)
    if hotel_ids is None:
        state_before = serving.read_before(config.run_label)
        state_after = serving.read()
    else:
        hotels = version_rows.select("hotel_id")
        state_before = prefilter_by_hotel_ids(
            serving.read_before(config.run_label, near=hotels), hotel_ids
        )
        state_after = prefilter_by_hotel_ids(serving.read_near(hotels), hotel_ids)
    return _compute_control_totals(
        known_hotels(state_before), state_after, version_rows
    )


def publish_to_database(
    spark: SparkSession,
    database: Database,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
    hotel_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Like `publish_prices`, but read from a database and write both tables back to it.

    Date and hotel filters are pushed down to the database, and each table is written in a single
    transaction. ``output`` stores the report and a snapshot of the previously served hotels, which
    a restarted run could not recover from the database.
    """
    folder = resolve_output_folder(spark, output)
    label = config.run_label
    serving = DatabaseTable(database, "pricing_state")
    history = DatabaseTable(database, "price_history")
    state = prefilter_by_hotel_ids(serving.read(), hotel_ids)
    existing_hotels = FileTable(spark, f"{folder}/known_hotels").replace(
        known_hotels(state), label
    )
    run = PricingRun(
        spark, get_run_sources(database, config, hotel_ids).copied(), config, hotel_ids
    )
    run.publish(PriceReport(spark, folder), serving, history)

    upcoming_rows = prefilter_by_hotel_ids(
        database.read("price_history", config.today, config.year_end), hotel_ids
    )
    run_rows = materialize(
        upcoming_rows.filter(
            F.col("created_date") == timestamp_ntz_literal(config.run_time)
        )
    )
    version_rows = run_rows.filter(
        F.col("version") == max_version(run_rows).first().max_version
    )
    state = prefilter_by_hotel_ids(serving.read(), hotel_ids)
    return materialize(
        _compute_control_totals(
            existing_hotels.read_written(label), state, version_rows
        )
    )


def get_run_sources(
    database: Database, config: RunConfig, hotel_ids: Sequence[int] | None
) -> Sources:
    """Return the database tables with pushdown predicates that retain every row the run needs.

    Each table is queried with a bounded set of `IdRanges`, regardless of the number of ``hotel_ids``.
    """
    last_year_start = date(config.year - 1, 1, 1)
    date_bounds = {
        "snapshots": [last_year_start],
        "price_bands": [last_year_start],
        "price_history": [config.today, config.year_end],
    }
    id_filters: dict[str, dict[str, IdRanges]] = {}
    tables = Sources(
        lambda name: database.read(
            name, *date_bounds.get(name, ()), **id_filters.get(name, {})
        )
    )

    if hotel_ids is not None:
        # Order matters: each table's ID ranges are derived from the tables opened before it.
        hotel_ranges = IdRanges.covering(hotel_ids)
        id_filters["hotels"] = {"id": hotel_ranges}
        id_filters["price_history"] = id_filters["special_events"] = {
            "hotel_id": hotel_ranges
        }
        hotels = tables.for_hotels(hotel_ids)["hotels"]
        id_filters["snapshots"] = {
            "company_id": IdRanges.covering_column(hotels, "company_id")
        }
        priced_room_type_ranges = IdRanges.covering_column(hotels, "room_type_id")
        id_filters["room_types"] = {
            "hotel_id": hotel_ranges,
            "id": priced_room_type_ranges,
        }
        hotel_room_types = scope_to_targets(tables["room_types"], hotels, "hotel_id")
        room_type_ids = hotel_room_types.select("id").union(
            hotels.select("room_type_id")
        )
        id_filters["price_bands"] = {
            "room_type_id": IdRanges.covering_column(room_type_ids, "id")
        }
        tables = tables.replace(hotels=hotels)

    def query_max_version() -> DataFrame:
        max_version_col = F.lit(database.highest("price_history", "version")).cast(
            "bigint"
        )
        return (
            tables["hotels"]
            .sparkSession.range(1)
            .select(max_version_col.alias("max_version"))
        )

    return tables.with_max_version(query_max_version)


def consecutive_runs(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
    days: int = 2,
) -> DataFrame:
    """Publish consecutive days, as in a backfill. Each run serves the previous run's stored prices.

    Returns the serving rows from the first day onward, with the final maximum history version.
    """
    tables = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    for day_offset in range(days):
        publish(
            spark,
            tables,
            folder,
            replace(config, today=config.today + timedelta(days=day_offset)),
        )
    (max_version_row,) = (
        with_stored_history(tables, open_price_history(spark, folder))
        .max_version()
        .collect()
    )
    return (
        serving_table(spark, tables, folder)
        .read()
        .filter(all_not_null("hotel_id") & within("considered_date", config.today))
        .select(
            *HOTEL_NIGHT_KEY,
            "days_prior",
            "cf_occ_previous_week",
            "price_index",
            "dynamic_price",
        )
        .withColumn("last_version", F.lit(max_version_row.max_version).cast("bigint"))
    )


def run_publish_recovery_drill(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Simulate a failure between the serving and history writes, then retry the run twice.

    Returns row counts and index totals for both tables, which must match an uninterrupted run.
    """
    tables = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    serving = serving_table(spark, tables, folder)
    history = history_table(spark, tables, folder)
    interrupted_run = PricingRun(spark, with_stored_history(tables, history), config)
    interrupted_run.write_report(PriceReport(spark, folder))
    interrupted_run.set_records_aside(pending_records(spark, folder))
    interrupted_run.write_serving_table(serving)
    publish(spark, tables, folder, config)
    publish(spark, tables, folder, config)

    columns = ("hotel_id", "price_index")
    serving_rows = serving.read().selectExpr("'pricing_state' AS table_name", *columns)
    history_rows = history.read().selectExpr(
        "'price_history' AS table_name", *columns, "version"
    )
    return (
        history_rows.unionByName(serving_rows, allowMissingColumns=True)
        .filter(all_not_null("hotel_id"))
        .groupBy("table_name", "hotel_id")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                indexed_rows="count(price_index)",
                index_total="sum(price_index)",
                max_version="max(version)",
            )
        )
    )


def _compute_control_totals(
    existing_hotels: DataFrame, state: DataFrame, version_rows: DataFrame
) -> DataFrame:
    """Return the write action and the serving and history totals for each hotel in the new version."""
    serving_aggs = aliased_exprs(
        state_rows="count(*)",
        served_prices="count(dynamic_price)",
        served_total="sum(dynamic_price)",
    )
    history_aggs = aliased_exprs(
        version="max(version)", history_rows="count(*)", index_total="sum(price_index)"
    )
    return (
        existing_hotels.withColumn("action", F.lit("update"))
        .join(state.groupBy("hotel_id").agg(*serving_aggs), "hotel_id", "right")
        .fillna("append", ["action"])
        .join(version_rows.groupBy("hotel_id").agg(*history_aggs), "hotel_id")
    )
