"""Streaming jobs that produce exactly the same results as their batch counterparts.

Each job processes the files added to ``landing`` since the last call and returns its result table,
so it can be scheduled as often as needed. Without a landing folder, it replays the stored source
table. Results are independent of arrival order, batch boundaries and restarts. All other tables
are treated as static: changes to them only affect rows that a later micro-batch updates.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import all_not_null
from nightfare.functions.dates import week_start, within
from nightfare.operators.bands import get_price_dates
from nightfare.operators.bookings import (
    aggregate_booking_details,
    compute_facts_from_details,
    compute_nightly_kpis,
    explode_stay_nights,
    sum_facts_by_night,
)
from nightfare.operators.history import PRICE_KEY, drop_superseded_records
from nightfare.operators.serving import HOTEL_NIGHT_KEY, select_best_adjusted_price
from nightfare.operators.snapshots import (
    COMPANY_NIGHT_KEY,
    filter_hotel_level_snapshots,
    snapshot_occupancy,
)
from nightfare.plans.extracts import (
    BOOKING_TABLES,
    get_nightly_fact_sums,
    filter_forward_horizon,
    holiday_adjusted_prices,
)
from nightfare.reports.feed import feed_activity
from nightfare.reports.pace import sellout_alerts
from nightfare.reports.performance import hotel_days
from nightfare.session import materialize, empty_dataframe, stage_for_application
from nightfare.sources.catalog import Source
from nightfare.sources.table import FileTable, PartitionLayout
from nightfare.streaming.feed import Feed


def _open_result_table(feed: Feed, date_column: str) -> FileTable:
    """Open the job's table, partitioned by month so a batch rewrites only affected partitions."""
    return FileTable(
        feed.rows.sparkSession,
        f"{feed.folder}/table",
        PartitionLayout.by_month(date_column, "month"),
    )


def _upsert_by_precedence(
    feed: Feed,
    report: Callable[[SparkSession, Source], DataFrame],
    precedence: Sequence[str],
) -> DataFrame:
    """Upsert report rows, keeping the one ranked highest by ``precedence`` per hotel and night.

    The table is the only state: each micro-batch's report is merged into the affected partitions.
    """
    spark = feed.rows.sparkSession
    schema = report(spark, feed.sources).schema
    table = _open_result_table(feed, "considered_date").create_if_missing(schema)
    top_row = F.max_by(
        F.struct(*schema.names), F.struct(*map(F.expr, precedence))
    ).alias("best")

    def merge_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy(*HOTEL_NIGHT_KEY)
            .agg(top_row)
            .select("best.*")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            report(spark, feed.static.replace(snapshots=batch_df)), merge_rows, batch_id
        )

    feed.consume(filter_hotel_level_snapshots(feed.rows), write_batch)
    return table.read()


def stream_hotel_days(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain the latest metrics per hotel and night as snapshots arrive."""
    feed = Feed(spark, source, "snapshots", "hotel_days", output, landing)
    tiebreakers = (
        "occupancy",
        "net_room_revenue",
        "no_rooms",
        "inventory_rooms",
        "adr",
    )
    return _upsert_by_precedence(feed, hotel_days, ("created_date", *tiebreakers))


def stream_sellout_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Emit one alert per hotel and night when a snapshot first shows it nearly sold out early."""
    feed = Feed(spark, source, "snapshots", "sellout_alerts", output, landing)
    earliest_first = "TIMESTAMP_NTZ '2000-01-01' - alerted_at"
    return _upsert_by_precedence(feed, sellout_alerts, (earliest_first, "occupancy"))


def stream_stay_night_kpis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Update nightly occupancy, rate and revenue, processing each new booking exactly once.

    The table stores unrounded sums that each micro-batch increments. Charges and room types are
    aggregated to one row per booking once per call and reused across micro-batches.
    """
    feed = Feed(spark, source, "bookings", "stay_night_kpis", output, landing)
    table = _open_result_table(feed, "considered_date")
    table.create_if_missing(get_nightly_fact_sums(feed.sources).schema)

    @cache
    def get_booking_details() -> DataFrame:
        return stage_for_application(
            aggregate_booking_details(
                *(feed.static[name] for name in BOOKING_TABLES[1:])
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = batch_df.agg(F.min("id"), F.max("id")).first()
        details_df = get_booking_details().filter(
            F.col("booking_id").between(min_id, max_id)
        )
        sums_df = sum_facts_by_night(
            explode_stay_nights(
                compute_facts_from_details(batch_df, details_df), "considered_date"
            )
        )
        table.merge(
            sums_df,
            lambda existing_df, new_df: sum_facts_by_night(
                existing_df.unionByName(new_df)
            ),
            batch_id,
        )

    feed.consume(feed.rows.drop("remark"), write_batch)
    return compute_nightly_kpis(table.read(), feed.static["room_types"])


def stream_occupancy_pace(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain occupancy for each upcoming night as of today and as of last week.

    The cutoffs are part of the streaming state, so each business date has its own table.
    """
    feed = Feed(
        spark, source, "snapshots", f"occupancy_pace/{config.today}", output, landing
    )
    hotels = feed.static["hotels"]
    bands = feed.static["price_bands"]
    dates = materialize(get_price_dates(hotels, bands, config.today))
    key_exprs = ("hotel_id", "considered_date AS date_day")
    rate_columns = ("occupancy_rates", "occupancy_rates_past")

    table = _open_result_table(feed, "date_day")
    if not table.exists():
        table.replace(
            dates.selectExpr(
                *key_exprs, *(f"double(NULL) AS {column}" for column in rate_columns)
            )
        )

    upcoming_df = filter_hotel_level_snapshots(feed.rows).filter(
        within("considered_date", config.today)
    )
    occupancy = snapshot_occupancy(
        upcoming_df, F.lit(config.today), config.pace_lag_days
    )
    updates = occupancy.join(dates, list(COMPANY_NIGHT_KEY)).selectExpr(
        *key_exprs, *rate_columns
    )
    feed.consume(
        updates, lambda batch_df, _: table.upsert(batch_df, ("hotel_id", "date_day"))
    )
    return table.read()


def stream_feed_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Monitor weekly volume, duplicate rows and late arrivals in each company's feed.

    Detecting duplicates requires every row ever received, which is too large for streaming state.
    Rows are archived by week instead, and each micro-batch recomputes only the affected weeks.
    """
    feed = Feed(spark, source, "snapshots", "feed_activity", output, landing)
    key_columns = ("company_id", "week_start")
    valid_df = feed.rows.filter(all_not_null("company_id", "created_date"))
    archive_table = FileTable(
        spark, f"{feed.folder}/received", PartitionLayout.by_week("week_start")
    )
    table = _open_result_table(feed, "week_start")
    empty_sources = feed.static.replace(
        snapshots=empty_dataframe(spark, valid_df.schema)
    )
    table.create_if_missing(feed_activity(spark, empty_sources).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive_table.append(batch_df, batch_id)
        affected_keys = materialize(batch_df.select(*key_columns).distinct())
        affected_df = archive_table.read_near(affected_keys).join(
            affected_keys, list(key_columns), "left_semi"
        )
        table.upsert(
            feed_activity(spark, feed.static.replace(snapshots=affected_df)),
            key_columns,
        )

    feed.consume(
        valid_df.withColumn("week_start", week_start("created_date")), write_batch
    )
    return table.read()


def stream_adjusted_prices(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Serve one event-adjusted price per hotel and night as versions are appended to the history.

    Records that have not been superseded are stored in a second table, which each micro-batch
    uses to reprice the affected nights.
    """
    feed = Feed(
        spark,
        source,
        "price_history",
        f"adjusted_prices/{config.year}",
        output,
        landing,
    )
    key_columns = ("hotel_id", "date_day")
    valid_df = filter_forward_horizon(feed.rows, config).filter(
        all_not_null(*PRICE_KEY, "created_date")
    )
    records_table = FileTable(
        spark, f"{feed.folder}/records", PartitionLayout.by_month("date_day")
    )

    def compute_prices(records: DataFrame) -> DataFrame:
        tables = feed.static.replace(price_history=records)
        return select_best_adjusted_price(
            holiday_adjusted_prices(spark, tables, config)
        )

    records_table.create_if_missing(valid_df.schema)
    table = _open_result_table(feed, "date_day").create_if_missing(
        compute_prices(records_table.read()).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_table.merge(
            batch_df,
            lambda existing_df, new_df: drop_superseded_records(
                existing_df.unionByName(new_df)
            ),
            batch_id,
        )
        affected_keys = materialize(batch_df.select(*key_columns).distinct())
        affected_df = records_table.read_near(affected_keys).join(
            affected_keys, list(key_columns), "left_semi"
        )
        table.upsert(compute_prices(affected_df), key_columns)

    feed.consume(valid_df, write_batch)
    return table.read()
