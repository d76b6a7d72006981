"""Input extracts for a pricing run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.dates import in_years, lead_days, within
from nightfare.functions.pricing import PRICE_BAND_COLUMNS, event_price
from nightfare.operators.bands import (
    attach_master_bands,
    attach_room_bands,
    join_pace_to_price_dates,
    get_price_dates,
    get_priced_room_bands,
    get_sized_master_bands,
)
from nightfare.operators.bookings import (
    build_billable_nights,
    compute_booking_facts,
    compute_nightly_kpis,
    explode_stay_nights,
    sum_facts_by_night,
)
from nightfare.operators.events import (
    attach_events,
    daily_holiday_power,
    explode_event_days,
    get_event_multipliers,
    holiday_peak,
    filter_imported_events,
)
from nightfare.operators.history import PRICE_KEY, get_sized_latest_price_records
from nightfare.operators.scope import attach_hotel
from nightfare.operators.serving import HOTEL_NIGHT_KEY
from nightfare.operators.skew import (
    SizedGroups,
    keep_latest,
    get_latest_by_rank,
    stage_latest_candidates,
    prepare_for_ranking,
)
from nightfare.operators.snapshots import (
    COMPANY_NIGHT_KEY,
    MEASURES,
    build_company_days,
    filter_hotel_level_snapshots,
    snapshot_occupancy,
    with_ratios,
)
from nightfare.session import run_concurrently
from nightfare.sources.catalog import Source, Sources, open_sources

BOOKING_TABLES = ("bookings", "booking_prices", "booking_room_types", "room_types")

_STORED_METRICS = ("previous_week_occupancy", "current_occupancy", "adr", "price_index")


def daily_performance(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each hotel's latest nightly metrics for this year and last, with bands and holidays.

    A night has multiple rows if its latest snapshots tie or its master rooms have different bands.
    """
    tables = open_sources(spark, source)

    def get_sorted_metrics() -> SizedGroups:
        latest = _get_latest_by_hotel(tables, config)
        metrics = _select_metrics(latest)
        if latest.known_to_fit:
            # The window already sorts by the join key, so sort-merge is cheaper than a broadcast.
            metrics = metrics.hint("merge")
        return SizedGroups(metrics, HOTEL_NIGHT_KEY, latest.at_most)

    metrics, bands, holidays, *_ = run_concurrently(
        spark,
        get_sorted_metrics,
        lambda: get_year_window_bands(tables, config),
        lambda: get_holiday_powers(tables, config),
        lambda: tables["room_types"],
        lambda: tables.portfolio.size,
    )
    return with_pricing_context(metrics, bands, holidays, config)


def get_latest_metrics(tables: Sources, config: RunConfig) -> DataFrame:
    """Return the latest snapshot metrics per hotel and night for this year and last."""
    return _select_metrics(_get_latest_by_hotel(tables, config))


def _get_latest_by_hotel(tables: Sources, config: RunConfig) -> SizedGroups:
    """Select the latest snapshots by hotel and night, so downstream joins reuse the shuffle.

    The snapshots are shuffled only once, unless there are very many ties or the hotels cannot be
    joined map-side. In those cases they are reduced by company first.
    """
    snapshots = filter_year_window(
        filter_hotel_level_snapshots(tables.sifted("snapshots")), config
    )
    snapshots = snapshots.selectExpr(*COMPANY_NIGHT_KEY, "created_date", *MEASURES)
    portfolio = tables.portfolio
    snapshots, max_ties = prepare_for_ranking(snapshots, COMPANY_NIGHT_KEY)
    if max_ties is None:
        candidates = stage_latest_candidates(snapshots, COMPANY_NIGHT_KEY)
        hotel_candidates = SizedGroups(
            attach_hotel(candidates.rows, portfolio),
            HOTEL_NIGHT_KEY,
            candidates.at_most,
        )
        return SizedGroups(
            keep_latest(hotel_candidates), HOTEL_NIGHT_KEY, hotel_candidates.at_most
        )
    if portfolio.joins_in_place:
        latest = get_latest_by_rank(attach_hotel(snapshots, portfolio), HOTEL_NIGHT_KEY)
    else:
        latest = attach_hotel(
            get_latest_by_rank(snapshots, COMPANY_NIGHT_KEY), portfolio
        )
    return SizedGroups(latest, HOTEL_NIGHT_KEY, max_ties)


def _select_metrics(latest: SizedGroups) -> DataFrame:
    return with_ratios(latest.rows.selectExpr(*HOTEL_NIGHT_KEY, *MEASURES))


def filter_year_window(df: DataFrame, config: RunConfig) -> DataFrame:
    """Filter to the nights used for pricing: those of this year and last."""
    return df.filter(in_years("considered_date", config.year - 1, config.year))


def get_year_window_bands(tables: Sources, config: RunConfig) -> SizedGroups:
    """Return the master-room bands for the date range of `filter_year_window`."""
    bands = tables["price_bands"].filter(
        in_years("base_date", config.year - 1, config.year)
    )
    return get_sized_master_bands(bands, tables["room_types"])


def get_holiday_powers(tables: Sources, config: RunConfig) -> DataFrame:
    """Return ``holiday_power`` per hotel for the days of this year that have one."""
    compute_holiday_power = (
        daily_holiday_power if config.daily_holiday_power else holiday_peak
    )
    events = filter_imported_events(tables["special_events"])
    return compute_holiday_power(events, config.year_start, config.year_end)


def with_pricing_context(
    nights: DataFrame | SizedGroups,
    bands: SizedGroups,
    holidays: DataFrame,
    config: RunConfig,
) -> DataFrame:
    """Add the signed lead time ``days_prior``, the master-room band and ``holiday_power``."""
    return (
        attach_master_bands(nights, bands)
        .withColumn("days_prior", lead_days("considered_date", F.lit(config.today)))
        .selectExpr(f"* EXCEPT ({', '.join(PRICE_BAND_COLUMNS)})", *PRICE_BAND_COLUMNS)
        .transform(attach_events, holidays, "considered_date")
    )


def occupancy_pace(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return occupancy as of today and as of last week for each upcoming night with a band."""
    tables = open_sources(spark, source)
    upcoming = filter_hotel_level_snapshots(tables.sifted("snapshots")).filter(
        within("considered_date", config.today)
    )
    dates = get_price_dates(tables["hotels"], tables["price_bands"], config.today)
    return join_pace_to_price_dates(
        SizedGroups(dates, COMPANY_NIGHT_KEY, tables.portfolio.largest_company),
        snapshot_occupancy(upcoming, F.lit(config.today), config.pace_lag_days),
    )


def holiday_adjusted_prices(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Reprice each remaining night from its latest stored index and the current bands and events.

    A night has one row per distinct combination of stored record, band and event multiplier.
    """
    return (
        reprice_records(open_sources(spark, source), config)
        .selectExpr(
            "hotel_id",
            "room_type_id AS room_type",
            "date_day",
            "previous_week_occupancy",
            "current_occupancy",
            "hse",
            "adr",
            "price_index",
            "dynamic_price",
        )
        .distinct()
    )


def filter_forward_horizon(history: DataFrame, config: RunConfig) -> DataFrame:
    """Filter price records to the nights from today to the end of the year."""
    return history.filter(within("date_day", config.today, config.year_end))


def get_records_with_bands(tables: Sources, config: RunConfig) -> DataFrame:
    """Join the latest stored metrics of each hotel's priced room type to that night's bands."""

    def get_latest_records() -> SizedGroups:
        upcoming = filter_forward_horizon(tables.sifted("price_history"), config)
        upcoming = upcoming.selectExpr(
            *PRICE_KEY, "created_date", "version", *_STORED_METRICS
        )
        return get_sized_latest_price_records(
            portfolio.sift(upcoming, "hotel_id", "room_type_id")
        ).thinned(
            lambda latest: latest.selectExpr(*PRICE_KEY, *_STORED_METRICS).distinct()
        )

    def get_upcoming_bands() -> SizedGroups:
        upcoming = tables["price_bands"].filter(
            within("base_date", config.today, config.year_end)
        )
        return get_priced_room_bands(upcoming, tables["hotels"], tables["room_types"])

    portfolio = tables.for_priced_hotels().portfolio
    steps = (
        get_latest_records,
        get_upcoming_bands,
        lambda: portfolio.size,
        lambda: tables["room_types"],
    )
    records, bands, *_ = run_concurrently(portfolio.hotels.sparkSession, *steps)
    return attach_room_bands(records, bands)


def get_upcoming_multipliers(tables: Sources, config: RunConfig) -> DataFrame:
    """Return the event multipliers for the nights from today to the end of the year."""
    event_days = explode_event_days(
        filter_imported_events(tables["special_events"]), config.today, config.year_end
    )
    return get_event_multipliers(event_days, tables["event_coefficients"])


def reprice_records(tables: Sources, config: RunConfig) -> DataFrame:
    """Price each row of `get_records_with_bands` with each of its night's event multipliers."""
    records, multipliers = run_concurrently(
        tables["hotels"].sparkSession,
        lambda: get_records_with_bands(tables, config),
        lambda: get_upcoming_multipliers(tables, config),
    )
    enriched = attach_events(records, multipliers, "date_day")
    return enriched.withColumn(
        "dynamic_price", event_price("price_index", "coefficient")
    )


def stay_night_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute nightly occupancy, rate and revenue from bookings, for hotels without snapshots.

    Every combination of a booking's guests, offers, charges and room types counts as one room.
    """
    tables = open_sources(spark, source)
    return compute_nightly_kpis(get_nightly_fact_sums(tables), tables["room_types"])


def get_nightly_fact_sums(tables: Sources) -> DataFrame:
    """Return the unrounded sums of all booking facts per hotel and night."""
    facts = compute_booking_facts(*(tables[table] for table in BOOKING_TABLES))
    return sum_facts_by_night(explode_stay_nights(facts, "considered_date"))


def get_booked_nights(tables: Sources) -> DataFrame:
    """Return the billable nights of all bookings, each with its booking timestamp."""
    return build_billable_nights(*(tables[table] for table in BOOKING_TABLES))


def get_reported_days(
    tables: Sources, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return one current record per company and night from ``first`` through ``last``."""
    return build_company_days(
        tables["snapshots"].filter(within("considered_date", first, last))
    )


def get_achieved_rates(tables: Sources, first: date, last: date) -> DataFrame:
    """Return the last reported average daily rate (``adr``) per hotel and night, if positive."""
    snapshots = tables.sifted("snapshots").filter(
        within("considered_date", first, last)
    )
    company_days = build_company_days(snapshots).filter("adr > 0")
    return attach_hotel(
        company_days.select(*COMPANY_NIGHT_KEY, "adr"), tables.portfolio
    )
