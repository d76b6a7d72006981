"""Steps that transform raw bookings into nightly metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.functions.pricing import nightly_rate
from nightfare.operators import bookings
from nightfare.operators.serving import HOTEL_NIGHT_KEY
from nightfare.plans.extracts import (
    BOOKING_TABLES,
    get_nightly_fact_sums,
    stay_night_kpis,
)
from nightfare.sources.catalog import Source, open_sources


def bookings_that_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return billable bookings (not canceled, free or no-shows) with their paid offer count."""
    tables = open_sources(spark, source)
    sellable = bookings.aggregate_booked_room_types(
        tables["booking_room_types"], tables["room_types"]
    )
    return (
        bookings.filter_billable_bookings(tables["bookings"])
        .join(sellable, "booking_id", "left_semi")
        .select(
            "booking_id", "hotel_id", "arrival_date", "departure_date", "paid_offers"
        )
    )


def booking_stay_nights(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per billable booking and stay night."""
    nights = bookings.explode_stay_nights(
        bookings_that_count(spark, source), "stay_date"
    )
    return nights.select("booking_id", "hotel_id", "stay_date")


def guest_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rate per room and night stayed for each guest of a billable booking."""
    tables = open_sources(spark, source)
    rate = nightly_rate("total_price", "room_count", "nights")
    details = bookings.aggregate_booking_details(
        *(tables[table] for table in BOOKING_TABLES[1:])
    )
    return (
        bookings.filter_billable_bookings(tables["bookings"])
        .join(details, "booking_id")
        .withColumn("nights", F.explode("guest_nights"))
        .select("booking_id", "total_price", "room_count", "nights", rate.alias("rate"))
    )


def facts_per_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the room count and total rate that each booking contributes per stay night."""
    tables = open_sources(spark, source)
    return bookings.compute_booking_facts(*(tables[table] for table in BOOKING_TABLES))


def totals_per_night(spark: SparkSession, source: Source) -> DataFrame:
    """Return booked rooms, mean rate and revenue per hotel and night."""
    return bookings.compute_nightly_totals(
        get_nightly_fact_sums(open_sources(spark, source))
    )


def hotel_capacities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of sellable rooms per hotel."""
    return bookings.compute_sellable_capacity(open_sources(spark, source)["room_types"])


def totals_with_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nightly totals joined with hotel capacity."""
    tables = open_sources(spark, source)
    return bookings.attach_capacity(
        totals_per_night(spark, tables), tables["room_types"]
    )


def booked_revpar(spark: SparkSession, source: Source) -> DataFrame:
    """Return nightly booked revenue per available room (RevPAR), with revenue and inventory."""
    kpis = stay_night_kpis(spark, source)
    return kpis.select(
        *HOTEL_NIGHT_KEY, "net_room_revenue", "inventory_rooms", "revpar"
    )
