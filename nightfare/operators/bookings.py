"""Nightly metrics computed from raw reservations.

Child rows (guests, offers, charges, room types) are aggregated to one row per booking before they
are joined, which avoids join fan-out for bookings with thousands of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.functions.columns import aliased_exprs
from nightfare.functions.dates import with_each_day
from nightfare.functions.pricing import nightly_rate
from nightfare.functions.rounding import round_half_up

# Non-revenue booking status, offer and room category. Values must match exactly.
CANCELED = "CANCELED"
COMPLIMENTARY = "Complimentary"
NO_SHOW = "no_show"


def is_canceled() -> Column:
    """Return whether a booking is canceled, treating a null status as not canceled."""
    return F.expr(f"status <=> '{CANCELED}'")


def filter_billable_bookings(bookings: DataFrame) -> DataFrame:
    """Keep uncanceled bookings with a hotel and a paid offer, adding a ``paid_offers`` count."""
    paid_offer_count = F.expr(
        f"array_size(filter(special_offers, offer -> offer != '{COMPLIMENTARY}'))"
    )
    return (
        bookings.withColumnRenamed("id", "booking_id")
        .filter(~is_canceled())
        .withColumn("paid_offers", paid_offer_count)
        .filter("hotel_id IS NOT NULL AND paid_offers > 0")
    )


def filter_sellable_room_types(room_types: DataFrame) -> DataFrame:
    """Drop no-show room types. Room types with a null category are kept."""
    return room_types.filter(f"category IS DISTINCT FROM '{NO_SHOW}'")


def compute_sellable_capacity(room_types: DataFrame) -> DataFrame:
    """Return the number of sellable rooms per hotel as ``capacity``."""
    hotel_room_types = filter_sellable_room_types(room_types).filter(
        "hotel_id IS NOT NULL"
    )
    return hotel_room_types.groupBy("hotel_id").agg(
        *aliased_exprs(capacity="sum(capacity)")
    )


def attach_capacity(nights: DataFrame, room_types: DataFrame) -> DataFrame:
    """Left join the sellable ``capacity`` onto ``nights``, which has one row per hotel and night."""
    return nights.join(compute_sellable_capacity(room_types), "hotel_id", "left")


def aggregate_booking_charges(prices: DataFrame) -> DataFrame:
    """Return the charge count, non-null price count and total price per booking."""
    return prices.groupBy(F.col("hotel_booking_id").alias("booking_id")).agg(
        *aliased_exprs(
            charges="count(*)",
            stated="count(total_price)",
            total_price="sum(total_price)",
        )
    )


def aggregate_booked_room_types(links: DataFrame, room_types: DataFrame) -> DataFrame:
    """Count each booking's ``links`` to sellable room types and take the lowest room type id."""
    sellable_ids = filter_sellable_room_types(room_types).selectExpr(
        "id AS room_type_id"
    )
    return (
        links.selectExpr(
            "hotel_booking_id AS booking_id",
            "hotel_booking_room_type_id AS room_type_id",
        )
        .join(sellable_ids, "room_type_id", "left_semi")
        .groupBy("booking_id")
        .agg(*aliased_exprs(links="count(*)", room_type_id="min(room_type_id)"))
    )


def explode_stay_nights(stays: DataFrame, night_column: str) -> DataFrame:
    """Explode stays to one row per night. Same-day stays yield one row, reversed dates none."""
    last_night = F.expr("greatest(arrival_date, date_sub(departure_date, 1))")
    valid_stays = stays.filter("arrival_date <= departure_date")
    return with_each_day(valid_stays, night_column, F.col("arrival_date"), last_night)


def compute_booking_facts(
    bookings: DataFrame, prices: DataFrame, links: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Compute fact totals per billable booking without materializing the individual facts.

    A fact is one combination of a guest, a paid offer, a charge and a sellable room type. ``facts``
    counts them, ``rated_facts`` counts those with a nightly rate, and ``rate_total`` sums the rates.
    """
    return compute_facts_from_details(
        bookings, aggregate_booking_details(prices, links, room_types)
    )


def aggregate_booking_details(
    prices: DataFrame, links: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Join the charge and room type aggregates, keeping only bookings that have both."""
    return aggregate_booking_charges(prices).join(
        aggregate_booked_room_types(links, room_types), "booking_id"
    )


def compute_facts_from_details(bookings: DataFrame, details: DataFrame) -> DataFrame:
    """Like `compute_booking_facts`, but takes the output of `aggregate_booking_details`."""
    guest_rates = F.aggregate(
        "guest_nights",
        F.lit(0.0),
        lambda acc, nights: acc + nightly_rate("total_price", "room_count", nights),
    )
    return (
        filter_billable_bookings(bookings)
        .withColumn("guests", F.array_size("guest_nights"))
        .filter("guests > 0")
        .join(details, "booking_id")
        .withColumn("guest_rates", guest_rates)
        .selectExpr(
            "booking_id",
            "hotel_id",
            "arrival_date",
            "departure_date",
            "links * paid_offers * guests * charges AS facts",
            "if(guest_rates IS NULL, 0, links * paid_offers * guests * stated) AS rated_facts",
            "links * paid_offers * guest_rates AS rate_total",
        )
    )


def sum_facts_by_night(nights: DataFrame) -> DataFrame:
    """Sum booking facts per hotel and night. The sums are additive and can be re-aggregated."""
    sum_exprs = aliased_exprs(
        facts="sum(facts)", rated_facts="sum(rated_facts)", rate_total="sum(rate_total)"
    )
    return nights.groupBy("hotel_id", "considered_date").agg(*sum_exprs)


def compute_nightly_totals(nightly_sums: DataFrame) -> DataFrame:
    """Derive rooms sold (one per fact), average rate and revenue from `sum_facts_by_night`."""
    return nightly_sums.select(
        "hotel_id",
        "considered_date",
        F.col("facts").alias("no_rooms"),
        round_half_up(F.try_divide("rate_total", "rated_facts")).alias(
            "cf_adr_by_room"
        ),
        round_half_up("rate_total").alias("net_room_revenue"),
    )


def compute_nightly_kpis(nightly_sums: DataFrame, room_types: DataFrame) -> DataFrame:
    """Return nightly totals with occupancy, RevPAR and capacity, matching the snapshot columns."""
    return attach_capacity(compute_nightly_totals(nightly_sums), room_types).select(
        "hotel_id",
        "considered_date",
        F.try_divide("no_rooms", "capacity").alias("cf_occ"),
        "no_rooms",
        "cf_adr_by_room",
        "net_room_revenue",
        round_half_up(F.try_divide("net_room_revenue", "capacity")).alias("revpar"),
        F.col("capacity").alias("inventory_rooms"),
    )


def build_billable_nights(
    bookings: DataFrame, prices: DataFrame, links: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Return one row per billable booking and night, with charges split evenly as ``revenue``."""
    stays = (
        filter_billable_bookings(bookings)
        .join(aggregate_booked_room_types(links, room_types), "booking_id")
        .join(aggregate_booking_charges(prices), "booking_id", "left")
        .withColumn(
            "nights", F.expr("greatest(datediff(departure_date, arrival_date), 1)")
        )
    )
    return explode_stay_nights(stays, "stay_date").selectExpr(
        "booking_id",
        "stay_date",
        "hotel_id",
        "room_type_id",
        "room_count",
        "nights",
        "total_price / nights AS revenue",
        "created_date",
    )
