"""Booking reports. Room counts are physical rooms, regardless of the number of guests or charges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null, quantiles
from nightfare.functions.dates import lead_days, trunc_to_month, with_each_day, within
from nightfare.functions.pricing import event_price
from nightfare.operators.bands import select_valid_bands
from nightfare.operators.bookings import COMPLIMENTARY, attach_capacity, is_canceled
from nightfare.operators.history import get_index_points
from nightfare.operators.scope import attach_hotel, scope_to_targets
from nightfare.operators.skew import join_summary, with_running_total
from nightfare.operators.timelines import join_as_of
from nightfare.plans.extracts import get_booked_nights, get_reported_days
from nightfare.session import materialize
from nightfare.sources.catalog import Source, Sources, open_sources


def get_room_nights(tables: Sources) -> DataFrame:
    """Return booked nights that occupy at least one room, with the ``paid_rate`` per room."""
    nights = get_booked_nights(tables).filter("room_count > 0")
    return nights.withColumn("paid_rate", F.try_divide("revenue", "room_count"))


def room_night_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute room and revenue KPIs for every date from a hotel's first booked night to its last."""
    tables = open_sources(spark, source)
    agg_exprs = {
        "booking_count": "count(*)",
        "rooms_sold": "sum(room_count)",
        "revenue": "coalesce(sum(revenue), 0)",
    }
    # Fill date gaps by exploding each booked night up to the day before the hotel's next one.
    next_booked_night = F.lead("night").over(
        Window.partitionBy("hotel_id").orderBy("night")
    )
    return (
        get_room_nights(tables)
        .groupBy("hotel_id", *aliased_exprs(night="stay_date"))
        .agg(*aliased_exprs(**agg_exprs))
        .withColumn("until", F.coalesce(F.date_sub(next_booked_night, 1), "night"))
        .transform(attach_capacity, tables["room_types"])
        .transform(with_each_day, "stay_date", F.col("night"), F.col("until"))
        .withColumns(
            {name: F.expr(f"if(stay_date = night, {name}, 0)") for name in agg_exprs}
        )
        .selectExpr(
            "hotel_id",
            "stay_date",
            *agg_exprs,
            "capacity",
            "try_divide(rooms_sold, capacity) AS occupancy",
            "try_divide(revenue, rooms_sold) AS adr",
            "try_divide(revenue, capacity) AS revpar",
        )
    )


def booking_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize cancellations, complimentary stays, stay length and lead time by hotel and arrival month.

    The median is exact: Spark keeps one count per distinct lead time, and lead times are whole days.
    """
    bookings = open_sources(spark, source)["bookings"]
    return (
        bookings.filter("hotel_id IS NOT NULL AND arrival_date <= departure_date")
        .withColumns(
            {
                "stands": ~is_canceled(),
                "is_free": F.array_contains("special_offers", COMPLIMENTARY),
                "nights": F.datediff("departure_date", "arrival_date"),
                "lead": lead_days("arrival_date", "created_date"),
            }
        )
        .groupBy("hotel_id", trunc_to_month("arrival_date").alias("arrival_month"))
        .agg(
            *aliased_exprs(
                booking_count="count(*)",
                canceled="count_if(NOT stands)",
                cancel_rate="count_if(NOT stands) / count(*)",
                complimentary="count_if(stands AND is_free)",
                same_day="count_if(stands AND nights = 0)",
                mean_nights="avg(if(stands, nights, NULL))",
                median_lead_days="median(if(stands, lead, NULL))",
            )
        )
    )


def overbooked_room_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return overbooked nights per room type, with the first booking that exceeded capacity."""
    tables = open_sources(spark, source)
    room_night_key = ("room_type_id", "stay_date")
    room_nights = materialize(
        get_room_nights(tables).selectExpr(
            *room_night_key, "booking_id", "room_count", "created_date"
        )
    )
    capacities = tables["room_types"].selectExpr(
        "id AS room_type_id", "hotel_id", "capacity"
    )
    overbooked = (
        room_nights.groupBy(*room_night_key)
        .agg(*aliased_exprs(rooms_booked="sum(room_count)"))
        .join(capacities, "room_type_id")
        .filter("rooms_booked > capacity")
    )
    booking_order = [
        F.isnull("created_date"),
        F.col("created_date"),
        F.col("booking_id"),
    ]
    return (
        join_summary(room_nights, overbooked, room_night_key)
        .transform(
            with_running_total,
            room_night_key,
            booking_order,
            F.col("room_count"),
            "taken",
        )
        .filter("taken > capacity AND taken - room_count <= greatest(capacity, 0)")
        .selectExpr(
            *room_night_key,
            "hotel_id",
            "capacity",
            "rooms_booked",
            "rooms_booked - capacity AS excess",
            "booking_id AS first_excess_booking",
        )
    )


def reconcile_bookings_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile booked rooms and revenue against the reported snapshots, per hotel and month."""
    tables = open_sources(spark, source)
    reported_days = (
        attach_hotel(get_reported_days(tables), tables.portfolio)
        .filter(all_not_null("no_rooms", "net_room_revenue"))
        .selectExpr(
            "hotel_id", "considered_date AS stay_date", "no_rooms", "net_room_revenue"
        )
    )

    def sum_matched(value_expr: str) -> str:
        return f"sum(if(is_booked AND is_reported, {value_expr}, 0))"

    monthly_totals = (
        room_night_kpis(spark, tables)
        .join(reported_days, ["hotel_id", "stay_date"], "full")
        .withColumns(
            {
                "is_booked": all_not_null("rooms_sold"),
                "is_reported": all_not_null("no_rooms"),
            }
        )
        .groupBy("hotel_id", trunc_to_month("stay_date").alias("stay_month"))
        .agg(
            *aliased_exprs(
                matched_days="count_if(is_booked AND is_reported)",
                booking_only_days="count_if(NOT is_reported)",
                snapshot_only_days="count_if(NOT is_booked)",
                booked_rooms=sum_matched("rooms_sold"),
                reported_rooms=sum_matched("no_rooms"),
                room_gap=sum_matched("abs(rooms_sold - no_rooms)"),
                booked_revenue=sum_matched("revenue"),
                reported_revenue=sum_matched("net_room_revenue"),
            )
        )
    )
    hotel_window = Window.partitionBy("hotel_id")
    has_bookings = F.expr("any(matched_days + booking_only_days > 0)").over(
        hotel_window
    )
    has_snapshots = F.expr("any(matched_days + snapshot_only_days > 0)").over(
        hotel_window
    )
    return (
        monthly_totals.withColumn("both", has_bookings & has_snapshots)
        .filter(F.col("both"))
        .drop("both")
    )


def booked_rate_vs_stored_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the rate paid for each booked night with the recommended price as of booking time."""
    tables = open_sources(spark, source)
    nights = get_room_nights(tables).filter(all_not_null("paid_rate"))
    index_points = (
        get_index_points(tables["price_history"])
        .transform(scope_to_targets, tables.portfolio, "hotel_id", "room_type_id")
        .withColumnRenamed("date_day", "stay_date")
    )
    bands = select_valid_bands(tables["price_bands"]).withColumnRenamed(
        "date_day", "stay_date"
    )
    return (
        nights.drop("room_count", "nights", "revenue")
        .transform(join_as_of, index_points, ["hotel_id", "stay_date"], "price_index")
        .transform(join_summary, bands, ["room_type_id", "stay_date"])
        .withColumn("recommended_price", event_price("price_index"))
        .selectExpr(
            "booking_id",
            "stay_date",
            "hotel_id",
            "paid_rate",
            "price_index",
            "recommended_price",
            "try_divide(paid_rate, recommended_price) AS paid_ratio",
        )
    )


def approx_band_suggestions(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    min_rates: int = 20,
) -> DataFrame:
    """Suggest a price band per room type and quarter from quantiles of historical paid rates."""
    return (
        get_room_nights(open_sources(spark, source))
        .filter(within("stay_date", last=config.yesterday))
        .filter("revenue >= 0.01")
        .groupBy("room_type_id", *aliased_exprs(quarter="quarter(stay_date)"))
        .agg(
            *aliased_exprs(rate_count="count(*)"),
            *quantiles("paid_rate", min_price=0.05, base_price=0.5, max_price=0.95),
        )
        .filter(f"rate_count >= {min_rates}")
    )
