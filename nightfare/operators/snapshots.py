"""Query the current or point-in-time booking state from the snapshot log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.functions.columns import (
    highest,
    aliased_exprs,
    all_not_null,
    value_as_of,
)
from nightfare.functions.pricing import revpar
from nightfare.operators.skew import get_latest_rows

COMPANY_NIGHT_KEY = ("company_id", "considered_date")
ROOM_TYPE_COLUMN = "hotel_booking_room_type_id"
MEASURES = (
    "net_room_revenue",
    "no_rooms",
    "inventory_rooms",
    "cf_occ",
    "cf_adr_by_room",
)

# Deduplication keeps the latest snapshot per night, breaking ties by the highest values in these columns.
TIE_BREAKERS = (
    "cf_occ",
    "net_room_revenue",
    "no_rooms",
    "inventory_rooms",
    "cf_adr_by_room",
)
PRECEDENCE = ("created_date", *TIE_BREAKERS)


def filter_keyed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a non-null company, night and creation timestamp."""
    return snapshots.filter(all_not_null(*COMPANY_NIGHT_KEY, "created_date"))


def filter_hotel_level_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep hotel-level snapshots (those without a room type) that have non-null keys."""
    return filter_keyed_snapshots(snapshots).filter(f"{ROOM_TYPE_COLUMN} IS NULL")


def filter_as_of(snapshots: DataFrame, as_of_date: date) -> DataFrame:
    """Keep snapshots created on or before ``as_of_date``."""
    return snapshots.filter(F.to_date("created_date") <= as_of_date)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each night's latest snapshots with non-null keys, including ties and duplicates."""
    return get_latest_rows(filter_keyed_snapshots(snapshots), COMPANY_NIGHT_KEY).rows


def get_latest_snapshots_as_of(
    snapshots: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return each night's latest snapshots as of each date, listing the matching dates in ``as_of``."""
    latest_exprs = [
        f"struct(DATE '{day}' AS day, "
        f"max(if(to_date(created_date) <= DATE '{day}', created_date, NULL)) AS created_date)"
        for day in sorted(set(as_of_dates))
    ]
    join_keys = [*COMPANY_NIGHT_KEY, "created_date"]
    latest_timestamps = (
        snapshots.groupBy(*COMPANY_NIGHT_KEY)
        .agg(*aliased_exprs(newest=f"array({', '.join(latest_exprs)})"))
        .withColumn("created_date", F.explode(F.array_distinct("newest.created_date")))
        .selectExpr(
            *join_keys,
            "filter(newest, n -> n.created_date = created_date).day AS as_of",
        )
    )
    return snapshots.select(*join_keys, *MEASURES).join(latest_timestamps, join_keys)


def deduplicate_snapshots(
    snapshots: DataFrame, keys: Sequence[str] = COMPANY_NIGHT_KEY
) -> DataFrame:
    """Return the single latest snapshot per key, breaking ties by `PRECEDENCE`."""
    latest = snapshots.groupBy(*keys).agg(highest(*PRECEDENCE).alias("winner"))
    return latest.selectExpr(
        *keys, *(f"winner.{name}" for name in ("created_date", *MEASURES))
    )


def with_ratios(snapshots: DataFrame) -> DataFrame:
    """Convert ``cf_occ`` from a percentage to a fraction, and add ``revpar``."""
    return snapshots.withColumns(
        {
            "cf_occ": F.expr("cf_occ / 100"),
            "revpar": revpar("net_room_revenue", "inventory_rooms"),
        }
    )


def build_company_days(snapshots: DataFrame) -> DataFrame:
    """Build one current record per company and night, with ``occupancy``, ``adr`` and ``revpar``.

    The date range bounds the row count per company, so each company safely fits in one task.
    """
    current = with_ratios(
        deduplicate_snapshots(filter_hotel_level_snapshots(snapshots))
    )
    return current.selectExpr(
        *COMPANY_NIGHT_KEY,
        "created_date",
        "net_room_revenue",
        "no_rooms",
        "inventory_rooms",
        "cf_occ AS occupancy",
        "cf_adr_by_room AS adr",
        "revpar",
    )


def snapshot_occupancy(
    snapshots: DataFrame,
    today: Column,
    lag_days: int,
    keys: Sequence[str] = COMPANY_NIGHT_KEY,
) -> DataFrame:
    """Return each night's occupancy as of ``today`` and as of ``lag_days`` earlier."""
    return snapshots.groupBy(*keys).agg(
        (value_as_of("cf_occ", today) / 100).alias("occupancy_rates"),
        (value_as_of("cf_occ", F.date_sub(today, lag_days)) / 100).alias(
            "occupancy_rates_past"
        ),
    )
