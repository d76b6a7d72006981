"""Price bands: the base, minimum and maximum price of a room type on a date."""

from datetime import date

from pyspark.sql import DataFrame

from nightfare.functions.columns import highest, all_not_null
from nightfare.functions.dates import within
from nightfare.functions.pricing import PRICE_BAND_COLUMNS
from nightfare.operators.history import PRICE_KEY
from nightfare.operators.scope import rename_hotel_key
from nightfare.operators.skew import (
    SizedGroups,
    deduplicate_groups,
    join_groups,
    join_summary,
    left_join_groups,
)

# The room type category whose bands bound a hotel's newly computed prices.
MASTER_ROOM = "master_room"


def get_master_bands(bands_df: DataFrame, room_types_df: DataFrame) -> DataFrame:
    """Return the distinct master room bands per hotel and ``considered_date``."""
    return _select_master_bands(bands_df, room_types_df).distinct()


def _select_master_bands(bands_df: DataFrame, room_types_df: DataFrame) -> DataFrame:
    master_rooms_df = room_types_df.filter(f"category = '{MASTER_ROOM}'")
    joined_df = bands_df.join(
        master_rooms_df.selectExpr("id AS room_type_id", "hotel_id"), "room_type_id"
    )
    return joined_df.selectExpr(
        "hotel_id", "base_date AS considered_date", *PRICE_BAND_COLUMNS
    )


def get_sized_master_bands(
    bands_df: DataFrame, room_types_df: DataFrame
) -> SizedGroups:
    """Return the rows of `get_master_bands`, staged with group sizes per hotel and night."""
    return deduplicate_groups(
        _select_master_bands(bands_df, room_types_df), ["hotel_id", "considered_date"]
    )


def attach_master_bands(days: DataFrame | SizedGroups, bands: SizedGroups) -> DataFrame:
    """Left join each day to its distinct master bands; unmatched days get null prices.

    A night with very many bands from `get_sized_master_bands` is split across tasks. If ``days``
    also has group sizes per night, so is a night whose tied rows and bands cause a large fan-out.
    """
    if isinstance(days, SizedGroups):
        return join_groups(days, bands, "left")
    return left_join_groups(days, bands)


def get_priced_room_bands(
    bands_df: DataFrame, hotels_df: DataFrame, room_types_df: DataFrame
) -> SizedGroups:
    """Return the distinct bands of each hotel's priced room type, staged with group sizes.

    Hotels whose priced room type does not exist are excluded.
    """
    room_type_ids_df = room_types_df.selectExpr("id AS room_type_id")
    priced_hotels_df = rename_hotel_key(hotels_df).join(
        room_type_ids_df, "room_type_id", "left_semi"
    )
    joined_df = bands_df.join(priced_hotels_df, "room_type_id").withColumnRenamed(
        "base_date", "date_day"
    )
    return deduplicate_groups(
        joined_df.selectExpr(*PRICE_KEY, *PRICE_BAND_COLUMNS), PRICE_KEY
    )


def attach_room_bands(records: SizedGroups, bands: SizedGroups) -> DataFrame:
    """Inner join each price record to its night's bands from `get_priced_room_bands`.

    A night with a very large join fan-out is split across tasks.
    """
    return join_groups(records, bands)


def select_valid_bands(bands_df: DataFrame) -> DataFrame:
    """Return the highest band with no nulls and min <= max per room type and ``date_day``."""
    return (
        bands_df.filter(all_not_null(*PRICE_BAND_COLUMNS))
        .filter("min_price <= max_price")
        .groupBy("room_type_id", "base_date")
        .agg(highest(*PRICE_BAND_COLUMNS).alias("band"))
        .selectExpr("room_type_id", "base_date AS date_day", "band.*")
    )


def get_price_dates(
    hotels_df: DataFrame, bands_df: DataFrame, today: date
) -> DataFrame:
    """Return the dates on or after ``today`` for which each hotel's priced room type has a band."""
    dates_df = (
        bands_df.filter(within("base_date", today))
        .selectExpr("room_type_id", "base_date AS considered_date")
        .distinct()
    )
    return dates_df.join(rename_hotel_key(hotels_df), "room_type_id").drop(
        "room_type_id"
    )


def join_pace_to_price_dates(
    dates: DataFrame | SizedGroups, occupancy_df: DataFrame
) -> DataFrame:
    """Left join the rows of `get_price_dates` to their company's current and earlier occupancy.

    If ``dates`` has group sizes per company and night and no group is oversized, a plain join is
    used, which keeps the occupancy's existing partitioning.
    """
    join_keys = ["company_id", "considered_date"]
    metric_columns = [
        column for column in occupancy_df.columns if column not in join_keys
    ]
    night_groups = (
        dates if isinstance(dates, SizedGroups) else SizedGroups(dates, join_keys)
    )
    if night_groups.known_to_fit:
        pace_df = night_groups.rows.join(occupancy_df, join_keys, "left")
    else:
        pace_df = join_summary(night_groups.rows, occupancy_df, join_keys, "left")
    return pace_df.selectExpr(
        "hotel_id", "considered_date AS date_day", *metric_columns
    )
