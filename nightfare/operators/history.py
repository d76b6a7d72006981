"""Query the latest price history records and build new ones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.functions.dates import timestamp_ntz_literal
from nightfare.operators.skew import (
    SizedGroups,
    join_summary,
    get_latest_by_rank,
    get_latest_rows,
    prepare_for_ranking,
)
from nightfare.sources.schemas import SCHEMAS

PRICE_KEY = ("hotel_id", "room_type_id", "date_day")

# The status of the records that a run appends, as opposed to manual ones.
CALCULATED = "CALCULATED"


def filter_valid_price_records(history: DataFrame) -> DataFrame:
    """Keep records eligible to be the latest: non-null key, timestamp, version and price index."""
    return history.filter(
        all_not_null(*PRICE_KEY, "created_date", "version", "price_index")
    )


def get_latest_valid_timestamps(history: DataFrame) -> DataFrame:
    """Return the ``created_date`` of the latest valid record per `PRICE_KEY`."""
    max_exprs = aliased_exprs(created_date="max(created_date)")
    return filter_valid_price_records(history).groupBy(*PRICE_KEY).agg(*max_exprs)


def get_latest_price_records(history: DataFrame) -> DataFrame:
    """Return all records, valid or not, at the latest valid timestamp for their `PRICE_KEY`."""
    return get_sized_latest_price_records(history).rows


def get_sized_latest_price_records(history: DataFrame) -> SizedGroups:
    """Return the latest price records with an upper bound on the row count per `PRICE_KEY`."""
    candidates = history.filter(all_not_null(*PRICE_KEY, "created_date"))
    is_valid = all_not_null("version", "price_index")
    candidates, max_ties = prepare_for_ranking(candidates, PRICE_KEY, is_valid)
    if max_ties is None:
        return get_latest_rows(candidates, PRICE_KEY, is_valid)
    return SizedGroups(
        get_latest_by_rank(candidates, PRICE_KEY, is_valid), PRICE_KEY, max_ties
    )


def drop_superseded_records(history: DataFrame) -> DataFrame:
    """Deduplicate and keep records that are the latest, or may become so as more records arrive."""
    latest_timestamps = get_latest_valid_timestamps(history).withColumnRenamed(
        "created_date", "newest"
    )
    return (
        join_summary(history.distinct(), latest_timestamps, PRICE_KEY, "left")
        .filter("newest IS NULL OR created_date >= newest")
        .selectExpr(*history.columns)
    )


def get_index_points(history: DataFrame) -> DataFrame:
    """Return the highest price index among valid records per `PRICE_KEY` and timestamp."""
    grouped = filter_valid_price_records(history).groupBy(*PRICE_KEY, "created_date")
    return grouped.agg(*aliased_exprs(price_index="max(price_index)"))


def max_version(history: DataFrame) -> DataFrame:
    """Return a single row with the highest version across all hotels (null if there is none)."""
    return history.agg(*aliased_exprs(max_version="max(version)"))


def cast_price_records(records: DataFrame) -> DataFrame:
    """Cast ``records`` to the price history schema, filling missing columns with nulls."""
    input_columns = set(records.columns)
    return records.selectExpr(
        *(
            f"CAST({field.name if field.name in input_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SCHEMAS["price_history"]
        )
    )


def build_price_records(
    prices: DataFrame,
    hotels: DataFrame,
    version: int,
    run_time: datetime,
    store_prices: bool = False,
) -> DataFrame:
    """Build one history record per priced row.

    By default the index is stored without the price, since later runs recompute the price with
    their own price bands and events.
    """
    metrics = prices.selectExpr(
        "hotel_id",
        "considered_date AS date_day",
        "cf_adr_by_room AS adr",
        "cf_occ AS current_occupancy",
        "cf_occ_previous_week AS previous_week_occupancy",
        "price_index",
        *(["dynamic_price"] if store_prices else []),
    )
    audit_columns = {
        "created_date": timestamp_ntz_literal(run_time),
        "status": F.lit(CALCULATED),
        "version": F.lit(version),
    }
    room_types = hotels.selectExpr("id AS hotel_id", "room_type_id")
    return cast_price_records(
        metrics.join(room_types, "hotel_id").withColumns(audit_columns)
    )
