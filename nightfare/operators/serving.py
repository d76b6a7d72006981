"""Transformations that build the serving table.

The serving table combines the current run's features with the price index from an earlier run,
repriced with today's bands and events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightfare.functions.columns import highest, all_not_null
from nightfare.functions.dates import CALENDAR_PARTS
from nightfare.operators.features import ROW_ORDER
from nightfare.operators.series import HOTEL_KEY, look_up_by_series
from nightfare.operators.skew import SizedGroups, join_summary, salt, with_running_total
from nightfare.sources.schemas import PRICED_COLUMNS

HOTEL_NIGHT_KEY = ("hotel_id", "considered_date")

# Sort order of a night's priced rows. Among otherwise equal rows, only the first can have nonzero growth.
PRICED_ROW_ORDER = (*ROW_ORDER, "daily_cagr = 0 AS is_flat")

_OVERLAY_COLUMNS = ("price_index", "dynamic_price")


def order_by_date(df: DataFrame) -> DataFrame:
    """Sort by hotel and date, with a salt so that a skewed night can span several partitions."""
    return df.orderBy(*HOTEL_NIGHT_KEY, salt())


def select_best_adjusted_price(adjusted: DataFrame) -> DataFrame:
    """Select one event-adjusted price per hotel and night, by strongest event and then highest price."""
    best = highest("hse", "dynamic_price", "price_index").alias("best")
    return (
        adjusted.groupBy("hotel_id", "date_day")
        .agg(best)
        .selectExpr(
            "hotel_id", "date_day", "best.hse", "best.price_index", "best.dynamic_price"
        )
    )


def stored_prices(adjusted: DataFrame) -> DataFrame:
    """Return the best adjusted price per hotel and night as ``stored_index`` and ``stored_price``."""
    return select_best_adjusted_price(adjusted).selectExpr(
        "hotel_id",
        "date_day AS considered_date",
        "price_index AS stored_index",
        "dynamic_price AS stored_price",
    )


def apply_stored_prices(prices: DataFrame) -> DataFrame:
    """Replace index and price with the stored values. Rows must already be joined to `stored_prices`."""
    renames = dict(zip(("stored_index", "stored_price"), _OVERLAY_COLUMNS))
    return prices.drop(*_OVERLAY_COLUMNS).withColumnsRenamed(renames)


def overlay_stored_prices(prices: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Replace index and price with the night's best adjusted price, or with nulls if it has none."""
    return apply_stored_prices(
        join_summary(prices, stored_prices(adjusted), HOTEL_NIGHT_KEY, "left")
    )


def overlay_by_row_number(
    prices: DataFrame, adjusted: DataFrame, ties: Sequence[str] = PRICED_ROW_ORDER
) -> DataFrame:
    """Overlay the adjusted index and price by joining on hotel and row number instead of date.

    Adds ``row_no`` and ``source_date``, the night the price was computed for. A single missing or
    duplicate date shifts all later prices, so prefer `overlay_stored_prices`.
    """
    one = F.lit(1)
    order = [F.col("considered_date"), *map(F.expr, ties)]
    numbered = with_running_total(
        prices.drop(*_OVERLAY_COLUMNS), ["hotel_id"], order, one, "row_no"
    )
    stored_order = [F.col("date_day"), F.struct("hse", "dynamic_price", "price_index")]
    stored = with_running_total(adjusted, ["hotel_id"], stored_order, one, "row_no")
    stored = stored.selectExpr(
        "hotel_id", "row_no", "date_day AS source_date", *_OVERLAY_COLUMNS
    )
    return numbered.join(stored, ["hotel_id", "row_no"], "left")


def get_last_per_night(df: DataFrame) -> DataFrame:
    """Return the last priced row per hotel and night, ordered by `PRICED_ROW_ORDER`."""
    other_cols = [
        column
        for column in PRICED_COLUMNS
        if column not in (*HOTEL_NIGHT_KEY, *ROW_ORDER)
    ]
    last = df.groupBy(*HOTEL_NIGHT_KEY).agg(
        highest(*PRICED_ROW_ORDER, *other_cols).alias("last")
    )
    return last.selectExpr(*HOTEL_NIGHT_KEY, "last.*").selectExpr(*PRICED_COLUMNS)


def known_hotels(serving: DataFrame) -> DataFrame:
    """Return the distinct non-null hotel IDs in the serving table."""
    return serving.filter(all_not_null("hotel_id")).select("hotel_id").distinct()


def get_updated_rows(serving: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the serving rows that match an incoming night, overwriting all measures, even with nulls.

    Existing nights are looked up per hotel, which preserves the bucketing of the incoming rows. Only
    hotels with too many existing rows fall back to a join on hotel and night.
    """
    measures = get_last_per_night(incoming).drop(*CALENDAR_PARTS)
    existing = serving.filter(all_not_null(*HOTEL_NIGHT_KEY)).selectExpr(
        *HOTEL_NIGHT_KEY, *CALENDAR_PARTS
    )

    def join_by_hotel(df: DataFrame) -> DataFrame:
        calendar_parts = F.collect_list(F.struct(*CALENDAR_PARTS)).alias("slots")
        nights = (
            df.repartition(*HOTEL_KEY).groupBy(*HOTEL_NIGHT_KEY).agg(calendar_parts)
        )
        matched = look_up_by_series(measures, nights, HOTEL_KEY, "considered_date")
        return matched.selectExpr(*measures.columns, "inline(slots)")

    def join_by_night(df: DataFrame) -> DataFrame:
        return join_summary(df, measures, HOTEL_NIGHT_KEY)

    return (
        SizedGroups(existing, HOTEL_KEY)
        .apply(join_by_hotel, join_by_night)
        .selectExpr(*PRICED_COLUMNS)
    )


def get_new_hotel_rows(serving: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows for hotels that are not yet in the serving table."""
    return join_summary(incoming, known_hotels(serving), ["hotel_id"], "left_anti")
