"""Calendar expressions and date filters.

The filters compare columns directly with literals, so Parquet statistics allow data skipping.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALENDAR_PARTS = ("month", "year", "day", "day_of_week", "week_number")

_DAYS_PER_STEP = 366


def calendar_parts(day: str) -> dict[str, Column]:
    """Extract the `CALENDAR_PARTS` of a date. Monday is weekday 0, and weeks are ISO weeks."""
    extractors = (F.month, F.year, F.dayofmonth, F.weekday, F.weekofyear)
    return {name: extract(day) for name, extract in zip(CALENDAR_PARTS, extractors)}


def trunc_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def lead_days(stay_date: Column | str, as_of: Column | str) -> Column:
    """Return calendar days from a date or timestamp to the stay date; negative for past stays."""
    return F.datediff(stay_date, F.to_date(as_of))


def explode_date_range(first: Column, last: Column) -> Column:
    """Generate one row per day in ``[first, last]``, or none if the bounds are reversed or null."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def with_each_day(rows: DataFrame, day: str, first: Column, last: Column) -> DataFrame:
    """Explode a date range into column ``day``, like `explode_date_range` for very long ranges.

    Each range is first split into year-long chunks, so arrays hold at most a few thousand values
    even if the range spans centuries.
    """
    span_days = F.datediff(last, first)
    offset = F.col(day)
    chunk_offsets = F.when(
        span_days >= 0, F.sequence(F.lit(0), span_days, F.lit(_DAYS_PER_STEP))
    )
    return (
        rows.withColumn(day, F.explode(chunk_offsets))
        .withColumn(
            day,
            F.explode(
                F.sequence(offset, F.least(offset + _DAYS_PER_STEP - 1, span_days))
            ),
        )
        .withColumn(day, F.date_add(first, offset))
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def within(day: str, first: date | None = None, last: date | None = None) -> Column:
    """Return true for dates in ``[first, last]``. Omit a bound to leave that side unbounded."""
    lower_predicate = f"{day} >= DATE '{first}'" if first else f"{day} IS NOT NULL"
    return F.expr(
        f"{lower_predicate} AND {day} <= DATE '{last}'" if last else lower_predicate
    )


def in_years(day: str, first: int, last: int | None = None) -> Column:
    """Return true for dates in calendar years ``first`` through ``last`` (default: ``first``)."""
    return within(day, date(first, 1, 1), date(last or first, 12, 31))
