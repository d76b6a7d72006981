"""Build the price index features from daily performance rows.

``by`` lists the key columns that identify a daily time series, as in `HotelSeries`.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.config import RunConfig
from nightfare.functions.columns import min_struct, aliased_exprs
from nightfare.functions.dates import calendar_parts, in_years, within
from nightfare.functions.pricing import PRICE_BAND_COLUMNS
from nightfare.operators.series import (
    HOTEL_KEY,
    HotelSeries,
    LookUp,
    look_up_by_key,
    look_up_by_series,
)
from nightfare.operators.skew import (
    SizedGroups,
    join_summary,
    left_join_groups,
    salt,
    with_previous,
)
from nightfare.operators.snapshots import MEASURES
from nightfare.operators.tiers import assign_tiers_distributed, assign_tiers_local
from nightfare.session import stage

PRIOR_YEAR_COLUMNS = (
    "no_rooms_previous_year",
    "cf_occ_previous_year",
    "adr_previous_year",
)

# Tie-breakers for dates that have several rows due to tied snapshots or conflicting price bands.
ROW_ORDER = (*MEASURES, "revpar", *PRICE_BAND_COLUMNS)

_WEEK_SLOT_KEY = ("year", "week_number", "day_of_week")


def fill_missing(performance: DataFrame) -> DataFrame:
    """Replace missing or infinite metrics with 0, so a day without a price band is priced at 0."""
    metric_columns = [*ROW_ORDER, "holiday_power"]
    double_columns = [
        name
        for name, dtype in performance.dtypes
        if name in metric_columns and dtype == "double"
    ]
    finite_exprs = {
        name: F.expr(f"if(abs({name}) < double('inf'), {name}, 0)")
        for name in double_columns
    }
    return performance.withColumns(finite_exprs).fillna(0, metric_columns)


def calendar_features(days: DataFrame) -> DataFrame:
    """Add the month, year, day, weekday and ISO week of the stay date."""
    return days.withColumns(calendar_parts("considered_date"))


def filter_year(days: DataFrame, year: int) -> DataFrame:
    """Keep rows whose stay date falls in the given calendar year."""
    return days.filter(in_years("considered_date", year))


def get_first_per_week_slot(
    days: DataFrame, by: Sequence[str] = HOTEL_KEY
) -> DataFrame:
    """Return the earliest metrics per series and week slot (calendar year, ISO week, weekday).

    Around New Year a slot can contain two dates, because the calendar and ISO years differ.
    """
    first_row = min_struct("considered_date", *MEASURES).alias("first")
    return (
        days.groupBy(*by, *_WEEK_SLOT_KEY)
        .agg(first_row)
        .selectExpr(*by, *_WEEK_SLOT_KEY, "first.*")
    )


def prior_year_values(
    days: DataFrame,
    earlier: DataFrame,
    by: Sequence[str] = HOTEL_KEY,
    look_up: LookUp = look_up_by_key,
) -> DataFrame:
    """Add `PRIOR_YEAR_COLUMNS` from the same week slot in ``earlier``, or nulls if unmatched."""
    slot_template = "({year}) * 1000 + week_number * 10 + day_of_week AS _slot"
    prior_year_lookup = get_first_per_week_slot(earlier, by).selectExpr(
        *by,
        slot_template.format(year="year + 1"),
        "no_rooms AS no_rooms_previous_year",
        "cf_occ AS cf_occ_previous_year",
        "cf_adr_by_room AS adr_previous_year",
    )
    days_with_slot = days.selectExpr("*", slot_template.format(year="year"))
    return look_up(days_with_slot, prior_year_lookup, by, "_slot").drop("_slot")


def get_previous_week_occupancy(
    pace: DataFrame, by: Sequence[str] = HOTEL_KEY
) -> DataFrame:
    """Select ``cf_occ_previous_week``, each night's occupancy as of a week earlier, from ``pace``."""
    return pace.selectExpr(
        *by,
        "date_day AS considered_date",
        "occupancy_rates_past AS cf_occ_previous_week",
    )


def attach_pace(
    days: DataFrame,
    pace: DataFrame,
    by: Sequence[str] = HOTEL_KEY,
    look_up: LookUp = look_up_by_key,
) -> DataFrame:
    """Add ``cf_occ_previous_week``, which is null for past nights and those without a price band."""
    return look_up(days, get_previous_week_occupancy(pace, by), by, "considered_date")


def with_daily_growth(series: SizedGroups) -> DataFrame:
    """Add ``daily_cagr``: the growth in rooms sold since the previous row, or 0 where undefined."""
    return series.apply(
        lambda days: _growth(days, series.keys),
        lambda days: _compute_growth_in_slices(days, series.keys),
    )


def _growth(
    days: DataFrame, by: Sequence[str], slices: Sequence[Column] = ()
) -> DataFrame:
    lagged = with_previous(
        days, by, ["considered_date", *ROW_ORDER], ["no_rooms"], slices
    )
    growth = F.expr("coalesce(try_divide(no_rooms, previous.no_rooms) - 1, 0)")
    return lagged.withColumn("daily_cagr", growth).drop("previous")


def _compute_growth_in_slices(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute growth in slices, from salted duplicates up to dates, whose number is bounded."""
    salted_slice = F.struct("considered_date", "net_room_revenue", "no_rooms", salt())
    revenue_slice = F.expr("struct(considered_date, floor(net_room_revenue / 100))")
    return _growth(days, by, [salted_slice, revenue_slice, F.col("considered_date")])


def with_feature_ranges(
    rows: DataFrame, features: Iterable[str], by: Sequence[str] = HOTEL_KEY
) -> DataFrame:
    """Add the per-group minimum and maximum of each feature."""
    range_exprs = _min_max_exprs(features)
    return (
        join_summary(rows, rows.groupBy(*by).agg(*aliased_exprs(**range_exprs)), by)
        if range_exprs
        else rows
    )


def _min_max_exprs(features: Iterable[str]) -> dict[str, str]:
    return {
        f"{name}_{agg}": f"{agg}({name})" for name in features for agg in ("min", "max")
    }


def build_features(
    performance: HotelSeries,
    pace: DataFrame,
    config: RunConfig,
    extra_lookup: DataFrame | None = None,
) -> DataFrame:
    """Return this year's performance rows with all price index features and their scaling ranges.

    Past dates are kept because tiers and scaling ranges are fitted on the whole year. If given,
    ``extra_lookup`` is left joined and must have at most one row per series and ``considered_date``.
    If it and ``pace`` are bucketed like ``performance``, hotels that fit in a task need no shuffle.
    """
    by, pace = performance.by, pace.filter(in_years("date_day", config.year))

    def enrich_current_year(rows: DataFrame, look_up: LookUp) -> DataFrame:
        days = calendar_features(fill_missing(rows))
        joined = (
            filter_year(days, config.year)
            .withColumn("days_prior", F.abs("days_prior"))
            .transform(attach_pace, pace, by, look_up)
            .transform(
                prior_year_values, filter_year(days, config.year - 1), by, look_up
            )
        )
        return (
            joined
            if extra_lookup is None
            else look_up(joined, extra_lookup, by, "considered_date")
        )

    def build_local(rows: DataFrame) -> DataFrame:
        days = enrich_current_year(rows, look_up_by_series)
        tiered = assign_tiers_local(_growth(days, by), by, config.tier_count)
        range_exprs = _min_max_exprs(config.scaled_features)
        partition_clause = f"PARTITION BY {', '.join(by)}"
        window_exprs = (
            f"{expr} OVER ({partition_clause}) AS {name}"
            for name, expr in range_exprs.items()
        )
        return tiered.selectExpr("*", *window_exprs)

    def build_distributed(rows: DataFrame) -> DataFrame:
        days = stage(enrich_current_year(rows, look_up_by_key))
        tiered = assign_tiers_distributed(
            stage(_compute_growth_in_slices(days, by)), by, config.tier_count
        )
        return with_feature_ranges(tiered, config.scaled_features, by)

    return performance.apply(build_local, build_distributed)


def apply_prior_year_sheets(
    features: DataFrame, sheet_rows: DataFrame, today: date
) -> DataFrame:
    """Override `PRIOR_YEAR_COLUMNS` with values from sheet rows dated ``today`` or later.

    A row is repeated for each matching sheet line. Unmatched rows get nulls and do not fall back
    to the computed values.
    """
    upcoming_rows = sheet_rows.filter(within("considered_date", today))
    overrides = upcoming_rows.selectExpr(
        "hotel_id", "considered_date", *PRIOR_YEAR_COLUMNS, "line_no"
    )
    override_groups = SizedGroups.staged(overrides, ["hotel_id", "considered_date"])
    joined = left_join_groups(features.drop(*PRIOR_YEAR_COLUMNS), override_groups)
    return joined.selectExpr(*features.columns, "line_no")
