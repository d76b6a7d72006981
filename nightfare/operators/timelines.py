"""Track how a night's metrics change across snapshots and pricing runs.

A night's timeline is unbounded, since a company may report every single change. Timelines that are
too large for one task are range-partitioned into evenly sized slices, whose results are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightfare.functions.columns import highest, aliased_exprs, all_not_null
from nightfare.operators.history import (
    PRICE_KEY,
    get_index_points,
    filter_valid_price_records,
)
from nightfare.operators.skew import SizedGroups, with_range_slices, salt, with_previous
from nightfare.operators.snapshots import (
    COMPANY_NIGHT_KEY,
    TIE_BREAKERS,
    filter_hotel_level_snapshots,
)
from nightfare.session import materialize

_VERSIONED_COLUMNS = ("no_rooms", "inventory_rooms", "net_room_revenue")


def _deduplicate_by_timestamp(
    snapshots: DataFrame, tie_breakers: Sequence[str]
) -> DataFrame:
    dedup_keys = (*COMPANY_NIGHT_KEY, "created_date")
    deduplicated = snapshots.groupBy(*dedup_keys).agg(
        highest(*tie_breakers).alias("kept")
    )
    return deduplicated.selectExpr(*dedup_keys, "kept.*")


def _whole(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("slice", F.expr("int(NULL)"))


def _with_timeline_slices(snapshots: DataFrame) -> DataFrame:
    return with_range_slices(snapshots, [*COMPANY_NIGHT_KEY, "created_date"])


def compute_snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    """Compute the change in ``rooms`` and ``revenue`` between a night's consecutive snapshots."""
    metrics = ("no_rooms", "net_room_revenue")

    def with_previous_metrics(df: DataFrame, *slice_columns: Column) -> DataFrame:
        return with_previous(
            df, COMPANY_NIGHT_KEY, ["created_date"], metrics, slice_columns
        )

    night_groups = SizedGroups(
        filter_hotel_level_snapshots(snapshots).filter(all_not_null(*metrics)),
        COMPANY_NIGHT_KEY,
    )
    lagged = night_groups.apply(
        lambda small_groups: with_previous_metrics(
            _whole(
                _deduplicate_by_timestamp(
                    small_groups.repartition(*COMPANY_NIGHT_KEY), metrics
                )
            )
        ),
        lambda large_groups: with_previous_metrics(
            _with_timeline_slices(_deduplicate_by_timestamp(large_groups, metrics)),
            F.col("slice"),
        ),
    )
    return lagged.filter(all_not_null("previous")).selectExpr(
        *COMPANY_NIGHT_KEY,
        "created_date",
        "no_rooms - previous.no_rooms AS rooms",
        "net_room_revenue - previous.net_room_revenue AS revenue",
    )


def snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """Return one row per interval in which a night's rooms, inventory and revenue were constant."""

    def build_intervals(df: DataFrame) -> DataFrame:
        intervals = df.selectExpr(
            *COMPANY_NIGHT_KEY,
            "slice AS lane",
            f"struct({', '.join(_VERSIONED_COLUMNS)}) AS figures",
            "created_date AS valid_from",
            "CAST(NULL AS timestamp_ntz) AS valid_to",
            "1L AS snapshot_count",
        )
        return _merge_adjacent_intervals(intervals)

    def build_versions(df: DataFrame) -> DataFrame:
        return build_intervals(
            _whole(
                _deduplicate_by_timestamp(
                    df.repartition(*COMPANY_NIGHT_KEY), TIE_BREAKERS
                )
            )
        )

    def build_versions_by_slice(df: DataFrame) -> DataFrame:
        intervals = build_intervals(
            _with_timeline_slices(_deduplicate_by_timestamp(df, TIE_BREAKERS))
        )
        # Only a slice's first and last versions can span slices; the rest keep their partition key.
        merge_partition = F.expr(
            "CASE WHEN version > 1 AND valid_to IS NOT NULL THEN lane END"
        )
        return _merge_adjacent_intervals(intervals.withColumn("lane", merge_partition))

    night_groups = SizedGroups(
        filter_hotel_level_snapshots(snapshots), COMPANY_NIGHT_KEY
    )
    return night_groups.apply(build_versions, build_versions_by_slice).selectExpr(
        *COMPANY_NIGHT_KEY, "valid_from", "valid_to", "figures.*", "snapshot_count"
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Per night and ``lane``, end each open interval at the next; merge them if metrics match."""
    window = Window.partitionBy(*COMPANY_NIGHT_KEY, "lane").orderBy("valid_from")
    open_metrics = F.when(F.isnull("valid_to"), F.col("figures"))
    closed_intervals = intervals.withColumns(
        {
            "is_change": ~F.equal_null("figures", F.lag(open_metrics).over(window)),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    return (
        closed_intervals.withColumn("version", F.count_if("is_change").over(window))
        .groupBy(*COMPANY_NIGHT_KEY, "lane", "version", "figures")
        .agg(
            *aliased_exprs(
                valid_to="max_by(valid_to, valid_from)",
                valid_from="min(valid_from)",
                snapshot_count="sum(snapshot_count)",
            )
        )
    )


def summarize_index_revisions(history: DataFrame) -> DataFrame:
    """Summarize the changes in each night's stored index, based on `get_index_points`."""

    def summarize(records: DataFrame) -> DataFrame:
        return _merge_segment_summaries(
            _init_segment_summaries(records.repartition(*PRICE_KEY)), PRICE_KEY
        )

    def summarize_by_slice(records: DataFrame) -> DataFrame:
        segments = with_range_slices(
            _init_segment_summaries(records), [*PRICE_KEY, "started"]
        )
        return _merge_segment_summaries(
            _merge_segment_summaries(segments, [*PRICE_KEY, "slice"]), PRICE_KEY
        )

    revisions = SizedGroups(filter_valid_price_records(history), PRICE_KEY).apply(
        summarize, summarize_by_slice
    )
    return revisions.drop("started", "first_direction", "last_direction")


def _init_segment_summaries(history: DataFrame) -> DataFrame:
    """Initialize a single-point segment summary for each stored index."""
    return get_index_points(history).selectExpr(
        *PRICE_KEY,
        "created_date AS started",
        "1L AS points",
        "price_index AS first_index",
        "price_index AS last_index",
        "0D AS largest_move",
        "0D AS total_move",
        "0L AS reversals",
        "double(NULL) AS first_direction",
        "double(NULL) AS last_direction",
    )


def _merge_segment_summaries(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the summaries of consecutive segments into one summary per group."""
    window = Window.partitionBy(*keys).orderBy("started")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        segments.withColumn(
            "move", F.col("first_index") - F.lag("last_index").over(window)
        )
        .withColumn("direction", F.expr("nullif(signum(move), 0)"))
        .withColumn("entering", F.coalesce("direction", "first_direction"))
        .withColumn("leaving", F.coalesce("last_direction", "direction"))
        .withColumn(
            "heading", F.last("leaving", ignorenulls=True).over(preceding_window)
        )
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                points="sum(points)",
                first_index="min_by(first_index, started)",
                last_index="max_by(last_index, started)",
                largest_move="max(greatest(largest_move, abs(move)))",
                total_move="sum(total_move + coalesce(abs(move), 0))",
                reversals="sum(reversals) + count_if(heading != entering)"
                " + count_if(direction != first_direction)",
                first_direction="min_by(entering, started) FILTER (WHERE entering IS NOT NULL)",
                last_direction="max_by(leaving, started) FILTER (WHERE leaving IS NOT NULL)",
                started="min(started)",
            )
        )
    )


def join_as_of(
    rows: DataFrame, points: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Join each row to the ``value`` of the latest point for its keys created at or before it.

    Both sides need a ``created_date``. Points must be unique per key and timestamp and have a
    non-null value. Unmatched rows are dropped. Uses a union and forward fill, not a range join.
    """
    timeline = materialize(
        rows.filter(all_not_null(*keys, "created_date"))
        .unionByName(
            points.select(*keys, "created_date", value), allowMissingColumns=True
        )
        .withColumn("is_row", F.isnull(value))
    )

    def forward_fill(df: DataFrame, *extra_keys: str) -> DataFrame:
        running_window = Window.partitionBy(*keys, *extra_keys).orderBy(
            "created_date", "is_row"
        )
        return df.withColumn(
            value, F.last(value, ignorenulls=True).over(running_window)
        )

    def forward_fill_by_slice(df: DataFrame) -> DataFrame:
        salted = df.withColumn("tie", F.struct(F.xxhash64(*df.columns), salt()))
        sliced = with_range_slices(salted, [*keys, "created_date", "is_row", "tie"])
        slice_keys = [*keys, "slice"]
        window = Window.partitionBy(*keys).orderBy("slice")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        initial_values = (
            sliced.groupBy(*slice_keys)
            .agg(
                *aliased_exprs(
                    closing=f"max_by({value}, created_date) FILTER (WHERE NOT is_row)"
                )
            )
            .select(
                *slice_keys,
                F.last("closing", ignorenulls=True)
                .over(preceding_window)
                .alias("opening"),
            )
        )
        partially_filled = forward_fill(sliced, "slice").join(
            initial_values, slice_keys
        )
        return partially_filled.withColumn(value, F.coalesce(value, "opening")).select(
            *df.columns
        )

    filled = SizedGroups(timeline, keys).apply(forward_fill, forward_fill_by_slice)
    return filled.filter(F.col("is_row") & all_not_null(value)).selectExpr(
        *rows.columns, value
    )
