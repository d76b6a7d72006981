"""Monitoring reports over the full snapshot feed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.functions.columns import aliased_exprs, all_not_null, quantiles
from nightfare.functions.dates import lead_days, trunc_to_month, week_start
from nightfare.operators.skew import (
    SizedGroups,
    get_max_group_rows,
    salt,
    get_shuffle_partitions,
)
from nightfare.operators.snapshots import ROOM_TYPE_COLUMN, filter_keyed_snapshots
from nightfare.sources.catalog import Source, open_sources

# Maximum lead time, in days, for a snapshot to be classified as "near".
_NEAR_TERM_DAYS = 30
# A row is late if its ingestion delay exceeds this many days.
_ON_TIME_DAYS = 1
# HLL sketches with 2^15 registers estimate distinct counts with a standard error of 0.6 percent.
_SKETCH_BITS = 15
# Target row count per deduplication task, as a multiple of the maximum group size.
_LIMITS_PER_TASK = 5


def approx_rate_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate portfolio-wide percentiles of the reported ADR by stay month and lead time."""
    lead_time = lead_days("considered_date", "created_date")
    lead_class = (
        F.when(lead_time < 0, "past")
        .when(lead_time <= _NEAR_TERM_DAYS, "near")
        .otherwise("far")
    )
    return (
        open_sources(spark, source)["snapshots"]
        .filter(all_not_null("considered_date", "created_date"))
        .filter(f"{ROOM_TYPE_COLUMN} IS NULL AND cf_adr_by_room > 0")
        .groupBy(
            trunc_to_month("considered_date").alias("stay_month"),
            lead_class.alias("lead_class"),
        )
        .agg(
            *aliased_exprs(row_count="count(*)"),
            *quantiles("cf_adr_by_room", p10=0.1, p50=0.5, p90=0.9),
        )
    )


def approx_feed_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct companies and company-nights in the feed, per month and overall.

    The snapshot log is scanned once. Overall counts come from merging the monthly HLL sketches.
    """
    monthly_sketches = (
        filter_keyed_snapshots(open_sources(spark, source)["snapshots"])
        .groupBy(trunc_to_month(F.to_date("created_date")).alias("month"))
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                companies=f"hll_sketch_agg(company_id, {_SKETCH_BITS})",
                nights=f"hll_sketch_agg(xxhash64(company_id, considered_date), {_SKETCH_BITS})",
            )
        )
    )

    def build_estimate_expr(sketch_column: str) -> str:
        # An unmerged sketch's estimate depends on row order, so force a merge with a self-union.
        merged = f"hll_union_agg({sketch_column})"
        return f"hll_sketch_estimate(hll_union({merged}, {merged}))"

    return (
        monthly_sketches.withColumn(
            "period", F.expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .groupBy("period")
        .agg(
            *aliased_exprs(
                row_count="sum(row_count)",
                companies=build_estimate_expr("companies"),
                company_nights=build_estimate_expr("nights"),
            )
        )
    )


def feed_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, distinct and late-arriving rows per company and week.

    Deduplication holds all of a task's distinct rows in memory, and duplicates are rare. Rows are
    therefore repartitioned first, with a partition count that scales with the snapshot log.
    """
    snapshots = open_sources(spark, source)["snapshots"].filter(
        all_not_null("company_id", "created_date")
    )
    content_columns = [
        column
        for column in snapshots.columns
        if column not in ("loaded_date", "week_start")
    ]
    week_key = ("company_id", "week_start")
    rows_per_task = _LIMITS_PER_TASK * get_max_group_rows(snapshots)
    num_partitions = max(
        math.ceil(snapshots.count() / rows_per_task), get_shuffle_partitions(snapshots)
    )
    row_aggs = aliased_exprs(
        sent="count(*)", late=f"count_if(delay > {_ON_TIME_DAYS})", worst="max(delay)"
    )

    def aggregate_unsalted(df: DataFrame) -> DataFrame:
        return compute_weekly_totals(
            df.repartition(num_partitions, *week_key)
            .groupBy(*content_columns, "week_start")
            .agg(*row_aggs)
        )

    def aggregate_salted(df: DataFrame) -> DataFrame:
        # Salting spreads a heavily duplicated row across tasks to avoid skew.
        dedup_key = [*content_columns, "week_start"]
        salted = df.withColumn("_salt", salt()).repartition(
            num_partitions, *dedup_key, "_salt"
        )
        partials = (
            salted.groupBy(*dedup_key, "_salt")
            .agg(*row_aggs)
            .repartition(num_partitions, *dedup_key)
        )
        merge_aggs = aliased_exprs(
            sent="sum(sent)", late="sum(late)", worst="max(worst)"
        )
        return compute_weekly_totals(partials.groupBy(*dedup_key).agg(*merge_aggs))

    def compute_weekly_totals(deduplicated: DataFrame) -> DataFrame:
        return deduplicated.groupBy(*week_key).agg(
            *aliased_exprs(
                row_count="sum(sent)",
                distinct_rows="count(*)",
                late_rows="sum(late)",
                max_delay_days="max(worst)",
            )
        )

    delay = F.datediff("loaded_date", F.to_date("created_date")).alias("delay")
    snapshots_with_delay = snapshots.select(
        *content_columns, delay, week_start("created_date").alias("week_start")
    )
    return SizedGroups(snapshots_with_delay, week_key).apply(
        aggregate_unsalted, aggregate_salted
    )
