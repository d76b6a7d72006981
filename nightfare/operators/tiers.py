"""Demand tiers: one k-means model per hotel, fitted on revenue per available room (RevPAR).

Tiers affect prices, so the clustering is deterministic. All hotels are fitted in one pass, each
within a single task. Hotels with too many rows for one task run the same algorithm as a series
of distributed aggregations, with the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.functions import kmeans
from nightfare.functions.columns import aliased_exprs
from nightfare.operators.skew import SizedGroups, join_summary, with_running_total
from nightfare.session import materialize

_TIER_NUMBER_SQL = "array_size(filter(floors, floor -> floor <= revpar))"


def compute_tier_floors(groups: SizedGroups, tier_counts: Sequence[int]) -> DataFrame:
    """Compute ``floors``, the minimum revpar of each tier, per group and ``k`` in ``tier_counts``.

    ``revpar`` must not be null.
    """
    k = F.explode(F.lit(list(tier_counts)))
    return groups.apply(
        lambda points: _compute_floors_local(points, groups.keys, k),
        lambda points: _compute_floors_distributed(points, groups.keys, k),
    )


def tier_number() -> Column:
    """Return the 1-based tier, by ascending revpar, of a row joined to `compute_tier_floors` output."""
    return F.expr(_TIER_NUMBER_SQL)


def assign_tiers(groups: SizedGroups, tier_count: int) -> DataFrame:
    """Add ``new_cluster``, the row's tier in its group. Groups with few distinct values get fewer tiers."""
    return groups.apply(
        lambda df: assign_tiers_local(df, groups.keys, tier_count),
        lambda df: assign_tiers_distributed(df, groups.keys, tier_count),
    )


def assign_tiers_local(
    df: DataFrame, keys: Sequence[str], tier_count: int
) -> DataFrame:
    """Assign tiers for groups that fit in a task, reusing and preserving any partitioning by ``keys``."""
    other_cols = ", ".join(column for column in df.columns if column not in keys)
    return (
        df.groupBy(*keys)
        .agg(
            *aliased_exprs(
                days=f"collect_list(struct({other_cols}))",
                points="sort_array(collect_list(revpar))",
            )
        )
        .selectExpr(
            *keys,
            "days",
            f"{kmeans.cluster_lower_bounds('points', str(tier_count))} AS floors",
        )
        .selectExpr(*keys, "floors", "inline(days)")
        .selectExpr(*df.columns, f"{_TIER_NUMBER_SQL} AS new_cluster")
    )


def assign_tiers_distributed(
    df: DataFrame, keys: Sequence[str], tier_count: int
) -> DataFrame:
    """Assign the same tiers as `assign_tiers_local`, for groups of any size."""
    floors = _compute_floors_distributed(df, keys, F.lit(tier_count)).drop("k")
    return (
        join_summary(df, floors, keys)
        .withColumn("new_cluster", tier_number())
        .drop("floors")
    )


def _compute_floors_local(
    points: DataFrame, keys: Sequence[str], k: Column
) -> DataFrame:
    groups = points.groupBy(*keys).agg(
        *aliased_exprs(points="sort_array(collect_list(revpar))")
    )
    floors = kmeans.cluster_lower_bounds("points", "k")
    return groups.withColumn("k", k).selectExpr(*keys, "k", f"{floors} AS floors")


def _compute_floors_distributed(
    points: DataFrame, keys: Sequence[str], k: Column
) -> DataFrame:
    model_keys = [*keys, "k"]
    value_counts = materialize(
        points.groupBy(*keys, "revpar").agg(*aliased_exprs(weight="count(*)"))
    )

    def summarize(centroids: DataFrame) -> DataFrame:
        """Return the mean and minimum of the values nearest each centroid; nulls for empty clusters."""
        intervals = centroids.selectExpr(
            *model_keys, f"explode({kmeans.cluster_intervals('centres')}) AS span"
        )
        return (
            value_counts.join(intervals, list(keys))
            .withColumn("inside", F.expr(kmeans.holds("span", "revpar")))
            .groupBy(*model_keys, "span.centre")
            .agg(
                *aliased_exprs(
                    mean="sum(if(inside, revpar * weight, NULL)) / sum(if(inside, weight, NULL))",
                    floor="min(if(inside, revpar, NULL))",
                )
            )
        )

    update_exprs = aliased_exprs(
        centres="sort_array(collect_list(coalesce(mean, centre)))",
        moving="any(mean != centre)",
    )
    centroids = materialize(_init_centroids(value_counts, keys, k))
    for _ in range(kmeans.ITERATIONS):
        centroids = materialize(
            summarize(centroids).groupBy(*model_keys).agg(*update_exprs)
        )
        if centroids.filter("moving").isEmpty():
            break
    return (
        summarize(centroids)
        .groupBy(*model_keys)
        .agg(*aliased_exprs(floors="sort_array(collect_list(floor))"))
    )


def _init_centroids(
    value_counts: DataFrame, keys: Sequence[str], k: Column
) -> DataFrame:
    ranked = with_running_total(value_counts, keys, [F.col("revpar")], F.lit(1), "rank")
    position = F.explode(F.expr(kmeans.initial_centre_ranks("count", "k")))
    seed_positions = (
        value_counts.groupBy(*keys)
        .count()
        .withColumn("k", k)
        .withColumn("position", position)
    )
    return (
        ranked.join(
            seed_positions.selectExpr(*keys, "k", "position + 1 AS rank"),
            [*keys, "rank"],
        )
        .groupBy(*keys, "k")
        .agg(*aliased_exprs(centres="sort_array(collect_list(revpar))"))
    )
