"""Analysis of the demand tiers used for pricing, and alternative tiering models."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.functions.dates import within
from nightfare.functions.kernels import kmeans_labels
from nightfare.models.fitting import (
    DEFAULT_SEED,
    fit_kmeans,
    save_and_load,
    with_features,
)
from nightfare.operators.clusters import with_clusters
from nightfare.operators.features import fill_missing, filter_year, with_feature_ranges
from nightfare.operators.pricing import (
    feature_range_columns,
    compute_prices_from_features,
    scaled,
)
from nightfare.operators.scope import attach_hotel
from nightfare.operators.series import HOTEL_KEY, HotelSeries
from nightfare.operators.skew import SizedGroups, join_summary
from nightfare.operators.snapshots import COMPANY_NIGHT_KEY
from nightfare.operators.tiers import assign_tiers, compute_tier_floors, tier_number
from nightfare.plans.extracts import daily_performance, get_reported_days
from nightfare.plans.pricing import pricing_features
from nightfare.session import materialize
from nightfare.sources.catalog import Source, open_sources
from nightfare.sources.schemas import PRICED_COLUMNS

DEMAND_FEATURES = ("revpar", "occupancy", "adr")


def build_tier_points(
    spark: SparkSession, source: Source, config: RunConfig
) -> SizedGroups:
    """Build the input for tier fitting: the RevPAR of each hotel's performance rows this year."""
    days_df = filter_year(
        fill_missing(daily_performance(spark, source, config)), config.year
    )
    return SizedGroups(
        materialize(days_df.select("hotel_id", "considered_date", "revpar")), HOTEL_KEY
    )


def summarize_demand_tiers(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return the size and RevPAR range of each hotel's demand tiers, exactly as used in pricing."""
    points = build_tier_points(spark, source, config)
    tiered_df = assign_tiers(points, config.tier_count)
    return tiered_df.groupBy("hotel_id", "new_cluster").agg(
        *aliased_exprs(
            points="count(*)",
            min_revpar="min(revpar)",
            max_revpar="max(revpar)",
            mean_revpar="avg(revpar)",
        )
    )


def tier_count_selection(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    tier_counts: Sequence[int] = (2, 3, 4, 5, 6),
) -> DataFrame:
    """Compute the inertia and unexplained fraction of RevPAR variance per hotel and tier count."""
    points = build_tier_points(spark, source, config)
    # Shift values by the tier's lower bound before squaring to avoid catastrophic cancellation.
    tier_stats_df = (
        join_summary(points.rows, compute_tier_floors(points, tier_counts), HOTEL_KEY)
        .withColumn("floor", F.element_at("floors", tier_number()))
        .withColumn("excess", F.expr("revpar - floor"))
        .groupBy("hotel_id", "k", "floor")
        .agg(
            *aliased_exprs(
                size="count(*)",
                mean="avg(revpar)",
                within="sum(excess * excess) - sum(excess) * avg(excess)",
            )
        )
    )
    fit_window = Window.partitionBy("hotel_id", "k")
    overall_mean = F.sum(F.expr("size * mean")).over(fit_window) / F.sum("size").over(
        fit_window
    )
    return (
        tier_stats_df.withColumn(
            "between", F.col("size") * F.pow(F.col("mean") - overall_mean, 2)
        )
        .groupBy("hotel_id", "k")
        .agg(
            *aliased_exprs(
                tiers="int(count(*))",
                smallest_tier="min(size)",
                inertia="sum(within)",
                unexplained="try_divide(sum(within), sum(within + `between`))",
            )
        )
    )


def _with_scaled_features(days_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``scaled_<feature>`` columns, min-max scaled per company over one year of nights."""
    company_window = Window.partitionBy("company_id")
    range_columns = {}
    for name in features:
        min_column, max_column = feature_range_columns(name)
        range_columns |= {
            min_column: F.min(name).over(company_window),
            max_column: F.max(name).over(company_window),
        }
    scaled_columns = {f"scaled_{name}": scaled(name) for name in features}
    return days_df.withColumns(range_columns).withColumns(scaled_columns)


def multi_feature_tiers(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    features: Sequence[str] = DEMAND_FEATURES,
    tier_count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster this year's nights into tiers on several scaled features, one model per hotel.

    ``tier_count`` defaults to the number of tiers used in pricing. Tiers are numbered by minimum
    RevPAR, regardless of the features used.
    """
    tables = open_sources(spark, source)
    metric_columns = list(dict.fromkeys(["revpar", *features]))
    days_df = get_reported_days(tables, config.year_start, config.year_end)
    days_df = days_df.filter(all_not_null(*metric_columns)).select(
        *COMPANY_NIGHT_KEY, *metric_columns
    )
    columns, tier_count = days_df.columns, tier_count or config.tier_count

    def cluster_group(nights: pa.Table) -> pa.Table:
        points = np.column_stack(
            [nights[f"scaled_{name}"].to_numpy() for name in features]
        )
        labels = kmeans_labels(points, tier_count, seed)
        revpar = nights["revpar"].to_numpy()
        floors = [revpar[labels == label].min() for label in range(labels.max() + 1)]
        tiers = np.argsort(np.argsort(floors, kind="stable")) + 1
        return nights.select(columns).append_column(
            "new_cluster", pa.array(tiers[labels], "int32")
        )

    schema = days_df.withColumn("new_cluster", F.lit(None).cast("int")).schema
    tiered_df = (
        _with_scaled_features(days_df, features)
        .groupBy("company_id")
        .applyInArrow(cluster_group, schema)
    )
    return attach_hotel(tiered_df, tables.portfolio)


def prices_from_feature_tiers(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    features: Sequence[str] = ("revpar", "cf_occ", "cf_adr_by_room"),
    tier_count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Price every hotel using tiers clustered on the given features instead of RevPAR alone.

    Each feature is scaled over the hotel's year, with nulls imputed as 0. Tiers are numbered by
    minimum, then mean RevPAR. Past nights are also returned, with a null index and price.
    """
    tables = open_sources(spark, source).for_priced_hotels()
    untiered_df = pricing_features(spark, tables, config).drop("new_cluster")
    series = HotelSeries(untiered_df, tables.portfolio, in_place=True)
    feature_array = F.array(
        *(F.coalesce(scaled(name), F.lit(0.0)) for name in features)
    )
    points_df = with_feature_ranges(series.spread(), features).withColumn(
        "point", feature_array
    )
    clustered_df = with_clusters(
        points_df, len(features), tier_count or config.tier_count, seed
    )
    clustered_df = series.keep(clustered_df.select(*untiered_df.columns, "cluster"))

    # Aggregate to one row per hotel so the join and downstream pricing preserve hotel bucketing.
    cluster_order_df = (
        clustered_df.groupBy("hotel_id", "cluster")
        .agg(*aliased_exprs(floor="min(revpar)", mean="avg(revpar)"))
        .groupBy(*HOTEL_KEY)
        .agg(
            *aliased_exprs(
                by_demand="sort_array(collect_list(struct(floor, mean, cluster))).cluster"
            )
        )
    )
    result_columns = ("price_index", "dynamic_price")
    tier = F.expr("int(array_position(by_demand, cluster))")
    tiered_df = join_summary(clustered_df, cluster_order_df, HOTEL_KEY).withColumn(
        "new_cluster", tier
    )
    tiered_df = tiered_df.select(
        *(name for name in PRICED_COLUMNS if name not in result_columns)
    )
    is_upcoming = within("considered_date", config.today)
    masked_columns = {name: F.when(is_upcoming, F.col(name)) for name in result_columns}
    return compute_prices_from_features(tiered_df, config).withColumns(masked_columns)


def portfolio_demand_tiers(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign tiers to all nights with one saved model, so tiers are comparable across hotels."""
    tables = open_sources(spark, source)
    days_df = get_reported_days(tables, config.year_start, config.year_end)
    days_df = days_df.filter(all_not_null(*DEMAND_FEATURES)).filter(
        "inventory_rooms > 0"
    )
    feature_columns = [f"scaled_{name}" for name in DEMAND_FEATURES]
    points_df = _with_scaled_features(days_df, DEMAND_FEATURES).select(
        *COMPANY_NIGHT_KEY, *feature_columns
    )
    points_df = materialize(attach_hotel(points_df, tables.portfolio))
    if config.tier_count == 1 or points_df.isEmpty():
        return points_df.withColumn("new_cluster", F.lit(1))

    features_df = with_features(points_df, feature_columns)
    model = fit_kmeans(features_df, config.tier_count, seed, tolerance=1e-4)
    clustered_df = save_and_load(spark, model, output, "portfolio_tiers").transform(
        features_df
    )
    cluster_stats_df = clustered_df.groupBy("prediction").agg(
        *aliased_exprs(floor="min(scaled_revpar)", mean="avg(scaled_revpar)")
    )
    cluster_order = [
        row.prediction
        for row in cluster_stats_df.orderBy("floor", "mean").take(config.tier_count)
    ]
    tier = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered_df.select(*points_df.columns, tier.alias("new_cluster"))
