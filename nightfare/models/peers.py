"""Hotel segmentation and similarity search based on weekly and seasonal demand profiles."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.models.fitting import DEFAULT_SEED, fit_kmeans
from nightfare.operators.neighbours import CELL_SIZE, find_nearest_neighbours
from nightfare.operators.skew import join_summary
from nightfare.plans.extracts import get_reported_days
from nightfare.session import materialize
from nightfare.sources.catalog import Source, Sources, open_sources

_MIN_NIGHTS = 28

# One predicate per profile dimension: Monday to Sunday, then the four quarters.
_PROFILE_SEGMENTS = (
    *(f"weekday(considered_date) = {weekday}" for weekday in range(7)),
    *(f"quarter(considered_date) = {quarter}" for quarter in range(1, 5)),
)


def build_demand_profiles(tables: Sources, year: int) -> DataFrame:
    """Build each hotel's ``profile``: occupancy by weekday and quarter, relative to its mean."""
    profile_sql = ", ".join(
        f"coalesce(try_divide(avg(if({predicate}, occupancy, NULL)), avg(occupancy)), 1)"
        for predicate in _PROFILE_SEGMENTS
    )
    profiles_df = (
        get_reported_days(tables, date(year, 1, 1), date(year, 12, 31))
        .filter(all_not_null("occupancy"))
        .groupBy("company_id")
        .agg(
            *aliased_exprs(
                nights="count(*)",
                mean="avg(occupancy)",
                profile=f"array({profile_sql})",
            )
        )
        .filter(f"nights >= {_MIN_NIGHTS} AND mean > 0")
    )
    hotels_df = tables["hotels"].selectExpr("id AS hotel_id", "company_id")
    return materialize(
        join_summary(hotels_df, profiles_df, ["company_id"]).select(
            "hotel_id", "company_id", "profile"
        )
    )


def hotel_segments(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    segments: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster hotels by last year's demand profile. Segment 1 is the largest."""
    profiles_df = build_demand_profiles(
        open_sources(spark, source), config.year - 1
    ).drop("company_id")
    if segments == 1 or profiles_df.isEmpty():
        return profiles_df.withColumn("segment", F.lit(1))

    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    clustered_df = fit_kmeans(features_df, segments, seed, tolerance=1e-6).transform(
        features_df
    )
    cluster_stats_df = clustered_df.groupBy("prediction").agg(
        *aliased_exprs(size="count(*)", first="min(hotel_id)")
    )
    cluster_order = [
        row.prediction
        for row in cluster_stats_df.orderBy(F.desc("size"), "first").take(segments)
    ]
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered_df.select("hotel_id", "profile", segment.alias("segment"))


def _select_bottom_n_hotels(
    hotels_df: DataFrame, partition_key: str, n: int
) -> DataFrame:
    # Spark also applies this limit before the shuffle, so no task receives an entire large group.
    row_number = F.row_number().over(
        Window.partitionBy(partition_key).orderBy("hotel_id")
    )
    return (
        hotels_df.withColumn("place", row_number).filter(f"place <= {n}").drop("place")
    )


def similar_hotels(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    peers: int = 5,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each hotel's nearest neighbours in other companies by last year's demand profile.

    With more than ``cell_size`` distinct profiles the search is approximate, but distances are
    always exact. Each company has one profile, so the ``peers + 1`` nearest profiles contain enough
    hotels from other companies. Hotels sharing a profile are equidistant, so it is sufficient to
    keep ``2 * peers`` candidates per profile, at most ``peers`` from any one company.
    """
    hotels_df = build_demand_profiles(open_sources(spark, source), config.year - 1)
    profiles_df = materialize(
        hotels_df.groupBy("profile").agg(*aliased_exprs(id="min(hotel_id)"))
    )
    hotels_df = hotels_df.join(profiles_df, "profile").drop("profile")
    neighbours_df = find_nearest_neighbours(
        profiles_df.withColumnRenamed("profile", "point"),
        len(_PROFILE_SEGMENTS),
        peers + 1,
        cell_size,
    )
    candidates_df = _select_bottom_n_hotels(
        _select_bottom_n_hotels(hotels_df, "company_id", peers), "id", 2 * peers
    )
    shortlists_df = (
        neighbours_df.join(
            candidates_df.withColumnRenamed("id", "neighbour"), "neighbour"
        )
        .groupBy("id")
        .agg(
            *aliased_exprs(
                shortlist="sort_array(collect_list(struct(distance, hotel_id, company_id)))"
            )
        )
    )
    nearest_peers = (
        f"slice(filter(shortlist, other -> other.company_id != company_id), 1, {peers})"
    )
    return (
        join_summary(hotels_df, shortlists_df, ["id"])
        .selectExpr("hotel_id", f"posexplode({nearest_peers}) AS (place, peer)")
        .select(
            "hotel_id",
            *aliased_exprs(peer_rank="place + 1", peer_id="peer.hotel_id"),
            "peer.distance",
        )
    )
