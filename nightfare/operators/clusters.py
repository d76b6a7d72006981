"""Multidimensional k-means, with one model per hotel.

Each hotel's centres are initialized by clustering a fixed-size, hash-based sample of its distinct
points. Lloyd's algorithm then runs over all of its points: in a single task or, for oversized
groups, as distributed aggregations. Both paths run the same iterations, so the group size limit
does not affect cluster assignments.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightfare.functions.columns import aliased_exprs
from nightfare.functions.kernels import (
    TIE_TOLERANCE_FACTOR,
    CONVERGENCE_TOLERANCE,
    kmeans_centres,
    run_lloyd_iterations,
)
from nightfare.operators.skew import SizedGroups
from nightfare.session import materialize, stage

_STARTING_POINTS = 1000
_SQUARED_DISTANCE_SQL = "aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x)"


def with_clusters(rows: DataFrame, dimensions: int, k: int, seed: int) -> DataFrame:
    """Fit ``k`` centres per hotel and add ``cluster``, the index of the one nearest to ``point``.

    No cluster is empty. A hotel with fewer than ``k`` distinct points gets one cluster per point.
    """
    sample_size = max(_STARTING_POINTS, k)

    def fit_hotel(group: pa.Table) -> pa.Table:
        group = group.sort_by("lot")
        coordinates = (
            group["point"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        )
        weights = group["count"].to_numpy()
        initial_centres = kmeans_centres(
            coordinates[:sample_size], weights[:sample_size], k, seed
        )
        centres = (
            run_lloyd_iterations(coordinates, weights, initial_centres)
            if len(group) > sample_size
            else initial_centres
        )
        return pa.table(
            {"hotel_id": group["hotel_id"][:1], "centres": [centres.tolist()]}
        )

    def fit_local(points: DataFrame) -> DataFrame:
        schema = "hotel_id bigint, centres array<array<double>>"
        return points.groupBy("hotel_id").applyInArrow(fit_hotel, schema)

    def fit_distributed(points: DataFrame) -> DataFrame:
        sample_rank = F.row_number().over(Window.partitionBy("hotel_id").orderBy("lot"))
        sample = points.withColumn("drawn", sample_rank).filter(
            f"drawn <= {sample_size}"
        )
        return _iterate_until_converged(points, fit_local(sample), dimensions)

    distinct_points = (
        rows.groupBy("hotel_id", "point").count().withColumn("lot", F.xxhash64("point"))
    )
    centres = SizedGroups.staged(distinct_points, ["hotel_id"]).apply(
        fit_local, fit_distributed
    )
    return _assign_nearest_cluster(rows, stage(centres)).select(
        *rows.columns, "cluster"
    )


def _assign_nearest_cluster(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the nearest ``cluster`` (1-based) and the squared distance to its centre as ``gap``."""
    is_nearest_sql = f"transform(gaps, own -> own <= gap * {TIE_TOLERANCE_FACTOR}D)"
    return (
        rows.join(centres, "hotel_id")
        .withColumn(
            "gaps", F.expr(f"transform(centres, centre -> {_SQUARED_DISTANCE_SQL})")
        )
        .withColumn("gap", F.array_min("gaps"))
        .withColumn("cluster", F.array_position(F.expr(is_nearest_sql), True))
    )


def _iterate_until_converged(
    points: DataFrame, centres: DataFrame, dimensions: int
) -> DataFrame:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters at the furthest point."""
    mean_sql = ", ".join(
        f"sum(point[{axis}] * count) / sum(count)" for axis in range(dimensions)
    )
    centres = materialize(centres)
    while True:
        centre_updates = materialize(
            _assign_nearest_cluster(points, centres)
            .groupBy("hotel_id", "centres", "cluster")
            .agg(
                *aliased_exprs(
                    point=f"array({mean_sql})", furthest="max(struct(gap, point))"
                )
            )
            .withColumn("centre", F.expr("centres[cluster - 1]"))
            .groupBy("hotel_id", "centres")
            .agg(
                *aliased_exprs(
                    means="map_from_entries(collect_list(struct(cluster, point)))",
                    spare="max(furthest).point",
                    moving=f"count(*) < size(centres) OR max({_SQUARED_DISTANCE_SQL}) > {CONVERGENCE_TOLERANCE}",
                )
            )
        )
        new_centres_sql = "transform(centres, (centre, at) -> coalesce(means[at + 1], spare)) AS centres"
        centres = centre_updates.selectExpr("hotel_id", new_centres_sql)
        if centre_updates.filter("moving").isEmpty():
            return centres
