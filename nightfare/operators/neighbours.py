"""Approximate nearest neighbours, with a per-point search cost independent of dataset size.

The space is partitioned recursively, as in a k-d tree, until every cell is small, and each point
searches only its own cell. A split can separate two neighbours, so several randomly rotated trees
are built in parallel (Silpa-Anan and Hartley, 2008). No points are collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightfare.functions.columns import aliased_exprs
from nightfare.functions.kernels import squared_distances
from nightfare.operators.skew import broadcast_if_small
from nightfare.session import materialize

CELL_SIZE = 512
NUM_TREES = 12


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, count: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the ``count`` nearest ids found per ``id``, as ``neighbour``, with their ``distance``.

    ``points`` must have a unique bigint ``id`` and a distinct ``point`` array. A point is its own
    nearest neighbour. If all points fit in one cell, the result is exact.
    """

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids = cell["id"].to_numpy()
        coordinates = (
            cell["point"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        )
        sq_distances = squared_distances(coordinates, coordinates)
        nearest_indices = np.argpartition(
            sq_distances, min(count, len(cell)) - 1, axis=1
        )[:, :count]
        return pa.table(
            {
                "id": ids.repeat(nearest_indices.shape[1]),
                "neighbour": ids[nearest_indices].ravel(),
                "distance": np.sqrt(
                    np.take_along_axis(sq_distances, nearest_indices, axis=1)
                ).ravel(),
            }
        )

    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour")
    return (
        assign_forest_cells(points, dimensions, max(cell_size, 4 * count))
        .groupBy("cell")
        .applyInArrow(search_cell, "id bigint, neighbour bigint, distance double")
        .repartition("id")
        .groupBy("id", "neighbour")
        .agg(*aliased_exprs(distance="min(distance)"))
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(f"rank <= {count}")
        .drop("rank")
    )


def assign_forest_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    """Return one rotated copy of each point per tree, with its path in that tree as ``cell``.

    Cells are split near the median of their highest-variance axis to keep them balanced. A small
    jitter derived from the id breaks ties, so even groups of near-identical points can be split.
    """
    if points.count() <= cell_size:
        return points.selectExpr("id", "point", "'' AS cell")
    rotations = np.linalg.qr(
        np.random.default_rng(0).normal(size=(NUM_TREES, dimensions, dimensions))
    )
    matrices = F.from_json(
        F.lit(str(rotations[0].tolist())), "array<array<array<double>>>"
    )
    dot_product_sql = (
        "aggregate(zip_with(line, point, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    )
    cells = materialize(
        points.select(
            "id", "point", F.posexplode(matrices).alias("tree", "matrix")
        ).selectExpr(
            "id",
            f"transform(matrix, line -> {dot_product_sql}) AS point",
            "string(tree) AS cell",
        )
    )
    variances_sql = ", ".join(
        f"struct(var_pop(point[{axis}]) AS v, {axis} AS axis)"
        for axis in range(dimensions)
    )
    jittered_coordinate = F.expr(
        "point[axis] + (1 + abs(point[axis])) * 1e-12 * xxhash64(id) / pow(2, 63)"
    )
    branch_sql = (
        "CASE WHEN place <= middle THEN 'L' WHEN place > middle THEN 'R' ELSE '' END"
    )
    while True:
        split_axes = materialize(
            cells.groupBy("cell")
            .agg(
                *aliased_exprs(
                    size="count(*)", axis=f"array_max(array({variances_sql})).axis"
                )
            )
            .filter(f"size > {cell_size}")
        )
        projected = cells.join(
            broadcast_if_small(split_axes), "cell", "left"
        ).withColumn("place", jittered_coordinate)
        medians = materialize(
            projected.groupBy("cell")
            .agg(
                *aliased_exprs(
                    middle="percentile_approx(place, 0.5, 100)", top="max(place)"
                )
            )
            .filter("middle < top")
        )
        if medians.isEmpty():
            return cells
        with_medians = projected.join(broadcast_if_small(medians), "cell", "left")
        cells = materialize(
            with_medians.selectExpr("id", "point", f"cell || {branch_sql} AS cell")
        )
