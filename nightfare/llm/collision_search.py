"""Approximate nearest neighbours by query-aware collision counting (QALSH; Huang et al., 2015).

Every vector is projected onto many random lines, and each line's projections are kept sorted.
A vector *collides* with a query on a line if it lies in a window centred on the query's projection.
Widening the windows replaces rehashing for a larger radius. Exact distances are computed only for
vectors that collide on enough lines.

The vectors are range-partitioned into cells by their projections, and oversized cells are further
sharded by id. A query first searches one shard of its own cell to obtain a search radius, and then
only the shards within that radius. In each of the two passes, a shard is indexed once and its
queries are streamed through the index. If neighbours are about as far apart as any two vectors, as
in high-dimensional noise, no shards can be pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightfare.llm.arrays import to_list_array, runs
from nightfare.llm.corpus import configure_session, shard_count
from nightfare.llm.projection_cells import ProjectionTree
from nightfare.session import stage

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_SHARD_KEYS = ["length", "cell", "part"]
_QUERIES_PER_STEP = 256
_LEAST_GROWTH, _MOST_GROWTH = 1.05, 4
_ROUNDING_TOLERANCE = 1e-12
_TRIAL_DIRECTIONS = 1_000


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for the collision-counting search.

    On each projection line, the window extends ``half_width`` radii to either side of the query.
    There are two lines per dimension, clamped between ``min_lines`` and ``max_lines``. The collision
    threshold is set so that a vector at the search radius is missed with a probability of about
    ``miss_rate``; nearer vectors are missed less often.
    """

    min_lines: int = 128
    max_lines: int = 256
    half_width: float = 1.5
    miss_rate: float = 0.01
    shard_rows: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double precision.
    Ties go to the smaller id. A query is compared only with vectors of the same dimension,
    excluding the one with its own id.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros, or contains a
    null or non-finite value. Rows are deduplicated by id, keeping the vector that sorts first. If
    either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("Need k >= 1")
    configure_session(vectors.sparkSession)
    vectors = stage(_clean_vectors(vectors))
    cells = ProjectionTree.of(
        vectors, shard_count(vectors.count(), settings.shard_rows), settings.seed
    )

    @F.arrow_udf("long")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(cells.homes(batch))

    cell_sizes = vectors.groupBy(assign_cells("embedding").alias("cell")).count()
    # Safe to broadcast: there are at most a few thousand cells.
    parts = stage(
        cell_sizes.selectExpr("cell", f"ceil(count / {settings.shard_rows}) AS parts")
    )
    parts, num_partitions = (
        F.broadcast(parts),
        parts.agg(F.sum("parts")).first()[0] or 1,
    )

    def assign_shards(rows: DataFrame) -> DataFrame:
        with_cells = rows.withColumn("cell", assign_cells("embedding")).join(
            parts, "cell", "left"
        )
        return with_cells.withColumn(
            "part", F.expr("pmod(xxhash64(vec_id), coalesce(parts, 1))")
        )

    def search(sharded_queries: DataFrame) -> DataFrame:
        columns = ("size(embedding) AS length", "cell", "part", "vec_id", "embedding")
        sharded_vectors = assign_shards(vectors).selectExpr(*columns, "NULL AS radius")
        return (
            sharded_vectors.union(sharded_queries.selectExpr(*columns, "radius"))
            .repartition(num_partitions, *_SHARD_KEYS)
            .sortWithinPartitions(*_SHARD_KEYS, "radius")
            .mapInArrow(partial(_search_shards, k, settings), _NEIGHBOUR_SCHEMA)
        )

    queries = stage(assign_shards(_clean_vectors(queries)).drop("parts"))
    neighbours = stage(search(queries.withColumn("radius", F.lit(math.inf))))
    neighbours = neighbours.union(
        search(_further_shards(queries, neighbours, k, cells, parts))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = neighbours.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class CollisionIndex:
    """Sorted projection index for one shard. ``verified`` counts exact distance computations."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, settings: SearchSettings
    ) -> None:
        self._ids = ids
        self._points = points
        self.verified = 0
        self._lines = _sample_projection_directions(settings, points.shape[1])
        self._half_width = settings.half_width
        self._threshold = _collision_threshold(settings, self._lines)
        projections = self._lines @ points.T
        self._order = projections.argsort(axis=1)
        self._sorted = np.take_along_axis(projections, self._order, axis=1)

    def search(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        k: int,
        max_radii: np.ndarray | None = None,
    ) -> pa.Table:
        """Widen each query's windows until ``k`` verified vectors lie within its radius.

        A query with a finite maximum radius starts at that radius and returns nothing beyond it.
        """
        max_radii = np.full(len(ids), np.inf) if max_radii is None else max_radii
        centres = self._lines @ points.T
        lows = self._places(centres, "left")
        highs = lows.copy()
        radii = np.maximum(
            self._first_radii(centres, lows, k), np.nan_to_num(max_radii, posinf=0)
        )
        collisions = np.zeros((len(ids), len(self._ids)), np.int16)
        unverified = ids[:, None] != self._ids
        top_k = [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)

        active = np.ones(len(ids), dtype=bool)
        while active.any():
            half_widths = radii * self._half_width
            new_lows = self._places(centres - half_widths, "left")
            new_highs = self._places(centres + half_widths, "right")
            for query in np.flatnonzero(active):
                bounds = new_lows[query], lows[query], highs[query], new_highs[query]
                collisions[query] += self._newly_covered(*bounds)
                unbounded = not radii[query] < np.inf
                is_candidate = unverified[query] & (
                    (collisions[query] >= self._threshold) | unbounded
                )
                unverified[query] &= ~is_candidate
                top_k[query] = _, distances = self._verify(
                    points[query], is_candidate, *top_k[query], k
                )
                cutoff = min(
                    distances[-1] if len(distances) == k else np.inf, max_radii[query]
                )
                active[query] = cutoff > radii[query] and unverified[query].any()
                radii[query] = min(
                    radii[query] * self._growth(collisions[query], k), cutoff
                )
            lows, highs = new_lows, new_highs

        neighbours, distances = zip(*top_k)
        query_indices = np.repeat(np.arange(len(ids)), list(map(len, neighbours)))
        scores = np.concatenate(distances)
        results = {
            "query_id": ids[query_indices],
            "vec_id": np.concatenate(neighbours),
            "score": scores,
        }
        return pa.table(results).filter(scores <= max_radii[query_indices])

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return each query's insertion index in each line's sorted projections."""
        return np.array(
            [
                line.searchsorted(targets, side)
                for line, targets in zip(self._sorted, values)
            ]
        ).T

    def _first_radii(
        self, centres: np.ndarray, places: np.ndarray, k: int
    ) -> np.ndarray:
        """Estimate initial radii from the data: the median gap to the ``k``-th next projection."""
        kth_values = np.take_along_axis(
            self._sorted, (places.T + k).clip(max=len(self._ids) - 1), 1
        )
        tolerance = (
            _ROUNDING_TOLERANCE * np.abs(centres).max(axis=0) + np.finfo(float).tiny
        )
        return np.median(np.abs(kth_values - centres), axis=0) + tolerance

    def _growth(self, collisions: np.ndarray, k: int) -> float:
        """Estimate the radius growth factor needed for ``k`` vectors to reach the threshold.

        Collision counts grow more slowly than the radius, so their ratio does not overshoot.
        """
        kth_index = max(len(collisions) - k, 0)
        ratio = self._threshold / max(np.partition(collisions, kth_index)[kth_index], 1)
        return min(max(ratio, _LEAST_GROWTH), _MOST_GROWTH)

    def _newly_covered(self, *bounds: np.ndarray) -> np.ndarray:
        """Count, per vector, the lines on which it lies between the old and new window bounds."""
        hits = []
        for line, new_low, low, high, new_high in zip(
            self._order, *map(np.ndarray.tolist, bounds)
        ):
            hits += line[new_low:low], line[high:new_high]
        return np.bincount(np.concatenate(hits), minlength=len(self._ids))

    def _verify(
        self,
        point: np.ndarray,
        is_candidate: np.ndarray,
        ids: np.ndarray,
        distances: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact distances for the candidates and merge them into the current top ``k``."""
        self.verified += int(is_candidate.sum())
        ids = np.concatenate((ids, self._ids[is_candidate]))
        distances = np.concatenate(
            (distances, np.linalg.norm(self._points[is_candidate] - point, axis=1))
        )
        nearest = np.lexsort((ids, distances))[:k]
        return ids[nearest], distances[nearest]


def _sample_projection_directions(
    settings: SearchSettings, dimensions: int
) -> np.ndarray:
    """Sample Gaussian directions in orthogonal blocks to reduce the variance of collision counts."""
    rng = np.random.default_rng(settings.seed)
    blocks = []
    num_lines = min(max(2 * dimensions, settings.min_lines), settings.max_lines)
    for offset in range(0, num_lines, dimensions):
        samples = rng.normal(size=(dimensions, min(dimensions, num_lines - offset)))
        blocks.append((np.linalg.qr(samples)[0] * np.linalg.norm(samples, axis=0)).T)
    return np.concatenate(blocks)


def _collision_threshold(settings: SearchSettings, lines: np.ndarray) -> int:
    """Estimate the ``miss_rate`` quantile of collision counts for random vectors at the radius."""
    rng = np.random.default_rng(settings.seed + 1)
    offsets = rng.normal(size=(lines.shape[1], _TRIAL_DIRECTIONS))
    in_window = np.abs(lines @ offsets) <= settings.half_width * np.linalg.norm(
        offsets, axis=0
    )
    return max(1, int(np.quantile(in_window.sum(axis=0), settings.miss_rate)))


def _clean_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        rows.filter(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _further_shards(
    queries: DataFrame,
    found: DataFrame,
    k: int,
    cells: ProjectionTree,
    parts: DataFrame,
) -> DataFrame:
    """Replicate each query to every other shard within its current ``k``-th neighbour distance."""

    def add_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            sub_batch for batch in batches for sub_batch in _split_query_batch(batch)
        ):
            query_indices, cell_ids = cells.reached(
                chunk["embedding"], chunk["radius"].to_numpy()
            )
            cell_lists = to_list_array(
                cell_ids[query_indices.argsort()],
                np.bincount(query_indices, minlength=len(chunk)),
            )
            yield chunk.append_column("cells", cell_lists)

    radii = found.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.max("score")).alias("radius")
    )
    bounded_queries = queries.join(radii, "vec_id", "left").fillna(math.inf, ["radius"])
    return (
        bounded_queries.mapInArrow(
            add_candidate_cells, f"{bounded_queries.schema.toDDL()}, cells array<long>"
        )
        .selectExpr(
            "vec_id",
            "embedding",
            "radius",
            "(cell, part) AS home",
            "explode(cells) cell",
        )
        .join(parts, "cell")
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .filter("(cell, part) != home")
    )


def _split_query_batch(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        rows.slice(start, _QUERIES_PER_STEP)
        for start in range(0, len(rows), _QUERIES_PER_STEP)
    ]


def _search_shards(
    k: int, settings: SearchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard and run its queries.

    Input must be sorted by shard, with each shard's vectors (null radius) before its queries.
    """

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = list(
                map(
                    np.array,
                    [*batch.select(_SHARD_KEYS).columns, batch["radius"].is_valid()],
                )
            )
            for start, size in zip(*runs(*keys)):
                yield tuple(key[start] for key in keys), batch.slice(start, size)

    indexed_shard = index = None
    for (*shard, is_query), group in groupby(iter_keyed_slices(), itemgetter(0)):
        slices = map(itemgetter(1), group)
        if not is_query:
            vectors = pa.Table.from_batches(slices)
            indexed_shard = shard
            index = CollisionIndex(*_to_numpy_arrays(vectors), settings)
        elif shard == indexed_shard:
            for chunk in (
                sub_batch for batch in slices for sub_batch in _split_query_batch(batch)
            ):
                neighbours = index.search(
                    *_to_numpy_arrays(chunk), k, chunk["radius"].to_numpy()
                )
                yield from neighbours.to_batches()


def _to_numpy_arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    points = pc.list_flatten(rows["embedding"]).to_numpy().astype(float)
    return rows["vec_id"].to_numpy(), points.reshape(len(rows), -1)
