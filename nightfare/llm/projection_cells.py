"""Partition vectors into similarly sized cells by ranges of their projections onto random axes.

The axes are orthonormal, so the distance from a query to a cell's ranges is a lower bound on its
distance to any vector in that cell. Split thresholds come from a bounded sample. They only affect
cell assignment and never cause a neighbour to be missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_AXES = 32
_MAX_DEPTH = 12
_SAMPLED_PER_CELL = 64


def project_vectors(vectors: pa.Array, seed: int) -> np.ndarray:
    """Return one row of projected coordinates per vector, using separate axes per vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    projections = np.zeros((len(vectors), _AXES))
    for length in np.unique(lengths):
        axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(length, _AXES)))[0]
        matrix = (
            vectors.filter(lengths == length).flatten().to_numpy().reshape(-1, length)
        )
        projections[lengths == length, : axes.shape[1]] = matrix @ axes
    return projections


@dataclass(frozen=True)
class ProjectionTree:
    """A balanced tree of splits. The root is 1; node ``n`` has children ``2n`` and ``2n + 1``."""

    depth: int
    seed: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, min_cells: int, seed: int) -> ProjectionTree:
        """Build at least ``min_cells`` cells, capped at 4,096, from ``vec_id`` and ``embedding``."""

        @F.arrow_udf("array<double>")
        def project_udf(batch: pa.Array) -> pa.Array:
            return pa.array(list(project_vectors(batch, seed)), pa.list_(pa.float64()))

        depth = min((min_cells - 1).bit_length(), _MAX_DEPTH)
        axes = np.zeros(2**depth, int)
        thresholds = np.zeros(2**depth)
        if depth:
            sample_modulus = max(vectors.count() // (_SAMPLED_PER_CELL << depth), 1)
            sample_df = vectors.filter(
                F.pmod(F.xxhash64("vec_id"), F.lit(sample_modulus)) == 0
            )
            sample = pc.list_flatten(
                sample_df.select(project_udf("embedding")).toArrow()[0]
            ).to_numpy()
            node_points = {1: sample.reshape(-1, _AXES)}
            for node in range(1, 2**depth):
                if len(points := node_points.pop(node)):
                    axes[node] = points.var(axis=0).argmax()
                    thresholds[node] = np.median(points[:, axes[node]])
                go_right = points[:, axes[node]] > thresholds[node]
                node_points[2 * node], node_points[2 * node + 1] = (
                    points[~go_right],
                    points[go_right],
                )
        return cls(depth, seed, axes, thresholds)

    def homes(self, vectors: pa.Array) -> np.ndarray:
        """Return the id of the cell that contains each vector."""
        projections = project_vectors(vectors, self.seed)
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                projections[np.arange(len(nodes)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes

    def reached(
        self, vectors: pa.Array, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each vector's index with every cell that may have a neighbour within its radius."""
        projections = project_vectors(vectors, self.seed)
        indices = np.arange(len(vectors))
        padded_radii = radii + 1e-9 * np.abs(projections).max(axis=1)
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            margins = projections[indices, self.axes[nodes]] - self.cuts[nodes]
            go_left = margins <= padded_radii[indices]
            go_right = -margins <= padded_radii[indices]
            indices = np.concatenate((indices[go_left], indices[go_right]))
            nodes = np.concatenate((2 * nodes[go_left], 2 * nodes[go_right] + 1))
        return indices, nodes
