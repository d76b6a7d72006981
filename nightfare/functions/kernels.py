"""NumPy steps that run inside tasks, each on one group of bounded size."""

import sys

import numpy as np
from pyspark import cloudpickle

# The steps travel with their tasks, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_LLOYD_STEPS = 1000
# Squared distances within this factor tie, so that the order of a sum cannot decide between them.
TIE_TOLERANCE_FACTOR = 1 + 1e-9
# A centre rests once the square of its move is no more than this.
CONVERGENCE_TOLERANCE = 1e-18


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The matrix of squared Euclidean distances from each of ``points`` to each of ``others``."""
    total = np.zeros((len(points), len(others)))
    for axis in range(points.shape[1]):
        total += np.subtract.outer(points[:, axis], others[:, axis]) ** 2
    return total


def kmeans_labels(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Cluster into ``k`` non-empty clusters, or as many as there are distinct points.

    Starts as in k-means++ (Arthur and Vassilvitskii, 2007) and runs until no point moves. The
    order of the points does not affect which of them end up together.
    """
    distinct, origin, weights = np.unique(
        points, axis=0, return_inverse=True, return_counts=True
    )
    centres = kmeans_centres(distinct, weights, k, seed)
    return squared_distances(distinct, centres).argmin(axis=1)[origin.ravel()]


def kmeans_centres(
    distinct: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """The centres behind `kmeans_labels`, for distinct points that count ``weights`` times."""
    k = min(k, len(distinct))
    random = np.random.default_rng(seed)
    chosen = [random.choice(len(distinct), p=weights / weights.sum())]
    while len(chosen) < k:
        pull = weights * squared_distances(distinct, distinct[chosen]).min(axis=1)
        chosen.append(random.choice(len(distinct), p=pull / pull.sum()))

    centres, labels = distinct[chosen], None
    for _ in range(_MAX_LLOYD_STEPS):
        distances = squared_distances(distinct, centres)
        nearest = distances.argmin(axis=1)
        sizes = np.bincount(nearest, weights, k)
        if not sizes.all():
            centres[sizes.argmin()] = distinct[distances.min(axis=1).argmax()]
        elif np.array_equal(nearest, labels):
            break
        else:
            labels = nearest
            sums = [np.bincount(labels, weights * values, k) for values in distinct.T]
            centres = np.column_stack(sums) / sizes[:, None]
    return centres


def run_lloyd_iterations(
    distinct: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Move the centres to the means until they rest. A lost one restarts at the furthest point.

    Ties go to the first centre and to the highest point.
    """
    while True:
        distances = squared_distances(distinct, centres)
        gaps = distances.min(axis=1)
        labels = (distances <= gaps[:, None] * TIE_TOLERANCE_FACTOR).argmax(axis=1)
        sizes = np.bincount(labels, weights, len(centres))[:, None]
        sums = [
            np.bincount(labels, weights * values, len(centres)) for values in distinct.T
        ]
        furthest = max(distinct[gaps == gaps.max()].tolist())
        moved = np.where(sizes > 0, np.column_stack(sums) / sizes.clip(1), furthest)
        if (
            sizes.all()
            and ((moved - centres) ** 2).sum(axis=1).max() <= CONVERGENCE_TOLERANCE
        ):
            return moved
        centres = moved


def seasonal_smoothing(
    values: np.ndarray, seasons: np.ndarray, level_gain: float, season_gain: float
) -> tuple[list[float], list[float]]:
    """Additive exponential smoothing (Winters, 1960): each value's forecast and the level after."""
    level, effects = float(values[0]), {}
    forecasts, levels = [], []
    for value, season in zip(values.tolist(), seasons.tolist()):
        effect = effects.get(season, 0.0)
        forecasts.append(level + effect)
        level = level_gain * (value - effect) + (1 - level_gain) * level
        effects[season] = season_gain * (value - level) + (1 - season_gain) * effect
        levels.append(level)
    return forecasts, levels
