"""Enhanced suffix arrays (Abouelhoda, Kurtz and Ohlebusch, 2004) for a batch of texts.

The texts are concatenated into one symbol array. They use disjoint alphabets and each ends in a
unique sentinel, so common prefixes never cross text boundaries.
"""

from dataclasses import dataclass

import numpy as np

from nightfare.llm.arrays import runs


@dataclass(frozen=True)
class Intervals:
    """LCP intervals: the suffixes with ranks in ``[low, high)`` share a prefix of length ``depth``.

    The next symbol splits each interval into children. The largest is ``[big_low, big_high)``.
    """

    depth: np.ndarray
    low: np.ndarray
    high: np.ndarray
    big_low: np.ndarray
    big_high: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "Intervals":
        return Intervals(*(column[indices] for column in vars(self).values()))


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    size = len(symbols)
    suffixes = np.arange(size)
    pending_ranks = np.arange(size)
    inverse = np.empty(size, np.int64)
    keys, prefix_length = symbols, 1
    while len(pending_ranks):
        order = np.argsort(keys)
        sorted_suffixes = suffixes[pending_ranks] = suffixes[pending_ranks[order]]
        run_starts, run_lengths = runs(keys[order])
        inverse[sorted_suffixes] = np.repeat(pending_ranks[run_starts], run_lengths)
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        pending_ranks = pending_ranks[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        keys = (
            inverse[sorted_suffixes] * size + inverse[sorted_suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffixes, inverse


def match_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length for each pair of distinct positions, advancing by ``step``."""
    lengths, pending, width = np.zeros(len(first), np.int64), np.arange(len(first)), 1
    while len(pending):
        width = min(width, len(symbols) // len(pending) + 1)
        offsets = (lengths[pending, None] + np.arange(width)) * step
        windows = (
            symbols.take(starts[pending, None] + offsets, mode="wrap")
            for starts in (first, second)
        )
        is_equal = np.equal(*windows)
        all_equal = is_equal.all(axis=1)
        lengths[pending] += np.where(all_equal, width, is_equal.argmin(axis=1))
        pending, width = pending[all_equal], 2 * width
    return lengths


def build_lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in rank.

    The first and last entries are 0. If adjacent suffixes are preceded by the same symbol, their
    LCP is one less than that of the pair starting one position earlier, so only the remaining
    (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    first_symbols = symbols[suffixes]
    prev_symbols = symbols[suffixes - 1]
    ranks = (
        np.flatnonzero(
            (first_symbols[1:] == first_symbols[:-1])
            & (prev_symbols[1:] != prev_symbols[:-1])
        )
        + 1
    )
    match_ends = np.arange(len(symbols))
    match_ends[suffixes[ranks]] += match_lengths(
        symbols, suffixes[ranks], suffixes[ranks - 1], 1
    )
    return np.append(np.maximum.accumulate(match_ends)[suffixes] - suffixes, 0)


def lcp_intervals(lcp: np.ndarray, min_size: int) -> Intervals:
    """Return all LCP intervals of positive depth that contain at least ``min_size`` suffixes."""
    last_index = len(lcp) - 1
    splits = np.flatnonzero(lcp)
    low = _previous_smaller(lcp, splits)
    high = last_index - _previous_smaller(lcp[::-1], last_index - splits)
    selected = np.flatnonzero(high - low >= min_size)
    selected = selected[
        np.argsort(low[selected] * len(lcp) + high[selected], kind="stable")
    ]
    splits = splits[selected]
    low = low[selected]
    high = high[selected]

    # Each split point ends a child interval, and the last child starts at the last split point.
    run_starts, run_lengths = runs(low, high)
    child_starts = np.roll(splits, 1)
    child_starts[run_starts] = low[run_starts]
    last_splits = splits[run_starts + run_lengths - 1]
    low = low[run_starts]
    high = high[run_starts]
    max_child_keys = np.maximum.reduceat(
        (splits - child_starts) * len(lcp) + child_starts, run_starts
    )
    largest_size, largest_low = np.divmod(
        np.maximum(max_child_keys, (high - last_splits) * len(lcp) + last_splits),
        len(lcp),
    )
    return Intervals(
        lcp[last_splits], low, high, largest_low, largest_low + largest_size
    )


def _previous_smaller(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the nearest preceding index with a smaller value for each position. One must exist."""

    def search(
        minima: np.ndarray, ends: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        indices = ends - 1
        unresolved = np.flatnonzero(minima[indices] >= thresholds)
        if len(unresolved):
            pair_minima = np.minimum(minima[:-1:2], minima[1::2])
            right = (
                2 * search(pair_minima, ends[unresolved] // 2, thresholds[unresolved])
                + 1
            )
            indices[unresolved] = right - (minima[right] >= thresholds[unresolved])
        return indices

    return search(values, positions, values[positions])
