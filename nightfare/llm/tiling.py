"""Greedy string tiling (Wise, 1993) of two token sequences using Karp-Rabin matching."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from nightfare.llm.words import RunningHash


class Tile(NamedTuple):
    """A token span shared by an item and a document. Positions are zero-based token offsets."""

    item_start: int
    doc_start: int
    length: int


class _UnmarkedPositions:
    """Candidate match starts, each with the number of consecutive unmarked tokens available."""

    def __init__(self, starts: np.ndarray, end: int) -> None:
        self.starts, self.room = starts, end - starts

    def fitting(self, length: int) -> np.ndarray:
        return self.starts[self.room >= length]

    def mark(self, start: int, length: int) -> None:
        is_before_end = self.starts < start + length
        self.room[is_before_end] = np.minimum(
            self.room[is_before_end], start - self.starts[is_before_end]
        )


def greedy_tiles(
    tokens: np.ndarray,
    hashes: RunningHash,
    item: range,
    document: range,
    min_match: int,
) -> list[Tile]:
    """Repeatedly mark the longest unmarked match of at least ``min_match`` tokens as a tile.

    ``item`` and ``document`` are index ranges into ``tokens``. Ties are broken by earliest position
    in the item, then in the document. Hash matches are verified by comparing the tokens.
    """
    item_starts, doc_starts = (
        np.arange(span.start, span.stop - min_match + 1) for span in (item, document)
    )
    item_seeds = hashes.of(item_starts, min_match)
    doc_seeds = hashes.of(doc_starts, min_match)
    item_unmarked = _UnmarkedPositions(
        item_starts[np.isin(item_seeds, doc_seeds)], item.stop
    )
    doc_unmarked = _UnmarkedPositions(
        doc_starts[np.isin(doc_seeds, item_seeds)], document.stop
    )

    def find_candidates(length: int) -> np.ndarray:
        starts = item_unmarked.fitting(length)
        doc_hashes = hashes.of(doc_unmarked.fitting(length), length)
        return starts[np.isin(hashes.of(starts, length), doc_hashes)]

    def find_doc_match(start: int, length: int) -> int | None:
        positions, pattern = (
            doc_unmarked.fitting(length),
            tokens[start : start + length],
        )
        positions = positions[
            hashes.of(positions, length) == hashes.of(np.array([start]), length)
        ]
        return next(
            (
                pos
                for pos in positions
                if np.array_equal(tokens[pos : pos + length], pattern)
            ),
            None,
        )

    tiles = []
    lengths = range(min_match, len(item) + 1)
    while n_matching_lengths := bisect_left(
        lengths, True, key=lambda length: not len(find_candidates(length))
    ):
        length = lengths[n_matching_lengths - 1]
        for start in find_candidates(length):
            if (
                start in item_unmarked.fitting(length)
                and (doc_start := find_doc_match(start, length)) is not None
            ):
                item_unmarked.mark(start, length)
                doc_unmarked.mark(doc_start, length)
                tiles.append(
                    Tile(
                        int(start - item.start), int(doc_start - document.start), length
                    )
                )
        lengths = range(min_match, length)
    return tiles
