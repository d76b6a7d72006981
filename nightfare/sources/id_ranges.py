"""Bounded-size id predicates for pushdown to a database or file scan."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightfare.operators.skew import with_range_slices, with_previous

# Some databases limit an IN list to this many values.
_MAX_LISTED_IDS = 1000
_MAX_RANGES = 100


@dataclass(frozen=True)
class IdRanges:
    """Sorted, inclusive ranges that cover a set of ids with as few false positives as possible.

    Small sets are listed id by id. Large sets are split at their widest gaps, so other ids can
    match too and an exact filter must be applied afterwards.
    """

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, ids: Iterable[int]) -> IdRanges:
        """Build ranges covering the given ids."""
        ids = sorted(set(map(int, ids)))
        if len(ids) <= _MAX_LISTED_IDS:
            return cls(tuple(zip(ids, ids)))
        gaps = nlargest(_MAX_RANGES - 1, pairwise(ids), key=lambda gap: gap[1] - gap[0])
        return cls._split(ids[0], ids[-1], gaps)

    @classmethod
    def covering_column(cls, df: DataFrame, column: str) -> IdRanges:
        """Build ranges covering a column's non-null ids, collecting a bounded number of rows."""
        ids = df.select(F.col(column).alias("id")).dropna().distinct()
        first_rows = ids.take(_MAX_LISTED_IDS + 1)
        if len(first_rows) <= _MAX_LISTED_IDS:
            return cls.covering(row.id for row in first_rows)
        sliced_ids = with_range_slices(ids, ["id"])
        gaps = (
            with_previous(sliced_ids, [], ["id"], ["id"], [F.col("slice")])
            .selectExpr("previous.id AS before", "id AS after")
            .orderBy(F.expr("decimal(0) + after - before").desc(), "before")
            .take(_MAX_RANGES - 1)
        )
        return cls._split(*sliced_ids.selectExpr("min(id)", "max(id)").first(), gaps)

    @classmethod
    def _split(
        cls, min_id: int, max_id: int, gaps: Iterable[tuple[int, int]]
    ) -> IdRanges:
        nonempty_gaps = sorted(
            (before, after) for before, after in gaps if after - before > 1
        )
        bounds = [min_id, *chain.from_iterable(nonempty_gaps), max_id]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    def condition(self, column: str) -> str:
        """Return a SQL predicate that is valid in both Spark and databases and can be pushed down."""
        intervals = ((low, high) for low, high in self.ranges if low < high)
        predicates = [
            f"{column} >= {low} AND {column} <= {high}" for low, high in intervals
        ]
        if single_ids := [str(low) for low, high in self.ranges if low == high]:
            predicates.append(f"{column} IN ({', '.join(single_ids)})")
        return " OR ".join(predicates) or "1 = 0"


def prefilter_by_hotel_ids(df: DataFrame, hotel_ids: Iterable[int] | None) -> DataFrame:
    """Apply a pushdown filter for ``hotel_ids``, if given. Some rows of other hotels may remain."""
    if hotel_ids is None:
        return df
    return df.filter(IdRanges.covering(hotel_ids).condition("hotel_id"))
