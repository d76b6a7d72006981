"""Process each hotel's nightly time series within its bucket, without a shuffle.

A run's extracts are staged once, bucketed by hotel. A single task then runs all the pricing joins,
windows and aggregations for each bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.operators.scope import Portfolio
from nightfare.operators.skew import SizedGroups
from nightfare.session import stage

HOTEL_KEY = ("hotel_id",)

# A function that left joins a lookup table with at most one row per series and key.
LookUp = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def look_up_by_key(
    rows: DataFrame, table: DataFrame, by: Sequence[str], key: str
) -> DataFrame:
    """Left join ``table``, distributing each series by ``key`` to support series of any size."""
    return rows.join(table, [*by, key], "left")


def look_up_by_series(
    rows: DataFrame, table: DataFrame, by: Sequence[str], key: str
) -> DataFrame:
    """Left join ``table``, avoiding a shuffle if both sides are bucketed by series.

    Spark uses bucketing only when the join keys exactly match the bucket columns, so the table is
    aggregated into one map per series. ``key`` must be calendar-based to bound the map size.
    """
    value_columns_sql = ", ".join(
        column for column in table.columns if column not in (*by, key)
    )
    map_exprs = aliased_exprs(
        _found=f"map_from_entries(collect_list(struct({key}, struct({value_columns_sql}))))"
    )
    lookup_maps = table.filter(all_not_null(key)).groupBy(*by).agg(*map_exprs)
    return (
        rows.join(lookup_maps.hint("merge"), list(by), "left")
        .selectExpr(*rows.columns, f"try_element_at(_found, {key}) AS _found")
        .selectExpr("* EXCEPT (_found)", "_found.*")
    )


class HotelSeries:
    """Rows staged in a portfolio's buckets, with series sizes measured during staging.

    ``by`` lists the key columns of a series. This is the hotel, unless several versions of a
    hotel's year are processed together, as in a backtest. ``derived`` maps derived columns to their
    expressions, which are evaluated on read instead of being shuffled and stored.
    Set ``in_place`` to skip the shuffle when the rows are already partitioned by bucket.
    """

    def __init__(
        self,
        rows: DataFrame,
        portfolio: Portfolio,
        by: Sequence[str] = HOTEL_KEY,
        derived: Mapping[str, Column] | None = None,
        in_place: bool = False,
    ) -> None:
        derived_exprs = dict(derived or {})
        stage_fn = portfolio.kept_in_buckets if in_place else portfolio.in_buckets
        staged_groups = SizedGroups.staged(rows.drop(*derived_exprs), by, stage_fn)
        self._portfolio = portfolio
        self._groups = staged_groups.thinned(
            lambda df: df.withColumns(derived_exprs).select(*rows.columns)
        )
        self.rows, self.by = self._groups.rows, tuple(by)

    def spread(self) -> DataFrame:
        """Return the bucketed rows, or an unbucketed copy if any series is oversized."""
        return self.rows if self._groups.all_fit else stage(self.rows)

    def keep(self, results: DataFrame) -> DataFrame:
        """Stage results derived from these rows, preserving buckets unless a series is oversized."""
        return (
            self._portfolio.kept_in_buckets(results)
            if self._groups.all_fit
            else stage(results)
        )

    def apply(
        self,
        local_fn: Callable[[DataFrame], DataFrame],
        distributed_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Like `SizedGroups.apply`, but oversized series are first restaged without bucketing."""
        if self._groups.all_fit:
            return local_fn(self.rows)
        return self._groups.apply(
            lambda regular_rows: local_fn(self._portfolio.in_buckets(regular_rows)),
            lambda skewed_rows: distributed_fn(stage(skewed_rows)),
        )

    def joined(self, join_fn: Callable[[DataFrame, LookUp], DataFrame]) -> DataFrame:
        """Apply ``join_fn`` to each series, using the `LookUp` strategy suited to its size."""
        return self.apply(
            lambda regular_rows: join_fn(regular_rows, look_up_by_series),
            lambda skewed_rows: join_fn(skewed_rows, look_up_by_key),
        )
