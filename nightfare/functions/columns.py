"""Helpers for column projections, predicates and aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rank error of an approximate quantile is at most the number of values divided by this.
_QUANTILE_ACCURACY = 2000


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword, for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def highest(*columns: str) -> Column:
    """Return the maximum struct of ``columns`` in each group, with nulls sorting lowest.

    This selects one row per group like ``row_number``, but is partially aggregated before the
    shuffle, so it is unaffected by group size, and it works on streaming DataFrames.
    """
    return F.expr(f"max(struct({', '.join(columns)}))")


def min_struct(*columns: str) -> Column:
    """Return the minimum struct of ``columns`` in each group. See `highest`."""
    return F.expr(f"min(struct({', '.join(columns)}))")


def value_as_of(column: str, as_of_date: Column) -> Column:
    """Return each group's value of ``column`` as of the end of ``as_of_date``.

    Takes the maximum non-null value among the rows with the latest ``created_date`` on or before
    that date. If all of those values are null, returns null without falling back to older rows.
    """
    is_within_cutoff = F.to_date("created_date") <= as_of_date
    return F.max(F.when(is_within_cutoff, F.struct("created_date", column)))[column]


def quantiles(column: str, **probabilities: float) -> list[Column]:
    """Return approximate quantile aggregates from one shared sketch, aliased to their keywords."""
    probabilities_sql = ", ".join(map(str, probabilities.values()))
    sketch = (
        f"percentile_approx({column}, array({probabilities_sql}), {_QUANTILE_ACCURACY})"
    )
    return aliased_exprs(
        **{name: f"{sketch}[{i}]" for i, name in enumerate(probabilities)}
    )
