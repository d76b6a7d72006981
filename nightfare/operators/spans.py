"""Group consecutive dates into spans (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightfare.functions.columns import aliased_exprs


def aggregate_date_spans(
    df: DataFrame, keys: Sequence[str], date_col: str, *measures: Column
) -> DataFrame:
    """Aggregate each span of consecutive dates into a row with ``first_date`` and ``last_date``.

    ``df`` must have at most one row per key and date, so the date range bounds each group's size.
    """
    # Date and row number increase together within a span, so their difference identifies it.
    span_id = F.unix_date(date_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
    bounds = aliased_exprs(first_date=f"min({date_col})", last_date=f"max({date_col})")
    return (
        df.withColumn("span", span_id)
        .groupBy(*keys, "span")
        .agg(*bounds, *measures)
        .drop("span")
    )
