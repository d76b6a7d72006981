"""Price index weights fitted to hotels' achieved rates."""

from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import all_not_null
from nightfare.functions.pricing import anchor_price
from nightfare.operators.features import with_feature_ranges
from nightfare.operators.pricing import build_index_factors
from nightfare.operators.serving import HOTEL_NIGHT_KEY
from nightfare.operators.snapshots import filter_as_of
from nightfare.plans.extracts import get_achieved_rates
from nightfare.plans.pricing import pricing_features
from nightfare.sources.catalog import Source, open_sources


def fit_index_weights(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit index weights to last month's rates and return them alongside the current weights.

    Pricing is replayed as of the first day of last month. A ridge regression without an intercept
    then fits the index to each night's achieved rate divided by its anchor price.
    """
    tables = open_sources(spark, source)
    as_of_config = replace(config, today=config.last_month_start)
    as_of_tables = tables.replace(
        snapshots=filter_as_of(tables["snapshots"], as_of_config.today)
    )
    terms = list(config.weights)
    training_df = (
        with_feature_ranges(pricing_features(spark, as_of_tables, as_of_config), terms)
        .join(
            get_achieved_rates(tables, as_of_config.today, config.last_month_end),
            list(HOTEL_NIGHT_KEY),
        )
        .withColumns({**build_index_factors(config), "anchor": anchor_price()})
        .filter(all_not_null(*terms) & (F.col("anchor") > 0))
        .selectExpr(
            *(f"double({term}) AS {term}" for term in terms), "adr / anchor AS label"
        )
    )
    example_count, fitted_weights = _fit_ridge_regression(training_df, terms, penalty)
    report = {
        "term": terms,
        "current_weight": [float(config.weights[term]) for term in terms],
        "fitted_weight": fitted_weights,
        "examples": [example_count] * len(terms),
    }
    return spark.createDataFrame(pa.table(report))


def _fit_ridge_regression(
    training_df: DataFrame, feature_columns: list[str], penalty: float
) -> tuple[int, list[float]]:
    """Return the example count and the weights minimizing mean squared error plus an L2 penalty.

    One aggregation yields the normal equations, whose size depends only on the number of features.
    """
    columns = [*feature_columns, "label"]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moment_exprs = [f"coalesce(avg({columns[i]} * {columns[j]}), 0)" for i, j in pairs]
    example_count, *means = training_df.selectExpr("count(*)", *moment_exprs).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), mean in zip(pairs, means):
        moments[i, j] = moments[j, i] = mean
    weights = np.linalg.solve(
        moments[:-1, :-1] + penalty * np.eye(len(feature_columns)), moments[:-1, -1]
    )
    return example_count, weights.tolist()
