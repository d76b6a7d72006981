"""Compute the price index and dynamic price from features."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.config import RunConfig
from nightfare.functions.pricing import bounded_price, min_max_scale
from nightfare.operators.features import with_feature_ranges

# This feature is inverted, so a shorter lead time contributes more to the index.
_LEAD_TIME_COLUMN = "days_prior"


def feature_range_columns(feature: str) -> tuple[str, str]:
    """Return the names of the feature's min and max columns added by `with_feature_ranges`."""
    return f"{feature}_min", f"{feature}_max"


def scaled(feature: str) -> Column:
    """Min-max scale the feature to [0, 1]. Requires the columns from `with_feature_ranges`."""
    return min_max_scale(feature, *feature_range_columns(feature))


def build_index_factors(config: RunConfig) -> dict[str, Column]:
    """Build the factor for each index weight. Requires the columns from `with_feature_ranges`."""
    factors = {
        feature: (
            F.col(feature) if feature in config.unscaled_features else scaled(feature)
        )
        for feature in config.weights
    }
    if _LEAD_TIME_COLUMN in factors:
        factors[_LEAD_TIME_COLUMN] = 1 / (factors[_LEAD_TIME_COLUMN] + 1)
    return factors


def price_index(config: RunConfig) -> Column:
    """Return the weighted sum of the factors from `build_index_factors`, or null if any is null."""
    terms = (
        factor * config.weights[name]
        for name, factor in build_index_factors(config).items()
    )
    return reduce(add, terms)


def compute_prices_from_features(features: DataFrame, config: RunConfig) -> DataFrame:
    """Add ``price_index`` and ``dynamic_price``, fitting the scaling ranges on the input rows."""
    return with_prices(with_feature_ranges(features, config.scaled_features), config)


def with_prices(features_with_ranges: DataFrame, config: RunConfig) -> DataFrame:
    """Add ``price_index`` and ``dynamic_price``, then drop the `with_feature_ranges` columns."""
    return (
        features_with_ranges.withColumn("price_index", price_index(config))
        .withColumn("dynamic_price", bounded_price("price_index"))
        .drop(
            *(
                column
                for name in config.scaled_features
                for column in feature_range_columns(name)
            )
        )
    )
