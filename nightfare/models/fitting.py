"""Shared MLlib helpers for feature vectors, k-means training and model persistence."""

import logging
import uuid
from collections.abc import Iterable
from typing import TypeVar

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.session import resolve_output_folder

logger = logging.getLogger(__name__)

DEFAULT_SEED = 42

_KMEANS_STEPS = 300
_KMEANS_ATTEMPTS = 5

Model = TypeVar("Model", bound=JavaModel)


def with_features(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Add a ``features`` vector column assembled from the given SQL expressions."""
    features_sql = ", ".join(f"double({expression})" for expression in expressions)
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))


def build_prior_examples(
    spark: SparkSession, labels: list[float], feature_count: int
) -> DataFrame:
    """Build one example per label with all-zero features, a prior that keeps fits well defined."""
    labels_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(labels)).alias("label")
    )
    return with_features(labels_df, ["0"] * feature_count)


def fit_kmeans(df: DataFrame, k: int, seed: int, tolerance: float) -> KMeansModel:
    """Fit ``k`` non-empty clusters to ``features``, or one per distinct point if there are fewer.

    MLlib may initialize too few centroids or converge with an empty cluster, in which case the fit
    is retried with more initialization steps. A fit converges when no centroid moves by more than
    ``tolerance``.
    """
    for attempt in range(_KMEANS_ATTEMPTS):
        estimator = KMeans(k=k, seed=seed, tol=tolerance, maxIter=_KMEANS_STEPS)
        model = estimator.setInitSteps(2 + attempt * k).fit(df)
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            non_empty_count == k
            or non_empty_count == df.select("features").distinct().count()
        ):
            return model
    raise RuntimeError(
        f"K-means left a cluster empty in each of {_KMEANS_ATTEMPTS} attempts"
    )


def save_and_load(
    spark: SparkSession, model: Model, output: str | None, name: str
) -> Model:
    """Save the model to a new directory under ``<output>/models`` and return the reloaded model.

    Scoring with the reloaded model guarantees that the saved one reproduces the job's result.
    """
    path = (
        f"{resolve_output_folder(spark, output)}/models/{name}-{uuid.uuid4().hex[:8]}"
    )
    model.save(path)
    logger.info("Saved the model at %s", path)
    return type(model).load(path)
