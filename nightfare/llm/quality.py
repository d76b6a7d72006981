"""Quality classifier: a small MLP over random-indexing word vectors pooled per document.

The corpus is read once to sum the word vectors and once for scoring, and its text is never
shuffled. Only the network is fitted on a sample, of at most ``max_examples`` labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.llm.arrays import to_list_array
from nightfare.llm.corpus import configure_session, sanitize_text, select_id_and_text
from nightfare.llm.network import MLPClassifier, fit_mlp
from nightfare.llm.word_vectors import (
    VectorSpace,
    build_context_vectors,
    pool_text_features,
)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for model size, training sample size and number of training steps."""

    space: VectorSpace = VectorSpace()
    max_examples: int = 20_000
    hidden_units: int = 32
    steps: int = 3_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier whose size depends only on its settings (7 MB by default).

    A score depends only on the full text. Null, empty and blank texts all get the same score.
    """

    space: VectorSpace
    vectors: np.ndarray
    network: MLPClassifier

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the predicted probability of label 1."""
        return documents.withColumn("score", self._probability(documents.sparkSession))

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return documents.filter(self._probability(documents.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        configure_session(spark)
        space, network = self.space, self.network
        broadcast_vectors = spark.sparkContext.broadcast(self.vectors)

        @F.arrow_udf("double")
        def score_udf(batch: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(
                    pool_text_features(batch, broadcast_vectors.value, space)
                )
            )

        return score_udf(sanitize_text())


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Build word vectors from all documents and train the network on the labelled ones.

    ``labels`` has columns ``doc_id`` and ``quality``. Labels other than 0 and 1, and labels for null
    or unknown ids, are ignored. Multiple labels for a document are averaged, and duplicate document
    rows count as one example. With no examples, every text scores 0.5. Other columns are ignored.
    """
    vectors = build_context_vectors(documents, settings.space)
    examples = _sample_training_examples(
        select_id_and_text(documents), labels, vectors, settings
    )
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, settings.space.features)
    )
    targets = examples["label"].to_numpy()
    network = fit_mlp(
        features, targets, settings.hidden_units, settings.steps, settings.space.seed
    )
    return QualityModel(settings.space, vectors, network)


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    vectors: np.ndarray,
    settings: QualitySettings,
) -> pa.Table:
    """Collect labels and features for the labelled documents with the smallest id hashes."""
    space = settings.space
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)
    sample_order = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        labels.select("doc_id", F.col("quality").try_cast("double").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(settings.max_examples)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pool_text_features(
                batch["text"], broadcast_vectors.value, space
            ).ravel()
            features = to_list_array(values, np.full(len(batch), space.features))
            yield batch.drop_columns("text").append_column("features", features)

    return (
        documents.join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(featurize, "doc_id long, label double, features array<double>")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
