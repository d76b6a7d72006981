"""Tests for the quality classifier: held-out accuracy, calibration and data leakage."""

import math
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from nightfare.llm.corpus import read_table
from nightfare.llm.network import fit_mlp, fit_temperature
from nightfare.llm.quality import QualitySettings, train_quality_model
from nightfare.llm.queries import held_out, quality_scores
from nightfare.llm.word_vectors import VectorSpace, build_context_vectors
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, rows

SMALL_SETTINGS = QualitySettings(VectorSpace(16, 256, 64), max_examples=50, steps=300)


def labels(spark, pairs):
    return make_df(spark, "doc_id bigint, quality int", pairs)


@pytest.fixture(scope="module")
def scores(spark, sample):
    return rows(quality_scores(spark, sample))


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample, scores):
    label_by_id = dict(rows(read_table(spark, sample, "labels"), "doc_id", "quality"))
    eval_rows = [
        (label_by_id[i], score, pred)
        for i, is_held_out, score, pred in scores
        if is_held_out and i in label_by_id
    ]
    actual, score, predicted = np.array(eval_rows).T
    assert all(np.mean(predicted[actual == label] == label) >= 0.9 for label in (0, 1))
    assert np.mean((score - actual) ** 2) < 0.02


def reference_hash_buckets(text, space):
    """Return the (word, word shape) hash buckets for each word in an ASCII text."""
    words, buckets = (text or "").split(), []
    for prev_word, word in pairwise([None, *words]):
        shape = re.sub(
            "[0-9]+", "0", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word))
        )
        word_hash, shape_hash = (
            xxh3_64_intdigest(token.encode()) for token in (word, shape)
        )
        shape_hash = (
            space.shape_slots if word == prev_word else shape_hash % space.shape_slots
        )
        buckets.append((word_hash % space.word_slots, space.word_slots + shape_hash))
    return buckets


def reference_vectors(texts, space):
    axes = np.random.default_rng(space.seed).integers(
        space.dimensions, size=(4, 2, space.slots)
    )
    sums = [[0] * space.dimensions for _ in range(space.slots)]
    for text in texts:
        for bigram in pairwise(reference_hash_buckets(text, space)):
            for left, right in zip(*bigram):
                for i, (left_axes, right_axes) in enumerate(axes):
                    sums[right][left_axes[left]] += (-1) ** i
                    sums[left][right_axes[right]] += (-1) ** i
    return [
        [value / max(math.hypot(*vector), 1) for value in vector] for vector in sums
    ]


def reference_score(text, vectors, space, network):
    buckets = reference_hash_buckets(text, space)
    axes = range(space.dimensions)
    word_mean, shape_mean = (
        [
            sum(vectors[pair[kind]][axis] for pair in buckets) / max(len(buckets), 1)
            for axis in axes
        ]
        for kind in (0, 1)
    )
    features = [
        *word_mean,
        *shape_mean,
        math.hypot(*word_mean),
        math.hypot(*shape_mean),
        math.log1p(len(buckets)),
    ]
    features_with_stats = zip(features, network.centre, network.spread)
    inputs = [
        max(-8, min((value - mean) / scale, 8))
        for value, mean, scale in features_with_stats
    ]
    hidden_weights, hidden_biases, output_weights, (output_bias,) = network.weights
    hidden = [
        max(sum(weights * inputs) + bias, 0)
        for weights, bias in zip(hidden_weights.T, hidden_biases)
    ]
    return 1 / (
        1
        + math.exp(-(sum(output_weights * hidden) + output_bias) / network.temperature)
    )


def test_vectors_pooling_and_scores_match_reference(spark):
    pairs = [
        (n, generate_text(n, 40, 90) + " The End." * (n % 2) + " BUY!" * (n % 3))
        for n in range(40)
    ]
    pairs += [(40, None), (41, "alone"), (42, generate_text(42, 9000, 90))]
    df = documents(spark, pairs)
    model = train_quality_model(
        df, labels(spark, [(n, n % 2) for n in range(40)]), SMALL_SETTINGS
    )
    vectors = reference_vectors([text for _, text in pairs], SMALL_SETTINGS.space)
    assert np.allclose(model.vectors, vectors, atol=1e-6)
    expected = {
        n: reference_score(text, vectors, SMALL_SETTINGS.space, model.network)
        for n, text in pairs
    }
    assert dict(rows(model.score(df), "doc_id", "score")) == pytest.approx(
        expected, abs=1e-3
    )


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, sample, scores, tmp_path
):
    flipped = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    modified_tables = {
        "labels": read_table(spark, sample, "labels").withColumn("quality", flipped),
        "documents": read_table(spark, sample, "documents")
        .drop("lang", "source")
        .repartition(3),
    }
    for name, df in modified_tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(rows(quality_scores(spark, str(tmp_path))), scores)


def test_word_vectors_use_all_documents_and_are_independent_of_partitioning(spark):
    pairs = [(n, generate_text(n, 30)) for n in range(20)]
    baseline, repartitioned, subset = (
        build_context_vectors(
            documents(spark, docs, num_partitions), SMALL_SETTINGS.space
        )
        for docs, num_partitions in ((pairs, 1), (pairs, 4), (pairs[:-1], 1))
    )
    assert np.array_equal(baseline, repartitioned) and not np.array_equal(
        baseline, subset
    )


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    targets = (points.prod(axis=1) > 0).astype(float)
    network = fit_mlp(
        points[:2000], targets[:2000], hidden_units=16, steps=1500, seed=0
    )
    assert (
        np.mean((network.probabilities(points[2000:]) > 0.5) == targets[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_documents_and_labels(spark):
    pairs = [
        (n, generate_text(n, 40) if n % 2 else "BUY!! " * (20 + n)) for n in range(80)
    ]
    pairs += [pairs[0], (None, pairs[1][1]), (90, None), (91, ""), (92, " \n")]
    pairs += [(93, generate_text(1, 300) + " BUY!!" * 300_000)]
    label_rows = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    df = with_clashing_columns(documents(spark, pairs)).withColumn(
        "score", F.lit("old")
    )
    model = train_quality_model(df, labels(spark, label_rows), SMALL_SETTINGS)

    scored = rows(model.score(df), "doc_id", "score")
    score_by_id = dict(scored)
    assert len(scored) == len(pairs) and all(
        0 <= value <= 1 for value in score_by_id.values()
    )
    assert [score_by_id[n] >= 0.5 for n in range(80)] == [
        bool(n % 2) for n in range(80)
    ]
    assert [score_by_id[None], score_by_id[90], score_by_id[91]] == pytest.approx(
        [score_by_id[1], score_by_id[92], score_by_id[92]]
    )
    assert score_by_id[93] < 0.5
    expected = [
        (*pair, *CLASHING_COLUMNS, "old")
        for pair in pairs
        if score_by_id[pair[0]] >= 0.5
    ]
    assert_same_rows(rows(model.keep_good(df)), expected)


@pytest.mark.parametrize(
    "pairs", [[], [(1, "no label for this")]], ids=["empty", "unlabelled"]
)
def test_scores_default_to_one_half_without_training_examples(spark, pairs):
    df = documents(spark, pairs)
    model = train_quality_model(df, labels(spark, []), SMALL_SETTINGS)
    assert rows(model.score(df)) == [(*pair, 0.5) for pair in pairs]
