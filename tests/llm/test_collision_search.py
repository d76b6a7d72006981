"""Tests comparing collision-counting nearest-neighbour search with brute force."""

import math

import numpy as np
import pytest

from nightfare.llm import collision_search
from nightfare.llm.collision_search import (
    CollisionIndex,
    SearchSettings,
    find_nearest_neighbours,
)
from nightfare.llm.corpus import read_table
from nightfare.llm.queries import embedding_neighbours
from tests.support import assert_same_rows, make_df, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def exact_neighbour_pairs(points, query_ids):
    """Return (query id, neighbour id) pairs for each query's exact top 10. Ids are row indices."""
    ranked = {
        q: np.linalg.norm(points - points[q], axis=1).argsort(kind="stable")
        for q in query_ids
    }
    return {
        (query_id, vec_id)
        for query_id, ids in ranked.items()
        for vec_id in ids[ids != query_id][:10]
    }


def test_query_has_high_recall_and_exact_scores(spark, sample):
    embeddings = sorted(
        rows(read_table(spark, sample, "embeddings"), "vec_id", "embedding")
    )
    points = np.array([vector for _, vector in embeddings])
    actual = sorted(rows(embedding_neighbours(spark, sample)))
    expected = exact_neighbour_pairs(points, range(0, len(points), 100))
    assert len(actual) == len(expected)
    assert len(
        {(query_id, vec_id) for query_id, _, vec_id, _ in actual} & expected
    ) >= 0.9 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(points[query_id], points[vec_id]), rel=1e-12
        )


@pytest.mark.parametrize("dimensions, scale", [(64, 1), (64, 1e-9), (3, 1e9), (300, 1)])
def test_recall_is_high_at_any_scale_despite_candidate_pruning(dimensions, scale):
    points = np.random.default_rng(1).normal(size=(8000, dimensions)) * scale
    ids = np.arange(len(points))
    index = CollisionIndex(ids, points, SearchSettings())
    actual = index.search(ids[:40], points[:40], 10).to_pydict()
    assert (
        len(
            set(zip(actual["query_id"], actual["vec_id"]))
            & exact_neighbour_pairs(points, ids[:40])
        )
        >= 380
    )
    assert index.verified < 40 * len(points) * (0.2 if dimensions <= 64 else 0.75)


def test_duplicate_vectors_break_ties_by_smallest_id_across_shards(spark):
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        [(n, [1.0, 2.0 if n % 3 == 0 else n + 2.0]) for n in range(300)],
    )
    settings = SearchSettings(shard_rows=50)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id IN (3, 297)"), df, 2, settings
    )
    expected = [(3, 1, 0, 0.0), (3, 2, 6, 0.0), (297, 1, 0, 0.0), (297, 2, 3, 0.0)]
    assert_same_rows(rows(neighbours_df), expected)


def run_sharded_search(spark, monkeypatch, points):
    """Query every hundredth point and return the recall and the number of additional shard probes."""
    original_fn = collision_search._further_shards
    probe_dfs = []

    def spy(*args):
        probe_dfs.append(original_fn(*args))
        return probe_dfs[0]

    df = make_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    queries_df = df.filter("vec_id % 100 = 0")
    settings = SearchSettings(shard_rows=400)
    with monkeypatch.context() as patch:
        patch.setattr(collision_search, "_further_shards", spy)
        actual = rows(
            find_nearest_neighbours(queries_df, df, 10, settings), "query_id", "vec_id"
        )
    expected = exact_neighbour_pairs(points, range(0, len(points), 100))
    return len(set(actual) & expected) / len(expected), probe_dfs[0].count()


def test_queries_probe_few_shards_when_neighbours_are_close(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20_000, 2)) @ rng.normal(size=(2, 12))
    for size in (10_000, 20_000):
        recall, extra_probes = run_sharded_search(spark, monkeypatch, points[:size])
        assert recall >= 0.95 and extra_probes <= 3 * size // 100


def test_recall_stays_high_for_random_vectors_across_many_shards(spark, monkeypatch):
    noise = np.random.default_rng(3).normal(size=(5000, 64))
    assert run_sharded_search(spark, monkeypatch, noise)[0] >= 0.95


def test_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    pairs = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [1.0] * 3),
    ]
    pairs += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    df = make_df(spark, VECTOR_SCHEMA, pairs).selectExpr(
        "*", "0 AS score", "0 AS shard", "0 AS rank"
    )
    assert_same_rows(
        rows(find_nearest_neighbours(df, df)), [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    )


def test_either_input_may_be_empty(spark):
    df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    assert (
        rows(find_nearest_neighbours(df, empty_df))
        == rows(find_nearest_neighbours(empty_df, df))
        == []
    )
