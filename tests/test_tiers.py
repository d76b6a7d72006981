"""Test both demand tier fitting strategies against a pure-Python k-means reference."""

import random

import pytest

from nightfare.operators.skew import SizedGroups
from nightfare.operators.tiers import assign_tiers, compute_tier_floors
from tests.support import make_df, override_group_limit, rows


def reference_tier_floors(values, k):
    distinct = sorted(set(values))
    k = min(k, len(distinct))
    centroids = [distinct[(2 * j + 1) * len(distinct) // (2 * k)] for j in range(k)]

    def assign_clusters():
        clusters = [[] for _ in centroids]
        for value in values:
            distances = [abs(value - centroid) for centroid in centroids]
            clusters[
                [d <= min(distances) + 1e-9 for d in distances].index(True)
            ].append(value)
        return clusters

    for _ in range(30):
        centroids = [
            sum(m) / len(m) if m else c for m, c in zip(assign_clusters(), centroids)
        ]
    return [min(members) for members in assign_clusters() if members]


def make_revpar_series(spark, revpar_by_hotel, max_rows):
    points = [
        (hotel, value)
        for hotel, values in enumerate(revpar_by_hotel)
        for value in values
    ]
    revpar_df = make_df(spark, "hotel_id bigint, revpar double", points)
    with override_group_limit(spark, max_rows):
        return SizedGroups(revpar_df, ["hotel_id"])


@pytest.mark.parametrize(
    "max_rows_per_task", [10_000, 12], ids=["within tasks", "mixed"]
)
def test_tier_floors_match_reference_implementation(spark, max_rows_per_task):
    rng = random.Random(3)
    edge_cases = [
        [5],
        [7, 7, 7],
        [1, 2],
        [0, 1, 2, 3, 4],
        [-9, 0, 0, 2_000_000],
        [0] * 50 + [1, 9],
    ]
    revpar_by_hotel = edge_cases + [
        [round(rng.expovariate(0.1)) for _ in range(rng.randrange(3, 40))]
        for _ in range(60)
    ]
    floors_df = compute_tier_floors(
        make_revpar_series(spark, revpar_by_hotel, max_rows_per_task), [1, 3, 6]
    )
    assert {(hotel, k): floors for hotel, k, floors in rows(floors_df)} == {
        (hotel, k): reference_tier_floors(values, k)
        for hotel, values in enumerate(revpar_by_hotel)
        for k in (1, 3, 6)
    }


def test_tiers_increase_with_revpar(spark):
    series = make_revpar_series(spark, [[95, 10, 52, 12, 90, 50]], max_rows=100)
    tiered_df = assign_tiers(series, 3)
    assert [tier for _, tier in sorted(rows(tiered_df, "revpar", "new_cluster"))] == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
