"""Tests for clustering and nearest-neighbour search against brute-force references."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from nightfare.config import RunConfig
from nightfare.functions.kernels import kmeans_labels
from nightfare.models.peers import hotel_segments, similar_hotels
from nightfare.models.tiers import (
    multi_feature_tiers,
    portfolio_demand_tiers,
    prices_from_feature_tiers,
)
from nightfare.operators import clusters
from nightfare.operators.neighbours import assign_forest_cells, find_nearest_neighbours
from nightfare.sources.catalog import open_sources
from nightfare.sources.schemas import PRICED_COLUMNS
from tests.support import (
    assert_same_rows,
    query_definition_records,
    make_df,
    override_group_limit,
    rows,
    sources,
)


def pairwise_distances(points, others):
    return np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(others)[None], axis=2
    )


def nearest_centroid_fraction(points, labels):
    points, (unique_labels, label_indices) = np.asarray(points), np.unique(
        labels, return_inverse=True
    )
    distances = pairwise_distances(
        points,
        [points[label_indices == i].mean(axis=0) for i in range(len(unique_labels))],
    )
    return np.mean(
        distances[np.arange(len(points)), label_indices] <= distances.min(axis=1) + 1e-9
    )


def min_max_scale(points):
    points = np.asarray(points, dtype=float)
    ranges = np.ptp(points, axis=0)
    return (points - points.min(axis=0)) / np.where(ranges == 0, 1, ranges)


def load_current_year_points(folder, features, predicate=lambda row: True):
    points_by_hotel = defaultdict(dict)
    for row in query_definition_records(folder, "hotel_days"):
        point = [row[name] for name in features]
        if row["considered_date"].year == 2024 and None not in point and predicate(row):
            points_by_hotel[row["hotel_id"]][row["considered_date"]] = point
    return points_by_hotel


def reference_profiles(folder):
    nights_by_hotel = defaultdict(list)
    for row in query_definition_records(folder, "hotel_days"):
        night = row["considered_date"]
        if night.year == 2023 and row["occupancy"] is not None:
            indices = (night.weekday(), 7 + (night.month - 1) // 3)
            nights_by_hotel[row["hotel_id"]].append((*indices, row["occupancy"]))
    profiles = {}
    for hotel, nights in nights_by_hotel.items():
        mean = np.mean([occupancy for *_, occupancy in nights])
        if len(nights) >= 28 and mean > 0:
            groups = [
                [occ for *indices, occ in nights if i in indices] for i in range(11)
            ]
            profiles[hotel] = [
                np.mean(group) / mean if group else 1.0 for group in groups
            ]
    return profiles


def portfolio(spark, hotels, year):
    """Build sources with four weeks of snapshots for hotels of (company, weekend occupancy)."""
    nights = [date(year, 5, 1) + timedelta(days=offset) for offset in range(28)]
    defaults = {"created_date": "2024-06-01", "inventory_rooms": 1, "cf_adr_by_room": 1}
    return sources(
        spark,
        hotels=[
            {"id": i, "company_id": company} for i, (company, _) in enumerate(hotels)
        ],
        snapshots=[
            {"company_id": company, "considered_date": night, **defaults}
            | dict.fromkeys(
                ("cf_occ", "net_room_revenue"),
                weekend_occ if night.weekday() > 4 else 50,
            )
            for company, weekend_occ in set(hotels)
            for night in nights
        ],
    )


@pytest.mark.parametrize("seed", range(40))
def test_kmeans_converges_with_no_empty_clusters(seed):
    rng = np.random.default_rng(seed)
    points = (
        rng.integers(0, rng.integers(1, 6), (rng.integers(1, 40), 2)).astype(float) ** 3
    )
    labels = kmeans_labels(points, 5, seed)
    assert len(set(labels)) == min(5, len(np.unique(points, axis=0)))
    assert nearest_centroid_fraction(points, labels) == 1
    assert list(kmeans_labels(points[::-1], 5, seed)) == list(labels[::-1])


@pytest.mark.parametrize(
    "features, count", [(("revpar", "occupancy", "adr"), 3), (("adr",), 4)]
)
def test_multi_feature_tiers_converge_and_are_ordered_by_revpar(
    spark, messy, features, count
):
    tiers_df = multi_feature_tiers(spark, messy, RunConfig(tier_count=count), features)
    actual = rows(tiers_df, "hotel_id", "considered_date", "new_cluster", "revpar")
    tiers = {row[:2]: row[2:] for row in actual}
    hotels = load_current_year_points(
        messy, features, lambda row: row["revpar"] is not None
    )
    assert set(tiers) == {(hotel, night) for hotel in hotels for night in hotels[hotel]}
    for hotel, nights in hotels.items():
        labels, revpar = np.array([tiers[hotel, night] for night in nights]).T
        assert (
            nearest_centroid_fraction(min_max_scale(list(nights.values())), labels) == 1
        )
        min_revpars = [revpar[labels == tier].min() for tier in range(1, count + 1)]
        assert min_revpars == sorted(min_revpars)


def test_multi_feature_tiers_do_not_depend_on_row_order(spark, messy):
    tables = open_sources(spark, messy)
    repartitioned = tables.replace(snapshots=tables["snapshots"].repartition(5))
    expected = rows(multi_feature_tiers(spark, tables))
    assert_same_rows(rows(multi_feature_tiers(spark, repartitioned)), expected)


def test_portfolio_tiers_fit_and_save_one_converged_model(spark, sample, tmp_path):
    actual = rows(portfolio_demand_tiers(spark, sample, output=str(tmp_path)))
    features = ("revpar", "occupancy", "adr")
    hotels = load_current_year_points(
        sample, features, lambda row: (row["inventory_rooms"] or 0) > 0
    )
    expected = [
        (hotel, night, *point)
        for hotel, nights in hotels.items()
        for night, point in zip(nights, min_max_scale(list(nights.values())).tolist())
    ]
    assert_same_rows([row[:5] for row in actual], expected)

    points = np.array([row[2:5] for row in actual])
    labels = np.array([row[5] for row in actual])
    assert nearest_centroid_fraction(points, labels) >= 0.99
    revpars = [points[labels == tier, 0] for tier in (1, 2, 3)]
    sort_keys = [(revpar.min(), revpar.mean()) for revpar in revpars]
    assert sort_keys == sorted(sort_keys)
    assert list(tmp_path.glob("models/portfolio_tiers-*/metadata"))


@pytest.mark.parametrize(
    "hotels, tiers", [([], set()), ([(1, 50)], {1}), ([(1, 90), (2, 70)], {1, 2})]
)
def test_portfolio_tier_count_is_capped_by_distinct_points(spark, hotels, tiers):
    tiers_df = portfolio_demand_tiers(spark, portfolio(spark, hotels, 2024))
    assert {tier for (tier,) in rows(tiers_df, "new_cluster")} == tiers


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_segments_converge_and_are_numbered_by_size(spark, request, tables):
    folder = request.getfixturevalue(tables)
    hotels, profiles, segments = zip(*sorted(rows(hotel_segments(spark, folder))))
    expected = reference_profiles(folder)
    assert set(hotels) == set(expected)
    assert np.allclose(profiles, [expected[hotel] for hotel in hotels])
    assert nearest_centroid_fraction(profiles, segments) == 1
    sort_keys = [
        (-segments.count(segment), segments.index(segment)) for segment in (1, 2, 3, 4)
    ]
    assert sort_keys == sorted(sort_keys)


def test_outlier_among_near_duplicates_still_yields_four_segments(spark):
    hotels = [(company, 60) for company in range(20)] + [
        (20, 60.001),
        (21, 60.002),
        (22, 9000),
    ]
    segments_df = hotel_segments(spark, portfolio(spark, hotels, 2023))
    assert dict(rows(segments_df, "hotel_id", "segment")) == dict(
        enumerate([1] * 20 + [2, 3, 4])
    )


def assert_exact_peers(actual, profiles, companies):
    expected = []
    for hotel, profile in profiles.items():
        candidates = [
            profiles[other]
            for other in profiles
            if companies[other] != companies[hotel]
        ]
        nearest = (
            np.sort(pairwise_distances([profile], candidates)[0])[:5].tolist()
            if candidates
            else []
        )
        expected += [
            (hotel, rank + 1, distance) for rank, distance in enumerate(nearest)
        ]
    assert_same_rows(
        [(hotel, rank, distance) for hotel, rank, _, distance in actual], expected
    )
    assert len({(hotel, peer) for hotel, _, peer, _ in actual}) == len(actual)
    for hotel, _, peer, distance in actual:
        assert companies[hotel] != companies[peer]
        assert distance == pytest.approx(
            pairwise_distances([profiles[hotel]], [profiles[peer]])[0, 0]
        )


def test_similar_hotels_match_exact_nearest_neighbours(spark, sample):
    companies = dict(rows(open_sources(spark, sample)["hotels"], "id", "company_id"))
    assert_exact_peers(
        rows(similar_hotels(spark, sample)), reference_profiles(sample), companies
    )


@pytest.mark.parametrize(
    "hotels",
    [
        [(1, 60)] * 3,
        [(1, 60)] * 12 + [(2, 70)] * 2,
        [(1, 60)] * 12 + [(company, 60) for company in range(2, 5)] + [(5, 90)] * 7,
    ],
    ids=["one company", "fewer than five candidates", "equal profiles"],
)
def test_same_company_hotels_do_not_displace_peers(spark, hotels):
    tables = portfolio(spark, hotels, 2023)
    profiles = dict(
        rows(hotel_segments(spark, tables, segments=1), "hotel_id", "profile")
    )
    companies = [company for company, _ in hotels]
    assert_exact_peers(rows(similar_hotels(spark, tables)), profiles, companies)


def make_points_df(spark, points):
    return make_df(spark, "id bigint, point array<double>", enumerate(points.tolist()))


def assert_approx_nearest_neighbours(actual, points, checked):
    """Assert distances are correct and 95% are within 10% of the exact distance at that rank."""
    assert len(actual) == 6 * len(points)
    ranked = np.array(sorted(actual, key=lambda row: (row[0], row[2]))).reshape(
        len(points), 6, 3
    )
    exact_distances = pairwise_distances(points[:checked], points)
    neighbours = ranked[:checked, :, 1].astype(int)
    distances = ranked[:checked, :, 2]
    assert np.allclose(
        distances, np.take_along_axis(exact_distances, neighbours, axis=1)
    )
    assert (
        np.mean(distances[:, 1:] <= 1.1 * np.sort(exact_distances, axis=1)[:, 1:6])
        >= 0.95
    )


def test_finds_neighbours_across_many_unbalanced_cells(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.normal(0, 1, (300, 4)), rng.normal(2, 0.01, (200, 4)), [[90, 0, 0, 0]]]
    )
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, points), 4, count=6, cell_size=60
    )
    assert_approx_nearest_neighbours(rows(neighbours_df), points, checked=len(points))


def test_finds_neighbours_among_40000_random_profiles(spark):
    points = np.random.default_rng(2).normal(size=(40_000, 11))
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, points).repartition(8), 11, count=6
    )
    assert_approx_nearest_neighbours(rows(neighbours_df), points, checked=100)


def test_candidates_per_point_stay_constant_when_input_doubles(spark):
    points = np.random.default_rng(3).normal(size=(600, 11))
    candidate_counts = []
    for count in (300, 600):
        cells_df = assign_forest_cells(
            make_points_df(spark, points[:count]), 11, cell_size=100
        )
        candidate_counts.append(
            sum(n * n for _, n in rows(cells_df.groupBy("cell").count())) / count
        )
    assert candidate_counts[1] == pytest.approx(candidate_counts[0], rel=0.1)


@pytest.mark.parametrize("limit", [50_000, 60], ids=["within tasks", "across tasks"])
def test_prices_from_feature_tiers_use_converged_tiers(
    spark, messy, monkeypatch, limit
):
    monkeypatch.setattr(clusters, "_STARTING_POINTS", 40)
    with override_group_limit(spark, limit):
        priced_df = prices_from_feature_tiers(spark, messy)
        actual = [dict(zip(priced_df.columns, row)) for row in rows(priced_df)]
    assert tuple(priced_df.columns) == PRICED_COLUMNS
    for hotel in {row["hotel_id"] for row in actual}:
        hotel_rows = [row for row in actual if row["hotel_id"] == hotel]
        points = np.array(
            [
                [row["revpar"], row["cf_occ"], row["cf_adr_by_room"]]
                for row in hotel_rows
            ]
        )
        labels = np.array([row["new_cluster"] for row in hotel_rows])
        assert nearest_centroid_fraction(min_max_scale(points), labels) == 1
        tier_count = min(3, len(np.unique(points, axis=0)))
        revpars = [points[labels == tier, 0] for tier in range(1, tier_count + 1)]
        sort_keys = [(revpar.min(), revpar.mean()) for revpar in revpars]
        assert sort_keys == sorted(sort_keys)

    def remove_tier_effect(row):
        base_index = (
            row["price_index"] and row["price_index"] - 0.2 * row["new_cluster"]
        )
        return (*(row[name] for name in PRICED_COLUMNS[:-3]), base_index)

    features = query_definition_records(messy, "pricing_features")
    past_rows = [row | {"price_index": None} for row in features if row["month"] < 7]
    expected = past_rows + query_definition_records(messy, "dynamic_prices")
    assert_same_rows(
        list(map(remove_tier_effect, actual)), list(map(remove_tier_effect, expected))
    )


@pytest.mark.parametrize(
    "steps", [7, 10**6], ids=["tied points on a grid", "scattered points"]
)
def test_cluster_assignments_do_not_depend_on_group_limit(spark, monkeypatch, steps):
    monkeypatch.setattr(clusters, "_STARTING_POINTS", 12)
    rng = np.random.default_rng(4)
    points = rng.integers(steps, size=(300, 2)) / steps + rng.integers(2, size=(300, 2))
    df = make_df(
        spark, "hotel_id long, point array<double>", [(1, p) for p in points.tolist()]
    )
    results = []
    for limit in (20, 50_000):
        with override_group_limit(spark, limit):
            results.append(
                rows(clusters.with_clusters(df.repartition(3), 2, 3, seed=42))
            )
    assert_same_rows(*results)
