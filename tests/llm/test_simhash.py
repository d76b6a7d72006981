"""Test SimHash, bit-sliced Hamming distances and connected components against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from nightfare.llm.components import EDGE_SCHEMA, connected_components
from nightfare.llm.corpus import read_table
from nightfare.llm.queries import simhash_groups
from nightfare.llm.simhash import (
    SimHashSettings,
    to_bit_planes,
    drop_near_duplicates,
    find_fingerprint_roots,
    find_lanes_within_radius,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df, rows


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, has_edge):
    roots = {}
    for start in sorted(nodes):
        frontier = [] if start in roots else [start]
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            unvisited = (node for node in nodes if node not in roots)
            frontier = [
                node
                for node in unvisited
                if any(has_edge(node, other) for other in frontier)
            ]
    return roots


def make_near_duplicate_fingerprints(count):
    """Generate signed fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        bits = rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_query_matches_brute_force(spark, sample):
    pairs = rows(read_table(spark, sample, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in pairs}
    roots = find_connected_components(
        fingerprints, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )
    assert len(set(roots.values())) < len(roots)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(rows(simhash_groups(spark, sample)), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_search_finds_lanes_within_hamming_radius(radius):
    fingerprints = make_near_duplicate_fingerprints(200)[:128]
    probes = np.repeat(fingerprints, 2)
    blocks = np.tile([0, 1], len(fingerprints))
    assert set(
        zip(
            *find_lanes_within_radius(
                to_bit_planes(fingerprints), blocks, probes, radius
            )
        )
    ) == {
        (probe_index, lane)
        for probe_index, (probe, block) in enumerate(zip(probes.tolist(), blocks))
        for lane in range(64)
        if distance(probe, int(fingerprints[64 * block + lane])) <= radius
    }


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = make_near_duplicate_fingerprints(500).tolist()
    df = make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    roots_df = find_fingerprint_roots(
        df, SimHashSettings(bucket_rows=8, shard_rows=1000)
    )
    assert dict(rows(roots_df)) == find_connected_components(
        fingerprints, lambda a, b: distance(a, b) <= 2
    )


def test_connected_components_span_shards(spark):
    path = random.Random(2).sample(range(-60, 60), 120)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (500, 501),
    ]
    edges_df = make_df(spark, EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    expected = {node: -60 for node in range(-59, 60)} | {501: 500}
    expected |= dict.fromkeys(range(1001, 1200), 1000)
    assert sorted(rows(connected_components(edges_df, shard_links=110))) == sorted(
        expected.items()
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    pairs = [
        (5, None),
        (4, ""),
        (6, " \t"),
        (7, "Two WORDS"),
        (8, "two\nwords"),
        (8, "two\nwords"),
    ]
    pairs += [
        (9, "É"),
        (10, "é"),
        (None, "é"),
        (None, "alone"),
        (11, long_text),
        (12, f"{long_text} end"),
    ]
    expected_roots = [4, 4, 4, 7, 7, 7, 9, 10, 10, None, 11, 11]
    df = with_clashing_columns(documents(spark, pairs))
    actual = rows(find_near_duplicate_groups(df))
    assert_same_rows(
        [(doc_id, value % 2**64, root) for doc_id, value, root in actual],
        [
            (doc_id, reference_fingerprint(text), root)
            for (doc_id, text), root in zip(pairs, expected_roots)
        ],
    )
    expected_rows = [(*pairs[i], *CLASHING_COLUMNS) for i in (1, 3, 6, 7, 9, 10)]
    assert_same_rows(rows(drop_near_duplicates(df.union(df))), expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
