"""Tests that IdRanges covers any set of IDs with a predicate of bounded length."""

import random

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from nightfare.sources.id_ranges import IdRanges
from tests.support import make_df

CHAINS = st.lists(
    st.tuples(st.integers(-9000, 9000), st.integers(0, 900), st.integers(1, 9))
)


@settings(deadline=None, max_examples=30)
@given(CHAINS)
def test_predicate_matches_all_ids_with_minimal_false_positives_for_100_ranges(
    sequences,
):
    ids = sorted(
        {start + step * n for start, count, step in sequences for n in range(count)}
    )
    condition = IdRanges.covering(ids * 2).condition("id")
    with duckdb.connect() as connection:
        matched = connection.execute(
            f"FROM range(-9000, 18000) AS ids(id) WHERE {condition}"
        )
        matched = {key for (key,) in matched.fetchall()}
    gaps = sorted(next_id - prev_id - 1 for prev_id, next_id in zip(ids, ids[1:]))
    assert matched >= set(ids)
    assert len(matched) == len(ids) + (sum(gaps[:-99]) if len(ids) > 1000 else 0)


def test_ranges_from_column_match_ranges_from_list(spark):
    ids = [*random.Random(2).sample(range(10**6), 3000), -(2**63), 2**63 - 1]
    for subset in (ids, ids[:5], []):
        df = make_df(
            spark, "key long", [(key,) for key in (*subset, *subset, None)]
        ).repartition(3)
        assert IdRanges.covering_column(df, "key") == IdRanges.covering(subset)
