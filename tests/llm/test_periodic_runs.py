"""Tests comparing periodic run detection with brute force. All texts defined here are synthetic."""

from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightfare.llm import periodic_runs
from nightfare.llm.corpus import read_table
from nightfare.llm.periodic_runs import (
    RunSettings,
    collapse_runs,
    find_runs,
    summarize_runs,
)
from nightfare.llm.suffix_array import build_lcp_array, sort_suffixes
from nightfare.llm.words import split_words
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, get_physical_plan, rows

REPEATS = st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 6))
TEXTS = st.lists(REPEATS, max_size=6).map(
    lambda repeats: " ".join("".join(s * n for s, n in repeats))
)


def reference_runs(words, min_words=6, min_repeats=4):
    """Return (start, length, period) for each run by scanning every period for mismatches."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.r_[True, word_ids[period:] != word_ids[:-period], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(boundaries[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_report(doc_id, words):
    runs = reference_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(word for i, word in enumerate(words) if i not in dropped)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    longest = (None,) * 4
    if runs:
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
        longest = (start, length, period, 1000 * length // period)
    digests = (sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed))
    return (doc_id, len(runs), *longest, *digests)


def assert_runs_match_reference(texts, min_words, min_repeats):
    actual = find_runs(
        split_words(pa.array(texts)), RunSettings(min_words, min_repeats)
    )
    assert list(zip(*(column.tolist() for column in actual))) == [
        (text_index, *run)
        for text_index, text in enumerate(texts)
        for run in reference_runs(words_of(text), min_words, min_repeats)
    ]


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 3]
    suffixes, inverse = sort_suffixes(np.array(symbols))
    expected = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffixes] == expected
    assert inverse[suffixes].tolist() == list(range(len(symbols)))
    lcp_lengths = [len(commonprefix(pair)) for pair in zip(expected, expected[1:])]
    assert build_lcp_array(np.array(symbols), suffixes).tolist() == [0, *lcp_lengths, 0]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 8), st.integers(2, 4))
def test_batched_runs_match_per_text_reference(texts, min_words, min_repeats):
    assert_runs_match_reference(texts, min_words, min_repeats)


def test_chunked_search_finds_all_runs_in_fibonacci_word(monkeypatch):
    previous, current = "a", "ab"
    while len(current) < 2000:
        previous, current = current, current + previous
    monkeypatch.setattr(periodic_runs, "_SUFFIXES_PER_TEST", 100)
    assert_runs_match_reference([" ".join(current)], 1, 2)


def test_report_matches_brute_force_on_sample_and_edge_case_rows(spark, sample):
    pairs = rows(read_table(spark, sample, "documents"), "doc_id", "text")
    nested = ("a " * 7 + "b ") * 5
    tied = "x " * 8 + "y z " * 4
    pairs += [
        (-1, None),
        (-2, ""),
        (None, " \t\n"),
        (-3, nested),
        (-3, nested),
        (-4, tied),
    ]
    pairs += [(-5, "é é\v" * 6), (-6, "a a a a a"), (-7, "A a " * 3)]
    report_df = summarize_runs(documents(spark, pairs))
    assert_same_rows(
        rows(report_df),
        [reference_report(doc_id, words_of(text)) for doc_id, text in pairs],
    )
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 6 + ["string"] * 2


def test_finds_runs_throughout_very_long_texts(spark):
    pairs = [
        (1, f"{generate_text(1, 300_000)} {'x y z ' * 9}"),
        (2, "la " * 400_000),
        (3, "x" * 2_000_000),
    ]
    assert_same_rows(
        rows(
            summarize_runs(documents(spark, pairs)),
            "doc_id",
            "n_runs",
            "start",
            "length",
            "period",
        ),
        [(1, 1, 300_000, 27, 3), (2, 1, 0, 400_000, 1), (3, 0, None, None, None)],
    )


def test_collapse_preserves_layout_and_other_columns(spark):
    pairs = [
        (1, " Sale!\n\nbuy now buy now buy now buy now\tEnd\n"),
        (2, "a  b\n"),
        (3, None),
    ]
    df = with_clashing_columns(documents(spark, pairs)).selectExpr(
        "*", "7 found", "8 runs"
    )
    assert sorted(
        rows(collapse_runs(df), "doc_id", "collapsed", "found", *CLASHING_COLUMNS)
    ) == [
        (1, " Sale!\n\nbuy now End\n", 7, *CLASHING_COLUMNS),
        (2, "a  b\n", 7, *CLASHING_COLUMNS),
        (3, "", 7, *CLASHING_COLUMNS),
    ]


def test_plan_evaluates_udf_once_without_shuffle(spark, sample):
    plan = get_physical_plan(summarize_runs(read_table(spark, sample, "documents")))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert rows(summarize_runs(documents(spark, []))) == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="min_repeats"):
        RunSettings(min_repeats=1)
