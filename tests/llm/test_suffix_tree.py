"""Test suffix-tree scores against a dict-based reference. All texts here are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightfare.llm.corpus import read_table
from nightfare.llm.queries import language_model_scores
from nightfare.llm.suffix_tree import TreeSettings, score_documents
from nightfare.llm.totals import compress_int_rows, unpack
from tests.llm.corpora import documents, generate_text, words_of
from tests.support import assert_same_rows, get_physical_plan, rows

END = ""
SMALL_SETTINGS = TreeSettings(max_depth=3, min_count=3, min_divergence=0.5)


def tokenize(text):
    return [*(word.encode().lower().decode() for word in words_of(text)), END]


class ReferenceTree:
    def __init__(self, texts, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for depth in range(len(history) + 1):
                    self.after[history[len(history) - depth :]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.size = self.totals.get((), 0)
        self.retained = {
            context for context in self.totals if context and self.diverges(context)
        }

    def steps(self, text):
        padded = [END, *tokenize(text)]
        for i in range(1, len(padded)):
            yield tuple(padded[max(i - self.settings.max_depth, 0) : i]), padded[i]

    def diverges(self, context):
        counts = self.after[context]
        total = self.totals[context]
        discount = self.settings.discount
        if total < self.settings.min_count:
            return False
        divergence = len(counts) * math.log(discount * len(counts) / total)
        for token, count in counts.items():
            parent_prob = self.after[context[1:]][token] / self.totals[context[1:]]
            gain = (count - 1) * math.log((count - discount) / total / parent_prob)
            divergence += round(gain * 1024) / 1024
        return divergence >= self.settings.min_divergence

    def state(self, history):
        return (
            history
            if not history or history in self.retained
            else self.state(history[1:])
        )

    def odds(self, history, token):
        state = self.state(history)
        discount = self.settings.discount
        counts = self.after[state]
        if not state:
            return (counts[token] + 0.5) / (self.size + 0.5 * (len(counts) + 1))
        backoff_mass = discount * len(counts) * self.odds(state[1:], token)
        return (max(counts[token] - discount, 0) + backoff_mass) / self.totals[state]

    def scores(self, text):
        steps = list(self.steps(text))
        log_prob = sum(math.log10(self.odds(*step)) for step in steps)
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            self.size,
            sum(math.log10(self.odds((), token)) for _, token in steps),
            log_prob,
            10 ** (-log_prob / len(steps)),
            sum(len(self.state(history)) for history, _ in steps) / len(steps),
        )


def reference_scores(pairs, is_held_out, settings):
    tree = ReferenceTree(
        [text for doc_id, text in pairs if not is_held_out(doc_id)], settings
    )
    return [(doc_id, is_held_out(doc_id), *tree.scores(text)) for doc_id, text in pairs]


def assert_matches_reference_tree(spark, pairs, settings):
    df = documents(spark, pairs).selectExpr(
        "*", "1 AS block", "2 AS held_out", "3 AS score"
    )
    scored = rows(score_documents(df, F.col("doc_id") < 0, settings))
    assert_same_rows(
        scored, reference_scores(pairs, lambda doc_id: (doc_id or 0) < 0, settings)
    )
    return scored


def make_phrase_corpus():
    """Generate texts from recurring phrases to exercise every context depth, plus edge cases."""
    rng = random.Random(1)
    phrases = [generate_text(seed, rng.randrange(1, 7), 12) for seed in range(15)]
    pairs = [
        (n, " ".join(rng.choices(phrases, k=rng.randrange(12)))) for n in range(-30, 90)
    ]
    edge_cases = [
        (None, "W1 w1\tÉ é"),
        (None, None),
        (5, ""),
        (-5, " \n"),
        (-6, "never seen w1"),
    ]
    return pairs + pairs[40:45] + edge_cases


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_integer_compression_round_trips(values):
    int_rows = [values, [value % 300 for value in values]]
    assert (
        unpack(pa.scalar(compress_int_rows(*np.array(int_rows, np.int64)))).tolist()
        == int_rows
    )


def test_state_probabilities_sum_to_one_over_vocabulary_and_oov_token():
    tree = ReferenceTree([text for _, text in make_phrase_corpus()], SMALL_SETTINGS)
    assert {len(state) for state in tree.retained} == {1, 2, 3}
    assert {
        context for context, total in tree.totals.items() if context and total >= 20
    } - tree.retained
    for state in [(), *tree.retained]:
        assert sum(
            tree.odds(state, token) for token in [*tree.after[()], "?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "settings",
    [
        SMALL_SETTINGS,
        replace(SMALL_SETTINGS, block_bytes=700),
        replace(SMALL_SETTINGS, max_depth=0),
    ],
    ids=["few blocks", "many blocks and shards", "root only"],
)
def test_edge_cases_match_reference_regardless_of_sharding(spark, settings):
    assert_matches_reference_tree(spark, make_phrase_corpus(), settings)


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    scored_df = language_model_scores(spark, sample)
    assert "Exchange" not in get_physical_plan(scored_df)
    pairs = rows(read_table(spark, sample, "documents"), "doc_id", "text")
    actual = rows(scored_df)
    expected = reference_scores(
        pairs, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1, TreeSettings()
    )
    assert_same_rows(actual, expected)
    unigram_score, tree_score = (
        sum(row[column] for row in actual if row[1]) for column in (5, 6)
    )
    assert tree_score > 0.98 * unigram_score


def test_very_long_texts_are_scored_without_truncation(spark):
    pairs = [
        (1, "a b " * 100_000),
        (-1, f"{generate_text(1, 100_000)} a b a"),
        (2, "x" * 2_000_000),
    ]
    assert_matches_reference_tree(
        spark, pairs, TreeSettings(max_depth=1, block_bytes=500_000)
    )


def test_all_tokens_are_oov_without_training_data(spark):
    (scored,) = assert_matches_reference_tree(
        spark, [(-1, "a b")], TreeSettings(max_depth=1)
    )
    assert scored[2:7] == (3, 0, 0, 0.0, 0.0)


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_reference_tree(spark, [], TreeSettings(max_depth=1)) == []


def test_discount_must_be_less_than_one():
    with pytest.raises(ValueError, match="discount"):
        TreeSettings(discount=1)
