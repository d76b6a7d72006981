"""Test substring deduplication against a brute-force index of all sliding word windows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightfare.llm import substrings, words
from nightfare.llm.corpus import read_table
from nightfare.llm.queries import substring_dedup
from nightfare.llm.substrings import (
    PassageSettings,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests import support
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, rows


def get_word_windows(text, window_size):
    tokens = words_of(text)
    return [
        tuple(tokens[i : i + window_size]) for i in range(len(tokens) - window_size + 1)
    ]


def brute_force_deduplicate(pairs, window_size):
    """Return (doc_id, word count, removed word count, deduplicated text) for each row."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (pair for pair in pairs if pair[0] is not None), key=lambda p: p[0]
    ):
        for window in get_word_windows(text, window_size):
            min_doc_ids.setdefault(window, doc_id)
    results = []
    for doc_id, text in pairs:
        removed_indices = set()
        for i, window in enumerate(get_word_windows(text, window_size)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_indices.update(range(i, i + window_size))
        retained_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_indices
        ]
        results.append(
            (
                doc_id,
                len(retained_words) + len(removed_indices),
                len(removed_indices),
                " ".join(retained_words),
            )
        )
    return results


def assert_matches_brute_force(spark, pairs, settings):
    deduped_df = remove_repeated_passages(documents(spark, pairs), settings)
    actual = rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    normalized = [(*fields, " ".join(words_of(text))) for *fields, text in actual]
    assert_same_rows(normalized, brute_force_deduplicate(pairs, settings.window_words))


def make_repetitive_corpus(seed):
    """Generate a small-vocabulary corpus with many duplicate windows, plus edge-case rows."""
    rng = random.Random(seed)
    pairs = [
        (rng.randrange(-5, 90), generate_text(n, rng.randrange(60), 4))
        for n in range(100)
    ]
    pairs += [
        (
            100 + n,
            f"{generate_text(n, 3)} {generate_text('shared', 20)} {generate_text(-n, 3)}",
        )
        for n in range(40)
    ]
    pairs += [
        (200, "a " * 500),
        (201, "a\n" * 40),
        (202, "é\u00a0x\ty\vz\fq\rr s  t"),
    ] * 2
    return pairs + [
        (None, pairs[0][1]),
        (None, None),
        (300, None),
        (301, ""),
        (302, " \n"),
    ]


def test_query_matches_brute_force(spark, sample, tmp_path):
    pairs = rows(read_table(spark, sample, "documents"), "doc_id", "text")
    pairs += [(-1, None), (-2, ""), (-3, " \t\x1fa \r\n\u00a0\v"), (-4, pairs[0][1])]
    documents(spark, pairs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (*row, sha256(text.encode()).hexdigest())
        for *row, text in brute_force_deduplicate(pairs, 13)
    ]
    assert_same_rows(rows(substring_dedup(spark, str(tmp_path))), expected)


@pytest.mark.parametrize(
    "settings",
    [
        PassageSettings(window_words=6),
        PassageSettings(window_words=6, shard_pieces=30),
        PassageSettings(window_words=5, shard_pieces=120),
        PassageSettings(window_words=1),
    ],
    ids=["calm", "mostly crowded", "partly crowded", "single words"],
)
def test_edge_cases_match_brute_force_regardless_of_sharding(spark, settings):
    assert_matches_brute_force(
        spark, make_repetitive_corpus(settings.window_words), settings
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        words, "string_hashes", lambda strings: np.ones(len(strings), np.uint64)
    )
    assert_matches_brute_force(
        spark, make_repetitive_corpus(0), PassageSettings(window_words=6)
    )


def test_finds_duplicate_at_end_of_very_long_text(spark):
    pairs = [
        (1, generate_text(1, 20)),
        (2, f"{generate_text(2, 400_000)} {generate_text(1, 20)}"),
        (3, "x" * 2_000_000),
    ]
    assert_matches_brute_force(spark, pairs, PassageSettings())


def test_preserves_whitespace_and_other_columns(spark):
    pairs = [(1, "a b c"), (2, " x\n\na b  c\ty\n"), (3, "z\na b c\n"), (4, None)]
    df = with_clashing_columns(documents(spark, pairs)).selectExpr(
        "*", "'old' AS n_words"
    )
    df = df.withColumn("meta.url", F.lit("dotted"))
    deduped_df = remove_repeated_passages(df, PassageSettings(window_words=3))
    assert sorted(rows(deduped_df, "doc_id", "text", "n_words", *CLASHING_COLUMNS)) == [
        (1, "a b c", 3, *CLASHING_COLUMNS),
        (2, " x\n\ny\n", 5, *CLASHING_COLUMNS),
        (3, "z", 4, *CLASHING_COLUMNS),
        (4, None, 0, *CLASHING_COLUMNS),
    ]


def test_finds_all_occurrences_including_the_first(spark):
    pairs = [(1, "a b c q a b c"), (2, "z a b c"), (3, "k l m k l m")]
    passages_df = find_repeated_passages(
        documents(spark, pairs), PassageSettings(window_words=3)
    )
    assert_same_rows(
        rows(passages_df, "doc_id", "start", "end", "earlier_doc_id"),
        [(1, 0, 3, None), (1, 4, 7, None), (2, 1, 4, 1)],
    )


def test_heavily_duplicated_text_is_spread_across_partitions(spark):
    text_expr = f"if(id % 3 = 0, '{generate_text(1, 20)}', string(id)) AS text"
    df = spark.range(0, 60_000, numPartitions=8).selectExpr("id AS doc_id", text_expr)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with support.settings(spark, skew_join_conf):
        deduped_df = remove_repeated_passages(df).filter("n_removed = 20")
        partition_sizes = [
            size for _, size in rows(deduped_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 19_999 and max(partition_sizes) <= 10_000


def test_footer_repeated_only_across_batches_respects_shard_limit(spark, monkeypatch):
    original_search = substrings._search_shard
    settings = PassageSettings(shard_pieces=60)

    def search_with_size_limit(pieces, window_words):
        if len(pieces) > settings.shard_pieces:
            raise MemoryError(f"{len(pieces)} pieces in one shard")
        return original_search(pieces, window_words)

    monkeypatch.setattr(substrings, "_search_shard", search_with_size_limit)
    footer = generate_text("footer", 15)
    pairs = [
        (n, f"{generate_text(n, 3)} {footer if n % 125 == 7 else ''}")
        for n in range(20_000)
    ]
    with support.settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "300"}):
        assert_matches_brute_force(spark, pairs, settings)


def test_plan_reuses_shuffle_and_evaluates_udf_once(spark, sample):
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = remove_repeated_passages(
            read_table(spark, sample, "documents")
        ).filter("n_removed > 0")
        assert rows(deduped_df)
    plan = support.get_physical_plan(deduped_df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []
