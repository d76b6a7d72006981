"""Tests for greedy string tiling and benchmark leak detection. Items defined here are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightfare.llm import decontamination
from nightfare.llm.corpus import read_table
from nightfare.llm.decontamination import (
    TilingSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    unchecked_items,
)
from nightfare.llm.queries import benchmark_leaks
from nightfare.llm.tiling import greedy_tiles
from nightfare.llm.words import RunningHash
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, rows

QUESTION = generate_text("question", 20)


def reference_tiles(item, document, min_match):
    item = list(item)
    document = list(document)
    tiles = []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                pairs = enumerate(
                    zip([*item[i:], None], [*document[j : j + len(item)], None])
                )
                length = next(n for n, (a, b) in pairs if a is None or a != b)
                best = max(best, (i, j, length), key=lambda tile: tile[2])
        i, j, length = best
        if length < min_match:
            return tiles
        item[i : i + length] = document[j : j + length] = [None] * length
        tiles.append(best)


def benchmark(spark, pairs):
    return make_df(spark, "item_id bigint, text string", pairs)


@settings(deadline=None, max_examples=200)
@given(
    *[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4), st.booleans()
)
def test_tiles_match_reference_even_if_all_hashes_collide(
    item, document, min_match, force_collisions
):
    tokens = np.array(item + document, np.uint64)
    hashes = RunningHash(np.zeros_like(tokens) if force_collisions else tokens)
    spans = range(len(item)), range(len(item), len(tokens))
    assert greedy_tiles(tokens, hashes, *spans, min_match) == reference_tiles(
        item, document, min_match
    )


@pytest.mark.parametrize("stock_count", [1, 1000])
def test_seed_join_has_no_false_negatives(spark, stock_count):
    texts = {n: generate_text(n, 30, 4) for n in range(25)}
    items = {n: generate_text(-n, 14, 4) for n in range(1, 9)}
    tilings = {
        (doc_id, item_id): reference_tiles(item.split(), text.split(), 4)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
    }
    coverages = [
        (*pair, sum(tile[2] for tile in tiles) / 14) for pair, tiles in tilings.items()
    ]
    expected = [row for row in coverages if row[2] >= 0.5]
    input_dfs = documents(spark, texts.items()), benchmark(spark, items.items())
    leaks_df = find_leaks(
        *input_dfs, TilingSettings(slice_tokens=30, stock_count=stock_count)
    )
    assert 0 < len(expected) < len(coverages)
    assert_same_rows(rows(leaks_df, "doc_id", "item_id", "coverage"), expected)


def test_boilerplate_generates_no_candidates_but_counts_towards_coverage(
    spark, monkeypatch
):
    boilerplate = "which of the following is true"
    pair_dfs = []
    items = [(n, f"{boilerplate} {generate_text(n, 14)}") for n in range(50)]
    texts = [(n, f"{boilerplate} {generate_text(-n, 30, 50)}") for n in range(1, 50)]
    texts += [(0, f"{generate_text(7, 4)} or {boilerplate}")]
    find_pairs = decontamination._pairs_worth_tiling
    monkeypatch.setattr(
        decontamination,
        find_pairs.__name__,
        lambda *args: pair_dfs.append(find_pairs(*args)) or pair_dfs[0],
    )
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert rows(leaks_df, "doc_id", "item_id", "coverage") == [(0, 7, 0.5)]
    assert pair_dfs[0].count() == 1


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    words = QUESTION.split()
    reordered = " and then ".join(
        " ".join(words[start : start + 5]) for start in (15, 5, 10, 0)
    )
    contaminated = [
        (1, reordered),
        (1, reordered),
        (2, "—".join(words).upper()),
        (None, QUESTION),
    ]
    contaminated += [
        (3, f"{generate_text(3, 300_000)} {QUESTION}"),
        (4, " ".join(words[:10])),
    ]
    clean = [(1, "same id"), (5, " ".join(words[:9] * 5)), (6, " ".join(words[::-1]))]
    clean += [(7, None), (8, ""), (None, "tiny")]
    df = with_clashing_columns(documents(spark, contaminated + clean))
    items = [
        (9, QUESTION),
        (7, QUESTION),
        (None, QUESTION),
        (1, None),
        (2, ""),
        (3, "tiny"),
    ]
    items = with_clashing_columns(benchmark(spark, items))

    expected = [
        (doc_id, True, 1, 7, 0.5 if doc_id == 4 else 1.0) for doc_id, _ in contaminated
    ]
    expected += [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean]
    assert_same_rows(rows(flag_contaminated(df, items)), expected)
    assert_same_rows(
        rows(drop_contaminated(df, items)), [(*row, *CLASHING_COLUMNS) for row in clean]
    )


def test_unsegmented_script_and_short_items_are_detected_or_reported_unchecked(
    spark, caplog
):
    chinese = ["下列关于细胞呼吸的叙述", "哪一项是完全正确的", "请说明你选择的理由"]
    thai = "ข้อใดต่อไปนี้เป็นหน้าที่สำคัญที่สุดของหัวใจ"
    items = [
        (1, "，".join(chinese)),
        (2, thai),
        (3, "Who wrote Hamlet?"),
        (4, "Yes"),
        (5, None),
    ]
    texts = [(1, items[0][1]), (2, "题目是" + "然后".join(chinese[::-1]) + "吧")]
    texts += [(3, f"คำถามคือ{thai}ครับ"), (4, "Yes, but WHO wrote Hamlet")]
    texts += [(5, "细胞的理由是正确选择一项叙述"), (6, "Yes. Who wrote that? Hamlet.")]
    items = benchmark(spark, items)
    leaks = rows(find_leaks(documents(spark, texts), items), "doc_id", "item_id")
    assert sorted(leaks) == [(1, 1), (2, 1), (3, 2), (4, 3)]
    assert sorted(rows(unchecked_items(items))) == [(4, "Yes"), (5, "")]
    assert "2 items are too short" in caplog.text


def test_single_long_tile_counts_as_leak_regardless_of_coverage(spark):
    words = generate_text("long item", 60).split()
    texts = [(1, " ".join(words[5:18])), (2, " ".join(words[20:32] + words[40:52]))]
    input_dfs = documents(spark, texts), benchmark(spark, [(1, " ".join(words))])
    assert (
        rows(drop_contaminated(*input_dfs, TilingSettings(long_tile=13))) == texts[1:]
    )


def test_query_flags_exactly_the_documents_containing_an_item(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in rows(read_table(spark, sample, "benchmark"), "text")
    ]
    texts = {
        i: normalize(t)
        for i, t in rows(read_table(spark, sample, "documents"), "doc_id", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(rows(benchmark_leaks(spark, sample), "doc_id", "contaminated")) == expected
    )


def test_either_input_may_be_empty(spark):
    pairs = [(1, QUESTION)]
    assert (
        rows(drop_contaminated(documents(spark, pairs), benchmark(spark, []))) == pairs
    )
    assert rows(flag_contaminated(documents(spark, []), benchmark(spark, pairs))) == []
