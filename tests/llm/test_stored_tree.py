"""Test the persisted suffix tree against a dict-based reference. All texts here are synthetic."""

from dataclasses import replace

import pytest

from nightfare.llm.stored_tree import StoredTree
from nightfare.llm.suffix_tree import estimate_shard_count
from nightfare.sources.files import Folder
from tests.llm.corpora import documents, generate_text
from tests.llm.test_suffix_tree import SMALL_SETTINGS, ReferenceTree, make_phrase_corpus
from tests.support import assert_same_rows, rows


def assert_scores_match_reference(spark, tree, train_pairs, eval_pairs):
    reference = ReferenceTree([text for _, text in train_pairs], tree.settings)
    df = documents(spark, eval_pairs).selectExpr(
        "*", "1 AS block", "2 AS lot", "3 AS score"
    )
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_pairs]
    assert_same_rows(rows(tree.score(df)), expected)


def test_reloaded_tree_scores_larger_corpus_with_oov_words_and_edge_cases(
    spark, tmp_path
):
    corpus = make_phrase_corpus()
    settings = replace(SMALL_SETTINGS, block_bytes=1500)
    train_pairs = corpus[30:]
    oov_pairs = [(n, text.replace(" ", f" new{n} ", 2)) for n, text in corpus[:60]]
    eval_pairs = [*corpus, *oov_pairs, (7, generate_text(3, 3000, 40))]
    shard_counts = [
        estimate_shard_count(documents(spark, pairs), settings)
        for pairs in (train_pairs, eval_pairs)
    ]
    assert 1 < shard_counts[0] < shard_counts[1] / 2

    StoredTree.learn(documents(spark, train_pairs), str(tmp_path), settings)
    assert_scores_match_reference(
        spark, StoredTree(spark, str(tmp_path)), train_pairs, eval_pairs
    )


def test_empty_tree_scores_zero_and_empty_input_returns_no_rows(spark, tmp_path):
    tree = StoredTree.learn(
        documents(spark, []), str(tmp_path), replace(SMALL_SETTINGS, max_depth=1)
    )
    assert_scores_match_reference(
        spark, tree, [], [(1, "a b " * 100_000), (None, None)]
    )
    assert_scores_match_reference(spark, tree, [], [])


def test_failed_write_is_not_committed_and_existing_tree_is_not_overwritten(
    spark, tmp_path
):
    def fail_write(*_):
        raise OSError("lost the connection")

    train_pairs, path = [(1, "a b a")], str(tmp_path)
    df = documents(spark, train_pairs)
    settings = replace(SMALL_SETTINGS, max_depth=0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Folder, "create_text", fail_write)
        StoredTree.learn(df, path, settings)
    with pytest.raises(FileNotFoundError):
        StoredTree(spark, path)

    tree = StoredTree.learn(df, path, settings)
    with pytest.raises(FileExistsError):
        StoredTree.learn(df, path, settings)
    assert_scores_match_reference(spark, tree, train_pairs, [(2, "a c")])
