"""Document scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node is a *context*, the last few tokens; its parent drops the oldest token. Every frequent
context is a candidate, and is retained if its next-token distribution diverges enough from its
parent's. A token is scored in the state for the longest retained suffix of the preceding tokens.
That state discounts its counts and assigns the backoff mass to its own longest retained suffix,
recursively down to the root, which holds the smoothed unigram frequencies.

The tree grows with the corpus, so it is never collected or broadcast. Documents are tokenized once,
into blocks. At each depth, a block receives the corpus-wide counts of its own n-grams, so it holds
only the part of the tree that it needs. Tokens are identified by a 64-bit hash. Each token or
context receives a compact id with its count, and longer n-grams are exact pairs of these ids.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.llm.arrays import (
    distinct,
    to_list_array,
    lengths_to_offsets,
    stable_argsort,
)
from nightfare.llm.corpus import configure_session, shard_count, sanitize_text
from nightfare.llm.totals import (
    REQUESTS_SCHEMA,
    TotalsRequest,
    split_request_by_shard,
    iter_blocks,
    compress_int_rows,
    build_requests,
    decode_totals,
    unpack,
    with_totals,
)
from nightfare.llm.words import split_words, string_hashes
from nightfare.session import staged_for_now

_BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, sizes array<long>, "
    f"vocabulary binary, codes binary, train_tokens long, {REQUESTS_SCHEMA}"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double, mean_depth double"
)
_BLOCKS_PER_SHARD = 2
# Fill each block in roughly this many slices to keep it close to its target size.
_PIECES = 16
# Pseudocount added to every token at the root. All unknown tokens share a single pseudocount.
_ROOT_PRIOR = 0.5
# Sum divergences as fixed-point integers so that summation order cannot change the tree.
_UNITS_PER_NAT = 1024
# At this block size, the rank bits cover twice as many ranks as a shard can need.
_MAX_BLOCK_BYTES, _RANK_BITS = 1 << 23, 24


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree settings. ``block_bytes`` only tunes performance and does not affect results.

    Attributes:
        max_depth: Maximum context length, in tokens.
        min_count: Minimum number of training occurrences for a context to be a candidate.
        min_divergence: Minimum gain over the parent context, in nats summed over all occurrences.
        discount: Amount subtracted from each count to reserve probability mass for unseen tokens.
        block_bytes: Approximate number of bytes of text that a task processes at once.
    """

    max_depth: int = 3
    min_count: int = 32
    min_divergence: float = 16.0
    discount: float = 0.9
    block_bytes: int = _MAX_BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.max_depth < 0 or self.min_count < 1 or not 0 < self.discount < 1:
            raise ValueError(
                "Needs max_depth >= 0, min_count >= 1 and 0 < discount < 1"
            )
        if not 0 < self.block_bytes <= _MAX_BLOCK_BYTES:
            raise ValueError(f"block_bytes must lie between 1 and {_MAX_BLOCK_BYTES}")


def score_documents(
    documents: DataFrame, held_out: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train a tree on all rows that are not ``held_out``, and score every row's ``text``.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended.
    Each output row contains ``doc_id``, ``held_out`` and:

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (corpus-wide);
    - ``base_score`` and ``score``: the log10 probability of the text under the root (unigram) model
      and under the full tree;
    - ``perplexity`` per token under the tree, and the ``mean_depth`` of the states used.

    Null or empty text yields only the end token. Each text is scored in full by a single task.
    Duplicate rows are counted separately, ids may be duplicated or null, and a null ``held_out`` is
    treated as false. Without training rows every score is 0, and empty input returns no rows. Other
    columns are ignored.
    """
    shards = estimate_shard_count(documents, settings)
    scores_df, _ = descend_tree(
        documents, held_out, settings, shards, shards, with_totals
    )
    return scores_df


def estimate_shard_count(documents: DataFrame, settings: TreeSettings) -> int:
    """Estimate the number of shards needed from the total text size."""
    total_bytes = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0]
    return shard_count(total_bytes, _BLOCKS_PER_SHARD * settings.block_bytes)


def descend_tree(
    documents: DataFrame,
    held_out: Column,
    settings: TreeSettings,
    shards: int,
    buckets: int,
    attach_totals: Callable[..., DataFrame],
    train_tokens: int | None = None,
) -> tuple[DataFrame, int]:
    """Traverse the tree level by level and return the document scores and training token count.

    The tree is partitioned into ``shards`` and the blocks into ``buckets``. ``attach_totals`` is
    either `with_totals`, which trains the tree during traversal, or a compatible replacement. Pass
    ``train_tokens`` when using an already trained tree.
    """
    configure_session(documents.sparkSession)
    texts_df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    blocks_df = texts_df.mapInArrow(
        partial(_tokenize, settings.block_bytes, shards), _BLOCK_SCHEMA
    )
    blocks_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
    with staged_for_now(blocks_df, "block", buckets, "questions") as (
        blocks_df,
        requests_df,
    ):
        blocks_df = attach_totals(
            blocks_df,
            requests_df,
            buckets,
            "counts_0",
            ranked_from=[0, settings.min_count],
        )

    if train_tokens is None:
        train_tokens = blocks_df.agg(F.sum("train_tokens")).first()[0] or 0
    tree = _Tree(settings, shards, train_tokens)
    for depth in range(1, settings.max_depth + 1):
        requests_df = build_requests(blocks_df, partial(tree.count_grams, depth))
        counts_col = f"counts_{depth}"
        blocks_df = attach_totals(
            blocks_df,
            requests_df,
            buckets,
            counts_col,
            ranked_from=[settings.min_count],
        )
    requests_df = build_requests(blocks_df, tree.weigh_contexts)
    blocks_df = attach_totals(
        blocks_df, requests_df, buckets, "successors", tree.test_contexts
    )
    scores_df = blocks_df.mapInArrow(
        lambda batches: map(tree.score, iter_blocks(batches)), _SCORE_SCHEMA
    )
    return scores_df, train_tokens


def _tokenize(
    block_bytes: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(
            len(batch) * block_bytes // max(_PIECES * batch.nbytes, 1), 1
        )
        for offset in range(0, len(batch), rows_per_slice):
            buffer.append(batch.slice(offset, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield _build_block(pa.concat_batches(buffer), shards)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_block(pa.concat_batches(buffer), shards)
    # Later steps in this process use NumPy, which cannot reuse memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()


def _build_block(batch: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    """Pack a batch into one block row. The end token (the empty string) also precedes each text.

    The vocabulary stores the shard and frequency of each distinct token, ordered by hash. Token
    codes are assigned by descending frequency so that they compress well. The hashes themselves are
    only needed for the block's first request, which fetches the unigram counts.
    """
    words = split_words(pc.ascii_lower(batch["text"]))
    doc_lengths = np.diff(words.offsets) + 1
    tokens = np.insert(words.codes + 1, words.offsets, 0)
    vocabulary = pa.concat_arrays([pa.array([""]), words.vocabulary])
    hashes, hash_indices = np.unique(
        string_hashes(vocabulary).view(np.int64), return_inverse=True
    )
    tokens = hash_indices[tokens]
    frequencies = np.bincount(tokens)
    shard_ids = ((hashes >> 32) + 2**31) * shards >> 32
    train_mask = _training_mask(
        batch["held_out"].to_numpy(zero_copy_only=False), doc_lengths
    )
    counts = np.bincount(tokens[train_mask], minlength=len(hashes))
    list_columns = {
        "doc_ids": batch["doc_id"],
        "held_out": batch["held_out"],
        "sizes": doc_lengths,
    }
    return pa.record_batch(
        {
            name: to_list_array(values, [len(batch)])
            for name, values in list_columns.items()
        }
        | {
            "vocabulary": [compress_int_rows(shard_ids, frequencies)],
            "codes": [
                compress_int_rows(
                    stable_argsort(_argsort_by_frequency_desc(frequencies))[tokens]
                )
            ],
            "train_tokens": [counts.sum()],
            "questions": split_request_by_shard(
                TotalsRequest(shard_ids, hashes, [counts])
            ),
        }
    )


def _training_mask(held_out: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the block's training tokens."""
    return np.append(False, np.repeat(~held_out, doc_lengths))


def _argsort_by_frequency_desc(frequencies: np.ndarray) -> np.ndarray:
    return stable_argsort(frequencies.max() - frequencies)


@dataclass
class _Level:
    """A block's n-grams at one depth, each consisting of a frequent context and a next token.

    ``places`` masks the token positions where these n-grams end, and ``grams`` holds the n-gram
    index at each one. The other fields have one entry per distinct n-gram. ``context`` and
    ``suffix`` (the n-gram without its oldest token) index into the previous level. The last three
    fields hold the `Totals`. The last entry of ``ranks`` is the rank among frequent n-grams; for
    unigrams it is preceded by the rank among all tokens.
    """

    places: np.ndarray
    grams: np.ndarray
    shards: np.ndarray
    context: np.ndarray | None = None
    token: np.ndarray | None = None
    suffix: np.ndarray | None = None
    counts: np.ndarray | None = None
    owns: np.ndarray | None = None
    ranks: list[np.ndarray] | None = None


class _Tree:
    """Per-block training and scoring steps, using the totals attached to the block so far."""

    def __init__(self, settings: TreeSettings, shards: int, train_tokens: int) -> None:
        self._settings = settings
        self._shards = shards
        self._train_tokens = train_tokens

    def count_grams(self, depth: int, block: pa.StructScalar) -> TotalsRequest:
        """Count the occurrences of each n-gram at this depth in the block's training texts."""
        levels = self._levels(block, depth)
        root, (prev_level, level) = levels[0], levels[-2:]
        train_mask = _training_mask(_listed(block, "held_out"), _listed(block, "sizes"))
        counts = np.bincount(
            level.grams[train_mask[level.places]], minlength=len(level.token)
        )
        # The context and the n-gram's shard determine the token's shard, so its rank is sufficient.
        keys = (
            self._ids(prev_level, level.context) << _RANK_BITS
            | root.ranks[0][level.token]
        )
        return TotalsRequest(level.shards, keys, [counts])

    def weigh_contexts(self, block: pa.StructScalar) -> TotalsRequest:
        """Compute the block's partial sums for `test_contexts`: the root, then each candidate."""
        levels = self._levels(block, self._settings.max_depth)
        n_known = np.count_nonzero(levels[0].counts[levels[0].owns])
        level_stats = [np.array([[0], [0], [0], [n_known], [0]])]
        parent_probs = levels[0].counts / max(self._train_tokens, 1)
        for depth, (prev_level, level) in enumerate(pairwise(levels), 1):
            context_counts = prev_level.counts[level.context]
            successor_counts, gains = np.zeros((2, len(prev_level.counts)), np.int64)
            np.add.at(
                successor_counts, level.context[level.owns & (level.counts > 0)], 1
            )
            repeated = np.flatnonzero(level.owns & (level.counts > 1))
            probs = (level.counts[repeated] - self._settings.discount) / context_counts[
                repeated
            ]
            nats = (level.counts[repeated] - 1) * np.log(
                probs / parent_probs[level.suffix[repeated]]
            )
            np.add.at(
                gains,
                level.context[repeated],
                np.rint(nats * _UNITS_PER_NAT).astype(np.int64),
            )
            parent_probs = level.counts / context_counts

            keys, contexts = depth << _RANK_BITS | prev_level.ranks[
                -1
            ], _distinct_contexts(level)
            columns = (
                prev_level.shards,
                keys,
                prev_level.counts * prev_level.owns,
                successor_counts,
                gains,
            )
            level_stats.append(np.stack([column[contexts] for column in columns]))
        shard_ids, keys, *partial_sums = np.hstack(level_stats)
        return TotalsRequest(shard_ids, keys, partial_sums)

    def test_contexts(
        self, counts: np.ndarray, successor_counts: np.ndarray, gains: np.ndarray
    ) -> np.ndarray:
        """Return the number of distinct next tokens for each context, or 0 if it is pruned.

        The divergence is the log-likelihood ratio of a context to its parent. A naive estimate
        would retain every context, because most next tokens are seen only once, so ``gains`` only
        covers repeat occurrences. A token's first occurrence gets its parent's probability scaled
        by the backoff weight. The root is passed with a count of 0 and is always retained.
        """
        backoff_weights = (
            self._settings.discount * successor_counts.clip(1) / counts.clip(1)
        )
        divergences = gains / _UNITS_PER_NAT + successor_counts * np.log(
            backoff_weights
        )
        return successor_counts * (
            (counts == 0) | (divergences >= self._settings.min_divergence)
        )

    def score(self, block: pa.StructScalar) -> pa.RecordBatch:
        """Score each document in the block."""
        levels = self._levels(block, self._settings.max_depth)
        discount = self._settings.discount
        root, (vocabulary_size, *successors_by_level) = levels[0], self._successors(
            block, levels
        )
        normalizer = self._train_tokens + _ROOT_PRIOR * (vocabulary_size + 1)
        probs = (root.counts + _ROOT_PRIOR) / normalizer
        state_depths = np.zeros(len(root.counts), np.int16)
        base_scores = np.log10(probs)[root.grams]
        scores, depths = base_scores.copy(), np.zeros(len(base_scores), np.int16)
        for depth, ((prev_level, level), level_successors) in enumerate(
            zip(pairwise(levels), successors_by_level), 1
        ):
            successor_counts = level_successors[level.context]
            backoff_probs = probs[level.suffix]
            smoothed_counts = (level.counts - discount).clip(
                0
            ) + discount * successor_counts * backoff_probs
            probs = np.where(
                successor_counts,
                smoothed_counts / prev_level.counts[level.context],
                backoff_probs,
            )
            state_depths = np.where(successor_counts, depth, state_depths[level.suffix])
            scores[level.places] = np.log10(probs)[level.grams]
            depths[level.places] = state_depths[level.grams]

        doc_lengths = _listed(block, "sizes")
        n_known, base_scores, scores, depths = (
            np.add.reduceat(values, lengths_to_offsets(doc_lengths)[:-1] + 1)
            for values in ((root.counts > 0)[root.grams], base_scores, scores, depths)
        )
        return pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "held_out": block["held_out"].values,
                "n_tokens": doc_lengths,
                "n_known": n_known,
                "train_tokens": np.full(len(doc_lengths), self._train_tokens),
                "base_score": base_scores,
                "score": scores,
                "perplexity": 10 ** (-scores / doc_lengths),
                "mean_depth": depths / doc_lengths,
            }
        )

    def _successors(
        self, block: pa.StructScalar, levels: list[_Level]
    ) -> Iterator[np.ndarray]:
        """Yield the `test_contexts` results for the root, then for each inner level's n-grams."""
        contexts_by_level = [_distinct_contexts(level) for level in levels[1:]]
        shard_ids = [
            [0],
            *(
                prev_level.shards[contexts]
                for prev_level, contexts in zip(levels, contexts_by_level)
            ),
        ]
        totals = decode_totals(block["successors"], np.concatenate(shard_ids)).totals
        root_successors, *successors_by_level = np.split(
            totals, lengths_to_offsets([len(ids) for ids in shard_ids])[1:-1]
        )
        yield root_successors
        for prev_level, contexts, successor_counts in zip(
            levels, contexts_by_level, successors_by_level
        ):
            yield np.bincount(contexts, successor_counts, len(prev_level.counts))

    def _levels(self, block: pa.StructScalar, max_depth: int) -> list[_Level]:
        """Build the block's n-gram levels up to ``max_depth``, with counts where available."""
        shard_ids, frequencies = unpack(block["vocabulary"])
        tokens = _argsort_by_frequency_desc(frequencies).astype(np.int32)[
            unpack(block["codes"])[0]
        ]
        is_word = np.ones(len(tokens), bool)
        is_word[lengths_to_offsets(_listed(block, "sizes"))] = False
        levels = [
            _Level(np.ones(len(tokens), bool), tokens, shard_ids.astype(np.int32))
        ]
        for depth in range(max_depth + 1):
            if depth:
                # A lone end token is the context of a first word; longer contexts cannot end in it.
                levels.append(
                    self._deeper(levels[-1], levels[0], is_word | (depth == 1))
                )
            if f"counts_{depth}" in block:
                level = levels[-1]
                encoded_totals = block[f"counts_{depth}"]
                totals = decode_totals(
                    encoded_totals, level.shards, rankings=1 if depth else 2
                )
                level.counts, level.owns, level.ranks = totals
        return levels

    def _ids(self, level: _Level, indices: np.ndarray) -> np.ndarray:
        """Return the corpus-wide ids of the frequent n-grams at ``indices``."""
        return (
            level.ranks[-1][indices].astype(np.int64) * self._shards
            + level.shards[indices]
        )

    def _deeper(
        self, level: _Level, root: _Level, can_end_context: np.ndarray
    ) -> _Level:
        """Build the next level by extending each frequent n-gram with the token that follows it."""
        frequent = np.flatnonzero(level.counts >= self._settings.min_count)
        frequent = frequent[stable_argsort(self._ids(level, frequent))].astype(np.int32)
        context_ids = np.full(len(level.counts), -1, np.int32)
        context_ids[frequent] = np.arange(len(frequent))
        context_by_position = np.full(len(can_end_context), -1, np.int32)
        context_by_position[level.places] = context_ids[level.grams]
        end_mask = np.append(False, ((context_by_position >= 0) & can_end_context)[:-1])

        token_bits = len(root.counts).bit_length()
        pairs = np.left_shift(
            context_by_position[:-1][end_mask[1:]], token_bits, dtype=np.int64
        )
        pairs |= root.grams[end_mask]
        unique_indices, ngram_indices = distinct(pairs)
        pairs = pairs[unique_indices]
        context = frequent[pairs >> token_bits]
        token = (pairs & ((1 << token_bits) - 1)).astype(np.int32)
        shard_ids = (level.shards[context] + root.shards[token]) % self._shards
        suffix = (
            token
            if level is root
            else level.grams[end_mask[level.places]][unique_indices]
        )
        return _Level(end_mask, ngram_indices, shard_ids, context, token, suffix)


def _distinct_contexts(level: _Level) -> np.ndarray:
    return np.flatnonzero(np.bincount(level.context))


def _listed(block: pa.StructScalar, column: str) -> np.ndarray:
    return block[column].values.to_numpy(zero_copy_only=False)
