"""Build word vectors by random indexing (Kanerva et al., 2000) and pool them into text features.

Every word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of the index
vectors of its left and right neighbours across the corpus. Words are hashed into a fixed number of
slots, so the table size is independent of the corpus. Hash collisions dominate the vectors of rare
words, so each word also gets the context vector of its shape, such as ``Aa.``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightfare.llm.arrays import to_list_array
from nightfare.llm.corpus import configure_session, sanitize_text
from nightfare.llm.words import TokenizedTexts, split_words, string_hashes

# A word shape collapses each run of lowercase letters, uppercase letters or digits to one symbol.
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))
_INDEX_SIGNS = (1, -1, 1, -1)
_WORDS_PER_STEP = 8_192


@dataclass(frozen=True)
class VectorSpace:
    """Dimensions of the context vector table and the random seed for the index vectors."""

    dimensions: int = 48
    word_slots: int = 32_768
    shape_slots: int = 4_096
    seed: int = 0

    @property
    def slots(self) -> int:
        """The total slot count. The last is the shape slot for a word repeating its predecessor."""
        return self.word_slots + self.shape_slots + 1

    @property
    def features(self) -> int:
        """The number of features that ``pool_text_features`` returns per text."""
        return 2 * self.dimensions + 3


def build_context_vectors(documents: DataFrame, space: VectorSpace) -> np.ndarray:
    """Compute each slot's L2-normalized context vector over the corpus; unused slots are zero.

    The sums are integers, so the result does not depend on how the corpus is partitioned.
    """
    configure_session(documents.sparkSession)
    totals = F.array(*(F.sum(F.col("sums")[axis]) for axis in range(space.dimensions)))
    table = (
        documents.select(sanitize_text().alias("text"))
        .mapInArrow(partial(_sum_contexts, space), "slot long, sums array<long>")
        .groupBy("slot")
        .agg(totals.cast("array<float>").alias("vector"))
        .toArrow()
    )
    vectors = np.zeros((space.slots, space.dimensions), np.float32)
    sums = pc.list_flatten(table["vector"]).to_numpy()
    vectors[table["slot"].to_numpy()] = sums.reshape(-1, space.dimensions)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_text_features(
    texts: pa.Array, vectors: np.ndarray, space: VectorSpace
) -> np.ndarray:
    """Return each full text's mean word and shape vectors, their norms and its log word count."""
    words = split_words(texts)
    slots = _hash_to_slots(words, space)
    sums = np.zeros((len(texts), len(slots), space.dimensions))
    for total, start, end in zip(
        sums, words.offsets[:-1].tolist(), words.offsets[1:].tolist()
    ):
        for offset in range(start, end, _WORDS_PER_STEP):
            total += vectors[slots[:, offset : min(offset + _WORDS_PER_STEP, end)]].sum(
                axis=1
            )
    counts = np.diff(words.offsets)
    means = sums / np.maximum(counts, 1)[:, None, None]
    return np.column_stack(
        (*means.swapaxes(0, 1), np.linalg.norm(means, axis=2), np.log1p(counts))
    )


def _hash_to_slots(words: TokenizedTexts, space: VectorSpace) -> np.ndarray:
    """Hash each word to a word slot (row 0) and a shape slot (row 1)."""
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_slots = string_hashes(words.vocabulary) % space.word_slots
    shape_slots = string_hashes(shapes) % space.shape_slots + space.word_slots
    slots = np.stack((word_slots[words.codes], shape_slots[words.codes])).view(np.int64)
    _, bigram_starts = words.windows(2)
    slots[
        1,
        bigram_starts[words.codes[bigram_starts] == words.codes[bigram_starts + 1]] + 1,
    ] = (
        space.slots - 1
    )
    return slots


def _sum_contexts(
    space: VectorSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum contexts over a partition, with separate index vectors for left and right neighbours."""
    rng = np.random.default_rng(space.seed)
    index_axes = rng.integers(
        space.dimensions, size=(len(_INDEX_SIGNS), 2, space.slots)
    )
    sums = np.zeros((space.slots, space.dimensions), np.int64)
    flat_sums = sums.reshape(-1)
    for batch in batches:
        words = split_words(batch["text"])
        _, bigram_starts = words.windows(2)
        for slots in _hash_to_slots(words, space):
            left = slots[bigram_starts]
            right = slots[bigram_starts + 1]
            for sign, (left_axes, right_axes) in zip(_INDEX_SIGNS, index_axes):
                np.add.at(flat_sums, right * space.dimensions + left_axes[left], sign)
                np.add.at(flat_sums, left * space.dimensions + right_axes[right], sign)
    used_slots = np.flatnonzero(sums.any(axis=1))
    rows = to_list_array(
        sums[used_slots].ravel(), np.full(len(used_slots), space.dimensions)
    )
    yield pa.record_batch({"slot": used_slots, "sums": rows})
