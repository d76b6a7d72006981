"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nightfare.llm.arrays import to_list_array, lengths_to_offsets, ranges

# Scripts without spaces between words. In the first group, a character carries about as much
# information as a word. In the second it does not, so tokens end after a letter's combining marks.
_IDEOGRAPH_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]\pM*"
_MARKED_LETTER_PATTERN = r"[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM+"
_MAYBE_UNSPACED_PATTERN = r"[\x{0E00}-\x{10FFFF}]"


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened and encoded as indices into a shared vocabulary."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return string_hashes(self.vocabulary)[self.codes]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every ``length``-word window within a text."""
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(
            self.offsets[:-1], counts
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each span with single spaces."""
        words = self.vocabulary.take(self.codes[ranges(starts, lengths)])
        return pc.binary_join(to_list_array(words, lengths), " ")


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing the words."""
    words, counts = _split(texts.cast(pa.string()))
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, lengths_to_offsets(counts)
    )


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, dropping punctuation.

    Chinese and Japanese are split per character, and other unspaced scripts after combining marks.
    """
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    if pc.any(pc.match_substring_regex(normalized, _MAYBE_UNSPACED_PATTERN)).as_py():
        normalized = pc.replace_substring_regex(normalized, _IDEOGRAPH_PATTERN, r" \0 ")
        normalized = pc.replace_substring_regex(
            normalized, _MARKED_LETTER_PATTERN, r"\0 "
        )
    tokens, counts = _split(normalized)
    encoded = tokens.dictionary_encode()
    tokens_per_word = counts[words.codes]
    codes = encoded.indices.to_numpy()[
        ranges(lengths_to_offsets(counts)[words.codes], tokens_per_word)
    ]
    return TokenizedTexts(
        codes, encoded.dictionary, lengths_to_offsets(tokens_per_word)[words.offsets]
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return (
        word_lists.flatten(),
        pc.list_value_length(word_lists).fill_null(0).to_numpy(),
    )


def word_byte_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word in the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])


def remove_word_ranges(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Remove one or more word ranges, returning the remaining text and a mask of removed words.

    Each word is removed with its trailing whitespace; the remaining text keeps its formatting.
    """
    word_offsets = word_byte_offsets(text)
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(word_offsets) + 1)
        for bounds in (starts, ends)
    )
    is_removed = (start_counts - end_counts).cumsum()[:-1] > 0
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(word_offsets, prepend=0, append=len(text))
    )
    remaining_text = np.frombuffer(text, np.uint8)[keep_mask].tobytes()
    return remaining_text.rstrip() if is_removed[-1] else remaining_text, is_removed


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class RunningHash:
    """Karp-Rabin hash, modulo 2**64, that hashes any window of a sequence in constant time."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values), self._BASE, np.uint64).cumprod()
        self._inverses = np.full(
            len(values), pow(self._BASE, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), (values * powers).cumsum())
        )

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash fixed-length windows, returning signed integers for Spark compatibility."""
        sums = self._sums[starts + length] - self._sums[starts]
        return (sums * self._inverses[starts]).view(np.int64)
