"""Multi-pattern glob matching with bit-parallel Shift-And (Baeza-Yates and Gonnet, 1992)."""

import re
from collections.abc import Sequence

import numpy as np

from nightfare.llm.arrays import lengths_to_offsets

_WORD_BITS = 64
_END_OF_INPUT = 256
_STATE_WORDS_PER_STEP = 2**20
_ANY_BYTE = np.arange(256)
_NON_SLASH_BYTES = np.delete(_ANY_BYTE, ord("/"))
_WILDCARDS = {b"**": _ANY_BYTE, b"*": _NON_SLASH_BYTES}
_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
_LEADING_BYTES = np.setdiff1d(_NON_SLASH_BYTES, _CONTINUATION_BYTES)


class GlobAutomaton:
    """Matches whole strings against all patterns at once, with one bit per pattern position.

    ``?`` matches any character except a slash, ``*`` any sequence of such characters, and ``**`` any
    sequence at all. A backslash escapes the next character. Patterns are packed contiguously across
    64-bit word boundaries. Each has a start bit that the preceding bit cannot transition into, so
    state never leaks from one pattern to the next.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        n_words = (
            sum(len(pattern.encode()) + 2 for pattern in patterns) // _WORD_BITS + 1
        )
        self._enter, self._stay = np.zeros((2, _END_OF_INPUT + 1, n_words), np.uint64)
        self._start, self._accept = np.zeros((2, 1, n_words), np.uint64)
        self._last_bits = []
        for pattern in patterns:
            self._last_bits.append(
                self._pack(pattern, max(self._last_bits[-1:], default=-1) + 1)
            )

    def first_matches(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none match."""
        batch_size = max(1, _STATE_WORDS_PER_STEP // self._start.size)
        pattern_indices = np.full(len(strings), -1)
        for start in range(0, len(strings), batch_size):
            accepted = self._run(strings[start : start + batch_size])
            rows = np.flatnonzero(accepted.any(axis=1))
            word_indices = (accepted[rows] != 0).argmax(axis=1)
            lowest_set_bits = (
                accepted[rows, word_indices] & -accepted[rows, word_indices]
            )
            bit_indices = (
                word_indices * _WORD_BITS
                + np.frexp(lowest_set_bits.astype(float))[1]
                - 1
            )
            pattern_indices[start + rows] = np.searchsorted(
                self._last_bits, bit_indices
            )
        return pattern_indices

    def _pack(self, pattern: str, bit: int) -> int:
        """Compile a pattern into the masks starting at ``bit`` and return its accepting bit."""
        tokens = re.findall(rb"\\.|\*\*|.", pattern.encode(), re.DOTALL)
        # A pattern ending in ** accepts early, so the rest of the string need not be read.
        open_ended = tokens[-1:] == [b"**"]
        _set_bit(self._start, 0, bit)
        for token in tokens[:-1] if open_ended else tokens:
            if token in _WILDCARDS:
                _set_bit(self._stay, _WILDCARDS[token], bit)
                continue
            bit += 1
            if token == b"?":
                _set_bit(self._enter, _LEADING_BYTES, bit)
                _set_bit(self._stay, _CONTINUATION_BYTES, bit)
            else:
                _set_bit(self._enter, token[-1], bit)
        if not open_ended:
            bit += 1
            _set_bit(self._enter, _END_OF_INPUT, bit)
        _set_bit(self._accept, 0, bit)
        return bit

    def _run(self, strings: Sequence[bytes]) -> np.ndarray:
        """Advance all strings in lockstep and return the accepting bits that each reaches."""
        offsets = lengths_to_offsets([len(string) for string in strings])
        data = np.frombuffer(b"".join(strings), np.uint8).astype(np.int16)
        symbols = np.insert(data, offsets[1:], _END_OF_INPUT)
        rows = np.arange(len(strings))
        positions = offsets[:-1] + rows
        states = self._start.repeat(len(rows), axis=0)
        accepted = states & self._accept
        while len(rows):
            current_symbols = symbols[positions]
            shifted = states << 1
            shifted[:, 1:] |= states[:, :-1] >> (_WORD_BITS - 1)
            states = (shifted & self._enter[current_symbols]) | (
                states & self._stay[current_symbols]
            )
            accepted[rows] |= states & self._accept
            is_active = (current_symbols != _END_OF_INPUT) & states.any(axis=1)
            rows = rows[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]
        return accepted


def _set_bit(masks: np.ndarray, rows: np.ndarray | int, bit: int) -> None:
    masks[rows, bit // _WORD_BITS] |= np.uint64(1 << bit % _WORD_BITS)
