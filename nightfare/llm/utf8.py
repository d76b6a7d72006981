"""Decode a stream of byte-level tokens whose boundaries may split a UTF-8 character."""

from collections.abc import Mapping, Sequence

import numpy as np

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Well-formed UTF-8 (RFC 3629): the byte ranges each state accepts and their target states.
_STATE_TRANSITIONS = {
    "ready": (
        (0x00, 0x7F, "ready"),
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ),
    "one more": ((0x80, 0xBF, "ready"),),
    "two more": ((0x80, 0xBF, "one more"),),
    "three more": ((0x80, 0xBF, "two more"),),
    "after E0": ((0xA0, 0xBF, "one more"),),
    "after ED": ((0x80, 0x9F, "one more"),),
    "after F0": ((0x90, 0xBF, "two more"),),
    "after F4": ((0x80, 0x8F, "two more"),),
}
_NEXT_STATE = {
    state: {byte: target for low, high, target in arcs for byte in range(low, high + 1)}
    for state, arcs in _STATE_TRANSITIONS.items()
}


class StreamDecoder:
    """Incremental decoder from token IDs to text that buffers at most three bytes.

    Malformed byte sequences and unknown IDs decode to U+FFFD. The output does not depend on how
    the IDs are split across calls to ``feed``.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._state, self._held = "ready", bytearray()
        self._tokens = [_REPLACEMENT_CHAR.encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        # Most tokens are valid UTF-8 on their own, so they can bypass the state machine.
        texts = [token.decode(errors="replace") for token in self._tokens]
        self._texts = np.array(texts, dtype=object)
        token_texts = zip(self._tokens, texts)
        self._whole = np.array(
            [text != "" and text.encode() == raw for raw, text in token_texts]
        )

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Consume token IDs and return the characters they complete."""
        ids = np.asarray(ids, np.int64).clip(-1, len(self._tokens) - 1)
        is_complete = self._whole[ids]
        parts = self._texts[ids].tolist()
        flushed = self.finish() if self._held and is_complete[:1].any() else ""
        partial_positions = np.flatnonzero(~is_complete).tolist()
        for pos, token, next_pos in zip(
            partial_positions,
            ids[~is_complete].tolist(),
            [*partial_positions[1:], len(ids)],
        ):
            parts[pos] = "".join(map(self._step, self._tokens[token]))
            if self._held and next_pos > pos + 1:
                parts[pos] += self.finish()
        return flushed + "".join(parts)

    def finish(self) -> str:
        """Reset the decoder for a new stream, returning U+FFFD if a character was incomplete."""
        flushed = _REPLACEMENT_CHAR if self._held else ""
        self._state = "ready"
        self._held.clear()
        return flushed

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode a complete stream of token IDs."""
        return self.feed(ids) + self.finish()

    def _step(self, byte: int) -> str:
        state = _NEXT_STATE[self._state].get(byte)
        if state is None:
            return self.finish() + self._step(byte) if self._held else _REPLACEMENT_CHAR
        self._state = state
        self._held.append(byte)
        if state != "ready":
            return ""
        character = self._held.decode()
        self._held.clear()
        return character
