"""Byte-pair encoding as a finite-state transducer from bytes to tokens.

A token sequence is the encoding of its bytes if and only if every adjacent pair re-encodes to
itself (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). This defines an automaton
that guesses where each token ends and validates it against the previous token. It is determinized
by tracking all candidates at once and buffering the tokens on which they differ. The required
lookahead is bounded by the merge rules, independent of the text (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so the number of states is finite.
"""

import math
from array import array
from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from nightfare.llm.arrays import to_list_array, lengths_to_offsets, ranges, runs

_START = _NO_ARC = 0
_NO_TOKEN = -1
_END_OF_INPUT = 256
# Arcs are sparse, so symbols are grouped into pages of 16 that are allocated on first use.
_PAGE, _PAGES = 16, 17
# Vectorize only when there are enough inputs to amortize the overhead of the array operations.
_LONGEST_IN_STEP, _FEWEST_IN_STEP = 64, 32


class Transducer:
    """Deterministic BPE transducer whose states and arcs are built lazily.

    A state represents the buffered bytes. For each prefix of the buffer, it stores the last token
    of that prefix's encoding, which is enough to reconstruct every candidate tokenization.
    The tables are reset whenever they reach ``max_arcs``, about 100 MB by default.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 500_000) -> None:
        self._ranks, self._max_arcs = ranks, max_arcs
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._forget()

    def encode(self, data: bytes) -> list[int]:
        """Encode ``data`` in a single pass, following one arc per byte."""
        state, tokens = _START, []
        for symbol in chain(data, [_END_OF_INPUT]):
            arc = self._arcs[self._pages[state + symbol // _PAGE] + symbol % _PAGE]
            if arc == _NO_ARC:
                arc = self._add_arc(self._make_room(1, state), symbol)
            state = self._targets[arc]
            tokens += self._outputs[
                self._output_starts[arc] : self._output_starts[arc + 1]
            ]
        return tokens

    def encode_all(self, inputs: Sequence[bytes]) -> pa.ListArray:
        """Encode each input, processing short ones in vectorized batches."""
        lengths = np.fromiter(map(len, inputs), np.int64, len(inputs))
        order = lengths.argsort(kind="stable")
        batch_ids = (lengths[order] + 1).cumsum() // (self._max_arcs // 16 + 1)
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for start, size in zip(*runs(batch_ids, lengths[order] > _LONGEST_IN_STEP)):
            batch = [inputs[i] for i in order[start : start + size].tolist()]
            if size >= _FEWEST_IN_STEP and len(batch[0]) <= _LONGEST_IN_STEP:
                encoded.append(self._encode_in_step(batch))
            else:
                encoded.append(pa.array(map(self.encode, batch), encoded[0].type))
        return pa.concat_arrays(encoded).take(order.argsort())

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._numbers))

    def _encode_in_step(self, inputs: Sequence[bytes]) -> pa.ListArray:
        offsets = lengths_to_offsets(list(map(len, inputs)))
        data = np.frombuffer(b"".join(inputs), np.uint8).astype(np.int64)
        symbols = np.insert(data, offsets[1:], _END_OF_INPUT)
        offsets += np.arange(len(offsets))
        self._make_room(len(symbols), _START)

        visited_arcs = np.zeros_like(symbols)
        positions = offsets[:-1]
        states = np.full(len(inputs), _START)
        while len(positions):
            current = symbols[positions]
            arcs = _as_int32_array(self._arcs)[
                _as_int32_array(self._pages)[states + current // _PAGE]
                + current % _PAGE
            ]
            missing = np.flatnonzero(arcs == _NO_ARC)
            transitions = list(zip(states[missing].tolist(), current[missing].tolist()))
            new_arcs = {
                transition: self._add_arc(*transition)
                for transition in set(transitions)
            }
            arcs[missing] = [new_arcs[transition] for transition in transitions]
            visited_arcs[positions], is_active = arcs, current != _END_OF_INPUT
            positions = positions[is_active] + 1
            states = _as_int32_array(self._targets)[arcs[is_active]]

        starts = _as_int32_array(self._output_starts)[visited_arcs]
        counts = _as_int32_array(self._output_starts)[visited_arcs + 1] - starts
        tokens = _as_int32_array(self._outputs)[ranges(starts, counts)]
        return to_list_array(tokens, np.diff(lengths_to_offsets(counts)[offsets]))

    def _forget(self) -> None:
        """Reset the tables. Page 0 and arc 0 are sentinels for entries not yet built."""
        self._pages, self._arcs = array("i"), array("i", [_NO_ARC] * _PAGE)
        self._targets, self._output_starts = array("i", [_START]), array("i", [0, 0])
        self._outputs, self._neighbours = array("i"), {}
        self._held, self._last_tokens, self._numbers = [], [], {}
        self._state(b"", [])

    def _make_room(self, num_arcs: int, state: int) -> int:
        """Reset the tables unless ``num_arcs`` more fit, and return the current ID of ``state``."""
        if len(self._targets) + num_arcs <= self._max_arcs:
            return state
        snapshot = self._meaning(state)
        self._forget()
        return self._state(*snapshot)

    def _state(self, buffer: bytes, last_tokens: Sequence[int]) -> int:
        """Get or create a state and return its ID, which is its offset in the page table."""
        if buffer not in self._numbers:
            self._numbers[buffer] = len(self._pages)
            self._pages.extend([0] * _PAGES)
            self._held.append(buffer)
            self._last_tokens.append(array("i", last_tokens).tobytes())
        return self._numbers[buffer]

    def _meaning(self, state: int) -> tuple[bytes, Sequence[int]]:
        return self._held[state // _PAGES], array(
            "i", self._last_tokens[state // _PAGES]
        )

    def _add_arc(self, state: int, symbol: int) -> int:
        buffer, cached_tokens = self._meaning(state)
        last_tokens = [_NO_TOKEN, *cached_tokens]
        emit_length = len(buffer)
        if symbol != _END_OF_INPUT:
            buffer += bytes((symbol,))
            last_tokens.append(self._last_token(buffer, last_tokens))
            emit_length = self._settled(buffer, last_tokens)

        emitted, end = [], emit_length
        while end:
            emitted.append(last_tokens[end])
            end -= len(self._tokens[last_tokens[end]])
        self._outputs.extend(reversed(emitted))
        self._output_starts.append(len(self._outputs))
        self._targets.append(
            self._state(buffer[emit_length:], last_tokens[emit_length + 1 :])
        )

        page = state + symbol // _PAGE
        arc = len(self._targets) - 1
        if not self._pages[page]:
            self._pages[page] = len(self._arcs)
            self._arcs.extend([_NO_ARC] * _PAGE)
        self._arcs[self._pages[page] + symbol % _PAGE] = arc
        return arc

    def _last_token(self, buffer: bytes, last_tokens: list[int]) -> int:
        """Find the unique token that ends ``buffer`` and can follow the encoding of its prefix."""
        for start, prev_token in enumerate(last_tokens):
            token = self._ranks.get(buffer[start:])
            if token is not None and self._may_follow(prev_token, token):
                return token
        raise ValueError(f"The vocabulary cannot spell {buffer!r}")

    def _settled(self, buffer: bytes, last_tokens: list[int]) -> int:
        """Return the last token boundary shared by all candidates with an incomplete token."""
        candidates = {
            start
            for start in range(len(buffer) + 1)
            if buffer[start:] in self._unfinished
        }
        while len(candidates) > 1:
            rightmost = max(candidates)
            candidates.remove(rightmost)
            candidates.add(rightmost - len(self._tokens[last_tokens[rightmost]]))
        return candidates.pop()

    def _may_follow(self, prev_token: int, token: int) -> bool:
        pair_key = prev_token << 32 | token
        if pair_key not in self._neighbours:
            parts = [
                self._tokens[part] for part in (prev_token, token) if part != _NO_TOKEN
            ]
            self._neighbours[pair_key] = self._merged(b"".join(parts)) == parts
        return self._neighbours[pair_key]

    def _merged(self, data: bytes) -> list[bytes]:
        """Apply BPE merges to a short input, lowest rank first, breaking ties left to right."""
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(data[i : i + 2], math.inf) for i in range(len(data) - 1)]
        while (min_rank := min(ranks, default=math.inf)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            for j in range(max(i - 1, 0), min(i + 1, len(ranks))):
                ranks[j] = get_rank(parts[j] + parts[j + 1], math.inf)
        return parts


def _as_int32_array(table: array) -> np.ndarray:
    return np.frombuffer(table, np.int32)
