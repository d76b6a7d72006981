"""Token-level chat formatting.

Each text is encoded separately and the markers between texts are inserted as reserved token ids, so
no token spans a marker and no text can inject one. Marker strings within a text are also escaped,
which keeps the rendered conversation unambiguous::

    <s>[SYS]Be brief.[/SYS][INST]What is [\\INST]?[/INST][REPLY]A marker.</s>
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightfare.llm.arrays import lengths_to_offsets, runs
from nightfare.llm.bpe import Tokenizer
from nightfare.llm.corpus import group_by_conversation
from nightfare.operators.skew import with_range_slices, join_summary, salt

Turn = tuple[str, str]

MAX_TURNS = 1024

_BOS_MARKER = "<s>"
_MARKERS_BY_ROLE = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name is encoded between the first two markers.
_FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
_ROLE_BY_END_MARKER = {end_marker: role for role, (_, end_marker) in _MARKERS_BY_ROLE.items()}

# Reserved token ids are assigned in this order, starting after the vocabulary.
MARKERS = (_BOS_MARKER, *sum(_MARKERS_BY_ROLE.values(), ()), *_FALLBACK_ROLE_MARKERS)

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_TOKENS_PER_BATCH = 500_000

# Matches a marker with zero or more backslashes after its opening bracket.
_MARKER_ESCAPE_PATTERN = re.compile("|".join(rf"{re.escape(m[0])}\\*{re.escape(m[1:])}" for m in MARKERS))


def escape(text: str) -> str:
    """Insert a backslash after each marker's opening bracket, even if it is already escaped."""
    return _MARKER_ESCAPE_PATTERN.sub(lambda match: match[0][0] + "\\" + match[0][1:], text)


def unescape(text: str) -> str:
    """Remove one level of marker escaping; the exact inverse of ``escape``."""
    return _MARKER_ESCAPE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


class ChatTemplate:
    """Encodes conversation turns as token ids with a loss mask, and decodes them back."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, self._decoder = tokenizer, tokenizer.decoder()
        self._first_id = max(tokenizer.ranks.values()) + 1
        self._ids = {marker: [self._first_id + i] for i, marker in enumerate(MARKERS)}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Escape and encode each text separately, returning one token id array per text."""
        encoded = self._tokenizer.encoder().encode(map(escape, texts))
        return [ids.values.to_numpy() for ids in encoded]

    def assemble(
        self, turns: Iterable[tuple[str, np.ndarray]], learn_to_stop: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate role markers and encoded texts, returning the token ids and loss mask.

        The mask covers assistant texts and, if ``learn_to_stop`` is set, their end markers.
        """
        segments, reply_indices = [self._ids[_BOS_MARKER]], []
        for role, content in turns:
            *role_prefix, start_marker, end_marker = _MARKERS_BY_ROLE.get(role, _FALLBACK_ROLE_MARKERS)
            if role_prefix:
                segments += self._ids[role_prefix[0]], *self.encode([role])
            segments += self._ids[start_marker], content, self._ids[end_marker]
            if role == "assistant":
                reply_indices.append(len(segments) - 2)

        # One prefix sum gives the segment offsets; a second fills the mask between reply boundaries.
        offsets, reply_indices = lengths_to_offsets([len(seg) for seg in segments]), np.array(reply_indices, int)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[reply_indices]] += 1
        mask_deltas[offsets[reply_indices + 1 + learn_to_stop]] -= 1
        return np.concatenate(segments, dtype=np.int32), mask_deltas.cumsum()[:-1] > 0

    def read_turns(self, ids: np.ndarray) -> list[Turn]:
        """Decode ``ids`` into the original (role, text) pairs."""
        turns, custom_role = [], ""
        for text, marker in self._segments(ids):
            if marker == _FALLBACK_ROLE_MARKERS[1]:
                custom_role = unescape(text)
            elif marker in _ROLE_BY_END_MARKER or marker == _FALLBACK_ROLE_MARKERS[2]:
                turns.append((_ROLE_BY_END_MARKER.get(marker, custom_role), unescape(text)))
        return turns

    def read_masked(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode and unescape the tokens selected by ``mask``, excluding markers."""
        mask = mask & (ids < self._first_id)
        spans = (ids[start : start + size] for start, size in zip(*runs(mask)) if mask[start])
        return "".join(unescape(self._decoder.decode(span)) for span in spans)

    def render(self, ids: np.ndarray) -> str:
        """Render the model input as a string of markers and escaped texts."""
        return "".join(text + marker for text, marker in self._segments(ids))

    def _segments(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield a (preceding text, marker) pair for each marker in ``ids``."""
        start = 0
        for marker_pos in np.flatnonzero(ids >= self._first_id).tolist():
            text = self._decoder.decode(ids[start:marker_pos]) if marker_pos > start else ""
            yield text, MARKERS[ids[marker_pos] - self._first_id]
            start = marker_pos + 1


def format_conversations(
    turns: DataFrame, tokenizer: Tokenizer, learn_to_stop: bool = False, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Build training sequences from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation of up to ``max_turns`` turns produces one row of ``conv_id``, ``section``,
    ``part``, ``token_ids`` and ``loss_mask``. A longer one is split across several rows;
    concatenating them by ``section`` and ``part`` gives exactly its full ids and mask. A
    conversation has multiple sections only if it exceeds the session's per-task group size limit.

    Turns are ordered by number, nulls last, then by role and text. Null roles and texts are treated
    as empty, texts are never truncated, duplicate rows are kept, and all rows with a null id form
    one conversation. Other columns are ignored, and empty input produces no rows.
    """
    sectioned = group_by_conversation(turns).apply(as_one_section, in_sections)
    return format_sections(sectioned, tokenizer, learn_to_stop, max_turns)


def as_one_section(rows: DataFrame) -> DataFrame:
    """Assign ``section`` 0 to all rows, for conversations that fit in a single task."""
    return rows.withColumn("section", F.lit(0))


def in_sections(rows: DataFrame) -> DataFrame:
    """Range-partition oversized conversations into sections numbered from 0 in turn order."""
    sort_keys = ["conversation", *_turn_order(), "copy"]
    sliced = with_range_slices(rows.withColumn("copy", salt()), sort_keys)
    first_slices = sliced.groupBy("conversation").agg(F.min("slice").alias("first"))
    joined = join_summary(sliced, first_slices, ["conversation"])
    return joined.selectExpr(*rows.columns, "slice - first AS section")


def format_sections(
    rows: DataFrame, tokenizer: Tokenizer, learn_to_stop: bool = False, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Format rows that already have a ``section`` column; see `format_conversations`."""
    assemble = partial(_assemble_sections, tokenizer, learn_to_stop, max_turns)
    return (
        rows.select("conversation.conv_id", "section", "turn", "role", "text")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", *_turn_order())
        .mapInArrow(assemble, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]


def _assemble_sections(
    tokenizer: Tokenizer, learn_to_stop: bool, max_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    template, buffer, buffered_tokens = ChatTemplate(tokenizer), [], 0
    rows = (
        {**row, "content": content}
        for batch in batches
        for row, content in zip(
            batch.drop_columns("text").to_pylist(), template.encode(batch["text"].to_pylist())
        )
    )
    for section_key, section_rows in groupby(rows, itemgetter("conv_id", "section")):
        turns, part = map(itemgetter("role", "content"), section_rows), 0
        while chunk := list(islice(turns, max_turns)):
            ids, mask = template.assemble(chunk, learn_to_stop)
            if section_key[1] or part:
                # Keep the BOS token only in the first part of the first section.
                ids, mask = ids[1:], mask[1:]
            buffer.append(dict(zip(_FORMATTED_SCHEMA.names, (*section_key, part, ids, mask))))
            part, buffered_tokens = part + 1, buffered_tokens + len(ids)
            if buffered_tokens >= _TOKENS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _FORMATTED_SCHEMA)
                buffer, buffered_tokens = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _FORMATTED_SCHEMA)
