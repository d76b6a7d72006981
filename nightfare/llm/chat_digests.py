"""Digests of conversations decoded from their tokens, for verifying that formatting is lossless."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightfare.llm.bpe import Tokenizer
from nightfare.llm.chat import (
    MAX_TURNS,
    ChatTemplate,
    as_one_section,
    format_sections,
    in_sections,
)
from nightfare.llm.corpus import group_by_conversation

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_ROWS_PER_BATCH = 10_000


def conversation_digests(formatted: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one digest row per conversation in the output of ``format_conversations``.

    ``turns_sha256`` covers the role and the text of each turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the text selected by the loss mask, and
    ``formatted_chars`` the rendered text. Multi-part conversations are hashed incrementally in order.
    """
    sort_keys = ("conv_id", F.asc_nulls_last("section"), "part")
    return _compute_digests(
        formatted.repartition("conv_id").sortWithinPartitions(*sort_keys), tokenizer
    )


def round_trip_digests(
    turns: DataFrame, tokenizer: Tokenizer, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Combine ``format_conversations`` and ``conversation_digests``, shuffling less data.

    A conversation that fits in a task is decoded in the partition where it was formatted, so only
    the tokens of oversized conversations are shuffled.
    """
    format_rows = partial(format_sections, tokenizer=tokenizer, max_turns=max_turns)
    return group_by_conversation(turns).apply(
        lambda regular: _compute_digests(
            format_rows(as_one_section(regular)), tokenizer
        ),
        lambda oversized: conversation_digests(
            format_rows(in_sections(oversized)), tokenizer
        ),
    )


def _compute_digests(sorted_parts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return sorted_parts.mapInArrow(
        partial(_digest_partition, tokenizer), from_arrow_schema(_DIGEST_SCHEMA)
    )


def _digest_partition(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    template = ChatTemplate(tokenizer)
    parts = (
        part
        for batch in batches
        for part in zip(
            batch["conv_id"].to_pylist(), batch["token_ids"], batch["loss_mask"]
        )
    )
    digests = (
        {"conv_id": conv_id, **_digest_conversation(template, conv_parts)}
        for conv_id, conv_parts in groupby(parts, lambda part: part[0])
    )
    while chunk := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _digest_conversation(template: ChatTemplate, parts: Iterable[tuple]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for _, token_ids, loss_mask in parts:
        ids = token_ids.values.to_numpy()
        turns = template.read_turns(ids)
        loss_text = template.read_masked(
            ids, loss_mask.values.to_numpy(zero_copy_only=False)
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        for name, sequence in zip(
            counts, (turns, loss_text, template.render(ids), ids)
        ):
            counts[name] += len(sequence)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
