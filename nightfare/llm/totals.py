"""Corpus-wide key totals for each block of documents, without a broadcast or key skew.

Each block pre-aggregates its values by key and sends each key to its shard. The shard sums the
partial aggregates and responds to each block in request order, so responses can omit the keys. A
shard receives a key at most once per block, however frequent it is. Requests and responses are
shuffled as compressed columns, at a few bytes per key versus about twenty for one row per key.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightfare.llm.arrays import to_list_array, lengths_to_offsets, runs, stable_argsort
from nightfare.session import stage_in_buckets

REQUESTS_SCHEMA = "questions array<struct<shard: long, question: binary>>"
RESPONSE_SCHEMA = "shard long, block long, answer binary"


class TotalsRequest(NamedTuple):
    """Keys with their shards and value arrays. Keys are unique and ascending within each shard."""

    shards: np.ndarray
    keys: np.ndarray
    values: list[np.ndarray]


class Totals(NamedTuple):
    """Each key's total, its ranks, and whether this block is its sole owner (``owns``).

    Ranks start at 1 in each shard, so a (shard, rank) pair is a compact, unique ID for a key.
    """

    totals: np.ndarray
    owns: np.ndarray
    ranks: list[np.ndarray]


def compress_int_rows(*rows: np.ndarray) -> bytes:
    """Compress equal-length rows of 64-bit integers, one plane per significant byte."""
    # Byte planes benefit from entropy coding, but short matches cost more than they save.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=6)
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    widths, chunks = [], []
    for row in rows:
        values = row.astype("<u8")
        widths.append(max(math.ceil(int(values.max(initial=0)).bit_length() / 8), 1))
        for plane in values.view(np.uint8).reshape(-1, 8).T[: widths[-1]]:
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([bytes([len(rows), *widths]), *chunks, compressor.flush()])


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Decompress the output of `compress_int_rows` into rows of signed integers."""
    data = packed.as_py()
    widths = data[1 : data[0] + 1]
    body = data[data[0] + 1 :]
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(body), np.uint8
    )
    planes = planes.reshape(sum(widths), -1)
    rows = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    positions = (
        (row, byte) for row, width in enumerate(widths) for byte in range(width)
    )
    for (row, byte), plane in zip(positions, planes):
        rows[row, :, byte] = plane
    return rows.view("<i8")[:, :, 0]


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield the rows of each batch without copying them."""
    for batch in batches:
        yield from batch.to_struct_array()


def split_request_by_shard(request: TotalsRequest) -> pa.ListArray:
    """Split a block's request into one per shard (`REQUESTS_SCHEMA`), delta-encoding the keys."""
    order = stable_argsort(request.shards)
    shard_starts, _ = runs(request.shards[order])
    payloads = [
        compress_int_rows(
            np.diff(request.keys[indices], prepend=0),
            *(row[indices] for row in request.values),
        )
        for indices in np.split(order, shard_starts)[1:]
    ]
    fields = [
        pa.array(request.shards[order[shard_starts]], pa.int64()),
        pa.array(payloads, pa.binary()),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["shard", "question"]), [len(payloads)]
    )


def build_requests(
    blocks: DataFrame, request_fn: Callable[[pa.StructScalar], TotalsRequest]
) -> DataFrame:
    """Return each ``block`` ID with its per-shard requests (`REQUESTS_SCHEMA`)."""

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield pa.record_batch(
                {
                    "block": [block["block"]],
                    "questions": split_request_by_shard(request_fn(block)),
                }
            )

    return blocks.mapInArrow(encode_requests, f"block long, {REQUESTS_SCHEMA}")


def with_totals(
    blocks: DataFrame,
    questions: DataFrame,
    shards: int,
    name: str,
    total: Callable[..., np.ndarray] = lambda sums: sums,
    ranked_from: Sequence[int] = (),
) -> DataFrame:
    """Add each block's responses as column ``name``, to be read with `decode_totals`.

    ``total`` reduces a key's sums to a single value. For each threshold in ``ranked_from``, keys
    whose total meets it are ranked. ``blocks`` must be staged in ``shards`` buckets on the
    ``block`` column. Responses are bucketed the same way, so the blocks are never shuffled.
    """

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        return _aggregate_requests(shard_requests, total, ranked_from)

    by_shard = explode_requests(questions).repartition(shards, "shard").groupBy("shard")
    return join_responses(
        blocks, by_shard.applyInArrow(aggregate_shard, RESPONSE_SCHEMA), shards, name
    )


def explode_requests(questions: DataFrame) -> DataFrame:
    """Explode each block's requests into rows of ``block``, ``shard`` and ``question``."""
    return questions.select("block", F.inline("questions"))


def join_responses(
    blocks: DataFrame, responses: DataFrame, num_buckets: int, name: str
) -> DataFrame:
    """Add column ``name`` with each block's responses (`RESPONSE_SCHEMA`), ordered by shard."""
    responses_by_block = (
        responses.repartition(num_buckets, "block")
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("shard", "answer")))["answer"].alias(
                name
            )
        )
    )
    return blocks.join(
        stage_in_buckets(responses_by_block, "block", num_buckets).hint("merge"),
        "block",
        "left",
    )


def rank_frequent_totals(totals: np.ndarray, threshold: int) -> np.ndarray:
    """Assign sequential ranks from 1 to totals that meet the threshold, and 0 to the rest."""
    return (totals >= threshold) * np.cumsum(totals >= threshold)


def decode_totals(
    responses: pa.ListScalar, shards: np.ndarray, rankings: int = 0
) -> Totals:
    """Decode a block's responses into request order, given the shard of each key."""
    order, offset = stable_argsort(shards), 0
    totals = np.empty(len(order), np.int64)
    is_owner = np.empty(len(order), bool)
    ranks = [np.empty(len(order), np.int32) for _ in range(rankings)]
    for sums, owner_flags, *rank_deltas in map(unpack, responses.values or ()):
        indices = order[offset : offset + len(sums)]
        totals[indices], is_owner[indices], offset = (
            sums,
            owner_flags,
            offset + len(sums),
        )
        for ranking, deltas in zip(ranks, rank_deltas):
            ranking[indices] = deltas.cumsum()
    return Totals(totals, is_owner, ranks)


def _aggregate_requests(
    questions: pa.Table, total: Callable, ranked_from: Sequence[int]
) -> pa.Table:
    """Aggregate a shard's requests. A key's first block owns it, so retries are deterministic."""
    questions = questions.sort_by("block")
    decoded = list(map(unpack, questions["question"]))
    for deltas, *_ in decoded:
        np.cumsum(deltas, out=deltas)
    split_points = lengths_to_offsets([request.shape[1] for request in decoded])[1:-1]
    keys, *values = np.hstack(decoded)
    del decoded

    order = stable_argsort(keys)
    key_starts, block_counts = runs(keys[order])
    totals = total(*(np.add.reduceat(row[order], key_starts) for row in values))
    rankings = [rank_frequent_totals(totals, threshold) for threshold in ranked_from]
    key_ids = np.empty_like(order)
    is_owner = np.zeros(len(order), bool)
    key_ids[order], is_owner[order[key_starts]] = (
        np.repeat(np.arange(len(key_starts)), block_counts),
        True,
    )
    payloads = []
    for requested_ids, owner_flags in zip(
        np.split(key_ids, split_points), np.split(is_owner, split_points)
    ):
        deltas = (
            np.diff(np.maximum.accumulate(ranks[requested_ids]), prepend=0)
            for ranks in rankings
        )
        payloads.append(compress_int_rows(totals[requested_ids], owner_flags, *deltas))
    return questions.select(["shard", "block"]).append_column(
        "answer", pa.array(payloads)
    )
