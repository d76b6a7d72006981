"""Near-duplicate detection with SimHash (Charikar, 2002), comparing 64 fingerprints at a time.

Rows are first deduplicated by fingerprint. Two fingerprints within Hamming distance ``radius``
agree on at least one of ``radius + 1`` disjoint sets of bits, so only those sharing a bucket are
compared. Oversized buckets are split again by the same rule, so no matching pair is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightfare.llm.arrays import ranges, runs
from nightfare.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_roots,
    build_star_edges,
)
from nightfare.llm.corpus import (
    row_key,
    shard_count,
    shard_id,
    select_id_and_text,
    unique_column_name,
)
from nightfare.operators.skew import join_summary
from nightfare.session import stage

_BITS = 64
_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_HASH_SEED = 42
_SHINGLES_PER_STEP = 65_536
_BLOCKS_PER_STEP = 65_536


@dataclass(frozen=True)
class SimHashSettings:
    """``shingle_words`` and ``radius`` determine the result; row limits only affect performance."""

    shingle_words: int = 3
    radius: int = 2
    bucket_rows: int = 8_192
    shard_rows: int = 100_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.bucket_rows < 2**self.radius
        ):
            raise ValueError(
                "Need shingle_words >= 1, radius >= 0 and bucket_rows >= 2 ** radius"
            )


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints that differ in at most ``radius`` bits are linked, and ``component_id`` is the
    smallest id in the connected component. Null or blank text has fingerprint 0 and is linked
    normally. Duplicate rows are preserved. Rows with a null id link other rows but never supply
    the component id, which is null if the component has only such rows. Text is hashed in full
    regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints, groups = _fingerprint_and_group(documents, settings)
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id (nulls last).

    Ties on id are broken by hashes of the row values. All columns are preserved.
    """
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "place")
    _, groups = _fingerprint_and_group(documents, settings)
    canonical_keys = groups.filter("fingerprint = root").select(
        F.col("keeper").alias(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    return (
        documents.withColumn(key_col, row_key())
        .join(canonical_keys, key_col, "left_semi")
        .withColumn(rank_col, F.xxhash64(F.struct("*").cast("string")))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than ``shingle_words``
    words is treated as a single shingle, and text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(batch: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text or b"", shingle_words)
            for text in batch.to_pylist()
        ]
        return pa.array(values, pa.int64())

    return simhash_udf(text.cast("binary"))


def find_fingerprint_roots(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Add ``root``, the component's smallest ``fingerprint``. Expects one row per fingerprint."""
    buckets, max_rows = _buckets(fingerprints.select("fingerprint"), settings)
    shard = shard_id(shard_count(max_rows, settings.shard_rows), "mask", "bits").alias(
        "shard"
    )
    edges = (
        buckets.select("fingerprint", "mask", shard)
        .groupBy("shard")
        .applyInArrow(
            lambda table: _build_shard_edges(table, settings.radius), EDGE_SCHEMA
        )
    )
    roots = connected_components(edges, settings.shard_rows).toDF("fingerprint", "root")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _fingerprint_and_group(
    documents: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's component id and canonical row key."""
    fingerprint_expr = fingerprint(F.col("text"), settings.shingle_words).alias(
        "fingerprint"
    )
    fingerprints = stage(
        select_id_and_text(documents).select(
            "doc_id", row_key().alias("key"), fingerprint_expr
        )
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.min("key").alias("key")
    )
    with_roots = find_fingerprint_roots(stage(distinct_fingerprints), settings)
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min("key").alias("keeper")
    )
    return fingerprints, join_summary(
        with_roots.select("fingerprint", "root"), components, ["root"]
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _buckets(
    fingerprints: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, int]:
    """Return size-bounded buckets and an upper bound on their total row count.

    A bucket holds the fingerprints that have the same ``bits`` under a given ``mask``. Every pair
    within the radius shares at least one bucket.
    """
    members = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    rows_by_mask, final_buckets, max_rows = {0: fingerprints.count()}, [], 0
    while rows_by_mask:
        max_rows += sum(rows_by_mask.values()) * (settings.radius + 1)
        extended_masks = F.map_from_arrays(
            F.lit(list(rows_by_mask)).cast("array<long>"),
            F.array(
                *(F.lit(_extend_mask(mask, settings.radius)) for mask in rows_by_mask)
            ),
        )
        members = members.select(
            "fingerprint", F.explode(extended_masks[F.col("mask")]).alias("mask")
        )
        members = members.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = members.groupBy("mask", "bits").count()
        oversized = stage(bucket_sizes.filter(F.col("count") > settings.bucket_rows))
        rows_by_mask = dict(oversized.groupBy("mask").sum("count").collect())
        final_buckets.append(members.join(oversized, ["mask", "bits"], "left_anti"))
        members = members.join(oversized, ["mask", "bits"], "left_semi")
    return reduce(DataFrame.unionByName, final_buckets), max_rows


def _extend_mask(mask: int, radius: int) -> np.ndarray:
    """Return ``mask`` combined with each of ``radius + 1`` disjoint bands of its unset bits."""
    unset_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    bands = [sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]
    return np.array(bands, np.uint64).view(np.int64) | mask


def _build_shard_edges(members: pa.Table, radius: int) -> pa.Table:
    """Build a forest with the same connected components as the close pairs in a shard's buckets."""
    masks = members["mask"].to_numpy()
    values = members["fingerprint"].to_numpy()
    order = np.lexsort((values, values & masks, masks))
    masks, values = masks[order], values[order]
    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_close_pairs(values, *runs(masks, values & masks), radius):
        roots = merge_roots(roots, node_indices[left], node_indices[right])
    return build_star_edges(nodes, roots)


def _find_close_pairs(
    values: np.ndarray, bucket_starts: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each value with the blocks covering the rest of its bucket, in bounded batches."""
    planes = to_bit_planes(values)
    last_indices = np.repeat(bucket_starts + bucket_sizes - 1, bucket_sizes)
    probes = np.flatnonzero(np.arange(len(values)) < last_indices)
    first_blocks = (probes + 1) // _LANES
    block_counts = last_indices[probes] // _LANES - first_blocks + 1
    for start, size in zip(*runs(block_counts.cumsum() // _BLOCKS_PER_STEP)):
        batch = slice(start, start + size)
        probe_rows = np.repeat(probes[batch], block_counts[batch])
        blocks = ranges(first_blocks[batch], block_counts[batch])
        probe_indices, lanes = find_lanes_within_radius(
            planes, blocks, values[probe_rows], radius
        )
        match_rows = blocks[probe_indices] * _LANES + lanes
        in_bounds = match_rows < len(values)
        yield probe_rows[probe_indices][in_bounds], match_rows[in_bounds]


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose into bit planes, where word ``[bit, block]`` holds that bit of 64 fingerprints."""
    bits = _unpack_bits(np.pad(values, (0, -len(values) % _LANES)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def find_lanes_within_radius(
    planes: np.ndarray, blocks: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block and return the probe index and lane of every close pair.

    Hamming distances are also stored as bit planes. The counters are biased so that a lane
    overflows exactly when its distance exceeds ``radius``, and a block is pruned as soon as all
    its lanes have overflowed.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    initial = [
        _ALL_LANES_MASK if bias >> digit & 1 else 0 for digit in range(num_digits)
    ]
    counters = np.repeat(np.array(initial, np.uint64)[:, None], len(blocks), axis=1)
    lane_masks, probe_indices = np.full(len(blocks), _ALL_LANES_MASK), np.arange(
        len(blocks)
    )
    for bit in range(0, _BITS, 2):
        low_diff, high_diff = (
            planes[plane, blocks[probe_indices]]
            ^ (-(probes[probe_indices] >> plane & 1)).view(np.uint64)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder adds both planes to the lowest digit, leaving one carry to propagate.
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks &= ~carry
        active = lane_masks != 0
        lane_masks, probe_indices, counters = (
            lane_masks[active],
            probe_indices[active],
            counters[:, active],
        )
    matches, lanes = np.nonzero(_unpack_bits(lane_masks))
    return probe_indices[matches], lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _BITS
    )
