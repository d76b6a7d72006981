"""Benchmark contamination detection by greedy string tiling, which also matches reordered text.

Documents and items are joined on *seeds*, hashes of ``min_match``-token n-grams. Every tile consists
of shared seeds, so a pair whose seeds cannot cover enough of the item is safely pruned, and only the
remaining candidates are tiled. The benchmark may be of any size: only a bitset of at most 16 MB is
broadcast, which filters out nearly all seeds of clean text before the join.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.llm.corpus import (
    KEY_TYPE,
    row_key,
    shard_count,
    shard_id,
    sanitize_text,
    select_id_and_text,
    unique_column_name,
)
from nightfare.llm.tiling import Tile, greedy_tiles
from nightfare.llm.words import RunningHash, split_tokens
from nightfare.operators.skew import join_summary
from nightfare.session import stage

logger = logging.getLogger(__name__)

_KEY_FIELD = f"key {KEY_TYPE}"
_ITEM_SEED_SCHEMA = "wording string, seed long, start long, item_tokens long"
_TILING_SCHEMA = (
    f"{_KEY_FIELD}, doc_id long, wording string, item_tokens long, "
    "tiles array<struct<item_start: long, doc_start: long, length: long>>"
)
_MAX_SEED_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class TilingSettings:
    """Thresholds and tuning parameters for contamination detection.

    An item has leaked if tiles of at least ``min_match`` tokens cover ``min_coverage`` of it. If
    ``long_tile`` is set, a single tile of that many tokens also counts as a leak. An item shorter
    than ``min_match`` must match in full. Items shorter than ``min_item_tokens``, such as "Yes",
    are skipped because they would cause many false positives; see `unchecked_items`.

    The other settings only affect performance. A document is tiled against about ``slice_tokens``
    item tokens at a time, and a seed that occurs more than ``stock_count`` times across the items
    is treated as a frequent n-gram.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    long_tile: int | None = None
    min_item_tokens: int = 3
    slice_tokens: int = 200_000
    stock_count: int = 32

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError("Need min_match >= 1 and 0 < min_coverage <= 1")
        if (
            self.min_item_tokens < 1
            or (self.long_tile or self.min_match) < self.min_match
        ):
            raise ValueError("Need min_item_tokens >= 1 and long_tile >= min_match")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the matching tiles.

    The columns are ``doc_id``, ``item_id``, ``item_tokens``, ``coverage`` and ``tiles``, longest
    first. Texts are tokenized with `split_tokens` and never truncated. A null or empty text matches
    nothing. Duplicate rows count once, rows with the same id but different texts are checked
    separately, and null ids are preserved. Other columns are ignored. If either input is empty, the
    result is empty.
    """
    items = _prepare_benchmark_items(benchmark)
    leaks = _find_leak_tilings(documents, items, settings)
    with_item_ids = leaks.join(
        stage(items.select("wording", "item_id").distinct()), "wording"
    )
    return with_item_ids.select("doc_id", "item_id", "item_tokens", "coverage", "tiles")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a leak summary for every input row.

    ``n_leaks`` counts distinct leaked item texts. ``item_id`` and ``coverage`` describe the item
    with the highest coverage, with ties going to the smaller id; a clean row has null and 0. See
    ``find_leaks`` for null and duplicate handling.
    """
    items = _prepare_benchmark_items(benchmark)
    item_ids = stage(items.groupBy("wording").agg(F.min("item_id").alias("item_id")))
    sort_key = F.struct(-F.col("coverage"), F.isnull("item_id"), "item_id")
    leak_summary = (
        _find_leak_tilings(documents, items, settings)
        .join(item_ids, "wording")
        .groupBy("key")
        .agg(
            F.count("*").alias("n_leaks"),
            F.min_by("item_id", sort_key).alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    keyed_docs = select_id_and_text(documents).select("doc_id", row_key().alias("key"))
    return join_summary(keyed_docs, leak_summary, ["key"], "left").select(
        "doc_id",
        F.isnotnull("n_leaks").alias("contaminated"),
        F.zeroifnull("n_leaks").alias("n_leaks"),
        "item_id",
        F.zeroifnull("coverage").alias("coverage"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Drop documents that contain a leaked item, preserving all columns; see ``find_leaks``."""
    key_col = unique_column_name(documents, "key")
    leaks = _find_leak_tilings(documents, _prepare_benchmark_items(benchmark), settings)
    contaminated = stage(leaks.select(F.col("key").alias(key_col)))
    return (
        documents.withColumn(key_col, row_key())
        .join(contaminated, key_col, "left_anti")
        .drop(key_col)
    )


def unchecked_items(
    benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return the ``item_id`` and ``text`` of benchmark items that are too short to check."""

    @F.arrow_udf("long")
    def count_tokens(batch: pa.Array) -> pa.Array:
        return pa.array(np.diff(split_tokens(batch).offsets))

    items = _prepare_benchmark_items(benchmark).drop("wording")
    return items.filter(count_tokens("text") < settings.min_item_tokens)


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Select each item's id and sanitized text, plus the text's MD5 hash as ``wording``."""
    return benchmark.select(
        "item_id",
        sanitize_text().alias("text"),
        F.md5(sanitize_text()).alias("wording"),
    )


def _find_leak_tilings(
    documents: DataFrame, items: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Return the tilings that meet the leak threshold, one per distinct document and item text."""
    keyed_docs = select_id_and_text(documents).withColumn("key", row_key())
    item_texts = stage(items.select("wording", "text").distinct())
    item_seeds = stage(
        item_texts.mapInArrow(partial(_extract_item_seeds, settings), _ITEM_SEED_SCHEMA)
    )
    seed_count, checked_count, lengths = item_seeds.agg(
        F.count("*"),
        F.count_if(F.col("start") == 0),
        F.collect_set(F.least("item_tokens", F.lit(settings.min_match))),
    ).first()
    if unchecked_count := item_texts.count() - checked_count:
        logger.warning(
            "%d items are too short to be looked for; see unchecked_items",
            unchecked_count,
        )
    seed_filter = _broadcast_seed_filter(
        item_seeds, min(seed_count + 1, _MAX_SEED_FILTER_WORDS)
    )
    document_seeds = keyed_docs.select("key", "text").mapInArrow(
        partial(_extract_document_seeds, lengths, seed_filter),
        f"{_KEY_FIELD}, seed long",
    )

    candidate_pairs = stage(_pairs_worth_tiling(document_seeds, item_seeds, settings))
    item_shard = shard_id(
        shard_count(seed_count, settings.slice_tokens), "wording"
    ).alias("part")
    candidate_items = (
        candidate_pairs.join(item_texts, "wording")
        .groupBy("key", item_shard)
        .agg(F.collect_list(F.struct("wording", "text")).alias("items"))
    )
    covered_tokens = F.aggregate(
        "tiles", F.lit(0).cast("long"), lambda acc, tile: acc + tile.length
    )
    has_long_tile = F.array_max("tiles.length") >= F.lit(settings.long_tile)
    return (
        keyed_docs.join(candidate_pairs, "key", "left_semi")
        .join(candidate_items.hint("merge"), "key")
        .mapInArrow(partial(_tile_candidates, settings.min_match), _TILING_SCHEMA)
        .withColumn("coverage", covered_tokens / F.col("item_tokens"))
        .filter((F.col("coverage") >= settings.min_coverage) | has_long_tile)
        .distinct()
    )


def _pairs_worth_tiling(
    document_seeds: DataFrame, item_seeds: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Return the (document, item) pairs whose shared seeds could meet the leak threshold.

    Joining on a frequent seed would pair every document containing it with every item containing
    it. To limit this fan-out, an item whose frequent seeds cannot meet the threshold alone is joined
    only on its other seeds, and its frequent seeds are assumed to match.
    """

    def meets_threshold(starts: Column) -> Column:
        spans = F.transform(
            starts, lambda start: F.sequence(start, start + settings.min_match - 1)
        )
        covered_tokens = F.size(F.array_distinct(F.flatten(spans)))
        meets_coverage = covered_tokens / F.col("item_tokens") >= settings.min_coverage
        if settings.long_tile is None:
            return meets_coverage
        sorted_starts = F.sort_array(starts)
        shift = settings.long_tile - settings.min_match
        shifted = F.slice(sorted_starts, shift + 1, F.size(sorted_starts))
        has_long_run = F.array_contains(
            F.zip_with(shifted, sorted_starts, lambda a, b: a - b), shift
        )
        return meets_coverage | has_long_run.eqNullSafe(True)

    frequent_seeds = (
        item_seeds.groupBy("seed").count().filter(F.col("count") > settings.stock_count)
    )
    assumed_matches = stage(
        join_summary(item_seeds, frequent_seeds, ["seed"], "left_semi")
        .groupBy("wording", "item_tokens")
        .agg(F.collect_set("start").alias("assumed"))
        .filter(~meets_threshold(F.col("assumed")))
        .drop("item_tokens")
    )
    skipped_seeds = assumed_matches.select(
        "wording", F.explode("assumed").alias("start")
    )
    return (
        document_seeds.join(
            item_seeds.join(skipped_seeds, skipped_seeds.columns, "left_anti"), "seed"
        )
        .groupBy("key", "wording", "item_tokens")
        .agg(F.collect_set("start").alias("starts"))
        .join(assumed_matches, "wording", "left")
        .filter(meets_threshold(F.concat("starts", F.coalesce("assumed", F.array()))))
        .select("key", "wording")
    )


def _broadcast_seed_filter(item_seeds: DataFrame, size: int) -> Broadcast:
    """Broadcast a single-hash Bloom filter of the item seeds, stored as ``size`` 64-bit words."""
    nonzero_words = (
        item_seeds.groupBy(F.pmod(F.shiftright("seed", 6), F.lit(size)).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitset)


def _extract_item_seeds(
    settings: TilingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of each checked item. One shorter than ``min_match`` forms a single seed."""
    for batch in batches:
        tokens = split_tokens(batch["text"])
        hashes = RunningHash(tokens.hashes())
        token_counts = np.diff(tokens.offsets)
        lengths = np.where(
            token_counts < settings.min_item_tokens,
            0,
            token_counts.clip(max=settings.min_match),
        )
        for length in set(lengths.tolist()) - {0}:
            row_indices, starts = tokens.windows(length)
            row_indices, starts = (
                arr[lengths[row_indices] == length] for arr in (row_indices, starts)
            )
            yield pa.record_batch(
                {
                    "wording": batch["wording"].take(row_indices),
                    "seed": hashes.of(starts, length),
                    "start": starts - tokens.offsets[row_indices],
                    "item_tokens": token_counts[row_indices],
                }
            )


def _extract_document_seeds(
    lengths: Sequence[int], sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct seeds of the given lengths that pass the Bloom filter."""
    bitset = sieve.value
    for batch in batches:
        tokens = split_tokens(batch["text"])
        hashes = RunningHash(tokens.hashes())
        for length in lengths:
            row_indices, starts = tokens.windows(length)
            seeds = hashes.of(starts, length)
            in_filter = (bitset[(seeds >> 6) % len(bitset)] >> (seeds & 63) & 1).astype(
                bool
            )
            row_indices, seeds = np.unique(
                np.stack((row_indices[in_filter], seeds[in_filter])), axis=1
            )
            yield pa.record_batch(
                {"key": batch["key"].take(row_indices), "seed": seeds}
            )


def _tile_candidates(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles_type = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
    for batch in batches:
        item_hashes, item_texts = batch["items"].flatten().flatten()
        doc_indices = pc.list_parent_indices(batch["items"])
        tokens = split_tokens(pa.concat_arrays([batch["text"], item_texts]))
        hashes = RunningHash(tokens.hashes())
        spans = list(map(range, tokens.offsets[:-1], tokens.offsets[1:]))
        tilings = [
            greedy_tiles(
                tokens.codes,
                hashes,
                item_span,
                spans[doc_index],
                min(min_match, len(item_span)),
            )
            for item_span, doc_index in zip(
                spans[len(batch) :], doc_indices.to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices),
                "doc_id": batch["doc_id"].take(doc_indices),
                "wording": item_hashes,
                "item_tokens": np.diff(tokens.offsets)[len(batch) :],
                "tiles": pa.array(tilings, tiles_type),
            }
        )
