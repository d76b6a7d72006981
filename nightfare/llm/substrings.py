"""Substring deduplication using sharded Aho-Corasick automata built from repeated passages.

The number of repeated passages grows with the corpus, so a single automaton cannot hold them all,
and a shard cannot scan every document. Each word window is therefore partitioned by its *anchor*,
the minimum hash of its shorter n-grams (Schleimer et al., "Winnowing", 2003). Identical windows
have the same anchor, so the anchor identifies the only shard whose automaton could match a window.

1. Extract the anchors of every document and keep those found in at least two documents.
2. Split each distinct text into segments around those anchors and shuffle them to their shards.
3. In each shard, verify the repeated passages by exact comparison, compile them into an automaton,
   and scan the segments to locate every occurrence.

A passage that appears in many documents would skew its shard. For these hot anchors, an aggregation
computes each window's first and last document, so the windows can be salted across shards.

Anchors are only used for partitioning, so hash collisions cost time but cannot change the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.llm.arrays import to_list_array, ranges, runs
from nightfare.llm.corpus import (
    shard_count,
    shard_id,
    sanitize_text,
    select_id_and_text,
    unique_column_name,
)
from nightfare.llm.words import (
    RunningHash,
    TokenizedTexts,
    split_words,
    remove_word_ranges,
    word_byte_offsets,
)
from nightfare.operators.skew import join_summary
from nightfare.session import stage

_ANCHOR_SCHEMA = "anchor long, doc_id long"
_SEGMENT_SCHEMA = (
    "route long, text string, first_doc long, last_doc long, "
    "places array<struct<digest: binary, start: long>>"
)
_OCCURRENCE_SCHEMA = "digest binary, start long, end long, first_doc long"
_DEDUPLICATED_TEXT_SCHEMA = "text string, n_words long, n_removed long"
_LETTER_BITS = 5
# 48 bits distinguish nearly all anchors in 100 TB of text and reduce the shuffle size.
_UNUSED_HASH_BITS = 16


@dataclass(frozen=True)
class PassageSettings:
    """Passage search settings. Only ``window_words`` affects the result.

    Shards target half of ``shard_pieces`` segments to stay below that limit. An anchor is a hot key
    (``crowded``) if its document count exceeds a quarter of ``shard_pieces``.
    """

    window_words: int = 13
    shard_pieces: int = 20_000

    @property
    def anchor_words(self) -> int:
        return max(1, self.window_words // 2)

    @property
    def anchor_choices(self) -> int:
        """The number of candidate anchor n-grams in a window."""
        return self.window_words - self.anchor_words + 1


def find_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find all occurrences of passages of at least ``window_words`` words shared across documents.

    Words are split on ASCII whitespace. Each output row has ``doc_id``, the word range from
    ``start`` to ``end`` (exclusive), and ``earlier_doc_id``: a smaller id that also contains the
    passage, or null for its first document. Long passages are returned as overlapping ranges.

    Rows with the same id count as one document and are not duplicates of each other. Rows with a
    null id, null text or text shorter than a window are skipped. Texts are never truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    doc_digests_df = (
        _select_texts_with_id(documents)
        .select("doc_id", _text_digest().alias("digest"))
        .distinct()
    )
    earlier_doc_id = F.when(F.col("first_doc") < F.col("doc_id"), F.col("first_doc"))
    occurrences_df = doc_digests_df.join(
        _find_occurrences(documents, settings), "digest"
    )
    return occurrences_df.select(
        "doc_id", "start", "end", earlier_doc_id.alias("earlier_doc_id")
    )


def remove_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove from each text all word windows that also appear in a document with a smaller id.

    Returns every row with its deduplicated ``text``, plus ``n_words`` (before removal) and
    ``n_removed``, overwriting any columns with those names. Words are removed with their trailing
    whitespace; the remaining text keeps its formatting. Null text stays null and has zero words.
    See ``find_repeated_passages`` for how null and duplicate ids are handled.
    """
    digest_col = unique_column_name(documents, "digest")
    removal_col = unique_column_name(documents, "cut")
    passages_df = (
        _find_occurrences(documents, settings)
        .groupBy(F.col("digest").alias(digest_col))
        .agg(
            F.sort_array(F.collect_set(F.struct("first_doc", "start", "end"))).alias(
                removal_col
            )
        )
        .withColumn(removal_col, _merge_spans(F.col(removal_col)))
    )
    duplicate_spans = F.filter(
        removal_col, lambda passage: passage.first_doc < F.col("doc_id")
    )
    # Mark as nondeterministic, or a filter on the counts would run the UDF twice, in two processes.
    remove_spans_udf = F.arrow_udf(
        _remove_word_spans, _DEDUPLICATED_TEXT_SCHEMA
    ).asNondeterministic()
    return (
        documents.withColumn(digest_col, _text_digest())
        .transform(join_summary, passages_df, [digest_col], "left")
        .withColumn(removal_col, remove_spans_udf(sanitize_text(), duplicate_spans))
        .withColumns(
            {
                "text": F.coalesce(F.col(removal_col)["text"], "text"),
                "n_words": F.col(removal_col)["n_words"],
                "n_removed": F.col(removal_col)["n_removed"],
            }
        )
        .drop(digest_col, removal_col)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans per ``first_doc``. Expects sorted, non-nested spans."""

    def is_boundary(index: Column) -> Column:
        previous = F.get(spans, index - 1)
        current = F.get(spans, index)
        can_merge = (previous.first_doc == current.first_doc) & (
            previous.end >= current.start
        )
        return ~can_merge.eqNullSafe(True)

    first_spans = F.filter(spans, lambda _, index: is_boundary(index))
    last_spans = F.filter(spans, lambda _, index: is_boundary(index + 1))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, a key shared by rows with identical text."""
    return F.coalesce(
        F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32)), F.lit(b"")
    )


def _select_texts_with_id(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).filter(F.isnotnull("doc_id"))


def _find_occurrences(documents: DataFrame, settings: PassageSettings) -> DataFrame:
    """Find the repeated passages in each distinct text, with a ``first_doc`` that contains them."""
    texts_df = _select_texts_with_id(documents)
    digests_df = texts_df.groupBy(_text_digest().alias("digest")).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared_anchors_df = _find_shared_anchors(texts_df, settings).withColumnRenamed(
        "doc_id", "first_doc"
    )
    candidates_df = stage(digests_df.join(shared_anchors_df, "first_doc"))
    n_anchors, n_hot_anchors = candidates_df.agg(
        F.sum(F.size("anchors")), F.sum(F.size("crowded"))
    ).first()
    estimated_segments = (
        n_anchors and n_anchors + n_hot_anchors * settings.anchor_choices
    )

    # Feed all document rows and columns into this join, matching the input of the final removal
    # join, so that Spark reuses the exchange and shuffles the documents only once.
    digest_col = unique_column_name(documents, "digest")
    metadata_col = unique_column_name(documents, "known")
    quoted_cols = ("`{}`".format(name.replace("`", "``")) for name in documents.columns)
    null_flags = F.array(*map(F.isnull, quoted_cols))
    candidates_df = candidates_df.select(
        F.col("digest").alias(digest_col), F.struct("*").alias(metadata_col)
    )
    candidate_texts_df = (
        documents.withColumn(digest_col, _text_digest())
        .join(candidates_df, digest_col)
        .filter(
            F.coalesce("doc_id", f"{metadata_col}.last_doc")
            <= F.col(f"{metadata_col}.first_doc")
        )
        .select(
            f"{metadata_col}.*",
            sanitize_text().alias("text"),
            null_flags.alias("nulls"),
        )
    )

    def extract_segments(anchors: Column, max_windows: int) -> DataFrame:
        anchored_df = (
            candidate_texts_df.withColumn("anchors", anchors)
            .drop("crowded")
            .filter(F.size("anchors") > 0)
        )
        split_batches = partial(_split_into_segments, settings, max_windows)
        # Sort so that a retried task gets the same batches and produces the same segments.
        return anchored_df.sortWithinPartitions("digest").mapInArrow(
            split_batches, _SEGMENT_SCHEMA
        )

    segments_df = extract_segments(
        F.array_except("anchors", "crowded"), settings.anchor_choices
    )
    if n_hot_anchors:
        segments_df = segments_df.unionByName(
            _salt_skewed_windows(extract_segments(F.col("crowded"), 1))
        )
    return (
        segments_df.withColumn(
            "route",
            shard_id(
                2 * shard_count(estimated_segments, settings.shard_pieces), "route"
            ),
        )
        .groupBy("route")
        .applyInArrow(
            lambda table: _search_shard(table, settings.window_words),
            _OCCURRENCE_SCHEMA,
        )
    )


def _find_shared_anchors(rows: DataFrame, settings: PassageSettings) -> DataFrame:
    """Collect each document's potentially shared ``anchors`` and their hot subset, ``crowded``."""
    anchors_df = rows.mapInArrow(partial(_extract_anchors, settings), _ANCHOR_SCHEMA)
    is_hot = (4 * F.col("count") > settings.shard_pieces).alias("is_crowded")
    shared_df = stage(
        anchors_df.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", is_hot)
    )
    return (
        anchors_df.join(shared_df.hint("merge"), "anchor")
        .groupBy("doc_id")
        .agg(
            F.collect_set("anchor").alias("anchors"),
            F.collect_set(F.when(F.col("is_crowded"), F.col("anchor"))).alias(
                "crowded"
            ),
        )
    )


def _salt_skewed_windows(windows_df: DataFrame) -> DataFrame:
    """Salt each window's partition key and attach its corpus-wide first and last document ids."""
    doc_bounds = (
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
    )
    salted_df = windows_df.select(
        F.xxhash64("text", "places").alias("route"), "text", "places"
    )
    return join_summary(
        salted_df, windows_df.groupBy("text").agg(*doc_bounds), ["text"]
    )


def _compute_window_anchors(
    words: TokenizedTexts, rolling_hash: RunningHash, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and anchor of every window."""
    text_indices, starts = words.windows(settings.window_words)
    n_positions = max(len(words.codes) - settings.window_words + 1, 0)
    ngram_size = settings.anchor_words
    ngram_hashes = rolling_hash.of(
        np.arange(len(words.codes) - ngram_size + 1), ngram_size
    )
    candidates = (
        ngram_hashes[offset : offset + n_positions]
        for offset in range(settings.anchor_choices)
    )
    return (
        text_indices,
        starts,
        reduce(np.minimum, candidates)[starts] >> _UNUSED_HASH_BITS,
    )


def _extract_anchors(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct ``(anchor, doc_id)`` pairs in each batch."""
    for batch in batches:
        words = split_words(batch["text"])
        text_indices, _, anchors = _compute_window_anchors(
            words, RunningHash(words.hashes()), settings
        )
        run_starts, _ = runs(anchors, text_indices)
        anchors = anchors[run_starts]
        doc_ids = batch["doc_id"].to_numpy()[text_indices[run_starts]]
        order = np.lexsort((doc_ids, anchors))
        unique_indices = order[runs(anchors[order], doc_ids[order])[0]]
        yield pa.record_batch(
            {"anchor": anchors[unique_indices], "doc_id": doc_ids[unique_indices]}
        )


def _split_into_segments(
    settings: PassageSettings, max_windows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments of up to ``max_windows`` consecutive windows sharing one of ``anchors``."""
    for batch in batches:
        words = split_words(batch["text"])
        text_indices, starts, anchors = _compute_window_anchors(
            words, RunningHash(words.hashes()), settings
        )
        is_selected = pc.is_in(pa.array(anchors), batch["anchors"].flatten())
        is_selected = is_selected.to_numpy(zero_copy_only=False)
        text_indices = text_indices[is_selected]
        starts = starts[is_selected]
        anchors = anchors[is_selected]

        # Periodic text can repeat one anchor indefinitely, so split long runs into fixed-size chunks.
        run_starts, run_lengths = runs(
            anchors, text_indices, starts - np.arange(len(starts))
        )
        chunk_ids = ranges(np.zeros_like(run_starts), run_lengths) // max_windows
        run_starts, run_lengths = runs(np.repeat(run_starts, run_lengths), chunk_ids)
        text_indices = text_indices[run_starts]
        starts = starts[run_starts]
        locations = batch.select(["digest", "first_doc", "last_doc"]).take(text_indices)
        locations = locations.append_column(
            "start", starts - words.offsets[text_indices]
        )
        segments = words.phrases(starts, run_lengths + settings.window_words - 1)
        yield _deduplicate_segments(segments, anchors[run_starts], locations)


def _deduplicate_segments(
    pieces: pa.Array, anchors: np.ndarray, places: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per distinct segment, with its locations and first and last document ids."""
    segment_ids = pieces.dictionary_encode().indices.to_numpy()
    order = np.argsort(segment_ids, kind="stable")
    group_starts, group_sizes = runs(segment_ids[order])
    places = places.take(order)
    return pa.record_batch(
        {
            "route": anchors[order[group_starts]],
            "text": pieces.take(order[group_starts]),
            "first_doc": np.minimum.reduceat(
                places["first_doc"].to_numpy(), group_starts
            ),
            "last_doc": np.maximum.reduceat(
                places["last_doc"].to_numpy(), group_starts
            ),
            "places": to_list_array(
                places.select(["digest", "start"]).to_struct_array(), group_sizes
            ),
        }
    )


def _search_shard(pieces: pa.Table, window_words: int) -> pa.Table:
    """Find a shard's repeated passages and map every occurrence back to its source text."""
    words = split_words(pieces["text"].combine_chunks())
    starts, lengths, first_docs = _confirm_passages(words, pieces, window_words)
    passage_ids, match_starts = _locate_passages(words, starts, lengths)
    segment_indices = np.searchsorted(words.offsets, match_starts, side="right") - 1
    in_bounds = (
        match_starts + lengths[passage_ids] <= words.offsets[segment_indices + 1]
    )
    passage_ids = passage_ids[in_bounds]
    match_offsets = (match_starts - words.offsets[segment_indices])[in_bounds]

    locations = pieces["places"].combine_chunks().take(segment_indices[in_bounds])
    match_indices = pc.list_parent_indices(locations).to_numpy()
    digests, segment_starts = locations.flatten().flatten()
    passage_ids = passage_ids[match_indices]
    source_starts = segment_starts.to_numpy() + match_offsets[match_indices]
    return pa.table(
        {
            "digest": digests,
            "start": source_starts,
            "end": source_starts + lengths[passage_ids],
            "first_doc": first_docs[passage_ids],
        }
    )


def _confirm_passages(
    words: TokenizedTexts, pieces: pa.Table, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and first document of each distinct passage shared across documents.

    Windows are compared exactly. Windows that only occur consecutively are merged into one passage.
    """
    segment_indices, starts = words.windows(window_words)
    window_codes = np.lib.stride_tricks.sliding_window_view(words.codes, window_words)[
        starts
    ]
    binary_type = pa.binary(window_codes[0].nbytes)
    windows = pa.Array.from_buffers(
        binary_type, len(window_codes), [None, pa.py_buffer(window_codes)]
    )
    window_ids = windows.dictionary_encode().indices.to_numpy().astype(np.int64)
    counts = np.bincount(window_ids)
    first_docs = np.full(len(counts), np.iinfo(np.int64).max)
    last_docs = np.full(len(counts), np.iinfo(np.int64).min)
    np.minimum.at(
        first_docs, window_ids, pieces["first_doc"].to_numpy()[segment_indices]
    )
    np.maximum.at(last_docs, window_ids, pieces["last_doc"].to_numpy()[segment_indices])

    next_indices = np.flatnonzero(segment_indices[1:] == segment_indices[:-1]) + 1
    prev_ids = window_ids[next_indices - 1]
    next_ids = window_ids[next_indices]
    transitions = prev_ids * len(counts) + next_ids
    _, transition_ids, transition_counts = np.unique(
        transitions, return_inverse=True, return_counts=True
    )
    is_start = np.ones(len(window_ids), dtype=bool)
    is_start[next_indices] = transition_counts[transition_ids] < np.maximum(
        counts[prev_ids], counts[next_ids]
    )
    run_starts, run_lengths = runs(is_start.cumsum())

    unique_ids, first_indices = np.unique(window_ids[run_starts], return_index=True)
    shared_runs = first_indices[first_docs[unique_ids] < last_docs[unique_ids]]
    run_starts = run_starts[shared_runs]
    return (
        starts[run_starts],
        run_lengths[shared_runs] + window_words - 1,
        first_docs[window_ids[run_starts]],
    )


def _locate_passages(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search for the passages with Aho-Corasick and return each match's passage index and start.

    The automaton scans a node's edges linearly, so each word is encoded as a few characters from
    small alphabets. Each character position has its own alphabet, which keeps matches word-aligned.
    """
    if not len(starts):
        return starts, starts
    width = len(words.vocabulary).bit_length() // _LETTER_BITS + 1
    digit_positions = np.arange(width)
    digits = (
        words.codes[:, None] >> (digit_positions * _LETTER_BITS)
    ) % 2**_LETTER_BITS
    encoded_text = (
        (1 + digits + (digit_positions << _LETTER_BITS))
        .astype(np.uint8)
        .tobytes()
        .decode("latin-1")
    )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, end) in enumerate(
        zip(starts.tolist(), (starts + lengths).tolist())
    ):
        automaton.add_word(encoded_text[start * width : end * width], passage_id)
    automaton.make_automaton()
    matches = np.fromiter(chain.from_iterable(automaton.iter(encoded_text)), np.int64)
    last_char_indices, passage_ids = matches.reshape(-1, 2).T
    return passage_ids, (last_char_indices + 1) // width - lengths[passage_ids]


def _remove_word_spans(originals: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if none), plus total and removed word counts."""
    results = []
    for text, text_spans in zip(originals.cast(pa.binary()).to_pylist(), spans):
        if text_spans.is_valid and len(text_spans):
            bounds = (
                text_spans.values.field(name).to_numpy() for name in ("start", "end")
            )
            remaining_text, removed_mask = remove_word_ranges(text, *bounds)
            results.append((remaining_text, len(removed_mask), removed_mask.sum()))
        else:
            results.append((None, len(word_byte_offsets(text)), 0))
    fields = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(results, pa.struct(fields))
