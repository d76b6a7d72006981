"""Detect periodic runs: spans of text in which a word sequence repeats consecutively.

Every run ends in a *branching* square: a word sequence repeated twice, followed by a word that
breaks the pattern. In the suffix array, such a square appears as two suffixes, ``depth`` words
apart, in different children of the same LCP interval. At least one is outside the largest child,
so only those suffixes are tested, which takes O(n log n) steps (Stoye and Gusfield, 2002). Rotating
a square as far left as possible gives its run.

Documents are independent, so no shuffle is needed. Each task indexes a whole batch at once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightfare.llm import arrays
from nightfare.llm.corpus import (
    configure_session,
    normalize_whitespace,
    sanitize_text,
    unique_column_name,
)
from nightfare.llm.suffix_array import (
    Intervals,
    match_lengths,
    build_lcp_array,
    lcp_intervals,
    sort_suffixes,
)
from nightfare.llm.words import TokenizedTexts, split_words, remove_word_ranges

_RUNS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_SUFFIXES_PER_TEST = 1 << 19


@dataclass(frozen=True)
class RunSettings:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2")


def collapse_runs(
    documents: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Add ``runs`` and ``collapsed``, the text with each run reduced to its first period.

    Words are split on ASCII whitespace and indexed from 0. Each run is maximal and has a ``start``,
    a ``length`` and its smallest ``period``. Runs may overlap and are sorted by start, then period.
    The remaining text keeps its original formatting.

    Null or empty text has no runs and collapses to an empty string. Text is never truncated, and
    the search uses 150 to 600 bytes of memory per word. Rows, including duplicates, are processed
    independently, and empty input gives empty output. Other columns are preserved unless they
    share a name with an output column.
    """

    @F.arrow_udf(_RUNS_SCHEMA)
    def search_udf(texts: pa.Array) -> pa.Array:
        return _search_batch(texts, settings)

    configure_session(documents.sparkSession)
    result_col = unique_column_name(documents, "found")
    collapsed = F.coalesce(F.col(result_col)["collapsed"], sanitize_text())
    return (
        documents.withColumn(result_col, search_udf(sanitize_text()))
        .withColumns({"runs": F.col(result_col)["runs"], "collapsed": collapsed})
        .drop(result_col)
    )


def summarize_runs(
    documents: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Return each document's run count, longest run and digests of the `collapse_runs` output.

    Ties for the longest run go to the first; its four columns are null if there are no runs.
    ``runs_sha256`` hashes one ``start,length,period`` line per run, and ``collapsed_sha256``
    hashes the remaining words joined by spaces.
    """
    longest_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    lines_sql = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    return (
        collapse_runs(documents.select("doc_id", "text"), settings)
        .withColumn("longest", F.expr(longest_sql))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
            F.sha2(F.array_join(F.expr(lines_sql), ""), 256).alias("runs_sha256"),
            F.sha2(normalize_whitespace(F.col("collapsed")), 256).alias(
                "collapsed_sha256"
            ),
        )
    )


def find_runs(words: TokenizedTexts, settings: RunSettings) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start, length and period, sorted by text, start and period."""
    word_counts = np.diff(words.offsets)
    sentinel = len(words.vocabulary)
    text_ids = np.repeat(np.arange(len(word_counts)), word_counts + 1)
    symbols = text_ids * (sentinel + 1) + np.insert(
        words.codes, words.offsets[1:], sentinel
    )

    starts, ends, periods = _merge_squares_into_runs(
        symbols, *_find_branching_squares(symbols, settings.min_repeats)
    )
    min_lengths = np.maximum(periods * settings.min_repeats, settings.min_words)
    valid = np.flatnonzero(ends - starts >= min_lengths)
    valid = valid[np.lexsort((periods[valid], starts[valid]))]
    starts, lengths, run_text_ids = (
        starts[valid],
        (ends - starts)[valid],
        text_ids[starts[valid]],
    )
    return (
        run_text_ids,
        starts - words.offsets[run_text_ids] - run_text_ids,
        lengths,
        periods[valid],
    )


def _find_branching_squares(symbols: np.ndarray, min_repeats: int) -> np.ndarray:
    """Return the ends and periods of branching squares whose half occurs ``min_repeats`` times."""
    suffixes, ranks = sort_suffixes(symbols)

    def find_squares(batch: Intervals) -> np.ndarray:
        starts = np.concatenate((batch.low, batch.big_high))
        sizes = np.concatenate((batch.big_low, batch.high)) - starts
        positions = suffixes[arrays.ranges(starts, sizes)]
        parents = batch[np.repeat(np.tile(np.arange(len(batch.low)), 2), sizes)]
        right_ranks = ranks[positions + parents.depth]
        left_ranks = ranks[positions - parents.depth]

        forward = np.flatnonzero(
            (parents.low <= right_ranks) & (right_ranks < parents.high)
        )
        midpoints = positions[forward] + parents.depth[forward]
        forward = forward[
            symbols[midpoints] != symbols[midpoints + parents.depth[forward]]
        ]
        backward = np.flatnonzero(
            (parents.big_low <= left_ranks) & (left_ranks < parents.big_high)
        )
        ends = (
            positions[forward] + 2 * parents.depth[forward],
            positions[backward] + parents.depth[backward],
        )
        return np.stack(
            (np.concatenate(ends), parents.depth[np.concatenate((forward, backward))])
        )

    intervals = lcp_intervals(build_lcp_array(symbols, suffixes), min_repeats)
    cumulative_sizes = (
        intervals.high - intervals.low - intervals.big_high + intervals.big_low
    ).cumsum()
    batch_starts, _ = arrays.runs(cumulative_sizes // _SUFFIXES_PER_TEST)
    batch_indices = np.split(np.arange(len(cumulative_sizes)), batch_starts[1:])
    return np.hstack([find_squares(intervals[indices]) for indices in batch_indices])


def _merge_squares_into_runs(
    symbols: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the starts, ends and periods of the runs that end in the given squares.

    The shortest square at each end position is rotated left to find its run. Longer squares inside
    that run describe the same run with a multiple of its period. Squares that extend beyond it
    belong to other runs, of which there are O(log n) per end position.
    """
    order = np.lexsort((periods, ends))
    ends = ends[order]
    periods = periods[order]
    results = [np.empty((3, 0), np.int64)]
    while len(ends):
        shortest, counts = arrays.runs(ends)
        end, period = ends[shortest], periods[shortest]
        start = end - 2 * period
        start -= match_lengths(symbols, start - 1, start + period - 1, -1)
        results.append(np.stack((start, end, period)))
        starts_before_run = ends - 2 * periods < np.repeat(start, counts)
        ends = ends[starts_before_run]
        periods = periods[starts_before_run]
    return np.hstack(results)


def _search_batch(texts: pa.Array, settings: RunSettings) -> pa.Array:
    """Return each text's runs and its collapsed form, which is null if there are no runs."""
    text_ids, starts, lengths, periods = find_runs(split_words(texts), settings)
    collapsed = [None] * len(texts)
    for offset, count in zip(*arrays.runs(text_ids)):
        group = slice(offset, offset + count)
        text_id = text_ids[offset]
        text = texts[text_id].as_buffer().to_pybytes()
        repeat_ranges = (starts[group] + periods[group], starts[group] + lengths[group])
        collapsed[text_id], _ = remove_word_ranges(text, *repeat_ranges)
    run_structs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    runs_per_text = arrays.to_list_array(
        run_structs, np.bincount(text_ids, minlength=len(texts))
    )
    fields = {"runs": runs_per_text, "collapsed": pa.array(collapsed, pa.string())}
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
