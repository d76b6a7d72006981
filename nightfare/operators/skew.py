"""Skew-aware joins and window operations that never send all rows of a hot key to one task.

A window partitioned by a key sends all rows for that key to a single task. That is safe when the
date range bounds the group size, as with one row per hotel and night. Other groups are counted
first. Small groups use a plain window. Skewed groups are split into slices that are processed
independently, and only per-slice summaries are combined across the group.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.operators.bloom import BloomFilter
from nightfare.session import materialize, stage

# Session config for the maximum number of rows from one group that a task may process.
MAX_GROUP_ROWS_SETTING = "spark.nightfare.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 50_000

# Session config for the maximum number of narrow rows to broadcast. The default is tens of megabytes.
MAX_BROADCAST_ROWS_SETTING = "spark.nightfare.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 500_000

# Each task of an observed write reports this many sketch counters, for at most 32 MB in total.
_SKETCH_COUNTERS = 4096
_MAX_SKETCHED_TASKS = 1024

_SINGLE_CHUNK_ID = -1
_RANKING_SALTS = 16
# Slice boundaries are sampled and slices may share a task, so target a size well below the limit.
_SLICES_PER_LIMIT = 8
# Grid cells are hash-partitioned across tasks, so both also target a size well below the limit.
_CELLS_PER_LIMIT = 25
_GRID_TASKS_PER_LIMIT = 3
# Below this multiple of the group limit, ranking a log directly is faster than prefiltering it.
_LIMITS_WORTH_SIFTING = 20
# Latest timestamps are aggregated per span of days, and stored per smaller block within the span.
_SPAN_BITS, _STRETCH_BITS = 5, 3
# Number of bitmap words equivalent in size to one narrow broadcast row.
_WORDS_PER_ROW = 4


def get_max_group_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS))
    )


def get_max_broadcast_rows(rows: DataFrame) -> int:
    default = str(_DEFAULT_MAX_BROADCAST_ROWS)
    return int(rows.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, default))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt() -> Column:
    """Return a salt that preserves the current distribution of identical rows across partitions.

    Unlike a random salt, it is stable across retries, since a retried task gets the same rows.
    """
    return F.spark_partition_id()


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that was grouped by the same ``keys``.

    By default Spark runs the final aggregation in the join stage, which prevents adaptive query
    execution from splitting a hot key. Running it in a separate stage allows the split.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough.

    Without the hint, Spark would learn its size only after shuffling the other side of the join.
    """
    return F.broadcast(rows) if rows.count() <= get_max_broadcast_rows(rows) else rows


def mark_days(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add ``flag``, true if a row matches ``listed`` on ``keys`` (entity keys followed by a date).

    Each entity's dates are packed into a bitmap, so the lookup can be broadcast even for many
    entities, which avoids shuffling ``rows``. As in a join, null keys never match.
    """
    *entity_keys, date_col = keys
    word = f"shiftright(unix_date({date_col}), 6)"
    bit = f"shiftleft(1L, unix_date({date_col}) & 63)"
    bitmaps = materialize(
        listed.filter(all_not_null(*keys))
        .groupBy(*entity_keys, F.expr(f"{word} AS _word"))
        .agg(*aliased_exprs(_bits=f"bit_or({bit})"))
        .groupBy(*entity_keys)
        .agg(
            *aliased_exprs(_days="map_from_entries(collect_list(struct(_word, _bits)))")
        )
    )
    size_in_rows = (
        bitmaps.agg(F.sum(1 + F.size("_days") / _WORDS_PER_ROW)).first()[0] or 0
    )
    bitmaps = (
        F.broadcast(bitmaps)
        if size_in_rows <= get_max_broadcast_rows(rows)
        else bitmaps
    )
    has_match = F.expr(f"coalesce(try_element_at(_days, {word}) & {bit} != 0, false)")
    return rows.join(bitmaps, entity_keys, "left").select(
        *rows.columns, has_match.alias(flag)
    )


def anti_join_keys(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` to ``listed`` on ``keys``, broadcasting a small key set to avoid a shuffle.

    If the last key is a date, only the number of entities needs to be small; see `mark_days`.
    """
    if len(keys) > 1 and all(
        df.schema[keys[-1]].dataType == DateType() for df in (rows, listed)
    ):
        return (
            mark_days(rows, listed, keys, "_listed")
            .filter("NOT _listed")
            .drop("_listed")
        )
    excluded_keys = materialize(listed.select(*keys).distinct())
    return rows.join(broadcast_if_small(excluded_keys), list(keys), "left_anti")


def with_range_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``slice``.

    Slices are roughly equal in size regardless of the value distribution. Only ties can skew them.
    """
    rows, limit = materialize(rows), get_max_group_rows(rows)
    num_slices = min(math.ceil(_SLICES_PER_LIMIT * (rows.count() + 1) / limit), limit)
    return materialize(
        rows.repartitionByRange(num_slices, *order).withColumn("slice", salt())
    )


class SizedGroups:
    """A keyed DataFrame that chooses a processing strategy for each group based on its size.

    ``at_most`` is a known upper bound on group size. Unless it shows that every group fits in a
    task, the groups are counted, so ``rows`` should be stored or materialized.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], at_most: float = math.inf
    ) -> None:
        self.rows = rows
        self.keys = tuple(keys)
        self.at_most = at_most
        self._limit = get_max_group_rows(rows)

    @classmethod
    def staged(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        write: Callable[[DataFrame], DataFrame] = stage,
    ) -> SizedGroups:
        """Stage the rows and compute a group size bound during the write, without an extra job.

        A count-min sketch (Cormode and Muthukrishnan, 2005) counts rows by key hash, so no group
        exceeds the largest counter. The bound is useful up to about 100 million rows. Writes with
        more than about a thousand tasks are too large and skip the sketch.
        """
        if get_shuffle_partitions(rows) > _MAX_SKETCHED_TASKS:
            return cls(write(rows), keys)
        metrics = Observation()
        sketch = f"count_min_sketch(xxhash64({', '.join(keys)}), {2 / _SKETCH_COUNTERS}D, 0.5D, 1)"
        stored = write(rows.observe(metrics, F.expr(f"{sketch} AS sketch")))
        # A serialized sketch ends with its counters, encoded as big-endian longs.
        counters = struct.Struct(f">{_SKETCH_COUNTERS}q")
        return cls(
            stored, keys, max(counters.unpack(metrics.get["sketch"][-counters.size :]))
        )

    def thinned(self, transform: Callable[[DataFrame], DataFrame]) -> SizedGroups:
        """Apply ``transform`` and keep the size bound. It must not add rows to any group."""
        return SizedGroups(transform(self.rows), self.keys, self.at_most)

    @cached_property
    def largest(self) -> int:
        """The row count of the largest group. Computing it also updates ``at_most``."""
        self.at_most = (
            self.rows.groupBy(*self.keys).count().agg(F.max("count")).first()[0] or 0
        )
        return self.at_most

    @property
    def known_to_fit(self) -> bool:
        """Whether the bound alone shows that every group fits in a task."""
        return self.at_most <= self._limit

    @property
    def all_fit(self) -> bool:
        return self.known_to_fit or self.largest <= self._limit

    @cached_property
    def _crowded(self) -> DataFrame:
        hot_keys = (
            self.rows.groupBy(*self.keys).count().filter(f"count > {self._limit}")
        )
        return broadcast_if_small(
            materialize(hot_keys.select(F.struct(*self.keys).alias("_group")))
        )

    def apply(
        self,
        local_fn: Callable[[DataFrame], DataFrame],
        distributed_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``local_fn`` to small groups and the equivalent ``distributed_fn`` to skewed ones."""
        if self.all_fit:
            return local_fn(self.rows)
        is_hot_key = F.struct(*self.keys) == F.col("_group")
        unskewed = self.rows.join(self._crowded, is_hot_key, "left_anti")
        skewed = self.rows.join(self._crowded, is_hot_key, "left_semi")
        return local_fn(unskewed).unionByName(distributed_fn(skewed))


def deduplicate_groups(rows: DataFrame, keys: Sequence[str]) -> SizedGroups:
    """Stage and deduplicate the rows, tracking group sizes by ``keys``.

    Small groups are deduplicated in the shuffle that a join on the keys needs anyway. If any group
    is skewed, duplicates are dropped before the rows are partitioned by key.
    """
    groups = SizedGroups.staged(rows, keys)
    if groups.all_fit:
        return groups.thinned(lambda df: df.repartition(*keys).distinct())
    return SizedGroups.staged(groups.rows.distinct(), keys)


def _moment(eligible: Column | None) -> Column:
    return (
        F.col("created_date")
        if eligible is None
        else F.when(eligible, F.col("created_date"))
    )


def estimate_tie_bound(
    log: DataFrame,
    keys: Sequence[str],
    eligible: Column | None = None,
    metrics: Observation | None = None,
) -> int | None:
    """Return a per-group row bound for `get_latest_by_rank`, or None if its shuffle may be skewed.

    Each task shuffles only its top-ranked ties, so the number of older rows does not matter. The
    last key must be a date, so that ties can be counted per month from the keys alone: a day has
    at most its month's row count minus one for each other day present in that month.
    As a side effect, ``metrics`` records the log's row count as ``rows``.
    """
    *entity_keys, date_col = keys
    num_days = f"bit_count(bit_or(shiftleft(1L, day({date_col}))))"
    metrics = metrics or Observation()
    largest = (
        log.select(*keys, _moment(eligible).alias("_moment"), salt().alias("_task"))
        .groupBy(*entity_keys, "_moment", F.trunc(date_col, "month"))
        .agg(
            *aliased_exprs(
                ties=f"count(*) - {num_days} + 1", _rows="count(*)", _task="max(_task)"
            )
        )
        .observe(metrics, *aliased_exprs(tasks="max(_task) + 1", rows="sum(_rows)"))
        .select("ties")
        .orderBy(F.desc("ties"))
        .first()
    )
    if largest is None:
        return 0
    tie_bound = largest.ties if eligible is None else 2 * largest.ties
    return (
        tie_bound
        if tie_bound * metrics.get["tasks"] <= get_max_group_rows(log)
        else None
    )


def prefilter_outdated(
    log: DataFrame, keys: Sequence[str], eligible: Column | None = None
) -> DataFrame:
    """Drop most outdated rows at scan time, keeping every row that `get_latest_rows` would return.

    A task cannot see newer rows in other partitions, so each day's latest timestamp is computed from
    the keys alone and added to a `BloomFilter`. The last key must be a date. Adjacent days with the
    same latest timestamp share an entry. Some outdated rows pass, so the result still needs ranking.
    """
    *entity_keys, date_col = keys
    epoch_day = F.unix_date(date_col)
    span_days = 1 << _SPAN_BITS

    def build_bloom_key(epoch_day: Column) -> Column:
        day_block = F.shiftright(epoch_day, _STRETCH_BITS)
        return F.xxhash64(*entity_keys, day_block, "created_date").alias("_stamp")

    latest = ", ".join(
        f"max(if(_day & {span_days - 1} = {i}, _moment, NULL))"
        for i in range(span_days)
    )
    is_duplicate = (
        f"_at % {1 << _STRETCH_BITS} > 0 AND created_date <=> get(_newest, _at - 1)"
    )
    bloom_keys = stage(
        log.select(
            *entity_keys, epoch_day.alias("_day"), _moment(eligible).alias("_moment")
        )
        .groupBy(*entity_keys, F.expr(f"_day & {-span_days} AS _first"))
        .agg(*aliased_exprs(_newest=f"array({latest})"))
        .selectExpr("*", "posexplode(_newest) AS (_at, created_date)")
        .filter(f"created_date IS NOT NULL AND NOT ({is_duplicate})")
        .select(build_bloom_key(F.expr("_first + _at")))
    )
    is_candidate = BloomFilter(bloom_keys, bloom_keys.count()).might_contain()
    return (
        log.select("*", build_bloom_key(epoch_day)).filter(is_candidate).drop("_stamp")
    )


def prepare_for_ranking(
    log: DataFrame, keys: Sequence[str], eligible: Column | None = None
) -> tuple[DataFrame, int | None]:
    """Return the log and its `estimate_tie_bound`, applying `prefilter_outdated` if the log is large."""
    metrics = Observation()
    tie_bound = estimate_tie_bound(log, keys, eligible, metrics)
    if tie_bound == 0 or metrics.get[
        "rows"
    ] <= _LIMITS_WORTH_SIFTING * get_max_group_rows(log):
        return log, tie_bound
    return prefilter_outdated(log, keys, eligible), tie_bound


def get_latest_by_rank(
    log: DataFrame, keys: Sequence[str], eligible: Column | None = None
) -> DataFrame:
    """Return the same rows as `get_latest_rows` with a single shuffle and no staging.

    Requires few ties (see `estimate_tie_bound`). Each task drops its older rows before the shuffle.
    """
    window = Window.partitionBy(*keys)
    timestamp = _moment(eligible)
    ranked = log.withColumn(
        "_rank", F.dense_rank().over(window.orderBy(timestamp.desc_nulls_first()))
    )
    if eligible is None:
        return ranked.filter("_rank = 1").drop("_rank")
    # Ineligible rows share rank 1, ahead of the latest eligible rows.
    candidates = ranked.filter("_rank <= 2").withColumn(
        "_newest", F.max(timestamp).over(window)
    )
    return candidates.filter("created_date = _newest").drop("_rank", "_newest")


def stage_latest_candidates(
    rows: DataFrame, keys: Sequence[str], *extra_keys: Column
) -> SizedGroups:
    """Stage a subset of a log that includes all rows with their group's latest ``created_date``.

    Each task drops its older rows before the shuffle. The remaining rows are salted so that a
    heavily duplicated row does not end up in a single task. Rows that differ in ``extra_keys`` are
    ranked separately.

    Without ``extra_keys``, the maximum tie count per salt bounds the size of every group. That one
    metric is observed during the write, so no separate count is needed, however large the log.
    """
    salted_window = Window.partitionBy(*keys, *extra_keys, "_salt").orderBy(
        F.desc("created_date")
    )
    candidates = (
        rows.withColumn("_salt", salt() % _RANKING_SALTS)
        .withColumns(
            {
                "_rank": F.rank().over(salted_window),
                "_tie": F.row_number().over(salted_window),
            }
        )
        .filter("_rank = 1")
        .drop("_salt", "_rank")
    )
    if extra_keys:
        return SizedGroups.staged(candidates.drop("_tie"), keys)
    metrics = Observation()
    stored = stage(
        candidates.observe(metrics, F.max("_tie").alias("ties")).drop("_tie")
    )
    return SizedGroups(stored, keys, _RANKING_SALTS * (metrics.get["ties"] or 0))


def get_latest_rows(
    log: DataFrame, keys: Sequence[str], eligible: Column | None = None
) -> SizedGroups:
    """Return all rows whose ``created_date`` equals the latest among their group's ``eligible`` rows.

    The log is scanned once, by `stage_latest_candidates`. Keys and timestamps must not be null.
    """
    # An ineligible row never supersedes another, so it is ranked only within its own timestamp.
    extra_keys = [] if eligible is None else [F.when(~eligible, F.col("created_date"))]
    candidates = stage_latest_candidates(log, keys, *extra_keys)
    return SizedGroups(keep_latest(candidates, eligible), keys, candidates.at_most)


def keep_latest(candidates: SizedGroups, eligible: Column | None = None) -> DataFrame:
    """Filter candidates to the latest rows, using a window or, for skewed groups, a splittable join."""
    keys = candidates.keys
    timestamp = _moment(eligible)

    def filter_by_window(rows: DataFrame) -> DataFrame:
        with_latest = rows.withColumn(
            "_newest", F.max(timestamp).over(Window.partitionBy(*keys))
        )
        return with_latest.filter("created_date = _newest").drop("_newest")

    def filter_by_join(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy(*keys).agg(F.max(timestamp).alias("created_date"))
        return rows.join(latest, [*keys, "created_date"], "left_semi")

    return candidates.apply(filter_by_window, filter_by_join)


def join_groups(left: SizedGroups, right: SizedGroups, how: str = "inner") -> DataFrame:
    """Run an inner or left join on the group keys, spreading each hot key's output across tasks.

    A key is hot if the product of its row counts exceeds the limit, however small each side. Hot keys
    are joined on a grid: each side is split into chunks, each chunk is replicated per chunk of the other
    side, and every cell is joined independently (fragment and replicate; Stamos and Young, 1993).
    """
    keys = list(left.keys)
    limit = get_max_group_rows(left.rows)
    if (
        left.at_most * right.at_most <= limit
        or left.at_most * right.largest <= limit
        or left.largest * right.largest <= limit
    ):
        return left.rows.join(right.rows, keys, how)
    left_counts, right_counts = (
        side.rows.groupBy(*keys).agg(F.count("*").cast("double").alias(name))
        for side, name in ((left, "_left"), (right, "_right"))
    )
    cell_size = limit / _CELLS_PER_LIMIT
    grid_rows = (
        f"ceil(least(_left, _left / sqrt({cell_size}), _left * _right / {cell_size}))"
    )
    grids = stage(
        left_counts.join(right_counts, keys)
        .filter(f"_left * _right > {limit}")
        .selectExpr(
            *keys, "_left * _right AS _pairs", f"{grid_rows} AS _rows", "_right"
        )
        .withColumn(
            "_columns", F.expr(f"ceil(least(_right, _pairs / _rows / {cell_size}))")
        )
    )
    num_pairs = grids.agg(F.sum("_pairs")).first()[0]
    if num_pairs is None:
        return left.rows.join(right.rows, keys, how)
    grids = broadcast_if_small(grids)
    max_partitions = max(limit, get_shuffle_partitions(grids))
    partitions = min(
        math.ceil(_GRID_TASKS_PER_LIMIT * num_pairs / limit), max_partitions
    )
    cell_keys = [*keys, "_row", "_column"]

    def to_grid(side: DataFrame, split_axis: str, copy_axis: str) -> DataFrame:
        return (
            side.withColumn(split_axis, F.xxhash64(*side.columns, salt()))
            .join(grids, keys)
            .withColumn(split_axis, F.pmod(split_axis, f"{split_axis}s"))
            .selectExpr(
                *side.columns,
                split_axis,
                f"explode(sequence(0, {copy_axis}s - 1)) AS {copy_axis}",
            )
            .repartition(partitions, *cell_keys)
        )

    unskewed_left, unskewed_right = (
        side.rows.join(grids, keys, "anti") for side in (left, right)
    )
    unskewed = unskewed_left.join(unskewed_right, keys, how)
    hot_left = to_grid(left.rows, "_row", "_column")
    hot_right = to_grid(right.rows, "_column", "_row")
    return unskewed.unionByName(
        hot_left.join(hot_right.hint("merge"), cell_keys).drop("_row", "_column")
    )


def left_join_groups(rows: DataFrame, groups: SizedGroups) -> DataFrame:
    """Left-join ``rows`` to ``groups``, handling skew on the right side.

    Spark cannot split a hot key on the nullable side of an outer join. Skewed groups are therefore
    split into chunks, and the matching left rows are replicated for each chunk. If the left side may
    also be skewed, use `join_groups`.
    """
    keys = list(groups.keys)
    if groups.all_fit:
        return rows.join(groups.rows, keys, "left")
    partitions = get_shuffle_partitions(rows)
    join_keys = [*keys, "_lot"]
    chunk_id = F.pmod(F.xxhash64(*groups.rows.columns, salt()), F.lit(partitions))
    salted = stage(
        groups.apply(
            lambda unskewed: unskewed.withColumn("_lot", F.lit(_SINGLE_CHUNK_ID)),
            lambda skewed: skewed.withColumn("_lot", chunk_id),
        )
    )
    chunks = (
        salted.filter(F.col("_lot") != _SINGLE_CHUNK_ID).select(*join_keys).distinct()
    )
    left = join_summary(rows, chunks, keys, "left").fillna(_SINGLE_CHUNK_ID, ["_lot"])
    return (
        left.repartition(partitions, *join_keys)
        .join(salted.hint("merge"), join_keys, "left")
        .drop("_lot")
    )


def mark_first(
    groups: SizedGroups, partition_cols: Sequence[str], order: Column, flag: str
) -> DataFrame:
    """Add ``flag``, true only for the first row by ``order`` for each value of ``partition_cols``.

    ``partition_cols`` must include the group keys.
    """

    def is_first(*extra_keys: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*partition_cols, *extra_keys).orderBy(order)
            )
            == 1
        )

    def mark_first_salted(rows: DataFrame) -> DataFrame:
        # Only the first row per salt is ranked across salts; the rest stay partitioned by salt.
        return (
            rows.withColumn("_salt", salt())
            .withColumn("_parked", F.when(~is_first("_salt"), F.col("_salt")))
            .withColumn(flag, F.isnull("_parked") & is_first("_parked"))
            .drop("_salt", "_parked")
        )

    return groups.apply(
        lambda rows: rows.withColumn(flag, is_first()), mark_first_salted
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    slices: Sequence[Column] = (),
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row (null for a group's first row).

    ``slices`` subdivide each group from finest to coarsest, and only the first and last row of a slice
    move to the next level. Slices must not interleave in ``order`` unless their rows match on ``columns``.
    """
    value = F.struct(*columns)
    levels = {f"_slice{depth}": slice_expr for depth, slice_expr in enumerate(slices)}
    null_cols = {
        "previous": F.when(F.lit(False), value),
        "_parked": F.expr("bigint(NULL)"),
    }
    lagged = rows.withColumns(levels | null_cols)
    for level in [*levels, None]:
        slice_keys = [*keys, level] if level else keys
        window = Window.partitionBy(*slice_keys, "_parked").orderBy(*order, "previous")
        lagged = lagged.withColumns(
            {
                "previous": F.coalesce("previous", F.lag(value).over(window)),
                "_followed": F.expr("lead(true)").over(window),
            }
        )
        if level:
            interior_salt = f"CASE WHEN previous IS NOT NULL AND _followed THEN xxhash64({level}) END"
            lagged = lagged.withColumn(
                "_parked", F.expr(f"coalesce(_parked, {interior_salt})")
            )
    return lagged.drop("_parked", "_followed", *levels)


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add ``name``, the running total of ``amount`` within each group, including the current row.

    Nulls sort first, and ties are ordered arbitrarily. Keys and amounts must not be null. Skewed
    groups are split by `with_range_slices`, and each slice is offset by the total of earlier slices.
    """
    prepared = rows.withColumns({"_order": F.struct(*order), "_amount": amount})

    def sum_by_slice(skewed: DataFrame) -> DataFrame:
        tie_breaker = F.struct(F.xxhash64(*skewed.columns), salt())
        sliced = with_range_slices(
            skewed.withColumn("_tie", tie_breaker), [*keys, "_order", "_tie"]
        )
        slice_keys = [*keys, "slice"]
        sums = sliced.groupBy(*slice_keys).agg(F.sum("_amount").alias("_amount"))
        offsets = _with_running_total(sums, keys, "slice").selectExpr(
            *slice_keys, "_total - _amount AS _start"
        )
        return (
            _with_running_total(sliced, slice_keys, "_order")
            .join(offsets, slice_keys)
            .withColumn("_total", F.expr("_start + _total"))
            .drop("_start", "_tie", "slice")
        )

    groups = SizedGroups(materialize(prepared), keys)
    totals = groups.apply(
        lambda unskewed: _with_running_total(unskewed, keys, "_order"), sum_by_slice
    )
    return totals.withColumnRenamed("_total", name).drop("_amount", "_order")


def _with_running_total(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumn("_total", F.sum("_amount").over(window))
