"""Detect faults in conversations and repair them with minimum-cost edits.

A conversation that fits in one task is planned there after a single shuffle. Longer conversations
are split into parts whose boundaries act as extra checkpoints in the same plan: each part is
summarized by its state transition costs, and only those summaries are combined. Both paths produce
the same edits.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from nightfare.llm.corpus import group_by_conversation
from nightfare.llm.edit_paths import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    START,
    TRUNCATED,
    EditCosts,
    EditPlanner,
    Turn,
    Vector,
)
from nightfare.operators.skew import SizedGroups, with_range_slices, mark_first, salt
from nightfare.session import stage

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_PART_KEYS = ["conversation", "part"]
_TURN_ORDER = ("turn", "role", "text", "is_repeat")
_PLAN_SCHEMA = "audit string, cost long, kept array<struct<source: int, role: string>>"

_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *_COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)
_ROWS_PER_BATCH = 10_000


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation with ``conv_id``, ``part`` and:

    - ``turns``: the input rows in order, each with its first ``fault``. A turn is *blank* if it is
      only whitespace, a *duplicate* if its role and text appeared earlier, and *truncated* if it
      does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted.
    - ``audit`` and ``cost``: the letter codes and total cost of the cheapest edit sequence (Keep,
      Rerole, Delete, Insert), with ties broken alphabetically. Roles are compared by first letter.
    - ``repaired``: the role and text of each resulting turn. Inserted turns have empty text.

    A conversation with more rows than the session's group limit produces multiple rows, to be
    concatenated in ``part`` order.

    Turns are ordered by number, nulls first, then by role and text. A null role or text is treated
    as empty, long text is kept in full, repeated rows count as duplicates, and all rows with a null
    id form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    parts = group_by_conversation(turns).apply(
        _whole, partial(_split_into_parts, costs=costs)
    )
    return _repair_parts(parts, costs)


def build_repair_report(
    turns: DataFrame,
    expected_ids: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
) -> DataFrame:
    """Report each conversation's faults, edits and a digest of the `repair_conversations` output.

    ``gaps`` counts missing turn numbers between the first and last, capped at the maximum long.
    ``illegal`` counts invalid role transitions between adjacent turns. ``repaired_sha256`` hashes
    the ``role:text`` lines. A ``conv_id`` in ``expected_ids`` with no turns is reported as an empty
    conversation. Long conversations are hashed incrementally in part order.
    """

    def summarize(sorted_parts: DataFrame) -> DataFrame:
        return sorted_parts.selectExpr(
            "conv_id",
            "array_compact(turns.turn) AS numbers",
            "transform(turns.role, role -> left(role, 1)) AS initials",
            "array_compact(turns.fault) AS faults",
            "audit",
            "cost",
            "array_join(transform(repaired, own -> own.role || ':' || own.text), '\\n') AS lines",
        ).mapInArrow(_summarize_partition, from_arrow_schema(_REPORT_SCHEMA))

    def summarize_large_groups(large_groups: DataFrame) -> DataFrame:
        parts = _repair_parts(_split_into_parts(large_groups, costs), costs)
        return summarize(
            parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
        )

    report = group_by_conversation(turns).apply(
        lambda small_groups: summarize(_repair_parts(_whole(small_groups), costs)),
        summarize_large_groups,
    )
    if expected_ids is None:
        return report
    distinct_ids = expected_ids.select(
        F.col("conv_id").cast("long").alias("listed")
    ).distinct()
    defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    return (
        report.join(distinct_ids, F.col("conv_id").eqNullSafe(F.col("listed")), "full")
        .withColumn("conv_id", F.coalesce("conv_id", "listed"))
        .drop("listed")
        .fillna(defaults)
    )


def _collect_turns_with_faults() -> Column:
    """Return an aggregate expression that collects a part's ``turns`` in order, with faults."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_ENDS), TRUNCATED)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_TURN_ORDER, fault.alias("fault")))
    )
    return F.transform(sorted_turns, lambda turn: turn.dropFields("is_repeat")).alias(
        "turns"
    )


def _whole(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single part."""
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    part_defaults = {
        "part": F.lit(0),
        "entry": F.lit(START),
        "ahead": F.lit(None).cast("array<double>"),
    }
    return (
        rows.repartition("conversation")
        .withColumn("is_repeat", F.row_number().over(dedup_window) > 1)
        .groupBy("conversation")
        .agg(_collect_turns_with_faults())
        .withColumns(part_defaults)
    )


def _split_into_parts(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Split conversations into bounded parts with remaining costs (``ahead``) and ``entry`` state."""
    planner = EditPlanner(costs)
    dedup_keys = ["conversation", "role", "text"]
    marked = mark_first(
        SizedGroups(rows, ["conversation"]), dedup_keys, F.col("turn"), "is_first"
    )
    marked = marked.withColumns({"is_repeat": ~F.col("is_first"), "copy": salt()})
    sliced = with_range_slices(marked, ["conversation", *_TURN_ORDER, "copy"])
    parts = stage(
        sliced.groupBy("conversation", F.col("slice").alias("part")).agg(
            _collect_turns_with_faults()
        )
    )

    def compute_entry_states(exits: list[list[int]]) -> list[int]:
        return list(
            accumulate(
                exits[:-1], lambda state, part_exits: part_exits[state], initial=START
            )
        )

    transition_costs = _apply_to_turns(planner.crossings, "array<array<double>>")
    checkpoints_udf = _make_arrow_udf(planner.checkpoints, "array<array<double>>")
    parts = _propagate_across_parts(parts, transition_costs, checkpoints_udf, "ahead")
    exits = _apply_to_turns(planner.exits, "array<int>", "ahead")
    return _propagate_across_parts(
        parts, exits, _make_arrow_udf(compute_entry_states, "array<int>"), "entry"
    )


def _propagate_across_parts(
    parts: DataFrame, summary: Column, scan_udf: Callable, output_col: str
) -> DataFrame:
    """Run ``scan_udf`` on each conversation's summaries and add per-part results as ``output_col``."""
    sorted_summaries = F.sort_array(F.collect_list(F.struct("part", "summary")))
    part_results = (
        parts.select(*_PART_KEYS, summary.alias("summary"))
        .groupBy("conversation")
        .agg(sorted_summaries.alias("listed"))
        .select(
            "conversation", "listed.part", scan_udf("listed.summary").alias(output_col)
        )
        .select("conversation", F.inline(F.arrays_zip("part", output_col)))
    )
    return parts.join(stage(part_results), _PART_KEYS)


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Plan and apply the edits for each part. The texts never leave the JVM."""
    plan = _apply_to_turns(
        partial(_plan_edits, EditPlanner(costs)), _PLAN_SCHEMA, "entry", "ahead"
    )
    role_sql = "coalesce(own.role, get(turns, own.source).role)"
    text_sql = "coalesce(get(turns, own.source).text, '')"
    return parts.withColumn("plan", plan).selectExpr(
        "conversation.conv_id",
        "part",
        "turns",
        "plan.audit",
        "plan.cost",
        f"transform(plan.kept, own -> struct({role_sql} AS role, {text_sql} AS text)) AS repaired",
    )


def _plan_edits(
    planner: EditPlanner, turns: list[Turn], entry: int, ahead: Vector | None
) -> tuple:
    edit_codes = []
    cost = 0
    output_turns = []
    source_index = 0
    for edit in planner.walk(turns, entry, ahead):
        edit_codes.append(edit.letter)
        cost += edit.cost
        if edit.letter != DELETE:
            output_turns.append(
                (None if edit.letter == INSERT else source_index, edit.role)
            )
        source_index += edit.letter != INSERT
    return "".join(edit_codes), cost, output_turns


def _make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap the row-wise function ``func`` in a UDF that transfers data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(process_batch, return_type)


def _apply_to_turns(func: Callable, return_type: str, *extra_cols: str) -> Column:
    """Apply ``func`` to a part's turns, as (role initial, fault) pairs, and its ``extra_cols``."""
    initials = F.transform("turns.role", lambda role: F.left(role, F.lit(1)))
    turns_udf = _make_arrow_udf(
        lambda roles, faults, *args: func(list(zip(roles, faults)), *args), return_type
    )
    return turns_udf(initials, "turns.fault", *extra_cols)


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    reports = (
        {"conv_id": conv_id, **_summarize_conversation(conv_parts)}
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(reports, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _REPORT_SCHEMA)


def _summarize_conversation(parts: Iterable[dict]) -> dict:
    counts = Counter(dict.fromkeys(_COUNT_COLUMNS, 0))
    audit = []
    digest = sha256()
    turn_numbers, initials, separator = [], [], ""
    for part in parts:
        turn_numbers, initials = (
            turn_numbers[-1:] + part["numbers"],
            initials[-1:] + part["initials"],
        )
        counts.update(part["faults"])
        counts["gaps"] += sum(
            max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers)
        )
        counts["illegal"] += sum(
            pair not in _VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
        )
        counts["cost"] += part["cost"]
        audit.append(part["audit"])
        if part["lines"]:
            digest.update((separator + part["lines"]).encode())
            separator = "\n"
    counts["gaps"] = min(counts["gaps"], 2**63 - 1)
    return {**counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
