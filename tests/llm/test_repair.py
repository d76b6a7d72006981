"""Test conversation repair against a brute-force edit search. All turns here are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightfare.llm.corpus import read_table
from nightfare.llm.edit_paths import EditCosts, EditPlanner
from nightfare.llm.repair import repair_conversations, build_repair_report
from tests.llm.corpora import generate_text
from tests.support import (
    assert_same_rows,
    make_df,
    override_group_limit,
    get_physical_plan,
    rows,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FAULTS = ("blank", "duplicate", "truncated")
LOW_INSERT_COSTS = EditCosts(rerole=3, delete=3, insert=1, truncated=2)


def reference_edits(turns, costs):
    """Return (cost, opcodes, roles) for the minimum-cost repair, breaking ties alphabetically."""
    frontier, visited = [(0, "", 0, "")], set()
    while True:
        cost, opcodes, position, roles = heapq.heappop(frontier)
        if (position, roles) in visited or not re.fullmatch("s?(ua)*u?", roles):
            continue
        visited.add((position, roles))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, opcodes, roles
        edits = [(costs.insert, "I", 0, role) for role in "ua"]
        if position < len(turns):
            role_code, fault = turns[position]
            edits.append((costs.delete, "D", 1, ""))
            if fault not in FAULTS[:2]:
                penalty = costs.truncated if fault else 0
                edits.append((penalty, "K", 1, role_code or "?"))
                edits += [(penalty + costs.rerole, "R", 1, role) for role in "ua"]
        for edit_cost, opcode, step, role in edits:
            heapq.heappush(
                frontier,
                (cost + edit_cost, opcodes + opcode, position + step, roles + role),
            )


def reference_report(conv_id, turns, costs=EditCosts()):
    """Build the expected report for one conversation from its (turn, role, text) rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages, faults = [row[1:] for row in turns], []
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_flags = (
            not last_char,
            (role, text) in messages[:i],
            last_char not in ".!?",
        )
        faults.append(
            next((fault for fault, flag in zip(FAULTS, fault_flags) if flag), None)
        )
    role_codes = [role[:1] for role, _ in messages]
    cost, audit, roles = reference_edits(list(zip(role_codes, faults)), costs)

    lines, remaining = [], iter(messages)
    for opcode in audit:
        role, text = ("", "") if opcode == "I" else next(remaining)
        if opcode != "D":
            assigned_role = "user" if roles[len(lines)] == "u" else "assistant"
            lines.append(f"{role if opcode == 'K' else assigned_role}:{text}")
    turn_numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in zip(role_codes, role_codes[1:])
    )
    digest = sha256("\n".join(lines).encode()).hexdigest()
    return (
        conv_id,
        gaps,
        *map(faults.count, FAULTS),
        invalid_transitions,
        cost,
        audit,
        digest,
    )


def reference_reports(turns, costs=EditCosts()):
    conversations = defaultdict(list)
    for conv_id, *row in turns:
        conversations[conv_id].append(row)
    return [
        reference_report(conv_id, conv_turns, costs)
        for conv_id, conv_turns in conversations.items()
    ]


def make_edge_case_turns():
    """Generate nulls, ties, duplicates and invalid roles. Conversations 0 and null are long."""
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    endings = [".", ".", "!", "? \n", "", ". "]
    turns = [
        (
            rng.choice([0, None, *[rng.randrange(60)] * 3]),
            rng.choice([None, *[rng.randrange(-3, 70)] * 9]),
            rng.choice(roles),
            rng.choice([None, " \t", "Again.", *[f"é{i}{rng.choice(endings)}"] * 9]),
        )
        for i in range(400)
    ]
    return turns + turns[:20] + [(0, 5, "user", "Sent very often.")] * 60


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from("suuaat"), st.sampled_from([None] * 4 + [*FAULTS]))
    ),
    st.builds(EditCosts, *[st.integers(1, 5)] * 4),
)
def test_planner_minimizes_cost_and_breaks_ties_alphabetically(turns, costs):
    edits = list(EditPlanner(costs).walk(turns))
    actual = sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)
    assert actual == reference_edits(turns, costs)[:2]


def test_planner_computes_cost_vectors_in_bounded_blocks(monkeypatch):
    planner = EditPlanner(EditCosts())
    block_sizes = []
    original_vectors = planner._vectors

    def record_block_size(turns, suffix_costs):
        block_sizes.append(len(turns))
        return original_vectors(turns, suffix_costs)

    monkeypatch.setattr(planner, "_vectors", record_block_size)
    assert {
        edit.letter for edit in planner.walk([("u", None), ("a", None)] * 5000)
    } == {"K"}
    assert max(block_sizes) <= 101 and sum(block_sizes) <= 2 * 10_001


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
    ]
    messages += [("user", " "), ("user", "And then")]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, 2 * i, *turn) for i, turn in enumerate(messages)]
    )
    ((faults, audit, cost, repaired),) = rows(
        repair_conversations(turns_df), "turns.fault", "audit", "cost", "repaired"
    )
    assert faults == [None, None, "duplicate", None, "blank", "truncated"]
    assert (audit, cost) == ("KKDRDD", 7)
    assert [tuple(turn.values()) for turn in repaired] == [
        *messages[:2],
        ("assistant", "Hello."),
    ]


def test_sample_report_matches_brute_force_and_shuffles_once(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    report_df = build_repair_report(turns_df)
    assert get_physical_plan(report_df).count("Exchange") == 1
    assert_same_rows(rows(report_df), reference_reports(rows(turns_df)))


@pytest.mark.parametrize(
    "costs", [EditCosts(), LOW_INSERT_COSTS], ids=["usual", "cheap inserts"]
)
@pytest.mark.parametrize("limit", [40, 1000], ids=["in parts", "whole"])
def test_edge_cases_match_brute_force_regardless_of_group_limit(spark, limit, costs):
    clashing_exprs = ("1 AS conversation", "2 AS part", "3 AS turns", "4 AS is_repeat")
    df = (
        make_df(spark, TURNS_SCHEMA, make_edge_case_turns())
        .selectExpr("*", *clashing_exprs)
        .repartition(3)
    )
    with override_group_limit(spark, limit):
        assert_same_rows(
            rows(build_repair_report(df, costs=costs)),
            reference_reports(make_edge_case_turns(), costs),
        )


def test_skewed_conversation_is_repaired_in_bounded_chunks(spark):
    turns_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id < 10000, 0, id DIV 2) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    with override_group_limit(spark, 2000):
        chunks = rows(
            repair_conversations(turns_df).filter("conv_id = 0"), "part", "audit"
        )
    assert "".join(audit for _, audit in sorted(chunks)) == "K" * 10_000
    assert max(len(audit) for _, audit in chunks) <= 2000


def test_handles_very_long_texts_and_extreme_turn_numbers(spark):
    turns = [
        (1, -(2**63), "user", generate_text(1, 400_000) + "?"),
        (1, 2**63 - 1, "assistant", "Yes."),
    ]
    ((_, gaps, *rest),) = rows(build_repair_report(make_df(spark, TURNS_SCHEMA, turns)))
    assert gaps == 2**63 - 1 and tuple(rest) == reference_reports(turns)[0][2:]


def test_expected_conversation_without_turns_is_reported_as_empty(spark):
    empty_df = make_df(spark, TURNS_SCHEMA, [])
    expected_ids_df = make_df(spark, "conv_id int", [(4,), (4,), (None,)])
    assert rows(repair_conversations(empty_df)) == []
    expected = [reference_report(conv_id, []) for conv_id in (4, None)]
    assert_same_rows(rows(build_repair_report(empty_df, expected_ids_df)), expected)


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
