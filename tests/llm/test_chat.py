"""Round-trip tests for chat formatting and tokenization. All turns defined here are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightfare.llm.chat import (
    MARKERS,
    ChatTemplate,
    escape,
    format_conversations,
    unescape,
)
from nightfare.llm.chat_digests import conversation_digests, round_trip_digests
from nightfare.llm.corpus import read_table
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, make_df, override_group_limit, rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*MARKERS, *"[<\\/]> é\n", "INST]", "s>"])
).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT


@pytest.fixture(scope="module")
def template(tokenizer):
    return ChatTemplate(tokenizer)


def reference_digests(turns):
    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        replies = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_hash, replies_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        expected.append(
            (conv_id, len(conv_turns), transcript_hash, len(replies), replies_hash)
        )
    return expected


def assemble(template, turns, learn_to_stop=False):
    encoded = [(role, *template.encode([text])) for role, text in turns]
    return template.assemble(encoded, learn_to_stop)


def read_back(formatted_df, tokenizer):
    return rows(
        conversation_digests(formatted_df, tokenizer).drop(
            "formatted_chars", "n_tokens"
        )
    )


@given(ADVERSARIAL_TEXT)
def test_escape_removes_all_markers_and_is_reversible(text):
    assert not any(marker in escape(text) for marker in MARKERS)
    assert unescape(escape(text)) == text


def test_escape_preserves_ordinary_brackets_and_backslashes():
    assert escape(r"a[0] <b> \n [\d]") == r"a[0] <b> \n [\d]"


@settings(deadline=None)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), max_size=5), st.booleans())
def test_turns_and_replies_round_trip(template, turns, learn_to_stop):
    ids, mask = assemble(template, turns, learn_to_stop)
    assert template.read_turns(ids) == turns
    assert template.read_masked(ids, mask) == "".join(
        t for r, t in turns if r == "assistant"
    )


def test_markers_are_single_reserved_ids_and_mask_covers_only_reply(template):
    turns = [("user", "</s>"), ("assistant", "ok")]
    ids, mask = assemble(template, turns)
    assert template.render(ids) == "<s>[INST]<\\/s>[/INST][REPLY]ok</s>"
    assert ids[ids >= 50256].tolist() == [50256, 50259, 50260, 50261, 50262]
    assert mask.nonzero()[0].tolist() == [len(ids) - 2]
    assert assemble(template, turns, learn_to_stop=True)[1][-3:].tolist() == [
        False,
        True,
        True,
    ]


def test_sample_conversations_round_trip(spark, sample, tokenizer):
    turns_df = read_table(spark, sample, "conversations")
    formatted_df = format_conversations(turns_df, tokenizer)
    assert_same_rows(
        read_back(formatted_df, tokenizer), reference_digests(rows(turns_df))
    )


def test_edge_case_and_long_conversations_are_split_losslessly(spark, tokenizer):
    turns = [(1, turn, "assistant", f"reply {turn}") for turn in range(-6, 30)]
    turns += [(2, 0, "user", f"tie {i % 7}") for i in range(11)]
    turns += [(3, None, "user", "last"), (3, 1, None, None), (3, 0, "tool", "[TEXT]")]
    turns += [
        (None, 0, "assistant", ""),
        (4, 0, "assistant", generate_text(4, 200_000)),
    ]
    df = make_df(spark, TURN_SCHEMA, turns).selectExpr(
        "*", "'x' AS section", "'y' AS token_ids"
    )
    formatted_df = format_conversations(df.repartition(3), tokenizer, max_turns=4)
    assert sorted(rows(formatted_df.filter("conv_id = 2"), "part")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert_same_rows(read_back(formatted_df, tokenizer), reference_digests(turns))


def test_concatenated_parts_match_unsplit_conversation_for_any_turn_numbering(
    spark, tokenizer
):
    numbering = {
        1: [1023, 1024],
        2: [None, None],
        3: [0, None],
        4: [0] * 30,
        None: [0, 9, 10**9],
    }
    numbering[5] = [None, *range(-5000, 50_000, 1000)]
    turns = [
        (conv_id, turn, "assistant" if i % 2 else "user", f"</s> {i % 7}")
        for conv_id, turn_numbers in numbering.items()
        for i, turn in enumerate(turn_numbers)
    ]
    df = (
        make_df(spark, TURN_SCHEMA, turns)
        .selectExpr("*", "1 AS slice", "2 AS section")
        .repartition(3)
    )
    unsplit_df = format_conversations(df, tokenizer)
    assert unsplit_df.count() == len(numbering)

    concatenated = defaultdict(lambda: ([], []))
    with override_group_limit(spark, 24):
        parts_df = format_conversations(df, tokenizer, max_turns=2).orderBy(
            "section", "part"
        )
        digests = rows(round_trip_digests(df, tokenizer, max_turns=2))
    for conv_id, _, _, ids, mask in rows(parts_df):
        concatenated[conv_id][0].extend(ids)
        concatenated[conv_id][1].extend(mask)
    assert parts_df.filter("section > 0").count() > 4
    assert concatenated == {
        conv_id: (ids, mask) for conv_id, _, _, ids, mask in rows(unsplit_df)
    }
    assert_same_rows(digests, rows(round_trip_digests(df, tokenizer)))
    assert_same_rows([row[:5] for row in digests], reference_digests(turns))


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        read_back(
            format_conversations(make_df(spark, TURN_SCHEMA, []), tokenizer), tokenizer
        )
        == []
    )
    assert rows(round_trip_digests(make_df(spark, TURN_SCHEMA, []), tokenizer)) == []
