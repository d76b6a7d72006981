"""Test the BPE transducer against tiktoken and the stream decoder against Python's UTF-8 codec."""

import os
import random
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nightfare.llm.bpe import DEFAULT_RANKS_FILE, SPLIT_PATTERN, TextEncoder, read_ranks
from nightfare.llm.corpus import read_table
from nightfare.llm.queries import token_digests
from nightfare.llm.transducer import Transducer
from nightfare.llm.utf8 import StreamDecoder
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\u2028\u3000\ufeff"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*WHITESPACE_CHARS, *"'=-.a0é日😀", "'ll", "the", "ing"]
)


def reference_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=[DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    return TextEncoder(ranks), reference_encoding(ranks)


@settings(deadline=None, max_examples=400)
@given(st.text() | st.lists(EDGE_CASE_FRAGMENTS, max_size=60).map("".join))
def test_encode_matches_tiktoken_for_arbitrary_text(encoders, text):
    encoder, reference = encoders
    assert encoder.encode([text]).to_pylist() == [reference.encode_ordinary(text)]


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_match_tiktoken_across_table_resets(seed):
    rng = random.Random(seed)
    ranks = dict(BYTE_RANKS)
    tokens = [b"a", b"b", b"c"]
    for _ in range(25):
        tokens.append(rng.choice(tokens) + rng.choice(tokens[:8]))
        ranks.setdefault(tokens[-1], len(ranks))
    text = "".join(rng.choices("abc", k=2000))
    actual = Transducer(ranks, max_arcs=30).encode(text.encode())
    assert actual == reference_encoding(ranks).encode_ordinary(text)


def test_batch_encoding_matches_sequential_encoding_across_resets(tokenizer):
    rng = random.Random(1)
    inputs = [rng.randbytes(rng.choice([0, 1, 3, 7, 70])) for _ in range(3000)]
    batch_tokens = Transducer(tokenizer.ranks, max_arcs=5000).encode_all(inputs)
    assert batch_tokens.to_pylist() == list(
        map(Transducer(tokenizer.ranks).encode, inputs)
    )


def test_encode_matches_tiktoken_for_every_code_point(tokenizer):
    encoder = TextEncoder(tokenizer.ranks)
    reference = reference_encoding(tokenizer.ranks)
    for plane in range(0, 0x110000, 0x10000):
        code_points = (
            cp for cp in range(plane, plane + 0x10000) if not 0xD800 <= cp < 0xE000
        )
        # The contraction is split into its own pre-token only after a letter or digit.
        text = "".join(f"{chr(cp)}'s\n" for cp in code_points)
        assert encoder.encode(
            [text]
        ).values.to_numpy().tolist() == reference.encode_ordinary(text)


def test_lookahead_stays_bounded_for_long_repetitive_input(tokenizer):
    transducer = Transducer(tokenizer.ranks)
    for pattern in (b"a", b"=", b"the", b"-", b" "):
        transducer.encode(pattern * 1000)
        lookahead = transducer.lookahead
        transducer.encode(pattern * 50_000)
        assert transducer.lookahead == lookahead < 300


@pytest.fixture(scope="module")
def fragments():
    parts = [b"\xe6\x97", b"\xa5a", "é".encode(), b"\xf0\x9f", b"\x98\x80", b"\xed\xa0"]
    ranks = BYTE_RANKS | {part: 256 + index for index, part in enumerate(parts)}
    return list(ranks), StreamDecoder(ranks)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.integers(120, 261) | st.integers(256, 261), max_size=6), max_size=6
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(fragments, chunks):
    tokens, decoder = fragments
    data = b"".join(tokens[token_id] for chunk in chunks for token_id in chunk)
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == data.decode(
        errors="replace"
    )


def test_decoder_emits_character_after_its_final_byte(fragments):
    _, decoder = fragments
    assert [decoder.feed([byte]) for byte in "a😀".encode()] == ["a", "", "", "", "😀"]


def test_token_digests_match_tiktoken(spark, sample, tokenizer):
    encode = reference_encoding(tokenizer.ranks).encode_ordinary
    expected = []
    for doc_id, text in rows(read_table(spark, sample, "documents"), "doc_id", "text"):
        ids = encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(rows(token_digests(spark, sample)), expected)


def test_round_trip_handles_edge_case_rows(spark, tokenizer):
    records = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|>\0"),
        (3, "日本😀"),
        (3, "日本😀"),
    ]
    records += [(4, generate_text(4, 100_000)), (5, "z" * 300_000)]
    df = with_clashing_columns(documents(spark, records)).selectExpr(
        "*", "0 AS token_ids"
    )
    expected = [(doc_id, text or "", *CLASHING_COLUMNS) for doc_id, text in records]
    for result in (tokenizer.decode(tokenizer.encode(df)), tokenizer.round_trip(df)):
        assert_same_rows(rows(result, "doc_id", "decoded", *CLASHING_COLUMNS), expected)
    assert rows(tokenizer.round_trip(documents(spark, []))) == []


def test_invalid_token_ids_decode_to_replacement_characters(spark, tokenizer):
    df = make_df(spark, "token_ids array<int>", [(None,), ([None, -5, 10**6, 64],)])
    assert sorted(rows(tokenizer.decode(df), "decoded")) == [
        ("",),
        ("\ufffd" * 3 + "a",),
    ]
