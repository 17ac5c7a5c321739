from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.llm import bpe
from porchlight.llm.bpe_vocabulary import Vocabulary
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, text_of

FRAGMENTS = [
    *" \n\t\xa0\u3000\x85\x1c'sa1٣!é日😀",
    "  ",
    "'re",
    "'ll",
    "the",
    "ation",
    "=" * 9,
    "<|endoftext|>",
]


@cache
def vocabulary(name="byte_bpe_50k"):
    return Vocabulary.load(brute_force.rank_file(name))


def assert_encodes_like_tiktoken(texts, leaf_bytes, name="byte_bpe_50k"):
    encoded = bpe.encode_batch(
        vocabulary(name), pa.array(texts, pa.string()), leaf_bytes
    )
    assert encoded.to_pylist() == [
        brute_force.tokenizer(name).encode_ordinary(text or "") for text in texts
    ]
    assert bpe.decode_batch(vocabulary(name), encoded).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5
    ),
    st.integers(1, 40),
)
def test_encoding_matches_tiktoken_for_any_leaf_size(texts, leaf_bytes):
    assert_encodes_like_tiktoken(texts, leaf_bytes)


def test_handles_merges_that_change_tokens_far_from_leaf_boundary():
    rng = random.Random(1)
    runs = [
        "b" + "a" * 5001,
        "x" + "-" * 3000,
        " " * 2500 + "y",
        "12" * 900,
        text_of(rng, 700).replace(" ", ""),
    ]
    assert_encodes_like_tiktoken([*runs, *EDGE_CASE_TEXTS], leaf_bytes=101)


def test_pre_tokenization_matches_tiktoken_across_unicode_blocks():
    characters = [
        chr(code_point)
        for code_point in (
            *range(0x800),
            *range(0x1E00, 0x2400),
            *range(0x3000, 0x3100),
        )
    ]
    assert_encodes_like_tiktoken(
        [f"a{char}'s {char}1\n\n{char}" for char in characters], bpe.LEAF_BYTES
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_encoding_matches_tiktoken_for_every_vocabulary_token(name):
    tokens = [
        token.decode(errors="ignore") for token in vocabulary(name).tokens.to_pylist()
    ]
    assert_encodes_like_tiktoken(tokens, bpe.LEAF_BYTES, name)


@pytest.mark.parametrize(("leaf_tokens", "levels"), [(1, 7), (3, 6), (50, 1), (100, 0)])
def test_decoding_merges_once_per_tree_level_for_any_leaf_size(
    monkeypatch, leaf_tokens, levels
):
    rng = random.Random(2)
    original_merge = bpe._joined_neighbours
    calls = []
    id_lists = [rng.choices(range(50_256), k=size) for size in (0, 1, 2, 7, 64, 100)]
    monkeypatch.setattr(
        bpe,
        "_joined_neighbours",
        lambda *args: calls.append(args) or original_merge(*args),
    )
    decoded = bpe.decode_batch(
        vocabulary(), pa.array([*id_lists, None, [*id_lists[4], -1]]), leaf_tokens
    )
    assert decoded.to_pylist() == [
        *map(brute_force.tokenizer().decode_bytes, id_lists),
        None,
        None,
    ]
    assert len(calls) == levels


def test_lists_with_unknown_ids_decode_to_null(spark):
    id_lists = [[31373, 995], [], None, [31373, 50256], [-1], [None]]
    decoded = bpe.decode(
        create_df(spark, zip(id_lists), "token_ids array<int>").coalesce(1),
        vocabulary(),
    ).collect()
    assert [row.decoded for row in decoded] == [
        b"hello world",
        b"",
        None,
        None,
        None,
        None,
    ]
