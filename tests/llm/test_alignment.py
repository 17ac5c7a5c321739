from __future__ import annotations

import random
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.errors import ConfigurationError
from porchlight.llm.alignment import align, link_counts, with_link_support
from porchlight.llm.diagonals import find_common_boundaries
from porchlight.llm.queries import get_tokenizer_path
from porchlight.llm.tokenizing import ByteLevelTokenizer, SentencePieceTokenizer
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    create_df,
    build_corpus,
    text_of,
)

FRAGMENTS = [
    *" \n\r\t\xa0   　\x85\x1c\x7f.,;'saZ1Σİé́▁日😀",
    "  ",
    "...",
    "the",
    "'ll",
]
FRAGMENTS += ["<|endoftext|>", "<s>", "<0x41>"]


@cache
def loaded():
    return (
        ByteLevelTokenizer.load(get_tokenizer_path("byte_bpe_50k.json")),
        SentencePieceTokenizer.load(get_tokenizer_path("piece_bpe_32k.model")),
        ByteLevelTokenizer.load(
            get_tokenizer_path("word_bpe_49k.json"), plain_specials=False
        ),
    )


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5)
)
def test_segmented_encoding_matches_whole_text_encoding(texts):
    for tokenizer in loaded():
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == list(
            tokenizer.encode_whole(texts)
        )


def test_segmented_encoding_matches_for_low_code_points_with_small_cache():
    texts = [
        f"{letter}ab a{letter}b ab{letter}. {letter * 3}"
        for letter in map(chr, range(0x500))
    ]
    for tokenizer in loaded():
        small_cache_tokenizer = replace(tokenizer, memory_segments=100)
        for batch in (texts[:700], texts[500:]):
            assert small_cache_tokenizer.encode(pa.array(batch)).to_pylist() == list(
                tokenizer.encode_whole(batch)
            )


def test_rejects_tokenizer_that_cannot_encode_segments_independently(tmp_path):
    modified = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    modified.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=True)
    modified.save(str(tmp_path / "changed.json"))
    with pytest.raises(ConfigurationError):
        ByteLevelTokenizer.load(str(tmp_path / "changed.json"))


@pytest.mark.parametrize("disagreement", [0, 0.002, 0.3, 0.95])
def test_find_common_boundaries_returns_exactly_the_shared_end_offsets(disagreement):
    rng = np.random.default_rng(1)
    side = np.where(rng.random(20_000) < disagreement, rng.integers(1, 3, 20_000), 0)
    side[[7000, -1]] = 0
    a_ends = np.flatnonzero(side != 1)
    b_ends = np.flatnonzero(side != 2)
    range_bounds = (
        np.array([0, np.searchsorted(ends, 7000) + 1, len(ends)])
        for ends in (a_ends, b_ends)
    )
    a_indices, b_indices = find_common_boundaries(a_ends, b_ends, *range_bounds)
    assert (
        a_ends[a_indices].tolist()
        == b_ends[b_indices].tolist()
        == np.flatnonzero(side == 0).tolist()
    )


def test_groups_and_link_support_match_brute_force(spark):
    rng = random.Random(2)
    prose = [
        text_of(rng, rng.randrange(300), language)
        for language in ("north", "south", "east")
        for _ in range(20)
    ]
    mixed = ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(80)]
    texts = build_corpus(
        rng,
        [
            *prose,
            *mixed,
            "the cat sat on the mat " * 2000,
            "a ▁ cannot be spelled",
            " ",
            "a",
            "a",
        ],
    )
    aligned = align(create_documents_df(spark, texts), *loaded()[:2])
    actual = collect_by_id(with_link_support(aligned, link_counts(aligned)))

    def extract_groups(row):
        return [
            (row.a_ids[a_start:a_end], row.b_ids[b_start:b_end])
            for a_start, a_end, b_start, b_end in zip(
                row.a_cuts, row.a_cuts[1:], row.b_cuts, row.b_cuts[1:]
            )
        ]

    expected = brute_force.alignments(texts)
    assert 10 < sum(not groups for groups, _, _ in expected.values()) < 40
    assert {
        doc_id: (extract_groups(row), row.n_best, row.count_sum)
        for doc_id, row in actual.items()
    } == expected


def test_unseen_links_have_zero_support(spark):
    counts = create_df(
        spark, [(1, 2, 5), (3, 2, 5), (4, 2, 1)], "a_id int, b_id int, count long"
    )
    df = create_df(
        spark,
        [([1 << 32 | 2, 3 << 32 | 2, 4 << 32 | 2, 9, None],), (None,), ([],)],
        "links array<long>",
    )
    assert [row[1:] for row in with_link_support(df.coalesce(1), counts).collect()] == [
        (2, 11),
        (0, 0),
        (0, 0),
    ]
