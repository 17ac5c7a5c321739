from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from porchlight.llm.bin_slack import PackingPlan, solve_subset_sum
from porchlight.llm.packing import PackingRule, pack, build_sequences
from porchlight.llm.queries import get_tokenizer_path
from porchlight.llm.tokenizing import ByteLevelTokenizer
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, create_df, build_corpus, text_of
from tests.support import collect_sorted_rows


@cache
def tokenizer():
    return ByteLevelTokenizer.load(
        get_tokenizer_path("word_bpe_49k.json"), plain_specials=False
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    combinations = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    subset = solve_subset_sum(length_counts, capacity)
    assert subset <= Counter(length_counts)
    assert sum(subset.elements()) == max(
        total for total in map(sum, combinations) if total <= capacity
    )


def test_plan_fills_sequences_where_greedy_packing_leaves_slack():
    plan = PackingPlan.of({5: 1, 4: 2, 3: 1, 2: 2}, capacity=10, max_slack=10)
    runs = sorted(zip(plan.position, plan.length, plan.pieces))
    assert runs == [(0, 5, 1), (5, 3, 1), (8, 2, 1), (10, 4, 2), (18, 2, 1)]


def test_plan_for_trillion_pieces_is_compact_with_little_padding():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = PackingPlan.of(histogram, capacity=2048, max_slack=8)
    lengths, counts = np.array(list(histogram.items())).T
    assert len(plan.length) < 4 * 2048
    assert plan.positions(lengths, counts - 1).max() < 1.001 * (lengths * counts).sum()


@pytest.mark.parametrize("max_slack", [0, 64])
def test_packing_preserves_document_tokens_and_respects_max_slack(spark, max_slack):
    rng = random.Random(2)
    sizes = [*(rng.randrange(40) for _ in range(200)), 20_000]
    # A third of the documents have the same length, which is too long for two to fit in one sequence.
    texts = build_corpus(
        rng,
        [
            *(text_of(rng, size) for size in sizes),
            *["a " * 40] * 150,
            "a " * 63,
            "a " * 127,
        ],
    )
    rule = PackingRule(end_id=2, capacity=64, max_slack=max_slack)
    pieces = pack(
        create_documents_df(spark, texts), tokenizer(), rule, chunk_tokens=9000
    ).collect()

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(unpack_token_ids(piece)),
        )
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece)
    assert tokens_by_doc == {
        doc_id: brute_force.packed_ids(text) for doc_id, text in texts.items()
    }
    sequence_lengths = brute_force.sequence_lengths(pieces)
    assert max(sequence_lengths) == 64 and min(sequence_lengths[:-1]) >= 64 - max_slack
    if max_slack == 64:
        assert len(pieces) == sum(
            -(-len(token_ids) // 64) for token_ids in tokens_by_doc.values()
        )
    assert sorted(pieces) == sorted(
        pack(
            create_documents_df(spark, texts).repartition(3), tokenizer(), rule
        ).collect()
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces_df = pack(
        create_documents_df(spark, {1: "a " * 6, 2: "a " * 3}),
        tokenizer(),
        PackingRule(2, capacity=8, max_slack=8),
    )
    token_id, _ = brute_force.packed_ids("a")
    assert [
        (unpack_token_ids(row), row.doc_ids, row.offsets)
        for row in sorted(build_sequences(pieces_df, 8, pad_id=0).collect())
    ] == [
        ([token_id] * 6 + [2, 0], [1], [0]),
        ([token_id] * 3 + [2], [2], [0]),
    ]


def test_pack_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = create_df(
        spark,
        [(1, "a b"), (1, "a b"), (None, "a"), (2, None)],
        "doc_id long, text string",
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("draw", "chunk", "ids", "length", "offset")}
    )
    pieces_df = pack(docs, tokenizer(), PackingRule(end_id=70_000))
    assert collect_sorted_rows(pieces_df, "doc_id", "length", "sequence_id") == [
        (None, 2, 0),
        (1, 3, 0),
        (1, 3, 0),
        (2, 1, 0),
    ]
    assert {unpack_token_ids(piece)[-1] for piece in pieces_df.collect()} == {70_000}
    assert pack(docs.limit(0), tokenizer(), PackingRule(end_id=2)).collect() == []
