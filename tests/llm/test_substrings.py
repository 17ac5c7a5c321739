from __future__ import annotations

import random

import pytest

from porchlight.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    create_df,
    build_corpus,
    generate_words,
    text_of,
)


@pytest.mark.parametrize("window", [1, 7, 20])
def test_passage_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    source_words = generate_words(rng, 300)

    def generate_text_with_excerpts() -> str:
        words = []
        for _ in range(3):
            start = rng.randrange(250)
            words += (
                generate_words(rng, rng.randrange(13))
                + source_words[start : start + window + rng.choice([-1, 0, 1, 15])]
            )
        return "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)

    repetitive_texts = [
        "a " * 70,
        "a b c " * 30,
        *(" ".join(rng.choices("ab", [9, 1], k=90)) for _ in range(20)),
    ]
    texts = build_corpus(
        rng,
        [
            *(generate_text_with_excerpts() for _ in range(120)),
            *repetitive_texts,
            *repetitive_texts[:2],
        ],
    )
    actual = collect_by_id(
        remove_repeated_passages(
            create_documents_df(spark, texts), window, chunk_bytes=9000
        )
    )

    assert {doc_id: brute_force.words(row.text) for doc_id, row in actual.items()} == (
        brute_force.remove_repeated_ngrams(texts, window)
    )
    for doc_id, row in actual.items():
        assert row.n_words == len(brute_force.words(texts[doc_id]))
        assert row.n_removed == sum(end - start for start, end in row.repeats)
        assert row.n_removed or row.text == texts[doc_id]


def test_duplicate_id_tie_break_is_independent_of_chunk_size(spark):
    passage = text_of(random.Random(1), 30)
    rows = [(7, f"opening{i} {passage}") for i in range(60)] * 2
    docs = create_df(spark, [*rows, (8, passage)], "doc_id long, text string")
    large_chunk_rows, small_chunk_rows = (
        sorted(remove_repeated_passages(docs, chunk_bytes=size).collect())
        for size in (10**6, 2000)
    )
    assert large_chunk_rows == small_chunk_rows
    assert [row.doc_id for row in small_chunk_rows if passage in row.text] == [7]
    assert sum(row.text.startswith("opening") for row in small_chunk_rows) == 60


def test_removes_duplicate_as_one_maximal_span_and_preserves_formatting(spark):
    passage = " ".join(f"w{i}" for i in range(53))
    texts = {1: f"first {passage}", 2: f"Title\n\n{passage}\n  and\tmore"}
    actual = collect_by_id(remove_repeated_passages(create_documents_df(spark, texts)))
    assert (actual[1].text, actual[1].repeats) == (texts[1], [])
    assert (actual[2].text, actual[2].repeats) == ("Title\n\nand\tmore", [(1, 54)])
