from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from porchlight.errors import ConfigurationError
from porchlight.llm import exchange, seed_join
from porchlight.llm.decontamination import find_overlaps, mark_contaminated
from porchlight.llm.seeds import OverlapRule
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    create_df,
    build_corpus,
    generate_words,
    substitute_words,
    text_of,
)
from tests.support import recorded_stages, collect_sorted_rows

BENCHMARK_WORDS = [f"word{i}" for i in range(13)]


def create_benchmark_df(spark, items):
    return create_df(spark, enumerate(items), "item_id long, text string")


@pytest.mark.parametrize(
    ("block_windows", "sieve_cells"),
    [(1000, 2**22), (1, 1)],
    ids=["one block", "a full sieve and shared bits"],
)
def test_overlaps_match_brute_force(spark, monkeypatch, block_windows, sieve_cells):
    monkeypatch.setattr(seed_join, "MAX_SIEVE_CELLS", sieve_cells)
    rng = random.Random(1)
    items = [generate_words(rng, size) for size in (2, 5, 7, 8, 12, 13, 14, 30, 30)] + [
        ["la"] * 20,
        ["lone"],
    ]
    items += [items[7][:16] + generate_words(rng, 9) for _ in range(4)] + [items[8]]

    def generate_leak():
        item = rng.choice(items)
        excerpt = substitute_words(
            rng, item, min(rng.choice([0, 0, 1, 2, 4]), len(item))
        )[rng.choice([0, 0, 1, 6]) :]
        return " ".join(
            generate_words(rng, rng.choice([0, 5]))
            + excerpt
            + generate_words(rng, rng.choice([0, 5]))
        )

    adjacent = [f"{generate_leak()} {generate_leak()}" for _ in range(80)]
    separated = [
        f"{text_of(rng, gap)} {generate_leak()} {text_of(rng, gap)} {generate_leak()}"
        for gap in range(10, 40)
    ]
    texts = build_corpus(rng, adjacent + separated)
    item_texts = [*map(" ".join, items), None, ""]
    actual = find_overlaps(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, item_texts),
        block_windows=block_windows,
    )
    expected = brute_force.overlaps(texts, dict(enumerate(item_texts)))
    assert len(expected) > 80 and collect_sorted_rows(actual) == expected


def test_tolerates_any_two_substitutions_but_not_three(spark):
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "x" if pos in positions else word
            for pos, word in enumerate(BENCHMARK_WORDS)
        )
        for positions in cases
    ]
    marked = mark_contaminated(
        create_documents_df(spark, dict(enumerate(texts))),
        create_benchmark_df(spark, [" ".join(BENCHMARK_WORDS)]),
    )
    assert {
        doc_id for doc_id, row in collect_by_id(marked).items() if row.contaminated
    } == set(range(78))


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    item = "Où est " + " ".join(BENCHMARK_WORDS[:8])
    texts = {
        1: "«OÙ» — EST:\n" + ", ".join(BENCHMARK_WORDS[:8]).upper(),
        2: "où est " + " ".join(BENCHMARK_WORDS[:6]),
        3: " ".join(BENCHMARK_WORDS[6:]),
    }
    docs = create_documents_df(spark, texts).coalesce(1)
    items = create_benchmark_df(spark, [None, item, item])
    rows = collect_by_id(mark_contaminated(docs, items))
    actual = {
        doc_id: (row.contaminated, row.n_overlaps, row.overlap_words, row.item_id)
        for doc_id, row in rows.items()
    }
    assert actual == {
        1: (True, 1, 10, 1),
        2: (False, 0, 0, None),
        3: (False, 0, 0, None),
    }


def test_detects_short_items_and_scripts_without_spaces(spark):
    question = "小明有五个苹果，他吃了两个。请问他还剩下几个苹果？"
    texts = {
        1: 'She asked: "who wrote the novel MOBY DICK", and left.',
        2: f"今天的作业是{question.replace('，', '、').replace('五', '六')}答案在下一页",
        3: "Who wrote the novel Emma? 小明有五个朋友。",
        4: "答え：東京タワー。",
    }
    items = create_benchmark_df(
        spark, ["Who wrote the novel Moby Dick?", question, "東京タワー"]
    )
    overlaps = find_overlaps(create_documents_df(spark, texts), items)
    assert collect_sorted_rows(
        overlaps, "doc_id", "item_id", "start_word", "end_word"
    ) == [(1, 0, 2, 8), (2, 1, 6, 28), (4, 2, 2, 7)]


def test_shared_template_yields_one_row_per_document(spark):
    def create_templated_df(id_col):
        unique_words = (
            xxhash64(lit(id_col), "id", lit(pos)) % 10**9 for pos in range(8)
        )
        text = concat_ws(
            " ", lit(" ".join([*BENCHMARK_WORDS, "and", "so", "on"])), *unique_words
        )
        return spark.range(10_000).select(col("id").alias(id_col), text.alias("text"))

    with recorded_stages(spark) as stages:
        overlaps = find_overlaps(
            create_templated_df("doc_id"), create_templated_df("item_id")
        )
        assert collect_sorted_rows(overlaps.groupBy(*overlaps.columns[1:]).count()) == [
            (0, 0, 18, 0, 10_000, 10_000)
        ]
    assert sum(stage.bytes_shuffled for stage in stages) < 10_000 * 10_000


def test_hot_benchmark_item_does_not_cause_skew(spark, monkeypatch):
    rng = random.Random(2)
    per_group_pair = exchange.per_group_pair
    group_sizes = []
    items = [text_of(rng, 20) for _ in range(1000)]
    docs = spark.range(5000).select(
        col("id").alias("doc_id"), lit(items[7]).alias("text")
    )

    def record_group_sizes(left, left_by, right, right_by, *args):
        if right_by == "desk":
            group_sizes.extend(
                size for _, size in right.groupBy("desk").count().collect()
            )
        return per_group_pair(left, left_by, right, right_by, *args)

    monkeypatch.setattr(exchange, "per_group_pair", record_group_sizes)
    overlaps = find_overlaps(
        docs, create_benchmark_df(spark, items), block_windows=5000
    )
    assert overlaps.groupBy("item_id", "start_word", "end_word").count().collect() == [
        (7, 0, 20, 5000)
    ]
    assert sum(group_sizes) == 5000 and max(group_sizes) < 200


@pytest.mark.parametrize(
    "texts",
    [{}, {1: None, 2: "", None: "nothing that an item has"}],
    ids=["empty", "no hits"],
)
def test_returns_no_overlaps_for_empty_or_unmatched_input(spark, texts):
    assert find_overlaps(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [" ".join(BENCHMARK_WORDS)]),
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ConfigurationError, match="would miss"):
        OverlapRule(masks=("######",))
