from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, lit

from porchlight.errors import ConfigurationError
from porchlight.llm import arrays
from porchlight.llm.incidence import IncidenceMatrix, merge_components
from porchlight.llm.jaccard import cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    build_corpus,
    generate_words,
    substitute_words,
)
from tests.support import recorded_stages, collect_sorted_rows


def generate_mixed_corpus(seed):
    rng = random.Random(seed)
    base = generate_words(rng, 150)
    boilerplate = generate_words(rng, 60)
    sliding_source = generate_words(rng, 400)
    numbered_words = [f"w{i}" for i in range(23)]
    templates = [(generate_words(rng, 60), size) for size in (1, 8, 40, 9, 41)]
    word_lists = [
        *(substitute_words(rng, base, rng.randrange(6)) for _ in range(120)),
        *(boilerplate + generate_words(rng, rng.randrange(30)) for _ in range(60)),
        *(sliding_source[start : start + 100] for start in range(0, 300, 7)),
        *(generate_words(rng, 40) for _ in range(20)),
        # Depending on suffix length, these match each other, only the unmodified template, or nothing.
        *(
            template + [f"own{size}.{copy}.{n}" for n in range(size)]
            for template, size in templates
            for copy in range(4)
        ),
        *(template for template, _ in templates[:3]),
        # With 4-word shingles, the first two of these have a Jaccard similarity of exactly 0.85.
        *(numbered_words[:size] for size in (23, 20, 16)),
    ]
    return build_corpus(
        rng, [*map(" ".join, word_lists), "A b", "a\tB", "a b c", "É", "é", "", " "]
    )


@pytest.mark.parametrize(("width", "similarity"), [(4, "0.85"), (2, "0.5")])
def test_clusters_and_link_counts_match_brute_force(spark, width, similarity):
    texts = generate_mixed_corpus(width)
    actual = collect_by_id(
        cluster_near_duplicates(
            create_documents_df(spark, texts),
            width,
            float(similarity),
            30_000,
            block_rows=16,
        )
    )

    expected = brute_force.jaccard_components(texts, width, similarity)
    assert {
        doc_id: (row.n_shingles, row.component_id, row.n_links)
        for doc_id, row in actual.items()
    } == expected


def test_disabling_link_counts_does_not_change_clusters(spark):
    texts = generate_mixed_corpus(3)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), 4, 0.85, block_rows=1, count_links=False
    )
    expected = brute_force.jaccard_components(texts, 4, "0.85")
    assert {doc_id: row[2:] for doc_id, row in collect_by_id(clusters_df).items()} == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }


def test_templated_pages_avoid_pairwise_comparison(spark):
    template = " ".join(generate_words(random.Random(5), 80))
    pages_df = (
        spark.range(20_000)
        .select("id", concat_ws(" ", lit(template), "id"))
        .toDF("doc_id", "text")
    )
    with recorded_stages(spark) as stages:
        cluster_counts = (
            cluster_near_duplicates(pages_df)
            .groupBy("component_id", "n_links")
            .count()
            .collect()
        )
    assert cluster_counts == [(0, 19_999, 20_000)]
    assert sum(stage.bytes_shuffled for stage in stages) < 20_000 * len(template)


def test_shuffle_size_is_bounded_for_two_clusters_in_one_panel(spark):
    # The clusters differ in a ninth of their words: similar enough to share a panel, but below the match threshold.
    rng = random.Random(7)
    base_words = [f"w{i}" for i in range(450)]
    bases = base_words, base_words[:400] + [f"v{i}" for i in range(50)]
    texts = {
        doc_id: " ".join(substitute_words(rng, bases[doc_id % 2], 2)).replace(
            "other", f"{doc_id}."
        )
        for doc_id in range(6000)
    }
    with recorded_stages(spark) as stages:
        clusters_df = cluster_near_duplicates(
            create_documents_df(spark, texts), 4, 0.85, block_rows=16, count_links=False
        )
        assert collect_sorted_rows(clusters_df.groupBy("component_id").count()) == [
            (0, 3000),
            (1, 3000),
        ]
    # Comparing all pairs in one cluster would replicate each of its rows to 48 tiles.
    assert sum(stage.bytes_shuffled for stage in stages) < 4 * 8 * len(
        base_words
    ) * len(texts)


def test_single_bridge_edge_merges_two_large_clusters(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(230)]
    near_duplicates = [
        substitute_words(rng, words[start : start + 200], 1)
        for start in (0, 24)
        for _ in range(250)
    ]
    texts = build_corpus(
        rng, map(" ".join, [*near_duplicates, words[5:205], words[19:219]])
    )
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), 4, 0.85, block_rows=2, count_links=False
    )
    expected = {
        doc_id: row[1]
        for doc_id, row in brute_force.jaccard_components(texts, 4, "0.85").items()
    }
    assert max(Counter(expected.values()).values()) == 502
    assert dict(collect_sorted_rows(clusters_df, "doc_id", "component_id")) == expected


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(1)
    dense = rng.random((150, 400)) < rng.choice([0.01, 0.05, 0.6], 400)
    matrix = IncidenceMatrix(
        np.nonzero(dense)[1], arrays.lengths_to_offsets(dense.sum(axis=1))
    )
    left = np.arange(0, 100)
    right = np.arange(60, 150)
    assert (
        np.vstack(list(matrix.overlaps(np.split(left, 2), right)))
        == dense[left] * 1 @ dense[right].T
    ).all()
    assert next(matrix.overlaps([left], right[:0])).shape == (100, 0)


def test_merge_components_labels_permuted_chain_with_min_row_index():
    chain = np.random.default_rng(2).permutation(500) + 1
    partial_components = merge_components(np.arange(501), chain[:250], chain[1:251])
    assert (
        merge_components(partial_components, chain[250:-1], chain[251:]).tolist()
        == [0] + [1] * 500
    )


def test_tile_spanning_multiple_batches_matches_brute_force(spark):
    rng = random.Random(6)
    base = generate_words(rng, 24)
    texts = {
        doc_id: " ".join(substitute_words(rng, base, rng.randint(1, 3)))
        for doc_id in range(1500)
    }
    actual = collect_by_id(
        cluster_near_duplicates(
            create_documents_df(spark, texts), 2, 0.7, block_rows=2000
        )
    )
    expected = brute_force.jaccard_components(texts, 2, "0.7")
    assert {
        doc_id: (row.n_shingles, row.component_id, row.n_links)
        for doc_id, row in actual.items()
    } == expected


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ConfigurationError):
        cluster_near_duplicates(create_documents_df(spark, {}), similarity=0)
