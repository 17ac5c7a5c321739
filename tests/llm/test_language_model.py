from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from porchlight.llm import arrays, vectors
from porchlight.llm.language_model import LanguageModel, TextBatch
from porchlight.llm.maxent import BIGRAM, FEATURES, MaxEnt, Tokens
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    create_df,
    build_corpus,
    generate_words,
)


def generate_sentences(rng):
    """Generate word triples in which the first word determines the third, which only a skip-gram feature captures."""
    trigger_ids = rng.choices(range(12), k=40)
    return " ".join(
        f"If{trigger_id} {filler} then{trigger_id}"
        for trigger_id, filler in zip(trigger_ids, generate_words(rng, 40))
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return build_corpus(rng, (generate_sentences(rng) for _ in range(400)))


@pytest.fixture(scope="module")
def training(spark, corpus):
    return create_documents_df(spark, dict(list(corpus.items())[40:]))


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.train(training, hash_bits=16)


def test_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, corpus, model
):
    actual = collect_by_id(
        model.score(create_documents_df(spark, corpus), chunk_bytes=20_000)
    )
    doc_ids = list(corpus)
    for doc_id, expected in brute_force.unigram_scores(corpus, doc_ids[40:]).items():
        row = actual[doc_id]
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected)
        assert -np.inf < row.score < 0
    assert all(
        actual[doc_id].score > 0.85 * actual[doc_id].base_score
        for doc_id in doc_ids[:40]
    )


def test_model_learns_skip_gram_dependency(spark, model):
    texts = {
        shift: " ".join(f"if{n} unseen then{(n + shift) % 12}" for n in range(12))
        for shift in (0, 1)
    }
    actual = collect_by_id(model.score(create_documents_df(spark, texts)))
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[0].score > actual[1].score + 5


def test_training_is_independent_of_partitioning(training):
    train_params = {"hash_bits": 12, "updates": 2, "vocabulary_size": 130}
    first, second = (
        LanguageModel.train(training.repartition(n), **train_params).maxent
        for n in (1, 5)
    )
    assert first.mass.shape == (5, 5, 5)
    assert np.allclose(first.weights, second.weights, atol=1e-3)


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    maxent = MaxEnt(
        rng.integers(1, 9, (10, 10, 10)), rng.normal(size=(256, 10)).astype(np.float32)
    )
    cells = np.array([[5, 900, 77, cell] for cell in range(1000)]).ravel()
    probabilities = maxent.probabilities(
        Tokens(
            cells.astype(np.uint64), cells, arrays.lengths_to_offsets(np.full(1000, 4))
        )
    )
    assert probabilities[3::4].sum() == pytest.approx(1, abs=1e-5)


def test_scores_match_per_token_softmax_reference(spark, corpus, model):
    def tokenize(text):
        return TextBatch.of(pa.array([text], pa.string())).tokens(branching_factor)

    branching_factor = len(model.maxent.mass)
    weights = model.maxent.weights.astype(float)
    train_texts = map(brute_force.lower_ascii, list(corpus.values())[40:])
    counts = Counter(
        word for text in train_texts for word in [*brute_force.words(text), ""]
    )
    vocabulary = sorted(counts, reverse=True)
    mass = np.ones(branching_factor**3)
    np.add.at(
        mass,
        tokenize(" ".join(vocabulary)).cells,
        [counts[word] + 1 for word in vocabulary],
    )

    def compute_reference_score(text):
        tokens, score = tokenize(text), 0
        factors = list(model.maxent.factors(tokens))
        for position, word in enumerate(
            [*brute_force.words(brute_force.lower_ascii(text)), ""]
        ):
            subtree_mass = mass.reshape(
                branching_factor, branching_factor, branching_factor
            )
            for (rows, _, _), outcome in zip(
                factors, np.unravel_index(tokens.cells[position], subtree_mass.shape)
            ):
                unnormalized = [
                    subtree_mass[k].sum()
                    * math.exp(sum(weights[row[position], k] for row in rows))
                    for k in range(branching_factor)
                ]
                score, subtree_mass = (
                    score + math.log10(unnormalized[outcome] / sum(unnormalized)),
                    subtree_mass[outcome],
                )
            score += math.log10((counts[word] + 1) / subtree_mass)
        return score

    texts = dict(list(corpus.items())[35:45]) | {1: None, 2: "Unseen if3 words"}
    actual = {
        doc_id: row.score
        for doc_id, row in collect_by_id(
            model.score(create_documents_df(spark, texts))
        ).items()
    }
    assert actual == pytest.approx(
        {doc_id: compute_reference_score(text) for doc_id, text in texts.items()},
        rel=1e-5,
    )


def test_rare_words_with_same_shape_share_class_features_but_not_bigram_features():
    maxent = MaxEnt.untrained(np.ones((4, 4, 4)), hash_bits=20)
    rows, _, _ = next(
        maxent.factors(
            TextBatch.of(pa.array(["unbending next", "unyielding next"])).tokens(4)
        )
    )
    differs = {
        feature: bool(active_rows[1] != active_rows[4])
        for feature, active_rows in zip(FEATURES[0], rows)
    }
    assert differs[BIGRAM] and not any(
        differs[feature] for feature in differs if feature.of_classes
    )


def test_tree_sum_aggregates_many_vectors(spark):
    blocks = [(0, np.full(3, i, np.float32).tobytes()) for i in range(600)]
    assert (
        vectors.tree_sum(
            create_df(spark, blocks, vectors.BLOCK_SCHEMA), 600, 3
        ).tolist()
        == [sum(range(600))] * 3
    )


def test_save_and_load_preserves_scores(spark, corpus, model, tmp_path):
    model.save(spark, str(tmp_path))
    docs = create_documents_df(spark, corpus)
    assert collect_by_id(
        LanguageModel.load(spark, str(tmp_path)).score(docs)
    ) == collect_by_id(model.score(docs))
