from __future__ import annotations

import random
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from porchlight.llm import arrays
from porchlight.llm.crf import forward_backward
from porchlight.llm.language_id import LanguageIdentifier
from porchlight.llm.words import Words
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    create_df,
    text_of,
)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1], k=240)
    texts = [
        f"{text_of(rng, 50, lang)} ok {text_of(rng, 50, lang)}" for lang in languages
    ]
    rows = [
        *zip(range(240), texts, languages),
        (900, None, "north"),
        (901, "unlabelled", None),
    ]
    return LanguageIdentifier.train(
        create_df(spark, rows, "doc_id long, text string, lang string"),
        docs_per_language=60,
    )


def test_predicts_language_of_held_out_texts(spark, identifier):
    rng = random.Random(2)
    languages = rng.choices(list(SYLLABLES), k=150)
    texts = {
        doc_id: text_of(rng, rng.randint(2, 30), lang).title()
        for doc_id, lang in enumerate(languages)
    }
    actual = collect_by_id(identifier.identify(create_documents_df(spark, texts)))
    assert [actual[doc_id].lang_pred for doc_id in texts] == languages
    assert all(0.5 < row.score <= 1 for row in actual.values())


def test_detects_language_switches_and_labels_shared_word_from_context(
    spark, identifier
):
    rng = random.Random(3)
    parts = [
        f"{text_of(rng, 10, lang)} ok {text_of(rng, 9, lang)}"
        for lang in ("south", "east", "south", "north")
    ]
    row = identifier.identify(create_documents_df(spark, {1: " ".join(parts)})).first()
    assert row.segments == [
        ("south", 0, 20),
        ("east", 20, 40),
        ("south", 40, 60),
        ("north", 60, 80),
    ]
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.5, abs=0.03))


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    texts = dict(enumerate([None, "", "12 + 34 = 46 €😀", "日本語", "µ"]))
    actual = collect_by_id(identifier.identify(create_documents_df(spark, texts)))
    assert [
        (actual[doc_id].lang_pred, actual[doc_id].score, actual[doc_id].segments)
        for doc_id in range(3)
    ] == [("und", 0, [])] * 3
    assert actual[3].lang_pred in SYLLABLES
    assert (actual[4].lang_pred, actual[4].score) == ("north", pytest.approx(1 / 3))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(4)
    offsets = np.array([0, 3, 3, 8, 9])
    potentials = rng.random((3, 9))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 9))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        weights = [
            potentials[path, positions].prod()
            * np.exp(transitions[path[:-1], path[1:]].sum())
            for path in paths
        ]
        for path, probability in zip(paths, weights / np.sum(weights)):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_transition_counts = forward_backward(
        potentials, offsets, transitions
    )
    assert np.allclose(actual_marginals, marginals)
    assert np.allclose(actual_transition_counts, transition_counts)


def label_scores(crf, word: bytes) -> np.ndarray:
    """Return a word's emission score per label by enumerating its features and summing their weights."""
    word_hash = int(Words.normalized(pa.array([word])).hashes[0])
    lexicon = dict(
        zip(crf.lexicon.words.tolist(), crf.lexicon.label_sets.view(np.uint64).tolist())
    )
    affixes = [
        int.from_bytes(affix, "little")
        for size in (1, 2, 3, 4)
        for affix in (word[:size], word[-size:])
    ]
    features = list(enumerate([word_hash, lexicon.get(word_hash, 0), *affixes]))
    features += [
        (len(features), int.from_bytes(word[i : i + 3], "little"))
        for i in range(len(word) - 2)
    ]
    feature_types, values = np.array(features, np.uint64).T
    return crf.weights[
        :,
        arrays.mix(values * arrays.GOLDEN_RATIO_64 + feature_types)
        % crf.weights.shape[1],
    ].sum(axis=1, dtype=float)


def test_predictions_and_segments_match_brute_force(spark, identifier):
    rng = random.Random(5)
    crf = identifier.crf
    languages = identifier.languages
    lang_sequences = (rng.choices(languages, k=rng.randint(1, 6)) for _ in range(80))
    texts = {
        doc_id: " ".join(text_of(rng, 1, lang) for lang in sequence)
        for doc_id, sequence in enumerate(lang_sequences)
    }
    actual = collect_by_id(identifier.identify(create_documents_df(spark, texts)))
    assert any(len(row.segments) > 1 for row in actual.values())

    for doc_id, text in texts.items():
        scores = np.array([label_scores(crf, word) for word in text.encode().split()])
        paths = np.array(list(product(range(len(languages)), repeat=len(scores))))
        emission_scores = scores[np.arange(len(scores)), paths]
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(emission_scores.sum(axis=1) + transition_scores.sum(axis=1))
        marginals = (
            np.array([weights @ (paths == label) for label in range(len(languages))])
            / weights.sum()
        )
        mean_marginals, labels = marginals.mean(axis=1), marginals.argmax(axis=0)
        runs = [list(run) for _, run in groupby(range(len(labels)), labels.__getitem__)]
        assert actual[doc_id].score == pytest.approx(mean_marginals.max(), abs=1e-4)
        assert mean_marginals[
            languages.index(actual[doc_id].lang_pred)
        ] == pytest.approx(mean_marginals.max(), abs=1e-4)
        assert actual[doc_id].segments == [
            (languages[labels[run[0]]], run[0], run[-1] + 1) for run in runs
        ]


def test_save_and_load_preserves_predictions(spark, identifier, tmp_path):
    docs = create_documents_df(
        spark,
        {
            doc_id: text_of(random.Random(4), 5, lang)
            for doc_id, lang in enumerate(SYLLABLES)
        },
    )
    for name, model in {
        "trained": identifier,
        "untaught": LanguageIdentifier((), None),
    }.items():
        model.save(spark, model_dir := str(tmp_path / name))
        assert collect_by_id(
            LanguageIdentifier.load(spark, model_dir).identify(docs)
        ) == collect_by_id(model.identify(docs))
