from __future__ import annotations

import random

import numpy as np
import pytest

from porchlight.errors import MissingInputError
from porchlight.llm.forest import IsolationForest
from porchlight.llm.quality import (
    QualityModel,
    drop_low_quality,
    evaluate_quality,
    with_rule_statistics,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    create_df,
    build_corpus,
    generate_words,
    text_of,
)

# Transformations that turn synthetic prose into low-quality text.
JUNK_GENERATORS = {
    "symbols": lambda words: " ".join(f"{word}###" for word in words),
    "shouting": lambda words: " ".join(f"{word.upper()}!!" for word in words),
    "stutter": lambda words: " ".join(word for word in words for _ in range(4)),
    "numbers": lambda words: " ".join(
        f"{i * 7919}|{len(word)}" for i, word in enumerate(words)
    ),
}


def test_rule_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "<|>", "\n", "\n", " \n", "a a a a a a a a"]
    boundary_text = " ".join([*map(str, range(9)), *map(str, range(51))])
    random_texts = (
        " ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)
    )
    texts = build_corpus(
        rng,
        [
            *random_texts,
            text_of(rng, 19),
            text_of(rng, 20),
            boundary_text,
            boundary_text[:-3],
        ],
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    for row in with_rule_statistics(create_documents_df(spark, texts)).collect():
        assert tuple(row[name] for name in stat_columns) == brute_force.rule_statistics(
            row.text
        )


def test_rejects_unlabelled_junk_and_keeps_unlabelled_prose(spark):
    rng = random.Random(2)
    junk_types = rng.choices([None, *JUNK_GENERATORS], [12, 1, 1, 1, 1], k=900)
    texts = {
        doc_id: JUNK_GENERATORS.get(junk_type, " ".join)(
            generate_words(rng, rng.randrange(60, 300))
        )
        for doc_id, junk_type in enumerate(junk_types)
    }
    # Hold out the "numbers" junk type from the training labels.
    labels = [
        (doc_id, int(junk_type is None))
        for doc_id, junk_type in enumerate(junk_types[:450])
        if junk_type != "numbers"
    ]
    labels_df = create_df(
        spark, [*labels, (899, None), (5000, 0)], "doc_id long, quality int"
    )
    actual = collect_by_id(
        evaluate_quality(create_documents_df(spark, texts), labels_df)
    )
    assert [actual[doc_id].kept for doc_id in texts] == [
        junk_type is None for junk_type in junk_types
    ]
    assert collect_by_id(
        drop_low_quality(create_documents_df(spark, texts), labels_df)
    ).keys() == {doc_id for doc_id in texts if actual[doc_id].kept}


def test_anomaly_score_increases_with_distance_from_training_data():
    points = np.column_stack(
        [np.random.default_rng(3).normal(0.2, 0.02, 1000), np.zeros(1000)]
    )
    scores = IsolationForest.grow(points).anomaly_scores(
        np.array([[0.2, 0], [0.25, 0], [0.2, 0.3], [0.9, 0.9]])
    )
    assert 0 < scores[0] < scores[1] < scores[2] < scores[3] < 1


def test_save_and_load_preserves_predictions(spark, tmp_path):
    model = QualityModel(
        IsolationForest.grow(np.random.default_rng(4).random((300, 8)) / 50), 0.5
    )
    model.save(spark, str(tmp_path))
    words = generate_words(random.Random(4), 50)
    stats_df = with_rule_statistics(
        create_documents_df(
            spark, {1: " ".join(words), 2: JUNK_GENERATORS["symbols"](words)}
        )
    )
    assert collect_by_id(
        QualityModel.load(spark, str(tmp_path)).judge(stats_df)
    ) == collect_by_id(model.judge(stats_df))


def test_loading_missing_model_or_overwriting_saved_model_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        QualityModel.load(spark, str(tmp_path))
    QualityModel(None, np.inf).save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        QualityModel(None, 0.5).save(spark, str(tmp_path))
    assert QualityModel.load(spark, str(tmp_path)) == QualityModel(None, np.inf)


def test_anomaly_scores_match_per_point_tree_traversal():
    points = np.random.default_rng(5).beta(2, 8, (300, 3))
    forest = IsolationForest.grow(points, trees=20)

    def get_path_length(point, node):
        while forest.left_child[node] != node:
            node = forest.left_child[node] + int(
                point[forest.feature[node]] > forest.split[node]
            )
        return forest.path_length[node]

    mean_path_lengths = [
        sum(get_path_length(point, root) for root in range(20)) / 20 for point in points
    ]
    assert np.allclose(
        forest.anomaly_scores(points),
        [2 ** (-length / forest.usual_length) for length in mean_path_lengths],
    )
