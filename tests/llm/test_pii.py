"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic or published test values."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from porchlight.llm.pii import candidates
from porchlight.llm.pii.boosting import BoostedTrees, Split
from porchlight.llm.pii.cues import cue_features, words_before
from porchlight.llm.pii.detector import PiiDetector, redact
from porchlight.llm.pii.examples import add_corpus_context, generate_synthetic_examples
from porchlight.operators.frames import with_columns_once
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df, build_corpus, text_of
from tests.support import recorded_plans

REDACTIONS = {
    "😀 mail kim@host.example, é 10.0.0.1.": "😀 mail [EMAIL], é [IP].",
    "ring (555) 010-4477 or 555-010-4478": "ring [PHONE] or [PHONE]",
    "Phone: 5550104477": "Phone: [PHONE]",
    "kim [at] host [dot] org wrote": "[EMAIL] wrote",
    "SSN 000-12-3456": "SSN [NATIONAL_ID]",
    "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
    "from 2001:db8::8a2e:7334": "from [IP]",
    "+1 (555) 010-4477 4111111111111111": "[PHONE] [CARD]",
    "10.0.0.1@host.example \ufeffend": "[EMAIL] \ufeffend",
}
NON_PII_TEXTS = (
    "Order 555-010-4477 has shipped",
    "it cost $5550104477 in all",
    "at 12:30:45, version 2.0",
    "about 123456789 stars and 4111111111111112 grains",
    "pi is 3.141592653589793",
)


# These templates are held out from training. Placeholders: # digit, ^ hex digit, ~ letter, * letter or digit.
UNSEEN_TEMPLATES = {
    "email": (
        "«~~~~~ <at> ~~~~ <dot> net»",
        "ask «~~~~_~~ AT ~~~~~ DOT EDU»",
        "«~~~~~[@]~~~~[.]io»",
    ),
    "ip": (
        "«2a02:^^^^:^^:^^^^::^»",
        "peer «fd^^:^^^^:^^^^:^:^^^^:^^^^:^^^^:^^^^»",
        "[«2600:^^^^::^^:^»]",
    ),
    "card": (
        "my card «6###.####.####.####»",
        'cardNumber="«3##############»"',
        "Visa no. «4###-####-####-####»",
    ),
    "phone": (
        "«(0#) #### ####»",
        "Tel. «0#.##.##.##.##»",
        "call us on «0###-### ###»",
        "mobile no. «##### #####»",
    ),
    "national_id": (
        "Tax ID no. «###.###.###-##»",
        "passport «XK#######»",
        "social insurance no. «###-###-###»",
    ),
    "iban": (
        "IBAN «NL##TEST##########»",
        "bank: «GB## TEST #### #### #### ##»",
        "Konto «AT## #### #### #### ####»",
    ),
    "secret": (
        f'token = "«{"^" * 40}»"',
        f"«made_up_{'*' * 24}»",
        f"Authorization: Bearer «{'*' * 20}.{'*' * 30}.{'*' * 25}»",
        f'{{"clientSecret": "«{"*" * 8}-{"*" * 19}»"}}',
        "db_password=«~~~~**##%~»",
    ),
    None: (
        f"merged in commit {'^' * 20}",
        "on 0#/1#/20##",
        "Invoice no. ####/######",
        "ISBN 978-#-####-####-#",
        "parseHttp#ResponseHeaders",
        "docs/release-notes/v#/index",
        "about ##.####### degrees",
        "Summary: everything",
        "at 1#:2#:3#",
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    rng = random.Random(0)
    corpus_df = create_documents_df(
        spark, build_corpus(rng, (text_of(rng, 60, "south") for _ in range(500)))
    )
    return PiiDetector.fit(
        add_corpus_context(corpus_df, generate_synthetic_examples(spark))
    )


def test_rule_spans_match_reference_patterns(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"@@..+- ()é😀\n",
        "a",
        "b.c",
        "1",
        "255",
        "256",
        "007",
        "1.2",
        "+49 30",
        "4111111111111111",
        "0000",
    ]
    random_texts = ("".join(rng.choices(fragments, k=60)) for _ in range(600))
    texts = build_corpus(
        rng,
        [
            *random_texts,
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8",
            "1.2.3.00000000000255 1.2.3.99999999999",
        ],
    )
    actual = collect_by_id(detector.find(create_documents_df(spark, texts)))

    expected = {doc_id: brute_force.rule_spans(text) for doc_id, text in texts.items()}
    assert {kind for spans in expected.values() for kind, _, _ in spans} == set(
        brute_force.PII_PATTERNS
    )
    assert {
        doc_id: [tuple(span[:3]) for span in row.pii if span.by_rule]
        for doc_id, row in actual.items()
    } == expected


def test_redacts_pii_based_on_format_and_context(spark, detector):
    expected = REDACTIONS | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS)) | {None: None}
    with recorded_plans(spark) as plans:
        actual = collect_by_id(
            redact(detector.find(create_documents_df(spark, dict(enumerate(expected)))))
        )
    assert [actual[doc_id].text for doc_id in range(len(expected))] == list(
        expected.values()
    )
    assert plans and not re.search("Python|Pandas|Arrow", "".join(plans))


def score_by_tree_traversal(trees: BoostedTrees, candidate) -> float:
    margin = 0.0
    for node in trees.trees:
        while isinstance(node, Split):
            node = node.low if candidate[node.feature] <= node.limit else node.high
        margin += round(node, 6)
    return 1 / (1 + math.exp(-margin))


def test_model_spans_match_brute_force(spark, detector):
    rng = random.Random(2)
    texts = build_corpus(
        rng,
        (
            " ; ".join(rng.choices([*REDACTIONS, *NON_PII_TEXTS], k=4))
            for _ in range(60)
        ),
    )
    docs = create_documents_df(spark, texts)
    candidates_df = candidates.generate_candidates(
        docs.select(col("doc_id").alias("key"), "text")
    )
    features_df = with_columns_once(
        candidates_df, {**candidates.candidate_features(), "words": words_before()}
    )
    accepted_spans = {doc_id: set() for doc_id in texts}
    n_rejected = 0
    for row in with_columns_once(features_df, cue_features(detector.cues)).collect():
        if row.by_rule:
            accepted_spans[row.key].add((row.start, row.end, True, 1.0, row.kind))
        elif (
            row.by_rule is None
            and (score := score_by_tree_traversal(detector.trees, row))
            >= detector.thresholds[row.kind]
        ):
            accepted_spans[row.key].add((row.start, row.end, False, score, row.kind))
        else:
            n_rejected += row.by_rule is None

    def suppresses(other, span) -> bool:
        return (
            other > span
            if other[:2] == span[:2]
            else other[0] <= span[0] and other[1] >= span[1]
        )

    expected = {
        (doc_id, span[4], *span[:2]): span[3]
        for doc_id, spans in accepted_spans.items()
        for span in spans
        if not span[2] and not any(suppresses(other, span) for other in spans)
    }
    actual = collect_by_id(detector.find(docs))
    model_spans = {
        (doc_id, *span[:3]): span.score
        for doc_id, row in actual.items()
        for span in row.pii
        if not span.by_rule
    }
    assert expected and n_rejected
    assert model_spans == pytest.approx(expected)


def test_error_rate_is_low_on_new_synthetic_examples(spark, detector):
    predictions = detector.find(
        generate_synthetic_examples(spark, per_template=11)
    ).collect()
    misclassified = [
        row
        for row in predictions
        if bool(row.spans) != bool(row.pii)
        and not any(span.by_rule for span in row.pii)
    ]
    assert len(misclassified) < 0.02 * len(predictions)


def test_recall_and_precision_on_unseen_templates(spark, detector):
    rng = random.Random(3)
    texts = {}
    ground_truth = {}
    charsets = {
        "#": string.digits,
        "^": "0123456789abcdef",
        "~": string.ascii_lowercase,
        "*": string.printable[:62],
    }
    for doc_id, (kind, template) in enumerate(
        [
            (kind, template)
            for kind in UNSEEN_TEMPLATES
            for template in UNSEEN_TEMPLATES[kind]
        ]
        * 40
    ):
        rendered = "".join(rng.choice(charsets.get(char, char)) for char in template)
        annotated = f"{text_of(rng, 12)} {rendered} {text_of(rng, 12)}"
        texts[doc_id], ground_truth[doc_id] = re.sub("[«»]", "", annotated), (
            kind,
            annotated.find("«"),
            annotated.find("»") - 1,
        )

    support = Counter()
    recalled = Counter()
    predicted = Counter()
    true_positives = Counter()
    for doc_id, row in collect_by_id(
        detector.find(create_documents_df(spark, texts))
    ).items():
        kind, start, end = ground_truth[doc_id]
        support[kind] += 1
        recalled[kind] += any(
            span.kind == kind and span.start <= start and span.end >= end
            for span in row.pii
        )
        for span in (span for span in row.pii if not span.by_rule):
            predicted[span.kind] += 1
            true_positives[span.kind] += (
                span.kind == kind and span.start < end and span.end > start
            )
    kinds = filter(None, UNSEEN_TEMPLATES)
    metrics = {
        kind: (
            recalled[kind] / support[kind],
            true_positives[kind] / max(predicted[kind], 1),
        )
        for kind in kinds
    }
    print("recall and precision:", metrics)
    assert all(min(scores) >= 0.9 for scores in metrics.values()), metrics


def test_long_runs_and_many_matches_avoid_quadratic_runtime(spark, detector):
    texts = {
        1: "7" * 500_000 + " " + "a" * 500_000 + "@",
        2: "a@b" + ".c" * 100_000,
        3: "é a@b.example " * 20_000,
    }
    actual = collect_by_id(redact(detector.find(create_documents_df(spark, texts))))
    assert [actual[doc_id].text for doc_id in texts] == [
        texts[1],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_boosting_learns_feature_interaction(spark):
    df = spark.range(600).select(
        (col("id") % 2).alias("a"), (col("id") % 15).alias("b")
    )
    df = df.withColumn("label", (col("a") == 1) == (col("b") > 4))
    probability = BoostedTrees.fit(df, ["a", "b"]).probability()
    assert df.where(F.abs(probability - col("label").cast("int")) > 0.05).isEmpty()


def test_save_and_load_preserves_detector(spark, detector, tmp_path):
    detector.save(spark, str(tmp_path))
    assert PiiDetector.load(spark, str(tmp_path)) == detector
