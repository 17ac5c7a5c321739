"""Test every operator and pipeline stage on nulls, duplicates, very long text, column name conflicts and empty input."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from porchlight.llm import (
    alignment,
    bpe,
    decontamination,
    jaccard,
    lines,
    quality,
    substrings,
    warc,
)
from porchlight.llm.language_id import LanguageIdentifier
from porchlight.llm.language_model import LanguageModel
from porchlight.llm.pii.detector import PiiDetector
from porchlight.llm.pii.examples import generate_synthetic_examples
from porchlight.llm.queries import load_default_vocabulary, table, get_tokenizer_path
from porchlight.llm.tokenizing import ByteLevelTokenizer, SentencePieceTokenizer
from porchlight.sources.scratch import create_scratch_folder
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, text_of

RNG = random.Random(1)
TWICE, NAMELESS, LEAKED = (text_of(RNG, 40) for _ in range(3))
ROWS = [
    *((doc_id, text, "north") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (10, TWICE, "north"),
    (10, TWICE, "north"),
    (None, NAMELESS, None),
    (None, None, None),
    (11, NAMELESS, "north"),
    (12, text_of(RNG, 100_000, "south"), "south"),
    (13, LEAKED, None),
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "chunk",
    "to",
    "carried",
    "rest",
    "result",
    "count",
    "rank",
    "label",
    "quality",
    "a.b",
    "Shingles",
)
RESULT_NAMES = (
    "n_words",
    "n_dropped",
    "score",
    "component_id",
    "contaminated",
    "n_tokens",
    "pii",
    "kept",
    "links",
)


def archived(spark, docs, _):
    archive_dir = create_scratch_folder(spark, "archives").path
    warc.write_archives(
        docs.withColumnsRenamed({"doc_id": "page_id", "text": "html", "lang": "url"}),
        archive_dir,
    )
    return warc.summarize_records(
        warc.read_chunks(spark, archive_dir)
    ).withColumnRenamed("page_id", "doc_id")


def aligned(spark, docs, _):
    byte_tokenizer = ByteLevelTokenizer.load(get_tokenizer_path("byte_bpe_50k.json"))
    aligned_df = alignment.align(
        docs,
        byte_tokenizer,
        SentencePieceTokenizer.load(get_tokenizer_path("piece_bpe_32k.model")),
    )
    return alignment.with_link_support(aligned_df, alignment.link_counts(aligned_df))


ANNOTATORS = {
    "substrings": lambda spark, docs, _: substrings.remove_repeated_passages(docs),
    "jaccard": lambda spark, docs, _: jaccard.cluster_near_duplicates(docs),
    "statistics": lambda spark, docs, _: quality.with_rule_statistics(docs),
    "lines": lambda spark, docs, _: lines.drop_common_lines(docs),
    "language_model": lambda spark, docs, _: LanguageModel.train(
        docs, hash_bits=14, updates=1
    ).score(docs),
    "bpe": lambda spark, docs, _: bpe.encode(docs, load_default_vocabulary()),
    "language_id": lambda spark, docs, _: LanguageIdentifier.train(
        docs, passes=1
    ).identify(docs),
    "pii": lambda spark, docs, _: PiiDetector.fit(
        generate_synthetic_examples(spark, 4).limit(docs.count())
    ).find(docs),
    "alignment": aligned,
    "leaks": lambda spark, docs, data_dir: decontamination.mark_contaminated(
        docs, table(spark, data_dir, "benchmark")
    ),
}
REPORTERS = {
    "quality": lambda spark, docs, data_dir: quality.evaluate_quality(
        docs, table(spark, data_dir, "labels")
    ),
    "warc": archived,
}
STEPS = ANNOTATORS | REPORTERS | dict(STAGES)


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Run all steps concurrently and yield a function returning a step's rows for the edge-case or empty dataset."""
    root = tmp_path_factory.mktemp("corpus")
    extra_columns = {
        name: lit("mine") for name in (*CONFLICTING_COLUMNS, *RESULT_NAMES)
    }
    tables = {
        "documents": create_df(
            spark, ROWS, "doc_id long, text string, lang string"
        ).withColumns(extra_columns),
        "labels": create_df(
            spark,
            [(10, 1), (10, 1), (11, None), (None, 0), (12, 1)],
            "doc_id long, quality int",
        ),
        "benchmark": create_df(
            spark,
            [(None, LEAKED), (1, None), (2, ""), (2, "")],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{root}/odd/{name}.parquet")
        df.limit(0).write.parquet(f"{root}/empty/{name}.parquet")

    def run_step(step, dataset):
        return STEPS[step](
            spark, table(spark, f"{root}/{dataset}", "documents"), f"{root}/{dataset}"
        ).collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (step, dataset): pool.submit(run_step, step, dataset)
            for dataset in ("odd", "empty")
            for step in STEPS
        }
        yield lambda step, dataset="odd": futures[step, dataset].result()
        pool.shutdown(cancel_futures=True)


def values(rows, doc_id, name):
    return Counter(row[name] for row in rows if row.doc_id == doc_id)


@pytest.mark.parametrize(
    "step", [*ANNOTATORS, *REPORTERS, "line_dedup", "tokenization"]
)
def test_returns_one_row_per_input_row(outcome, step):
    assert Counter(row.doc_id for row in outcome(step)) == Counter(
        doc_id for doc_id, _, _ in ROWS
    )


@pytest.mark.parametrize("step", ANNOTATORS)
def test_preserves_extra_columns_and_overwrites_existing_output_columns(outcome, step):
    rows = outcome(step)
    assert len(set(rows[0].__fields__)) == len(rows[0])
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert any(rows[0][name] != "mine" for name in RESULT_NAMES)
    assert [values(rows, doc_id, "text") for doc_id in range(len(EDGE_CASE_TEXTS))] == [
        {text: 1} for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("step", "doc", "name", "expected"),
    [
        ("substrings", 10, "n_removed", {0: 1, 40: 1}),
        ("substrings", 11, "n_removed", {0: 1}),
        ("substrings", None, "n_removed", {0: 1, 40: 1}),
        ("substrings", 12, "n_words", {100_000: 1}),
        ("jaccard", 10, "n_links", {0: 2}),
        ("jaccard", 11, "n_links", {1: 1}),
        ("jaccard", 1, "component_id", {1: 1}),
        ("lines", 0, "n_lines", {1: 1}),
        ("lines", 10, "n_dropped", {0: 2}),
        ("quality", 0, "kept", {False: 1}),
        ("quality", None, "kept", {True: 1, False: 1}),
        ("language_model", 0, "n_tokens", {1: 1}),
        ("language_model", 12, "n_known", {100_001: 1}),
        ("bpe", 0, "n_tokens", {0: 1}),
        ("language_id", None, "lang_pred", {"north": 1, "und": 1}),
        ("language_id", 12, "lang_pred", {"south": 1}),
        ("leaks", 13, "contaminated", {True: 1}),
        ("leaks", 0, "contaminated", {False: 1}),
        ("alignment", 0, "count_sum", {0: 1}),
        ("alignment", 3, "count_sum", {1: 1}),
        ("warc", 10, "record_type", {"response": 2}),
        ("warc", None, "refers_to", {11: 1, None: 1}),
        ("tokenization", 0, "round_trip", {True: 1}),
        ("tokenization", 12, "round_trip", {True: 1}),
    ],
)
def test_edge_case_rows_match_documented_results(outcome, step, doc, name, expected):
    assert values(outcome(step), doc, name) == expected


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", [*ROWS[: len(EDGE_CASE_TEXTS)], (None, None, None)]),
        ("line_dedup", []),
        ("near_duplicates", [(10, TWICE, "north"), (None, NAMELESS, None)]),
        ("decontamination", [(13, LEAKED, None)]),
    ],
)
def test_filter_stage_leaves_retained_rows_unchanged(outcome, stage, dropped):
    extra_values = ("mine",) * (len(CONFLICTING_COLUMNS) + len(RESULT_NAMES))
    retained_rows = Counter(ROWS) - Counter(dropped)
    assert Counter(map(tuple, outcome(stage))) == Counter(
        row + extra_values for row in retained_rows.elements()
    )


@pytest.mark.parametrize("step", STEPS)
def test_empty_input_returns_no_rows(outcome, step):
    assert outcome(step, "empty") == []
