"""Tests for the corpus queries and the pipeline, run against the sample tables."""

from __future__ import annotations

import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from porchlight.llm import queries, statements
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.support import collect_sorted_rows

QUERIES = (
    corpus_pipeline.run,
    queries.substring_dedup,
    queries.warc_round_trip,
    queries.jaccard_components,
    queries.jaccard_link_counts,
    queries.quality_verdicts,
    queries.line_dedup,
    queries.language_model_scores,
    queries.bpe_round_trip,
    queries.language_predictions,
    queries.personal_data_spans,
    queries.benchmark_contamination,
    queries.token_alignment,
)


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    """Yield a function that returns a query's rows, or tuples of selected columns, keyed by the first column."""

    def get_rows(query, *names):
        rows = futures[query].result()
        assert len({row[0] for row in rows}) == len(rows)
        return {
            row[0]: tuple(row[name] for name in names) if names else row for row in rows
        }

    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda run: run(spark, sample_dir).collect(), query)
            for query in QUERIES
        }
        yield get_rows
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def column(sample_dir):
    def read_column_by_id(table_name, column_name):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, statements.SUBSTRING_DEDUP_SQL),
        (queries.warc_round_trip, statements.WARC_ROUND_TRIP_SQL),
        (queries.jaccard_components, statements.JACCARD_COMPONENTS_SQL),
        (queries.jaccard_link_counts, statements.JACCARD_LINK_COUNTS_SQL),
        (queries.line_dedup, statements.LINE_DEDUP_SQL),
    ],
    ids=["substrings", "warc", "jaccard", "link counts", "lines"],
)
def test_query_matches_reference_sql(result, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        sql_result = connection.sql(sql)
        expected = {
            row[0]: dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()
        }
    assert {key: row.asDict() for key, row in result(query).items()} == expected


def test_substring_dedup(result, texts):
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    assert result(queries.substring_dedup, "n_words", "n_removed", "kept_sha256") == {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for doc_id, kept_words in brute_force.remove_repeated_ngrams(texts, 20).items()
    }


def test_warc_round_trip(result, column):
    assert result(
        queries.warc_round_trip, "payload_bytes", "payload_digest", "intact"
    ) == {
        page_id: (len(html.encode()), sha256(html), True)
        for page_id, html in column("pages", "html").items()
    }


def test_jaccard_components(result, texts):
    actual = result(
        queries.jaccard_link_counts, "n_shingles", "component_id", "n_links"
    )
    assert actual == brute_force.jaccard_components(texts, 4, "0.85")


def test_quality_verdicts(result, texts, column):
    actual = result(queries.quality_verdicts)
    labels = column("labels", "quality")
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        doc_id: brute_force.rule_statistics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in actual.values())
    assert (
        mean(
            actual[doc_id].kept == label
            for doc_id, label in labels.items()
            if not actual[doc_id].base_failed
        )
        > 0.98
    )


def test_line_dedup(result, texts):
    assert result(queries.line_dedup, "n_lines", "n_dropped", "kept_sha256") == {
        doc_id: (
            texts[doc_id].count("\n") + 1,
            texts[doc_id].count("\n") + 1 - len(kept_lines),
            sha256("\n".join(kept_lines)),
        )
        for doc_id, kept_lines in brute_force.remove_common_lines(texts).items()
    }


def test_language_model_scores(result, texts):
    actual = result(queries.language_model_scores)
    train_ids = [doc_id for doc_id in texts if assign_fold(doc_id, 7) != 2]
    for doc_id, expected in brute_force.unigram_scores(texts, train_ids).items():
        assert actual[doc_id][1:6] == pytest.approx(
            (doc_id not in train_ids, *expected)
        )
    assert (
        mean(row.score > row.base_score for row in actual.values() if row.held_out)
        > 0.9
    )


def test_bpe_round_trip(result, texts):
    encoded = {
        doc_id: brute_force.tokenizer().encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    assert result(
        queries.bpe_round_trip, "n_tokens", "ids_sha256", "decoded_sha256"
    ) == {
        doc_id: (len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in encoded.items()
    }


def test_language_predictions(result, column):
    actual = result(queries.language_predictions)
    labels = column("documents", "lang")
    assert {doc_id: row.held_out for doc_id, row in actual.items()} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in labels
    }
    assert (
        mean(
            row.lang_pred == labels[doc_id]
            for doc_id, row in actual.items()
            if row.held_out
        )
        > 0.98
    )


def test_personal_data_spans(result, texts):
    actual = result(queries.personal_data_spans)
    for doc_id, text in texts.items():
        spans = brute_force.rule_spans(text)
        serialized = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        ]
        assert actual[doc_id][1:6] == (*counts, sha256(",".join(serialized)))
        secrets = (
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'(?i)token = "(\w+)"', text)
        )
        assert {*serialized, *secrets} <= set(actual[doc_id].spans.split(","))


def test_benchmark_contamination(result, texts, column):
    spans_by_doc = {doc_id: [] for doc_id in texts}
    for doc_id, item_id, start, end, *_ in brute_force.overlaps(
        texts, column("benchmark", "text")
    ):
        spans_by_doc[doc_id].append((start - end, item_id))
    assert {
        doc_id: row[1:]
        for doc_id, row in result(queries.benchmark_contamination).items()
    } == {
        doc_id: (
            (True, len(spans), -min(spans)[0], min(spans)[1])
            if spans
            else (False, 0, 0, None)
        )
        for doc_id, spans in spans_by_doc.items()
    }


def test_hard_negatives(spark, sample_dir, column):
    labels = column("embeddings", "label")
    vectors = column("embeddings", "embedding")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{sample_dir}/embeddings.parquet'"
        )
        sql_rows = sorted(connection.sql(statements.HARD_NEGATIVES_SQL).fetchall())
    expected = brute_force.hard_negatives(
        [(key, labels[key], vectors[key]) for key in labels], every=100
    )
    assert (
        collect_sorted_rows(queries.hard_negatives(spark, sample_dir))
        == expected
        == sql_rows
    )


def test_token_alignment(result, texts):
    def build_expected_row(groups, n_best, count_sum):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        return (
            n_a,
            n_b,
            len(groups),
            len(groups),
            n_best,
            count_sum,
            serialized and sha256(serialized),
        )

    expected = {
        doc_id: build_expected_row(*alignment)
        for doc_id, alignment in brute_force.alignments(texts).items()
    }
    assert {
        doc_id: row[1:] for doc_id, row in result(queries.token_alignment).items()
    } == expected


def test_packed_pieces(spark, sample_dir, texts):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    covered = dict.fromkeys(texts, 0)
    ids = {
        doc_id: np.array(brute_force.packed_ids(text), "<u4")
        for doc_id, text in texts.items()
    }
    for doc_id, start, length, checksum, n_tokens, *_ in sorted(pieces):
        assert (start, checksum, n_tokens) == (
            covered[doc_id],
            zlib.crc32(ids[doc_id][start:][:length]),
            len(ids[doc_id]),
        )
        covered[doc_id] += length
    assert covered == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    lengths = brute_force.sequence_lengths(pieces)
    assert max(lengths) == 4096 and len(lengths) == -(-sum(lengths) // 4096)


def test_pipeline_applies_each_stage_to_previous_stage_output(result, texts, column):
    filtered = {
        doc_id: texts[doc_id]
        for doc_id, (kept,) in result(queries.quality_verdicts, "kept").items()
        if kept
    }
    deduped = {
        doc_id: "\n".join(kept_lines)
        for doc_id, kept_lines in brute_force.remove_common_lines(filtered).items()
    }
    deduped = {
        doc_id: text for doc_id, text in deduped.items() if brute_force.words(text)
    }
    canonical_ids = [
        doc_id
        for doc_id, (_, component, _) in brute_force.jaccard_components(
            deduped, 5, "0.8"
        ).items()
        if component == doc_id
    ]
    items = column("benchmark", "text").values()
    clean_ids = [
        doc_id
        for doc_id in canonical_ids
        if not any(item in deduped[doc_id] for item in items)
    ]

    assert (
        len(texts)
        > len(filtered)
        >= len(deduped)
        > len(canonical_ids)
        > len(clean_ids)
        > len(texts) / 2
    )
    assert result(corpus_pipeline.run, "n_chars", "token_ids", "round_trip") == {
        doc_id: (
            len(deduped[doc_id]),
            brute_force.tokenizer().encode_ordinary(deduped[doc_id]),
            True,
        )
        for doc_id in clean_ids
    }
