from __future__ import annotations

import random

import numpy as np
from pyspark.sql.functions import col, concat, expr, lit

from porchlight.llm.cuckoo import CuckooFilter
from porchlight.llm.lines import LineIndex, drop_common_lines
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df, build_corpus, text_of


def generate_corpus(seed):
    rng = random.Random(seed)
    shared_lines = [
        *(text_of(rng, 6) for _ in range(150)),
        *["", "é" * 19, "é" * 20, "É" * 20, "a" * 19 + " "] * 3,
    ]

    def generate_line():
        shared_line = rng.choice(shared_lines)
        return rng.choice(
            [shared_line, shared_line, f"\t{shared_line.upper()} \r", text_of(rng, 6)]
        )

    return build_corpus(
        rng,
        (
            "\n".join(generate_line() for _ in range(rng.randrange(12)))
            for _ in range(120)
        ),
    )


def assert_deduplicated(cleaned_df, texts):
    expected = {
        doc_id: (texts[doc_id] and "\n".join(retained_lines), len(retained_lines))
        for doc_id, retained_lines in brute_force.remove_common_lines(texts).items()
    }
    assert {
        doc_id: (row.text, row.n_lines - row.n_dropped)
        for doc_id, row in collect_by_id(cleaned_df).items()
    } == expected


def count_fingerprints(index):
    return sum(
        np.count_nonzero(CuckooFilter.from_bytes(row.buckets).buckets)
        for row in index.filters.read().collect()
    )


def test_keeps_common_lines_only_in_last_document(spark):
    texts = generate_corpus(1)
    assert_deduplicated(
        drop_common_lines(create_documents_df(spark, texts), chunk_bytes=2000), texts
    )


def test_incremental_inserts_and_deletes_keep_index_consistent(spark, tmp_path):
    texts = generate_corpus(2)
    doc_ids = list(texts)

    def create_subset_df(subset_ids):
        return create_documents_df(
            spark, {doc_id: texts[doc_id] for doc_id in subset_ids}
        )

    LineIndex.build(create_subset_df(doc_ids[:20]), folder=str(tmp_path), shard_keys=10)
    index_after_insert = LineIndex.load(spark, str(tmp_path)).insert(
        create_subset_df(doc_ids[10:])
    )
    assert_deduplicated(
        index_after_insert.apply(create_subset_df(doc_ids), chunk_bytes=2000), texts
    )
    assert (
        index_after_insert.shards
        == LineIndex.build(create_subset_df(doc_ids), shard_keys=10).shards
        > 8
    )

    index_after_delete = index_after_insert.delete(
        create_subset_df(doc_ids[::3]).union(
            create_documents_df(spark, {5: "never inserted"})
        )
    )
    remaining_texts = {
        doc_id: texts[doc_id] for doc_id in doc_ids if doc_id not in doc_ids[::3]
    }
    assert_deduplicated(
        LineIndex.load(spark, str(tmp_path)).apply(create_subset_df(remaining_texts)),
        remaining_texts,
    )
    assert (
        count_fingerprints(index_after_delete)
        == index_after_delete.counts.read().filter("n_documents >= 3").count()
        == index_after_delete.common_keys
    )
    assert (
        1
        < index_after_delete.filters.read().count()
        <= index_after_delete.shards
        < index_after_insert.shards
    )


def test_updates_write_incrementally_and_rebuild_full_filter(spark, tmp_path):
    def create_repeated_lines_df(start, end, copies):
        line = concat(lit("a line that is long enough: "), expr(f"id DIV {copies}"))
        return spark.range(start, end, 1, 2).select(
            col("id").alias("doc_id"), line.alias("text")
        )

    def get_stored_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    index = LineIndex.build(
        create_repeated_lines_df(0, 96, copies=3), folder=str(tmp_path), shard_keys=1000
    )
    index = index.insert(create_repeated_lines_df(96, 90_000, copies=3))
    assert count_fingerprints(index) == 30_000
    bytes_before = get_stored_bytes()
    assert (
        count_fingerprints(index.delete(create_repeated_lines_df(0, 30, copies=3)))
        == 29_990
    )
    assert get_stored_bytes() - bytes_before < bytes_before / 20


def test_cuckoo_filter_supports_insert_lookup_and_delete():
    keys, absent_keys = np.random.default_rng(3).integers(
        2**64, size=(2, 30_000), dtype=np.uint64
    )
    cuckoo = CuckooFilter.holding(keys[:10_000])
    assert cuckoo.insert(keys[10_000:])
    assert np.count_nonzero(cuckoo.buckets) > 0.9 * cuckoo.buckets.size
    assert cuckoo.contains(keys).all()
    assert cuckoo.contains(absent_keys).mean() < 0.001

    cuckoo.delete(keys[::2])
    assert cuckoo.contains(keys[1::2]).all()
    assert cuckoo.contains(keys[::2]).mean() < 0.001
    assert not cuckoo.insert(absent_keys)


def test_deleting_one_of_two_colliding_keys_leaves_the_other():
    colliding_keys = np.array([7 << 48 | 1, 7 << 48 | 1 << 40 | 1], np.uint64)
    cuckoo = CuckooFilter.holding(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()
    cuckoo.delete(colliding_keys[1:])
    assert not cuckoo.buckets.any()
