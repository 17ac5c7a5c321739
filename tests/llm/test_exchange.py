from __future__ import annotations

from pyspark.sql.functions import col, when

from porchlight.llm.exchange import Chunks


def test_chunks_stay_balanced_with_skewed_doc_ids(spark):
    doc_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    docs = (
        spark.range(6000)
        .select(doc_id, col("id").cast("string"))
        .toDF("doc_id", "text")
    )
    chunks = Chunks.of(docs, chunk_bytes=20_000)
    sizes = dict(chunks.rows.groupBy("chunk").count().collect())
    assert sorted(sizes) == list(range(chunks.count))
    assert max(sizes.values()) < 1.3 * 6000 / chunks.count < 500
