"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output, and all but the last preserve their input columns.
`sf_dir` is a directory containing the Parquet tables `documents`, `labels` and `benchmark`. Every stage
accepts an empty DataFrame; see `porchlight.llm` for how nulls and extra columns are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from porchlight.functions.columns import column
from porchlight.llm import bpe, decontamination, jaccard, lines, quality
from porchlight.llm.queries import load_default_vocabulary, table
from porchlight.llm.tables import store, text_bytes
from porchlight.llm.words import WORD_CHAR_PATTERN
from porchlight.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty text), repetitive or anomalous."""
    return quality.drop_low_quality(docs, table(spark, sf_dir, "labels"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping them only in the last, and recompute `n_chars`.

    A document is dropped only if removing lines leaves it with no words to train on.
    """
    other_columns = struct(
        *(column(name) for name in docs.columns if name != "text")
    ).alias("rest")
    cleaned_df = lines.drop_common_lines(docs.select("doc_id", "text", other_columns))
    cleaned_df = cleaned_df.filter(
        (col("n_dropped") == 0) | col("text").rlike(WORD_CHAR_PATTERN)
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return cleaned_df.select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, even with a few words substituted."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. `round_trip` is true if the ids decode to the original text."""
    decoded_df = bpe.encode_and_decode(docs, load_default_vocabulary())
    round_trip = col("decoded") == coalesce(text_bytes(), lit(b""))
    return decoded_df.withColumn("round_trip", round_trip).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids."
    )
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
