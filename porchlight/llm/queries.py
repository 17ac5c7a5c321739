"""Queries that run each corpus operator on a folder of Parquet tables and return a summary row per document.

Texts and token lists are reported as SHA-256 digests, so runs can be compared without storing the full output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from porchlight.errors import ConfigurationError
from porchlight.functions.columns import holds, alias_columns
from porchlight.llm import (
    alignment,
    bpe,
    decontamination,
    jaccard,
    lines,
    packing,
    quality,
    substrings,
    warc,
)
from porchlight.llm.bpe_vocabulary import Vocabulary
from porchlight.llm.hard_negatives import mine_hard_negatives
from porchlight.llm.language_id import LanguageIdentifier
from porchlight.llm.language_model import LanguageModel
from porchlight.llm.pii.detector import PiiDetector
from porchlight.llm.pii.examples import add_corpus_context, generate_synthetic_examples
from porchlight.llm.tables import store
from porchlight.llm.tokenizing import (
    MAX_CACHED_SEGMENTS,
    ByteLevelTokenizer,
    SentencePieceTokenizer,
)
from porchlight.llm.words import WHITESPACE_PATTERN
from porchlight.sizing import repartition_for_parallelism
from porchlight.sources.scratch import create_scratch_folder
from porchlight.sources.tables import read_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_50k.tiktoken"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and summarize each document's remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        _read_documents(spark, data_dir), window=20
    )
    normalized_text = trim(
        regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    summary_columns = alias_columns(
        kept_sha256=_sha256(normalized_text), n_repeats=size("repeats").cast("long")
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", *summary_columns)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and summarize every record."""
    folder = create_scratch_folder(spark, "archives").path
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    records = warc.summarize_records(warc.read_chunks(spark, folder))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    components = jaccard.cluster_near_duplicates(
        _read_documents(spark, data_dir), 4, 0.85, count_links=False
    )
    return components.select("doc_id", "n_shingles", "component_id")


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `jaccard_components` plus each document's exact link count, which is more expensive for large clusters."""
    components = jaccard.cluster_near_duplicates(
        _read_documents(spark, data_dir), 4, 0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the fixed rules and the isolation forest."""
    scored = quality.evaluate_quality(
        _read_documents(spark, data_dir), table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines shared by three or more documents from all but the last."""
    deduplicated = lines.drop_common_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log probability of every document, with one in seven held out from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    scored = LanguageModel.train(docs.filter(~col("held_out"))).score(docs)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them back."""
    decoded = bpe.encode_and_decode(
        repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id"),
        load_default_vocabulary(),
    )
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    digests = alias_columns(
        ids_sha256=_sha256(ids), decoded_sha256=sha2("decoded", 256)
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with one in five held out from training."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(0, of=5).alias("held_out")
    )
    model = LanguageIdentifier.train(docs.filter(~col("held_out")))
    predictions = model.identify(
        repartition_for_parallelism(docs.drop("lang"), "doc_id")
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("segments").alias("n_segments")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document, returning counts of rule-based matches and all spans to redact."""
    docs = _read_documents(spark, data_dir)
    detections = PiiDetector.fit(
        add_corpus_context(docs, generate_synthetic_examples(spark))
    ).find(repartition_for_parallelism(docs, "doc_id"))
    rule_spans = F.filter("pii", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    span_columns = alias_columns(
        base_sha256=_sha256(serialize_spans(rule_spans)),
        spans=serialize_spans(col("pii")),
    )
    return detections.select(
        "doc_id",
        *map(count_rule_spans, ("email", "ip", "card", "phone")),
        *span_columns,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain 13 consecutive words of a benchmark item, allowing up to two substitutions."""
    flagged = decontamination.mark_contaminated(
        _read_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_overlaps", "overlap_words", "item_id"
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five hard negatives for each of the top five positives, using every hundredth embedding as an anchor."""
    return mine_hard_negatives(
        table(spark, data_dir, "embeddings"), is_anchor=col("vec_id") % 100 == 0
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus frequency of its links."""
    cache_size = MAX_CACHED_SEGMENTS // 2
    byte_tokenizer = ByteLevelTokenizer.load(
        get_tokenizer_path("byte_bpe_50k.json"), memory_segments=cache_size
    )
    sentencepiece_tokenizer = SentencePieceTokenizer.load(
        get_tokenizer_path("piece_bpe_32k.model"), memory_segments=cache_size
    )
    aligned = store(
        alignment.summarize_alignment(
            repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id"),
            byte_tokenizer,
            sentencepiece_tokenizer,
        ).drop("text")
    )
    with_support = alignment.with_link_support(aligned, alignment.link_counts(aligned))
    count_columns = (
        size("links").cast("long").alias(name) for name in ("n_groups", "n_links")
    )
    return with_support.select(
        "doc_id", "n_a", "n_b", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return the position of each document chunk."""
    tokenizer = ByteLevelTokenizer.load(
        get_tokenizer_path("word_bpe_49k.json"), plain_specials=False
    )
    docs = repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id")
    chunks = packing.pack(docs, tokenizer, packing.PackingRule(end_id=2, capacity=4096))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary."""
    return Vocabulary.load(get_tokenizer_path(RANK_FILE, folder))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(folder, name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return holds(crc32(col("doc_id").cast("string").cast("binary")) % of == fold)


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
