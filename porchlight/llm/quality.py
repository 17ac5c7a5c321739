"""Quality filtering: two fixed rules, followed by an isolation forest over heuristic text statistics.

The forest is trained only on documents labelled good, so it flags any outlier, including kinds of
low-quality text missing from the labels. The anomaly threshold is then tuned on all labelled documents.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

from porchlight.llm import arrays
from porchlight.llm.batches import Columns, annotate
from porchlight.llm.forest import IsolationForest
from porchlight.llm.saving import load_parameters, save_parameters
from porchlight.llm.tables import (
    bounded_sample,
    store,
    text_bytes,
    uniform,
    unused_column_name,
)
from porchlight.llm.words import (
    Words,
    is_uppercase,
    is_continuation,
    is_digit,
    is_letter,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
LONG_WORD_BYTES = 40
SAMPLE_ROWS = 25_600

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_filled_lines",
    "n_capitals",
    "n_digits",
    "n_signs",
    "n_long_word_bytes",
    "n_stutters",
)

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_SCORE_STEPS = 1000


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add `base_failed` and the counts in `STATISTICS`, which are all zero for null or empty text.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines equal to an earlier line,
    `n_repeat_words` words in an n-gram that occurs more than once in the text, `n_signs` non-alphanumeric
    ASCII characters in words, and `n_stutters` words equal to the previous word.
    """
    return annotate(
        docs, text_bytes(), _compute_statistics, _STATISTICS_SCHEMA
    ).withColumn("base_failed", _fails_fixed_rules())


@dataclass(frozen=True)
class QualityModel:
    """Rejects documents whose anomaly score is at or above the threshold."""

    forest: IsolationForest | None
    threshold: float

    @classmethod
    def fit(
        cls, statistics: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> QualityModel:
        """Train on the labelled rows of `with_rule_statistics` that pass the fixed rules.

        `labels` has `doc_id` and `quality`, 1 for good and 0 for bad; other values are ignored. The forest
        is fitted on at most `sample_rows` good documents. The threshold minimizes misclassifications over
        all labelled documents. Unless both classes are present, only the fixed rules reject documents.
        """
        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
        )
        passing = statistics.filter(~col("base_failed")).select(
            "doc_id", "base_failed", *STATISTICS
        )
        labelled = store(passing.join(valid_labels, "doc_id"))
        good_docs = labelled.filter(col("quality") == 1).select(
            "doc_id", struct(*STATISTICS).alias("counts")
        )
        sample = bounded_sample(
            good_docs, uniform("doc_id", "counts"), sample_rows
        ).toArrow()["counts"]
        if len(sample) == 0:
            return cls(None, np.inf)
        model = cls(
            IsolationForest.grow(_compute_ratios(pa.Table.from_struct_array(sample))),
            np.inf,
        )
        return replace(model, threshold=_find_best_threshold(model.judge(labelled)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        params = load_parameters(spark, folder, "quality")
        threshold = params.pop("threshold")
        return cls(IsolationForest(**params) if params else None, threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        forest_params = asdict(self.forest) if self.forest else {}
        save_parameters(
            spark, folder, "quality", threshold=self.threshold, **forest_params
        )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add `anomaly_score` and `kept` to the output of `with_rule_statistics`."""

        def score_batch(counts: pa.StructArray) -> Columns:
            return self._scores(pa.Table.from_struct_array(counts))

        return self._with_verdict(
            annotate(
                statistics, struct(*STATISTICS), score_batch, "anomaly_score double"
            )
        )

    def judge_texts(self, docs: DataFrame) -> DataFrame:
        """Combine `with_rule_statistics` and `judge` in one step, so each task needs one Python worker instead of two."""

        def count_and_score(texts: pa.Array) -> Columns:
            counts = _compute_statistics(texts)
            return {**counts, **self._scores(counts)}

        scored = annotate(
            docs,
            text_bytes(),
            count_and_score,
            f"{_STATISTICS_SCHEMA}, anomaly_score double",
        )
        return self._with_verdict(
            scored.withColumn("base_failed", _fails_fixed_rules())
        )

    def _scores(self, counts: Columns) -> Columns:
        features = _compute_ratios(counts)
        return {
            "anomaly_score": (
                self.forest.anomaly_scores(features)
                if self.forest
                else np.zeros(len(features))
            )
        }

    def _with_verdict(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("anomaly_score") < self.threshold)
        )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return `doc_id`, the rule statistics, `anomaly_score` and `kept` for each row, in one pass over the texts.

    Each row is scored on its own text, regardless of its id. Rows with no words fail the fixed rules.
    """
    statistics = store(with_rule_statistics(docs.select("doc_id", "text")).drop("text"))
    return QualityModel.fit(statistics, labels, sample_rows).judge(statistics)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, unchanged. Texts are read twice to avoid shuffling them."""
    model = QualityModel.fit(
        with_rule_statistics(docs.select("doc_id", "text")), labels, sample_rows
    )
    row_column = unused_column_name(docs)
    return (
        model.judge_texts(docs.select("text", struct("*").alias(row_column)))
        .filter("kept")
        .select(f"{row_column}.*")
    )


def _fails_fixed_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _compute_ratios(counts: Columns) -> np.ndarray:
    """Convert counts to ratios, which are near 0 for prose. Denominators are smoothed to reduce noise on short texts."""
    counts = {name: np.asarray(counts[name]) for name in STATISTICS}
    words = counts["n_words"] + 20
    chars = counts["word_chars"] + 100
    lines = counts["n_filled_lines"] + 5
    ratios = (
        counts["n_symbols"] / words,
        counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / words,
        counts["n_capitals"] / chars,
        counts["n_digits"] / chars,
        counts["n_signs"] / chars,
        counts["n_long_word_bytes"] / chars,
        counts["n_stutters"] / words,
    )
    return np.minimum(np.column_stack(ratios), 1.0)


def _find_best_threshold(scored: DataFrame) -> float:
    """Return the threshold with the fewest errors on a per-label score histogram, taking the median on ties."""
    score_bin = floor(col("anomaly_score") * _SCORE_STEPS)
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for quality, bin_index, count in (
        scored.groupBy(col("quality").cast("int"), score_bin).count().collect()
    ):
        histogram[quality, bin_index] = count
    if not bad_counts.any():
        return np.inf
    errors = (
        arrays.lengths_to_offsets(bad_counts)
        + good_counts.sum()
        - arrays.lengths_to_offsets(good_counts)
    )
    best_cutoffs = np.flatnonzero(errors == errors.min())
    return float(best_cutoffs[len(best_cutoffs) // 2] / _SCORE_STEPS)


def _compute_statistics(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    data = words.data
    lengths = words.ends - words.starts

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return arrays.list_counts(mask, words.text_offsets)

    word_bytes = arrays.list_sums(lengths, words.offsets)
    non_blank_lines = [
        [line for line in (text or b"").split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    ]
    equals_next_word = words.fits(2) & (words.hashes == np.roll(words.hashes, -1))
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(is_continuation(data)),
        "n_symbols": count_bytes(_IS_SYMBOL[data]),
        "n_dup_lines": [
            len(doc_lines) - len(set(doc_lines)) for doc_lines in non_blank_lines
        ],
        "n_repeat_words": arrays.list_counts(_in_repeated_window(words), words.offsets),
        "n_filled_lines": list(map(len, non_blank_lines)),
        "n_capitals": count_bytes(is_uppercase(data)),
        "n_digits": count_bytes(is_digit(data)),
        "n_signs": count_bytes((data > 32) & ~is_letter(data) & ~is_digit(data)),
        "n_long_word_bytes": arrays.list_sums(
            lengths * (lengths > LONG_WORD_BYTES), words.offsets
        ),
        "n_stutters": arrays.list_counts(equals_next_word, words.offsets),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.fits(REPEAT_WINDOW))
    window_hashes = arrays.window_hashes(
        words.hashes, range(REPEAT_WINDOW)
    ) + words.text_of.astype(np.uint64)
    duplicate_starts = starts[
        arrays.find(
            window_hashes[starts], arrays.find_duplicates(window_hashes[starts])
        )[0]
    ]
    return arrays.span_mask(
        duplicate_starts, duplicate_starts + REPEAT_WINDOW, len(words)
    )
