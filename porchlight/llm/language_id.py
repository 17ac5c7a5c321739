"""Word-level language identification for texts that may switch between languages.

Labels are only available per document, so training texts are split into short spans of words, and spans from
different documents are concatenated. This gives a label for every word and synthetic language switches to
learn from. Training uses iterative parameter mixing: each task trains on its partition of the spans, and the
weights are averaged after every epoch (McDonald, Hall and Mann, 2010). See `crf` for the model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    when,
    xxhash64,
)

from porchlight.errors import SchemaError
from porchlight.llm import arrays, exchange, vectors
from porchlight.llm.batches import Columns, annotate, map_batches
from porchlight.llm.crf import Crf, Lexicon
from porchlight.llm.saving import load_parameters, save_parameters
from porchlight.llm.tables import (
    sampling_threshold,
    row_key,
    store,
    text_bytes,
    uniform,
)
from porchlight.llm.words import Words
from porchlight.operators.frames import constant_table

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 400
MAX_LANGUAGES = 256
LEXICON_RUNS = 200
HASH_BITS = 17
PASSES = 2

_RUN = r"(?:\S{1,64}+\s*+){1,24}"
_RUNS_PER_CHAIN = 3
_RUNS_PER_STEP = 48
_RUNS_PER_TRAINER = 5000
_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, start_word: long, end_word: long>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A conditional random field (CRF) whose labels index into `languages`, ordered most frequent first."""

    languages: tuple[str, ...]
    crf: Crf | None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        docs_per_language: int = DOCS_PER_LANGUAGE,
        passes: int = PASSES,
    ) -> LanguageIdentifier:
        """Train on the full `text` and the `lang` of at most `docs_per_language` ids per language.

        Documents are sampled by a hash of the id. Rows with a null `lang` are ignored.
        """
        languages, sample = _sample_by_language(
            docs.filter(col("lang").isNotNull()), docs_per_language
        )
        if not languages:
            return cls((), None)
        exploded_spans = posexplode(regexp_extract_all("text", lit(_RUN), 0)).alias(
            "place", "text"
        )
        spans = sample.select("draw", "label", exploded_spans)
        spans = store(
            spans.select(
                xxhash64("draw", "place", "text").alias("draw"), "label", text_bytes()
            )
        )
        span_counts = dict(spans.groupBy("label").count().collect())
        num_labels = len(languages)
        lexicon = _build_lexicon(
            spans, [span_counts.get(label, 0) for label in range(num_labels)]
        )
        num_trainers = sum(span_counts.values()) // _RUNS_PER_TRAINER + 1
        spans = spans.withColumn("trainer", pmod("draw", lit(num_trainers)))
        crf = Crf.from_vector(
            lexicon, num_labels, np.zeros(num_labels * (num_labels + 2**HASH_BITS))
        )
        for _ in range(passes):
            crf = _train_epoch(crf, spans, num_trainers)
        return cls(languages, crf)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageIdentifier:
        params = load_parameters(spark, folder, "language_id")
        if not (languages := tuple(params["languages"].tolist())):
            return cls((), None)
        lexicon = Lexicon(params["words"], params["label_sets"])
        return cls(
            languages, Crf.from_vector(lexicon, len(languages), params["vector"])
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        crf_params = (
            {"vector": self.crf.to_vector(), **asdict(self.crf.lexicon)}
            if self.crf
            else {}
        )
        save_parameters(
            spark, folder, "language_id", languages=self.languages, **crf_params
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `segments`, using only each row's `text`.

        The prediction is the language with the largest expected fraction of the words, and the score is that
        fraction. Ties go to the more frequent language. Segments are runs of words with the same most likely
        language. A text without letters, or any text if the model had no training data, gets `und` with
        score 0 and no segments. See the package docs for other columns.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        text_with_letters = when(
            col("text").cast("string").rlike(r"\p{L}"), text_bytes()
        )
        return annotate(
            docs,
            text_with_letters,
            lambda texts: broadcast_model.value._identify(texts),
            _RESULT_SCHEMA,
        )

    def _identify(self, texts: pa.Array) -> Columns:
        if self.crf is None:
            undetermined = {"lang_pred": UNDETERMINED, "score": 0.0, "segments": []}
            return {name: [value] * len(texts) for name, value in undetermined.items()}
        words = Words.normalized(texts)
        label_names = pa.array([*self.languages, UNDETERMINED])
        has_letters = texts.is_valid()
        marginals = self.crf.marginals(words)
        expected_counts = (
            np.array([arrays.list_sums(row, words.offsets) for row in marginals])
            + 1e-12
        )
        labels = marginals.argmax(axis=0)
        starts = np.flatnonzero(
            arrays.is_run_start(labels) | arrays.is_run_start(words.text_of)
        )
        first_word = words.offsets[words.text_of[starts]]
        segment_bounds = {
            "start_word": starts - first_word,
            "end_word": np.append(starts, len(words))[1:] - first_word,
        }
        offsets = np.searchsorted(starts, words.offsets)
        return {
            "lang_pred": label_names.take(
                np.where(
                    has_letters, expected_counts.argmax(axis=0), len(self.languages)
                )
            ),
            "score": np.where(
                has_letters,
                expected_counts.max(axis=0) / expected_counts.sum(axis=0),
                0,
            ),
            "segments": arrays.struct_lists(
                offsets, lang=label_names.take(labels[starts]), **segment_bounds
            ),
        }


def _sample_by_language(
    labelled_docs: DataFrame, docs_per_language: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the languages and a stratified sample with columns `draw`, `label` and `text`."""
    rows = labelled_docs.select(
        col("lang").cast("string"), uniform(row_key()).alias("draw"), "text"
    )
    lang_counts = dict(
        rows.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise SchemaError(f"lang has more than {MAX_LANGUAGES} distinct values")

    def filter_by_threshold(thresholds: Mapping[str, float]) -> DataFrame:
        lookup = [
            (lang, label, thresholds.get(lang))
            for label, lang in enumerate(lang_counts)
        ]
        lookup = constant_table(
            labelled_docs.sparkSession, lookup, "lang string, label int, limit double"
        )
        return rows.join(broadcast(lookup), "lang").filter(col("draw") <= col("limit"))

    candidates = filter_by_threshold(
        {
            lang: sampling_threshold(docs_per_language, count)
            for lang, count in lang_counts.items()
        }
    )
    exact_threshold = array_max(
        F.slice(sort_array(collect_set("draw")), 1, docs_per_language)
    )
    sample = filter_by_threshold(
        dict(candidates.groupBy("lang").agg(exact_threshold).collect())
    )
    return tuple(lang_counts), sample.select("draw", "label", "text").distinct()


def _build_lexicon(spans: DataFrame, span_counts: Sequence[int]) -> Lexicon:
    """Collect words that occur at least once per `LEXICON_RUNS` spans of a language, bounding the lexicon size."""

    def explode_words(batch: pa.RecordBatch) -> Columns:
        words = Words.normalized(batch["text"])
        return {
            "label": batch["label"].take(words.text_of),
            "word": words.hashes.view(np.int64),
        }

    counts = (
        map_batches(spans, explode_words, "label int, word long")
        .groupBy("label", "word")
        .count()
    )
    min_count = lit([max(count / LEXICON_RUNS, 2.0) for count in span_counts])[
        col("label")
    ]
    frequent_words = counts.filter(col("count") >= min_count).groupBy("word")
    entries = frequent_words.agg(bit_xor(xxhash64("label")).alias("labels")).toArrow()
    return Lexicon(
        entries["word"].to_numpy().view(np.uint64), entries["labels"].to_numpy()
    )


def _train_epoch(crf: Crf, spans: DataFrame, num_trainers: int) -> Crf:
    lexicon = crf.lexicon
    num_labels = len(crf.weights)
    initial_weights = crf.to_vector()
    broadcast_weights = spans.sparkSession.sparkContext.broadcast(initial_weights)

    def compute_weight_delta(_trainer: int, rows: pa.Table) -> Columns:
        local_model, squared_gradients = (
            Crf.from_vector(lexicon, num_labels, vector)
            for vector in (broadcast_weights.value, broadcast_weights.value * 0 + 1)
        )
        for batch in rows.sort_by("draw").combine_chunks().to_batches(_RUNS_PER_STEP):
            words = Words.normalized(batch["text"])
            sequence_offsets = np.append(
                words.text_offsets[:-1:_RUNS_PER_CHAIN], len(words.data)
            )
            sequences = Words(words.data, sequence_offsets, words.starts, words.ends)
            local_model.learn(
                sequences, batch["label"].to_numpy()[words.text_of], squared_gradients
            )
        return vectors.to_blocks(local_model.to_vector() - broadcast_weights.value)

    total_delta = vectors.tree_sum(
        exchange.per_group(
            spans, "trainer", compute_weight_delta, vectors.BLOCK_SCHEMA
        ),
        num_trainers,
        len(initial_weights),
    )
    broadcast_weights.unpersist()
    return Crf.from_vector(
        lexicon, num_labels, initial_weights + total_delta / num_trainers
    )
