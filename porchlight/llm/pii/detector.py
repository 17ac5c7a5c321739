"""PII detector training, span detection and redaction."""

from __future__ import annotations

import json
from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    decode,
    desc,
    encode,
    flatten,
    floor,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from porchlight.functions.columns import holds, alias_columns, string_array_literal
from porchlight.llm.pii import candidates
from porchlight.llm.pii.boosting import BoostedTrees
from porchlight.llm.pii.cues import (
    IMPERSONAL,
    Cues,
    cue_features,
    learn_cues,
    words_before,
)
from porchlight.llm.saving import load_parameters, save_parameters
from porchlight.llm.tables import bounded_sample, store, uniform, join_results
from porchlight.operators.frames import with_columns_once
from porchlight.sizing import materialize_lookup

MAX_EXAMPLES = 100_000
MISS_COST = 2.0

_SCORE_STEPS = 100
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_rule: boolean, score: double>>"


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII by selecting candidates whose boosted-tree score is at or above the threshold for their kind."""

    cues: Cues
    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        miss_cost: float = MISS_COST,
    ) -> PiiDetector:
        """Train on rows of `doc_id`, `text` and `spans`, an array of ground-truth `kind`, `start` and `end`.

        Cues and trees are fitted on at most `max_examples` candidates from three quarters of the texts. All
        candidates from the held-out quarter calibrate the thresholds, with a false negative costing `miss_cost`
        times a false positive. A kind with no positive calibration example is detected by the fixed rules only.
        """
        sample_key = uniform("key", "kind", "start", "end")
        is_calibration = pmod(xxhash64("key"), lit(4)) == 0
        labelled = store(
            _label_candidates(examples).withColumns(
                {"draw": sample_key, "calibrates": is_calibration}
            )
        )
        training = bounded_sample(
            labelled.filter(~col("calibrates")), col("draw"), max_examples
        )
        cues = learn_cues(training)
        cue_columns = cue_features(cues)
        trees = BoostedTrees.fit(
            training.withColumns(cue_columns),
            [*candidates.candidate_features(), *cue_columns],
        )
        return cls(
            cues,
            trees,
            _calibrate_thresholds(
                with_columns_once(labelled.filter("calibrates"), cue_columns),
                trees,
                miss_cost,
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PiiDetector:
        params = load_parameters(spark, folder, "pii")
        return cls(
            json.loads(params.pop("cues")),
            BoostedTrees.from_json(params.pop("trees")),
            thresholds=params,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        save_parameters(
            spark,
            folder,
            "pii",
            cues=json.dumps(self.cues),
            trees=self.trees.to_json(),
            **self.thresholds,
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add `pii`: an array of `kind`, `start`, `end`, `by_rule` and `score`, sorted by start and then kind.

        Offsets are zero-based, end-exclusive and in code points. Matches that pass a fixed rule are always
        kept, with score 1. Spans selected by the classifier are kept unless another span contains them. Rows
        are scanned independently, and null text has no spans. See the package documentation for other columns.
        """
        thresholds = create_map(
            *(lit(item) for pair in self.thresholds.items() for item in pair)
        )
        featurized = with_columns_once(
            _featurize_candidates(docs), cue_features(self.cues)
        )
        scored = with_columns_once(featurized, {"score": self._score()})
        selected = scored.filter(
            coalesce("by_rule", col("score") >= thresholds[col("kind")])
        )
        selected = selected.withColumn("by_rule", holds(col("by_rule")))
        span_window = Window.partitionBy("key").orderBy(
            "start", *map(desc, ("end", "by_rule", "score", "kind"))
        )
        max_previous_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = selected.withColumn(
            "contained", holds(max_previous_end >= col("end"))
        ).filter("by_rule or not contained")
        span = struct("kind", "start", "end", "by_rule", "score").alias("span")
        sortable_span = struct(
            "start",
            array_position(string_array_literal(candidates.KINDS), col("kind")),
            span,
        )
        spans_by_key = spans.groupBy("key").agg(
            sort_array(collect_list(sortable_span))["span"].alias("pii")
        )
        return join_results(
            docs, _row_hash(), materialize_lookup(spans_by_key)
        ).withColumn("pii", coalesce("pii", array().cast(_SPANS_TYPE)))

    def _score(self) -> Column:
        return coalesce(col("by_rule").cast("double"), self.trees.probability())


def redact(docs: DataFrame) -> DataFrame:
    """Replace each span in `pii` with a marker such as `[EMAIL]`. Overlapping spans use the first span's marker."""
    spans = col("pii")

    def redact_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(BOM_UTF32_BE), byte_slice), "UTF-32")

        def render_segment(span: Column, previous_end: Column) -> Column:
            text_with_marker = concat(
                slice_text(previous_end, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            trailing_text = slice_text(previous_end, length(utf32_bytes) / 4)
            return when(span.isNull(), trailing_text).when(
                span["start"] >= previous_end, text_with_marker
            )

        # With starts and ends sorted independently, unredacted text lies only between end n and start n + 1.
        ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
        return array_join(zip_with(spans, ends, render_segment), "")

    # UTF-32 uses four bytes per code point, so seeking to an offset takes constant time.
    redacted_text = transform(
        array(encode(make_valid_utf8("text"), "UTF-32")), redact_text
    )[0]
    return docs.withColumn(
        "text", when(size(spans) > 0, redacted_text).otherwise(col("text"))
    )


def _row_hash() -> Column:
    """Build a join key from id and text hashes, to distinguish rows sharing an id and avoid skew from duplicate texts."""
    return struct(*alias_columns(id=xxhash64("doc_id"), text=xxhash64("text"))).alias(
        "key"
    )


def _featurize_candidates(docs: DataFrame) -> DataFrame:
    candidate_spans = candidates.generate_candidates(
        docs.select(_row_hash(), col("text").cast("string"))
    )
    needs_scoring = col("by_rule").isNull()
    features = {**candidates.candidate_features(), "words": words_before()}
    return with_columns_once(
        candidate_spans,
        {name: when(needs_scoring, feature) for name, feature in features.items()},
    )


def _label_candidates(examples: DataFrame) -> DataFrame:
    """Return the classifier's candidates with a `label`, and the overlapping ground-truth span's kind as `outcome`.

    Candidates that have the correct kind but cover only part of the span are ambiguous and are dropped.
    """
    ground_truth = examples.groupBy(_row_hash()).agg(
        flatten(collect_set("spans")).alias("spans")
    )
    overlapping_span = get(
        F.filter(
            "spans",
            lambda span: (span["start"] < col("end")) & (span["end"] > col("start")),
        ),
        0,
    )
    covers_span = (col("start") <= overlapping_span["start"]) & (
        col("end") >= overlapping_span["end"]
    )
    outcome = coalesce(overlapping_span["kind"], lit(IMPERSONAL))
    label_columns = {"outcome": outcome, "label": outcome == col("kind")}
    candidate_spans = (
        _featurize_candidates(examples)
        .filter(col("by_rule").isNull())
        .join(ground_truth.hint("merge"), "key")
    )
    return (
        candidate_spans.withColumns(label_columns)
        .filter(~col("label") | covers_span)
        .drop("spans", "value", "before", "after")
    )


def _calibrate_thresholds(
    labelled: DataFrame, trees: BoostedTrees, miss_cost: float
) -> dict[str, float]:
    """Return the threshold with the lowest misclassification cost for each kind, taking the median on ties."""
    score_bin = floor(trees.probability() * _SCORE_STEPS).alias("step")
    histogram = (
        labelled.select("kind", "label", score_bin)
        .groupBy("kind", "label", "step")
        .count()
        .collect()
    )

    def find_threshold(kind: str) -> float:
        bins = [row for row in histogram if row.kind == kind]
        if not any(row.label for row in bins):
            return float("inf")
        costs = [
            sum(
                row["count"] * (miss_cost if row.label else 1)
                for row in bins
                if row.label != (row.step >= cutoff)
            )
            for cutoff in range(_SCORE_STEPS + 1)
        ]
        best_cutoffs = [
            cutoff for cutoff, cost in enumerate(costs) if cost == min(costs)
        ]
        return best_cutoffs[len(best_cutoffs) // 2] / _SCORE_STEPS

    return {kind: find_threshold(kind) for kind in candidates.KINDS}
