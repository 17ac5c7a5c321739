"""Cue words that predict the PII kind of the value after them, learned from labelled examples."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    arrays_overlap,
    col,
    explode,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    transform,
    when,
)

from porchlight.functions.columns import alias_columns, string_array_literal

# The `outcome` of a candidate that is not PII.
IMPERSONAL = "impersonal"

Cues = Mapping[str, Sequence[str]]

_CONTEXT_WORDS = 3
_MIN_EXAMPLES = 12
_MIN_PURITY = 0.9


def words_before() -> Column:
    """Return the last few words before a candidate, stopping at the previous number and splitting camelCase."""
    since_last_number = regexp_extract("before", r"[^0-9]*+\z", 0)
    words = regexp_extract_all(since_last_number, lit(r"\p{Lu}?\p{Ll}++|\p{L}++"), 0)
    return transform(
        F.slice(reverse(words), 1, _CONTEXT_WORDS), lambda word: lower(word)
    )


def learn_cues(labelled: DataFrame) -> Cues:
    """Map each `outcome` to the frequent `words` that rarely precede another. Expects a bounded candidate sample."""
    occurrences = labelled.select(
        "key", "outcome", explode("words").alias("word")
    ).distinct()
    aggregates = alias_columns(
        outcome=max_by("outcome", "count"), most=F.max("count"), total=F.sum("count")
    )
    word_stats = (
        occurrences.groupBy("word", "outcome").count().groupBy("word").agg(*aggregates)
    )
    cues = defaultdict(list)
    for row in sorted(
        word_stats.filter(
            f"most >= {_MIN_EXAMPLES} AND most >= {_MIN_PURITY} * total"
        ).collect()
    ):
        cues[row.outcome].append(row.word)
    return dict(cues)


def cue_features(cues: Cues) -> dict[str, Column]:
    """Return flags for whether a candidate's `words` contain a cue for its own `kind`, another kind, or non-PII."""

    def match_outcome(outcome: str) -> Column:
        return when(
            arrays_overlap("words", string_array_literal(cues[outcome])), outcome
        )

    matched_outcomes = array_compact(
        array(*map(match_outcome, cues)).cast("array<string>")
    )
    flags = {
        "after_own_cue": array_contains(matched_outcomes, col("kind")),
        "after_other_cue": size(
            array_except(matched_outcomes, array("kind", lit(IMPERSONAL)))
        )
        > 0,
        "after_impersonal_cue": array_contains(matched_outcomes, IMPERSONAL),
    }
    return {name: flag.cast("int") for name, flag in flags.items()}
