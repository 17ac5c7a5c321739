"""Index a benchmark by its distinct windows of word hashes, and match excerpts against subsets of the index.

A window shared by many items, such as part of an instruction, is deduplicated to one row. Matching avoids
pairwise comparison: two windows differ only at masked positions if and only if their masked hashes are equal.
The cost therefore scales with the sum of the window counts on the two sides rather than their product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from porchlight.functions.columns import alias_columns
from porchlight.llm import arrays
from porchlight.llm.batches import Columns, map_partitions
from porchlight.llm.seeds import OverlapRule
from porchlight.llm.tables import text_bytes
from porchlight.llm.words import Words

MATCH_SPAN_SCHEMA = "key long, row long, start_word long, end_word long, width int, substitutions int, n_items long, item_id long"

_WINDOW_BATCH_SIZE = 2**18
_WINDOWS_PER_BUCKET = 1024


def distinct_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct window's `words`, item count `n_items`, minimum `item_id` and `home`.

    `home` is a bucketing hash shared by adjacent windows, so they can be assigned to the same block.
    """
    items = benchmark.select(col("item_id").cast("long"), text_bytes()).distinct()
    items = items.withColumn("home", xxhash64("text"))

    def extract_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        return (
            columns for batch in batches for columns in _extract_windows(batch, rule)
        )

    windows = map_partitions(
        items, extract_partition_windows, "words binary, item_id long, home long"
    )
    return windows.groupBy("words").agg(
        *alias_columns(n_items=count("*"), item_id=F.min("item_id"), home=F.min("home"))
    )


def seed_hashes(windows: pa.Table | pa.RecordBatch, rule: OverlapRule) -> np.ndarray:
    """Return the distinct seed hashes of rows from `distinct_windows`, in ascending order."""
    seeds = [
        _hash_seed(matrix, positions)
        for _, matrix in _group_by_width(windows)
        for positions in rule.placements(len(matrix))
    ]
    return arrays.distinct(np.concatenate([np.zeros(0, np.uint64), *seeds]))


@dataclass(frozen=True)
class WindowMatcher:
    rule: OverlapRule

    def stretches(self, windows: pa.Table, excerpts: pa.Table) -> Columns:
        """Merge matching windows into maximal spans of the excerpts, and return each span with its best match.

        The best match is the widest, with ties broken by fewest substitutions, fewest items, then lowest item id.
        """
        windows = windows.sort_by([("n_items", "ascending"), ("item_id", "ascending")])
        words = Words.segmented(excerpts["text"])
        matches = np.hstack(
            [np.zeros((4, 0), np.int64), *self._matches(windows, words)]
        )
        start, width, substitutions, window_idx = matches[:, np.argsort(matches[0])]
        text_idx = words.text_of[start]
        max_end = np.maximum.accumulate(start + width)
        is_span_start = arrays.is_run_start(text_idx) | (start > np.roll(max_end, 1))
        best_idx = np.lexsort(
            (window_idx, substitutions, -width, is_span_start.cumsum())
        )[is_span_start]
        base_offset = (
            words.offsets[text_idx[is_span_start]]
            - excerpts["first_word"].to_numpy()[text_idx[is_span_start]]
        )
        return {
            **{
                name: excerpts[name].take(text_idx[is_span_start])
                for name in ("key", "row")
            },
            **{
                name: windows[name].take(window_idx[best_idx])
                for name in ("n_items", "item_id")
            },
            "start_word": start[is_span_start] - base_offset,
            "end_word": max_end[np.roll(is_span_start, -1)] - base_offset,
            "width": width[best_idx],
            "substitutions": substitutions[best_idx],
        }

    def _matches(self, windows: pa.Table, words: Words) -> Iterator[np.ndarray]:
        """Yield matrices with a column per match: start, width, minimum substitutions and first nearest window."""
        for window_idx, references in _group_by_width(windows):
            starts = np.flatnonzero(words.fits(width := len(references)))
            for batch_starts in np.array_split(
                starts, len(starts) // _WINDOW_BATCH_SIZE + 1
            ):
                distances, nearest = self._nearest(
                    words.hashes[batch_starts + np.arange(width)[:, None]], references
                )
                is_match = nearest < len(window_idx)
                yield np.array(
                    [
                        batch_starts[is_match],
                        np.full(is_match.sum(), width),
                        distances[is_match],
                        window_idx[nearest[is_match]],
                    ]
                )

    def _nearest(
        self, queries: np.ndarray, references: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (width, num_queries), num_refs = queries.shape, references.shape[1]
        query_mask = np.zeros(num_queries, bool)
        ref_mask = np.zeros(num_refs, bool)
        for positions in self.rule.placements(width):
            query_seeds = _hash_seed(queries, positions)
            ref_seeds = _hash_seed(references, positions)
            hits, _ = arrays.find(query_seeds, arrays.distinct(ref_seeds))
            query_mask[hits] = ref_mask[
                arrays.find(ref_seeds, arrays.distinct(query_seeds[hits]))[0]
            ] = True
        # The out-of-range index `num_refs` is the sentinel for no match.
        distances = np.zeros(num_queries, np.int64)
        nearest = np.full(num_queries, num_refs)
        candidates = np.append(np.flatnonzero(ref_mask), num_refs)
        ref_terms = _positional_hashes(references[:, ref_mask])
        for distance in range(
            1 + self.rule.substitutions * (width == self.rule.window)
        ):
            unmatched = np.flatnonzero(query_mask & (nearest == num_refs))
            distances[unmatched], query_terms = distance, _positional_hashes(
                queries[:, unmatched]
            )
            for masked_positions in map(
                list, combinations(range(width), distance) if len(unmatched) else ()
            ):
                query_keys, ref_keys = (
                    terms[-1] - terms[masked_positions].sum(axis=0)
                    for terms in (query_terms, ref_terms)
                )
                first_match = candidates[
                    pc.index_in(query_keys, pa.array(ref_keys)).fill_null(-1).to_numpy()
                ]
                nearest[unmatched] = np.minimum(nearest[unmatched], first_match)
        return distances, nearest


def _extract_windows(items: pa.RecordBatch, rule: OverlapRule) -> Iterator[Columns]:
    words = Words.segmented(items["text"])
    is_start = words.fits(rule.window)
    is_start[words.offsets[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(
        is_start & (words.counts >= rule.min_item_words)[words.text_of]
    )
    dedup_keys = arrays.window_hashes(
        words.hashes, range(rule.window)
    ) + words.text_of.astype(np.uint64)
    starts = starts[arrays.factorize(dedup_keys[starts])[1]]
    for batch_starts in np.array_split(starts, len(starts) // _WINDOW_BATCH_SIZE + 1):
        item_idx = words.text_of[batch_starts]
        widths = np.minimum(words.counts[item_idx], rule.window)
        yield {
            "words": arrays.binary_array(
                words.hashes[arrays.concat_ranges(batch_starts, widths)],
                arrays.lengths_to_offsets(widths),
            ),
            "item_id": items["item_id"].take(item_idx),
            "home": items["home"].to_numpy()[item_idx]
            + (batch_starts - words.offsets[item_idx]) // _WINDOWS_PER_BUCKET,
        }


def _group_by_width(
    windows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the window indices and a matrix of word hashes with one column per window."""
    data, offsets = arrays.flat_bytes(windows["words"])
    widths = np.diff(offsets) // 8
    for width in arrays.distinct(widths):
        window_idx = np.flatnonzero(widths == width)
        yield window_idx, data.view(np.uint64)[
            offsets[window_idx] // 8 + np.arange(width)[:, None]
        ]


def _hash_seed(matrix: np.ndarray, positions: list[int]) -> np.ndarray:
    """Hash the words at `positions`, matching the result of `arrays.window_hashes` on the full text."""
    seed = np.zeros(matrix.shape[1], np.uint64)
    for position in positions:
        seed = seed * arrays.GOLDEN_RATIO_64 + matrix[position]
    return arrays.mix(seed)


def _positional_hashes(matrix: np.ndarray) -> np.ndarray:
    """Hash each word with its position and append a row of sums, so any word can be masked by subtraction."""
    terms = arrays.mix(matrix + np.arange(len(matrix), dtype=np.uint64)[:, None])
    return np.vstack([terms, terms.sum(axis=0)])
