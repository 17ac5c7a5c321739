"""Token alignment between two tokenizers, for cross-vocabulary distillation.

Token boundaries common to both tokenizations split them into *groups* that cover the same bytes. A group's
last token from each side forms a *link*: at either token, a model has consumed the same text prefix.
The `diagonals` module finds the groups.

Text is never shuffled. One token in a link is always a suffix of the other, so the number of distinct links
is bounded by the total bytes in both vocabularies. Link counts can therefore be broadcast for any corpus size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from porchlight.llm import arrays
from porchlight.llm.batches import Columns, annotate, map_partitions
from porchlight.llm.diagonals import find_common_boundaries
from porchlight.llm.tables import text_bytes
from porchlight.llm.tokenizing import Tokenizer

# Alignment uses about 60 bytes of memory per byte of text.
_MAX_BATCH_BYTES = 2**20
_LANE_TOKENS = 128
_ALIGNMENT_SCHEMA = "a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>, links array<long>"
_SUMMARY_SCHEMA = "n_a long, n_b long, groups_sha256 string, links array<long>"


def align(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Prefix each text with a space, encode it with both tokenizers, and align the tokens.

    Adds `a_ids` and `b_ids`; `a_cuts` and `b_cuts`, each group's starting token offset followed by the token count;
    and `links`, one per group, packing the token id from `a` in the upper 32 bits and the id from `b` in the lower.

    Rows are aligned independently. A row has no tokens if its text is null or empty, or does not round-trip
    through both tokenizers. See `porchlight.llm` for how other columns are handled.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast((a, b))
    return annotate(
        docs,
        text_bytes(),
        lambda texts: _map_sub_batches(align_batch, *tokenizers_bc.value, texts),
        _ALIGNMENT_SCHEMA,
    )


def summarize_alignment(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Align tokens like `align`, but summarize the ids and group boundaries within each task for reporting.

    Adds `links`, the token counts `n_a` and `n_b`, and `groups_sha256`: the digest of the grouped ids serialized as
    `a1,a2|b1;a3|b2,b3`, or an empty string if the text has no tokens.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast((a, b))
    return annotate(
        docs,
        text_bytes(),
        lambda texts: _map_sub_batches(_summarize_batch, *tokenizers_bc.value, texts),
        _SUMMARY_SCHEMA,
    )


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Return the `count` of links per (`a_id`, `b_id`) pair. Input rows are not deduplicated."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            links, counts = (
                field.to_numpy()
                for field in batch["links"]
                .flatten()
                .drop_null()
                .value_counts()
                .flatten()
            )
            yield {"a_id": links >> 32, "b_id": links & 0xFFFFFFFF, "count": counts}

    partial_counts_df = map_partitions(
        aligned_df.select("links"), count_links, "a_id int, b_id int, count long"
    )
    return partial_counts_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))


def with_link_support(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add per-row link frequency metrics using `link_counts` output, which may come from another corpus.

    `count_sum` is the sum of the row's link counts. `n_best` is the number of its links that have the maximum
    count for their `b_id`, including ties. Links missing from `counts_df` contribute to neither.
    """
    a_ids, b_ids, totals = (
        column.to_numpy()
        for column in counts_df.select("a_id", "b_id", "count").toArrow().columns
    )
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, totals)
    counts_bc = aligned_df.sparkSession.sparkContext.broadcast(
        (_pack_id_pairs(a_ids, b_ids), totals, max_counts)
    )

    def compute_support(link_lists: pa.ListArray) -> Columns:
        known_links, totals, max_counts = counts_bc.value
        links = link_lists.flatten().fill_null(-1).to_numpy()
        offsets = arrays.lengths_to_offsets(
            link_lists.value_lengths().fill_null(0).to_numpy()
        )
        count = arrays.look_up(links, known_links, totals)
        is_best = (count > 0) & (
            count == max_counts.take(links & 0xFFFFFFFF, mode="clip")
        )
        return {
            "n_best": arrays.list_counts(is_best, offsets),
            "count_sum": arrays.list_sums(count, offsets),
        }

    return annotate(
        aligned_df, col("links"), compute_support, "n_best long, count_sum long"
    )


def align_batch(a: Tokenizer, b: Tokenizer, texts: pa.Array) -> Columns:
    data, offsets = arrays.flat_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    prefixed_texts = arrays.binary_array(
        np.insert(data, offsets[:-1][is_nonempty], ord(" ")),
        offsets + arrays.lengths_to_offsets(is_nonempty),
    )
    a_ids, b_ids = a.encode(prefixed_texts), b.encode(prefixed_texts)
    round_trips = _decodes_to_text(a, a_ids, prefixed_texts) & _decodes_to_text(
        b, b_ids, prefixed_texts
    )
    if not round_trips.all():
        a_ids, b_ids = (_clear_rows(ids, ~round_trips) for ids in (a_ids, b_ids))
    a_ends = _token_ends(a, a_ids)
    b_ends = _token_ends(b, b_ids)
    a_last_indices, b_last_indices = find_common_boundaries(
        a_ends, b_ends, *_split_lanes(a_ends, b_ends)
    )
    group_offsets = np.searchsorted(a_last_indices, a_ids.offsets)
    links = _pack_id_pairs(
        a_ids.values.to_numpy()[a_last_indices], b_ids.values.to_numpy()[b_last_indices]
    )
    return {
        "a_ids": a_ids,
        "b_ids": b_ids,
        "a_cuts": _group_boundaries(
            a_last_indices, a_ids.offsets.to_numpy(), group_offsets
        ),
        "b_cuts": _group_boundaries(
            b_last_indices, b_ids.offsets.to_numpy(), group_offsets
        ),
        "links": pa.ListArray.from_arrays(group_offsets, links),
    }


def _map_sub_batches(
    work: Callable[..., Columns], a: Tokenizer, b: Tokenizer, texts: pa.Array
) -> Columns:
    batch_slices = list(
        arrays.slice_by_budget(np.diff(arrays.flat_bytes(texts)[1]), _MAX_BATCH_BYTES)
    ) or [slice(0)]
    combined = pa.concat_tables(
        pa.table(work(a, b, texts[batch_slice])) for batch_slice in batch_slices
    )
    return dict(zip(combined.column_names, combined.columns))


def _summarize_batch(a: Tokenizer, b: Tokenizer, texts: pa.Array) -> Columns:
    aligned = align_batch(a, b, texts)
    token_counts = {
        f"n_{side}": aligned[f"{side}_ids"].value_lengths() for side in "ab"
    }
    digests = _group_digests(
        aligned, _ids_with_delimiters(max(len(a.tokens), len(b.tokens)))
    )
    return {**token_counts, "groups_sha256": digests, "links": aligned["links"]}


@cache
def _ids_with_delimiters(count: int) -> pa.Array:
    """Build a lookup array with three strings per token id, suffixed with `,`, `|` and `;` respectively."""
    return pa.array(
        (f"{token_id}{delimiter}" for token_id in range(count) for delimiter in ",|;"),
        pa.large_string(),
    )


def _group_digests(aligned: Columns, delimited_ids: pa.Array) -> list[str]:
    def get_group_sizes(boundaries: pa.ListArray) -> np.ndarray:
        deltas = np.diff(boundaries.values)
        return deltas[deltas > 0]

    a_ids, b_ids = aligned["a_ids"], aligned["b_ids"]
    sizes = np.column_stack(
        [get_group_sizes(aligned["a_cuts"]), get_group_sizes(aligned["b_cuts"])]
    ).ravel()
    is_a = np.repeat(np.tile([True, False], len(sizes) // 2), sizes)
    last_indices = sizes.cumsum(dtype=np.int32) - 1
    lookup_indices = np.empty(len(is_a), np.int32)
    lookup_indices[is_a], lookup_indices[~is_a] = (
        3 * a_ids.values.to_numpy(),
        3 * b_ids.values.to_numpy(),
    )
    lookup_indices[last_indices[::2]] += 1
    lookup_indices[last_indices[1::2]] += 2
    data, offsets = arrays.flat_bytes(delimited_ids.take(lookup_indices))
    byte_ranges = pairwise(offsets[a_ids.offsets.to_numpy() + b_ids.offsets.to_numpy()])
    return [
        hashlib.sha256(data[start : end - 1]).hexdigest() if end > start else ""
        for start, end in byte_ranges
    ]


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _decodes_to_text(
    tokenizer: Tokenizer, ids: pa.ListArray, texts: pa.Array
) -> np.ndarray:
    data, offsets = arrays.flat_bytes(tokenizer.tokens.take(ids.values))
    return np.asarray(
        pc.equal(arrays.binary_array(data, offsets[ids.offsets]), texts), bool
    )


def _clear_rows(ids: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    lengths = np.diff(ids.offsets)
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(lengths * ~mask),
        ids.values.filter(np.repeat(~mask, lengths)),
    )


def _token_ends(tokenizer: Tokenizer, ids: pa.ListArray) -> np.ndarray:
    return pc.binary_length(tokenizer.tokens).to_numpy()[ids.values].cumsum()


def _split_lanes(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lane offsets by sampling tokens at a fixed stride and splitting after those that end a group."""
    a_candidates = np.arange(_LANE_TOKENS, len(a_ends), _LANE_TOKENS)
    b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
    is_boundary = a_ends[a_candidates] == b_ends[b_candidates]
    return (
        np.r_[0, a_candidates[is_boundary] + 1, len(a_ends)],
        np.r_[0, b_candidates[is_boundary] + 1, len(b_ends)],
    )


def _group_boundaries(
    last_indices: np.ndarray, token_offsets: np.ndarray, group_offsets: np.ndarray
) -> pa.ListArray:
    relative_ends = (
        last_indices + 1 - np.repeat(token_offsets[:-1], np.diff(group_offsets))
    )
    return pa.ListArray.from_arrays(
        group_offsets + np.arange(len(group_offsets)),
        np.insert(relative_ends, group_offsets[:-1], 0),
    )
