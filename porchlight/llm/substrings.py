"""Substring deduplication using fixed-block anchors.

1. Split each text into non-overlapping blocks of half a window. Every window contains a full block,
   including the first occurrence of a repeated window. These anchor blocks form the index.
2. Probe the index with the rolling hash at every word. Text without hits has no duplicates, which
   rules out most of the corpus.
3. Extend each hit to every full window that contains it. Group equal windows by fingerprint and keep
   the minimum id, so occurrences are never joined pairwise.
4. Merge the windows that also occur earlier into maximal repeated spans.

Fingerprints are 64-bit hashes, compared within a bounded shard selected by a second hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from porchlight.errors import ConfigurationError
from porchlight.llm import arrays, exchange
from porchlight.llm.batches import Columns
from porchlight.llm.words import Words

_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start_word: long, end_word: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, chunk_bytes: int = exchange.CHUNK_BYTES
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Duplicates are detected on the original input.
    Adds `n_words`, `n_removed` and `repeats`, the removed spans as zero-based, end-exclusive word offsets.
    Whitespace after a removed word is also removed; the rest of the text is unchanged.

    Texts shorter than the window are left intact. Rows with the same id are ordered deterministically by text,
    and among identical rows one keeps its words. See the package docs for nulls and other columns.
    """
    if window < 1:
        raise ConfigurationError("a window needs at least one word")
    chunks = exchange.Chunks.of(docs, chunk_bytes)
    search = _AnchorSearch(window, shards=chunks.count)
    probes = chunks.send(
        search.anchors_and_probes, exchange.message_schema("keys", "is_anchor")
    )
    hits = exchange.per_group(
        probes, "to", _emit_anchor_matches, exchange.message_schema("keys")
    )
    candidates = chunks.receive(
        hits, search.extend_hits, exchange.message_schema("keys", "first_id", "recurs")
    )
    duplicates = exchange.per_group(
        candidates,
        "to",
        _find_duplicate_windows,
        exchange.message_schema("keys", "is_first"),
    )
    return chunks.annotate(duplicates, search.cut_repeats, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _AnchorSearch:
    window: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def anchors_and_probes(self, chunk: int, rows: pa.Table) -> Columns:
        """Emit the chunk's anchor and probe keys. An anchor also probes only if another anchor has the same words."""
        words = Words.of(rows["text"])
        keys = exchange.short_keys(self._rolling_hashes(words), self.shards)
        is_full_block = words.fits(self.block)
        is_aligned = (
            np.arange(len(words)) - words.offsets[words.text_of]
        ) % self.block == 0
        block_keys = keys[is_full_block & is_aligned]
        anchors = arrays.distinct(block_keys)
        probes = arrays.distinct(
            np.concatenate(
                [keys[is_full_block & ~is_aligned], arrays.find_duplicates(block_keys)]
            )
        )
        is_anchor = np.repeat([True, False], [len(anchors), len(probes)])
        return exchange.pack_short_keys(
            np.concatenate([anchors, probes]), chunk, is_anchor=is_anchor
        )

    def extend_hits(self, chunk: int, rows: pa.Table, hits: pa.Table) -> Columns:
        """Emit each distinct window around a hit, with its minimum document id and whether it recurs in the chunk."""
        words = Words.of(rows["text"])
        rolling_hashes = self._rolling_hashes(words)
        hit_indices, _ = arrays.find(
            exchange.short_keys(rolling_hashes, self.shards),
            np.sort(exchange.unpack_short_keys(hits)),
        )
        covers_hit = arrays.span_mask(
            hit_indices - self.block + 1, hit_indices + 1, len(words)
        )
        starts = np.flatnonzero(covers_hit & words.fits(self.window))
        head, tail = self._halves(rolling_hashes, starts)
        keys = _fingerprint(head, tail)
        shard_ids = _fingerprint(~tail, head) % np.uint64(self.shards)
        group_ids, unique_indices = arrays.factorize(keys)
        first_id = arrays.group_minima(
            group_ids, rows["key"].to_numpy()[words.text_of[starts]]
        )
        order = np.argsort(shard_ids[unique_indices], kind="stable")
        output_indices = unique_indices[order]
        recurs = np.bincount(group_ids)[order] > 1
        return exchange.pack_messages(
            shard_ids[output_indices],
            chunk,
            keys=keys[output_indices],
            first_id=first_id[order],
            recurs=recurs,
        )

    def cut_repeats(self, rows: pa.Table, duplicates: pa.Table) -> Columns:
        order = np.lexsort((rows["draw"].to_numpy(), rows["key"].to_numpy()))
        words = Words.of(rows["text"].take(order))
        duplicate_starts = self._later_occurrences(words, duplicates)
        is_removed = arrays.span_mask(
            duplicate_starts, duplicate_starts + self.window, len(words)
        )
        starts, ends = arrays.true_runs(is_removed, words.offsets)
        first_word = words.offsets[words.text_of[starts]]
        spans = {"start_word": starts - first_word, "end_word": ends - first_word}
        inverse_order = np.argsort(order)
        return {
            "text": arrays.null_where(
                rows["text"].is_null(),
                _remove_spans(words, starts, ends).take(inverse_order),
            ),
            "n_words": words.counts[inverse_order],
            "n_removed": arrays.list_counts(is_removed, words.offsets)[inverse_order],
            "repeats": arrays.struct_lists(
                np.searchsorted(starts, words.offsets), **spans
            ).take(inverse_order),
        }

    def _later_occurrences(self, words: Words, duplicates: pa.Table) -> np.ndarray:
        """Return the start positions of duplicate windows, excluding each one's first occurrence in the corpus."""
        keys = exchange.unpack(duplicates, "keys", np.uint64)
        order = np.argsort(keys)
        starts = np.flatnonzero(words.fits(self.window))
        match_indices, key_indices = arrays.find(
            _fingerprint(*self._halves(self._rolling_hashes(words), starts)),
            keys[order],
        )
        first_match = np.full(len(keys), len(starts))
        np.minimum.at(first_match, key_indices, match_indices)
        is_original = exchange.unpack(duplicates, "is_first", bool)[order][
            key_indices
        ] & (match_indices == first_match[key_indices])
        return starts[match_indices[~is_original]]

    def _rolling_hashes(self, words: Words) -> np.ndarray:
        return arrays.window_hashes(words.hashes, range(self.block))

    def _halves(
        self, rolling_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each window's first and last blocks, which together cover the window."""
        return rolling_hashes[starts], rolling_hashes[starts + self.window - self.block]


def _fingerprint(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    return arrays.mix(head * arrays.GOLDEN_RATIO_64 + tail)


def _emit_anchor_matches(shard: int, mail: pa.Table) -> Columns:
    """Send each matched key to both the chunks that hold the anchor and the chunks that probed for it."""
    keys = exchange.unpack(mail, "keys", np.uint32)
    match_indices, anchor_indices = arrays.find(
        keys, np.sort(keys[exchange.unpack(mail, "is_anchor", bool)])
    )
    hit_indices = match_indices[np.bincount(anchor_indices)[anchor_indices] > 1]
    return exchange.pack_messages(
        exchange.unpack_senders(mail, "keys", np.uint32)[hit_indices],
        shard,
        keys=keys[hit_indices],
    )


def _find_duplicate_windows(shard: int, mail: pa.Table) -> Columns:
    """Return duplicate windows to their source chunks, flagging the chunk with the first occurrence of each."""
    keys = exchange.unpack(mail, "keys", np.uint64)
    ids = exchange.unpack(mail, "first_id", np.int64)
    group_ids, _ = arrays.factorize(keys)
    senders = exchange.unpack_senders(mail, "keys", np.uint64)
    # Break ties on the minimum document id by taking the lowest-numbered chunk, which holds the earliest row.
    candidate_chunks = np.where(
        ids == arrays.group_minima(group_ids, ids)[group_ids],
        senders,
        np.iinfo(senders.dtype).max,
    )
    is_first = (
        candidate_chunks == arrays.group_minima(group_ids, candidate_chunks)[group_ids]
    )
    is_duplicate = (np.bincount(group_ids)[group_ids] > 1) | exchange.unpack(
        mail, "recurs", bool
    )
    return exchange.pack_messages(
        senders[is_duplicate],
        shard,
        keys=keys[is_duplicate],
        is_first=is_first[is_duplicate],
    )


def _remove_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        next_word_starts, words.text_offsets[words.text_of[starts] + 1]
    )
    bytes_removed_before = arrays.lengths_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(starts, words.offsets)
    ]
    remaining_bytes = words.data[
        ~arrays.span_mask(byte_starts, byte_ends, len(words.data))
    ]
    return arrays.binary_array(
        remaining_bytes, words.text_offsets - bytes_removed_before
    )
