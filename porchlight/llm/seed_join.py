"""Join a corpus to a benchmark of any size on their seed hashes.

1. Build a size-capped Bloom filter from the benchmark's seeds and broadcast it. A single corpus scan keeps only
   the excerpts around seeds that pass the filter. Saturation adds false positives, but never false negatives.
2. Excerpt chunks and benchmark window blocks shuffle their distinct seeds to the shards; see `exchange`.
   For each chunk seed, the shard returns a bitmask of the blocks that contain it, so a seed shared by many documents
   and items never explodes into pairs. The chunk then extracts the words around its hits for those blocks.

Block ids map to bits modulo 64, so some excerpts are routed to extra blocks, but none are lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, explode, getbit, lit, pmod, sequence, xxhash64

from porchlight.llm import arrays, exchange
from porchlight.llm.batches import Columns, map_batches
from porchlight.llm.seeds import OverlapRule, mask_positions
from porchlight.llm.tables import row_key, store, text_bytes
from porchlight.llm.window_index import seed_hashes
from porchlight.llm.words import Words

# Caps the Bloom filter at 32 MB, enough to reject nearly all clean text for benchmarks of up to about a million words.
MAX_SIEVE_CELLS = 2**22

_CELLS_PER_WINDOW = 8
# Each seed sets four bits in one cell. Its low bits select the cell, and the fields at these offsets select the bits.
_BIT_SHIFTS = (40, 46, 52, 58)
_BITS = 64
_EXCERPT_SCHEMA = "key long, row long, first_word long, text binary"


def excerpts_by_block(
    docs: DataFrame,
    windows: DataFrame,
    width_counts: Mapping[int, int],
    blocks: int,
    rule: OverlapRule,
) -> DataFrame:
    """Return the candidate excerpts for each benchmark block.

    Output columns are `block`, the document's `key` and text hash (`row`), and the excerpt's `text` and `first_word`.
    Each row of `windows` has a `block` less than `blocks`, and `width_counts` holds the window count per width. Every
    document window that shares a seed with a block is fully contained in one of that block's excerpts.
    """
    extractor = _SeedExtractor(
        rule,
        tuple(
            sorted({mask for width in width_counts for mask in rule.masks_for(width)})
        ),
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows, sum(width_counts.values()), rule)
    )
    texts = docs.select(row_key(), xxhash64("text").alias("row"), text_bytes())
    candidates = store(
        map_batches(
            texts,
            lambda rows: extractor.sift(rows, bloom_filter.value),
            _EXCERPT_SCHEMA,
        ).distinct()
    )

    num_chunks = exchange.chunk_count(candidates)
    shards = num_chunks + blocks
    seed_schema = exchange.message_schema("keys")
    candidates = candidates.withColumn(
        "chunk", pmod(xxhash64("key", "row", "first_word"), lit(num_chunks)).cast("int")
    )
    benchmark_seeds = exchange.per_group(
        windows,
        "block",
        lambda block, group: _route_seeds_to_shards(
            block, seed_hashes(group, rule), shards
        ),
        seed_schema,
    )
    corpus_seeds = exchange.per_group(
        candidates,
        "chunk",
        lambda chunk, group: _route_seeds_to_shards(
            chunk, extractor.hashes(group), shards
        ),
        seed_schema,
    )
    hits = exchange.per_group_pair(
        benchmark_seeds,
        "to",
        corpus_seeds,
        "to",
        _match_seeds,
        exchange.message_schema("keys", "blocks"),
    )
    routed = exchange.per_group_pair(
        candidates,
        "chunk",
        hits,
        "to",
        lambda _, group, messages: extractor.route(group, messages, shards),
        f"{_EXCERPT_SCHEMA}, blocks long",
    )
    target_blocks = F.filter(
        sequence(lit(0), lit(blocks - 1)),
        lambda block: getbit("blocks", block % _BITS) == 1,
    )
    return store(routed).withColumn("block", explode(target_blocks)).drop("blocks")


@dataclass(frozen=True)
class _SeedExtractor:
    rule: OverlapRule
    masks: tuple[str, ...]

    def sift(self, rows: pa.RecordBatch, bloom_filter: np.ndarray) -> Columns:
        words = Words.segmented(rows["text"])
        is_hit = np.zeros(len(words), bool)
        for mask in self.masks:
            hit_indices = _probe_bloom_filter(
                arrays.window_hashes(words.hashes, mask_positions(mask)), bloom_filter
            )
            is_hit[hit_indices] |= words.fits(len(mask))[hit_indices]
        return self._excerpts(
            rows, words, np.flatnonzero(is_hit), np.zeros(len(rows), np.int64)
        )[0]

    def hashes(self, rows: pa.Table) -> np.ndarray:
        return np.concatenate(
            [hashes for _, hashes in self._seeds(Words.segmented(rows["text"]))]
        )

    def route(self, rows: pa.Table, messages: pa.Table, shards: int) -> Columns:
        words = Words.segmented(rows["text"])
        block_lookup = exchange.unpack_short_keys(messages), exchange.unpack(
            messages, "blocks", np.int64
        )
        block_masks = np.zeros(len(words), np.int64)
        for starts, hashes in self._seeds(words):
            block_masks[starts] |= arrays.look_up(
                exchange.short_keys(hashes, shards), *block_lookup
            )
        hit_indices = np.flatnonzero(block_masks)
        excerpts, first_hits = self._excerpts(
            rows, words, hit_indices, rows["first_word"].to_numpy()
        )
        return {
            **excerpts,
            "blocks": np.bitwise_or.reduceat(block_masks[hit_indices], first_hits),
        }

    def _seeds(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the valid start positions and their seed hashes for each mask."""
        for mask in self.masks:
            starts = np.flatnonzero(words.fits(len(mask)))
            yield starts, arrays.window_hashes(words.hashes, mask_positions(mask))[
                starts
            ]

    def _excerpts(
        self,
        rows: pa.Table | pa.RecordBatch,
        words: Words,
        hit_indices: np.ndarray,
        first_words: np.ndarray,
    ) -> tuple[Columns, np.ndarray]:
        """Return the excerpts within one window of the sorted hits, and the index of each excerpt's first hit."""
        text_indices = words.text_of[hit_indices]
        starts = np.maximum(
            hit_indices - self.rule.window + 1, words.offsets[text_indices]
        )
        ends = np.minimum(
            hit_indices + self.rule.window, words.offsets[text_indices + 1]
        )
        is_first_hit = arrays.is_run_start(text_indices) | (starts > np.roll(ends, 1))
        byte_starts = words.starts[starts[is_first_hit]]
        byte_ends = words.ends[ends[np.roll(is_first_hit, -1)] - 1]
        excerpt_bytes = words.data[
            arrays.span_mask(byte_starts, byte_ends, len(words.data))
        ]
        excerpts = {
            **{
                name: rows[name].take(text_indices[is_first_hit])
                for name in ("key", "row")
            },
            "first_word": (
                first_words[text_indices] + starts - words.offsets[text_indices]
            )[is_first_hit],
            "text": arrays.binary_array(
                excerpt_bytes, arrays.lengths_to_offsets(byte_ends - byte_starts)
            ),
        }
        return excerpts, np.flatnonzero(is_first_hit)


def _build_bloom_filter(
    windows: DataFrame, count: int, rule: OverlapRule
) -> np.ndarray:
    num_cells = min(1 << (_CELLS_PER_WINDOW * count).bit_length(), MAX_SIEVE_CELLS)

    def compute_cell_bits(batch: pa.RecordBatch) -> Columns:
        seeds = seed_hashes(batch, rule).view(np.int64)
        return {
            "cell": seeds & num_cells - 1,
            "bits": np.bitwise_or.reduce(
                [_bit_mask(seeds, shift) for shift in _BIT_SHIFTS]
            ),
        }

    cell_bits = (
        map_batches(windows.select("words"), compute_cell_bits, "cell int, bits long")
        .groupBy("cell")
        .agg(bit_or("bits"))
    )
    bloom_filter, (cells, bits) = (
        np.zeros(num_cells, np.int64),
        cell_bits.toArrow().columns,
    )
    bloom_filter[cells.to_numpy()] = bits.to_numpy()
    return bloom_filter


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    seeds = hashes.view(np.int64)
    cells = bloom_filter[seeds & len(bloom_filter) - 1]
    hit_indices = np.flatnonzero(cells)
    for shift in _BIT_SHIFTS:
        hit_indices = hit_indices[
            cells[hit_indices] & _bit_mask(seeds[hit_indices], shift) != 0
        ]
    return hit_indices


def _bit_mask(seeds: np.ndarray, place: int) -> np.ndarray:
    return np.int64(1) << (seeds >> place & _BITS - 1)


def _route_seeds_to_shards(sender: int, hashes: np.ndarray, shards: int) -> Columns:
    return exchange.pack_short_keys(
        arrays.distinct(exchange.short_keys(hashes, shards)), sender
    )


def _match_seeds(shard: int, offered: pa.Table, asked: pa.Table) -> Columns:
    """Return the corpus seeds (`asked`) found in the benchmark (`offered`), each with a bitmask of matching blocks."""
    benchmark_keys = exchange.unpack(offered, "keys", np.uint32)
    corpus_keys = exchange.unpack(asked, "keys", np.uint32)
    block_bits = (
        np.int64(1) << exchange.unpack_senders(offered, "keys", np.uint32) % _BITS
    )
    order = np.argsort(benchmark_keys)
    run_starts = np.flatnonzero(arrays.is_run_start(benchmark_keys[order]))
    hit_indices, seed_indices = arrays.find(
        corpus_keys, benchmark_keys[order[run_starts]]
    )
    block_masks = np.bitwise_or.reduceat(block_bits[order], run_starts)[seed_indices]
    return exchange.pack_messages(
        exchange.unpack_senders(asked, "keys", np.uint32)[hit_indices],
        shard,
        keys=corpus_keys[hit_indices],
        blocks=block_masks,
    )
