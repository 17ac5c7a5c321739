"""Pack tokenized documents into fixed-capacity training sequences with little padding and few splits.

Each document is split into full-capacity pieces plus a remainder. Only the histogram of piece lengths, whose size
is bounded by the capacity, is collected to the driver to plan the packing; see `bin_slack`. A piece's position is
determined by its rank among pieces of the same length. Documents are hash-partitioned into bounded-size chunks, each
with its own starting ranks, so even a length shared by a third of all documents does not become a hot key.

Texts are tokenized once, and the token ids are materialized once and shuffled once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    floor,
    inline,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from porchlight.errors import ConfigurationError
from porchlight.functions.columns import alias_columns
from porchlight.llm import arrays, exchange
from porchlight.llm.batches import Columns, map_batches
from porchlight.llm.bin_slack import PackingPlan
from porchlight.llm.tables import store, text_bytes, uniform
from porchlight.llm.tokenizing import Tokenizer

CHUNK_TOKENS = 2**22

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MIN_CHUNK_TOKENS = 2**17
_TOKENIZED_SCHEMA = "draw double, doc_id long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingRule:
    """Packing settings: a sequence holds up to `capacity` tokens, and `end_id` is appended to every document.

    Every sequence except the last has at most `max_slack` unused positions. To guarantee this, pieces that
    cannot be packed that tightly are concatenated, which may split some of them once more. Set `max_slack`
    to `capacity` to never split a document that fits in one sequence.
    """

    end_id: int
    capacity: int = 4096
    max_slack: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_slack < 0 or not 0 <= self.end_id < 2**31:
            raise ConfigurationError(
                "the capacity must be positive, and neither the slack nor the end id negative"
            )


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    rule: PackingRule,
    chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    Each piece has a `doc_id` and `doc_tokens`, its `start` in the document, its `length`, a zero-based `sequence_id`,
    its `offset` in that sequence, and its token `ids` as little-endian 32-bit integers. Sequences have no gaps.

    A null or empty text yields only `end_id`. Duplicate rows are each packed, and a null `doc_id` stays null.
    Pieces of equal length are ordered by a hash of id and text, so the result is independent of the input
    partitioning. Other columns are ignored, and an empty input yields no pieces.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(tokenizer)
    storage_dtype = np.min_scalar_type(max(len(tokenizer.tokens), rule.end_id))
    texts = docs.select(col("doc_id").cast("long"), text_bytes()).withColumn(
        "draw", uniform("doc_id", "text")
    )
    tokenized = store(
        map_batches(
            texts,
            lambda batch: _tokenize(
                batch, broadcast_tokenizer.value, rule, storage_dtype
            ),
            _TOKENIZED_SCHEMA,
        )
    )

    histogram = dict(_count_pieces(tokenized, rule.capacity).collect())
    broadcast_plan = sc.broadcast(
        PackingPlan.of(histogram, rule.capacity, rule.max_slack)
    )
    # The per-row memory overhead is roughly that of 16 token ids.
    estimated_size = sum((length + 16) * count for length, count in histogram.items())
    num_chunks = max(
        math.ceil(estimated_size / chunk_tokens),
        min(sc.defaultParallelism, estimated_size // _MIN_CHUNK_TOKENS),
    )
    chunked = tokenized.withColumn("chunk", floor(col("draw") * num_chunks))
    start_rank = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("chunk")
    ) - col("pieces")
    ranks = _count_pieces(chunked, rule.capacity, "chunk").select(
        "length", *alias_columns(to=col("chunk"), rank=start_rank)
    )
    return exchange.per_group_pair(
        chunked,
        "chunk",
        ranks,
        "to",
        lambda _, rows, start_ranks: _assign_to_sequences(
            rows, start_ranks, broadcast_plan.value, storage_dtype
        ),
        _PIECE_SCHEMA,
    )


def build_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, padded `ids`, and the `doc_ids` and `offsets` of its pieces.

    A sequence is padded to `capacity` unless its length is a power of two, in which case it can be batched as is.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        *alias_columns(n_tokens=F.sum("length"), pieces=sorted_pieces)
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        concatenated_ids,
        (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    output_columns = alias_columns(
        ids=padded_ids, doc_ids=col("pieces.doc_id"), offsets=col("pieces.offset")
    )
    return sequences.select("sequence_id", "n_tokens", *output_columns)


def _tokenize(
    batch: pa.RecordBatch,
    tokenizer: Tokenizer,
    rule: PackingRule,
    storage_dtype: np.dtype,
) -> Columns:
    encoded = tokenizer.encode(batch["text"])
    ids = np.insert(
        encoded.values.to_numpy().astype(storage_dtype),
        encoded.offsets.to_numpy()[1:],
        rule.end_id,
    )
    token_counts = np.diff(encoded.offsets) + 1
    binary_ids = arrays.binary_array(ids, arrays.lengths_to_offsets(token_counts))
    return {
        "draw": batch["draw"],
        "doc_id": batch["doc_id"],
        "doc_tokens": token_counts,
        "ids": binary_ids,
    }


def _count_pieces(tokenized: DataFrame, capacity: int, *by: str) -> DataFrame:
    def build_count_struct(length: Column, count: Column) -> Column:
        return struct(
            *alias_columns(length=length.cast("long"), pieces=count.cast("long"))
        )

    full_pieces = build_count_struct(lit(capacity), expr(f"doc_tokens DIV {capacity}"))
    remainder = build_count_struct(col("doc_tokens") % capacity, lit(1))
    piece_counts = tokenized.select(*by, inline(array(full_pieces, remainder))).filter(
        "length > 0 AND pieces > 0"
    )
    return piece_counts.groupBy(*by, "length").agg(F.sum("pieces").alias("pieces"))


def _assign_to_sequences(
    rows: pa.Table, start_ranks: pa.Table, plan: PackingPlan, storage_dtype: np.dtype
) -> Columns:
    rows = rows.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    capacity = plan.capacity
    doc_tokens = rows["doc_tokens"].to_numpy()
    doc_index, start, length = _split_spans(
        np.zeros_like(doc_tokens), doc_tokens, capacity
    )
    length_order = np.argsort(length, kind="stable")
    ranks = arrays.look_up(
        length, start_ranks["length"].to_numpy(), start_ranks["rank"].to_numpy()
    )
    ranks[length_order] += np.arange(len(length)) - np.searchsorted(
        length[length_order], length[length_order]
    )
    positions = plan.positions(length, ranks)
    piece_index, offset_in_piece, length = _split_spans(positions, length, capacity)
    sequence_id, offset = np.divmod(positions[piece_index] + offset_in_piece, capacity)
    return {
        "doc_id": rows["doc_id"].take(doc_index[piece_index]),
        "start": start[piece_index] + offset_in_piece,
        "length": length,
        "doc_tokens": doc_tokens[doc_index[piece_index]],
        "sequence_id": sequence_id,
        "offset": offset,
        "ids": arrays.binary_array(
            exchange.unpack(rows, "ids", storage_dtype).astype(_TOKEN_ID_DTYPE),
            arrays.lengths_to_offsets(length),
        ),
    }


def _split_spans(
    starts: np.ndarray, lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans at multiples of `capacity`. Return each part's span index, offset within the span, and length."""
    first_window = starts // capacity
    ends = starts + lengths
    part_counts = -(-ends // capacity) - first_window
    span_index = np.repeat(np.arange(len(starts)), part_counts)
    window_start = arrays.concat_ranges(first_window, part_counts) * capacity
    part_start = np.maximum(window_start, starts[span_index])
    part_end = np.minimum(window_start + capacity, ends[span_index])
    return span_index, part_start - starts[span_index], part_end - part_start
