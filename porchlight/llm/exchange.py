"""Corpus-wide hash lookups that shuffle only a few bytes per hash and avoid hot keys.

Documents are partitioned into *chunks* of bounded size, and the hash space is partitioned into *shards*. Both
counts scale with the corpus. A chunk sends each of its distinct hashes to the owning shard, which sees every
sender of that hash and replies to them. A hash that occurs in every document therefore costs its shard only
one entry per chunk, and replies are matched to the texts without shuffling any positions. Texts cross the
network once, regardless of how many rounds follow, because Spark reuses that shuffle.

Chunks and shards exchange *messages*: rows with `to`, `sender` and packed arrays. Messages get smaller as the
shard count grows, down to one entry per row at worst, so for a very large corpus use the largest chunks that
fit: a task needs about 25 times the chunk size in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import numpy.typing as npt
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, octet_length, struct
from pyspark.sql.types import StructType

from porchlight.llm.arrays import binary_array, flat_bytes, is_run_start
from porchlight.llm.batches import Columns, Schema, to_struct_type, make_arrow_task
from porchlight.llm.tables import (
    row_key,
    text_bytes,
    uniform,
    unused_column_name,
    with_struct_fields,
)

CHUNK_BYTES = 6 * 2**20

# Chunks smaller than this do not justify the overhead of a separate task.
_MIN_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class Chunks:
    """Documents partitioned into `count` chunks, with columns `chunk`, `draw`, `key`, `text` and `carried`.

    Each chunk is a range of `draw` values, so ordering by `draw` is independent of the chunk count.
    """

    rows: DataFrame
    count: int
    docs: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, whole_ids: bool = False
    ) -> Chunks:
        """Assign chunks by hashing id and text, which spreads skewed ids. With `whole_ids`, hash only the id."""
        num_chunks = chunk_count(docs, chunk_bytes)
        draw = uniform(row_key()) if whole_ids else uniform(row_key(), "text")
        chunk_id = floor(col("draw") * num_chunks).cast("int").alias("chunk")
        aliases = [f"column_{index}" for index in range(len(docs.columns))]
        keyed = docs.select(draw, row_key(), text_bytes(), "*").toDF(
            "draw", "key", "text", *aliases
        )
        passthrough = struct(
            *(alias for alias, name in zip(aliases, docs.columns) if name != "text")
        )
        return cls(
            keyed.select(chunk_id, "draw", "key", "text", passthrough.alias("carried")),
            num_chunks,
            docs,
        )

    def send(
        self, work: Callable[[int, pa.Table], Columns], schema: Schema
    ) -> DataFrame:
        """Apply `work` to each chunk's id and documents, and return the resulting rows."""
        return per_group(self.rows, "chunk", work, schema)

    def receive(
        self, messages: DataFrame, work: Callable[..., Columns], schema: Schema
    ) -> DataFrame:
        """Like `send`, but also pass `work` the `messages` whose `to` column matches the chunk."""
        return per_group_pair(self.rows, "chunk", messages, "to", work, schema)

    def annotate(
        self,
        messages: DataFrame,
        work: Callable[[pa.Table, pa.Table], Columns],
        schema: Schema,
    ) -> DataFrame:
        """Add the columns computed by `work` to the documents. A binary `text` output replaces the original."""
        added_schema = to_struct_type(schema)
        results = self.receive(
            messages,
            lambda _, rows, received: {
                "text": rows["text"],
                "carried": rows["carried"],
                **work(rows, received),
            },
            StructType(
                [*self.rows.select("text", "carried").schema, *added_schema]
            ).toNullable(),
        )
        original_columns = [
            (
                col("text").cast("string")
                if name == "text"
                else col(f"carried.column_{index}")
            ).alias(name)
            for index, name in enumerate(self.docs.columns)
        ]
        name = unused_column_name(self.docs)
        results = results.select(
            *original_columns, struct(*added_schema.names).alias(name)
        )
        return with_struct_fields(results, col(name)).drop(name)


def chunk_count(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Scan the total text size and return enough chunks to bound their size and keep every core busy."""
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 1
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / chunk_bytes),
        min(parallelism, total_bytes // _MIN_CHUNK_BYTES),
    )


def per_group(
    df: DataFrame, by: str, work: Callable[[int, pa.Table], Columns], schema: Schema
) -> DataFrame:
    """Group by a column and apply `work` to each group's key and rows. Group sizes must be bounded."""
    task = make_arrow_task(df.sparkSession, work, schema)
    return df.groupBy(by).applyInArrow(
        lambda key, rows: task(key[0].as_py(), rows), schema
    )


def per_group_pair(
    left: DataFrame,
    left_by: str,
    right: DataFrame,
    right_by: str,
    work: Callable[[int, pa.Table, pa.Table], Columns],
    schema: Schema,
) -> DataFrame:
    """Like `per_group`, but cogroup two DataFrames. Either side of a group may be empty."""
    task = make_arrow_task(left.sparkSession, work, schema)
    cogrouped = left.groupBy(left_by).cogroup(right.groupBy(right_by))
    return cogrouped.applyInArrow(
        lambda key, left_rows, right_rows: task(key[0].as_py(), left_rows, right_rows),
        schema,
    )


def message_schema(*array_names: str) -> str:
    return ", ".join(
        ["to int", "sender int", *(f"{name} binary" for name in array_names)]
    )


def pack_messages(to: np.ndarray, sender: int, **arrays: np.ndarray) -> Columns:
    """Pack consecutive entries with the same destination into one message."""
    offsets = np.append(np.flatnonzero(is_run_start(to)), len(to))
    packed = {name: binary_array(values, offsets) for name, values in arrays.items()}
    return {
        "to": to[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, sender),
        **packed,
    }


def unpack(messages: pa.Table, name: str, dtype: npt.DTypeLike) -> np.ndarray:
    """Return the named array, concatenated across all messages."""
    return flat_bytes(messages[name])[0].view(dtype)


def unpack_senders(messages: pa.Table, name: str, dtype: npt.DTypeLike) -> np.ndarray:
    """Return the sender of each entry returned by `unpack`."""
    return np.repeat(
        messages["sender"].to_numpy(),
        np.diff(flat_bytes(messages[name])[1]) // np.dtype(dtype).itemsize,
    )


def short_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Reduce hashes to a shard id plus 32 bits. Only the 32 bits need to be sent.

    Shard size is bounded, so the collision rate stays low regardless of corpus size. Short keys suit
    candidate generation, where a collision adds a little work but does not change the result.
    """
    return hashes % np.uint64(shards << 32)


def pack_short_keys(keys: np.ndarray, chunk_id: int, **arrays: np.ndarray) -> Columns:
    return pack_messages(keys >> 32, chunk_id, keys=keys.astype(np.uint32), **arrays)


def unpack_short_keys(messages: pa.Table) -> np.ndarray:
    """Reconstruct the short keys from the shards' replies."""
    return unpack_senders(messages, "keys", np.uint32).astype(np.uint64) << 32 | unpack(
        messages, "keys", np.uint32
    )
