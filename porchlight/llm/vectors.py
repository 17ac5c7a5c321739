"""Tree aggregation of the dense vectors produced by the tasks of a training step."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, struct

from porchlight.llm import arrays, exchange
from porchlight.llm.batches import Columns
from porchlight.llm.tables import freeing_shuffles

BLOCK_SCHEMA = "block int, values binary"

_BLOCK_SIZE = 2**15
_FAN_IN = 256


def to_blocks(vector: np.ndarray) -> Columns:
    """Split a vector into rows matching `BLOCK_SCHEMA`."""
    offsets = np.append(np.arange(0, vector.size, _BLOCK_SIZE), vector.size)
    return {
        "block": np.arange(len(offsets) - 1),
        "values": arrays.binary_array(vector.astype(np.float32), offsets),
    }


def tree_sum(blocks: DataFrame, num_vectors: int, size: int) -> np.ndarray:
    """Sum up to `num_vectors` vectors using tree aggregation, collecting only the total to the driver."""
    while num_vectors > _FAN_IN:
        num_vectors = -(-num_vectors // _FAN_IN)
        group_key = struct("block", spark_partition_id() % num_vectors)
        blocks = exchange.per_group(
            blocks.withColumn("group", group_key), "group", _sum_blocks, BLOCK_SCHEMA
        )
    with freeing_shuffles(blocks.sparkSession):
        total = (
            exchange.per_group(blocks, "block", _sum_blocks, BLOCK_SCHEMA)
            .toArrow()
            .sort_by("block")
        )
    return (
        exchange.unpack(total, "values", np.float32)
        if len(total)
        else np.zeros(size, np.float32)
    )


def _sum_blocks(_group: object, rows: pa.Table) -> Columns:
    total = (
        exchange.unpack(rows, "values", np.float32)
        .reshape(len(rows), -1)
        .sum(axis=0, dtype=np.float64)
    )
    return {"block": rows["block"][:1], "values": [total.astype(np.float32).tobytes()]}
