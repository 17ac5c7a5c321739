"""Train a hashed maximum-entropy language model on a corpus and use it to score texts.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. Context features are hashed from
the words. For prediction, each word maps to a cell (class, subclass, slot), given by hashes of its suffix, its
prefix and the whole word, respectively. Words in the same cell share its probability in proportion to their
counts, with add-one smoothing and one extra count per cell for out-of-vocabulary words.

The vocabulary is exact up to 64-bit hash collisions and grows with the corpus, so it stays in a DataFrame. Only the
cell priors and weights, bounded by `vocabulary_size` and `hash_bits`, are broadcast. See `maxent` for the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from porchlight.errors import ConfigurationError
from porchlight.llm import arrays, exchange, vectors
from porchlight.llm.batches import Columns, map_batches, map_partitions
from porchlight.llm.maxent import MaxEnt, Tokens
from porchlight.llm.saving import load_parameters, save_parameters
from porchlight.llm.tables import row_key, store, text_bytes
from porchlight.llm.words import Words, leading_bytes
from porchlight.sources.tables import read_table

HASH_BITS = 21
UPDATES = 4
VOCABULARY_SIZE = 2**18

# Prefix and suffix length in bytes. A word's shape combines a one-byte suffix hash with a one-byte prefix hash.
_SHAPE_BYTES = 2
_CHUNKS_PER_SHARD = 4
_VOCABULARY_SCHEMA = "shard int, word long, shape int, count long"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained maximum-entropy model and its sharded vocabulary.

    `vocabulary` has the columns `shard`, `word`, `shape` and `count`. `tokens` is the total number of
    training tokens and `types` is the number of distinct tokens.
    """

    vocabulary: DataFrame
    shards: int
    tokens: int
    types: int
    maxent: MaxEnt

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        hash_bits: int = HASH_BITS,
        updates: int = UPDATES,
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> LanguageModel:
        """Train on all tokens in `docs`, including those in duplicate rows.

        Rows are hashed by id into `updates` mini-batches. Derivatives are summed across tasks and the weights
        are updated once per mini-batch, so the result is independent of the input partitioning.
        The number of cells is roughly the number of distinct words, capped at `vocabulary_size`.
        """
        if not 1 <= vocabulary_size <= 256**3:
            raise ConfigurationError("the vocabulary size must be from 1 to 2**24")
        num_shards = math.ceil(exchange.chunk_count(docs) / _CHUNKS_PER_SHARD)
        texts = docs.select(row_key(), text_bytes())
        counts_schema = exchange.message_schema("words", "shapes", "counts")
        partial_counts = map_batches(
            texts, lambda batch: _tally(batch["text"], num_shards), counts_schema
        )
        vocabulary = store(
            exchange.per_group(
                partial_counts, "to", _merge_word_counts, _VOCABULARY_SCHEMA
            )
        )
        num_tokens, num_types, prior_counts = _compute_cell_priors(
            vocabulary, vocabulary_size
        )
        maxent = MaxEnt.untrained(prior_counts, hash_bits)
        # Each task returns derivatives for all weights, so it should process about as many tokens as there are weights.
        num_tasks = math.ceil((num_tokens + 1) / updates / maxent.weights.size)
        for step in range(updates):
            mini_batch = texts.filter(
                pmod(xxhash64("key"), lit(updates)) == step
            ).coalesce(num_tasks)
            maxent = maxent.updated(_compute_derivatives(mini_batch, num_tasks, maxent))
        return cls(vocabulary, num_shards, num_tokens, num_types, maxent)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        params = load_parameters(spark, folder, "language_model")
        vocabulary = read_table(spark, f"{folder}/vocabulary")
        maxent = MaxEnt(params["mass"], params["weights"])
        return cls(
            vocabulary, params["shards"], params["tokens"], params["types"], maxent
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to `folder`. The executors write the vocabulary as Parquet."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        totals = {"shards": self.shards, "tokens": self.tokens, "types": self.types}
        save_parameters(
            spark, folder, "language_model", **totals, **asdict(self.maxent)
        )

    def score(
        self, docs: DataFrame, chunk_bytes: int = exchange.CHUNK_BYTES
    ) -> DataFrame:
        """Add each text's log10 probability under the model (`score`) and an add-one unigram baseline (`base_score`).

        Also adds `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`. Rows are scored
        independently, and a null or empty text consists of the end-of-text token only. See the package
        docstring for how other columns are handled.
        """
        chunks = exchange.Chunks.of(docs, chunk_bytes)
        num_shards = self.shards
        num_tokens = self.tokens
        num_types = self.types
        # Replicate each shard to spread the load when the corpus is larger than the shards were sized for.
        num_replicas = math.ceil(chunks.count / (2 * num_shards * _CHUNKS_PER_SHARD))
        requests = chunks.send(
            lambda chunk_id, rows: _request_word_counts(
                chunk_id, rows["text"], num_shards
            ),
            exchange.message_schema("words"),
        )
        requests = requests.withColumn(
            "desk", col("to") * num_replicas + col("sender") % num_replicas
        )
        replica_ids = sequence(
            col("shard") * num_replicas, (col("shard") + 1) * num_replicas - 1
        )
        vocabulary = self.vocabulary.select(
            explode(replica_ids).alias("desk"), "word", "count"
        )
        response_schema = exchange.message_schema("words", "counts")
        counts = exchange.per_group_pair(
            vocabulary, "desk", requests, "desk", _look_up_word_counts, response_schema
        )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.maxent)
        return chunks.annotate(
            counts,
            lambda rows, mail: _score(
                rows, mail, num_tokens, num_types, broadcast_model.value
            ),
            _SCORES_SCHEMA,
        )


@dataclass(frozen=True)
class TextBatch:
    """Dictionary-encoded tokens for a batch of texts.

    `words` and `shapes` hold the hash and shape of each distinct word. `numbers` holds each token's index
    into those arrays, and `offsets` marks the text boundaries.
    """

    words: np.ndarray
    shapes: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TextBatch:
        words = Words.of(texts, lower=True)
        codes, unique_indices = arrays.factorize(words.hashes)
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        affix_lengths = np.minimum(ends - starts, _SHAPE_BYTES)
        suffix_hash, prefix_hash = (
            arrays.mix(leading_bytes(words.data, pos, affix_lengths)) % 256
            for pos in (ends - affix_lengths, starts)
        )
        # The end-of-text token is the empty word, whose hash and shape are zero.
        return cls(
            np.append(words.hashes[unique_indices], np.uint64(0)),
            np.append(suffix_hash << 8 | prefix_hash, np.uint64(0)).astype(np.uint16),
            np.insert(codes, words.offsets[1:], len(unique_indices)),
            arrays.lengths_to_offsets(words.counts + 1),
        )

    def tokens(self, axis_size: int) -> Tokens:
        return Tokens(
            self.words[self.numbers],
            _assign_cells(self.words, self.shapes, axis_size)[self.numbers],
            self.offsets,
        )


def _assign_cells(words: np.ndarray, shapes: np.ndarray, axis_size: int) -> np.ndarray:
    suffix_hash, prefix_hash = np.divmod(shapes.astype(np.int32), 256)
    return (
        suffix_hash % axis_size * axis_size + prefix_hash % axis_size
    ) * axis_size + ((words.view(np.uint64) >> 32) % axis_size).astype(np.int32)


def _compute_cell_priors(
    vocabulary: DataFrame, vocabulary_size: int
) -> tuple[int, int, np.ndarray]:
    num_tokens, num_types = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    axis_size = max(
        size for size in range(1, 257) if size**3 <= min(num_types + 1, vocabulary_size)
    )

    def map_to_cells(batch: pa.RecordBatch) -> Columns:
        return {
            "cell": _assign_cells(
                batch["word"].to_numpy(), batch["shape"].to_numpy(), axis_size
            ),
            "count": batch["count"],
        }

    cell_totals = (
        map_batches(vocabulary, map_to_cells, "cell int, count long")
        .groupBy("cell")
        .agg(F.sum(col("count") + 1))
    )
    cells, counts = (column.to_numpy() for column in cell_totals.toArrow().columns)
    return (
        num_tokens,
        num_types,
        np.bincount(cells, counts, axis_size**3).reshape(
            axis_size, axis_size, axis_size
        )
        + 1.0,
    )


def _compute_derivatives(
    texts: DataFrame, num_tasks: int, maxent: MaxEnt
) -> np.ndarray:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(maxent)
    num_weights = maxent.weights.size
    axis_size = len(maxent.mass)

    def sum_partition_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        total = np.zeros((num_weights, 2), np.float32)
        for batch in batches:
            tokens = TextBatch.of(batch["text"]).tokens(axis_size)
            seeds = arrays.mix(batch["key"].to_numpy().view(np.uint64)).view(np.int64)
            token_seeds = arrays.concat_ranges(seeds, np.diff(tokens.offsets)).view(
                np.uint64
            )
            broadcast_model.value.add_derivatives(tokens, token_seeds, total)
        yield vectors.to_blocks(total)

    derivatives = vectors.tree_sum(
        map_partitions(texts, sum_partition_derivatives, vectors.BLOCK_SCHEMA),
        num_tasks,
        2 * num_weights,
    )
    broadcast_model.unpersist()
    return derivatives


def _route_to_shards(
    sender: int, num_shards: int, words: np.ndarray, **values: np.ndarray
) -> Columns:
    order = np.argsort(shard := words % np.uint64(num_shards))
    values = {name: array[order] for name, array in values.items()}
    return exchange.pack_messages(shard[order], sender, words=words[order], **values)


def _tally(texts: pa.Array, num_shards: int) -> Columns:
    batch = TextBatch.of(texts)
    counts = np.bincount(batch.numbers, minlength=len(batch.words)).astype(np.uint32)
    return _route_to_shards(
        0, num_shards, batch.words, shapes=batch.shapes, counts=counts
    )


def _merge_word_counts(shard: int, mail: pa.Table) -> Columns:
    words = exchange.unpack(mail, "words", np.int64)
    codes, unique_indices = arrays.factorize(words)
    return {
        "shard": np.full(len(unique_indices), shard),
        "word": words[unique_indices],
        "shape": exchange.unpack(mail, "shapes", np.uint16)[unique_indices],
        "count": np.bincount(codes, exchange.unpack(mail, "counts", np.uint32)),
    }


def _request_word_counts(
    chunk_id: int, texts: pa.ChunkedArray, num_shards: int
) -> Columns:
    return _route_to_shards(chunk_id, num_shards, TextBatch.of(texts).words)


def _look_up_word_counts(desk: int, vocabulary: pa.Table, mail: pa.Table) -> Columns:
    words = exchange.unpack(mail, "words", np.int64)
    counts = arrays.look_up(
        words, vocabulary["word"].to_numpy(), vocabulary["count"].to_numpy()
    )
    in_vocabulary = counts > 0
    recipients = exchange.unpack_senders(mail, "words", np.int64)[in_vocabulary]
    return exchange.pack_messages(
        recipients, desk, words=words[in_vocabulary], counts=counts[in_vocabulary]
    )


def _score(
    rows: pa.Table, mail: pa.Table, train_tokens: int, num_types: int, maxent: MaxEnt
) -> Columns:
    batch = TextBatch.of(rows["text"])
    word_counts = exchange.unpack(mail, "words", np.uint64), exchange.unpack(
        mail, "counts", np.int64
    )
    counts = arrays.look_up(batch.words, *word_counts)
    tokens = batch.tokens(len(maxent.mass))
    log_counts = arrays.list_sums(np.log10(counts + 1)[batch.numbers], batch.offsets)
    prob_per_count = maxent.probabilities(tokens) / maxent.mass.ravel()[tokens.cells]
    return {
        "n_tokens": np.diff(batch.offsets),
        "n_known": arrays.list_counts((counts > 0)[batch.numbers], batch.offsets),
        "train_tokens": np.full(len(rows), train_tokens),
        "base_score": log_counts
        - np.diff(batch.offsets) * math.log10(train_tokens + num_types + 1),
        "score": log_counts + arrays.list_sums(np.log10(prob_per_count), batch.offsets),
    }
