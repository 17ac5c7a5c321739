"""Incremental, reversible line deduplication across documents.

A line's key is the 128-bit hash of the line after trimming whitespace and lowercasing ASCII letters. It is
stored in the columns `high` and `low`. A `LineIndex` has three tables:

- `references`: the distinct (document, key) pairs.
- `counts`: each key's exact document count and its `keeper`, the highest id among those documents.
- `filters`: one cuckoo filter per shard, containing the keys that are common enough to be dropped.

Lines are prefiltered with the compact cuckoo filters, and only matches are looked up in the exact counts. A key
is added to its filter when its count reaches the threshold and removed when deletions bring it back below.
The index never modifies the source texts, so deleting documents restores lines that are no longer common.

The tables are layered, so an update writes only the affected references, counts and filters. The shard count
scales with the number of common keys using linear hashing: each new shard takes half the keys of an existing one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from porchlight.errors import MissingInputError
from porchlight.functions.columns import alias_columns
from porchlight.llm import exchange
from porchlight.llm.batches import Columns, to_struct_type, map_batches
from porchlight.llm.cuckoo import CuckooFilter
from porchlight.llm.tables import row_key, store, text_bytes
from porchlight.operators.frames import union_by_name
from porchlight.sizing import materialize_with_metrics
from porchlight.sources.files import Location
from porchlight.sources.layered import LayeredTable, VersionLog
from porchlight.sources.scratch import create_scratch_folder

SHARD_KEYS = 2**16

_KEY_COLUMNS = ["high", "low"]
_REFERENCE_SCHEMA = "doc long, high long, low long"
_FILTER_SCHEMA = "shard int, buckets binary"
_TABLES = {
    "references": (("doc", *_KEY_COLUMNS), _REFERENCE_SCHEMA),
    "counts": (
        tuple(_KEY_COLUMNS),
        "high long, low long, n_documents long, keeper long",
    ),
    "filters": (("shard",), _FILTER_SCHEMA),
}

# Approximate number of chunks whose keys one task checks against a filter.
_CHUNKS_PER_LOOKUP_TASK = 4


@dataclass(frozen=True)
class LineRule:
    """A normalized line of at least `min_chars` code points is common once `min_documents` documents contain it."""

    min_chars: int = 20
    min_documents: int = 3

    def keys(self, lines: Iterable[bytes]) -> Iterator[bytes | None]:
        """Yield the hash of each normalized line, or None if it is shorter than `min_chars`."""
        for line in lines:
            normalized = line.strip().lower()
            long_enough = (
                len(normalized) >= 4 * self.min_chars
                or len(normalized.decode(errors="replace")) >= self.min_chars
            )
            yield xxhash.xxh3_128_digest(normalized) if long_enough else None

    def distinct_keys(self, text: bytes | None) -> list[bytes]:
        return list(dict.fromkeys(filter(None, self.keys(_split_lines(text)))))


def drop_common_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    chunk_bytes: int = exchange.CHUNK_BYTES,
) -> DataFrame:
    """Build a line index for a corpus and use it to drop common lines. See `LineIndex.apply`."""
    return LineIndex.build(docs, rule).apply(docs, chunk_bytes)


@dataclass(frozen=True)
class LineIndex:
    """A snapshot of a stored line index. Each update writes a new version and leaves this one readable.

    Rows with the same id are treated as one document. Inserts and deletes are idempotent.
    """

    folder: Location
    rule: LineRule
    shard_keys: int
    references: LayeredTable
    counts: LayeredTable
    filters: LayeredTable
    common_keys: int = 0

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        rule: LineRule = LineRule(),
        folder: str | None = None,
        shard_keys: int = SHARD_KEYS,
    ) -> LineIndex:
        """Index a corpus, with one shard per `shard_keys` common keys.

        If `folder` is omitted, the index is temporary and lasts only as long as the Spark application.
        """
        root = (
            Location(docs.sparkSession, folder)
            if folder
            else create_scratch_folder(docs.sparkSession, "lines")
        )
        tables = {
            name: LayeredTable(root / name, keys, to_struct_type(schema))
            for name, (keys, schema) in _TABLES.items()
        }
        return cls(root, rule, shard_keys, **tables).insert(docs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load the latest committed version of the index."""
        root = Location(spark, folder)
        if not (manifest := VersionLog(root / "versions").latest()):
            raise MissingInputError(f"no line index at {folder}")
        tables = {
            name: LayeredTable.described_by(root / name, manifest[name])
            for name in _TABLES
        }
        return cls(
            root,
            LineRule(*manifest["rule"]),
            manifest["shard_keys"],
            **tables,
            common_keys=manifest["common_keys"],
        )

    @property
    def shards(self) -> int:
        return max(math.ceil(self.common_keys / self.shard_keys), 1)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents to the index without rereading previously indexed texts."""
        existing_refs = self.references.lookup(docs.select(row_key().alias("doc")))
        new_refs = store(
            _extract_references(docs, self.rule)
            .distinct()
            .join(existing_refs, existing_refs.columns, "left_anti")
        )
        total = col("documents_before") + col("n_documents")
        keeper = greatest("keeper_before", "keeper")
        counts = self._tally(new_refs).withColumns(
            {"n_documents": total, "keeper": keeper}
        )
        return self._next_version(self.references.changed(new_refs), counts)

    def delete(self, ids: DataFrame) -> LineIndex:
        """Remove documents by `doc_id`. A key's `keeper` is recomputed only if that document is deleted."""
        deleted_refs = store(
            self.references.lookup(ids.select(col("doc_id").cast("long").alias("doc")))
        )
        references = self.references.changed(removed=deleted_refs)
        deleted_counts = store(self._tally(deleted_refs))
        orphaned_keys = deleted_counts.filter(
            "keeper = keeper_before AND n_documents < documents_before"
        )
        new_keepers = (
            references.lookup(orphaned_keys.select(*_KEY_COLUMNS))
            .groupBy(*_KEY_COLUMNS)
            .agg(F.max("doc").alias("heir"))
        )
        total = col("documents_before") - col("n_documents")
        keeper = coalesce("heir", "keeper_before")
        counts = deleted_counts.join(new_keepers, _KEY_COLUMNS, "left").withColumns(
            {"n_documents": total, "keeper": keeper}
        )
        return self._next_version(references, counts)

    def apply(
        self, docs: DataFrame, chunk_bytes: int = exchange.CHUNK_BYTES
    ) -> DataFrame:
        """Drop common lines from `text`, except in each line's `keeper` document.

        Texts are split on line feeds; a null or empty text counts as one empty line. Adds `n_lines` (the
        original line count) and `n_dropped`. A text becomes empty if all its lines are dropped. See the
        package docstring for how other columns are handled.
        """
        chunks = exchange.Chunks.of(docs, chunk_bytes)
        rule, num_shards = self.rule, self.shards
        # Replicate each shard's filter to spread its lookups across tasks.
        num_replicas = math.ceil(chunks.count / (num_shards * _CHUNKS_PER_LOOKUP_TASK))
        requests = chunks.send(
            lambda chunk_id, rows: _extract_chunk_keys(chunk_id, rows, rule),
            "to int, high long, low long",
        )
        requests = requests.withColumn(
            "desk", _shard_id(num_shards) * num_replicas + col("to") % num_replicas
        )
        replica_ids = sequence(
            col("shard") * num_replicas, (col("shard") + 1) * num_replicas - 1
        )
        filters = self.filters.read().withColumn("desk", explode(replica_ids))
        candidates = exchange.per_group_pair(
            filters,
            "desk",
            requests,
            "desk",
            _probe_filter,
            "to int, high long, low long",
        )
        common_keys = candidates.join(self._common(), _KEY_COLUMNS).select(
            "to", *_KEY_COLUMNS, "keeper"
        )
        return chunks.annotate(
            common_keys,
            lambda rows, messages: _drop_lines(rows, messages, rule),
            "n_lines long, n_dropped long",
        )

    def _tally(self, references: DataFrame) -> DataFrame:
        """Aggregate `references` by key and join the stored values as `documents_before` and `keeper_before`."""
        previous_counts = self.counts.lookup(references).toDF(
            *_KEY_COLUMNS, "documents_before", "keeper_before"
        )
        return (
            _counted(references)
            .join(previous_counts, _KEY_COLUMNS, "left")
            .fillna(0, "documents_before")
        )

    def _next_version(self, references: LayeredTable, counts: DataFrame) -> LineIndex:
        was_common, is_common = (
            col(name) >= self.rule.min_documents
            for name in ("documents_before", "n_documents")
        )
        counts, metrics = materialize_with_metrics(
            counts, gained=count_if(is_common) - count_if(was_common)
        )
        updated_counts = self.counts.changed(
            counts.filter("n_documents > 0"), removed=counts.filter("n_documents = 0")
        )
        new_index = replace(
            self,
            references=references,
            counts=updated_counts,
            common_keys=self.common_keys + metrics["gained"],
        )
        threshold_crossings = counts.filter(was_common != is_common).select(
            *_KEY_COLUMNS, is_common.alias("enters")
        )
        new_index = replace(
            new_index, filters=self._edited_filters(new_index, threshold_crossings)
        )
        versions = VersionLog(self.folder / "versions")
        tables = {name: getattr(new_index, name) for name in _TABLES}
        versions.publish(
            max(versions.numbers(), default=-1) + 1,
            rule=astuple(self.rule),
            shard_keys=self.shard_keys,
            common_keys=new_index.common_keys,
            **{name: table.description() for name, table in tables.items()},
        )
        return new_index

    def _edited_filters(
        self, new_index: LineIndex, threshold_crossings: DataFrame
    ) -> LayeredTable:
        """Update the filters for keys that crossed the threshold or moved in a shard split or merge."""
        old_shard = _shard_id(self.shards)
        new_shard = _shard_id(new_index.shards)
        edits = [threshold_crossings.filter(old_shard == new_shard)]
        if self.shards != new_index.shards:
            for index, is_insert in ((self, False), (new_index, True)):
                edits.append(
                    index._common()
                    .filter(old_shard != new_shard)
                    .withColumn("enters", lit(is_insert))
                )
        shard = when(col("enters"), new_shard).otherwise(old_shard).alias("shard")
        edits = (
            union_by_name(edits)
            .select(shard, "low", "enters")
            .filter(col("shard") < new_index.shards)
        )
        updated_filters = exchange.per_group_pair(
            self.filters.lookup(edits),
            "shard",
            edits,
            "shard",
            _update_filter,
            _FILTER_SCHEMA,
        )
        updated_filters, metrics = materialize_with_metrics(
            updated_filters, overflowed=count_if(col("buckets").isNull())
        )
        if metrics["overflowed"]:
            keys = (
                new_index._common()
                .withColumn("shard", new_shard)
                .join(updated_filters.filter("buckets IS NULL"), "shard", "semi")
            )
            updated_filters = updated_filters.dropna().union(
                exchange.per_group(keys, "shard", _build_filter, _FILTER_SCHEMA)
            )
        removed_shards = self.folder.spark.range(new_index.shards, self.shards).select(
            col("id").cast("int").alias("shard")
        )
        return self.filters.changed(updated_filters, removed=removed_shards)

    def _common(self) -> DataFrame:
        return self.counts.read().filter(col("n_documents") >= self.rule.min_documents)


def _extract_references(docs: DataFrame, rule: LineRule) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> Columns:
        keys_per_doc = [rule.distinct_keys(text) for text in batch["text"].to_pylist()]
        doc_ids = np.repeat(batch["key"].to_numpy(), list(map(len, keys_per_doc)))
        return {
            **_key_columns(key for doc_keys in keys_per_doc for key in doc_keys),
            "doc": doc_ids,
        }

    return map_batches(
        docs.select(row_key(), text_bytes()), extract_batch, _REFERENCE_SCHEMA
    )


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy(*_KEY_COLUMNS).agg(
        *alias_columns(n_documents=count("*"), keeper=F.max("doc"))
    )


def _shard_id(num_shards: int) -> Column:
    """Compute a key's shard from the low bits of `high`, dropping the top one if that shard does not exist yet."""
    modulus = 1 << (num_shards - 1).bit_length()
    bucket = pmod("high", lit(modulus))
    return (
        when(bucket < num_shards, bucket).otherwise(bucket - modulus // 2).cast("int")
    )


def _update_filter(shard: int, stored: pa.Table, edits: pa.Table) -> Columns:
    """Apply inserts and deletes to a shard's filter.

    On overflow, `buckets` is null and the caller must rebuild the filter from the exact keys.
    """
    if len(stored) == 0:
        return _build_filter(shard, edits)
    hashes = edits["low"].to_numpy().view(np.uint64)
    is_insert = edits["enters"].to_numpy()
    cuckoo = _load_filter(stored)
    cuckoo.delete(hashes[~is_insert])
    inserted = is_insert.sum() <= cuckoo.buckets.size and cuckoo.insert(
        hashes[is_insert]
    )
    return {"shard": [shard], "buckets": [cuckoo.to_bytes() if inserted else None]}


def _build_filter(shard: int, keys: pa.Table) -> Columns:
    return {
        "shard": [shard],
        "buckets": [
            CuckooFilter.holding(keys["low"].to_numpy().view(np.uint64)).to_bytes()
        ],
    }


def _load_filter(stored: pa.Table) -> CuckooFilter:
    if len(stored) == 0:
        return CuckooFilter.holding(np.zeros(0, np.uint64))
    return CuckooFilter.from_bytes(stored["buckets"][0].as_py())


def _extract_chunk_keys(chunk_id: int, rows: pa.Table, rule: LineRule) -> Columns:
    keys = dict.fromkeys(
        key for text in rows["text"].to_pylist() for key in rule.distinct_keys(text)
    )
    return {"to": np.full(len(keys), chunk_id), **_key_columns(keys)}


def _probe_filter(_desk: int, stored: pa.Table, asked: pa.Table) -> Columns:
    candidates = asked.filter(
        _load_filter(stored).contains(asked["low"].to_numpy().view(np.uint64))
    )
    return dict(zip(candidates.column_names, candidates.columns))


def _drop_lines(rows: pa.Table, common_keys: pa.Table, rule: LineRule) -> Columns:
    hashes = np.column_stack(
        [common_keys[name].to_numpy() for name in _KEY_COLUMNS]
    ).astype("<i8")
    keeper_by_key = dict(zip(map(bytes, hashes), common_keys["keeper"].to_pylist()))
    texts, n_lines, n_dropped = [], [], []
    for doc_id, text in zip(rows["key"].to_pylist(), rows["text"].to_pylist()):
        lines = _split_lines(text)
        retained_lines = [
            line
            for line, key in zip(lines, rule.keys(lines))
            if keeper_by_key.get(key, doc_id) == doc_id
        ]
        texts.append(None if text is None else b"\n".join(retained_lines))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(retained_lines))
    return {"text": texts, "n_lines": n_lines, "n_dropped": n_dropped}


def _key_columns(keys: Iterable[bytes]) -> Columns:
    return dict(
        zip(_KEY_COLUMNS, np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2).T)
    )


def _split_lines(text: bytes | None) -> list[bytes]:
    return (text or b"").split(b"\n")
