"""Read and write WARC archives as a table of chunks, with one row per record id and chunk number.

Payloads are streamed between Spark and the files in bounded chunks in both directions, so no Python worker
buffers a whole record. On write, each page is a single column value that Spark holds in memory while splitting
it into chunks; on read, no page is held in full. Each chunk read carries the running length and SHA-256 of its
payload, so a record's last chunk describes the whole payload without reassembly.

Executors open the files through Arrow, so the folder must be on a file system that Arrow supports: a mounted
file system, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    when,
)

from porchlight.errors import ConfigurationError
from porchlight.functions.columns import alias_columns
from porchlight.llm import warc_format
from porchlight.llm.batches import Columns, map_batches, map_partitions
from porchlight.llm.tables import row_key, store
from porchlight.operators.keyed import with_key_aggregate
from porchlight.sizing import materialize_lookup
from porchlight.sources.files import Location, escape_glob

CHUNK_BYTES = 64 * 2**10
ARCHIVE_BYTES = 128 * 2**20
MIN_REVISIT_BYTES = 100

_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 512
_ARCHIVE_SCHEMA = "archive string, records long"
_CHUNK_SCHEMA = ", ".join(
    f"{column} string" for column in ("archive", *warc_format.FIELDS)
) + (
    ", chunk_no long, is_last boolean, bytes_so_far long, digest_so_far string, data binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder. Return `archive` and `records`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a
    response and the others as revisits of it. Null `html` becomes an empty payload, a null `url` becomes
    `about:blank`, and null ids sort last. Rows that match on all three columns are all written, with the same
    record id. Other columns are ignored, and empty input produces an empty folder.

    Tasks write staging files under names that readers ignore. Spark commits one attempt per task, and only
    that attempt's files are renamed to archives. A task retry therefore neither loses nor duplicates records,
    even if its rows arrive in a different order.
    """
    target = Location(pages.sparkSession, folder)
    if target.children():
        raise ConfigurationError(
            f"{folder} is not empty; archives need a folder of their own"
        )
    target.make_folder()
    chunks = _split_into_chunks(
        _build_records(pages, captured_at or datetime.now(UTC), min_revisit_bytes),
        chunk_bytes,
    )
    uri = target.uri
    staged = map_partitions(
        chunks,
        lambda batches: _write(batches, uri, archive_bytes),
        f"draft string, {_ARCHIVE_SCHEMA}",
    )
    return store(map_batches(store(staged), _publish, _ARCHIVE_SCHEMA))


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read all `.warc` and `.warc.gz` files in a folder as chunk rows.

    Each row has its `archive`, the record's header fields, a zero-based `chunk_no`, `is_last`, `bytes_so_far`,
    `digest_so_far` and `data`. Payloads exclude HTTP headers, and an empty payload yields one empty chunk.
    Each file is streamed by a single task. A corrupt or truncated file fails the read.
    """
    files = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.warc{,.gz}",
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _batch_chunks(
            chunk for path in paths for chunk in _read(path, chunk_bytes)
        )

    chunks = map_partitions(files.select("path"), read_partition, _CHUNK_SCHEMA)
    return chunks.withColumn("page_id", col("page_id").try_cast("long"))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the `payload_bytes` and `payload_digest` computed on read.

    A revisit takes both values from the response it references, and that response's page id as `refers_to`;
    all three are null if the response is not in `chunks`. `intact` indicates whether the computed digest
    matches the declared one, and is null if no hexadecimal SHA-256 is declared.
    """
    payload_cols = alias_columns(
        payload_bytes=col("bytes_so_far"), payload_digest=col("digest_so_far")
    )
    records = store(chunks.filter("is_last").select(*warc_format.FIELDS, *payload_cols))
    is_revisit = col("record_type").eqNullSafe("revisit")
    response = F.min(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("response")
    responses = (
        records.filter(~is_revisit)
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(response)
    )
    # Materialize both join sides so Spark can split the skewed partition of a response with many revisits.
    responses = store(responses.select("refers_to_record", "response.*"))
    revisits = (
        records.filter(is_revisit)
        .select(*warc_format.FIELDS)
        .join(responses, "refers_to_record", "left")
    )
    declared_digest = regexp_extract(
        lower("declared_digest"), f"^{warc_format.DIGEST_LABEL}([0-9a-f]{{64}})$", 1
    )
    summary = records.filter(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )
    return summary.withColumn(
        "intact", nullif(declared_digest, lit("")) == col("payload_digest")
    )


def _build_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    records = (
        pages.select(
            row_key("page_id", "html"),
            col("page_id").cast("long"),
            *alias_columns(url=url, payload=payload),
        )
        .withColumn("payload_bytes", length("payload").cast("long"))
        .withColumn(
            "declared_digest",
            concat(lit(warc_format.DIGEST_LABEL), sha2("payload", 256)),
        )
        .withColumn(
            "record_id", _uuid_urn(concat_ws(" ", "key", "url", "declared_digest"))
        )
    )
    candidates = records.filter(col("payload_bytes") >= min_revisit_bytes)
    candidates = store(
        candidates.select("declared_digest", "key", "record_id").distinct()
    )
    with_canonical = with_key_aggregate(
        candidates,
        "declared_digest",
        "first",
        F.min,
        struct("key", "record_id"),
        "record_id",
    )
    revisits = with_canonical.select(
        "record_id", col("first.record_id").alias("refers_to_record")
    )
    revisits = revisits.filter(col("record_id") != col("refers_to_record"))
    is_revisit = col("refers_to_record").isNotNull()
    return records.join(materialize_lookup(revisits), "record_id", "left").withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )


def _uuid_urn(name: Column) -> Column:
    """Build a name-based URN formatted as a version 3 UUID."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_no = greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0)).cast(
        "int"
    )
    data = substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return records.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).select(
        *warc_format.FIELDS,
        "payload_bytes",
        "chunk_no",
        *alias_columns(is_last=col("chunk_no") == last_chunk_no, data=data),
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[Columns]:
    file_system, root = _resolve_filesystem(folder)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for file_idx, first_chunk in zip(count(), chunks):
        staging_name = f"_draft-{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(
            f"{root}/{staging_name}", compression=None, buffer_size=2**20
        ) as file:
            writer = warc_format.RecordWriter(file)
            for chunk in chain([first_chunk], chunks):
                writer.write(
                    chunk
                    | {
                        "url": re.sub(
                            r"[\s\x00-\x1f]",
                            lambda match: quote(match[0]),
                            chunk["url"],
                        )
                    }
                )
                record_count += chunk["is_last"]
                if chunk["is_last"] and file.tell() >= archive_bytes:
                    break
        archive_name = (
            f"part-{TaskContext.get().partitionId():05d}-{file_idx:05d}.warc.gz"
        )
        yield {
            "draft": [f"{folder}/{staging_name}"],
            "archive": [f"{folder}/{archive_name}"],
            "records": [record_count],
        }


def _publish(drafts: pa.RecordBatch) -> Columns:
    """Move each staging file to its final path, unless an earlier attempt already did."""
    for row in drafts.to_pylist():
        file_system, archive = _resolve_filesystem(row["archive"])
        if not file_system.get_file_info(archive).is_file:
            file_system.move(_resolve_filesystem(row["draft"])[1], archive)
    return {"archive": drafts["archive"], "records": drafts["records"]}


def _read(archive: str, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_stream(path, compression="detect") as file:
        for chunk in warc_format.read_chunks(
            io.BufferedReader(file, 2**18), chunk_bytes
        ):
            yield chunk | {"archive": archive}


def _batch_chunks(chunks: Iterable[dict[str, Any]]) -> Iterator[Columns]:
    chunks = iter(chunks)
    for first_chunk in chunks:
        rows, batch_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            rows.append(chunk)
            if (
                batch_bytes := batch_bytes + len(chunk["data"]) + _ROW_BYTES
            ) >= _BATCH_BYTES:
                break
        yield {name: [row[name] for row in rows] for name in first_chunk}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style location (scheme-qualified and unescaped)."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe="/:@"))
