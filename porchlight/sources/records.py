"""Read CSV files into a table of raw records, and write such a table back to files.

A record table has the columns `file_path` (relative to the folder), `record_no` (zero-based per file)
and `record_text` (without the line terminator). Deliveries are parsed and archived in this format.

A file too large to write as a single part may be stored as a folder of the same name, whose `part-N`
files make up its contents when concatenated in name order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    struct,
    url_decode,
    when,
)
from pyspark.sql.window import WindowSpec

from porchlight.errors import MissingInputError, SchemaError
from porchlight.functions.columns import column, alias_columns
from porchlight.functions.csv_text import ends_inside_quotes, join_fields
from porchlight.session import run_concurrently
from porchlight.sizing import materialize_lookup, is_small
from porchlight.sources.files import Location, find_first_existing, escape_glob
from porchlight.sources.scratch import (
    TEXT_COMPRESSION,
    materialize,
    create_scratch_folder,
)

_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_PART_SUFFIX = r"/part-\d+\z"
_BLOCK = ("file_path", "block")

# Glob for the folder names that Spark's file listing skips by default.
_SKIPPED_BY_SPARK = "{_*,.*,*._COPYING_}"

RECORDS_PER_PART = 1_000_000

# Parts are hash-partitioned across tasks. Several tasks per full part keep collisions rare.
_TASKS_PER_PART = 4

# Levels of nesting that a watched folder may gain after a stream starts reading it.
EXTRA_GLOB_LEVELS = 4


def read_lines(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read the lines of a file, or of a folder recursively, as `file_path`, `block` and `line`.

    A block is one input split of a file. A filter on `file_path` prunes files without opening them.
    """
    root = Location(spark, find_first_existing(spark, folder))
    if streaming:
        hidden_glob = _build_nested_glob(
            _SKIPPED_BY_SPARK, root.height() + EXTRA_GLOB_LEVELS
        )
        lines = spark.readStream.options(**_LINE_OPTIONS).text(
            f"{escape_glob(folder)}/{{.,{hidden_glob}}}"
        )
    else:
        roots = [
            root,
            *(
                entry
                for entry in _find_files(root, _SKIPPED_BY_SPARK)
                if not entry.is_file()
            ),
        ]
        lines = spark.read.options(**_LINE_OPTIONS).text(
            [escape_glob(entry.path) for entry in roots]
        )
    full_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = regexp_replace(
        full_path, rf"^[^/]*(//[^/]*)?(/[^/]+){{{root.depth()}}}/", ""
    )
    return lines.select(
        regexp_replace(relative_path, _PART_SUFFIX, "").alias("file_path"),
        struct("_metadata.file_name", "_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def validate_files_listed(lines: DataFrame, folder: str, name_pattern: str) -> None:
    """Raise if `read_lines` missed a file under `folder` that matches `name_pattern`."""
    listed_paths = {
        re.sub(r"/part-\d+\Z", "", _strip_scheme(unquote(path)))
        for path in lines.inputFiles()
    }
    for entry in _find_files(Location(lines.sparkSession, folder), name_pattern):
        if _strip_scheme(entry.path) not in listed_paths:
            raise MissingInputError(
                f"{entry.path} is named like an input, but Spark cannot read it"
            )


def is_single_file(location: Location) -> bool:
    """Return whether the location is one logical file: a regular file or a folder of its `part-N` files."""
    return location.is_file() or any(
        re.fullmatch(r"part-\d+", entry.name) for entry in location.children()
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble the lines from `read_lines` into records, handling newlines inside quoted fields.

    Spark's multi-line reader uses a single task per file. Here every block is scanned for both possible
    start states: outside a quoted field and inside one. A pass over the one-row block summaries then
    resolves the actual state, so a file of any size is read in parallel. Only the lines of multi-line
    records are shuffled. The records are materialized.
    """
    line = col("line")
    lines = lines.withColumns(
        {
            "line_no": monotonically_increasing_id(),
            "open_if_closed": ends_inside_quotes(line),
            "open_if_open": ~line.contains('"')
            | ends_inside_quotes(concat(lit('"'), line)),
        }
    )
    numbered_lines = materialize(_number_by_block(lines), compression=TEXT_COMPRESSION)
    single_line_records = numbered_lines.filter("is_whole").select(
        "file_path", "record_no", "line"
    )
    records = single_line_records.union(
        materialize(_join_lines(numbered_lines.filter(~col("is_whole"))))
    )
    return records.select(
        "file_path", "record_no", rtrim(line, lit("\r")).alias("record_text")
    )


def as_csv_records(
    df: DataFrame, file_path: str, record_expr: Column | None = None
) -> DataFrame:
    """Convert a DataFrame to the ordered records of one CSV file, including the header.

    `record_expr` serializes each row; the default uses standard CSV quoting.
    """
    header = df.sparkSession.range(0, 1, 1, 1).select(
        "id", join_fields(map(lit, df.columns))
    )
    record_text = (
        join_fields(map(column, df.columns)) if record_expr is None else record_expr
    )
    rows = df.select(monotonically_increasing_id() + 1, record_text)
    return (
        header.union(rows)
        .toDF("record_no", "record_text")
        .select(lit(file_path).alias("file_path"), "*")
    )


def write_record_files(
    records: DataFrame,
    folder: str,
    records_per_part: int = RECORDS_PER_PART,
    in_order: bool = False,
) -> None:
    """Write a record table back to files under `folder`. The target files must not already exist.

    Each file is staged and then atomically renamed into place, so a job watching the folder never
    sees a partial file. The folder must be on the same file system as the checkpoint folder.

    Set `in_order` if record numbers increase from each partition to the next, as they do for `as_csv_records`.
    A large table then skips the shuffle, and each task writes its own part files.
    """
    spark = records.sparkSession
    staging = create_scratch_folder(spark, "files")
    part_path = format_string(
        "%s/part-%012d", "file_path", floor(col("record_no") / records_per_part)
    )
    parts_df = records.withColumn("part", part_path)
    parallelism = spark.sparkContext.defaultParallelism
    if is_small(records):
        parts_df = parts_df.repartition(parallelism, "part")
    elif not in_order:
        parts_df = parts_df.repartition(
            max(parallelism, _TASKS_PER_PART * records.count() // records_per_part),
            "part",
        )
    (
        parts_df.sortWithinPartitions("part", "record_no")
        .select("part", "record_text")
        .write.partitionBy("part")
        .options(maxRecordsPerFile=0, lineSep="\n", compression="none")
        .mode("append")
        .text(staging.path)
    )
    parts_by_file: dict[str, dict[tuple[str, int], Location]] = defaultdict(dict)
    for staged_file in staging.glob("part=*/part-*"):
        file_path, _, part_name = unquote(
            staged_file.path.split("/")[-2].removeprefix("part=")
        ).rpartition("/")
        if ".." in file_path.split("/"):
            raise SchemaError(f"file path leads out of the folder: {file_path}")
        task_id = int(staged_file.name.split("-")[1])
        parts_by_file[file_path][part_name, task_id] = staged_file
    target = Location(spark, folder)
    assembly = staging / "assembly"
    moves = {
        path: partial(_publish, parts, assembly / path, target / path)
        for path, parts in parts_by_file.items()
    }
    run_concurrently(spark, moves)


def _find_files(folder: Location, name_pattern: str) -> list[Location]:
    return folder.glob(
        f"{{{_build_nested_glob(name_pattern, max(folder.height(), 1))}}}"
    )


def _build_nested_glob(name_pattern: str, levels: int) -> str:
    return ",".join("*/" * level + name_pattern for level in range(levels))


def _strip_scheme(path: str) -> str:
    return re.sub(r"^\w+:(//[^/]*)?", "", path)


def _publish(
    parts: Mapping[tuple[str, int], Location], assembly: Location, target: Location
) -> None:
    """Move a single part to `target` as a regular file, or multiple parts as one folder, numbered in key order."""
    if len(parts) == 1:
        next(iter(parts.values())).move_to(target)
        return
    for index, key in enumerate(sorted(parts)):
        parts[key].move_to(assembly / f"part-{index:012d}")
    assembly.move_to(target)


def _join_lines(numbered_lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("block", "line_no", "line")))["line"]
    return numbered_lines.groupBy("file_path", "record_no").agg(
        array_join(sorted_lines, "\n").alias("line")
    )


def _number_by_block(lines: DataFrame) -> DataFrame:
    """Add `record_no` and an `is_whole` flag that marks single-line records."""
    start_states = materialize_lookup(
        _compute_block_start_states(_scan_blocks(lines.drop("line")))
    )
    ends_record = ~_select_by_start_state("open")
    return (
        _scan_blocks(lines)
        .join(start_states, list(_BLOCK))
        .select(
            *_BLOCK,
            "line_no",
            "line",
            *alias_columns(
                record_no=col("records_before")
                + _select_by_start_state("ends")
                - ends_record.cast("int"),
                is_whole=ends_record & ~_select_by_start_state("previous"),
            ),
        )
    )


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Scan each block's quote state in the task that reads it, since a window would shuffle every line.

    For both start states, `open_if_*` becomes the state after a line, `previous_if_*` is the state before it,
    and `ends_if_*` is the running count of completed records. See `_accumulate_quote_states` for the logic.
    """
    initial_states = {"if_closed": (False, 0), "if_open": (True, 0)}
    dtypes = {"previous": "boolean", "ends": "bigint"}
    new_columns = {
        f"{name}_{case}": lit(None).cast(dtype)
        for name, dtype in dtypes.items()
        for case in initial_states
    }
    schema = lines.withColumns(new_columns).schema

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def split_by_block(batch: pa.RecordBatch) -> Iterator[tuple[list, pa.RecordBatch]]:
        keys = [batch["file_path"], *batch["block"].flatten()]
        boundaries = (
            np.flatnonzero(
                np.any(
                    [np.asarray(pc.not_equal(key[1:], key[:-1])) for key in keys],
                    axis=0,
                )
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield [key[start].as_py() for key in keys], batch[start:end]

    def track_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_block, states = None, {}
        for block, chunk in (
            item for batch in batches if len(batch) for item in split_by_block(batch)
        ):
            if block != current_block:
                current_block = block
                states = dict(initial_states)
            columns = dict(zip(chunk.schema.names, chunk.columns, strict=True))
            if_closed = np.asarray(chunk["open_if_closed"])
            if_open = np.asarray(chunk["open_if_open"])
            flipped = np.logical_xor.accumulate(if_closed & ~if_open)
            last_reset = np.maximum.accumulate(
                np.where(if_closed == if_open, np.arange(len(chunk)) + 1, 0)
            )
            for case in initial_states:
                was_open, record_count = states[case]
                is_open = (
                    np.append(was_open, if_closed != flipped)[last_reset] != flipped
                )
                previous = np.append(was_open, is_open[:-1])
                ends = record_count + np.cumsum(~is_open, dtype=np.int64)
                columns |= {
                    f"open_{case}": is_open,
                    f"previous_{case}": previous,
                    f"ends_{case}": ends,
                }
                states[case] = is_open[-1], ends[-1]
            yield pa.record_batch(
                [columns[name] for name in schema.names], names=schema.names
            )

    return lines.mapInArrow(track_quote_states, schema)


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes, and how many records in its file end before it."""
    state_columns = ("open_if_closed", "open_if_open", "ends_if_closed", "ends_if_open")
    blocks = lines.groupBy(*_BLOCK).agg(
        *(max_by(name, "line_no").alias(name) for name in state_columns)
    )
    block_window = Window.partitionBy("file_path").orderBy("block")
    return (
        _accumulate_quote_states(blocks, block_window)
        .withColumn(
            "starts_open", lag("open_if_closed", default=False).over(block_window)
        )
        .withColumn(
            "records_before",
            F.sum(_select_by_start_state("ends")).over(_cumulative_window(block_window))
            - _select_by_start_state("ends"),
        )
        .select(*_BLOCK, "starts_open", "records_before")
    )


def _accumulate_quote_states(chunks: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each chunk's quote state transition with the cumulative transition up to and including it.

    `open_if_closed` and `open_if_open` indicate whether a quoted field is open after a chunk of text, for
    each prior state. A chunk preserves the state, flips it, or resets it to a fixed value. The result is
    the state after the last reset (or the initial state if there is none), inverted once per flip since.
    """
    if_closed = col("open_if_closed")
    if_open = col("open_if_open")
    flipped = col("flipped")
    reset_state = col("settled")
    return (
        chunks.withColumn(
            "flipped",
            count_if(if_closed & ~if_open).over(_cumulative_window(window)) % 2 == 1,
        )
        .withColumn("settled", when(if_closed == if_open, if_closed != flipped))
        .withColumn(
            "settled",
            last(reset_state, ignorenulls=True).over(_cumulative_window(window)),
        )
        .withColumn("open_if_closed", coalesce(reset_state, lit(False)) != flipped)
        .withColumn("open_if_open", coalesce(reset_state, lit(True)) != flipped)
        .drop("flipped", "settled")
    )


def _select_by_start_state(prefix: str) -> Column:
    return when(col("starts_open"), col(f"{prefix}_if_open")).otherwise(
        col(f"{prefix}_if_closed")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
