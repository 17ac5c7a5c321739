"""Parse a CSV file or directory of CSV files with headers, and reconcile the record counts.

Spark's built-in reader processes each multiline file in a single task and silently drops extra fields,
leaving values in the wrong columns. This reader splits files of any size, validates each record against
its header, and materializes the fields as Parquet so later passes do not need to parse them again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    min_by,
    nullif,
    nvl,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_url_decode,
    when,
)

from porchlight.errors import MalformedRecordError, RowCountError, SchemaError
from porchlight.functions.columns import alias_columns, string_array_literal
from porchlight.functions.csv_text import (
    ends_inside_quotes,
    null_if_missing,
    number_repeats,
    split_fields,
)
from porchlight.sizing import materialize_lookup_with_metrics
from porchlight.sources.files import Location
from porchlight.sources.records import assemble_records, is_single_file, read_lines
from porchlight.sources.scratch import (
    TEXT_COMPRESSION,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

SURPLUS_FIELDS = "more fields than the header"
UNCLOSED_QUOTE = "a quote that is never closed"

# Spark's Hive-style partition directory format and its placeholder for null partition values.
_PARTITION_FOLDER = r"(?<![^/])([^/=]+)=([^/]*)/"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HIDDEN_FOLDER = r"(?<![^/])[_.][^/=]*/"


@dataclass(frozen=True)
class CsvTable:
    """Parsed CSV data, with valid records in `rows` as string columns and malformed records in `refused`.

    Each rejected record has a `file_path`, a zero-based `record_no`, a `fault` and the raw `record_text`.
    """

    source: str
    rows: DataFrame
    refused: DataFrame
    loaded_rows: int
    refused_rows: int

    @classmethod
    def read(cls, source: Location) -> CsvTable:
        """Read a CSV file or directory. All files must have the same columns, in any order.

        Empty records are ignored. Missing trailing fields and missing-value markers become null. Partition
        directories named `column=value` add that column; hidden directories starting with `_` or `.` are skipped.
        """
        lines = read_lines(source.spark, source.path)
        if is_single_file(source):
            lines = lines.withColumn("file_path", lit(source.name))
        else:
            lines = lines.filter(~col("file_path").rlike(_HIDDEN_FOLDER))
        output_dir = create_scratch_folder(source.spark, "table")
        with scratch_scope():
            records = assemble_records(lines).filter(col("record_text") != "")
            headers_df, data_columns, partition_columns, expected_count = _read_headers(
                records, source
            )
            fields_df = _parse_records(
                records, headers_df, data_columns, partition_columns
            )
            parsed_df = materialize(
                fields_df, compression=TEXT_COMPRESSION, folder=output_dir
            )
        counts = parsed_df.agg(
            *alias_columns(records=count("*"), refused=count("fault"))
        ).first()
        if counts["records"] != expected_count:
            raise RowCountError(
                f"{source.path} has {expected_count:,} records, but {counts['records']:,} were parsed"
            )
        error_columns = ("file_path", "record_no", "fault", "record_text")
        valid_df = (
            parsed_df.filter(col("fault").isNull())
            .drop(*error_columns)
            .toDF(*data_columns, *partition_columns)
        )
        rejected_df = parsed_df.filter(col("fault").isNotNull()).select(*error_columns)
        return cls(
            source.path,
            valid_df,
            rejected_df,
            expected_count - counts["refused"],
            counts["refused"],
        )

    def require_whole(self) -> None:
        """Raise `MalformedRecordError` identifying the first rejected record, if there is one."""
        if self.refused_rows:
            first_rejected = (
                self.refused.drop("record_text")
                .orderBy("file_path", "record_no")
                .first()
            )
            raise MalformedRecordError(
                f"{self.refused_rows:,} records of {self.source} cannot be loaded without damage: "
                f"record {first_rejected.record_no + 1} of {first_rejected.file_path} has {first_rejected.fault}"
            )


def _read_headers(
    records: DataFrame, source: Location
) -> tuple[DataFrame, list[str], list[str], int]:
    """Return a per-file header lookup, the data columns, the partition columns and the data record count."""
    first_record = F.min(struct("record_no", "record_text"))
    headers_df = records.groupBy("file_path").agg(
        *alias_columns(
            first=first_record, last_no=F.max("record_no"), records=count("*") - 1
        )
    )
    header = transform(
        split_fields(col("first.record_text")),
        lambda name, index: when(name == "", concat(lit("unnamed_"), index)).otherwise(
            name
        ),
    )
    headers_df = headers_df.withColumns(
        {"header_no": col("first.record_no"), "names": number_repeats(header)}
    ).drop("first")
    file_schema = struct(sort_array("names").alias("names"), "file_path")
    headers_df, metrics = materialize_lookup_with_metrics(
        headers_df.withColumn("folders", _partition_values()),
        names=min_by("names", "file_path"),
        folder_names=min_by(map_keys("folders"), "file_path"),
        one=F.min(file_schema),
        other=F.max(file_schema),
        records=F.sum("records"),
    )
    min_schema = metrics["one"]
    max_schema = metrics["other"]
    data_columns = metrics["names"] or []
    if min_schema and min_schema.names != max_schema.names:
        raise SchemaError(
            f"in {source.path}, the header does not conform between {min_schema.file_path} and {max_schema.file_path}: "
            f"only one has {', '.join(sorted(set(min_schema.names) ^ set(max_schema.names)))}"
        )
    return (
        headers_df,
        data_columns,
        [name for name in metrics["folder_names"] or () if name not in data_columns],
        metrics["records"] or 0,
    )


def _partition_values() -> Column:
    def url_decode(text: Column) -> Column:
        return nvl(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    def extract_group(group: int) -> Column:
        return transform(
            regexp_extract_all("file_path", lit(_PARTITION_FOLDER), group), url_decode
        )

    return map_from_arrays(
        extract_group(1),
        transform(extract_group(2), lambda value: nullif(value, lit(_NULL_PARTITION))),
    )


def _parse_records(
    records: DataFrame,
    headers_df: DataFrame,
    data_columns: Sequence[str],
    partition_columns: Sequence[str],
) -> DataFrame:
    """Parse data records into positional columns, with a `fault` and source details for malformed records."""
    text, fault = col("record_text"), col("fault")
    field_indices = transform(
        string_array_literal(data_columns),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    # Using a generator (explode) makes Spark split the fields once per record instead of once per column.
    fields = explode(array(transform(split_fields(text), null_if_missing)))
    has_unclosed_quote = (col("record_no") == col("last_no")) & ends_inside_quotes(text)
    return (
        records.join(headers_df.withColumn("places", field_indices), "file_path")
        .filter(col("record_no") > col("header_no"))
        .withColumn("fields", fields)
        .withColumn(
            "fault",
            when(size("fields") > size("names"), SURPLUS_FIELDS).when(
                has_unclosed_quote, UNCLOSED_QUOTE
            ),
        )
        .withColumns(
            {name: when(fault.isNotNull(), col(name)) for name in records.columns}
        )
        .selectExpr(
            "fault",
            *records.columns,
            *(
                f"get(fields, places[{index}]) AS field_{index}"
                for index in range(len(data_columns))
            ),
            "folders",
        )
        .withColumns(
            {
                f"folder_{index}": col("folders")[name]
                for index, name in enumerate(partition_columns)
            }
        )
        .drop("folders")
    )
