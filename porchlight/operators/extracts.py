"""Parsing of raw CSV records into rows, handling schema drift between files.

Every record is joined with its own file's header and its fields are selected by name, so all files share
one query plan regardless of how many different headers there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    ltrim,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from porchlight.errors import SchemaError
from porchlight.functions.columns import alias_columns, quoted, string_array_literal
from porchlight.functions.csv_text import (
    BYTE_ORDER_MARK,
    null_if_missing,
    number_repeats,
    split_fields,
)
from porchlight.functions.dates import explode_months
from porchlight.functions.parsing import parse_key
from porchlight.functions.text import snake_case
from porchlight.operators.cleaning import REPEAT_SUFFIX, with_types
from porchlight.operators.frames import with_columns_once
from porchlight.schema import (
    DATASETS,
    DATE_COLUMNS,
    DECLARED_COLUMNS,
    LISTINGS,
    NUMBER_TEXT_COLUMNS,
    REQUIRED_COLUMNS,
    RESIDENTIAL,
    SOLD,
)
from porchlight.scope import Period
from porchlight.sizing import materialize_lookup, repartition_for_parallelism
from porchlight.sources.extracts import STANDARD_LAYOUT, ExtractLayout
from porchlight.sources.scratch import materialize

# More distinct header names than this means that some files have no header at all.
_MAX_COLUMNS = 10_000

# Metadata columns that `Extracts.rows` adds to each record.
RECORD_COLUMNS = (
    "file_path",
    "record_no",
    "record_text",
    "extract_month",
    "surplus_fields",
)

# Record classification outcomes.
_RESIDENTIAL = "residential"
_OTHER = "other"
_SET_ASIDE = "set_aside"


@dataclass(frozen=True)
class Extracts:
    """Raw CSV records together with the headers of their source files."""

    records: DataFrame
    headers: DataFrame
    layout: ExtractLayout

    @classmethod
    def of(
        cls, records: DataFrame, layout: ExtractLayout = STANDARD_LAYOUT
    ) -> Extracts:
        return cls(
            repartition_for_parallelism(records),
            materialize_lookup(file_headers(records, layout)),
            layout,
        )

    def only(self, dataset: str) -> Extracts:
        """Filter to the files of one dataset."""
        in_dataset = self.layout.dataset() == dataset
        return replace(
            self,
            records=self.records.filter(in_dataset),
            headers=self.headers.filter(in_dataset),
        )

    def column_names(self) -> list[str]:
        """Return the distinct header names, ordered by their average position across files."""
        positions = self.headers.select(posexplode("columns").alias("place", "name"))
        ordered = (
            positions.groupBy("name")
            .agg(avg("place").alias("place"))
            .orderBy("place", "name")
        )
        names = [row.name for row in ordered.take(_MAX_COLUMNS + 1)]
        if len(names) > _MAX_COLUMNS:
            raise SchemaError(
                f"the extracts have over {_MAX_COLUMNS} different header names"
            )
        return names

    def rows(self, names: Sequence[str]) -> DataFrame:
        """Return one row per data record: the `RECORD_COLUMNS`, then the named fields as strings.

        A field is null if it holds a missing-value marker, if the record is truncated or if the file lacks
        the column. `surplus_fields` is negative for a record with fewer fields than its header.
        """
        return _select_fields(
            self._split(places=_header_indexes(names)), RECORD_COLUMNS, names
        )

    def classified(self) -> ClassifiedRecords:
        """Split every record once and materialize its fields, partitioned by dataset and outcome."""
        fits_header = col("surplus_fields") <= 0
        is_residential = _field_at(col("type_place")) == RESIDENTIAL
        outcome = (
            when(~fits_header, _SET_ASIDE)
            .when(is_residential, _RESIDENTIAL)
            .otherwise(_OTHER)
        )
        records = self._split(
            type_place=_header_index(lit("property_type")),
            dataset=self.layout.dataset(),
        ).select(
            "file_path",
            "record_no",
            *alias_columns(
                record_text=when(~fits_header, col("record_text")),
                fields=when(fits_header, col("fields")),
            ),
            "dataset",
            outcome.alias("outcome"),
        )
        return ClassifiedRecords(
            self, materialize(records, partition_by=["dataset", "outcome"])
        )

    def record_count(self) -> int:
        """Count the non-empty data records without parsing them."""
        return self._after(self.headers).count()

    def _split(self, **per_file_columns: Column) -> DataFrame:
        """Split data records into `fields`, and attach columns that are computed once per file header."""
        headers = self.headers.select(
            "file_path",
            "header_no",
            *alias_columns(
                width=size("columns"),
                extract_month=self.layout.month(),
                **per_file_columns,
            ),
        )
        parsed = with_columns_once(
            self._after(headers), {"fields": split_fields(col("record_text"))}
        )
        return parsed.withColumn("surplus_fields", size("fields") - col("width"))

    def _after(self, headers: DataFrame) -> DataFrame:
        joined = self.records.filter(col("record_text") != "").join(
            headers, "file_path"
        )
        return joined.filter(col("record_no") > col("header_no"))


@dataclass(frozen=True)
class ClassifiedRecords:
    """Parsed and materialized extract records. Each query reads only the records and columns that it needs."""

    extracts: Extracts
    stored: DataFrame

    def table(self, dataset: str, residential_only: bool = False) -> DataFrame:
        """Return a dataset's records under the merged schema of its files, excluding records with extra fields."""
        names = list(self.column_names(dataset))
        predicate = (col("dataset") == dataset) & (
            (col("outcome") == _RESIDENTIAL) | (not residential_only)
        )
        aligned = self._aligned(
            extract_month=self.extracts.layout.month(), places=_header_indexes(names)
        ).filter(predicate)
        return _select_fields(aligned, ["file_path", "extract_month"], names)

    def column_names(self, dataset: str) -> dict[str, str]:
        """Map each header name of a dataset to its column name in `table`."""
        names = list(
            dict.fromkeys(
                [*self.extracts.only(dataset).column_names(), "property_type"]
            )
        )
        return dict(zip(names, _deduplicate_column_names(names)))

    def cells(self) -> DataFrame:
        """Unpivot to `file_path`, `column_name` and `value`, with one row per record and distinct header name.

        Every name also gets one null value, so that header-only files are included.
        """
        names = array_distinct("names")
        aligned = self._aligned(
            column_name=names, places=transform(names, _header_index)
        )
        values = arrays_zip(
            "column_name", transform("places", _field_at).alias("value")
        )
        placeholders = self.extracts.headers.select(
            "file_path", explode(names).alias("column_name")
        )
        return aligned.select("file_path", inline(values)).unionByName(
            placeholders, allowMissingColumns=True
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined raw records, which `table` excludes because extra fields make alignment unreliable."""
        return self.stored.filter(col("outcome") == _SET_ASIDE).select(
            "file_path", "record_no", "record_text"
        )

    def file_counts(self) -> DataFrame:
        """Count the read, quarantined and residential records per file, including header-only files."""
        outcome = col("outcome")
        layout = self.extracts.layout
        counts = alias_columns(
            rows_read=count_if(outcome != _SET_ASIDE),
            rows_set_aside=count_if(outcome == _SET_ASIDE),
            residential_rows=count_if(outcome == _RESIDENTIAL),
        )
        files = self.extracts.headers.select("file_path")
        records = self.stored.select("file_path", "outcome").unionByName(
            files, allowMissingColumns=True
        )
        return records.groupBy(
            "file_path",
            *alias_columns(dataset=layout.dataset(), extract_month=layout.month()),
        ).agg(*counts)

    def repeated_column_audit(self) -> DataFrame:
        """Count, per file and duplicated column, the records where the second occurrence differs from the first."""

        def build_comparison(duplicate: Column) -> Column:
            original = left(duplicate, length(duplicate) - len(REPEAT_SUFFIX))
            return struct(
                *alias_columns(
                    dropped_column=duplicate,
                    dropped=_header_index(duplicate),
                    kept=_header_index(original),
                )
            )

        duplicates = array_distinct(
            F.filter("columns", lambda name: name.endswith(REPEAT_SUFFIX))
        )
        is_mismatch = ~_field_at(col("dropped")).eqNullSafe(_field_at(col("kept")))
        compared = (
            self._aligned(comparisons=transform(duplicates, build_comparison))
            .select("file_path", "fields", inline("comparisons"))
            .select("file_path", "dropped_column", is_mismatch.alias("differs"))
        )
        placeholders = self.extracts.headers.select(
            "file_path", explode(duplicates).alias("dropped_column")
        )
        return (
            compared.unionByName(placeholders, allowMissingColumns=True)
            .groupBy("file_path", "dropped_column")
            .agg(
                *alias_columns(
                    record_count=count("differs"), differing_records=count_if("differs")
                )
            )
        )

    def _aligned(self, **per_file_columns: Column) -> DataFrame:
        headers = self.extracts.headers.select(
            "file_path", *alias_columns(**per_file_columns)
        )
        return self.stored.filter(col("outcome") != _SET_ASIDE).join(
            headers, "file_path"
        )


def file_headers(
    records: DataFrame, layout: ExtractLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse each file's first non-empty record into `header_no`, `names` and `columns` (the names made unique)."""
    text = ltrim("record_text", lit(BYTE_ORDER_MARK))
    first_record = F.min(when(text != "", struct("record_no", text.alias("text"))))
    names = coalesce(split_fields(col("header.text")), string_array_literal(()))
    if layout.camel_case:
        names = transform(names, snake_case)
    return (
        records.groupBy("file_path")
        .agg(first_record.alias("header"))
        .select(
            "file_path", *alias_columns(header_no=col("header.record_no"), names=names)
        )
        .withColumn("columns", number_repeats(col("names")))
    )


def header_check(
    records: DataFrame, layout: ExtractLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Report how each file's header differs from the declared schema, and whether it has the required columns."""

    def format_names(values: Column) -> Column:
        return array_join(sort_array(array_distinct(values)), ",")

    names = col("names")
    sold_columns, listing_columns = (
        string_array_literal(DECLARED_COLUMNS[dataset]) for dataset in (SOLD, LISTINGS)
    )
    declared_columns = when(layout.dataset() == SOLD, sold_columns).otherwise(
        listing_columns
    )
    duplicates = F.filter(
        names, lambda name, place: array_position(names, name) <= place
    )
    return file_headers(records, layout).select(
        "file_path",
        *alias_columns(
            field_count=size(names),
            absent_columns=format_names(array_except(declared_columns, names)),
            unknown_columns=format_names(array_except(names, declared_columns)),
            repeated_columns=format_names(duplicates),
            has_required=size(
                array_except(string_array_literal(REQUIRED_COLUMNS), names)
            )
            == 0,
        ),
    )


def load_manifest(file_counts: DataFrame, period: Period) -> DataFrame:
    """Summarize file and row counts per dataset and expected month, marking months without files as skipped."""
    months = file_counts.sparkSession.range(1).select(
        explode_months(period).alias("extract_month")
    )
    expected = months.withColumn("dataset", explode(lit(list(DATASETS))))
    totals = {
        name: coalesce(F.sum(name), lit(0))
        for name in ("rows_read", "rows_set_aside", "residential_rows")
    }
    return (
        expected.unionByName(file_counts, allowMissingColumns=True)
        .filter(period.contains(col("extract_month")))
        .groupBy("dataset", "extract_month")
        .agg(
            *alias_columns(
                files_loaded=count("file_path"),
                skipped=count("file_path") == 0,
                **totals,
            )
        )
        .withColumn("rows_removed", col("rows_read") - col("residential_rows"))
        .orderBy("dataset", "extract_month")
    )


def with_numeric_keys(df: DataFrame) -> DataFrame:
    """Parse the listing keys as numbers; keys that are not all digits become null."""
    key_columns = [
        name for name in ("listing_key", "listing_key_numeric") if name in df.columns
    ]
    return df.withColumns({name: parse_key(col(name)) for name in key_columns})


def with_rejection(df: DataFrame) -> DataFrame:
    """Coerce the audited number and date columns, and add `rejection`: the record's first validation error, if any.

    It is a struct of `reason`, `column_name` and `raw_value`. `df` comes from `Extracts.rows` and
    must include the audited columns.
    """

    def reject_when(condition: Column, reason: str, name: str | None = None) -> Column:
        raw_value = col(f"_raw_{name}") if name else lit(None).cast("string")
        fields = alias_columns(
            reason=lit(reason),
            column_name=lit(name).cast("string"),
            raw_value=raw_value,
        )
        return when(condition, struct(*fields))

    rejections = [
        reject_when(col("surplus_fields") < 0, "too_few_fields"),
        reject_when(col("surplus_fields") > 0, "too_many_fields"),
    ]
    reason_by_column = dict.fromkeys(NUMBER_TEXT_COLUMNS, "bad_number") | dict.fromkeys(
        DATE_COLUMNS, "bad_date"
    )
    for name, reason in reason_by_column.items():
        rejections.append(
            reject_when(
                expr(f"{name} IS NULL AND _raw_{name} IS NOT NULL"), reason, name
            )
        )
    raw_columns = {f"_raw_{name}": col(name) for name in reason_by_column}
    return (
        with_types(df.withColumns(raw_columns), reason_by_column)
        .withColumn("rejection", coalesce(*rejections))
        .drop(*raw_columns)
    )


def _select_fields(
    df: DataFrame, metadata_columns: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Select the metadata columns, then the `fields` at the indexes in `places`, aliased to `names`."""
    selected = with_columns_once(df, {"picked": transform("places", _field_at)})
    return selected.selectExpr(
        *metadata_columns,
        *(
            f"picked[{i}] AS {quoted(name)}"
            for i, name in enumerate(_deduplicate_column_names(names))
        ),
    )


def _header_indexes(names: Sequence[str]) -> Column:
    return transform(string_array_literal(names), _header_index)


def _header_index(name: Column) -> Column:
    """Return the zero-based index of a name in the file's header, or -1 if it is missing."""
    return (array_position("columns", name) - 1).cast("int")


def _field_at(place: Column) -> Column:
    return null_if_missing(get("fields", place))


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Make header names unique, ignoring case, by appending underscores to empty, reserved or duplicate names."""
    used_names = {"", *RECORD_COLUMNS}
    unique_names = {}
    for name in sorted(names, key=lambda name: name != name.lower()):
        candidate = name
        while candidate.lower() in used_names:
            candidate += "_"
        used_names.add(candidate.lower())
        unique_names[name] = candidate
    return [unique_names[name] for name in names]
