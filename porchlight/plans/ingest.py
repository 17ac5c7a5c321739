"""Ingest monthly extracts into one table per dataset."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from porchlight.errors import MissingInputError
from porchlight.operators import inference
from porchlight.operators.cleaning import drop_repeated_columns, with_types
from porchlight.operators.extracts import (
    ClassifiedRecords,
    Extracts,
    load_manifest,
    with_numeric_keys,
    with_rejection,
)
from porchlight.operators.quality import require_same_count
from porchlight.schema import DATASETS, DECLARED_COLUMNS, LISTINGS, SOLD
from porchlight.scope import Period
from porchlight.session import run_concurrently
from porchlight.sources.extracts import STANDARD_LAYOUT, ExtractLayout, read_extracts
from porchlight.sources.output import OutputWriter

logger = logging.getLogger(__name__)


def ingest(
    folder: str,
    period: Period,
    out: OutputWriter,
    layout: ExtractLayout = STANDARD_LAYOUT,
) -> dict[str, DataFrame]:
    """Combine the period's extract files into residential `sold` and `listings` tables.

    Each table has the union of the source columns, as strings except for the keys, plus `file_path` and
    `extract_month`. Records with more fields than their header cannot be aligned and are quarantined in
    `set_aside`. The `files` and `manifest` reports account for every file, month and record.
    """
    records, totals = _read_and_reconcile(folder, period, out, layout)
    for dataset in DATASETS:
        if dataset not in totals:
            month_range = f"{period.first_month:%Y-%m} to {period.last_month:%Y-%m}"
            raise MissingInputError(
                f"no {dataset} extract for {month_range} in {folder}"
            )

    def write_dataset(dataset: str) -> DataFrame:
        written_df = out.write_table(
            dataset, with_numeric_keys(records.table(dataset, residential_only=True))
        )
        require_same_count(
            f"storing {dataset}", totals[dataset].residential_rows, written_df.count()
        )
        logger.info("%s: %d rows read, %d set aside, %d residential", *totals[dataset])
        return written_df

    return run_concurrently(
        out.spark, {dataset: partial(write_dataset, dataset) for dataset in DATASETS}
    )


def ingest_with_inferred_schema(
    folder: str,
    period: Period,
    out: OutputWriter,
    layout: ExtractLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Write the records of all property types, inferring column types from their values.

    Returns the inferred type for each file and column. The `dates_lost` report counts dates that did not
    match their file's dominant format, or any format. The other reports are the same as for `ingest`.
    """
    records, totals = _read_and_reconcile(folder, period, out, layout)
    types_df = out.write_table(
        "column_types", inference.column_types(records.cells(), layout.dataset())
    )

    def write_dataset(dataset: str) -> None:
        dataset_types_df = types_df.filter(col("dataset") == dataset)
        typed_df = inference.with_stored_types(
            records.table(dataset), dataset_types_df, records.column_names(dataset)
        )
        require_same_count(
            f"storing {dataset}",
            totals[dataset].rows_read,
            out.write_table(dataset, typed_df).count(),
        )

    write_report = partial(
        out.write_report, "dates_lost", inference.count_unparsed_dates(types_df)
    )
    run_concurrently(
        out.spark,
        {
            "report": write_report,
            **{dataset: partial(write_dataset, dataset) for dataset in totals},
        },
    )
    return types_df


def load_without_repeated_columns(extracts: Extracts, out: OutputWriter) -> DataFrame:
    """Write listing records with duplicate columns dropped, and return an audit of the values lost."""
    listings = extracts.only(LISTINGS).classified()
    out.write_table(
        LISTINGS, drop_repeated_columns(with_numeric_keys(listings.table(LISTINGS)))
    )
    return listings.repeated_column_audit()


def quarantine_records(extracts: Extracts, out: OutputWriter) -> DataFrame:
    """Write records that match the schema to `accepted` as typed rows; write and return the `rejected` records."""
    declared_columns = dict.fromkeys(
        (*DECLARED_COLUMNS[SOLD], *DECLARED_COLUMNS[LISTINGS])
    )
    checked_df = with_rejection(
        extracts.rows(list(declared_columns | dict.fromkeys(extracts.column_names())))
    )
    valid_df = checked_df.filter(col("rejection").isNull()).drop(
        "rejection", "record_text", "surplus_fields"
    )
    written_tables = out.write_all(
        {
            "accepted": with_numeric_keys(with_types(valid_df, declared_columns)),
            "rejected": checked_df.filter(col("rejection").isNotNull()).select(
                *extracts.records.columns, "rejection.*"
            ),
        }
    )
    written_rows_df = (
        written_tables["accepted"].select().union(written_tables["rejected"].select())
    )
    require_same_count("quarantine", extracts.record_count(), written_rows_df.count())
    return written_tables["rejected"]


def _read_and_reconcile(
    folder: str, period: Period, out: OutputWriter, layout: ExtractLayout
) -> tuple[ClassifiedRecords, dict[str, Row]]:
    """Return the period's records and per-dataset row totals, reconciled against the raw record count."""
    extracts = Extracts.of(read_extracts(out.spark, folder, period, layout), layout)
    records, raw_count = run_concurrently(
        out.spark, {"records": extracts.classified, "count": extracts.record_count}
    ).values()
    file_counts_df = out.write_all(
        {"set_aside": records.set_aside}, {"files": records.file_counts}
    )["files"]
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("rows_read", "rows_set_aside", "residential_rows")
    )
    write_manifest = partial(
        out.write_report, "manifest", load_manifest(file_counts_df, period)
    )
    totals = run_concurrently(
        out.spark,
        {
            "sums": file_counts_df.groupBy("dataset").agg(*sum_exprs).collect,
            "report": write_manifest,
        },
    )["sums"]
    require_same_count(
        "combining the files",
        raw_count,
        sum(row.rows_read + row.rows_set_aside for row in totals),
    )
    return records, {row.dataset: row for row in totals}
