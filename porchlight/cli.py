"""Command-line interface."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.errors import ConfigurationError, PorchlightError
from porchlight.operators.cleaning import filter_residential
from porchlight.operators.frames import union_with_source
from porchlight.operators.inference import with_inferred_types
from porchlight.plans.backfill import EnrichedSales
from porchlight.plans.checked_load import load_csv
from porchlight.plans.clean import check_consistency, clean_values
from porchlight.plans.enrich import enrich_with_rates
from porchlight.plans.features import engineer_features
from porchlight.plans.ingest import ingest
from porchlight.plans.market_report import InputFiles, run_market_report
from porchlight.plans.profile import profile_listings, profile_sold
from porchlight.plans.resumable import (
    InputTables,
    StagedRun,
    build_reconciliation_report,
)
from porchlight.plans.training import score_bidding, score_valuation
from porchlight.queries.catalog import all_queries
from porchlight.schema import DATASETS, SOLD
from porchlight.scope import FIRST_EXTRACT_MONTH, Period
from porchlight.session import build_session
from porchlight.sources.extracts import STANDARD_LAYOUT, ExtractLayout
from porchlight.sources.feed_names import in_snake_case, original_names
from porchlight.sources.files import Location
from porchlight.sources.layers import read_layers
from porchlight.sources.output import OutputWriter
from porchlight.sources.rate_file import read_rate_series
from porchlight.sources.tables import CSV, PARQUET, read_table

_MAX_DISPLAY_ROWS = 30

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and show its result. On `PorchlightError`, print a one-line message and return exit code 1."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("porchlight").setLevel(logging.INFO)
    try:
        result_df = arguments.command(
            SparkSession.getActiveSession() or build_session(), arguments
        )
    except PorchlightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _run_report(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run every stage, from landed files to the market report."""
    files = InputFiles(
        arguments.extracts,
        arguments.rates,
        arguments.districts,
        _build_extract_layout(arguments),
    )
    return run_market_report(
        files, Period(arguments.as_of, arguments.start), _build_output(spark, arguments)
    )


def _run_ingest(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Combine the monthly extracts into residential tables."""
    period = Period(arguments.as_of, arguments.start)
    return _row_counts(
        ingest(
            arguments.extracts,
            period,
            _build_output(spark, arguments),
            _build_extract_layout(arguments),
        )
    )


def _load(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load a combined CSV with schema inference and report on its columns."""
    return load_csv(arguments.input, arguments.dataset, _build_output(spark, arguments))


def _run_rates(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Enrich datasets with monthly mortgage rates. Missing datasets are skipped."""
    weekly_rates_df = read_rate_series(spark, arguments.rates)
    existing_paths = {
        dataset: path
        for dataset, path in _get_input_paths(arguments).items()
        if Location(spark, path).exists()
    }
    tables, writer = _prepare_stage_io(spark, arguments, existing_paths)
    return _row_counts(enrich_with_rates(tables, weekly_rates_df, writer))


def _run_values(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Cast date and numeric columns, and flag invalid values."""
    return _row_counts(
        clean_values(*_prepare_stage_io(spark, arguments, _get_input_paths(arguments)))
    )


def _run_consistency(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Flag inconsistent dates and suspect coordinates."""
    return _row_counts(
        check_consistency(
            *_prepare_stage_io(spark, arguments, _get_input_paths(arguments))
        )
    )


def _run_features(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Add ratio, duration and school district features to sales."""
    tables, writer = _prepare_stage_io(spark, arguments, _get_input_paths(arguments))
    return _row_counts(
        {
            SOLD: engineer_features(
                tables[SOLD], read_layers(spark, arguments.districts), writer
            )
        }
    )


def _run_profile(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Write the exploratory profile of a table."""
    profile_fn = profile_sold if arguments.dataset == SOLD else profile_listings
    tables, writer = _prepare_stage_io(
        spark, arguments, {arguments.dataset: arguments.input}
    )
    df = tables[arguments.dataset]
    return profile_fn(
        with_inferred_types(df) if arguments.infer_types else df,
        arguments.as_of,
        writer,
    )


def _score(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Score residential sales with a saved model."""
    tables, writer = _prepare_stage_io(spark, arguments, _get_input_paths(arguments))
    sales_df = filter_residential(tables[SOLD])
    if arguments.kind == "valuation":
        return score_valuation(
            sales_df, arguments.model, Period(arguments.as_of, arguments.start), writer
        )
    if not arguments.rates:
        raise ConfigurationError("the bidding model needs --rates")
    return score_bidding(
        sales_df, read_rate_series(spark, arguments.rates), arguments.model, writer
    )


def _run_prepare(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the stages on four stored tables, resuming any previous attempt in the same output directory."""
    inputs = InputTables(
        arguments.sold, arguments.listings, arguments.rates, arguments.districts
    )
    return build_reconciliation_report(
        spark, StagedRun(inputs, Location(spark, arguments.output)).attempt()
    )


def _run_backfill(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Backfill stored enriched sales with updated rates and districts. With --sold, initialize the store."""
    store = EnrichedSales(Location(spark, arguments.store))
    lookups = read_rate_series(spark, arguments.rates), read_layers(
        spark, arguments.districts
    )
    if not arguments.sold:
        return union_with_source(
            {
                outcome: df.groupBy().count()
                for outcome, df in store.deliver(*lookups).items()
            },
            "outcome",
        )
    store.create(read_table(spark, arguments.sold), *lookups)
    return _row_counts({SOLD: store.read()})


def _run_query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a predefined query on a data directory."""
    result_df = all_queries()[arguments.name](spark, arguments.data)
    return (
        _build_output(spark, arguments).write_table(arguments.name, result_df)
        if arguments.output
        else result_df
    )


def _build_extract_layout(arguments: Namespace) -> ExtractLayout:
    return ExtractLayout(
        arguments.sold_prefix, arguments.listings_prefix, arguments.camel_case
    )


def _get_input_paths(arguments: Namespace) -> dict[str, str]:
    return {
        dataset: path for dataset in DATASETS if (path := vars(arguments).get(dataset))
    }


def _prepare_stage_io(
    spark: SparkSession, arguments: Namespace, paths: Mapping[str, str | Sequence[str]]
) -> tuple[dict[str, DataFrame], OutputWriter]:
    """Return a stage's inputs and writer. With --camel-case, columns are snake_cased on read and restored on write."""
    writer = _build_output(spark, arguments)
    tables = writer.read_inputs(paths)
    if not arguments.camel_case:
        return tables, writer
    renamed_tables = {dataset: in_snake_case(df) for dataset, df in tables.items()}
    return renamed_tables, replace(writer, stored_names=original_names(tables.values()))


def _build_output(spark: SparkSession, arguments: Namespace) -> OutputWriter:
    """Create the output writer, rejecting a location where a stage would overwrite an input while reading it."""
    writer = OutputWriter.at(spark, arguments.output, arguments.format)
    options = vars(arguments)
    for path in filter(None, [*map(options.get, DATASETS), *options.get("input", ())]):
        if any(
            (writer.folder / dataset).holds(Location(spark, path))
            for dataset in DATASETS
        ):
            raise ConfigurationError(
                f"writing to {arguments.output} would replace the input {path}"
            )
    return writer.setting_aside() if options.get("set_aside") else writer


def _row_counts(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    return (
        union_with_source(
            {dataset: df.groupBy().count() for dataset, df in tables.items()}
        )
        if tables
        else None
    )


def _get_option_specs() -> dict[str, dict[str, object]]:
    return {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "dataset": {"choices": DATASETS},
        "kind": {"choices": ("valuation", "bidding")},
        "--model": {"help": "folder of the saved model"},
        "--infer-types": {
            "action": "store_true",
            "help": "first type the text columns that their values allow",
        },
        "--set-aside": {
            "action": "store_true",
            "help": "keep malformed CSV records apart instead of failing",
        },
        "--data": {"help": "folder of the five Parquet tables"},
        "--input": {
            "nargs": "+",
            "help": "locations of the table; the first that exists is read",
        },
        "--extracts": {"help": "folder of monthly CSV extracts"},
        "--sold": {"help": "the sold table, as Parquet or CSV"},
        "--listings": {"help": "the listings table, as Parquet or CSV"},
        "--rates": {"help": "the weekly mortgage rates"},
        "--districts": {"help": "the school districts"},
        "--store": {"help": "folder of the stored enriched sales"},
        "--output": {"help": "folder for tables and reports"},
        "--format": {
            "choices": (PARQUET, CSV),
            "default": PARQUET,
            "help": "format of the tables written",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "default: today",
        },
        "--start": {
            "type": date.fromisoformat,
            "default": FIRST_EXTRACT_MONTH,
            "help": "a day of the first month",
        },
        "--sold-prefix": {
            "default": STANDARD_LAYOUT.sold_prefix,
            "help": "start of the sold files' names",
        },
        "--listings-prefix": {
            "default": STANDARD_LAYOUT.listings_prefix,
            "help": "start of the listing files' names",
        },
        "--camel-case": {
            "action": "store_true",
            "help": "headers read ClosePrice, not close_price",
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="porchlight", description="Housing market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    option_specs = _get_option_specs()

    def add_subcommand(
        name: str, command: Command, required: str, optional: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required.split():
            subparser.add_argument(
                option,
                **option_specs[option],
                **({"required": True} if option.startswith("--") else {}),
            )
        for option in optional.split():
            subparser.add_argument(option, **option_specs[option])

    feed_options = (
        "--as-of --start --sold-prefix --listings-prefix --camel-case --format"
    )
    add_subcommand(
        "report", _run_report, "--extracts --rates --districts --output", feed_options
    )
    add_subcommand("ingest", _run_ingest, "--extracts --output", feed_options)
    add_subcommand("load", _load, "dataset --input --output", "--set-aside --format")
    stage_options = "--camel-case --set-aside --format"
    add_subcommand(
        "profile",
        _run_profile,
        "dataset --input --output",
        f"--as-of --infer-types {stage_options}",
    )
    add_subcommand(
        "rates", _run_rates, "--rates --output", f"--sold --listings {stage_options}"
    )
    add_subcommand("values", _run_values, "--sold --listings --output", stage_options)
    add_subcommand(
        "consistency", _run_consistency, "--sold --listings --output", stage_options
    )
    add_subcommand(
        "features", _run_features, "--sold --districts --output", stage_options
    )
    add_subcommand(
        "score",
        _score,
        "kind --model --sold --output",
        f"--rates --as-of --start {stage_options}",
    )
    add_subcommand(
        "prepare", _run_prepare, "--sold --listings --rates --districts --output"
    )
    add_subcommand("backfill", _run_backfill, "--store --rates --districts", "--sold")
    add_subcommand("query", _run_query, "name --data", "--output --format")
    return parser
