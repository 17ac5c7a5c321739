"""End-to-end monthly pipeline, from landed files to the report on the top counties by sales volume."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from porchlight.functions.columns import any_of
from porchlight.operators.cleaning import CLEANING_FLAGS
from porchlight.operators.features import FEATURE_INPUTS
from porchlight.operators.frames import require_columns, union_with_source
from porchlight.operators.quality import reconcile_counts
from porchlight.operators.rates import RATE
from porchlight.operators.segments import busiest_segments
from porchlight.plans.clean import check_consistency, clean_values
from porchlight.plans.enrich import enrich_with_rates
from porchlight.plans.features import engineer_features
from porchlight.plans.ingest import ingest
from porchlight.plans.profile import profile_listings, profile_sold
from porchlight.schema import COUNTY, DATASETS, LISTINGS, REQUIRED_COLUMNS, SOLD
from porchlight.scope import CALIFORNIA, BoundingBox, Period
from porchlight.session import run_concurrently
from porchlight.sources.extracts import STANDARD_LAYOUT, ExtractLayout
from porchlight.sources.files import find_first_existing
from porchlight.sources.layers import read_layers
from porchlight.sources.output import OutputWriter
from porchlight.sources.rate_file import read_rate_series


@dataclass(frozen=True)
class InputFiles:
    """Input paths: a folder of monthly extracts, the rate CSV, and the GeoJSON file or folder."""

    extracts: str
    rates: str
    districts: str
    layout: ExtractLayout = STANDARD_LAYOUT


def run_market_report(
    files: InputFiles,
    period: Period,
    out: OutputWriter,
    bounds: BoundingBox = CALIFORNIA,
) -> DataFrame:
    """Run every stage, writing each to its own folder under `out`, and return the county report.

    Missing inputs or columns fail the run before the expensive stages. A rerun overwrites the outputs.
    """
    spark = out.spark
    for path in (files.extracts, files.districts):
        find_first_existing(spark, path)
    weekly_rates_df = read_rate_series(spark, files.rates)
    inputs = run_concurrently(
        spark,
        {
            "districts": partial(read_layers, spark, files.districts),
            "tables": partial(
                ingest, files.extracts, period, out / "ingest", files.layout
            ),
        },
    )
    tables = inputs["tables"]
    require_columns(tables[SOLD], (*REQUIRED_COLUMNS, *FEATURE_INPUTS, COUNTY))
    require_columns(tables[LISTINGS], REQUIRED_COLUMNS)

    # No downstream stage depends on the profiles, so they run concurrently with the main pipeline.
    branches = {
        "report": partial(
            _prepare_and_report,
            tables,
            weekly_rates_df,
            inputs["districts"],
            out,
            bounds,
        ),
        SOLD: partial(profile_sold, tables[SOLD], period.as_of, out / "sold_profile"),
        LISTINGS: partial(
            profile_listings, tables[LISTINGS], period.as_of, out / "listings_profile"
        ),
    }
    return run_concurrently(spark, branches)["report"]


def county_report(features_df: DataFrame) -> DataFrame:
    """Summarize the top counties by sales volume, with enrichment coverage and flagged row counts."""
    return busiest_segments(
        features_df,
        rows_with_rate=count(RATE),
        rows_with_district=count("district_name"),
        flagged_rows=count_if(
            any_of(flag for flag in CLEANING_FLAGS if flag in features_df.columns)
        ),
    )


def _prepare_and_report(
    tables: dict[str, DataFrame],
    weekly: DataFrame,
    districts: DataFrame,
    out: OutputWriter,
    bounds: BoundingBox,
) -> DataFrame:
    stages = {"ingest": tables}
    stages["rates"] = enrich_with_rates(stages["ingest"], weekly, out / "rates")
    stages["values"] = clean_values(stages["rates"], out / "values")
    stages["consistency"] = check_consistency(
        stages["values"], out / "consistency", bounds
    )
    features_df = engineer_features(
        stages["consistency"][SOLD], districts, out / "features", bounds
    )
    stages["features"] = {SOLD: features_df}

    row_counts = {
        dataset: reconcile_counts(
            {
                name: outputs[dataset]
                for name, outputs in stages.items()
                if dataset in outputs
            }
        )
        for dataset in DATASETS
    }
    report_df = county_report(features_df)
    out.write_all(
        reports={
            "market_report": report_df,
            "row_counts": union_with_source(row_counts),
        }
    )
    return report_df
