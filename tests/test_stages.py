"""Tests for batch job outputs, reports and input validation."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from porchlight.cli import main
from porchlight.errors import MissingInputError
from porchlight.operators.extracts import Extracts
from porchlight.plans import ingest
from porchlight.plans.backfill import EnrichedSales
from porchlight.queries import models
from porchlight.schema import LISTINGS, SOLD
from porchlight.sources.tables import CSV, read_table, write_table
from tests.support import (
    PERIOD,
    assert_same_rows,
    record,
    collect_sorted_rows,
    read_saved_report,
    square,
)


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    return str(folder)


def report_names(out):
    return {path.name for path in (Path(out.folder.path) / "reports").iterdir()}


def stored(out, name):
    return read_table(out.spark, (out.folder / name).path)


def test_ingest_aligns_drifting_schemas_by_name_and_writes_manifest(tmp_path, out):
    files = {
        "Sold202401.csv": "listing_key,property_type,city\n1,Residential,Tarn\n2,Land,Tarn\n3,Residential,Tarn,\n",
        "b/Sold202401.csv": "property_type,pool,listing_key\nResidential,yes,4\nResidential\n",
        "Sold202403.csv": "listing_key,property_type\n",
        "Listing202401.csv": "city,property_type,city\nTarn,Land,Quillon\n",
    }
    combined = ingest.ingest(write_files(tmp_path / "in", files), PERIOD, out)

    assert collect_sorted_rows(combined[SOLD], "listing_key", "city", "pool") == [
        (None, None, None),
        (1, "Tarn", None),
        (4, None, "yes"),
    ]
    assert combined[LISTINGS].columns == [
        "file_path",
        "extract_month",
        "city",
        "property_type",
        "city.1",
    ]
    assert collect_sorted_rows(stored(out, "set_aside")) == [
        ("Sold202401.csv", 3, "3,Residential,Tarn,")
    ]
    manifest_rows = [
        list(row.values())[1:]
        for row in read_saved_report(out, "manifest")
        if row["dataset"] == SOLD
    ]
    assert manifest_rows[:3] == [
        ["2024-01-01", "2", "false", "4", "1", "3", "1"],
        ["2024-02-01", "0", "true", "0", "0", "0", "0"],
        ["2024-03-01", "1", "false", "0", "0", "0", "0"],
    ]


def test_header_only_files_produce_empty_tables(tmp_path, out):
    files = dict.fromkeys(("Sold202401.csv", "Listing202401.csv"), "city\n")
    assert all(
        df.isEmpty()
        for df in ingest.ingest(
            write_files(tmp_path / "in", files), PERIOD, out
        ).values()
    )


def test_ingest_requires_a_file_for_each_dataset(tmp_path, out):
    with pytest.raises(MissingInputError, match="no listings extract"):
        ingest.ingest(
            write_files(tmp_path / "in", {"Sold202401.csv": "city\n"}), PERIOD, out
        )


def test_quarantine_casts_accepted_records_and_preserves_rejected_text(tables, out):
    records = [
        "close_date,close_price,pool",
        "1/5/2024, 7 ,yes",
        "soon,$7,",
        "soon,,",
        "1/5/2024",
    ]
    rejected_df = ingest.quarantine_records(
        Extracts.of(tables.records({"Sold202401.csv": records})), out
    )
    assert collect_sorted_rows(
        stored(out, "accepted"), "close_date", "close_price", "pool"
    ) == [(datetime(2024, 1, 5), 7.0, "yes")]
    assert collect_sorted_rows(rejected_df, "record_no", "record_text", "reason") == [
        (2, "soon,$7,", "bad_number"),
        (3, "soon,,", "bad_date"),
        (4, "1/5/2024", "too_few_fields"),
    ]


def test_listings_are_stored_without_duplicate_columns(tables, out):
    extracts = Extracts.of(
        tables.records({"Listing202401.csv": ["city,city", "Tarn,Quillon", "NA,"]})
    )
    assert collect_sorted_rows(ingest.load_without_repeated_columns(extracts, out)) == [
        ("Listing202401.csv", "city.1", 2, 1)
    ]
    assert "city.1" not in stored(out, LISTINGS).columns
    assert collect_sorted_rows(stored(out, LISTINGS), "city") == [(None,), ("Tarn",)]


@pytest.mark.parametrize(
    ("kind", "train", "table"),
    [
        ("valuation", models.close_price_estimate, "estimates"),
        ("bidding", models.above_list_probability, "probabilities"),
    ],
)
def test_saved_model_reproduces_predictions_without_retraining(
    sample, tmp_path, out, kind, train, table
):
    expected_df = train(sample.spark, sample.path)
    rates_path = str(tmp_path / "rates")
    write_table(sample.rates(), rates_path, CSV)
    model_path = (sample.output(kind).folder / "model").path
    options = [
        "--model",
        model_path,
        "--sold",
        sample.path_of(SOLD),
        "--rates",
        rates_path,
        "--as-of",
        "2026-07-31",
    ]
    assert main(["score", kind, *options, "--output", out.folder.path]) == 0
    recent_df = stored(out, table).filter("close_date >= '2026-01-01'")
    assert_same_rows(
        recent_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


FEED_OPTIONS = "--as-of 2024-03-01 --sold-prefix FeedSold --listings-prefix FeedListing --camel-case"
ALDER_SUMMARY = ["Alder", "1", "2", "2", "600000.0", "500.0", "20.0", "1.125"]


@pytest.fixture
def folder(spark, tmp_path):
    """Create a landing directory for a synthetic feed with custom file prefixes and camel-case headers."""
    header = (
        "PropertyType,CountyOrParish,ClosePrice,ListPrice,OriginalListPrice,LivingArea,DaysOnMarket,"
        "ListingContractDate,PurchaseContractDate,CloseDate,Latitude,Longitude,YearBuilt,MlsStatus\n"
    )
    rows = (
        "Residential,Alder,500000,490000,400000,1000,10,1/2/2024,1/12/2024,2024-01-30,36.1,-119.9,1990,Closed\n"
        "Residential,Alder,700000,710000,700000,0,30,1/2/2024,2/1/2024,2/20/2024,,,2001,Closed\n"
    )
    properties = {"DistrictName": "Tarn", "DistrictType": "Unified"}
    geometry = [square(-120, 36, 0.2)]
    layer = {
        "features": [
            {
                "properties": properties,
                "geometry": {"type": "Polygon", "coordinates": geometry},
            }
        ]
    }
    files = {
        "extracts/_late/FeedSold202402.csv": header + rows,
        "extracts/FeedListing202402.csv": header + rows,
        "rates.csv": "week,rate\n2024-01-04,6.5\n",
        "districts.geojson": json.dumps(layer),
    }
    return write_files(tmp_path, files)


def test_stage_reads_combined_file_and_preserves_source_column_names(folder, out):
    combined_path = f"{folder}/extracts/_late/FeedSold202402.csv"
    options = f"--camel-case --format csv --output {folder}/out"
    assert (
        main(
            f"profile sold --input {combined_path} --infer-types {options}/profile".split()
        )
        == 0
    )
    assert {
        "metric": "Median ClosePrice",
        "metric_value": "600000.0",
    } in read_saved_report(out / "profile", "headlines")

    assert (
        main(
            f"rates --sold {combined_path} --listings absent --rates {folder}/rates.csv {options}".split()
        )
        == 0
    )
    header = next(Path(folder, "out", SOLD).glob("*.csv")).read_text().splitlines()[0]
    assert (
        header
        == Path(combined_path).read_text().splitlines()[0]
        + ",year_month,rate_30yr_fixed"
    )


def test_cli_backfills_from_newer_rate_file(folder, tables, out):
    sold_path = f"{tables.data_dir(sold=[record(close_date='3/5/2031')])}/sold.parquet"
    write_files(Path(folder), {"newer.csv": "week,rate\n2031-03-06,4.5\n"})
    command = f"backfill --store {out.folder.path} --districts {folder}/districts.geojson --rates"
    assert main(f"{command} {folder}/rates.csv --sold {sold_path}".split()) == 0
    assert main(f"{command} {folder}/newer.csv".split()) == 0
    assert collect_sorted_rows(
        EnrichedSales(out.folder).restatements(since=0),
        "previous_rate",
        "rate_30yr_fixed",
    ) == [(None, 4.5)]


def test_stage_rejects_overwriting_its_input(tables, out, capsys):
    out.write_table(SOLD, tables.sold(record()))
    assert (
        main(
            [
                "profile",
                SOLD,
                "--input",
                f"{out.folder.path}/sold/",
                "--output",
                out.folder.path,
            ]
        )
        == 1
    )
    assert "would replace the input" in capsys.readouterr().err
    assert stored(out, SOLD).count() == 1
