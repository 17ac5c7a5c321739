"""Tests for streaming job restarts, including a crash between writing a batch and committing it."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from porchlight.schema import LISTINGS, SOLD
from porchlight.streaming.extracts import ExtractLoader
from porchlight.streaming.listings import ListingSaleMatcher, PriceCutAlerts
from porchlight.streaming.replay import ReplaySource
from porchlight.streaming.sales import CountyMonthTotals, DistinctSales, TableAppender
from tests.support import record, collect_sorted_rows


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = Path(job.folder.path) / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_simulated_crashes(job, *batches):
    """Run the job once per batch, forcing every batch except the last to be replayed on restart."""
    source = ReplaySource(batches[0])
    for batch_df in batches:
        source.deliver(batch_df)
        job.start(source.stream()).awaitTermination()
        if batch_df is not batches[-1]:
            delete_last_commit(job)
    return job.table()


def test_rows_are_appended_exactly_once(tables, out):
    result_df = run_with_simulated_crashes(
        TableAppender(out.folder),
        tables.sold(record(1), record(1)),
        tables.sold(record(2)),
    )
    assert collect_sorted_rows(result_df, "listing_key") == [(1,), (1,), (2,)]


def test_totals_include_late_sales_after_far_future_sale(tables, out):
    initial_df = tables.sold(
        record(1, "2024-01", close_date="1/9/2024", close_price=10),
        record(2, close_date="2200-01-01", close_price=1),
    )
    late_df = tables.sold(
        record(3, "2026-06", close_date="2024-01-20", close_price=30, list_price=20)
    )
    result_df = run_with_simulated_crashes(
        CountyMonthTotals(out.folder, state_partitions=2), initial_df, late_df
    )
    assert collect_sorted_rows(result_df) == [
        (None, "2024-01", 2, 40.0, 20.0, 1, 1),
        (None, "2200-01", 1, 1.0, 1.0, 0, 0),
    ]


def test_deduplicates_sales_and_keeps_corrections(tables, out):
    original = record(1, close_date="1/5/2024", close_price="500")
    undated = record(2)
    duplicate = record(1, "2026-06", close_date="2024-01-05", close_price="500.0")
    batches = tables.sold(original, original, undated), tables.sold(
        duplicate, duplicate | {"close_price": "510"}, undated, record(None)
    )
    result_df = run_with_simulated_crashes(
        DistinctSales(out.folder, state_partitions=2), *batches
    )
    assert collect_sorted_rows(result_df, "listing_key", "close_price") == [
        (1, 500.0),
        (1, 510.0),
        (2, None),
    ]


def test_price_cuts_use_previous_price_regardless_of_age(tables, out):
    batches = (
        tables.listings(
            record(1, "2024-01", list_price=1000), record(2, "2024-01", list_price=1000)
        ),
        tables.listings(
            record(2, "2024-02", list_price=995), record(1, "2024-02", list_price=0)
        ),
        tables.listings(
            *(
                record(key, "2026-01", list_price=price)
                for key, price in [(1, 900), (1, 2000), (2, 991), (3, 1)]
            )
        ),
    )
    result_df = run_with_simulated_crashes(PriceCutAlerts(out.folder), *batches)
    assert collect_sorted_rows(result_df) == [
        (1, date(2026, 1, 1), date(2024, 1, 1), 1000.0, 900.0, -10.0)
    ]


def test_listings_match_sales_regardless_of_arrival_order(tables, out):
    def make_active_listing(key, month):
        return record(key, month, mls_status="Active", list_price=100)

    listings = ReplaySource(tables.listings())
    sales = ReplaySource(tables.sold())
    job = ListingSaleMatcher(out.folder)
    all_sales = [
        (1, "2024-02"),
        (1, "2024-09"),
        (2, "2024-10"),
        (4, "2025-06"),
        (5, "2026-06"),
    ]
    steps = [
        (
            listings,
            tables.listings(
                make_active_listing(1, "2024-03"),
                make_active_listing(2, "2024-03"),
                make_active_listing(3, "2025-06"),
            ),
        ),
        (sales, tables.sold(*(record(key, month) for key, month in all_sales))),
        (listings, tables.listings(make_active_listing(4, "2025-06"))),
    ]
    for source, batch_df in steps:
        source.deliver(batch_df)
        job.start(listings.stream(), sales.stream()).awaitTermination()
        delete_last_commit(job)
    assert collect_sorted_rows(job.table(), "listing_key", "sold_month") == [
        (1, date(2024, 9, 1)),
        (4, date(2025, 6, 1)),
    ]


def test_extract_files_are_loaded_exactly_once_despite_schema_drift(tmp_path, out):
    input_dir = tmp_path / "watched"
    loader = ExtractLoader(out.folder)
    input_dir.mkdir()
    (input_dir / "Sold202401.csv").write_text(
        'listing_key,property_type\n1,Residential\n2,Land\n3,Residential,"a\nb"\n'
    )
    (input_dir / "Sold202312.csv").write_text(
        "listing_key,property_type\n9,Residential\n"
    )
    loader.start(str(input_dir)).awaitTermination()
    delete_last_commit(loader)
    (input_dir / "Sold203001.csv").write_text(
        'note,property_type,listing_key\n"a\nb",Residential,4\n'
    )
    loader.start(str(input_dir)).awaitTermination()

    actual = collect_sorted_rows(loader.table(SOLD), "file_path", "listing_key", "note")
    assert actual == [("Sold202401.csv", 1, None), ("Sold203001.csv", 4, "a\nb")]
    assert loader.table(LISTINGS).isEmpty()
