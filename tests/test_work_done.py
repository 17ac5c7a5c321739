"""Tests that bound read, shuffle and rewrite volume, including on synthetic data skewed by key or location."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.functions import col, when

from porchlight.operators import comparables
from porchlight.operators.comparables import SearchConfig, comparable_sales
from porchlight.operators.districts import INDEX_SETTING, assign_district
from porchlight.operators.keyed import repeat_rows
from porchlight.plans import ingest
from porchlight.plans.incremental import ListingStore
from porchlight.queries.statements import build_statement
from porchlight.session import temporary_settings
from porchlight.sources.tables import read_table
from porchlight.streaming.listings import ListingSaleMatcher, PriceCutAlerts
from porchlight.streaming.replay import ReplaySource, backfill
from tests.support import (
    PERIOD,
    assert_same_rows,
    district,
    duckdb_rows,
    record,
    recorded_plans,
    recorded_stages,
    collect_sorted_rows,
    count_scans,
    square,
)


def test_ingest_reads_files_twice_and_splits_records_once(spark, tmp_path, out):
    (tmp_path / "landed").mkdir()
    for name in ("Sold202401.csv", "Listing202401.csv"):
        (tmp_path / "landed" / name).write_text("property_type\nResidential\n")
    with recorded_plans(spark) as plans:
        ingest.ingest(str(tmp_path / "landed"), PERIOD, out)
    assert count_scans(plans, "/landed") == 2
    assert (
        sum(
            "ReadSchema: struct<file_path:string,line:string,record_no" in plan
            for plan in plans
        )
        == 3
    )


def test_single_csv_file_is_read_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "id,note\n" + "".join(f'{row},"line\n{row}"\n' for row in range(2000))
    )
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2000"}
    ), recorded_stages(spark) as stages:
        actual = collect_sorted_rows(read_table(spark, str(tmp_path / "big.csv")))
    assert actual == sorted((str(row), f"line\n{row}") for row in range(2000))
    assert min(stage.tasks for stage in stages if stage.rows_read >= 2000) > 1


def test_comparable_sales_does_not_pair_sales_of_same_listing(
    spark, tables, monkeypatch
):
    rng = random.Random(1)

    def make_sale(key, spread_degrees):
        close_date = datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(600))
        coordinates = {
            "latitude": 36 + spread_degrees * rng.random(),
            "longitude": -120 + spread_degrees * rng.random(),
        }
        return record(
            key,
            close_date=close_date,
            close_price=rng.randrange(1, 999),
            living_area=1,
            **coordinates,
        )

    rows = [
        *(make_sale(1, 0.018) for _ in range(2000)),
        *(make_sale(key, 0.018) for key in (2, 3, 4)),
    ]
    same_location_rows = [
        make_sale(key, 0) | {"latitude": "37"} for key in range(10, 310)
    ]
    data_dir = tables.data_dir(sold=rows + same_location_rows)
    pair_dfs = []
    original_pair_up = comparables._pair_up
    monkeypatch.setattr(
        comparables,
        "_pair_up",
        lambda *args: pair_dfs.append(original_pair_up(*args)) or pair_dfs[-1],
    )
    actual = comparable_sales(
        spark.read.parquet(f"{data_dir}/sold.parquet"), SearchConfig(crowd=50)
    ).collect()

    assert_same_rows(
        actual, duckdb_rows(data_dir, build_statement("comparable_sales"))[1]
    )
    assert sum(df.count() for df in pair_dfs) < 100 * len(rows)


def test_skewed_join_key_cost_scales_with_matching_pairs(spark, tables, out):
    def add_skew(df):
        return repeat_rows(
            df, when(col("extract_month") == "2025-06-01", 3).otherwise(150_000)
        )

    listings = add_skew(
        tables.listings(
            *(record(1, month, mls_status="Active") for month in ("2024-01", "2025-06"))
        )
    )
    listings = ReplaySource(listings.select(*ListingSaleMatcher.LISTING_COLUMNS))
    sales = add_skew(tables.sold(record(1, "2026-06"), record(1, "2025-06")))
    sales = ReplaySource(sales.select(*ListingSaleMatcher.SALE_COLUMNS))
    job = ListingSaleMatcher(out.folder)
    backfill(
        lambda: job.start(listings.stream(), sales.stream()), listings, sales, waves=1
    )
    assert sales.history.count() == 150_003
    assert job.table().count() == 9


def test_incremental_load_writes_only_incoming_listings(spark, tables, out):
    store = ListingStore(out.folder)
    store.load(tables.listings(record(1), record(2), record(10**6)))
    for month in ("2025-02", "2025-03"):
        store.load(tables.listings(record(1, month)))

    assert [
        (key, month.month)
        for key, month in collect_sorted_rows(
            store.current(), "listing_key", "extract_month"
        )
    ] == [
        (1, 3),
        (2, 1),
        (10**6, 1),
    ]
    layer_paths = sorted(
        {str(Path(file).parent) for file in store.current().inputFiles()}
    )
    assert [spark.read.parquet(path).count() for path in layer_paths] == [3, 1, 1]


def test_price_alerts_keep_one_state_row_per_listing(spark, tables, out):
    listings = ReplaySource(
        tables.listings(
            *(record(1, f"2025-0{month}", list_price=10 - month) for month in (1, 2, 3))
        )
    )
    job = PriceCutAlerts(out.folder)
    backfill(lambda: job.start(listings.stream()), listings, waves=3)
    assert collect_sorted_rows(job.table(), "previous_price", "new_price") == [
        (8, 7),
        (9, 8),
    ]
    assert collect_sorted_rows(job.last_prices.read(), "listing_key", "price") == [
        (1, 7)
    ]


def test_district_index_is_reused_until_districts_change(spark, tables, tmp_path):
    sales_df = tables.sold(record(latitude=36.05, longitude=-119.95))
    index_dir = tmp_path / "index"
    with temporary_settings(spark, {INDEX_SETTING: str(index_dir)}):
        for name, expected_index_count in (("Old", 1), ("Old", 1), ("New", 2)):
            districts_df = tables.districts(
                district(1, [square(-120, 36, 0.1)], district_name=name)
            )
            assert collect_sorted_rows(
                assign_district(sales_df, districts_df), "district_name"
            ) == [(name,)]
            assert len(list(index_dir.glob("*/*/_SUCCESS"))) == expected_index_count
