"""Tests for job recovery after interruptions, reruns and input changes, and for scratch storage."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from porchlight.errors import ConfigurationError, RunStoppedError
from porchlight.plans import incremental
from porchlight.plans.incremental import ListingStore, SalesStore
from porchlight.plans.resumable import InputTables, StagedRun
from porchlight.scope import CALIFORNIA
from porchlight.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.support import district, record, collect_sorted_rows, square, weekly_rates


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_staged_run_reruns_only_incomplete_or_stale_stages(spark, tables, out):
    rows = [
        record(1, close_date="2025-01-09", latitude=36.05, longitude=-124.2),
        record(2, property_type="Land"),
    ]
    data_dir = tables.data_dir(
        sold=rows,
        listings=rows,
        mortgage_rates=weekly_rates(("2025-01-02", "6")),
        school_districts=[district(1, [square(-124.25, 36, 0.1)])],
    )
    table_names = ("sold", "listings", "mortgage_rates", "school_districts")
    run = StagedRun(
        InputTables(*(f"{data_dir}/{name}.parquet" for name in table_names)), out.folder
    )

    def get_sold_attempts(receipts):
        return [receipt.attempt for receipt in receipts if receipt.dataset == "sold"]

    def collect_final_rows(receipts):
        return collect_sorted_rows(
            spark.read.parquet(run.table_path(receipts[-1])),
            "rate_30yr_fixed",
            "out_of_state_flag",
            "district_name",
        )

    with pytest.raises(RunStoppedError):
        run.attempt(should_stop=lambda stage: stage == "values")
    rates_mtimes = get_file_mtimes(f"{out.folder.path}/rates")
    assert get_file_mtimes(f"{out.folder.path}/values")

    receipts = run.attempt()
    assert get_sold_attempts(receipts) == [1, 1, 2, 2, 2]
    assert get_file_mtimes(f"{out.folder.path}/rates") == rates_mtimes
    assert collect_final_rows(receipts) == [(6.0, True, "District 1")]
    assert run.attempt() == receipts

    wider_bounds_receipts = replace(
        run, bounds=replace(CALIFORNIA, west=-125.0)
    ).attempt()
    assert get_sold_attempts(wider_bounds_receipts) == [1, 1, 2, 4, 4]
    assert collect_final_rows(wider_bounds_receipts) == [(6.0, False, "District 1")]

    revised_rates_path = (
        Path(tables.data_dir(mortgage_rates=weekly_rates(("2025-01-02", "7"))))
        / "mortgage_rates.parquet"
    )
    Path(run.inputs.rates).write_bytes(revised_rates_path.read_bytes())
    receipts = run.attempt()
    assert get_sold_attempts(receipts) == [1, 5, 5, 5, 5]
    assert collect_final_rows(receipts) == [(7.0, True, "District 1")]


def sale_record(month, county, close_date, price):
    return record(
        month=month, county_or_parish=county, close_date=close_date, close_price=price
    )


def test_reloading_month_overwrites_its_partition_after_crash(
    spark, tables, out, monkeypatch
):
    store = SalesStore(out.folder)
    january_rows = [
        sale_record("2025-01", "A", "2025-01-05", 100),
        sale_record("2025-01", None, None, 5),
        sale_record("2025-01", "C", None, 1),
    ]
    superseded_rows = [
        sale_record("2025-02", "B", "2025-02-05", 7),
        sale_record("2025-02", None, None, 999),
    ]
    store.load(tables.sold(*january_rows, *superseded_rows))
    january_mtimes = get_file_mtimes(f"{store.sales_path}/extract_month=2025-01-01")

    february_df = tables.sold(sale_record("2025-02", "A", "2025-01-30", 200))
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "replace_partitions", None)
        with pytest.raises(TypeError):
            store.load(february_df)
    for _ in range(2):
        store.load(february_df)
        expected = [
            (None, None, 1, 5.0, False),
            ("A", "202501", 2, 150.0, True),
            ("C", None, 1, 1.0, False),
        ]
        assert collect_sorted_rows(store.summary()) == expected
    assert spark.read.parquet(store.sales_path).count() == 4
    assert (
        january_mtimes
        and get_file_mtimes(f"{store.sales_path}/extract_month=2025-01-01")
        == january_mtimes
    )


def test_stale_replayed_and_incomplete_loads_preserve_current_state(spark, tables, out):
    def make_snapshot(month, change_date, status):
        return record(
            1, month, contract_status_change_date=change_date, mls_status=status
        )

    newer_df = tables.listings(
        make_snapshot("2025-02", "2/20/2025", "Pending"), record(None, "2025-02")
    )
    stale_df = tables.listings(
        make_snapshot("2025-01", "2025-01-05", "Active"),
        make_snapshot("2025-03", "2025-01-05", "Active"),
    )
    store = ListingStore(out.folder)
    store.load(newer_df)
    rows_before = collect_sorted_rows(store.current())

    # Simulate a partially written file left by a load that crashed mid-write.
    incomplete_layer_dir = Path(out.folder.path) / "current" / "layer-000000001-torn"
    incomplete_layer_dir.mkdir()
    (incomplete_layer_dir / "part-0.parquet").write_text("torn")
    assert collect_sorted_rows(store.current()) == rows_before

    for batch_df in (stale_df, newer_df):
        store.load(batch_df)
    (current,) = store.current().collect()
    assert (
        current.mls_status,
        current.extract_month.month,
        current.first_seen.month,
    ) == ("Pending", 2, 1)
    assert spark.read.parquet(store.set_aside_path).count() == 1


def test_scratch_table_files_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert scoped_file.exists()
        assert urlparse(spark.conf.get(CHECKPOINT_SETTING, "")).path in str(scoped_file)
    assert not scoped_file.parent.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")
