"""Data preparation stages, each reading the stored tables and writing its output and reports."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from porchlight.errors import RunStoppedError
from porchlight.operators.cleaning import (
    CONSISTENCY_FLAGS,
    VALUE_FLAGS,
    select_typed,
    with_types,
)
from porchlight.operators.frames import (
    constant_table,
    collect_extract_months,
    union_with_source,
    union_by_name,
    add_missing_columns,
)
from porchlight.plans.incremental import ListingStore, SalesStore
from porchlight.plans.resumable import (
    InputTables,
    StagedRun,
    build_reconciliation_report,
)
from porchlight.queries.inputs import RECORD_ID, DataFolder
from porchlight.schema import (
    COORDINATE_COLUMNS,
    COUNTY,
    DATE_COLUMNS,
    LISTINGS,
    MEASURE_COLUMNS,
    SOLD,
)
from porchlight.streaming.replay import split_into_monthly_loads


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: stop the staged job during value cleaning, resume it, and reconcile all stages."""
    data = DataFolder(spark, data_dir)
    inputs = InputTables(
        *map(data.path_of, (SOLD, LISTINGS, "mortgage_rates", "school_districts"))
    )
    run = StagedRun(inputs, data.new_state("staged-run"))
    with suppress(RunStoppedError):
        run.attempt(should_stop=lambda stage: stage == "values")
    return build_reconciliation_report(spark, run.attempt())


def incremental_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored county-month summary after loading the latest extract and reloading the previous one."""
    data = DataFolder(spark, data_dir)
    sales_df = data.residential_sales()
    store = SalesStore(data.new_state("sales-store"))
    months = collect_extract_months(sales_df)
    for batch_months in (months[:-1], months[-2:]):
        store.load(sales_df.filter(col("extract_month").isin(batch_months)))
    return store.summary()


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts in three batches and return the stored current state of every listing."""
    data = DataFolder(spark, data_dir)
    store = ListingStore(data.new_state("listing-store"))
    for batch_df in split_into_monthly_loads(data.listings(), 3):
        store.load(batch_df)
    return store.current()
