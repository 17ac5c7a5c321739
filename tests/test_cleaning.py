"""Edge-case tests for type conversion, data quality flags and profiling."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from porchlight.errors import MissingInputError, RowCountError, SchemaError
from porchlight.operators import cleaning, quality
from porchlight.operators.frames import select_present, union_by_name
from porchlight.operators.inference import with_inferred_types
from porchlight.operators.profiling import (
    missing_report,
    top_missing_columns,
    value_distribution,
)
from porchlight.session import temporary_settings
from tests.support import get_physical_plan, record, collect_sorted_rows


def collect_active_flags(df, flags):
    """Return each row's set of active flags, ordered by listing key. Assert that no flag is null."""
    rows = df.orderBy("listing_key").collect()
    assert all(row[flag] is not None for row in rows for flag in flags)
    return [{flag.removesuffix("_flag") for flag in flags if row[flag]} for row in rows]


def test_zero_is_invalid_for_prices_and_areas_but_valid_for_counts(tables):
    measures = (
        "close_price",
        "living_area",
        "days_on_market",
        "bedrooms_total",
        "bathrooms_total_integer",
    )
    sold_df = tables.sold(
        *(
            record(key, **dict.fromkeys(measures, value))
            for key, value in enumerate([0, -1, "n/a", None])
        )
    )
    assert collect_active_flags(
        cleaning.clean_values(sold_df), cleaning.VALUE_FLAGS
    ) == [
        {"invalid_close_price", "invalid_living_area"},
        {
            "invalid_close_price",
            "invalid_living_area",
            "invalid_dom",
            "invalid_beds",
            "invalid_baths",
        },
        set(),
        set(),
    ]


def test_applies_custom_rules_and_skips_missing_columns(tables, caplog):
    rules = {
        "tall_flag": cleaning.ValueRule("stories", lambda value: value > 100),
        "pool_flag": cleaning.ValueRule("pools", lambda value: value < 0),
    }
    flagged_df = cleaning.flag_invalid_values(tables.sold(record(stories=500)), rules)
    assert flagged_df.first().tall_flag
    assert "pool_flag" not in flagged_df.columns
    assert "pools" in caplog.text


def test_coordinate_flags(tables):
    points = [
        (32.5, -124),
        (42, -114),
        (None, 118),
        (0, -118),
        (34, None),
        (42.0001, -118),
    ]
    sold_df = tables.sold(
        *(
            record(key, latitude=lat, longitude=lon)
            for key, (lat, lon) in enumerate(points)
        )
    )
    assert collect_active_flags(
        cleaning.flag_coordinates(sold_df), cleaning.COORDINATE_FLAGS
    ) == [
        set(),
        set(),
        {"missing_coords", "invalid_longitude", "out_of_state"},
        {"zero_coords", "out_of_state"},
        {"missing_coords"},
        {"out_of_state"},
    ]


def test_cleaning_is_idempotent(sample):
    cleaned_df = cleaning.check_consistency(cleaning.clean_values(sample.sold()))
    recleaned_df = cleaning.check_consistency(cleaning.clean_values(cleaned_df))
    assert recleaned_df.dtypes == cleaned_df.dtypes
    assert recleaned_df.exceptAll(cleaned_df).isEmpty()


def test_parsing_with_explicit_date_format_ignores_session_time_zone(spark, tables):
    sold_df = tables.sold(
        record(1, close_date=" 09.03.2025 02:30"), record(2, close_date="2025-03-09")
    )
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        actual = collect_sorted_rows(
            cleaning.coerce_dates(sold_df, ["close_date"], "dd.MM.yyyy HH:mm"),
            "listing_key",
            "close_date",
        )
    assert actual == [(1, datetime(2025, 3, 9, 2, 30)), (2, None)]


def test_filters_are_pushed_down_and_strings_are_parsed_once(sample):
    priced_df = cleaning.filter_positive(
        cleaning.select_typed(sample.residential_sales(), "close_price"), "close_price"
    )
    plan = get_physical_plan(priced_df)
    assert "EqualTo(property_type,Residential)" in plan
    assert "ReadSchema: struct<property_type:string,close_price:string>" in plan
    assert plan.count("RLIKE") == 1


def test_schema_error_lists_missing_required_columns(tables):
    sold_df = tables.sold(record()).drop("latitude", "close_date")
    with pytest.raises(SchemaError, match="close_date, latitude"):
        cleaning.check_consistency(sold_df)
    assert select_present(sold_df, ["city", "latitude"]).columns == ["city"]
    with pytest.raises(SchemaError):
        select_present(sold_df, ["city"], required=["latitude"])


def test_union_aligns_columns_by_name(spark):
    left_df = spark.sql("SELECT 1 AS a, 2 AS b")
    right_df = spark.sql("SELECT 3 AS c, 4 AS a")
    assert collect_sorted_rows(union_by_name([left_df, right_df, left_df])) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]
    with pytest.raises(MissingInputError):
        union_by_name([])


def test_row_counts_are_reconciled(spark):
    input_df = spark.range(5)
    steps = {
        "read": input_df,
        "filter": input_df.filter("id > 1").withColumn("kept", lit(True)),
    }
    assert collect_sorted_rows(quality.reconcile_counts(steps)) == [
        (1, "read", 5, 1, None),
        (2, "filter", 3, 2, 2),
    ]
    with pytest.raises(RowCountError, match="from 5 to 3"):
        quality.require_same_count("cleaning", 5, 3)


def test_column_is_sparse_when_rounded_null_rate_exceeds_90_percent(spark):
    df = spark.range(100_000).selectExpr(
        "if(id < 9996, 1, NULL) AS near", "if(id < 9990, 1, NULL) AS over", "id"
    )
    report = missing_report(df)
    assert collect_sorted_rows(top_missing_columns(report, 2)) == [
        ("near", 90_004, 90.0, False, 2),
        ("over", 90_010, 90.01, True, 1),
    ]


def test_type_inference_casts_column_only_if_all_values_parse(spark):
    df = spark.sql(
        "VALUES ('True', '1', '1/5/2024', '1'), (NULL, ' 2.5', '2024-01-06', 'two')"
    )
    assert [dtype for _, dtype in with_inferred_types(df).dtypes] == [
        "boolean",
        "double",
        "timestamp_ntz",
        "string",
    ]


def test_type_inference_preserves_precision_of_18_digit_keys(spark):
    df = spark.sql(
        "VALUES ('100000000000000001', '1'), (' +100000000000000002', '1000000000000000000')"
    )
    assert collect_sorted_rows(with_inferred_types(df)) == [
        (10**17 + 1, 1.0),
        (10**17 + 2, 1e18),
    ]
    assert with_inferred_types(spark.range(1)).dtypes == [("id", "bigint")]


def test_value_distribution_can_exclude_nulls(tables):
    listings_df = tables.listings(
        *(record(mls_status=status) for status in ("Active", "Active", "Closed", None))
    )
    actual = collect_sorted_rows(
        value_distribution(listings_df, "mls_status", keep_null=False),
        "category",
        "share_pct",
    )
    assert actual == [("Active", 66.67), ("Closed", 33.33)]
