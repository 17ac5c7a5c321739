"""Tests for comparable sales and address matching. All addresses are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from porchlight.operators.comparables import SearchConfig, comparable_sales
from porchlight.operators.homes import MATCH_COLUMNS, match_addresses
from porchlight.queries.statements import build_statement
from tests.support import assert_same_rows, duckdb_rows, record, collect_sorted_rows


def sale(key, day_offset, latitude=36.0, longitude=-120.0, price=500_000):
    close_date = date(2024, 1, 1) + timedelta(days=day_offset)
    return record(
        key,
        close_date=close_date,
        latitude=latitude,
        longitude=longitude,
        close_price=price,
        living_area=1000,
    )


def test_comparables_in_dense_areas_match_brute_force_search(spark, tables):
    rng = random.Random(4)

    def random_point(stddev):
        return round(rng.gauss(36, stddev), 7), round(rng.gauss(-120, stddev), 7)

    def random_price():
        return rng.randrange(300, 900) * 1000

    keys = iter(range(10, 10_000))
    rows = [
        sale(next(keys), rng.randrange(400), *random_point(stddev), random_price())
        for stddev in (0.03, 0.002)
        for _ in range(300)
    ]
    same_location_rows = [
        sale(next(keys), rng.randrange(400), price=random_price()) for _ in range(200)
    ]
    same_day_rows = [sale(next(keys), 100, price=random_price()) for _ in range(60)]
    same_key_rows = [
        sale(1, rng.randrange(95, 125), price=random_price()) for _ in range(200)
    ]
    data_dir = tables.data_dir(
        sold=rows
        + same_location_rows
        + same_day_rows
        + same_key_rows
        + same_location_rows[:20]
    )

    actual_df = comparable_sales(
        spark.read.parquet(f"{data_dir}/sold.parquet"), SearchConfig(crowd=25)
    )
    assert_same_rows(
        actual_df.collect(),
        duckdb_rows(data_dir, build_statement("comparable_sales"))[1],
    )


def test_comparables_are_prior_sales_of_other_listings_within_lookback_and_radius(
    tables,
):
    sold_df = tables.sold(
        sale(1, 200),
        sale(2, 20, price=100_000),
        sale(3, 199, latitude=36.0179, price=300_000),
        sale(4, 19),
        sale(5, 200),
        sale(6, 199, latitude=36.018),
        sale(1, 150),
    )
    actual = (
        comparable_sales(sold_df)
        .filter("listing_key = 1")
        .orderBy("close_date")
        .collect()[-1]
    )
    assert (
        actual.comparable_count,
        actual.median_price_per_sqft,
        actual.estimated_price,
    ) == (2, 200.0, 200_000.0)


def test_matches_address_variants_but_not_neighboring_homes(tables):
    location = {"latitude": 36.5, "longitude": -120.5}
    attributes = {"living_area": 1500, "bedrooms_total": 3, "year_built": 1980.0}
    rows = [
        (1, "12 Quillonbeck Rd #4", location | attributes),
        (1, "12  quillonbeck Road, Unit 4", {}),
        (1, "12 Quillonbek Rd Apt 4", location),
        (1, "12 Quillnobeck Rd #4", attributes),
        (2, "12 Quillonbeck Rd #5", location | attributes),
        (3, "14 Quillonbeck Rd #4", location | attributes),
        (4, "12 Quillonbeck Dr #4", location | attributes),
        (5, "12 Quillonback Rd #4", {"latitude": 36.6, "longitude": -120.5}),
        (6, "Address withheld", location | attributes),
        (7, "Address withheld", location | attributes),
        (8, "5 West 112th Street", location),
        (9, "5 West 113th Street", location),
        (10, None, {}),
    ]
    sold_df = tables.sold(
        *(
            record(key, unparsed_address=address, postal_code="93001", **extra_fields)
            for key, (_, address, extra_fields) in enumerate(rows)
        )
    )
    home_labels = [label for label, _, _ in rows]
    expected = [
        (key, home_labels.index(label), home_labels.count(label))
        for key, label in enumerate(home_labels)
    ]
    assert (
        collect_sorted_rows(
            match_addresses(sold_df), "listing_key", "home_id", "listing_count"
        )
        == expected
    )


def test_address_matching_recovers_original_listing_groups(tables, sample):
    """Assign each record a unique key and check that records from the same listing resolve to one home."""
    addresses_df = (
        sample.pooled(*MATCH_COLUMNS)
        .dropna(subset="listing_key")
        .filter("unparsed_address RLIKE '^ *[0-9]'")
    )
    records = [row.asDict() for row in addresses_df.distinct().collect()]
    rekeyed_df = tables.sold(
        *(
            fields | {"listing_key": record_id}
            for record_id, fields in enumerate(records)
        )
    )
    home_by_record = dict(
        collect_sorted_rows(match_addresses(rekeyed_df), "listing_key", "home_id")
    )

    addresses_by_key = defaultdict(set)
    homes_by_key = defaultdict(set)
    years_by_home = defaultdict(set)
    for record_id, fields in enumerate(records):
        addresses_by_key[fields["listing_key"]].add(fields["unparsed_address"])
        homes_by_key[fields["listing_key"]].add(home_by_record[record_id])
        if fields["year_built"] and 1850 < fields["year_built"] < 2027:
            years_by_home[home_by_record[record_id]].add(fields["year_built"])
    keys_with_variants = [
        key for key, variants in addresses_by_key.items() if len(variants) > 1
    ]
    assert len(keys_with_variants) > 500
    assert (
        sum(len(homes_by_key[key]) == 1 for key in keys_with_variants)
        / len(keys_with_variants)
        > 0.98
    )
    assert sum(len(years) > 1 for years in years_by_home.values()) / len(
        years_by_home
    ) == pytest.approx(0, abs=0.01)
