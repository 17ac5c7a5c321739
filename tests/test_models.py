"""Tests that compare exact fits with NumPy and evaluate predictive models on held-out sales."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, date_format, when

from porchlight.models import bidding, valuation
from porchlight.models.forecast import forecast_counties
from porchlight.models.hedonic import hedonic_coefficients
from porchlight.models.living_area import impute_living_area
from porchlight.models.place_model import PlaceModel
from porchlight.models.price_index import repeat_sales_index
from porchlight.models.submarkets import cluster_submarkets
from porchlight.operators.cleaning import with_types
from porchlight.operators.frames import constant_table
from porchlight.operators.trends import summarize_county_months
from porchlight.plans.training import MODEL_FOLDER, train_bidding, train_valuation
from porchlight.schema import COUNTY
from porchlight.scope import Period
from tests.support import (
    PERIOD,
    assert_same_rows,
    record,
    collect_sorted_rows,
    read_saved_report,
)

CUTOFF = date(2026, 1, 1)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_hedonic_coefficients_match_least_squares_solution(tables):
    rng = random.Random(6)
    rate_by_month = {1: 6.5, 2: 7.0, 3: 6.75}
    rows, design_matrix, targets = [], [], []
    for county in rng.choices("AAAB", k=120) + ["C"]:
        area = rng.randrange(600, 4000)
        beds = rng.randrange(6)
        baths = rng.randrange(4)
        year_built, month, price = (
            rng.randrange(1900, 2027),
            rng.randrange(1, 4),
            rng.randrange(200, 2000) * 1000,
        )
        attributes = {
            "living_area": area,
            "bedrooms_total": beds,
            "bathrooms_total_integer": baths,
            "year_built": year_built,
        }
        rows.append(
            record(
                county_or_parish=county,
                close_price=price,
                close_date=f"{month}/9/2025",
                **attributes,
            )
        )
        design_matrix.append(
            [
                math.log(area),
                beds,
                baths,
                2026 - year_built,
                rate_by_month[month],
                *(county == c for c in "ABC"),
            ]
        )
        targets.append(math.log(price))
    invalid_overrides = [
        {"year_built": math.nan},
        {"close_price": "0"},
        {"bedrooms_total": "-1"},
        {COUNTY: None},
        {"close_date": "4/9/2025"},
    ]
    sold_df = tables.sold(
        *rows, *(rows[0] | override for override in invalid_overrides)
    )

    rates_df = tables.rates(
        *((f"2025-{month}-1", str(rate)) for month, rate in rate_by_month.items())
    )
    actual = dict(
        collect_sorted_rows(
            hedonic_coefficients(sold_df, rates_df, 2026), "term", "coefficient"
        )
    )
    terms = [
        "ln_living_area",
        "bedrooms_total",
        "bathrooms_total_integer",
        "age",
        "rate_30yr_fixed",
    ]
    solution = np.linalg.lstsq(
        np.array(design_matrix, dtype=float), targets, rcond=None
    )[0]
    assert actual == pytest.approx(
        dict(zip([*terms, "county:A", "county:B", "county:C"], solution)), abs=1e-9
    )

    constant_rates_df = tables.rates(
        *((f"2025-{month}-1", "6.1") for month in rate_by_month)
    )
    collinear_df = sold_df.withColumn("bedrooms_total", col("bathrooms_total_integer"))
    for rank_deficient_fit_df in (
        hedonic_coefficients(sold_df.repartition(7), constant_rates_df, 2026),
        hedonic_coefficients(collinear_df, rates_df, 2026),
    ):
        assert (
            collect_sorted_rows(rank_deficient_fit_df, "coefficient") == [(None,)] * 8
        )


def test_price_index_matches_least_squares_solution_for_connected_months(spark):
    connected_pairs = [(1, 3, 1.1), (1, 3, 1.2), (3, 4, 0.5), (2, 4, 1.05), (1, 4, 2.0)]
    excluded_pairs = [(1, 4, 2.01), (3, 3, 1.5), (-1, 3, 1.5)]
    dates = [date(2024, month, 15) for month in range(1, 13)] + [date(2023, 12, 15)]
    rows = [
        (dates[first], dates[second], factor)
        for first, second, factor in [*connected_pairs, (7, 8, 1.3), *excluded_pairs]
    ]
    index_rows = collect_sorted_rows(
        repeat_sales_index(
            constant_table(
                spark, rows, "first_day date, second_day date, price_factor double"
            ),
            PERIOD,
        )
    )

    design_matrix = [
        [(second == month) - (first == month) for month in (2, 3, 4)]
        for first, second, _ in connected_pairs
    ]
    expected_levels = 100 * np.exp(
        np.linalg.lstsq(
            design_matrix,
            np.log([factor for *_, factor in connected_pairs]),
            rcond=None,
        )[0]
    )
    assert [row[1] for row in index_rows[:9]] == [0, 3, 1, 3, 3, 0, 0, 1, 1]
    assert [row[2] for row in index_rows] == [
        None,
        100,
        *map(pytest.approx, expected_levels),
        *[None] * 25,
    ]


def test_valuation_outperforms_county_median_and_can_be_reloaded(sample, tables, out):
    scored_pdf = to_pandas(
        train_valuation(sample.residential_sales(), CUTOFF, PERIOD, out)
    )
    train_pdf = to_pandas(
        valuation.split_by_close_date(
            valuation.filter_priced_sales(sample.residential_sales()), CUTOFF
        )[0]
    )
    baseline = (
        scored_pdf[COUNTY]
        .map(train_pdf.groupby(COUNTY).close_price.median())
        .fillna(train_pdf.close_price.median())
    )
    errors = [
        (estimate / scored_pdf.close_price - 1).abs().median()
        for estimate in (scored_pdf.estimated_price, baseline)
    ]
    assert errors[0] < 0.5 * errors[1]
    (report,) = read_saved_report(out, "accuracy")
    assert [
        float(report["model_error"]),
        float(report["baseline_error"]),
    ] == pytest.approx(errors)

    outlier_fields = {
        "close_date": "2200-01-01",
        COUNTY: "Unseen",
        "living_area": "1e300",
        "year_built": math.nan,
    }
    sales_df = tables.sold(
        record(1, close_price=1, **outlier_fields),
        record(2, close_price=10**9, **outlier_fields),
    )
    model = PlaceModel.load(out.folder / MODEL_FOLDER)
    (first_estimate,), (second_estimate,) = collect_sorted_rows(
        valuation.estimate_prices(
            valuation.filter_priced_sales(sales_df), model, PERIOD
        ),
        "estimated_price",
    )
    assert 100_000 < first_estimate == second_estimate < 5_000_000


def test_models_predict_null_without_training_rows(tables, out):
    sold_df = tables.sold(
        record(
            1,
            "2026-02",
            close_date="2026-02-01",
            close_price=5,
            list_price=4,
            living_area=900,
        )
    )
    assert collect_sorted_rows(
        train_valuation(sold_df, CUTOFF, PERIOD, out / "prices"), "estimated_price"
    ) == [(None,)]
    assert collect_sorted_rows(
        train_bidding(sold_df, tables.rates(), CUTOFF, out / "bids"), "probability"
    ) == [(None,)]
    assert collect_sorted_rows(
        impute_living_area(sold_df, CUTOFF), "estimated_area", "filled_area"
    ) == [(None, 900)]


def test_bidding_model_ranks_holdout_sales_without_close_price_leakage(sample, out):
    scored_pdf = to_pandas(
        train_bidding(sample.residential_sales(), sample.rates(), CUTOFF, out)
    )
    is_above_list = scored_pdf.sold_above_list
    auc = (
        scored_pdf.probability.rank()[is_above_list].mean()
        - (is_above_list.sum() + 1) / 2
    ) / (~is_above_list).sum()
    assert auc > 0.65
    assert scored_pdf.probability.between(0, 1).all()
    assert float(
        read_saved_report(out, "accuracy")[0]["area_under_curve"]
    ) == pytest.approx(auc, abs=1e-4)

    repriced_df = with_types(sample.residential_sales(), ["close_price"]).withColumn(
        "close_price", col("close_price") * 3
    )
    _, holdout_df = valuation.split_by_close_date(
        bidding.build_bidding_examples(repriced_df, sample.rates()), CUTOFF
    )
    rescored_df = bidding.score_bidding(
        holdout_df, PipelineModel.load((out.folder / MODEL_FOLDER).path)
    )
    assert sorted(to_pandas(rescored_df).probability) == sorted(scored_pdf.probability)


def test_bidding_model_handles_single_class_training_data(tables, out):
    sold_df = tables.sold(
        *(
            record(close_date=day, close_price=5, list_price=9)
            for day in ("2025-01-01", "2026-01-01")
        )
    )
    ((probability,),) = collect_sorted_rows(
        train_bidding(sold_df, tables.rates(), CUTOFF, out), "probability"
    )
    assert 0 <= probability < 0.5


def test_living_area_imputation_outperforms_median_baseline(sample):
    homes_pdf = to_pandas(impute_living_area(sample.residential_sales(), CUTOFF))
    train_pdf = homes_pdf[homes_pdf.extract_month < CUTOFF]
    holdout_pdf = homes_pdf[homes_pdf.extract_month >= CUTOFF]
    error = (holdout_pdf.estimated_area - holdout_pdf.known_area).abs().median()
    assert (
        error
        < 0.6 * (train_pdf.known_area.median() - holdout_pdf.known_area).abs().median()
    )
    assert homes_pdf.imputed.any()
    assert homes_pdf.estimated_area.between(100, 30_000).all()
    assert (
        homes_pdf.filled_area
        == homes_pdf.estimated_area.where(homes_pdf.imputed, homes_pdf.known_area)
    ).all()


def test_submarkets_converge_with_lower_inertia_than_octants(sample):
    sales_pdf = to_pandas(cluster_submarkets(sample.residential_sales()))
    features = sales_pdf[["latitude", "longitude"]].assign(
        dear=np.log(sales_pdf.price_per_sqft)
    )
    features = (features - features.mean()) / features.std()

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(sales_pdf.submarket).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, np.newaxis] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == list(range(8))
    assert (nearest_centroid == sales_pdf.submarket).mean() >= 0.99
    assert compute_inertia(sales_pdf.submarket) < compute_inertia(
        (features > 0) @ [1, 2, 4]
    )


def test_produces_eight_submarkets_when_only_prices_differ(tables):
    rows = (
        record(latitude=36.1, longitude=-120.1, close_price=price, living_area=1)
        for price in range(100, 400)
    )
    assert set(
        collect_sorted_rows(cluster_submarkets(tables.sold(*rows)), "submarket")
    ) == set(zip(range(8)))


def test_identical_sales_form_one_submarket(tables):
    sold_df = tables.sold(
        *[record(latitude=36.1, longitude=-120.1, close_price=1, living_area=3)] * 7
    )
    assert len(set(collect_sorted_rows(cluster_submarkets(sold_df)))) == 1


def test_forecasts_outperform_trailing_average_on_holdout_months(sample):
    sold_df = sample.residential_sales()
    listings_df = sample.residential_listings()
    train_period = Period(date(2026, 4, 1))
    forecasts_df = forecast_counties(sold_df, listings_df, sample.rates(), train_period)
    observed_df = summarize_county_months(sold_df, PERIOD).withColumn(
        "year_month", date_format("month", "yyyy-MM")
    )
    backtest_pdf = to_pandas(forecasts_df.join(observed_df, [COUNTY, "year_month"]))

    assert set(backtest_pdf.year_month) == {"2026-04", "2026-05", "2026-06"}
    totals = backtest_pdf.groupby("year_month")[
        ["forecast_sales", "trailing_monthly_sales", "sale_count"]
    ].sum()
    errors = totals.sub(totals.sale_count, axis=0).abs().mean()
    assert errors.forecast_sales < errors.trailing_monthly_sales
    high_volume_pdf = backtest_pdf[backtest_pdf.sale_count >= 5]
    assert (
        high_volume_pdf.forecast_median_price / high_volume_pdf.median_price - 1
    ).abs().median() < 0.2

    point_in_time_df = with_types(sold_df, ["close_date"]).withColumn(
        "close_price", when(col("close_date") < train_period.as_of, col("close_price"))
    )
    assert_same_rows(
        forecast_counties(
            point_in_time_df, listings_df, sample.rates(), train_period
        ).collect(),
        forecasts_df.collect(),
    )
