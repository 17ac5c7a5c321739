"""Tests for exact quantiles, histograms and summaries against rational arithmetic, NumPy and pandas."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, percentile
from porchlight.operators.frames import constant_table
from porchlight.operators.quantiles import Quantile, median, summarize
from tests.support import recorded_plans, collect_sorted_rows

FRACTIONS = (0.0, 0.25, 0.5, 0.99, 1.0)


def series_table(spark, series):
    rows = [
        (name, None if value is None else float(value))
        for name, values in series.items()
        for value in values
    ]
    return constant_table(spark, rows, "name string, value double").repartition(4)


def exact_quantile(values, fraction):
    sorted_values = sorted(map(Fraction, values))
    position = Fraction((len(values) - 1) * fraction)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return float(low + (high - low) * (position % 1))


def test_quantiles_are_exact_on_any_distribution(spark, either_plan):
    rng = np.random.default_rng(1)
    series = {
        "prices": rng.lognormal(13, 1, 3001).round(-3),
        "signed": np.append(rng.normal(size=500), [0.0, -0.0]),
        "neighbouring doubles": 1 + np.arange(400) * 2.0**-52,
        "extremes": [-1e300, -5e-324, 0.0, 5e-324, 1e-300, 1e300],
        "mostly one value": [7.0] * 900 + [1.0, 9.0],
        "single": [4.0],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    quantiles = {
        f"q{i}": Quantile("value", fraction) for i, fraction in enumerate(FRACTIONS)
    }
    df = series_table(spark, series | {"no values": [None, None]})
    actual = {
        row[0]: row[1:]
        for row in summarize(df, ["name"], **quantiles, rows=count("*")).collect()
    }

    assert actual.pop("no values") == (None,) * len(FRACTIONS) + (2,)
    for name, values in series.items():
        expected = [exact_quantile(values, fraction) for fraction in FRACTIONS]
        assert actual[name] == pytest.approx((*expected, len(values)), rel=1e-15, abs=0)


def test_weights_are_treated_as_frequencies(spark, either_plan):
    df = constant_table(
        spark, [(1.0, 3), (5.0, 1), (9.0, 4)], "value double, times bigint"
    )
    assert collect_sorted_rows(
        summarize(df, [], weight="times", middle=median("value"))
    ) == [(7.0,)]


def test_global_summary_of_empty_input_returns_one_row(spark, either_plan):
    empty_df = series_table(spark, {})
    assert collect_sorted_rows(
        summarize(empty_df, [], rows=count("*"), middle=median("value"))
    ) == [(0, None)]


@pytest.mark.parametrize(("step", "passes"), [(1, 1), (1e-6, 2), (1e-14, 3)])
def test_each_pass_materializes_one_table_and_closer_values_need_more_passes(
    spark, step, passes
):
    df = series_table(spark, {"a": [1.5 + i * step for i in range(9)]})
    with recorded_plans(spark) as plans:
        assert collect_sorted_rows(summarize(df, ["name"], middle=median("value"))) == [
            ("a", 1.5 + 4 * step)
        ]
    assert sum("WriteFiles" in plan for plan in plans) == passes
    assert not any("percentile" in plan for plan in plans)


def test_quantiles_match_spark_percentile_exactly(spark):
    rng = np.random.default_rng(2)
    series = {f"size {size}": rng.lognormal(0, 0.01, size) for size in range(1, 200, 7)}
    df = series_table(
        spark,
        series | {"not finite": [-math.inf, 1, 2, 3, math.inf, math.inf, math.nan]},
    )
    fraction_by_name = {f"q{i}": fraction for i, fraction in enumerate(FRACTIONS)}
    actual_df = summarize(
        df,
        ["name"],
        **{
            name: Quantile("value", fraction)
            for name, fraction in fraction_by_name.items()
        },
    )
    expected_df = df.groupBy("name").agg(
        *(percentile("value", fraction) for fraction in FRACTIONS)
    )
    assert repr(collect_sorted_rows(actual_df)) == repr(
        collect_sorted_rows(expected_df)
    )
