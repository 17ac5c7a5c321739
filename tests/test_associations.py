"""Tests comparing column dependencies with hand-computed results and correlations with pandas."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from porchlight.operators.associations import column_dependencies, correlations
from tests.support import assert_same_rows, collect_sorted_rows


def test_column_is_derivable_only_if_functionally_dependent_on_source(spark):
    names = ["a", "a", "a", "A", "", None, "b"]
    sizes = [0.0, -0.0, 0.0, 0.0, 1.0, math.nan, None]
    df = spark.createDataFrame(pa.table({"name": names, "size": sizes}))
    column_groups = {"both": ("name", "size", "absent")}
    assert collect_sorted_rows(column_dependencies(df, column_groups)) == [
        ("name", "size", "both", 5, 0, 3, 0, 5, 1.0, True),
        ("size", "name", "both", 5, 1, 2, 1, 4, 0.8, False),
    ]
    assert (
        collect_sorted_rows(column_dependencies(df.drop("size"), column_groups)) == []
    )


def test_correlations_rank_over_pairwise_complete_rows(spark, either_plan):
    rng = np.random.default_rng(1)
    size = rng.lognormal(size=600)
    pdf = pd.DataFrame(
        {"price": size**3 + rng.normal(size=600), "rooms": size.round(), "size": size}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    # Scaling and shifting preserve correlation, but cause overflow (price) and cancellation (rooms) in sums of squares.
    extreme_pdf = pdf.assign(price=pdf.price * 1e300, rooms=pdf.rooms + 1e15, zero=0.0)
    actual = correlations(
        spark.createDataFrame(pa.table(extreme_pdf)), extreme_pdf.columns
    ).collect()

    expected = [
        (column, "zero", int(pdf[column].count()), None, None) for column in pdf
    ]
    for pair in map(list, combinations(pdf, 2)):
        complete_pdf = pdf[pair].dropna()
        expected.append(
            (
                *pair,
                len(complete_pdf),
                float(complete_pdf.corr().iloc[0, 1]),
                float(complete_pdf.rank().corr().iloc[0, 1]),
            )
        )
    assert_same_rows(actual, expected)
