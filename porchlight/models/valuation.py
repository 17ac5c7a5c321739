"""Estimate sale prices from property attributes and location, without using the list price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from porchlight.functions.numeric import clamp
from porchlight.models.home_facts import (
    LAYOUT_COLUMNS,
    PLACE_COLUMNS,
    layout_features,
    size_feature,
)
from porchlight.models.place_model import PlaceModel
from porchlight.operators.cleaning import filter_positive, select_typed
from porchlight.operators.quantiles import median, summarize
from porchlight.operators.segments import with_total
from porchlight.schema import COUNTY
from porchlight.scope import Period
from porchlight.sizing import materialize_lookup_with_metrics

# Use a weak prior: location affects price so strongly that even one sale in a place is informative.
_PRIOR_ROWS = 1.0


def filter_priced_sales(sold: DataFrame) -> DataFrame:
    """Return sales with a close date and a positive price, as required for training and scoring."""
    sales = select_typed(
        sold,
        "listing_key",
        "close_date",
        "close_price",
        "living_area",
        *LAYOUT_COLUMNS,
        *PLACE_COLUMNS,
    )
    return filter_positive(sales, "close_price").dropna(subset="close_date")


def split_by_close_date(sales: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split sales into a training set (before `cutoff`) and a test set (on or after it)."""
    before_cutoff = col("close_date") < cutoff
    return sales.filter(before_cutoff), sales.filter(~before_cutoff)


def fit_price_model(training: DataFrame, period: Period) -> PlaceModel:
    return PlaceModel.fit(
        training, _feature_columns(period), "close_price", _PRIOR_ROWS
    )


def estimate_prices(sales: DataFrame, model: PlaceModel, period: Period) -> DataFrame:
    """Add `estimated_price`."""
    return model.estimate(sales, _feature_columns(period), "estimated_price")


def valuation_errors(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the median absolute relative error of the model and of a county-median baseline."""
    medians = summarize(
        with_total(training, COUNTY),
        ["is_total", COUNTY],
        baseline=median("close_price"),
    )
    medians, metrics = materialize_lookup_with_metrics(
        medians, overall=F.max(when(col("is_total"), col("baseline")))
    )
    baseline = coalesce("baseline", lit(metrics["overall"]))
    errors = scored.join(medians, COUNTY, "left").withColumns(
        {
            "model_error": F.abs(col("estimated_price") / col("close_price") - 1),
            "baseline_error": F.abs(baseline / col("close_price") - 1),
        }
    )
    return summarize(
        errors,
        [],
        scored_rows=count("*"),
        model_error=median("model_error"),
        baseline_error=median("baseline_error"),
    )


def _feature_columns(period: Period) -> dict[str, Column]:
    # Clamp the time trend to the period so that a mistyped year cannot distort an estimate.
    epoch = date(1970, 1, 1)
    epoch_day = clamp(
        datediff("close_date", lit(epoch)),
        (period.start - epoch).days,
        (period.as_of - epoch).days,
    )
    return size_feature() | layout_features() | {"years": epoch_day / 365.25}
