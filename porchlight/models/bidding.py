"""Predict the probability that a home closes above its list price once an offer is accepted."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    ln,
    try_divide,
    when,
)

from porchlight.functions import prices
from porchlight.functions.columns import alias_columns
from porchlight.functions.dates import encode_cyclical_month
from porchlight.functions.numeric import clamp
from porchlight.functions.text import tidy
from porchlight.models.home_facts import null_outside_range
from porchlight.operators.cleaning import filter_positive, select_typed
from porchlight.operators.rates import attach_contract_rate
from porchlight.schema import COUNTY, TIMELINE_COLUMNS
from porchlight.sizing import materialize_with_metrics

LABEL = "sold_above_list"

# Feature hashing keeps the model size fixed and handles counties not seen in training.
_COUNTY_HASH_BUCKETS = 256
# Light regularization, mainly to shrink the coefficients of counties with few sales.
_REG_PARAM = 0.002
_CONVERGENCE_TOLERANCE = 1e-2

# Probabilities equal to this many decimal places are treated as ties when computing AUC.
_SCORE_DECIMALS = 6


def build_bidding_examples(sold: DataFrame, weekly_rates: DataFrame) -> DataFrame:
    """Build labeled examples from dated sales with both prices, using features known at offer acceptance."""
    listing_columns = ("list_price", "original_list_price", "days_on_market")
    sales = select_typed(
        sold, "listing_key", COUNTY, "close_price", *TIMELINE_COLUMNS, *listing_columns
    )
    sales = filter_positive(sales, "close_price", "list_price").dropna(
        subset="close_date"
    )
    return attach_contract_rate(sales, weekly_rates).select(
        "listing_key",
        "close_date",
        (col("close_price") > col("list_price")).alias(LABEL),
        tidy(col(COUNTY)).alias(COUNTY),
        *(
            coalesce(value, lit(0.0)).alias(name)
            for name, value in _feature_columns().items()
        ),
    )


def fit_bidding_model(training: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the output of `build_bidding_examples`, or return None if it is empty."""
    examples, metrics = materialize_with_metrics(
        training.withColumn("label", col(LABEL).cast("double")), rows=count("*")
    )
    if not metrics["rows"]:
        return None
    stages = [
        FeatureHasher(
            inputCols=[COUNTY],
            outputCol="county_slots",
            numFeatures=_COUNTY_HASH_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*_feature_columns(), "county_slots"], outputCol="features"
        ),
        # Newton's method converges in a few passes over the data, whereas a gradient method needs dozens.
        GeneralizedLinearRegression(
            family="binomial",
            regParam=_REG_PARAM,
            tol=_CONVERGENCE_TOLERANCE,
            predictionCol="probability",
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score_bidding(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each example's key, close date, label and predicted `probability` (null if `model` is None)."""
    if model is None:
        scored = examples.withColumn("probability", lit(None).cast("double"))
    else:
        scored = model.transform(examples)
    return scored.select("listing_key", "close_date", LABEL, "probability")


def area_under_curve(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC: the probability that a positive outranks a negative, counting ties as half."""
    label_counts = scored.groupBy(
        F.round("probability", _SCORE_DECIMALS).alias("score")
    ).agg(
        *alias_columns(
            above=count_if(LABEL).cast("double"),
            others=count_if(~col(LABEL)).cast("double"),
        )
    )
    negatives_below = F.sum("others").over(Window.orderBy("score")) - col("others") / 2
    auc = try_divide(
        F.sum(col("above") * col("beaten")), F.sum("above") * F.sum("others")
    )
    return (
        label_counts.dropna()
        .withColumn("beaten", negatives_below)
        .agg(auc.alias("area_under_curve"))
    )


def _feature_columns() -> dict[str, Column]:
    """Return bounded features, scaled so that zero is a neutral fill value for nulls."""
    days_to_contract = datediff("purchase_contract_date", "listing_contract_date")
    days = coalesce(
        null_outside_range("days_on_market", 0, 3650),
        when(days_to_contract.between(0, 3650), days_to_contract),
    )
    return {
        "slowness": ln((days + 1) / 20),
        "asking_change": clamp(prices.change_pct(), -20, 20) / 5,
        "asking_level": ln(
            null_outside_range("list_price", 10_000, 100_000_000) / 750_000
        ),
        "rate_level": null_outside_range("weekly_rate", 0, 20) - 6,
        **encode_cyclical_month(col("purchase_contract_date")),
    }
