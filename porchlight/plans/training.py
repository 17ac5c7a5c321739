"""Train and save the predictive models, and evaluate them on a time-based holdout of later sales."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from porchlight.models import bidding, valuation
from porchlight.models.place_model import PlaceModel
from porchlight.scope import Period
from porchlight.sources.files import Location, find_first_existing
from porchlight.sources.output import OutputWriter

MODEL_FOLDER = "model"


def train_valuation(
    sales_df: DataFrame, cutoff: date, period: Period, out: OutputWriter
) -> DataFrame:
    """Train and save a price model for `score_valuation`, and return estimates for sales on or after the cutoff."""
    train_df, holdout_df = valuation.split_by_close_date(
        valuation.filter_priced_sales(sales_df), cutoff
    )
    valuation.fit_price_model(train_df, period).save(out.folder / MODEL_FOLDER)
    scored_df = score_valuation(
        holdout_df, (out.folder / MODEL_FOLDER).path, period, out
    )
    out.write_report("accuracy", valuation.valuation_errors(scored_df, train_df))
    return scored_df


def train_bidding(
    sales_df: DataFrame, weekly_rates_df: DataFrame, cutoff: date, out: OutputWriter
) -> DataFrame:
    """Train and save a bidding model for `score_bidding`, and return scores for sales on or after the cutoff."""
    train_df, holdout_df = valuation.split_by_close_date(
        bidding.build_bidding_examples(sales_df, weekly_rates_df), cutoff
    )
    model = bidding.fit_bidding_model(train_df)
    if model is not None:
        model.write().overwrite().save((out.folder / MODEL_FOLDER).path)
    scored_df = out.write_table(
        "probabilities", bidding.score_bidding(holdout_df, model)
    )
    out.write_report("accuracy", bidding.area_under_curve(scored_df))
    return scored_df


def score_valuation(
    sales_df: DataFrame, model_folder: str, period: Period, out: OutputWriter
) -> DataFrame:
    """Write and return estimates from a model saved by `train_valuation`, without retraining."""
    model = PlaceModel.load(
        Location(out.spark, find_first_existing(out.spark, model_folder))
    )
    return out.write_table(
        "estimates",
        valuation.estimate_prices(
            valuation.filter_priced_sales(sales_df), model, period
        ),
    )


def score_bidding(
    sales_df: DataFrame,
    weekly_rates_df: DataFrame,
    model_folder: str,
    out: OutputWriter,
) -> DataFrame:
    """Write and return scores from a model saved by `train_bidding`, without retraining."""
    model = PipelineModel.load(find_first_existing(out.spark, model_folder))
    return out.write_table(
        "probabilities",
        bidding.score_bidding(
            bidding.build_bidding_examples(sales_df, weekly_rates_df), model
        ),
    )
