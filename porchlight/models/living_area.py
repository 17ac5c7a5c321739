"""Impute missing living area from a home's room counts, age, lot size, parking and location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from porchlight.functions.prices import positive_or_null
from porchlight.models.home_facts import LAYOUT_COLUMNS, PLACE_COLUMNS, layout_features
from porchlight.models.place_model import PlaceModel
from porchlight.operators.cleaning import with_types

AREA_INPUTS = ("extract_month", "living_area", *LAYOUT_COLUMNS, *PLACE_COLUMNS)

# Living area varies far more within places than between them, so use a strong prior.
_PRIOR_ROWS = 20.0


def impute_living_area(df: DataFrame, train_before: date) -> DataFrame:
    """Add `known_area`, `imputed`, `estimated_area` and `filled_area`, training on extracts before `train_before`.

    Prices are excluded from the features, so price per square foot based on an imputed area is not circular.
    """
    homes = with_types(df, AREA_INPUTS).withColumn(
        "known_area", positive_or_null("living_area")
    )
    homes = homes.withColumn("imputed", col("known_area").isNull())
    training = homes.filter(~col("imputed") & (col("extract_month") < train_before))
    features = layout_features()
    model = PlaceModel.fit(training, features, "known_area", _PRIOR_ROWS)
    estimated = model.estimate(homes, features, "estimated_area")
    return estimated.withColumn("filled_area", coalesce("known_area", "estimated_area"))
