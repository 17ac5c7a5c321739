"""A log-linear model of a positive target, with an intercept (`level`) for each place.

    ln(target) = slopes * features + level of the most granular place seen in training

Fitting uses two aggregations over the training rows and scoring uses lookup joins on place, so neither
iterates nor collects anything that grows with the data.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    inline,
    lit,
    ln,
    percentile_approx,
    struct,
    when,
)

from porchlight.functions.columns import column, alias_columns
from porchlight.functions.numeric import clamp
from porchlight.functions.text import postal_area, tidy
from porchlight.models.least_squares import fit_within_groups, weighted_sum
from porchlight.schema import COUNTY
from porchlight.sizing import materialize_with_metrics, hint_join_if_large
from porchlight.sources.files import Location
from porchlight.sources.tables import PARQUET, read_table, write_table

# Ordered from least to most granular.
_PLACE_KINDS = ("county", "town", "area")

# Log targets more than this many IQRs beyond the quartiles are treated as typos or unit errors.
_OUTLIER_THRESHOLD = 3.0

# Log estimates are clamped to plus or minus this value, so estimates are always finite and positive.
_MAX_LOG = 700.0

# The leading underscore makes Spark skip this file when reading the table in the same directory.
_COEFFICIENTS_FILE = "_coefficients.json"


@dataclass(frozen=True)
class Coefficients:
    """The slope of each feature and the mean (`typical`) used to impute its missing values.

    `market_level` is the fallback intercept for rows with no known place, or None if there was no training data.
    """

    slopes: dict[str, float]
    typical: dict[str, float]
    market_level: float | None


@dataclass(frozen=True)
class PlaceModel:
    """Fitted coefficients and a lookup table of `level` by `kind` and `place`."""

    coefficients: Coefficients
    levels: DataFrame

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        features: Mapping[str, Column],
        target: str,
        prior_rows: float,
    ) -> PlaceModel:
        """Fit on rows with a positive target. If there are none, the model predicts null.

        Each place's level is shrunk toward its parent's level, with a prior weight of `prior_rows` rows.
        """
        examples, metrics = materialize_with_metrics(
            training.select(
                *alias_columns(**_place_columns(), **features, ln_target=ln(target))
            ),
            quartiles=percentile_approx("ln_target", [0.25, 0.75]),
            means=array(*map(avg, features)),
        )
        feature_means = {
            name: mean or 0.0 for name, mean in zip(features, metrics["means"])
        }
        q1, q3 = metrics["quartiles"] or (0.0, 0.0)
        margin = _OUTLIER_THRESHOLD * (q3 - q1)
        inliers = examples.filter(
            col("ln_target").between(q1 - margin, q3 + margin)
        ).fillna(feature_means)
        slopes = fit_within_groups(
            inliers, ["town"], list(features), "ln_target"
        ).slopes

        quartiles = percentile_approx(
            col("ln_target") - weighted_sum(slopes), [0.25, 0.5, 0.75], 1000
        )
        quartile_mean = (quartiles[0] + quartiles[1] + quartiles[2]) / 3
        residual_stats, market_metrics = materialize_with_metrics(
            inliers.groupBy(*_PLACE_KINDS).agg(
                *alias_columns(rows=count("*"), centre=quartile_mean)
            ),
            level=F.sum(col("rows") * col("centre")) / F.sum("rows"),
        )
        return cls(
            Coefficients(slopes, feature_means, market_metrics["level"]),
            _estimate_place_levels(residual_stats, market_metrics["level"], prior_rows),
        )

    def estimate(
        self, df: DataFrame, features: Mapping[str, Column], name: str
    ) -> DataFrame:
        """Add the predicted target as column `name`."""
        levels = hint_join_if_large(self.levels)
        scored = df
        log_estimate = lit(self.coefficients.market_level).cast("double")
        for kind, place in _place_columns().items():
            lookup = (
                levels.filter(col("kind") == kind)
                .drop("kind")
                .toDF(f"_{kind}", f"_{kind}_level")
            )
            scored = scored.join(lookup, place == col(f"_{kind}"), "left")
            log_estimate = coalesce(f"_{kind}_level", log_estimate)
        for term, slope in self.coefficients.slopes.items():
            log_estimate += (
                coalesce(features[term], lit(self.coefficients.typical[term])) * slope
            )
        return scored.select(
            *map(column, df.columns),
            exp(clamp(log_estimate, -_MAX_LOG, _MAX_LOG)).alias(name),
        )

    def save(self, folder: Location) -> None:
        """Save the model, overwriting any existing one. Coefficients are written last so a partial save cannot load."""
        write_table(self.levels, folder.path)
        (folder / _COEFFICIENTS_FILE).write_note(json.dumps(asdict(self.coefficients)))

    @classmethod
    def load(cls, folder: Location) -> PlaceModel:
        levels = read_table(folder.spark, folder.path, PARQUET)
        return cls(
            Coefficients(**json.loads((folder / _COEFFICIENTS_FILE).read_note())),
            levels,
        )


def _place_columns() -> dict[str, Column]:
    return dict(
        zip(
            _PLACE_KINDS,
            (tidy(col(COUNTY)), tidy(col("city")), postal_area(col("postal_code"))),
        )
    )


def _estimate_place_levels(
    residual_stats: DataFrame, market_level: float | None, prior_rows: float
) -> DataFrame:
    """Estimate each place's level from residuals aggregated by county, town and area."""
    row_count = col("rows")
    parent_level = lit(market_level).cast("double")
    level_structs = []
    for kind in _PLACE_KINDS:
        window = Window.partitionBy(kind)
        total_rows = F.sum(row_count).over(window)
        prior = F.sum(row_count * parent_level).over(window) / total_rows
        level = (F.sum(row_count * col("centre")).over(window) + prior_rows * prior) / (
            total_rows + prior_rows
        )
        residual_stats = residual_stats.withColumn(
            f"{kind}_level", when(col(kind).isNull(), parent_level).otherwise(level)
        )
        parent_level = col(f"{kind}_level")
        level_structs.append(
            struct(*alias_columns(kind=lit(kind), place=col(kind), level=parent_level))
        )
    levels = residual_stats.select(inline(array(*level_structs))).dropna()
    return levels.groupBy("kind", "place").agg(F.max("level").alias("level"))
