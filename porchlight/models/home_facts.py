"""Features derived from property attributes. Out-of-range values become null, so every feature is bounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, ln, log1p, when

from porchlight.schema import COUNTY

LAYOUT_COLUMNS = (
    "bedrooms_total",
    "bathrooms_total_integer",
    "year_built",
    "lot_size_square_feet",
    "garage_spaces",
)
PLACE_COLUMNS = (COUNTY, "city", "postal_code")


def null_outside_range(name: str, low: float, high: float) -> Column:
    """Return an already typed column with values outside the inclusive range set to null."""
    return when(col(name).between(low, high), col(name))


def layout_features() -> dict[str, Column]:
    """Return the room, age, lot and parking features, none of which depend on living area."""
    return {
        "ln_bedrooms": log1p(null_outside_range("bedrooms_total", 0, 12)),
        "ln_bathrooms": log1p(null_outside_range("bathrooms_total_integer", 0, 12)),
        "decade_built": null_outside_range("year_built", 1800, 2100) / 10,
        "ln_lot": ln(null_outside_range("lot_size_square_feet", 100, 10_000_000)),
        "garages": null_outside_range("garage_spaces", 0, 10),
    }


def size_feature() -> dict[str, Column]:
    return {"ln_area": ln(null_outside_range("living_area", 150, 30_000))}
