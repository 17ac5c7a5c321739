"""Revision history of monthly market metrics caused by late-arriving and corrected sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from porchlight.functions.columns import holds, alias_columns
from porchlight.functions.dates import year_month
from porchlight.operators.cleaning import (
    filter_positive,
    filter_residential,
    select_typed,
)
from porchlight.operators.keyed import max_per_key
from porchlight.operators.quantiles import median, summarize
from porchlight.schema import COUNTY
from porchlight.sizing import materialize_lookup
from porchlight.sources.scratch import materialize

_GROUP_KEYS = [COUNTY, "year_month"]

# Ordering used to deduplicate a sale within one extract: the row that sorts highest is kept.
_REPORT_ORDER = ("close_date", "close_price", COUNTY, "property_type")


def figure_revisions(sold: DataFrame) -> DataFrame:
    """Return sale count and median price per county and closing month, as of each extract that changed either."""
    metrics = _aggregate_at_change_points(materialize(_sale_validity_intervals(sold)))
    window = Window.partitionBy(*_GROUP_KEYS).orderBy("as_of_month")
    count = col("sale_count")
    price = col("median_price")
    previous = {
        "previous_count": lag(count, default=0).over(window),
        "previous_median": lag(price).over(window),
    }
    has_changed = (count != col("previous_count")) | ~price.eqNullSafe(
        col("previous_median")
    )
    revisions = (
        metrics.withColumns(previous)
        .filter(has_changed)
        .withColumn("revision_no", row_number().over(window))
    )
    return revisions.select(
        *_GROUP_KEYS, "as_of_month", "revision_no", count, price, *previous
    )


def _sale_validity_intervals(sold: DataFrame) -> DataFrame:
    """Count `sales` by group, price and validity interval `[extract_month, until)`. `until` is null if current."""
    records = select_typed(sold, "listing_key", "extract_month", *_REPORT_ORDER).dropna(
        subset="listing_key"
    )
    versions = max_per_key(records, ["listing_key", "extract_month"], _REPORT_ORDER)
    valid_until = lead("extract_month").over(
        Window.partitionBy("listing_key").orderBy("extract_month")
    )
    versions = versions.withColumns(
        {"until": valid_until, "year_month": year_month(col("close_date"))}
    )
    sales = filter_positive(filter_residential(versions), "close_price").dropna(
        subset=_GROUP_KEYS
    )
    return sales.groupBy(*_GROUP_KEYS, "close_price", "extract_month", "until").agg(
        F.count("*").alias("sales")
    )


def _aggregate_at_change_points(intervals: DataFrame) -> DataFrame:
    """Aggregate each group only at the few extract months where one of its validity intervals starts or ends."""
    changes = intervals.select(
        *_GROUP_KEYS, explode(array("extract_month", "until")).alias("month")
    )
    change_points = materialize_lookup(
        changes.groupBy(*_GROUP_KEYS).agg(collect_set("month").alias("months"))
    )
    active_months = F.filter(
        "months",
        lambda month: (month >= col("extract_month")) & ~holds(month >= col("until")),
    )
    active_sales = intervals.join(change_points, _GROUP_KEYS).withColumn(
        "as_of_month", explode(active_months)
    )
    # Placeholder rows with a null price keep groups that have no remaining sales in the output.
    placeholders = change_points.select(
        *_GROUP_KEYS, *alias_columns(as_of_month=explode("months"), sales=lit(1))
    )
    combined = active_sales.unionByName(placeholders, allowMissingColumns=True)
    sale_count = F.sum(when(col("close_price").isNotNull(), col("sales")).otherwise(0))
    return summarize(
        combined,
        [*_GROUP_KEYS, "as_of_month"],
        weight="sales",
        sale_count=sale_count,
        median_price=median("close_price"),
    )
