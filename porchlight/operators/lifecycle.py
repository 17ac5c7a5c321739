"""Listing lifecycles reconstructed from monthly snapshots.

Rows are always aggregated to one per key, or one per key and month, before any window is applied.
Window partition size is therefore bounded by the date range rather than by data volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    product,
    struct,
    try_divide,
    when,
)

from porchlight.functions import prices
from porchlight.functions.columns import explode_entries, holds, alias_columns, rank_by
from porchlight.functions.dates import month_start, year_month
from porchlight.operators.cleaning import filter_positive, select_typed
from porchlight.operators.frames import union_by_name
from porchlight.operators.keyed import max_per_key
from porchlight.operators.trends import fill_missing_months
from porchlight.schema import COUNTY, DATE_COLUMNS, REMOVED_STATUSES, TIMELINE_COLUMNS
from porchlight.scope import Period, shift_month

# Sort key for a listing's records: the greatest value identifies the latest state.
_STATE_ORDER = (
    "contract_status_change_date",
    "extract_month",
    "mls_status",
    "list_price",
    "close_price",
)


def merge_current_state(
    listings_df: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Upsert each listing's latest state and `first_seen` month into the previous result, `known`, if given.

    The merge is idempotent and commutative, so replayed or out-of-order loads are safe.
    """
    states_df = _select_keyed_rows(listings_df, *_STATE_ORDER).withColumn(
        "first_seen", col("extract_month")
    )
    states_df = states_df if known is None else states_df.unionByName(known)
    return max_per_key(
        states_df, ["listing_key"], _STATE_ORDER, first_seen=F.min("first_seen")
    )


def status_history(listings_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's status and asking price, with a validity period per version."""
    order = ("contract_status_change_date", "mls_status", "list_price")
    monthly_df = max_per_key(
        _select_keyed_rows(listings_df, "extract_month", *order),
        ["listing_key", "extract_month"],
        order,
    )
    listing_window = Window.partitionBy("listing_key").orderBy("extract_month")
    state = struct("mls_status", "list_price")
    changes_df = monthly_df.withColumn(
        "changed", ~state.eqNullSafe(lag(state).over(listing_window))
    ).filter("changed")
    return changes_df.select(
        "listing_key",
        rank_by("extract_month", within=["listing_key"]).alias("version_no"),
        "mls_status",
        "list_price",
        *alias_columns(
            valid_from=col("extract_month"),
            valid_to=lead("extract_month").over(listing_window),
        ),
    )


def monthly_asking_prices(listings_df: DataFrame) -> DataFrame:
    """Return the lowest positive asking `price` per listing and extract month."""
    priced_df = filter_positive(
        _select_keyed_rows(listings_df, "extract_month", "list_price"), "list_price"
    )
    return priced_df.groupBy("listing_key", "extract_month").agg(
        F.min("list_price").alias("price")
    )


def price_cuts(monthly_prices_df: DataFrame) -> DataFrame:
    """Return the months in which a listing's price fell from its last known value by more than the tolerance."""
    listing_window = Window.partitionBy("listing_key").orderBy("extract_month")
    lagged_df = monthly_prices_df.select(
        "listing_key",
        "extract_month",
        lag("extract_month").over(listing_window).alias("previous_month"),
        lag("price").over(listing_window).alias("previous_price"),
        col("price").alias("new_price"),
    )
    changes_df = lagged_df.withColumn(
        "change_pct", prices.change_pct("previous_price", "new_price")
    )
    return changes_df.filter(col("change_pct") < -prices.PRICE_CHANGE_TOLERANCE_PCT)


def active_inventory(
    listings_df: DataFrame, sold_df: DataFrame, period: Period
) -> DataFrame:
    """Compute new listings, closed sales, month-end inventory and months of supply per county and month.

    Each listing contributes +1 in its start month and -1 in its end month. Inventory is the running
    total, which avoids exploding each listing into one row per active month.
    """
    lifecycles_df = _build_lifecycles(listings_df, sold_df)
    ended_at = least("agreed", "closed", "removed")
    event_times = {
        "start": col("listed"),
        "closing": col("closed"),
        "end": when(ended_at.isNotNull(), greatest(ended_at, "listed")),
    }
    events_df = lifecycles_df.select(
        COUNTY, explode_entries(event_times, "event", "moment")
    ).dropna()

    # Events before the period only affect opening inventory. Events after it only keep their county in the result.
    month = month_start(col("moment"))
    event = col("event")
    clamped_month = least(
        greatest(month, lit(period.first_month)), lit(shift_month(period.last_month, 1))
    )
    monthly_counts_df = events_df.groupBy(COUNTY, clamped_month.alias("month")).agg(
        count_if((event == "start") & period.contains(month)).alias("new_listings"),
        count_if((event == "closing") & period.contains(month)).alias("closed_sales"),
        (count_if(event == "start") - count_if(event == "end")).alias("net_change"),
    )
    inventory = F.sum("net_change").over(Window.partitionBy(COUNTY).orderBy("month"))
    return (
        fill_missing_months(monthly_counts_df, period)
        .fillna(0)
        .select(
            COUNTY,
            year_month(col("month")).alias("year_month"),
            "new_listings",
            "closed_sales",
            *alias_columns(
                active_listings=inventory,
                months_of_supply=try_divide(inventory, "closed_sales"),
            ),
        )
    )


def listing_periods(
    listings_df: DataFrame, sold_df: DataFrame, observed_until: date
) -> DataFrame:
    """Return each listing's `first_day` and `last_day` on the market, dropping any that end before they start."""
    last_day = least(
        least("agreed", "closed", "removed").cast("date"), lit(observed_until)
    )
    period_cols = alias_columns(first_day=col("listed").cast("date"), last_day=last_day)
    return (
        _build_lifecycles(listings_df, sold_df)
        .select("listing_key", *period_cols)
        .filter(col("first_day") <= col("last_day"))
    )


def merge_listing_periods(
    periods_df: DataFrame, homes_df: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Merge `listing_periods` of the same home (`group_id`) that overlap or are at most `max_gap_days` apart.

    Relisting resets days on market, so `market_days` counts the days covered by any listing in the merged
    period. Listings with the same start date are aggregated first, limiting a home's window to one row per day.
    """
    start = col("first_day")
    end = col("last_day")
    key = col("listing_key")
    daily = periods_df.join(homes_df, "listing_key").groupBy("group_id", "first_day")
    last_listing = F.max(struct(start, key, datediff(end, start).alias("days")))
    daily = daily.agg(
        *alias_columns(
            first_key=F.min(key),
            last=last_listing,
            listings=count("*"),
            last_day=F.max(end),
        )
    )
    home_window = Window.partitionBy("group_id").orderBy(start)
    previous_max_end = F.max(end).over(
        home_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = daily.withColumn("reached", previous_max_end)
    period_id = count_if(datediff(start, "reached") > max_gap_days).over(home_window)
    incremental_days = greatest(datediff(end, greatest(start, "reached")), lit(0))
    aggregates = {
        "first_key": min_by("first_key", start),
        "last_key": F.max("last")["listing_key"],
        "listing_count": F.sum("listings"),
        "first_day": F.min(start),
        "last_day": F.max(end),
        "market_days": F.sum(incremental_days).cast("int"),
        "last_listing_days": F.max("last")["days"],
    }
    merged_df = (
        daily.withColumn("spell_no", period_id)
        .groupBy("group_id", "spell_no")
        .agg(*alias_columns(**aggregates))
    )
    return merged_df.select(
        *dict.fromkeys(["first_key", "last_key", "group_id", *aggregates])
    )


def open_contracts(
    listings_df: DataFrame, sold_df: DataFrame, max_age_months: int = 2
) -> DataFrame:
    """Count accepted offers that had neither closed nor fallen through at month end, per county and `month`.

    Contracts older than `max_age_months` are assumed to have lapsed without being reported.
    """
    exploded_df = _build_lifecycles(listings_df, sold_df).withColumn(
        "age", explode(lit(list(range(max_age_months + 1))))
    )
    monthly_df = exploded_df.withColumn(
        "month", add_months(month_start(col("agreed")), col("age"))
    ).dropna(subset="month")
    open_df = monthly_df.filter(
        ~holds(month_start(least("closed", "removed")) <= col("month"))
    )
    return open_df.groupBy(COUNTY, "month").agg(count("*").alias("open_contracts"))


def time_to_contract_curve(listings_df: DataFrame, observed_until: date) -> DataFrame:
    """Compute a Kaplan-Meier survival curve per county: the share of listings not yet under contract, by day.

    Listings that were removed, or are still active on `observed_until`, are right-censored.
    """
    date_cols = (
        "listing_contract_date",
        "purchase_contract_date",
        "contract_status_change_date",
    )
    lifecycles_df = _aggregate_milestones(
        _select_keyed_rows(listings_df, COUNTY, *date_cols, "mls_status")
    )
    contract_date = col("agreed").cast("date")
    cutoff_date = lit(observed_until)
    has_contract = holds(contract_date <= cutoff_date)
    exit_date = when(has_contract, contract_date).otherwise(
        least(col("removed").cast("date"), cutoff_date)
    )
    daily_exits_df = (
        lifecycles_df.groupBy(COUNTY, datediff(exit_date, "listed").alias("day_no"))
        .agg(*alias_columns(exits=count("*"), contracts=count_if(has_contract)))
        .filter(col("day_no") >= 0)
    )
    county_window = Window.partitionBy(COUNTY)
    survival_rate = 1 - col("contracts") / col("at_risk")
    return (
        daily_exits_df.select(
            COUNTY,
            "day_no",
            F.sum("exits").over(county_window.orderBy(desc("day_no"))).alias("at_risk"),
            "contracts",
        )
        .filter(col("contracts") > 0)
        .withColumn(
            "waiting_share",
            product(survival_rate).over(county_window.orderBy("day_no")),
        )
    )


def _select_keyed_rows(df: DataFrame, *columns: str) -> DataFrame:
    return select_typed(df, "listing_key", *columns).filter(
        col("listing_key").isNotNull()
    )


def _build_lifecycles(listings_df: DataFrame, sold_df: DataFrame) -> DataFrame:
    """Combine both feeds into one row of milestone dates per listing, including the `closed` date."""
    combined_df = union_by_name(
        [
            _select_keyed_rows(listings_df, COUNTY, *DATE_COLUMNS, "mls_status"),
            _select_keyed_rows(sold_df, COUNTY, *TIMELINE_COLUMNS),
        ]
    )
    return _aggregate_milestones(combined_df, closed=F.min("close_date"))


def _aggregate_milestones(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the earliest `listed`, `agreed` and `removed` dates for each listing with a county and listing date."""
    removed_at = when(
        col("mls_status").isin(*REMOVED_STATUSES), col("contract_status_change_date")
    )
    milestones = alias_columns(
        listed=F.min("listing_contract_date"),
        agreed=F.min("purchase_contract_date"),
        removed=F.min(removed_at),
        **extra_aggs,
    )
    return (
        df.groupBy("listing_key")
        .agg(F.min(COUNTY).alias(COUNTY), *milestones)
        .dropna(subset=[COUNTY, "listed"])
    )
