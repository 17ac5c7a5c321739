"""Tables maintained by incremental monthly loads. Loads are idempotent and safe to retry after a partial failure."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, struct

from porchlight.operators.cleaning import with_types
from porchlight.operators.features import with_sale_month
from porchlight.operators.frames import collect_extract_months
from porchlight.operators.lifecycle import merge_current_state
from porchlight.operators.quantiles import median, summarize
from porchlight.schema import COUNTY
from porchlight.session import run_concurrently
from porchlight.sizing import materialize_lookup_with_metrics
from porchlight.sources.files import Location
from porchlight.sources.layered import VersionedTable
from porchlight.sources.snapshots import NumberedTables
from porchlight.sources.tables import PARQUET, read_table, replace_partitions

_GROUP_KEYS = [COUNTY, "yr_mo"]


@dataclass(frozen=True)
class SalesStore:
    """Sales partitioned by extract month, with a summary by county and closing month."""

    folder: Location

    @property
    def sales_path(self) -> str:
        return (self.folder / "sales").path

    def summary(self) -> DataFrame | None:
        """Return the row count and median price per group. `refreshed` flags groups with rows in the latest load."""
        return self._summaries().read_latest()

    def load(self, delivery: DataFrame) -> None:
        """Overwrite the extract month partitions in `delivery` and recompute only the affected groups.

        The summary is published first. If the job fails after that, the old partitions are still in place,
        so a retry identifies the same affected groups.
        """
        incoming = with_sale_month(with_types(delivery, ["close_price"]))
        facts = incoming.select("extract_month", *_GROUP_KEYS, "close_price")
        summary = self.summary()
        if summary is None or not (self.folder / "sales").exists():
            summary = _summarize(facts.withColumn("is_new", lit(True)))
        else:
            existing = read_table(
                self.folder.spark, self.sales_path, PARQUET, facts.schema
            )
            summary = _refresh_summary(summary, existing, facts)
        self._summaries().write_next(summary)
        replace_partitions(incoming, self.sales_path, ["extract_month"])

    def _summaries(self) -> NumberedTables:
        return NumberedTables(self.folder / "summary")


@dataclass(frozen=True)
class ListingStore:
    """The current state of every listing. Rows with a null key are quarantined by extract month."""

    folder: Location

    @property
    def set_aside_path(self) -> str:
        return (self.folder / "without_key").path

    @property
    def state(self) -> VersionedTable:
        """The versioned state table. Each load appends one row per incoming key, regardless of table size."""
        return VersionedTable(self.folder / "current")

    def current(self) -> DataFrame | None:
        """Return the state as of the last completed load."""
        return self.state.read()

    def load(self, delivery: DataFrame) -> None:
        """Upsert listings. A stale record never overwrites a newer one."""
        merged = merge_current_state(delivery, known=self.state.lookup(delivery))
        null_key_rows = delivery.filter(col("listing_key").isNull())
        writes = {
            "state": lambda: self.state.write(merged),
            "set aside": lambda: replace_partitions(
                null_key_rows, self.set_aside_path, ["extract_month"]
            ),
        }
        run_concurrently(self.folder.spark, writes)


def _refresh_summary(
    summary: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    is_replaced = col("extract_month").isin(collect_extract_months(incoming))
    changes = incoming.union(existing.filter(is_replaced))
    affected_groups, metrics = materialize_lookup_with_metrics(
        changes.select(_group_key()).distinct(),
        closing_months=collect_set("group.yr_mo"),
    )
    # Filter on literal closing months so predicate pushdown can skip unrelated Parquet row groups.
    month_filter = col("yr_mo").isin(metrics["closing_months"]) | col("yr_mo").isNull()
    retained = (
        existing.filter(~is_replaced & month_filter)
        .select("*", _group_key())
        .join(affected_groups, "group", "left_semi")
    )
    affected_sales = (
        retained.drop("group")
        .withColumn("is_new", lit(False))
        .union(incoming.withColumn("is_new", lit(True)))
    )

    unaffected_summary = (
        summary.select("*", _group_key())
        .join(affected_groups, "group", "left_anti")
        .drop("group")
    )
    return _summarize(affected_sales).unionByName(
        unaffected_summary.withColumn("refreshed", lit(False))
    )


def _summarize(sales: DataFrame) -> DataFrame:
    return summarize(
        sales,
        _GROUP_KEYS,
        row_count=count("*"),
        median_close_price=median("close_price"),
        refreshed=bool_or("is_new"),
    )


def _group_key() -> Column:
    """Pack county and closing month into a struct for use as a null-safe join key."""
    return struct(*_GROUP_KEYS).alias("group")
