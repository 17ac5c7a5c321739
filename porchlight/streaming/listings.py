"""Streaming jobs that process listing snapshots.

State is kept in tables written per batch instead of in Spark's state store. A state store sends all
rows for a key to one task, whereas joining a batch to a table lets Spark split skewed keys as it does
in any other batch query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, datediff, explode, lit
from pyspark.sql.streaming import StreamingQuery

from porchlight.functions.dates import month_start, month_sequence
from porchlight.functions.prices import sale_to_list_ratio
from porchlight.operators.cleaning import (
    filter_category,
    filter_residential,
    select_typed,
)
from porchlight.operators.frames import union_with_source
from porchlight.operators.keyed import max_per_key, repeat_rows
from porchlight.operators.lifecycle import monthly_asking_prices, price_cuts
from porchlight.schema import LISTINGS, SOLD
from porchlight.sources.layered import VersionedTable
from porchlight.sources.scratch import materialize, scratch_scope
from porchlight.streaming.job import StreamJob


@dataclass(frozen=True)
class ListingSaleMatcher(StreamJob):
    """Joins each snapshot of an active listing to that listing's sales within the next `max_days`.

    A pair is emitted in the batch where its second row arrives, so either stream may lag the other
    by any amount. Each batch reads only the months of the log that can match its own rows.
    """

    LISTING_COLUMNS = ("listing_key", "extract_month", "list_price", "mls_status")
    SALE_COLUMNS = ("listing_key", "extract_month", "close_price")

    max_days: int = 184

    def start(self, listings: DataFrame, sales: DataFrame) -> StreamingQuery:
        active_df = select_typed(
            filter_category(listings, "mls_status", "Active"), *self.LISTING_COLUMNS
        )
        events = union_with_source(
            {
                LISTINGS: active_df.drop("mls_status"),
                SOLD: select_typed(sales, *self.SALE_COLUMNS),
            }
        )
        return self._start(
            events.dropna(subset="listing_key").writeStream.foreachBatch(self._match)
        )

    def table(self) -> DataFrame | None:
        """Return all pairs matched so far, or None before the first batch."""
        return self._batches("pairs").read_all()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        event_log = self._batches("log")
        new_df = event_log.write(batch_id, batch_df)
        history_df = event_log.read_all(before=batch_id)
        if history_df is None:
            pairs = self._pairs(new_df, new_df)
        else:
            candidates = self._within_reach(history_df, new_df)
            pairs = self._pairs(new_df, new_df.unionByName(candidates)).union(
                self._pairs(candidates, new_df)
            )
        self._batches("pairs").write(batch_id, pairs)

    def _within_reach(self, history_df: DataFrame, new_df: DataFrame) -> DataFrame:
        min_month, max_month = (
            lit(month)
            for month in new_df.agg(
                F.min("extract_month"), F.max("extract_month")
            ).first()
        )
        date_range = (
            date_sub(min_month, self.max_days),
            date_add(max_month, self.max_days),
        )
        return history_df.filter(col("extract_month").between(*date_range))

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join the listing rows in `left_df` to the sale rows in `right_df`, both subsets of the log.

        Duplicate rows are pre-aggregated into counts, and each listing joins only to sales in the months of its
        match window. The cost therefore scales with the number of output pairs, however many rows a key has.
        """
        listing_counts, sale_counts = (
            filter_category(df, "dataset", dataset)
            .groupBy(
                "listing_key", col("extract_month").alias(f"{side}_month"), price_column
            )
            .agg(count("*").alias(f"{side}_rows"))
            for df, dataset, side, price_column in (
                (left_df, LISTINGS, "listed", "list_price"),
                (right_df, SOLD, "sold", "close_price"),
            )
        )
        candidate_months = month_sequence(
            month_start(col("listed_month")),
            month_start(date_add("listed_month", self.max_days)),
        )
        pairs = (
            listing_counts.withColumn("month", explode(candidate_months))
            .join(
                sale_counts.withColumn("month", month_start(col("sold_month"))),
                ["listing_key", "month"],
            )
            .filter(datediff("sold_month", "listed_month").between(0, self.max_days))
        )
        return (
            repeat_rows(pairs, col("listed_rows") * col("sold_rows"))
            .select(
                "listing_key", "listed_month", "sold_month", "list_price", "close_price"
            )
            .withColumn("sale_to_list", sale_to_list_ratio())
        )


class PriceCutAlerts(StreamJob):
    """Emits an alert when a residential listing's asking price drops below its last known price, however old.

    Batches must arrive in extract month order and contain complete months. Only each listing's latest price is kept.
    """

    COLUMNS = ("listing_key", "extract_month", "property_type", "list_price")

    @property
    def last_prices(self) -> VersionedTable:
        return VersionedTable(self.folder / "last_prices")

    def start(self, listings: DataFrame) -> StreamingQuery:
        return self._start(
            filter_residential(listings)
            .select(*self.COLUMNS)
            .writeStream.foreachBatch(self._check)
        )

    def table(self) -> DataFrame | None:
        """Return all alerts so far, or None before the first batch."""
        return self._batches("alerts").read_all()

    @scratch_scope()
    def _check(self, listings: DataFrame, batch_id: int) -> None:
        prices = materialize(monthly_asking_prices(listings))
        if (
            previous_prices := self.last_prices.lookup(prices, before=batch_id)
        ) is not None:
            # Seed each listing's series with its last known price. The first price never triggers an alert.
            prices = prices.unionByName(previous_prices)
        self._batches("alerts").write(batch_id, price_cuts(prices))
        self.last_prices.write(
            max_per_key(prices, ["listing_key"], ["extract_month", "price"]), batch_id
        )
