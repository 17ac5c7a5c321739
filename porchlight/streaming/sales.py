"""Structured Streaming jobs for sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from porchlight.functions.columns import any_of, alias_columns
from porchlight.functions.dates import month_start, year_month
from porchlight.functions.prices import positive_or_null
from porchlight.operators.cleaning import (
    CLEANING_FLAGS,
    check_consistency,
    clean_values,
    filter_positive,
    filter_residential,
    select_typed,
)
from porchlight.operators.districts import assign_district
from porchlight.operators.features import with_price_per_sqft
from porchlight.operators.rates import attach_monthly_rate
from porchlight.schema import COUNTY
from porchlight.sources.tables import PARQUET, read_table
from porchlight.streaming.job import StreamJob


def enrich_sales(
    sales: DataFrame, weekly_rates: DataFrame, districts: DataFrame
) -> DataFrame:
    """Clean and flag residential sales, then add price per square foot, rate, district and `any_flag`.

    The rates and districts are static tables, so this transformation is stateless on a stream.
    """
    cleaned = with_price_per_sqft(
        check_consistency(clean_values(filter_residential(sales)))
    )
    enriched = assign_district(
        attach_monthly_rate(cleaned, weekly_rates, "close_date"), districts
    )
    return enriched.withColumn(
        "any_flag", any_of(flag for flag in CLEANING_FLAGS if flag in cleaned.columns)
    )


class TableAppender(StreamJob):
    """Appends a stream, such as the output of `enrich_sales`, to a table with exactly-once semantics.

    The metadata log of Spark's file sink hides files of uncommitted batches from readers.
    """

    def start(self, df: DataFrame) -> StreamingQuery:
        return self._start(
            df.writeStream.format(PARQUET).option("path", (self.folder / "table").path)
        )

    def table(self) -> DataFrame:
        return read_table(self.folder.spark, (self.folder / "table").path, PARQUET)


class CountyMonthTotals(StreamJob):
    """Maintains running totals of residential sales per county and closing month.

    There is no watermark: a late-arriving sale updates its month however old that is, and a mistyped future
    date cannot finalize any month. The state is one row per county and month.
    """

    COLUMNS = (
        "property_type",
        COUNTY,
        "extract_month",
        "close_date",
        "close_price",
        "list_price",
    )

    def start(self, sales: DataFrame) -> StreamingQuery:
        valid_sales = filter_positive(
            select_typed(filter_residential(sales), *self.COLUMNS), "close_price"
        )
        close_date = col("close_date")
        totals = (
            valid_sales.filter(close_date.isNotNull())
            .groupBy(COUNTY, year_month(close_date).alias("year_month"))
            .agg(
                *alias_columns(
                    sale_count=count("*"),
                    total_price=F.sum("close_price"),
                    mean_price=avg("close_price"),
                    above_list_count=count_if(
                        col("close_price") > positive_or_null("list_price")
                    ),
                    late_count=count_if(
                        month_start(col("extract_month")) > month_start(close_date)
                    ),
                )
            )
        )
        return self._start(
            totals.writeStream.outputMode("complete").foreachBatch(self._publish)
        )

    def table(self) -> DataFrame | None:
        return self._batches("totals").read_latest()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store_stateful("totals", batch_id, batch_df)


class DistinctSales(StreamJob):
    """Deduplicates and stores reported sales. A record with a corrected price or date is kept as a new record.

    Unlike `dropDuplicates`, an aggregation combines duplicates map-side before the shuffle, so a feed that
    keeps repeating one record does not skew the load onto one task.
    """

    COLUMNS = ("listing_key", "close_date", "close_price")

    def start(self, sales: DataFrame) -> StreamingQuery:
        records = select_typed(sales, *self.COLUMNS).filter(
            col("listing_key").isNotNull()
        )
        # In a stream, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
        grouped = records.withColumn("batch_time", current_timestamp()).groupBy(
            *self.COLUMNS
        )
        flagged = grouped.agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        return self._start(
            flagged.writeStream.outputMode("update").foreachBatch(self._append),
            large_state=True,
        )

    def table(self) -> DataFrame | None:
        return self._batches("sales").read_all()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store_stateful(
            "sales", batch_id, batch_df.filter("is_new").drop("is_new")
        )
