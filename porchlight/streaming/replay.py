"""Replay historical data through the incremental and streaming jobs to backfill a new table or test a change."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from porchlight.operators.frames import collect_extract_months
from porchlight.sources.scratch import create_scratch_folder


def split_into_monthly_loads(history: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split a table into `num_loads` consecutive loads of whole extract months. Too few months leave some empty."""
    months = collect_extract_months(history)
    bounds = [len(months) * i // num_loads for i in range(num_loads + 1)]
    return [
        history.filter(col("extract_month").isin(months[start:end]))
        for start, end in pairwise(bounds)
    ]


class ReplaySource:
    """Replays a stored table as a file stream, using a folder in the shared scratch space."""

    def __init__(self, history: DataFrame) -> None:
        self.history = history
        self._inbox = create_scratch_folder(history.sparkSession, "inbox").path

    def stream(self) -> DataFrame:
        return self.history.sparkSession.readStream.schema(self.history.schema).parquet(
            self._inbox
        )

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the source folder. If no job is running during the write, they land in one micro-batch."""
        df.write.mode("append").parquet(self._inbox)


def backfill(
    start_query: Callable[[], StreamingQuery], *sources: ReplaySource, waves: int = 2
) -> None:
    """Replay each source's history in `waves` loads of whole months, restarting the query to process each load."""
    for loads in zip(
        *(split_into_monthly_loads(source.history, waves) for source in sources)
    ):
        for source, load in zip(sources, loads):
            source.deliver(load)
        start_query().awaitTermination()
