"""Base class for streaming jobs, providing a checkpoint and output folder and query startup."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from porchlight.session import temporary_settings
from porchlight.sources.files import Location
from porchlight.sources.snapshots import NumberedTables

# Use RocksDB to keep state that grows with the number of listings on executor disks instead of the heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents jobs that start concurrently from inheriting or restoring each other's session settings.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that resumes from its checkpoint when restarted with the same folder.

    By default the job processes all available data and stops. With `poll_interval`, such as
    `"10 minutes"`, it keeps running. `state_partitions` takes effect on the first start only; the default
    is the session's number of shuffle partitions.
    """

    folder: Location
    poll_interval: str | None = None
    state_partitions: int | None = None

    def _start(
        self, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        settings = dict(_LARGE_STATE_SETTINGS) if large_state else {}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings when it starts.
        with _START_LOCK, temporary_settings(self.folder.spark, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", (self.folder / "progress").path)
                .start()
            )

    def _batches(self, name: str) -> NumberedTables:
        """Return the tables for `name`, keyed by batch ID so that writes are idempotent on replay."""
        return NumberedTables(self.folder / name)

    def _store_stateful(self, name: str, batch_id: int, batch_df: DataFrame) -> None:
        """Write a stateful stream's batch. A replayed batch is not rewritten, but must run to rebuild the state."""
        batches = self._batches(name)
        if batches.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            batches.write(batch_id, batch_df)
