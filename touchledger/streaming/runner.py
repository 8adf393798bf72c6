"""Start streaming queries that write to a table store.

No query uses a watermark, because late data must never be dropped. State therefore grows with the number
of keys and is kept in RocksDB. Every batch handler is idempotent, so a query that restarts from its
checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchledger.runtime.scratch import materialize, scratch_scope
from touchledger.sources.schemas import Table
from touchledger.sources.store import TableStore

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries with their checkpoints inside `store`.

    With a trigger `interval` such as '5 minutes' they keep running. Without one they process available data and stop.
    """

    store: TableStore
    interval: str | None = None

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.store.root}/_checkpoints/{name}"
        ).trigger(**trigger)
        with _apply_stream_settings(self.store.spark):
            return writer.start()

    def for_each_batch(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch's new or updated rows, materialized in the store's SparkSession."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(self.store.spark):
                handler(materialize(batch_df, self.store.spark))

        return self.start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def keep_table(self, table: Table, stream_df: DataFrame) -> StreamingQuery:
        """Upsert a streaming aggregate into `table`. The aggregate must be grouped by the table's key."""
        return self.for_each_batch(
            table.name, stream_df, lambda batch_df: self.store.upsert(table, batch_df)
        )


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that the session has not set. A query copies them when it starts."""
    with _start_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
