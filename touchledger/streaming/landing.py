"""Land a feed's deliveries in Parquet files with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger.functions.times import to_utc_date
from touchledger.quality.constraints import filter_complete_rows, filter_incomplete_rows
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import SESSION_FEED, Feed
from touchledger.sources.store import TableStore
from touchledger.streaming.runner import StreamRunner


def land_deliveries(
    source: SourceFolder, runner: StreamRunner, feed: Feed = SESSION_FEED
) -> list[StreamingQuery]:
    """Write complete deliveries to `<feed>_landed`, partitioned by UTC arrival date, and the rest to `<feed>_rejected`."""
    deliveries_df = source.stream(feed).withColumn(
        "arrival_date", to_utc_date(F.unix_seconds("arrived_at"))
    )
    landed_writer = (
        filter_complete_rows(deliveries_df, feed)
        .dropDuplicates(["delivery_id"])
        .writeStream.partitionBy("arrival_date")
    )
    rejected_writer = (
        filter_incomplete_rows(deliveries_df, feed)
        .dropDuplicates(["delivery_id"])
        .writeStream
    )
    return [
        runner.start(
            f"{feed.name}_{status}",
            writer.format("parquet").option(
                "path", _folder(runner.store, feed, status)
            ),
        )
        for status, writer in (("landed", landed_writer), ("rejected", rejected_writer))
    ]


def read_deliveries(store: TableStore, feed: Feed = SESSION_FEED) -> DataFrame:
    """Return the union of landed and rejected deliveries. `rejected_for` is null for landed rows."""
    schema = f"{feed.schema()}, rejected_for string, arrival_date date"
    landed_df, rejected_df = (
        store.spark.read.schema(schema).parquet(_folder(store, feed, status))
        for status in ("landed", "rejected")
    )
    return landed_df.unionByName(rejected_df)


def _folder(store: TableStore, feed: Feed, status: str) -> str:
    return f"{store.root}/{feed.name}_{status}"
