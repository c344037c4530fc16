"""Streaming file sinks with exactly-once semantics.

A job's folder holds its progress under ``checkpoint`` and its output under ``table``. Starting a
job on the same folder resumes it. Without a trigger ``interval``, a job processes all available
files and stops; with one, such as ``"5 minutes"``, it keeps running.
"""

from collections.abc import Callable, Mapping
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimlens.session import changed_settings
from claimlens.sources.schemas import empty_table
from claimlens.sources.versions import VersionedFolder

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Readers of an older snapshot have this many micro-batches to finish before it is deleted.
MAX_RETAINED_SNAPSHOTS = 10

# Every state partition is committed in every micro-batch, and small aggregates need only a few.
MAX_TOTALS_PARTITIONS = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


class StreamingTable(NamedTuple):
    """A streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None,
    conf_overrides: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, applying ``conf_overrides`` to this query only."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    # A streaming query copies the session config when it starts.
    with _QUERY_START_LOCK, changed_settings(spark, conf_overrides or {}):
        return writer.start()


def start_append_sink(
    df: DataFrame, folder: str, interval: str | None = None, growing_state: bool = False
) -> StreamingTable:
    """Append a stream to Parquet. The sink's metadata log hides files from uncommitted batches.

    Set ``growing_state`` to keep unbounded state off-heap in RocksDB.
    """
    spark = df.sparkSession
    table_path = f"{folder}/table"
    writer = df.writeStream.format("parquet").option("path", table_path)
    query = start(
        spark,
        writer,
        folder,
        interval,
        ROCKSDB_STATE_STORE_CONF if growing_state else None,
    )
    return StreamingTable(
        query, lambda: spark.read.schema(df.schema).parquet(table_path)
    )


def start_overwrite_sink(
    totals: DataFrame,
    folder: str,
    interval: str | None = None,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingTable:
    """Overwrite the output table with ``derive`` applied to the totals after each micro-batch.

    Intended for aggregates whose cardinality is bounded by the dimensions and the calendar.
    Replaying a batch writes an identical snapshot.
    """
    spark = totals.sparkSession
    snapshots = VersionedFolder(spark, f"{folder}/table")

    def write_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        snapshots.write(derive(batch_df))
        snapshots.drop_own_versions(keep=MAX_RETAINED_SNAPSHOTS)

    def read_snapshot() -> DataFrame:
        return (
            snapshots.read()
            if snapshots.latest()
            else derive(empty_table(spark, totals.schema))
        )

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), MAX_TOTALS_PARTITIONS
    )
    return StreamingTable(
        start(
            spark,
            writer,
            folder,
            interval,
            {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)},
        ),
        read_snapshot,
    )
