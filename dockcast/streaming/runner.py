"""Shared utilities for streaming jobs: a file source and an exactly-once upsert sink."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockcast.sources import files
from dockcast.sources.scratch import temporary_tables
from dockcast.sources.stored_tables import (
    UPDATES_BEFORE_COMPACTION,
    VersionedTableStore,
)

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Prevents jobs that start concurrently from unsetting each other's state store defaults.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, compaction and retention options for a streaming job.

    With a trigger interval in ``every``, such as ``"1 minute"``, the job keeps running; otherwise it processes the
    available input and stops. Updates are compacted into a snapshot after every ``updates_per_snapshot`` updates.
    With ``keep_snapshots`` the job also expires its superseded versions, as described in ``VersionedTableStore``.
    """

    every: str | None = None
    updates_per_snapshot: int = UPDATES_BEFORE_COMPACTION
    keep_snapshots: int | None = None

    @property
    def trigger(self) -> dict[str, Any]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}

    def tables(
        self, spark: SparkSession, output: str, **table_keys: Sequence[str]
    ) -> VersionedTableStore:
        """Create a job's table store. Each keyword argument maps a table name to its key columns."""
        return VersionedTableStore(spark, output, table_keys, self.keep_snapshots)


DEFAULT_STREAM_OPTIONS = StreamOptions()


@dataclass(frozen=True)
class StreamJob:
    """Active queries and the tables they maintain. Starting a job on the same output resumes from its checkpoint."""

    tables: VersionedTableStore
    queries: list[StreamingQuery]

    def wait(self) -> VersionedTableStore:
        """Block until all queries terminate. If one fails, the others are stopped."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.tables

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream with the given schema."""
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so wrap the file name in a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def start_upsert_stream(
    stream_df: DataFrame,
    store: VersionedTableStore,
    build_updates: Callable[[DataFrame], Mapping[str, DataFrame]],
    options: StreamOptions,
    output_mode: str = "update",
) -> StreamJob:
    """Start a query that upserts the result of ``build_updates`` for each micro-batch.

    Each commit records the batch ID, so a batch that Spark replays after a restart is not applied twice. Scratch
    tables created by ``build_updates`` are deleted at the end of their batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # The stream's state is committed only when the batch is fully consumed, so read replayed batches too.
            batch_df.count()
            with store.folder.listed_once(), temporary_tables(store.spark):
                if not store.has_applied(str(batch_id)):
                    store.upsert(build_updates(batch_df), str(batch_id))
                store.compact(options.updates_per_snapshot)
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**options.trigger)
    )
    with _QUERY_START_LOCK, _apply_state_store_defaults(stream_df.sparkSession):
        return StreamJob(
            store, [writer.start(checkpointLocation=f"{store.folder.root}/_stream")]
        )


def start_quarantine_stream(
    rejected_df: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Append rejected rows, unmodified, to the ``quarantine`` Parquet table under a job's output."""
    writer = rejected_df.writeStream.format("parquet").trigger(**options.trigger)
    return writer.start(
        f"{output}/quarantine", checkpointLocation=f"{output}/_quarantine_stream"
    )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query can copy them on start."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
