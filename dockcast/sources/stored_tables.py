"""Versioned Parquet tables with atomic multi-table commits, used by incremental and streaming jobs."""

import itertools
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from dockcast.frames import union_all
from dockcast.session import run_concurrently
from dockcast.sources.scratch import prepare_lookup_keys
from dockcast.sources.versions import Version, VersionedFolder

UPDATES_BEFORE_COMPACTION = 50
# Optional boolean tombstone column in an update. When true, the row's key is deleted from the table.
DELETED_COLUMN = "_deleted"


class VersionedTableStore:
    """Named merge-on-read tables in one versioned directory, stored as a snapshot plus subsequent updates.

    An update writes only its own rows, so its cost scales with the batch rather than the full history.
    Rows are upserted by key, and a table without key columns is append-only. Keys must be unique and
    non-null.

    With ``keep_snapshots``, a long-running writer expires its own versions once that many newer snapshots exist.
    Keep at least 2 if there are concurrent readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Mapping[str, Sequence[str]],
        keep_snapshots: int | None = None,
    ):
        if keep_snapshots is not None and keep_snapshots < 1:
            raise ValueError("At least 1 snapshot must be kept")
        self.spark = spark
        self.keep_snapshots = keep_snapshots
        self.folder = VersionedFolder(spark, root)
        self.keys = {name: list(columns) for name, columns in keys.items()}

    def exists(self) -> bool:
        return self.folder.latest() is not None

    def replace(
        self, tables: Mapping[str, DataFrame], batch: str | None = None
    ) -> None:
        """Commit these tables as a new snapshot that replaces all existing data."""
        self._commit(tables, is_snapshot=True, batch=batch)

    def upsert(self, tables: Mapping[str, DataFrame], batch: str | None = None) -> None:
        """Upsert into several tables in one commit. ``batch`` is the batch ID checked by ``has_applied``."""
        self._commit(tables, is_snapshot=False, batch=batch)

    def has_applied(self, batch: str) -> bool:
        """Return whether the latest commit was for this batch, as when a stream replays it after a restart."""
        version = self.folder.latest()
        return version is not None and version.details["batch"] == batch

    def read(self, name: str, is_latest: str | None = None) -> DataFrame:
        """Read the current state of a table. Later commits do not affect the returned DataFrame.

        ``is_latest`` names an extra boolean column that flags the rows written by the table's latest commit.
        """
        versions = [
            version
            for version in self._live_versions()
            if name in version.details["schemas"]
        ]
        if not versions:
            raise FileNotFoundError(
                f"No table {name!r} has been stored in {self.folder.root}"
            )
        dfs = [self._read_part(version, name) for version in versions]
        if is_latest is not None:
            dfs = [df.withColumn(is_latest, lit(df is dfs[-1])) for df in dfs]
        key_cols = self.keys[name]
        if key_cols and len(dfs) > 1:
            base_df, *updates = dfs
            updated_keys_df = prepare_lookup_keys(
                union_all(updates).select(key_cols), base_df
            )
            dfs = [
                base_df.join(updated_keys_df, key_cols, "left_anti").select(
                    base_df.columns
                ),
                _get_latest_rows(updates, key_cols),
            ]
        merged_df = union_all(dfs)
        return (
            merged_df.filter(~col(DELETED_COLUMN).eqNullSafe(True)).drop(DELETED_COLUMN)
            if DELETED_COLUMN in merged_df.columns
            else merged_df
        )

    def compact(self, min_updates: int = UPDATES_BEFORE_COMPACTION) -> None:
        """Compact the updates into a new snapshot once enough have accumulated to slow down reads."""
        versions = self._live_versions()
        if len(versions) > min_updates:
            table_names = {
                name for version in versions for name in version.details["schemas"]
            }
            self.replace(
                {name: self.read(name) for name in table_names},
                versions[-1].details["batch"],
            )
            self._expire()

    def _expire(self) -> None:
        if self.keep_snapshots is not None:
            snapshots = (
                version
                for version in self.folder.history()
                if version.details["is_snapshot"]
            )
            if oldest_retained := next(
                itertools.islice(snapshots, self.keep_snapshots - 1, None), None
            ):
                self.folder.expire_before(oldest_retained)

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot and all subsequent updates, oldest first."""
        versions = []
        for version in self.folder.history():
            versions.append(version)
            if version.details["is_snapshot"]:
                break
        return versions[::-1]

    def _read_part(self, version: Version, name: str) -> DataFrame:
        schema = StructType.fromJson(version.details["schemas"][name])
        return self.spark.read.schema(schema).parquet(version.path(name))

    def _commit(self, tables: Mapping[str, DataFrame], **details) -> None:
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        with self.folder.publish(schemas=schemas, **details) as version:
            write_tasks = [
                partial(df.write.parquet, version.path(name))
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, write_tasks)


def _get_latest_rows(updates: Sequence[DataFrame], key_cols: list[str]) -> DataFrame:
    """Deduplicate the updates by key, keeping the row from the most recent update."""
    if len(updates) == 1:
        return updates[0]
    combined_df = union_all(
        update.withColumn("_update", lit(index)) for index, update in enumerate(updates)
    )
    recency_rank = row_number().over(
        Window.partitionBy(key_cols).orderBy(desc("_update"))
    )
    return (
        combined_df.withColumn("_age", recency_rank)
        .filter(col("_age") == 1)
        .drop("_update", "_age")
    )
