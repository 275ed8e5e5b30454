"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StringType, StructField

from dockcast.frames import join_large
from dockcast.sources import files

BROADCAST_LIMIT_BYTES = 64 * 2**20
# Each value takes 8 bytes; the rest covers null bits, padding and the join's hash table overhead.
_BYTES_PER_FIELD, _BYTES_PER_ELEMENT = 16, 12
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("paths_of_block")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(temp_dir := tempfile.mkdtemp(prefix="dockcast-"))
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return checkpoint_dir or sc.getCheckpointDir()


@functools.cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    return files.create_session_dir(spark, parent)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage. Data written there is kept until the application exits."""
    path = (
        f"{_get_session_dir(spark, get_scratch_dir(spark))}/{label}-{uuid.uuid4().hex}"
    )
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables this thread creates in the block when it ends, rather than at application exit."""
    token = _scoped_scratch_paths.set(paths := [])
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in paths:
            files.remove(spark, path)


@contextmanager
def staging_path(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path inside ``output`` so files can be published by rename. It is deleted when the block ends."""
    staging_dir = files.create_session_dir(spark, output)
    try:
        yield f"{staging_dir}/staged"
    finally:
        files.remove(spark, staging_dir)


def materialize(
    rows: DataFrame,
    compression: str | None = None,
    path: str | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Write the DataFrame to a new scratch table, or to the new ``path`` if given, and read it back.

    Unlike caching, this truncates the lineage, survives executor loss, allows column pruning for each
    reader, and gives the optimiser accurate size statistics. ``split_by`` names a boolean column to
    partition by (``NAME=true`` and ``NAME=false``), so a filter on it scans only one partition.
    """
    path = path or scratch_path(rows.sparkSession, "table")
    if split_by is not None:
        return _write_partitioned_and_read(rows, path, compression, split_by)
    return _write_and_read(rows, path, compression)


def materialize_partitions(
    rows: DataFrame, partition_col: str, n_partitions: int
) -> list[DataFrame]:
    """Partition rows by a zero-based integer column in one pass. Each returned DataFrame scans only its own files."""
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, "parts")
    schema = rows.drop(partition_col).schema
    rows.hint("rebalance", partition_col).write.parquet(path, partitionBy=partition_col)
    existing_dirs = set(files.list_names(spark, path))
    partition_paths = (
        [f"{path}/{name}"] if name in existing_dirs else []
        for name in (f"{partition_col}={n}" for n in range(n_partitions))
    )
    return [spark.read.schema(schema).parquet(*paths) for paths in partition_paths]


class MeasuredTable(NamedTuple):
    """A materialised lookup table and its in-memory size, which can be many times its size on disk."""

    rows: DataFrame
    n_bytes: int

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_LIMIT_BYTES

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "MeasuredTable":
        """Apply a filter or projection. It must not grow the table, so that ``n_bytes`` remains an upper bound."""
        return MeasuredTable(transform(self.rows), self.n_bytes)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a join hint, broadcasting only if it is within the size limit.

        Knowing the size before the join is planned avoids shuffling the large side. A table over the
        limit uses a sort-merge join, where adaptive query execution handles skewed keys.
        """
        return self.rows.hint("broadcast" if self.is_small else "merge")


def materialize_and_measure(lookup_df: DataFrame) -> MeasuredTable:
    """Materialise a table of scalars and numeric arrays, and estimate its in-memory size.

    If the on-disk size already exceeds the broadcast limit, it is used as the estimate to avoid another scan.
    """
    spark = lookup_df.sparkSession
    path = scratch_path(lookup_df.sparkSession, "lookup")
    materialized_df = _write_and_read(lookup_df, path)
    disk_bytes = files.size_in_bytes(spark, path)
    return MeasuredTable(
        materialized_df,
        (
            disk_bytes
            if disk_bytes > BROADCAST_LIMIT_BYTES
            else _estimate_size_bytes(materialized_df.coalesce(1))
        ),
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialise the lookup side of a join, and broadcast it if its measured size is within the limit."""
    return materialize_and_measure(lookup_df).for_join()


def broadcast_stored_if_small(lookup_df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but skip materialisation for a DataFrame read directly from storage."""
    return MeasuredTable(lookup_df, _estimate_size_bytes(lookup_df)).for_join()


def prepare_lookup_keys(keys_df: DataFrame, table: DataFrame) -> DataFrame:
    """Prepare stored keys as the lookup side of a semi or anti join against a stored table.

    If the keys are too large to broadcast, those missing from the table are dropped first. This shuffles only the key
    columns and, if few keys remain, avoids shuffling the table's full rows.
    """
    measured = MeasuredTable(keys_df, _estimate_size_bytes(keys_df))
    if measured.is_small:
        return measured.for_join()
    return broadcast_if_small(
        join_large(keys_df, table.select(keys_df.columns), keys_df.columns, "left_semi")
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    row_size_expr = " + ".join(map(_field_size_expr, rows.schema))
    [(n_bytes,)] = rows.agg(expr(f"coalesce(sum({row_size_expr}), 0)")).collect()
    return n_bytes


def _write_and_read(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_partitioned_and_read(
    rows: DataFrame, path: str, compression: str | None, partition_col: str
) -> DataFrame:
    """Write rows partitioned by a boolean column and read them back.

    A task falls back to sorting by partition once it reaches the concurrent writer limit, so the limit is set above two.
    """
    spark = rows.sparkSession
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, 3)
    try:
        rows.write.parquet(path, partitionBy=partition_col, compression=compression)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)
    return spark.read.schema(rows.schema).parquet(path)


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"{_BYTES_PER_FIELD} + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"{_BYTES_PER_FIELD} + {_BYTES_PER_ELEMENT} * coalesce(array_size(`{field.name}`), 0)"
    return str(_BYTES_PER_FIELD)
