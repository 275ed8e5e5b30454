"""Distributed element-wise summation of fixed-size arrays, used in each pass of an iterative fit."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 32
# Partial sums whose combined size exceeds this are reduced on executors, and only the total is collected to the driver.
MAX_COLLECTED_BYTES = 16 * 2**20

BatchesToArrays = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]


def sum_arrays(
    df: DataFrame, to_arrays: BatchesToArrays, size: int, dtype: DTypeLike
) -> np.ndarray:
    """Sum the arrays that ``to_arrays`` yields for each partition of a materialized DataFrame, using tree aggregation."""

    def accumulate(arrays: Iterable[np.ndarray]) -> np.ndarray:
        result = np.zeros(size, dtype)
        for array in arrays:
            result += array
        return result

    def sum_partitions(df: DataFrame, to_arrays: BatchesToArrays) -> DataFrame:
        return df.mapInArrow(
            lambda batches: iter([_compress_array(accumulate(to_arrays(batches)))]),
            "sum binary, dtype string",
        )

    def decompress_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield np.frombuffer(
                pa.decompress(row["sum"], size * np.dtype(row["dtype"]).itemsize),
                row["dtype"],
            )

    partial_sums = sum_partitions(df, to_arrays)
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > FAN_IN or (
        n_partitions > 1
        and n_partitions * size * np.dtype(dtype).itemsize > MAX_COLLECTED_BYTES
    ):
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums = sum_partitions(
            partial_sums.repartition(n_partitions), decompress_arrays
        )
    return accumulate(decompress_arrays(partial_sums.toArrow().to_batches()))


def _compress_array(array: np.ndarray) -> pa.RecordBatch:
    """Compress an array into a one-row batch, downcasting signed integers to the narrowest type that fits."""
    if array.dtype.kind == "i":
        array = array.astype(np.min_scalar_type(min(array.min(), -1 - array.max())))
    return pa.record_batch(
        {
            "sum": [pa.compress(array.tobytes(), asbytes=True)],
            "dtype": [array.dtype.name],
        }
    )
