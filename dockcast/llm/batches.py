"""Apply Python functions to Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**20


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, empty if null. Unlike strings, bytes may hold invalid UTF-8."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def as_text(raw: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes with U+FFFD."""
    return raw.decode(errors="replace")


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size is less than ``limit`` plus the size of one row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_text_slices(
    func: Callable[[list[bytes]], pa.Array], result_type: str, limit: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of the ``text`` column. It takes complete texts as bytes and returns one value each."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
                yield func(texts[row_slice].to_pylist())

    return arrow_udf(map_batches, result_type)(text_bytes())


def map_texts(func: Callable[[bytes], Any], result_type: str) -> Column:
    """Apply ``func`` to each value of the ``text`` column, passed as bytes."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return map_text_slices(
        lambda texts: pa.array([func(text) for text in texts], arrow_type), result_type
    )


def broadcast_cached(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast a fixed-size object and return a getter for it.

    Each Python worker deserialises the object once, so its caches persist across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> Any:
        if "unpacked" not in broadcast.value:
            broadcast.value["unpacked"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["unpacked"]

    return get_value


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list. Null floats become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)
