"""Partition a similarity self-join into tasks of bounded size.

Candidate rows share a bucket, called a *cell*. Each cell is hash-partitioned into *blocks* of bounded size, and a
*tile* is either one block or a pair of blocks from the same cell. Every pair of rows in a cell is compared in exactly
one tile, so a skewed cell is spread across many tasks without missing any pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dockcast.sources.scratch import broadcast_if_small

TILE_KEY = ["cell", "low_block", "high_block"]


def replicate_to_tiles(cell_assignments: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each ``(node, cell)`` row to all of its tiles, adding the tile key and the row's own ``block``."""
    block_counts = cell_assignments.groupBy("cell").agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )
    skewed_cells = broadcast_if_small(block_counts.filter(col("n_blocks") > 1))
    with_block_counts = cell_assignments.join(skewed_cells, "cell", "left").fillna(
        {"n_blocks": 1}
    )
    replicated = with_block_counts.select(
        *cell_assignments.columns,
        pmod(xxhash64("node"), "n_blocks").alias("block"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("partner"),
    )
    low_block = least("block", "partner")
    high_block = greatest("block", "partner")
    return replicated.withColumns(
        {"low_block": low_block, "high_block": high_block}
    ).drop("partner")


def tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. For a single-block tile, both arrays cover all rows."""
    block_ids = tile["block"].to_numpy()
    return np.flatnonzero(block_ids == tile["low_block"][0].as_py()), np.flatnonzero(
        block_ids == tile["high_block"][0].as_py()
    )
