"""Distributed connected components for graphs of any size."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from dockcast.frames import join_large
from dockcast.llm.columns import join_lookup
from dockcast.sources.scratch import materialize

# Maximum number of edges that a task buffers in memory before merging them.
LINKS_PER_MERGE = 1_000_000


def with_roots(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node reachable from each row's ``node``. Any number of rows may share a node."""
    return join_large(df, find_roots(links), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(df: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``, the smallest ``id_col`` value in each row's connected component."""
    roots_df = materialize(with_roots(df, links))
    return join_lookup(
        roots_df,
        roots_df.groupBy("root").agg(F.min(id_col).alias("component_id")),
        "root",
    ).drop("root")


def find_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node except the root (smallest node) of each component.

    ``links`` holds ``(node, parent)`` edges between long ids.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond", which never increase the edge count and converge in O(log^2 n) steps at worst. Each step is an
    aggregation and a join, so a node's neighbours are never collected into a list. After each step, every task
    runs union-find on its local edges, which eliminates most of the iterations.
    """
    links = _merge_locally(links)
    steps = itertools.cycle([_large_star, _small_star])
    while True:
        undirected_df = links.unionByName(
            links.select(col("parent").alias("node"), col("node").alias("parent"))
        )
        bounds_df = undirected_df.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("highest")
        )
        children_df = materialize(bounds_df.filter(col("root") < col("node")))
        if children_df.filter(col("root") != col("highest")).isEmpty():
            return children_df.select("node", "root")
        links = _merge_locally(next(steps)(links, children_df.select("node", "root")))


def union_in_place(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``(left, right)`` index pair. ``roots`` maps every index to the smallest index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to the parent's smallest neighbour, if that neighbour is smaller."""
    joined_df = join_large(
        links, lowest.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined_df.select("node", coalesce("root", "parent").alias("parent"))


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its smallest parent."""
    child = when(col("parent") == col("root"), col("node")).otherwise(col("parent"))
    return join_large(links, lowest, "node").select(
        child.alias("node"), col("root").alias("parent")
    )


def _merge_locally(links: DataFrame) -> DataFrame:
    """Run union-find on the edges within each partition.

    The edges are materialised first: Spark packs small files into input splits, so one task can merge the output
    of many shuffle tasks.
    """
    materialized_df = materialize(links.select("node", "parent"))
    return materialize(
        materialized_df.mapInArrow(_merge_batches, materialized_df.schema)
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_links = [], 0
    for batch in batches:
        buffer.append(batch)
        n_links += batch.num_rows
        if n_links >= LINKS_PER_MERGE:
            yield _to_star_links(pa.Table.from_batches(buffer))
            buffer, n_links = [], 0
    if buffer:
        yield _to_star_links(pa.Table.from_batches(buffer))


def _to_star_links(links: pa.Table) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        np.concatenate([links["node"], links["parent"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_in_place(roots, *endpoint_indices.reshape(2, -1))
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})
