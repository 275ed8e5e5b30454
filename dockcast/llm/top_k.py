"""Exact top-k search by inner product, using exhaustive term-at-a-time accumulation.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task builds an inverted
index for one shard. For every query in its block, it scatter-adds the weighted postings of the query's terms into a
dense score array and selects the top k with a partial sort. The per-shard results are then merged for each query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from dockcast.sources.scratch import materialize

_LONG = np.iinfo(np.int64)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    entries_per_task: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` by inner product as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and ``entries``, a sparse vector of integer ``(term, weight)`` pairs; see
    ``vectors.as_sparse``. Integer weights keep scores exact regardless of summation order. Ties go to the smaller
    ``vec_id``. Candidates with zero or negative scores are ranked too; fewer than ``k`` candidates yield fewer rows.

    Rows with a null id, null ``entries`` or a null inside ``entries`` are dropped. Duplicate ids are resolved by
    keeping the ``entries`` value that sorts first. Duplicate terms within a row are summed. Scores that overflow a
    long are clamped to its range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_sparse_vectors(queries)
    candidates = _prepare_sparse_vectors(candidates)
    n_blocks = _count_partitions(queries, entries_per_task)
    n_shards = max(
        _count_partitions(candidates, entries_per_task),
        candidates.sparkSession.sparkContext.defaultParallelism,
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    shard_top_k = blocks.cogroup(shards).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class InvertedIndex:
    """Inverted index for one shard, mapping each term to a posting list of row indices and weights."""

    def __init__(self, entries: pa.ChunkedArray):
        terms, weights = (
            field.to_numpy() for field in pc.list_flatten(entries).flatten()
        )
        order = np.argsort(terms, kind="stable")
        distinct_terms, starts = np.unique(terms[order], return_index=True)
        rows = pc.list_parent_indices(entries).to_numpy()
        posting_lists = zip(
            np.split(rows[order], starts)[1:],
            np.split(weights[order], starts)[1:],
            strict=True,
        )
        self.lists = dict(zip(distinct_terms.tolist(), posting_lists, strict=True))
        self.n_rows = len(entries)
        self.largest_weight = max(
            int(weights.max(initial=0)), -int(weights.min(initial=0))
        )

    def scores(self, query: list[dict]) -> np.ndarray:
        """Compute the query's inner product with every row, falling back to Python ints if int64 could overflow."""
        may_overflow = (
            self.largest_weight * sum(abs(entry["weight"]) for entry in query)
            > _LONG.max
        )
        scores = np.zeros(self.n_rows, object if may_overflow else np.int64)
        for entry in query:
            if entry["term"] in self.lists:
                rows, weights = self.lists[entry["term"]]
                np.add.at(
                    scores,
                    rows,
                    weights.astype(scores.dtype, copy=False) * entry["weight"],
                )
        return (
            scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            if may_overflow
            else scores
        )


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores in linear time. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.concatenate(
        [above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)]]
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    index = InvertedIndex(shard["entries"])
    results = [np.empty((3, 0), np.int64)]
    for query_id, entries in zip(
        queries["vec_id"].to_pylist(), queries["entries"], strict=True
    ):
        is_eligible = (ids != query_id) | (not skip_own_id)
        scores = index.scores(entries.as_py())[is_eligible]
        top_indices = highest(scores, k)
        results.append(
            np.array(
                [
                    np.full(len(top_indices), query_id),
                    ids[is_eligible][top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _prepare_sparse_vectors(df: DataFrame) -> DataFrame:
    entries = col("entries").cast("array<struct<term: long, weight: long>>")
    has_no_nulls = forall(
        entries, lambda entry: entry["term"].isNotNull() & entry["weight"].isNotNull()
    )
    valid_df = df.filter(col("vec_id").isNotNull() & has_no_nulls)
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.min(entries).alias("entries")))


def _count_partitions(df: DataFrame, entries_per_partition: int) -> int:
    [(n_entries,)] = df.agg(F.sum(size("entries") + 1)).collect()
    return math.ceil((n_entries or 1) / entries_per_partition)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows by ``vec_id`` and replicate each one to every partition of the other side of the cogroup."""
    partition_id = pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    return df.select(
        "*",
        partition_id.alias(partition_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )
