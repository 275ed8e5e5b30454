"""Near-duplicate detection for embeddings by collision counting over sorted one-dimensional projections.

Unit vectors are projected onto random Gaussian directions, and each projection is sorted. A candidate *collides*
with a query in a projection if it lies in a window centred on the query (Huang et al., "Query-Aware
Locality-Sensitive Hashing"). Similar pairs collide in nearly all projections and unrelated ones in about a third, so
cosine similarity is computed only for pairs that reach a calibrated collision count.

A window always holds a fixed fraction of all rows, so counting over the whole table would take quadratic time.
Vectors are therefore hashed into buckets by the signs of additional projections, over several hashing rounds, and are
sorted and counted per bucket. Both steps are calibrated jointly for a target recall.

Bucketing shuffles only a *sketch* of one byte per projection, regardless of the dimension. The full vector is sent
only to buckets in which it has a candidate that no earlier round produced.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from dockcast.frames import join_large
from dockcast.llm.batches import as_matrix
from dockcast.llm.columns import join_lookup
from dockcast.llm.components import union_in_place, with_component_ids
from dockcast.llm.tiles import TILE_KEY, replicate_to_tiles, tile_block_indices
from dockcast.sources.scratch import materialize

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
WINDOW_DEVIATIONS = 2.0
_ROUNDING_TOLERANCE = 1e-7
# Largest step used to quantize projections. At this size, a byte covers four standard deviations in each direction.
_MAX_QUANTIZATION_STEP = 1 / 32
_MAX_SIGN_BITS = 32
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class Calibration:
    """LSH parameters under which a pair at the similarity threshold is found with a given probability.

    ``half_window`` is a whole number of steps, so quantizing the projections loses no collisions.
    ``n_deals`` is the number of hashing rounds.
    """

    threshold: float
    n_projections: int
    step: float
    half_window: int
    min_collisions: int
    sign_bits: int
    n_deals: int
    seed: int

    @classmethod
    def for_recall(
        cls,
        threshold: float,
        recall: float,
        n_projections: int,
        n_buckets: float,
        seed: int,
    ):
        """Calibrate for ``recall``, splitting the false negative budget evenly between bucketing and counting."""
        if not (0 < threshold <= 1 and 0 < recall < 1 and 1 <= n_projections <= 255):
            raise ValueError(
                "Need a threshold in (0, 1], a recall in (0, 1) and 1 to 255 projections"
            )
        max_miss_rate = (1 - recall) / 2
        p_collision = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        count_pmf = [
            math.comb(n_projections, count)
            * p_collision**count
            * (1 - p_collision) ** (n_projections - count)
            for count in range(n_projections + 1)
        ]
        sign_bits = min(math.ceil(math.log2(max(n_buckets, 1))), _MAX_SIGN_BITS)
        p_bucket_miss = 1 - (1 - math.acos(threshold) / math.pi) ** sign_bits
        radius = WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
        half_window = math.ceil(radius / _MAX_QUANTIZATION_STEP)
        return cls(
            threshold=threshold,
            n_projections=n_projections,
            step=max(radius / half_window, _MAX_QUANTIZATION_STEP / 2),
            half_window=half_window,
            min_collisions=int(
                np.searchsorted(np.cumsum(count_pmf), max_miss_rate, side="right")
            ),
            sign_bits=sign_bits,
            n_deals=(
                math.ceil(math.log(max_miss_rate, p_bucket_miss))
                if p_bucket_miss
                else 1
            ),
            seed=seed,
        )

    @property
    def sign_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.sign_bits - 1)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return projections for collision counting, quantized to the int8 range, with one column per vector."""
        projections = (
            self._directions(0, self.n_projections, unit_vectors.shape[1])
            @ unit_vectors.T
        )
        return np.floor(projections / self.step).clip(-128, 127).astype(np.int16)

    def sign_patterns(self, vectors: np.ndarray) -> np.ndarray:
        """Return the projection signs for each vector and hashing round, packed into the bits of an integer."""
        signs = (
            vectors
            @ self._directions(1, self.n_deals * self.sign_bits, vectors.shape[1]).T
            > 0
        )
        patterns = signs.reshape(
            len(vectors), self.n_deals, self.sign_bits
        ) @ 2 ** np.arange(self.sign_bits)
        return patterns.astype(self.sign_type)

    def _directions(self, stream: int, count: int, dimension: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream]).standard_normal(
            (count, dimension)
        )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    n_projections: int = 32,
    cell_rows: int = 2048,
    seed: int = 42,
) -> DataFrame:
    """Cluster embeddings by linking pairs whose cosine similarity is at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
    (smallest ``vec_id`` in the connected component) and ``kept`` (whether that is the row's own id).

    Pairs below the threshold are never linked. A pair at the threshold is found with probability ``recall`` at any
    table size, closer pairs with higher probability, and identical vectors always. Links per row are not capped.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked, and neither are
    vectors of different lengths. Duplicate rows link with each other. Rows with a null id link as usual, but never
    supply a component id and are not kept.
    """
    is_float32 = embeddings.schema["embedding"].dataType.elementType == FloatType()
    dtype = np.dtype(np.float32 if is_float32 else np.float64)
    vector = col("vector")
    digest = struct(
        xxhash64(vector).alias("low"), xxhash64(F.length(vector), vector).alias("high")
    )
    packed = embeddings.select(
        "vec_id", _pack_embedding(col("embedding"), dtype).alias("vector")
    )
    packed = materialize(packed.withColumn("digest", when(vector.isNotNull(), digest)))
    valid = packed.filter(col("digest").isNotNull())
    invalid = packed.filter(col("digest").isNull())
    nodes = valid.groupBy("digest", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    calibration = Calibration.for_recall(
        threshold, recall, n_projections, nodes.count() / cell_rows, seed
    )
    links = materialize(
        _find_similar_links(nodes, dtype, calibration, block_rows=2 * cell_rows)
    )
    degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    labelled = with_component_ids(
        nodes.drop("vector"), links.select("node", "parent"), "first_id"
    )
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    clusters = join_large(labelled, degrees, "node", "left").select(
        "digest", n_links.alias("n_links"), "component_id"
    )

    linked = join_lookup(valid, clusters, "digest").select(
        "vec_id", "n_links", "component_id"
    )
    unlinked = invalid.select("vec_id", lit(0).cast("long"), "vec_id")
    return linked.union(unlinked).withColumn(
        "kept", expr("coalesce(vec_id = component_id, false)")
    )


def find_colliding_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    calibration: Calibration,
    self_join: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count window collisions between projected queries and candidates, one batch of queries at a time.

    Yields query indices, candidate indices, and a mask of the pairs that reach the calibrated collision count.
    With ``self_join``, queries and candidates are the same rows, and each pair is counted once.
    """
    order = np.argsort(candidates, axis=1, kind="stable")
    rank_type = np.min_scalar_type(candidates.shape[1])
    ranks = np.argsort(order, axis=1).astype(rank_type)
    windows = [
        np.searchsorted(
            sorted_values,
            [centres - calibration.half_window, centres + calibration.half_window + 1],
        )
        for sorted_values, centres in zip(
            np.take_along_axis(candidates, order, axis=1), queries, strict=True
        )
    ]
    starts, ends = np.array(windows, rank_type).transpose(1, 0, 2)
    for row_offset in range(0, queries.shape[1], _QUERY_BATCH_SIZE):
        batch = slice(row_offset, row_offset + _QUERY_BATCH_SIZE)
        col_offset = row_offset if self_join else 0
        collisions = np.zeros(
            (len(queries[0, batch]), candidates.shape[1] - col_offset), np.uint8
        )
        for rank, start, end in zip(
            ranks[:, col_offset:],
            starts[:, batch, None],
            ends[:, batch, None],
            strict=True,
        ):
            # Unsigned ranks before the window wrap around to large numbers, so one comparison checks both bounds.
            collisions += (rank - start < end - start).view(np.uint8)
        mask = collisions >= calibration.min_collisions
        mask = np.triu(mask, 1) if self_join else mask
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        yield row_offset + rows, col_offset + columns, mask[rows][:, columns]


def _find_similar_links(
    nodes: DataFrame, dtype: np.dtype, calibration: Calibration, block_rows: int
) -> DataFrame:
    """Return a row per tile and linked node, with its link count in that tile and its union-find ``parent``."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return _filter_candidate_rows(tile, calibration)

    def link_candidates(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, _unpacked(tile["vector"], dtype), calibration)

    tiled_sketches = replicate_to_tiles(
        _build_bucketed_sketches(nodes, dtype, calibration), block_rows
    )
    candidates = tiled_sketches.groupBy(TILE_KEY).applyInArrow(
        filter_candidates, tiled_sketches.schema
    )
    tiles = join_large(
        candidates, nodes.select("node", "copies", "vector"), "node"
    ).groupBy(TILE_KEY)
    return tiles.applyInArrow(link_candidates, "node long, parent long, partners long")


def _build_bucketed_sketches(
    nodes: DataFrame, dtype: np.dtype, calibration: Calibration
) -> DataFrame:
    """Return a row per ``node`` and hashing round, with its bucket key (``cell``) and ``sketch``.

    The sketch holds the node's projections and its sign patterns from earlier rounds.
    """

    def compute_sketches(vectors: pa.Array) -> pa.Array:
        lengths = pc.binary_length(vectors).to_numpy()
        sketches = np.empty(len(vectors), object)
        for length in np.unique(lengths):
            scaled = _unpacked(vectors.filter(lengths == length), dtype)
            projections = calibration.project(
                scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
            ).T.astype(np.int8)
            signs = calibration.sign_patterns(scaled).view(np.int8)
            sketches[lengths == length] = np.fromiter(
                map(np.ndarray.tobytes, np.hstack([projections, signs])), object
            )
        return pa.array(sketches, pa.binary())

    full_sketch = arrow_udf(compute_sketches, "binary")("vector").alias("sketch")
    sketched = materialize(
        nodes.select("node", F.length("vector").alias("n_bytes"), full_sketch)
    )
    rounds = sketched.withColumn(
        "deal", explode(sequence(lit(0), lit(calibration.n_deals - 1)))
    )
    prefix_length = (
        calibration.n_projections + col("deal") * calibration.sign_type.itemsize
    )
    signs = substring("sketch", prefix_length + 1, calibration.sign_type.itemsize)
    bucket_key = struct("n_bytes", "deal", signs.alias("signs"))
    return rounds.select(
        "node",
        bucket_key.alias("cell"),
        substring("sketch", 1, prefix_length).alias("sketch"),
    )


def _pack_embedding(embedding: Column, dtype: np.dtype) -> Column:
    """Serialize a vector to bytes, which Spark shuffles far more cheaply than an array.

    Returns null for vectors that are null, empty or zero, or contain null or non-finite values.
    """

    def pack(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
        packed = [None] * len(embeddings)
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            vectors = as_matrix(embeddings.take(rows)).astype(dtype)
            is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            for row, vector in zip(rows[is_valid], vectors[is_valid], strict=True):
                packed[row] = vector.tobytes()
        return pa.array(packed, pa.binary())

    return arrow_udf(pack, "binary")(embedding)


def _unpack_matrix(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize equal-length byte strings into the rows of a matrix."""
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(packed), -1)


def _unpacked(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Unpack equal-length vectors as doubles, scaled by powers of two so that squares do not overflow or underflow."""
    vectors = _unpack_matrix(packed, dtype).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _find_candidate_pairs(
    tile: pa.Table, calibration: Calibration
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's colliding pairs by row index, excluding pairs that shared a bucket in an earlier round."""
    projections, signs = np.split(
        _unpack_matrix(tile["sketch"], np.dtype(np.int8)),
        [calibration.n_projections],
        axis=1,
    )
    projected = projections.T.astype(np.int16)
    earlier_patterns = signs.copy().view(calibration.sign_type).T
    left, right = tile_block_indices(tile)
    batches = find_colliding_pairs(
        projected[:, left],
        projected[:, right],
        calibration,
        np.array_equal(left, right),
    )
    for rows, columns, mask in batches:
        left_idx, right_idx = left[rows], right[columns]
        for patterns in earlier_patterns:
            mask &= patterns[left_idx, None] != patterns[right_idx]
        if mask.any():
            yield left_idx, right_idx, mask


def _filter_candidate_rows(tile: pa.Table, calibration: Calibration) -> pa.Table:
    """Keep the rows of a tile that are in a candidate pair. Recounting on this subset gives the same pairs."""
    is_candidate = np.zeros(tile.num_rows, bool)
    for left_idx, right_idx, mask in _find_candidate_pairs(tile, calibration):
        is_candidate[left_idx] |= mask.any(axis=1)
        is_candidate[right_idx] |= mask.any(axis=0)
    return tile.filter(is_candidate)


def _link_tile(
    tile: pa.Table, vectors: np.ndarray, calibration: Calibration
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    for left_idx, right_idx, mask in _find_candidate_pairs(tile, calibration):
        cosines = (
            vectors[left_idx]
            @ vectors[right_idx].T
            / np.sqrt(sq_norms[left_idx, None] * sq_norms[right_idx])
        )
        is_linked = mask & (cosines >= calibration.threshold)
        degrees[left_idx] += is_linked @ copies[right_idx]
        degrees[right_idx] += copies[left_idx] @ is_linked
        rows, columns = np.nonzero(is_linked)
        union_in_place(roots, left_idx[rows], right_idx[columns])
    return pa.table(
        {"node": nodes, "parent": nodes[roots], "partners": degrees}
    ).filter(degrees > 0)
