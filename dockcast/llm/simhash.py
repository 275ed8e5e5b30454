"""Near-duplicate detection with SimHash and pivot-based filtering.

The pivot table holds each fingerprint's Hamming distances to a fixed list of reference fingerprints, the *pivots*.
By the triangle inequality, the largest difference between two fingerprints' pivot distances is a lower bound on
their Hamming distance. Pairs are pruned with this bound, and only the remaining candidates are compared exactly.

The table is also used to partition the search. The first pivots form a chain in which each flips two more bits of
the previous one, so the difference between consecutive pivot distances (a *step*) depends only on those two bits.
Fingerprints at most d bits apart therefore differ in at most d steps. If the steps are split into d + r groups, such
a pair matches on all steps of at least r groups, so each combination of r groups assigns a fingerprint to one bucket
(a *cell*). The search is exact for any r; a larger r produces more, smaller cells.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, min_by, struct, to_json

from dockcast.frames import union_all
from dockcast.llm.batches import map_texts
from dockcast.llm.columns import column_named, document_key
from dockcast.llm.components import union_in_place, with_component_ids, with_roots
from dockcast.llm.tiles import TILE_KEY, replicate_to_tiles, tile_block_indices
from dockcast.sources.scratch import materialize

BITS = 64
SHINGLE_SEED = 42
CHAIN_STEPS = BITS // 2
RANDOM_PIVOTS = 15
MAX_DISTANCE = CHAIN_STEPS - 1
# A step is -2, 0 or 2 with probability 1/4, 1/2 and 1/4, respectively.
_STEP_COLLISION_PROBABILITY = 3 / 8
# Above this replication factor, the extra shuffle costs more than searching larger cells.
_MAX_CELLS_PER_FINGERPRINT = 128
_SHINGLE_BATCH_SIZE = 2**16 - 1
_ROW_BATCH_SIZE = 256


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest ``doc_id``
    in the connected component. ``block_rows`` limits the work per task and does not affect the result.

    Null and blank texts have fingerprint zero and are clustered like any other. Rows with duplicate ids are
    fingerprinted independently. Null ids are ignored when labeling components, so ``component_id`` is null only if
    every id in the component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint_column(shingle_words).alias("node"))
    )
    clustered = with_component_ids(
        fingerprints,
        link_fingerprints(fingerprints, max_distance, block_rows),
        "doc_id",
    )
    return clustered.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``cluster_by_simhash`` component.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by row content.
    """
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"), fingerprint_column(shingle_words).alias("node")
        )
    )
    clustered = with_roots(
        fingerprints, link_fingerprints(fingerprints, max_distance, block_rows)
    )
    representatives = clustered.groupBy("root").agg(F.min("key").alias("key"))
    tiebreaker = to_json(
        struct(*(column_named(name) for name in docs.columns if name != "text"))
    )
    rows = docs.select(
        document_key().alias("key"),
        struct("*").alias("row"),
        tiebreaker.alias("details"),
    )
    # A single aggregation attaches the keep flag and deduplicates rows by key, so texts are shuffled only once.
    by_key = union_all(
        [rows, representatives.select("key", lit(True).alias("is_kept"))]
    ).groupBy("key")
    deduped = by_key.agg(
        min_by("row", "details").alias("row"), bool_or("is_kept").alias("is_kept")
    )
    return deduped.filter("is_kept").select("row.*")


def fingerprint_column(shingle_words: int = 4) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(
        functools.partial(fingerprint, shingle_words=shingle_words), "long"
    )


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Duplicate shingles count once per occurrence, and a text
    shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(SHINGLE_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, block_rows: int = 2048
) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connected components as all ``node`` pairs within ``max_distance``.

    Each task emits only a spanning forest of its matches, so a large near-duplicate cluster costs one edge per member.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The bit distance must lie between 0 and {MAX_DISTANCE}")
    nodes = materialize(fingerprints_df.select("node").distinct())
    layout = choose_cell_layout(nodes.count(), max_distance, block_rows)

    def explode_cells(batches):
        for batch in batches:
            fingerprints = batch["node"].to_numpy()
            cells = assign_cells(compute_pivot_distances(fingerprints), layout)
            yield pa.record_batch(
                {"node": np.repeat(fingerprints, len(layout)), "cell": cells.ravel()}
            )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, max_distance)

    cell_assignments = nodes.mapInArrow(explode_cells, "node long, cell long")
    return (
        replicate_to_tiles(cell_assignments, block_rows)
        .groupBy(TILE_KEY)
        .applyInArrow(find_edges, "node long, parent long")
    )


def _choose_pivots() -> np.ndarray:
    """Return the pivot chain, from an arbitrary fingerprint to its complement, followed by pseudorandom pivots."""
    start, *random_pivots = (
        xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(1 + RANDOM_PIVOTS)
    )
    chain = [start ^ (4**step - 1) for step in range(CHAIN_STEPS + 1)]
    return np.array(chain + random_pivots, np.uint64)


PIVOTS = _choose_pivots()


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint (rows) to each pivot (columns)."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).astype(
        np.int8
    )


def choose_cell_layout(
    n_fingerprints: int, max_distance: int, target_cell_rows: int
) -> np.ndarray:
    """Return a mask of the steps (columns) in each cell key (rows), using the fewest keys that keep cells small."""
    for n_shared in range(1, CHAIN_STEPS - max_distance + 1):
        n_groups = max_distance + n_shared
        expected_cell_rows = n_fingerprints * _STEP_COLLISION_PROBABILITY ** (
            CHAIN_STEPS * n_shared / n_groups
        )
        if (
            expected_cell_rows <= target_cell_rows
            or math.comb(n_groups + 1, max_distance) > _MAX_CELLS_PER_FINGERPRINT
        ):
            break
    step_groups = np.arange(CHAIN_STEPS) % n_groups
    return np.array(
        [
            np.isin(step_groups, groups)
            for groups in itertools.combinations(range(n_groups), n_shared)
        ]
    )


def assign_cells(pivot_distances: np.ndarray, layout: np.ndarray) -> np.ndarray:
    """Compute each fingerprint's cell ids: the selected steps as base-3 digits, followed by the layout row index."""
    digits = np.diff(pivot_distances[:, : CHAIN_STEPS + 1]).astype(np.int64) // 2 + 1
    return digits @ (layout * 3 ** np.arange(CHAIN_STEPS)).T * len(layout) + np.arange(
        len(layout)
    )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of the row pairs from two pivot tables whose distances all differ by at most ``max_distance``.

    For each pivot and distance value, a bitset marks the right rows that are within range. Intersecting the bitsets
    for a left row checks the lower bound for many pairs per machine word.
    """
    distance_values = np.arange(BITS + 1, dtype=np.int8)[:, None]
    bitsets = np.packbits(
        np.abs(np.ascontiguousarray(right.T)[:, None, :] - distance_values)
        <= max_distance,
        axis=2,
    )
    pivot_indices = np.arange(len(PIVOTS))[:, None]
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        candidates = np.bitwise_and.reduce(
            bitsets[pivot_indices, left[start : start + _ROW_BATCH_SIZE].T]
        )
        rows, columns = np.divmod(
            np.flatnonzero(np.unpackbits(candidates).view(bool)),
            8 * candidates.shape[1],
        )
        yield start + rows, columns


def _link_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = tile["node"].to_numpy()
    pivot_distances = compute_pivot_distances(fingerprints)
    roots = np.arange(len(fingerprints))
    left, right = tile_block_indices(tile)
    for rows, columns in find_candidate_pairs(
        pivot_distances[left], pivot_distances[right], max_distance
    ):
        src, dst = left[rows], right[columns]
        is_match = (
            np.bitwise_count((fingerprints[src] ^ fingerprints[dst]).view(np.uint64))
            <= max_distance
        )
        union_in_place(roots, src[is_match], dst[is_match])
    is_child = fingerprints[roots] != fingerprints
    return pa.table(
        {"node": fingerprints[is_child], "parent": fingerprints[roots[is_child]]}
    )
