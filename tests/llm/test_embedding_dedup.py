import numpy as np
import pytest

from dockcast.frames import create_small_df
from dockcast.llm.embedding_dedup import (
    Calibration,
    find_colliding_pairs,
    cluster_embeddings,
)
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_similarity(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_matching_pairs(
    queries, candidates, calibration, upper_triangle_only=False
) -> set[tuple]:
    batches = find_colliding_pairs(
        queries, candidates, calibration, upper_triangle_only
    )
    return {
        (left[a], right[b])
        for left, right, mask in batches
        for a, b in zip(*np.nonzero(mask))
    }


@pytest.mark.parametrize("n_rows", [1, 255, 256, 300])
def test_windowed_collision_counting_matches_brute_force(n_rows):
    calibration = Calibration.for_recall(0.8, 0.99, 16, 1, seed=1)
    projected = calibration.project(
        l2_normalize(np.random.default_rng(0).standard_normal((n_rows, 4)))
    )
    collisions = (
        np.abs(projected[:, :, None] - projected[:, None]) <= calibration.half_window
    ).sum(axis=0)
    expected = set(zip(*np.nonzero(collisions >= calibration.min_collisions)))
    assert reference_matching_pairs(projected, projected, calibration) == expected
    assert reference_matching_pairs(projected, projected, calibration, True) == {
        (a, b) for a, b in expected if a < b
    }


@pytest.mark.parametrize("n_cells", [1, 50, 10**6])
def test_meets_target_recall_at_threshold_and_prunes_unrelated_pairs(n_cells):
    rng = np.random.default_rng(1)
    calibration = Calibration.for_recall(0.95, 0.98, 32, n_cells, seed=42)
    left = l2_normalize(rng.standard_normal((2000, 256)))
    right = make_vectors_with_similarity(left, 0.95, rng)
    candidate_pairs = reference_matching_pairs(
        calibration.project(left), calibration.project(right), calibration
    )
    shares_cell = (
        calibration.sign_patterns(left) == calibration.sign_patterns(right)
    ).any(axis=1)
    assert (
        np.mean(
            [shares_cell[row] and (row, row) in candidate_pairs for row in range(2000)]
        )
        >= 0.975
    )
    assert len(candidate_pairs) < 2100


def test_neighbor_counts_and_components_match_brute_force_with_dense_cluster(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((150, 24)))
    near_dups = make_vectors_with_similarity(base[:60], 0.96, rng)
    dense_cluster = make_vectors_with_similarity(
        np.tile(base[-1], (200, 1)), 0.975, rng
    )
    groups = [
        base,
        near_dups,
        make_vectors_with_similarity(near_dups, 0.96, rng),
        make_vectors_with_similarity(base[60:99], 0.949, rng),
        dense_cluster,
        near_dups[:9],
    ]
    vectors = rng.permutation(np.vstack(groups)).astype(np.float32)
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = create_small_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    expected = [
        (row, adjacency[row].sum() - 1, root, row == root)
        for row, root in components.items()
    ]
    assert rows(cluster_embeddings(embeddings_df, cell_rows=20)) == expected


def test_counts_each_edge_exactly_once_with_multibyte_sign_patterns(spark):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.standard_normal((130, 16)))
    vectors = np.vstack([base, make_vectors_with_similarity(base, 0.9995, rng)])
    assert (
        Calibration.for_recall(
            0.999, 0.9999, 32, len(vectors), seed=42
        ).sign_type.itemsize
        > 1
    )
    embeddings_df = create_small_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    expected = [
        (row, 1, row % len(base), row < len(base)) for row in range(len(vectors))
    ]
    assert (
        rows(cluster_embeddings(embeddings_df, threshold=0.999, cell_rows=1))
        == expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 0.0],
    ]
    extreme_rows = [(20, [1e300, 0.0]), (21, [1e-300, -0.0]), (22, [1.0, 0.0, 0.0])]
    duplicate_id_rows = [
        (30, [0.0, 1.0]),
        (30, [0.0, 1.0]),
        (None, [0.0, 2.0]),
        (None, [-1.0, -1.0]),
    ]
    embeddings_df = create_small_df(
        spark,
        [*enumerate(2 * invalid_vectors), *extreme_rows, *duplicate_id_rows],
        "vec_id long, embedding array<double>",
    )
    assert rows(cluster_embeddings(with_conflicting_columns(embeddings_df))) == [
        *[(None, 0, None, False), (None, 2, 30, False)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        *[
            (20, 1, 20, True),
            (21, 1, 20, False),
            (22, 0, 22, True),
            (30, 2, 30, True),
            (30, 2, 30, True),
        ],
    ]
