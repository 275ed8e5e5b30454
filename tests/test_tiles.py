import numpy as np
import pytest

from dockcast.models.ensemble import Tree, assign_leaves
from dockcast.models.tiles import (
    CELLS,
    HOURS,
    STATIONS,
    BitsetCounter,
    Tile,
    count_by_bin,
)

SHAPE = 70, 333


@pytest.fixture
def tile() -> Tile:
    """Build a tile with two per-station, two per-hour and two per-cell features."""
    rng = np.random.default_rng(0)
    group_lengths = {
        (0, 3): SHAPE[STATIONS],
        (1, 4): SHAPE[HOURS],
        (2, 5): np.prod(SHAPE),
    }
    group_bins = [
        {feature: rng.integers(256, size=size, dtype=np.uint8) for feature in group}
        for group, size in group_lengths.items()
    ]
    return Tile.of_bins(group_bins, SHAPE)


def generate_random_splits(depths: list[int]) -> list[tuple]:
    rng = np.random.default_rng(1)
    return [
        tuple(
            (int(rng.integers(6)), int(rng.choice([0, 60, 130, 200, 255])))
            for _ in range(depth)
        )
        for depth in depths
    ]


def test_tile_counts_match_row_wise_counts(tile):
    classes = (
        np.random.default_rng(2)
        .choice(3, tile.size, p=[0.9, 0.05, 0.05])
        .astype(np.uint8)
    )
    tree_splits = generate_random_splits([0, 1, 1, 2, 2, 3, 3, 4, 5, 5, 8, 9, 9, 9])

    def count_row_wise(codes, splits):
        counts = np.zeros((codes.max() + 1, 2 ** len(splits), 3))
        np.add.at(counts, (codes, assign_leaves(splits, tile.as_rows()), classes), 1)
        return counts.reshape(len(counts), -1)

    for axis in (STATIONS, HOURS):
        counter = BitsetCounter(tile, axis, classes, 3)
        for splits in tree_splits:
            np.testing.assert_array_equal(
                counter.count(splits),
                count_row_wise(np.indices(SHAPE)[axis].ravel(), splits),
            )
    for bundle in tile.bundles[CELLS:]:
        counts_by_splits = dict(count_by_bin(tile, bundle, tree_splits, classes, 3))
        for splits in tree_splits:
            np.testing.assert_array_equal(
                counts_by_splits[splits], count_row_wise(bundle.codes, splits)
            )


def test_tile_tree_values_match_row_wise_values(tile):
    rng = np.random.default_rng(3)
    trees = [
        Tree(splits, rng.normal(size=2 ** len(splits)))
        for splits in generate_random_splits([1, 4, 6, 8, 10] * 5)
    ]
    totals = np.zeros(tile.size)
    for _, cells, values in tile.tree_values(trees):
        totals[cells] += values
    np.testing.assert_array_equal(
        totals, sum(tree.values(tile.as_rows()) for tree in trees)
    )


@pytest.mark.parametrize("depths", [[1, 2, 2, 3] * 5, [1, 4, 6, 8, 10] * 5])
@pytest.mark.parametrize("min_cells_per_sum", [8, 0.01])
def test_grouped_tree_sums_match_per_tree_sums(
    tile, monkeypatch, depths, min_cells_per_sum
):
    monkeypatch.setattr("dockcast.models.tiles._MIN_CELLS_PER_SUM", min_cells_per_sum)
    rng = np.random.default_rng(4)
    trees = [
        Tree(splits, rng.integers(-99, 99, 2 ** len(splits)) / 8)
        for splits in generate_random_splits(depths)
    ]
    totals = np.zeros(tile.size)
    for cells, values in tile.summed_values(trees):
        totals[cells] += values
    np.testing.assert_array_equal(
        totals, sum(tree.values(tile.as_rows()) for tree in trees)
    )


def test_trees_with_same_split_features_are_evaluated_in_one_pass(tile):
    trees = [
        Tree(((0, 60), (1, 130), (2, last_left_bin)), np.arange(8.0))
        for last_left_bin in range(50)
    ]
    assert sum(len(values) for _, values in tile.summed_values(trees)) == tile.size


def test_trees_reuse_cached_counts_for_shared_splits(tile, monkeypatch):
    counter = BitsetCounter(tile, STATIONS, np.zeros(tile.size, np.uint8), 3)
    counter.count(((2, 60), (1, 130), (2, 200)))
    monkeypatch.setattr(
        np, "bitwise_count", lambda _: pytest.fail("The cells were counted again")
    )
    assert counter.count(((1, 130), (0, 60), (2, 200))).sum() == tile.size
