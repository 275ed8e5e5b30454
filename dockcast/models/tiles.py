"""Histograms and scoring for a *tile* of the training grid: a block of one city's stations (rows) and hours (columns).

Most splits depend only on the station or only on the hour, so they are evaluated once per tile row or column.
Leaf membership is stored as bitsets and counted per station or hour, 64 cells at a time.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import Self

import numpy as np

from dockcast.models.bundles import FeatureBundle
from dockcast.models.ensemble import Split, Tree

STATIONS, HOURS, CELLS = range(3)
# Apply small batches of trees to blocks of cells so that each block stays in the CPU cache.
_TREES_AT_ONCE, CELLS_AT_ONCE = 10, 2**14
# The outcomes of this many splits fit in one byte.
_MAX_SPLITS_PER_GROUP = 8
# A lookup table of summed tree outputs is only worthwhile with at least this many cells per entry.
_MIN_CELLS_PER_SUM = 8
# Maximum number of counts that a BitsetCounter caches for reuse by later trees.
_MAX_CACHED_COUNTS = 2**22


class Tile:
    """Binned features: a bundle of station features, a bundle of hour features, and one bundle per cell feature."""

    def __init__(self, bundles: Sequence[FeatureBundle], shape: Sequence[int]):
        self.bundles = bundles
        self.shape = tuple(shape)
        self.size = shape[STATIONS] * shape[HOURS]
        self.bins, self.varies_by = {}, {}
        for axis in (STATIONS, HOURS):
            for feature, bins in zip(
                bundles[axis].features, bundles[axis].combinations, strict=True
            ):
                self.bins[feature], self.varies_by[feature] = (
                    np.expand_dims(bins, 1 - axis),
                    axis,
                )
        for bundle in bundles[CELLS:]:
            [feature] = bundle.features
            self.bins[feature], self.varies_by[feature] = (
                bundle.codes.astype(np.uint8).reshape(shape),
                CELLS,
            )

    @classmethod
    def of_bins(
        cls, parts: Sequence[dict[int, np.ndarray]], shape: Sequence[int]
    ) -> Self:
        """Build a tile from the feature-to-bins mappings for stations, hours and cells, in that order."""
        empty_codes, bundles = np.empty(0, np.uint16), []
        for part, length in zip(parts[:CELLS], shape, strict=True):
            bundles.append(
                FeatureBundle(
                    list(part),
                    np.array(list(part.values()), np.uint8).reshape(-1, length),
                    empty_codes,
                )
            )
        return cls(
            bundles
            + [
                FeatureBundle.alone(feature, bins)
                for feature, bins in parts[CELLS].items()
            ],
            shape,
        )

    def as_rows(self) -> np.ndarray:
        """Return the bin indices as a matrix of shape (n_features, n_cells)."""
        return np.array(
            [
                np.broadcast_to(self.bins[feature], self.shape).ravel()
                for feature in sorted(self.bins)
            ]
        )

    def leaves(self, splits: Sequence[Split]) -> np.ndarray:
        """Return each cell's leaf index in station-major order."""
        leaves = self.leaf_bits(splits, STATIONS) + self.leaf_bits(splits, HOURS)
        return self._add_answers(leaves, splits, CELLS).ravel()

    def leaf_bits(self, splits: Sequence[Split], axis: int) -> np.ndarray:
        """Return the leaf index bits determined by the station alone or the hour alone, depending on ``axis``."""
        bits = np.zeros(self.shape[axis], np.min_scalar_type(2 ** len(splits) - 1))
        return self._add_answers(np.expand_dims(bits, 1 - axis), splits, axis)

    def tree_values(
        self, trees: Sequence[Tree]
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield (tree index, cell slice, tree output). For any given cell, trees are yielded in order."""
        for batch_start in range(0, len(trees), _TREES_AT_ONCE):
            leaves = [
                self.leaves(tree.splits)
                for tree in trees[batch_start : batch_start + _TREES_AT_ONCE]
            ]
            for start in range(0, self.size, CELLS_AT_ONCE):
                cells = slice(start, start + CELLS_AT_ONCE)
                for tree_index, tree_leaves in enumerate(leaves, batch_start):
                    yield tree_index, cells, trees[tree_index].leaf_values.take(
                        tree_leaves[cells], mode="wrap"
                    )

    def summed_values(
        self, trees: Sequence[Tree]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (cell slice, summed output) for each group of trees.

        Consecutive trees use similar splits, so they partition stations and hours into few equivalence classes. Their
        sum is precomputed per combination of classes, so each cell needs one lookup per group instead of one per tree.
        """
        group = _TreeGroup(self)
        for tree in trees:
            if not group.add(tree, self.size // _MIN_CELLS_PER_SUM):
                yield from self._values_of(group)
                group = _TreeGroup(self)
                group.add(tree, math.inf)
        yield from self._values_of(group)

    def _values_of(self, group: "_TreeGroup") -> Iterator[tuple[slice, np.ndarray]]:
        if len(group.trees) < 2:
            yield from (
                (cells, values) for _, cells, values in self.tree_values(group.trees)
            )
            return
        sums = group.sums()
        lookup_indices = group.places()
        for start in range(0, self.size, CELLS_AT_ONCE):
            cells = slice(start, start + CELLS_AT_ONCE)
            yield cells, sums.take(lookup_indices[cells], mode="wrap")

    def _add_answers(
        self, leaves: np.ndarray, splits: Sequence[Split], granularity: int
    ) -> np.ndarray:
        for bit, (feature, last_left_bin) in enumerate(reversed(splits)):
            if self.varies_by[feature] == granularity:
                leaves += (self.bins[feature] > last_left_bin).view(
                    np.uint8
                ) * leaves.dtype.type(1 << bit)
        return leaves


class _TreeGroup:
    """Trees sharing a lookup table of sums, indexed by station class, hour class and the cell features they split on."""

    def __init__(self, tile: Tile):
        self.trees = []
        self._tile = tile
        self._leaf_parts = []
        self._asked_parts = []
        self._classes = [np.zeros(length, np.intp) for length in tile.shape]
        self._examples, self._shape = [], []

    def add(self, tree: Tree, max_entries: float) -> bool:
        """Add the tree unless the lookup table would exceed ``max_entries``. Return whether it was added."""
        parts = [
            self._tile.leaf_bits(tree.splits, axis).ravel()
            for axis in (STATIONS, HOURS)
        ]
        parts += [
            _partial_leaf_index(bundle, tree.splits)
            for bundle in self._tile.bundles[CELLS:]
        ]
        refined_classes = [
            np.unique_all(self._classes[axis] << len(tree.splits) | parts[axis])
            for axis in (STATIONS, HOURS)
        ]
        used_parts = [
            part
            for part in range(CELLS, len(parts))
            if part in self._asked_parts or parts[part].any()
        ]
        shape = [len(unique.values) for unique in refined_classes] + [
            len(parts[part]) for part in used_parts
        ]
        if math.prod(shape) > max_entries:
            return False
        self.trees.append(tree)
        self._leaf_parts.append(parts)
        self._classes = [unique.inverse_indices for unique in refined_classes]
        self._examples, self._asked_parts, self._shape = (
            [unique.indices for unique in refined_classes],
            used_parts,
            shape,
        )
        return True

    def sums(self) -> np.ndarray:
        sums = np.zeros(self._shape)
        for tree, parts in zip(self.trees, self._leaf_parts, strict=True):
            leaves = np.arange(len(tree.leaf_values))
            for part in self._asked_parts:
                leaves = leaves[..., None] | parts[part]
            station_bits, hour_bits = (
                parts[axis][self._examples[axis]] for axis in (STATIONS, HOURS)
            )
            sums += tree.leaf_values[leaves].take(
                station_bits[:, None] | hour_bits, axis=0
            )
        return sums.ravel()

    def places(self) -> np.ndarray:
        """Return each cell's index into the flattened lookup table."""
        index_dtype = np.min_scalar_type(math.prod(self._shape))
        strides = [
            math.prod(self._shape[axis + 1 :]) for axis in range(len(self._shape))
        ]
        station_offsets, hour_offsets = (
            (self._classes[axis] * strides[axis]).astype(index_dtype)
            for axis in (STATIONS, HOURS)
        )
        indices = (station_offsets[:, None] + hour_offsets).ravel()
        for part, stride in zip(self._asked_parts, strides[CELLS:], strict=True):
            codes = self._tile.bundles[part].codes
            indices += codes if stride == 1 else codes * index_dtype.type(stride)
        return indices


def _partial_leaf_index(bundle: FeatureBundle, splits: Sequence[Split]) -> np.ndarray:
    """Return the leaf index bits determined by each of the bundle's bin combinations."""
    bits = np.zeros(bundle.combinations.shape[1], np.intp)
    for bit, (feature, last_left_bin) in enumerate(reversed(splits)):
        if feature in bundle.features:
            bits += (
                bundle.combinations[bundle.features.index(feature)] > last_left_bin
            ) * (1 << bit)
    return bits


class BitsetCounter:
    """Counts cells by leaf and category for each station or each hour, depending on ``axis``.

    A set of cells is a bitset: a matrix of 64-bit words with one column per station or hour. Only intersections of
    right branches are counted, since many trees share them. Leaf counts are derived from those by inclusion-exclusion.
    """

    def __init__(
        self, tile: Tile, axis: int, categories: np.ndarray, n_categories: int
    ):
        self._tile = tile
        self._axis = axis
        self._lines = {}
        self._right_sides = {}
        self._kept = {}
        categories = self._by_line(categories.reshape(tile.shape))
        self._of_kinds = np.array(
            [_pack_bitset(categories == category) for category in range(n_categories)]
        )

    def count(self, splits: Sequence[Split]) -> np.ndarray:
        """Return the same counts as ``FeatureBundle.count`` for the groups ``leaf * n_categories + category``."""
        n_categories, _, axis_length = self._of_kinds.shape
        off_axis_splits = sorted(
            {split for split in splits if self._tile.varies_by[split[0]] != self._axis}
        )
        splits_by_feature = [
            [None, *group]
            for _, group in itertools.groupby(off_axis_splits, lambda split: split[0])
        ]
        split_combos = [
            tuple(filter(None, combo))
            for combo in itertools.product(*splits_by_feature)
        ]
        combo_counts = np.array(
            [self._count_right_of(combo) for combo in split_combos], np.float32
        )
        for axis in range(len(splits_by_feature)):
            for superset, subset in itertools.pairwise(
                combo_counts.reshape(*map(len, splits_by_feature), -1).swapaxes(0, axis)
            ):
                superset -= subset
        counts = np.zeros((2 ** len(splits), n_categories, axis_length), np.float32)
        axis_bits = self._tile.leaf_bits(splits, self._axis).ravel().astype(np.intp)
        flat_indices = (
            np.arange(counts[0].size).reshape(n_categories, axis_length)
            + axis_bits * counts[0].size
        ).ravel()
        for thresholds, combo_count in zip(
            map(dict, split_combos), combo_counts, strict=True
        ):
            outcomes = (
                thresholds.get(feature, -1) >= last_left_bin
                for feature, last_left_bin in reversed(splits)
            )
            counts[
                sum(outcome << bit for bit, outcome in enumerate(outcomes)) :
            ].reshape(-1)[flat_indices] = combo_count
        return counts.reshape(-1, axis_length).T

    def _count_right_of(self, splits: tuple[Split, ...]) -> np.ndarray:
        """Count the cells that take the right branch of every split, by category and by station or hour."""
        if splits in self._kept:
            return self._kept[splits]
        bitsets = self._of_kinds
        if splits:
            bitsets = bitsets & functools.reduce(
                np.bitwise_and, map(self._right_side, splits)
            )
        counts = (
            np.bitwise_count(bitsets)
            .sum(axis=1, dtype=np.min_scalar_type(64 * bitsets.shape[1]))
            .ravel()
        )
        if len(self._kept) * len(counts) < _MAX_CACHED_COUNTS:
            self._kept[splits] = counts
        return counts

    def _right_side(self, split: Split) -> np.ndarray:
        feature, last_left_bin = split
        if feature not in self._lines:
            self._lines[feature] = self._by_line(self._tile.bins[feature])
        if split not in self._right_sides:
            self._right_sides[split] = _pack_bitset(
                self._lines[feature] > last_left_bin
            )
        return self._right_sides[split]

    def _by_line(self, values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(values if self._axis == STATIONS else values.T)


def count_by_bin(
    tile: Tile,
    bundle: FeatureBundle,
    trees: Iterable[Sequence[Split]],
    categories: np.ndarray,
    n_categories: int,
) -> Iterator[tuple[Sequence[Split], np.ndarray]]:
    """Yield each tree's splits and its cell counts by bin, leaf and category, for a cell-level feature.

    A joint histogram is built over the splits of several trees, then marginalised for each tree. Splits on the
    feature itself need no extra dimension, since the bin determines their outcome.
    """
    [feature], n_bins = bundle.features, bundle.combinations.shape[1]
    bin_category_codes = bundle.codes * np.uint16(n_categories) + categories
    all_bins = np.arange(n_bins)
    for shared_splits, group_trees in _group_trees_by_shared_splits(trees, feature):
        joint = np.zeros((*[2] * len(shared_splits), n_bins, n_categories), np.int32)
        flat_indices = np.multiply(
            tile.leaves(shared_splits),
            n_bins * n_categories,
            dtype=np.uint16 if joint.size < 2**16 else np.uint32,
        )
        flat_indices += bin_category_codes
        np.add.at(joint.reshape(-1), flat_indices, np.int32(1))
        for splits in group_trees:
            used_splits = [split for split in shared_splits if split in splits]
            marginal = joint.sum(
                tuple(
                    axis
                    for axis, split in enumerate(shared_splits)
                    if split not in used_splits
                ),
                np.int32,
            )
            outcomes = np.arange(2 ** len(used_splits))[:, None]
            leaves = np.zeros((2 ** len(used_splits), n_bins), np.intp)
            for split in splits:
                leaves += leaves + (
                    outcomes >> used_splits[::-1].index(split) & 1
                    if split in used_splits
                    else all_bins > split[1]
                )
            counts = np.zeros((n_bins, 2 ** len(splits), n_categories), np.float32)
            counts[all_bins, leaves] = marginal.reshape(-1, n_bins, n_categories)
            yield splits, counts.reshape(n_bins, -1)


def _group_trees_by_shared_splits(
    trees: Iterable[Sequence[Split]], feature: int
) -> list[tuple[list[Split], list[Sequence[Split]]]]:
    """Group trees that can be counted in one pass. Return (distinct splits on other features, trees) per group."""
    groups = []
    for splits in sorted(trees, key=len, reverse=True):
        required_splits = {split for split in splits if split[0] != feature}
        group = next(
            (
                group
                for group in groups
                if len(required_splits.union(group[0])) <= _MAX_SPLITS_PER_GROUP
            ),
            None,
        )
        if group is None:
            groups.append(group := ([], []))
        shared_splits, group_trees = group
        shared_splits += sorted(required_splits.difference(shared_splits))
        group_trees.append(splits)
    return groups


def _pack_bitset(mask: np.ndarray) -> np.ndarray:
    packed = np.packbits(mask, axis=1)
    padded = np.zeros((len(packed), packed.shape[1] + -packed.shape[1] % 8), np.uint8)
    padded[:, : packed.shape[1]] = packed
    return np.ascontiguousarray(padded.view(np.uint64).T)
