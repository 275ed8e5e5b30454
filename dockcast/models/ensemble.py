"""An ensemble of symmetric (oblivious) regression trees that scores batches of feature rows on executors.

All nodes at the same depth of a symmetric tree share one split, so a row's leaf index is its split outcomes read as
a binary number. Features are binned first, with bin 0 reserved for missing values.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# (feature index, highest bin that goes to the left child)
Split = tuple[int, int]


@dataclass(frozen=True)
class Tree:
    splits: Sequence[Split]
    leaf_values: np.ndarray

    def values(self, bins: np.ndarray) -> np.ndarray:
        return self.leaf_values.take(assign_leaves(self.splits, bins))


@dataclass(frozen=True)
class Ensemble:
    """An intercept plus additive trees. ``borders`` holds each feature's upper bin edges, excluding the last bin's."""

    borders: Sequence[Sequence[float]]
    constant: float
    trees: Sequence[Tree]

    def staged_predictions(self, features: pa.Array) -> Iterator[np.ndarray]:
        """Yield the cumulative predictions after each tree. The same array is updated in place."""
        return self._stages(binned(features, self.borders))

    def predict(self, features: pa.Array) -> np.ndarray:
        return self._predict_bins(binned(features, self.borders))

    def predict_swapped(self, features: pa.Array, replacements: pa.Array) -> np.ndarray:
        """Return one row per sample: its original prediction, then its prediction with each feature replaced in turn."""
        bins = binned(features, self.borders)
        replacement_bins = binned(replacements, self.borders)
        predictions = [self._predict_bins(bins)]
        for feature, replacement in enumerate(replacement_bins):
            swapped = bins.copy()
            swapped[feature] = replacement
            predictions.append(self._predict_bins(swapped))
        return np.column_stack(predictions)

    def _predict_bins(self, bins: np.ndarray) -> np.ndarray:
        *_, predictions = self._stages(bins)
        return predictions

    def _stages(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        predictions = np.full(bins.shape[1], self.constant)
        for tree in self.trees:
            predictions += tree.values(bins)
            yield predictions


def to_feature_matrix(features: pa.Array, n_features: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix of shape (n_features, n_samples). Nulls become NaN."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T


def binned(features: pa.Array, borders: Sequence[Sequence[float]]) -> np.ndarray:
    """Return the bin indices as a matrix of shape (n_features, n_samples)."""
    columns = zip(to_feature_matrix(features, len(borders)), borders, strict=True)
    return np.array([assign_bins(values, bin_edges) for values, bin_edges in columns])


def assign_bins(values: np.ndarray, borders: Sequence[float]) -> np.ndarray:
    """Bin the values of a single feature. Non-finite values are treated as missing."""
    return (np.searchsorted(borders, values).astype(np.uint8) + 1) * np.isfinite(values)


def assign_leaves(splits: Sequence[Split], bins: np.ndarray) -> np.ndarray:
    """Return each sample's leaf index, using the smallest dtype that fits."""
    leaves = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(splits) - 1))
    for feature, last_left_bin in splits:
        leaves += leaves
        leaves += (bins[feature] > last_left_bin).view(np.uint8)
    return leaves
