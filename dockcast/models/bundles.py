"""Feature bundling: compute histograms for several features at once when many rows share the same bin combination.

A station's site features repeat for every hour, and an hour's weather repeats for every station. Such features are
dictionary-encoded as a *bundle*: the distinct bin combinations, plus each row's combination index. Counting rows by
combination once then gives the exact histogram of every feature in the bundle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BUNDLE_ARROW_TYPE = pa.struct(
    {
        "features": pa.list_(pa.int32()),
        "combinations": pa.binary(),
        "codes": pa.binary(),
    }
)
# Below this many rows per combination, counting each feature separately is faster.
_MIN_ROWS_PER_COMBINATION = 32
# Up to this many rows, combination indices fit in 16 bits and all counts are exact in float32.
MAX_ROWS = 2**18


@dataclass(frozen=True, eq=False)
class FeatureBundle:
    """Dictionary-encoded bins for a group of features. The bins of ``features[i]`` are ``combinations[i][codes]``."""

    features: list[int]
    combinations: np.ndarray
    codes: np.ndarray

    @classmethod
    def alone(cls, feature: int, bins: np.ndarray) -> Self:
        """Create a single-feature bundle whose codes are the feature's bins."""
        return cls(
            [feature],
            np.arange(int(bins.max()) + 1, dtype=np.uint8)[None],
            bins.astype(np.uint16),
        )

    @classmethod
    def from_stored(cls, serialized: pa.StructScalar) -> Self:
        features = serialized["features"].as_py()
        combinations = np.frombuffer(serialized["combinations"].as_buffer(), np.uint8)
        combinations = combinations.reshape(len(features), -1 if features else 0)
        return cls(
            features,
            combinations,
            np.frombuffer(serialized["codes"].as_buffer(), np.uint16),
        )

    def stored(self) -> dict:
        return {
            "features": self.features,
            "combinations": self.combinations.tobytes(),
            "codes": self.codes.tobytes(),
        }

    def count(self, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        """Count rows by bin combination and group."""
        counts = np.zeros(self.combinations.shape[1] * n_groups, np.int32)
        flat_indices = np.multiply(
            self.codes, n_groups, dtype=np.uint16 if len(counts) < 2**16 else np.uint32
        )
        flat_indices += group_ids
        np.add.at(counts, flat_indices, np.int32(1))
        return counts.astype(np.float32).reshape(-1, n_groups)

    def histogram(self, feature: int, counts: np.ndarray) -> np.ndarray:
        """Aggregate the output of ``count`` by the feature's bin (up to the highest observed bin) and group."""
        return (self._members[feature] @ counts).astype(np.int64)

    @cached_property
    def _members(self) -> dict[int, np.ndarray]:
        """A one-hot matrix per feature that maps each combination (columns) to its bin (rows)."""
        return {
            feature: (
                np.arange(int(bins.max()) + 1, dtype=np.uint8)[:, None] == bins
            ).astype(np.float32)
            for feature, bins in zip(self.features, self.combinations, strict=True)
        }


def bundle_features(
    bins: np.ndarray, feature_groups: Sequence[list[int]]
) -> Iterator[FeatureBundle]:
    """Yield a bundle for each feature group with low enough cardinality, and one for each remaining feature."""
    unbundled_features = set(range(len(bins)))
    for feature_group in filter(None, feature_groups):
        encoded = pack_bin_rows(bins[feature_group]).dictionary_encode()
        if len(encoded.dictionary) * _MIN_ROWS_PER_COMBINATION <= len(encoded):
            unbundled_features -= set(feature_group)
            yield FeatureBundle(
                feature_group,
                unpack_bin_rows(encoded.dictionary),
                encoded.indices.to_numpy().astype(np.uint16),
            )
    for feature in sorted(unbundled_features):
        yield FeatureBundle.alone(feature, bins[feature])


def pack_bin_rows(bins: np.ndarray) -> pa.BinaryArray:
    """Pack each example's bins into a single binary value."""
    buffer = pa.py_buffer(np.ascontiguousarray(bins.T))
    return pa.Array.from_buffers(
        pa.binary(len(bins)), bins.shape[1], [None, buffer]
    ).cast(pa.binary())


def unpack_bin_rows(rows: pa.BinaryArray) -> np.ndarray:
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(rows)], rows), pa.scalar(b"", rows.type)
    )[0]
    return np.frombuffer(concatenated.as_buffer(), np.uint8).reshape(len(rows), -1).T


def unbundle_features(bundles: Sequence[FeatureBundle]) -> np.ndarray:
    """Decode bundles back into a bin matrix of shape ``(n_features, n_examples)``."""
    bins = np.empty(
        (sum(len(bundle.features) for bundle in bundles), len(bundles[0].codes)),
        np.uint8,
    )
    for bundle in bundles:
        codes = bundle.codes.astype(np.intp)
        for feature, combinations in zip(
            bundle.features, bundle.combinations, strict=True
        ):
            bins[feature] = combinations.take(codes)
    return bins
