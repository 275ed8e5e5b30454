from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from dockcast.models import boosting, trees
from dockcast.models.boosting import TreeSettings
from dockcast.models.bundles import (
    BUNDLE_ARROW_TYPE,
    FeatureBundle,
    pack_bin_rows,
    bundle_features,
    unpack_bin_rows,
    unbundle_features,
)
from dockcast.models.ensemble import assign_leaves
from dockcast.models.trees import BoostedTrees
from tests.planted import SMALL_TREE_SETTINGS
from tests.support import rows

N_STATIONS, N_HOURS = 40, 700


@pytest.fixture
def bins() -> np.ndarray:
    """Return bin indices for three station-level, three hour-level and two row-level features."""
    rng = np.random.default_rng(0)
    station_bins, hour_bins, row_bins = (
        rng.integers(256, size=shape, dtype=np.uint8)
        for shape in ((3, N_STATIONS), (3, N_HOURS), (2, N_STATIONS * N_HOURS))
    )
    return np.vstack(
        [station_bins.repeat(N_HOURS, axis=1), np.tile(hour_bins, N_STATIONS), row_bins]
    )


def test_bundling_is_lossless_and_only_groups_features_with_repeated_combinations(bins):
    serialized = pa.array(
        [
            bundle.stored()
            for bundle in bundle_features(bins, [[0, 1, 2], [3, 4, 5], [6, 7], []])
        ],
        BUNDLE_ARROW_TYPE,
    )
    bundles = list(map(FeatureBundle.from_stored, serialized))
    assert [bundle.features for bundle in bundles] == [[0, 1, 2], [3, 4, 5], [6], [7]]
    np.testing.assert_array_equal(unbundle_features(bundles), bins)
    np.testing.assert_array_equal(
        unpack_bin_rows(pack_bin_rows(bins)[5:9]), bins[:, 5:9]
    )


@pytest.mark.parametrize("n_groups", [3, 96, 1536])
def test_bundle_counts_yield_exact_per_feature_histograms(bins, n_groups):
    groups = np.random.default_rng(1).integers(
        n_groups, size=bins.shape[1], dtype=np.uint16
    )
    for bundle in bundle_features(bins, [[0, 1, 2], [3, 4, 5]]):
        counts = bundle.count(groups, n_groups)
        for feature in bundle.features:
            expected = np.zeros((int(bins[feature].max()) + 1, n_groups), int)
            np.add.at(expected, (bins[feature], groups), 1)
            np.testing.assert_array_equal(bundle.histogram(feature, counts), expected)


@pytest.mark.parametrize("depth", [0, 6, 8, 9, 10])
def test_leaf_indices_do_not_overflow(bins, depth):
    splits = [(level % len(bins), 60 + level) for level in range(depth)]
    expected = sum(
        2**level * (bins[feature] > threshold)
        for level, (feature, threshold) in enumerate(reversed(splits))
    )
    np.testing.assert_array_equal(assign_leaves(splits, bins), expected)


@pytest.mark.parametrize(
    "settings",
    [
        replace(SMALL_TREE_SETTINGS, n_trees=8),
        TreeSettings(n_trees=1, depth=10, n_bins=256),
    ],
)
def test_fit_is_independent_of_bundling_block_size_and_task_count(
    spark, monkeypatch, settings
):
    training_df = spark.range(6000, numPartitions=2).selectExpr(
        "'Vorn' AS city_key",
        "string(id % 60) AS station_key",
        "TIMESTAMP_NTZ '2025-02-27 00:00:00' + make_dt_interval(0, int(id DIV 60)) AS target_hour_start",
        "nullif(id DIV 60 % 7, 3) AS rain",
        "sin(id DIV 60) AS snowfall",
        "cos(id % 60) AS start_lat",
        "id % 60 AS start_lng",
        "sin(id * id) AS stat_baseline_pred",
        "int(3 + snowfall + start_lat + stat_baseline_pred) AS demand",
    )

    def fit_and_predict():
        return rows(
            BoostedTrees.fit(training_df, settings, training_df.columns[3:-1]).predict(
                training_df
            )
        )

    bundled_predictions = fit_and_predict()
    monkeypatch.setattr(trees, "STATION_FEATURES", [])
    monkeypatch.setattr(trees, "HOUR_FEATURES", [])
    monkeypatch.setattr(boosting, "MAX_ROWS", 700)
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 2000)
    assert fit_and_predict() == bundled_predictions
