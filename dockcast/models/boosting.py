"""Histogram-based gradient boosting with absolute-error loss, with histograms aggregated by Spark over all rows.

Growing trees sequentially takes one Spark job per level of every tree, so training is pipelined instead: each pass
over the data starts a few trees, adds a level to every tree in progress, and computes leaf values for those at full
depth. Every decision uses the residuals of all trees completed so far. Trees grown concurrently choose their splits
from different random halves of the features, which decorrelates them.

Tasks return only row counts, which sum exactly. The fit is therefore independent of row order and of the number of
tasks or cores.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.array_sums import sum_arrays
from dockcast.models.bundles import (
    MAX_ROWS,
    BUNDLE_ARROW_TYPE,
    FeatureBundle,
    pack_bin_rows,
    bundle_features,
    unpack_bin_rows,
    unbundle_features,
)
from dockcast.models.ensemble import (
    Ensemble,
    Split,
    Tree,
    binned,
    to_feature_matrix,
    assign_leaves,
)
from dockcast.models.feature_grid import TiledGrid
from dockcast.models.tiles import (
    CELLS_AT_ONCE,
    HOURS,
    STATIONS,
    BitsetCounter,
    Tile,
    count_by_bin,
)
from dockcast.sources.scratch import materialize

# Approximate sample size. The sample determines only the bin borders, initial prediction and partition bounds.
SAMPLE_ROWS = 50_000
FEATURE_SHARE = 0.5

# Tasks must be large enough to amortize their scheduling overhead.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000
# Residuals are checkpointed after this many trees; between checkpoints, each pass reapplies the newer trees.
_TREES_PER_STORE = 100
# Smaller tiles, such as those of small cities, are faster to merge and count row by row.
_MIN_CELLS_COUNTED_AS_TILE = 2**15
# Leaf medians are estimated from residual buckets that are narrow near zero and grow by about 13% per bucket.
_FINEST_RESIDUAL = 0.02
_STEPS_PER_E = 8
_LAST_STEP = 127
_RESIDUAL_SCALE = _FINEST_RESIDUAL * np.sinh(
    np.arange(-_LAST_STEP, _LAST_STEP + 1) / _STEPS_PER_E
)
# A residual within this tolerance counts as an exact prediction; any change to its leaf value increases its error.
_HIT_TOLERANCE = 0.01
_WEIGHT_OF_PLAIN_GAIN = 0.1
# Residual updates are rounded to multiples of this. Below 8,192 they sum exactly, however the trees are grouped.
_RESIDUAL_UNIT = 2.0**-40
_BLOCKS = pa.schema(
    {
        "bundles": pa.list_(BUNDLE_ARROW_TYPE),
        "residuals": pa.binary(),
        "shape": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters.

    The value of a leaf with n rows is ``learning_rate * n / (n + leaf_penalty)`` times their median residual.
    Fitting takes ``n_trees / trees_per_pass + depth`` passes over the data. Fewer trees are started per pass if their
    learning rates would sum to more than 1.
    """

    n_trees: int = 500
    depth: int = 6
    learning_rate: float = 0.05
    leaf_penalty: float = 10
    n_bins: int = 64
    seed: int = 42
    trees_per_pass: int = 10

    def __post_init__(self):
        if min(self.n_trees, self.trees_per_pass) < 1 or not (
            1 <= self.depth <= 10 and 3 <= self.n_bins <= 256
        ):
            raise ValueError(
                "Trees need a count of at least 1, a depth from 1 to 10, and from 3 to 256 bins"
            )
        if not (0 < self.learning_rate <= 1 and self.leaf_penalty > 0):
            raise ValueError(
                "The learning rate lies in (0, 1], and the leaf penalty is positive"
            )


def boost(
    examples: DataFrame,
    n_rows: int,
    settings: TreeSettings,
    feature_groups: Sequence[list[int]] = (),
) -> Ensemble:
    """Fit an ensemble to rows of ``features`` (an array), ``label``, ``place`` and ``draw``.

    ``draw`` is a reproducible uniform random number in (0, 1], used for sampling. ``place`` is the sort key, and
    ``feature_groups`` lists the indices of features whose values repeat together in adjacent rows. These last two
    affect only performance.
    """
    sample = _collect_sample(examples, n_rows)
    borders, constant = _compute_borders_and_median(sample, settings.n_bins)
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        math.ceil(n_rows / _MIN_ROWS_PER_TASK),
        n_cores * math.ceil(n_rows / _MAX_ROWS_PER_TASK / n_cores),
    )
    partition_bounds = np.quantile(
        sample["place"], np.arange(1, n_tasks) / n_tasks, method="lower"
    )
    blocks = _build_initial_blocks(
        _bin_and_sort(examples, borders, partition_bounds), feature_groups, constant
    )
    return _grow_ensemble(blocks, borders, constant, settings)


def boost_tiles(
    examples: DataFrame,
    grid: TiledGrid,
    columns: Sequence[str],
    settings: TreeSettings,
    feature_groups: Sequence[list[int]],
) -> Ensemble:
    """Fit the same ensemble as ``boost`` to the ``columns`` of a full grid, computing histograms per tile.

    ``examples`` only needs to contain the sampled rows.
    """
    borders, constant = _compute_borders_and_median(
        _collect_sample(examples, grid.n_rows), settings.n_bins
    )
    layout = grid.layout
    min_cells = _MIN_CELLS_COUNTED_AS_TILE

    def merge_small_tiles(tiles: Sequence[tuple[Tile, np.ndarray]]) -> pa.RecordBatch:
        bins = np.hstack([tile.as_rows() for tile, _ in tiles])
        return _serialize_block(
            bundle_features(bins, feature_groups),
            np.concatenate([labels for _, labels in tiles]) - constant,
        )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small_tiles, n_buffered_rows = [], 0
        for tile, labels in layout.binned(batches, columns, borders):
            if tile.size >= min_cells:
                yield _serialize_block(
                    tile.bundles, (labels - constant).reshape(tile.shape)
                )
                continue
            if small_tiles and n_buffered_rows + tile.size > MAX_ROWS:
                yield merge_small_tiles(small_tiles)
                small_tiles, n_buffered_rows = [], 0
            small_tiles.append((tile, labels))
            n_buffered_rows += tile.size
        if small_tiles:
            yield merge_small_tiles(small_tiles)

    return _grow_ensemble(
        materialize(grid.tiles.mapInArrow(build_blocks, from_arrow_schema(_BLOCKS))),
        borders,
        constant,
        settings,
    )


def is_sampled(draw: Column, n_rows: int) -> Column:
    """Return whether a row is in the sample used to compute the bin borders and the initial prediction."""
    return draw <= SAMPLE_ROWS / n_rows


def _collect_sample(examples: DataFrame, n_rows: int) -> pa.Table:
    return examples.where(is_sampled(col("draw"), n_rows)).drop("draw").toArrow()


def _grow_ensemble(
    blocks: DataFrame,
    borders: list[list[float]],
    constant: float,
    settings: TreeSettings,
) -> Ensemble:
    rng = np.random.default_rng(settings.seed % 2**64)

    def build_query(splits: Sequence[Split]) -> "_SplitQuestion | _LeafQuestion":
        if len(splits) == settings.depth:
            return _LeafValueQuery(splits)
        features = rng.choice(
            len(borders), math.ceil(FEATURE_SHARE * len(borders)), replace=False
        ).tolist()
        return _SplitQuestion(
            splits, {feature: len(borders[feature]) + 2 for feature in features}
        )

    trees_per_pass = min(
        settings.trees_per_pass, math.floor(1 / settings.learning_rate)
    )
    trees, partial_trees, n_checkpointed = [], [], 0
    while len(trees) < settings.n_trees:
        if len(trees) - n_checkpointed >= _TREES_PER_STORE:
            blocks = _update_residuals(blocks, trees[n_checkpointed:])
            n_checkpointed = len(trees)
        partial_trees += [()] * min(
            trees_per_pass, settings.n_trees - len(trees) - len(partial_trees)
        )
        queries = list(map(build_query, partial_trees))
        partial_trees = []
        for query, counts in zip(
            queries,
            _compute_histograms(blocks, trees[n_checkpointed:], queries),
            strict=True,
        ):
            if isinstance(query, _LeafValueQuery):
                trees.append(
                    Tree(
                        query.splits,
                        settings.learning_rate
                        * query.medians(counts, settings.leaf_penalty),
                    )
                )
            else:
                partial_trees.append(
                    (*query.splits, query.best_split(counts, settings.leaf_penalty))
                )
    return Ensemble(borders, constant, trees)


class _Block:
    """A block of contiguous binned rows and their residuals."""

    def __init__(self, bundles: Sequence[FeatureBundle], residuals: np.ndarray):
        self.bundles = bundles
        self.shape = residuals.shape
        self.residuals = residuals.flatten()

    @cached_property
    def bins(self) -> np.ndarray:
        return unbundle_features(self.bundles)

    def subtract(self, trees: Sequence[Tree]) -> None:
        for tree in trees:
            self.residuals -= tree.values(self.bins)

    def leaves(self, splits: Sequence[Split]) -> np.ndarray:
        return assign_leaves(splits, self.bins)

    @cached_property
    def sides(self) -> np.ndarray:
        """The encoded sign of each residual: 0 if overpredicted, 1 if within tolerance, and 2 if underpredicted."""
        return (self.residuals >= -_HIT_TOLERANCE).astype(np.uint8) + (
            self.residuals > _HIT_TOLERANCE
        )

    @cached_property
    def scale_steps(self) -> np.ndarray:
        buckets = (
            np.rint(np.arcsinh(chunk / _FINEST_RESIDUAL) * _STEPS_PER_E)
            for chunk in _split_into_chunks(self.residuals)
        )
        return np.concatenate(
            [
                (chunk.clip(-_LAST_STEP, _LAST_STEP) + _LAST_STEP).astype(np.uint8)
                for chunk in buckets
            ]
        )

    def groups(
        self, splits: Sequence[Split], categories: np.ndarray, n_categories: int
    ) -> np.ndarray:
        """Encode each row's leaf index and category as a single group id."""
        min_dtype = np.min_scalar_type(n_categories * 2 ** len(splits))
        group_ids = np.multiply(self.leaves(splits), n_categories, dtype=min_dtype)
        group_ids += categories
        return group_ids

    def count(
        self, queries: Sequence["_SplitQuestion"]
    ) -> Iterator[tuple["_SplitQuestion", FeatureBundle, np.ndarray]]:
        """Yield each query and bundle it uses, with row counts by bin combination, leaf and residual sign."""
        for splits, query_group in _group_by_splits(queries).items():
            group_ids = self.groups(splits, self.sides, 3)
            for bundle in self.bundles:
                if matching_queries := [
                    query for query in query_group if query.asks_about(bundle)
                ]:
                    counts = bundle.count(group_ids, 3 * 2 ** len(splits))
                    yield from ((query, bundle, counts) for query in matching_queries)


class _TileBlock(_Block):
    """A block whose rows are the cells of a tile."""

    def __init__(self, bundles: Sequence[FeatureBundle], residuals: np.ndarray):
        super().__init__(bundles, residuals)
        self._tile = Tile(bundles, self.shape)

    def subtract(self, trees: Sequence[Tree]) -> None:
        for cells, values in self._tile.summed_values(trees):
            self.residuals[cells] -= values

    def leaves(self, splits: Sequence[Split]) -> np.ndarray:
        return self._tile.leaves(splits)

    def count(
        self, queries: Sequence["_SplitQuestion"]
    ) -> Iterator[tuple["_SplitQuestion", FeatureBundle, np.ndarray]]:
        for bundle_index, bundle in enumerate(self.bundles):
            queries_by_splits = _group_by_splits(
                query for query in queries if query.asks_about(bundle)
            )
            if bundle_index in (STATIONS, HOURS):
                split_counts = zip(
                    queries_by_splits,
                    map(
                        BitsetCounter(self._tile, bundle_index, self.sides, 3).count,
                        queries_by_splits,
                    ),
                    strict=True,
                )
            else:
                split_counts = count_by_bin(
                    self._tile, bundle, queries_by_splits, self.sides, 3
                )
            for splits, counts in split_counts:
                yield from (
                    (query, bundle, counts) for query in queries_by_splits[splits]
                )


def _group_by_splits(
    queries: Iterable["_SplitQuestion"],
) -> dict[Sequence[Split], list["_SplitQuestion"]]:
    """Group queries by their splits, so that each group's counts are computed only once."""
    queries_by_splits = {}
    for query in queries:
        queries_by_splits.setdefault(query.splits, []).append(query)
    return queries_by_splits


class _SplitQuestion:
    """Histogram query for choosing a tree's next split. Counts rows by feature bin, leaf and residual sign."""

    def __init__(self, splits: Sequence[Split], n_bins_by_feature: dict[int, int]):
        self.splits = splits
        self.n_bins = n_bins_by_feature
        *offsets, total_bins = itertools.accumulate(self.n_bins.values(), initial=0)
        self.starts = dict(zip(self.n_bins, offsets, strict=True))
        self.shape = (total_bins, 2 ** len(splits), 3)

    def asks_about(self, bundle: FeatureBundle) -> bool:
        return not self.starts.keys().isdisjoint(bundle.features)

    def add(
        self, bundle: FeatureBundle, combination_counts: np.ndarray, counts: np.ndarray
    ) -> None:
        nonempty_groups = np.flatnonzero(combination_counts.max(axis=0))
        nonempty_counts = combination_counts.T[nonempty_groups].T
        group_counts = counts.reshape(len(counts), -1)
        for feature in self.starts.keys() & bundle.features:
            offset = self.starts[feature]
            histogram = bundle.histogram(feature, nonempty_counts)
            group_counts[offset : offset + len(histogram), nonempty_groups] += histogram

    def best_split(self, counts: np.ndarray, penalty: float) -> Split:
        """Return the split that best separates underpredicted rows from overpredicted rows.

        Exact predictions get worse if a leaf value changes in either direction, so their count is subtracted from the
        leaf's imbalance. The unadjusted gain also gets a small weight, for levels where no single split yet produces
        an imbalance that exceeds that count.
        """
        totals = counts.sum(axis=0) // len(self.n_bins)
        feature_index_by_bin = np.repeat(
            np.arange(len(self.n_bins)), list(self.n_bins.values())
        )
        left_counts = (
            counts.cumsum(axis=0) - feature_index_by_bin[:, None, None] * totals
        )
        gains = 0
        for n_over, n_exact, n_under in (
            left_counts.T.astype(float),
            (totals - left_counts).T.astype(float),
        ):
            imbalance = np.abs(n_under - n_over)
            score = (
                _WEIGHT_OF_PLAIN_GAIN * imbalance**2
                + np.maximum(imbalance - n_exact, 0) ** 2
            )
            gains += (score / (n_over + n_exact + n_under + penalty)).sum(axis=0)
        best_bin = int(np.argmax(gains))
        feature_index = feature_index_by_bin[best_bin]
        return list(self.n_bins)[feature_index], best_bin - int(
            np.searchsorted(feature_index_by_bin, feature_index)
        )


class _LeafValueQuery:
    """Histogram query for the leaf values of a full-depth tree. Counts rows by leaf and residual bucket."""

    def __init__(self, splits: Sequence[Split]):
        self.splits = splits
        self.shape = (2 ** len(splits), len(_RESIDUAL_SCALE))

    def count(self, block: _Block, counts: np.ndarray) -> None:
        flat_indices = block.groups(self.splits, block.scale_steps, self.shape[1])
        np.add.at(counts.reshape(-1), flat_indices, 1)

    def medians(self, counts: np.ndarray, penalty: float) -> np.ndarray:
        """Return each leaf's median residual, shrunk toward zero for leaves with few rows."""
        doubled_cumsum = 2 * counts.cumsum(axis=1).T
        n_rows = counts.sum(axis=1)
        median_buckets = np.argmax(doubled_cumsum >= n_rows, axis=0), np.argmax(
            doubled_cumsum > n_rows, axis=0
        )
        return (
            _RESIDUAL_SCALE.take(median_buckets).mean(axis=0)
            * n_rows
            / (n_rows + penalty)
        )


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(CELLS_AT_ONCE, len(values), CELLS_AT_ONCE))


def _compute_borders_and_median(
    sample: pa.Table, n_bins: int
) -> tuple[list[list[float]], float]:
    features = sample["features"].combine_chunks()
    probabilities = np.arange(n_bins - 2) / (n_bins - 2)
    finite_values = (
        values[np.isfinite(values)]
        for values in to_feature_matrix(features, len(features[0]))
    )
    quantiles = (
        np.quantile(values, probabilities, method="lower") if len(values) else []
        for values in finite_values
    )
    return [np.unique(borders).tolist() for borders in quantiles], float(
        np.median(sample["label"])
    )


def _bin_and_sort(
    examples: DataFrame, borders: list[list[float]], partition_bounds: np.ndarray
) -> DataFrame:
    """Return ``bins`` and ``label``, range-partitioned and sorted by ``place``.

    Features are binned first, since one byte per feature keeps the shuffle cheap.
    """

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = pack_bin_rows(binned(batch["features"], borders))
            sort_keys = batch["place"].to_numpy()
            partition_ids = np.searchsorted(partition_bounds, sort_keys).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "bins": bins,
                    "label": batch["label"],
                    "place": sort_keys,
                    "task": partition_ids,
                }
            )

    binned_df = examples.drop("draw").mapInArrow(
        bin_batches, "bins binary, label double, place long, task int"
    )
    return (
        binned_df.repartitionById(len(partition_bounds) + 1, "task")
        .sortWithinPartitions("place")
        .select("bins", "label")
    )


def _build_initial_blocks(
    binned_df: DataFrame, feature_groups: Sequence[list[int]], constant: float
) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, MAX_ROWS):
            bins = unpack_bin_rows(block["bins"].combine_chunks())
            yield _serialize_block(
                bundle_features(bins, feature_groups),
                block["label"].to_numpy() - constant,
            )

    return materialize(binned_df.mapInArrow(build_blocks, from_arrow_schema(_BLOCKS)))


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows; the last may be shorter."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= n_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, n_rows)
            buffer = table.slice(n_rows).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _update_residuals(blocks: DataFrame, unapplied_trees: Sequence[Tree]) -> DataFrame:
    def update_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _unpacked(batches, unapplied_trees):
            yield _serialize_block(block.bundles, block.residuals.reshape(block.shape))

    return materialize(blocks.mapInArrow(update_blocks, from_arrow_schema(_BLOCKS)))


def _serialize_block(
    bundles: Iterable[FeatureBundle], residuals: np.ndarray
) -> pa.RecordBatch:
    """Serialize a block as a single-row batch. For a tile, ``residuals`` is a 2-D array."""
    columns = (
        [bundle.stored() for bundle in bundles],
        residuals.tobytes(),
        list(residuals.shape),
    )
    return pa.record_batch([[column] for column in columns], schema=_BLOCKS)


def _unpacked(
    batches: Iterable[pa.RecordBatch], unapplied_trees: Sequence[Tree]
) -> Iterator[_Block]:
    quantized_trees = [
        Tree(tree.splits, np.rint(tree.leaf_values / _RESIDUAL_UNIT) * _RESIDUAL_UNIT)
        for tree in unapplied_trees
    ]
    for batch in batches:
        for bundles, residual_bytes, shape in zip(
            batch["bundles"], batch["residuals"], batch["shape"], strict=True
        ):
            residuals = np.frombuffer(residual_bytes.as_buffer()).reshape(shape.as_py())
            block = (_TileBlock if residuals.ndim == 2 else _Block)(
                list(map(FeatureBundle.from_stored, bundles)), residuals
            )
            block.subtract(quantized_trees)
            yield block


def _compute_histograms(
    blocks: DataFrame, unapplied_trees: Sequence[Tree], queries: Sequence
) -> list[np.ndarray]:
    """Compute the histogram for every query in a single pass over all rows."""
    end_offsets = list(
        itertools.accumulate(math.prod(query.shape) for query in queries)
    )

    def split_by_query(counts: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(query.shape)
            for part, query in zip(
                np.split(counts, end_offsets[:-1]), queries, strict=True
            )
        ]

    def count_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        histograms = split_by_query(counts := np.zeros(end_offsets[-1], np.int64))
        histogram_by_query = dict(zip(queries, histograms, strict=True))
        split_queries = [
            query for query in queries if isinstance(query, _SplitQuestion)
        ]
        leaf_queries = [
            query for query in queries if isinstance(query, _LeafValueQuery)
        ]
        for block in _unpacked(batches, unapplied_trees):
            for query in leaf_queries:
                query.count(block, histogram_by_query[query])
            for query, bundle, combination_counts in block.count(split_queries):
                query.add(bundle, combination_counts, histogram_by_query[query])
        yield counts

    return split_by_query(sum_arrays(blocks, count_blocks, end_offsets[-1], np.int64))
