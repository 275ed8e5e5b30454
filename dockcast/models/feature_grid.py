"""Normalised storage for the training grid's features, without duplicating station-level or hour-level values.

The grid is the cross join of each city's stations and hours, so site attributes are stored once per station and
weather once per hour. When the baseline is stored as a weekly profile per station, demand is the only per-cell value.
Cells with no rides then don't need to be written or shuffled, because each tile zero-fills its missing cells.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.frames import available_columns, alias_columns, union_all
from dockcast.models.ensemble import assign_bins
from dockcast.models.tiles import CELLS, HOURS, STATIONS, Tile
from dockcast.operators.features import BASELINE_FEATURE
from dockcast.operators.grids import join_station_attributes
from dockcast.operators.numbering import with_running_offset
from dockcast.schema import CITY_HOUR_KEYS, HOUR_START_COLUMN, STATION_HOUR_KEYS
from dockcast.session import run_concurrently
from dockcast.sources.scratch import (
    broadcast_stored_if_small,
    materialize,
    materialize_and_measure,
)

# Stations and hours are hash-partitioned into tiles, so these limits only hold on average.
MAX_TILE_CELLS, MAX_SPAN_HOURS = 2**20, 2**11
MIN_TASK_CELLS, MAX_TASK_CELLS = 2**16, 2**22
# Shorter spans are sized as if they had this many hours, which caps the number of stations per tile.
_MIN_SPAN_HOURS = 2**8
# Each span adds a tile, and counting that tile's hours costs as much as this many extra stations.
_SPAN_COST_IN_STATIONS = 2**8
_KEYS = {STATIONS: "station_key", HOURS: HOUR_START_COLUMN}
_N_PARTS = 3
# Column names for a station's array of baselines per weekly slot, and for an hour's index into that array.
PROFILE, SLOT = "profile", "slot"
_TILES = pa.schema(
    {"n_stations": pa.int32(), "n_hours": pa.int32(), "values": pa.binary()}
)

# Returns the feature rows that match a predicate on city, station and hour.
RowSelector = Callable[[Column], DataFrame]


@dataclass(frozen=True)
class TileLayout:
    """The names of a serialised tile's per-station, per-hour and per-cell columns.

    If ``n_slots`` is nonzero, each station's values are followed by a profile of that length, which supplies the
    baseline feature.
    """

    names: Sequence[list[str]]
    n_slots: int

    def binned(
        self,
        batches: Iterable[pa.RecordBatch],
        columns: Sequence[str],
        borders: Sequence[Sequence[float]],
    ) -> Iterator[tuple[Tile, np.ndarray]]:
        """Deserialise tiles one at a time, yielding the binned ``columns`` and each cell's demand."""
        for batch in batches:
            for n_stations, n_hours, compressed in zip(
                *batch.select(_TILES.names).columns, strict=True
            ):
                shape = n_stations.as_py(), n_hours.as_py()
                parts = self._unpacked(compressed.as_buffer(), shape)
                bins = [
                    {
                        i: assign_bins(part[name], borders[i])
                        for i, name in enumerate(columns)
                        if name in part
                    }
                    for part in parts
                ]
                if self.n_slots and BASELINE_FEATURE in columns:
                    baseline_index = columns.index(BASELINE_FEATURE)
                    profile_bins = assign_bins(
                        parts[STATIONS][PROFILE], borders[baseline_index]
                    )
                    bins[CELLS][baseline_index] = profile_bins[
                        parts[HOURS][SLOT].astype(np.intp)
                    ].T.ravel()
                yield Tile.of_bins(bins, shape), parts[CELLS]["demand"]

    def _unpacked(
        self, compressed: pa.Buffer, shape: tuple[int, int]
    ) -> list[dict[str, np.ndarray]]:
        lengths = np.array([*shape, math.prod(shape)])
        ends = (
            np.cumsum(lengths * list(map(len, self.names)))
            + self.n_slots * shape[STATIONS]
        )
        values = np.frombuffer(
            pa.decompress(compressed, 8 * int(ends[-1]), "zstd", asbytes=True)
        )
        matrices = [
            part.reshape(-1, length)
            for part, length in zip(np.split(values, ends[:-1]), lengths, strict=True)
        ]
        parts = [
            dict(zip(names, matrix, strict=False))
            for names, matrix in zip(self.names, matrices, strict=True)
        ]
        parts[STATIONS][PROFILE] = matrices[STATIONS][len(self.names[STATIONS]) :]
        return parts


@dataclass(frozen=True)
class TiledGrid:
    """A feature grid partitioned into materialised ``tiles`` that can be reused across fits."""

    tiles: DataFrame
    layout: TileLayout
    rows_where: RowSelector
    n_rows: int
    n_zero_rows: int


@dataclass(frozen=True)
class FeatureGrid:
    """Materialised feature tables per station, per city-hour and per *cell* (a station-hour pair within a city)."""

    stations: DataFrame
    hours: DataFrame
    cells: DataFrame

    @cached_property
    def rows(self) -> DataFrame:
        """The denormalised grid: every cell joined with its station and hour features."""
        cells_with_stations = join_station_attributes(self.cells, self.stations)
        return cells_with_stations.join(
            broadcast_stored_if_small(self.hours), CITY_HOUR_KEYS, "left"
        )

    def tiled(self) -> TiledGrid:
        return partition_into_tiles(
            self.stations, self.hours, self.cells, self.rows.where
        )


def partition_into_tiles(
    stations: DataFrame,
    hours: DataFrame,
    cells: DataFrame,
    row_selector: RowSelector,
    n_slots: int = 0,
) -> TiledGrid:
    """Split a grid into size-bounded tiles and balance them across tasks in one shuffle, zero-filling missing cells.

    The spans (hash buckets of hours) of all cities are concatenated into one offset range, which is split into equal
    chunks. A tile is the intersection of a span and a chunk. If ``n_slots`` is nonzero, stations must have a
    ``profile`` array of that length and hours a ``slot`` index into it.
    """
    spark = cells.sparkSession
    tables = (stations, hours, cells)
    jobs = [
        lambda: _compute_city_offsets(stations, hours),
        cells.where(col("demand") != 0).count,
    ]
    (cities, total_length, n_rows), n_nonzero_rows = run_concurrently(spark, jobs)
    n_cores = spark.sparkContext.defaultParallelism
    n_cells = max(n_rows, 1)
    n_tasks = min(
        math.ceil(n_cells / MIN_TASK_CELLS),
        n_cores * math.ceil(n_cells / MAX_TASK_CELLS / n_cores),
    )
    chunks_per_task = math.ceil(total_length / n_tasks / MAX_TILE_CELLS)
    chunk_size = math.ceil(total_length / n_tasks / chunks_per_task)
    names = [table.drop(*STATION_HOUR_KEYS, PROFILE).columns for table in tables]
    tile_rows = union_all(
        _distribute_to_tiles(table, part, names[part], cities, chunk_size)
        for part, table in enumerate(tables)
    )
    tiles = (
        tile_rows.repartitionById(
            n_tasks, expr(f"int(place DIV {_N_PARTS * chunk_size * chunks_per_task})")
        )
        .sortWithinPartitions("place")
        .mapInArrow(
            lambda batches: _assemble_tiles(batches, len(names[CELLS])),
            from_arrow_schema(_TILES),
        )
    )
    return TiledGrid(
        materialize(tiles, "none"),
        TileLayout(names, n_slots),
        row_selector,
        n_rows,
        n_rows - n_nonzero_rows,
    )


def _compute_city_offsets(
    stations: DataFrame, hours: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return each city's span count, span length in cells and start offset, plus the total length and cell count."""
    n_stations = count("station_key")
    n_hours = count(HOUR_START_COLUMN)
    n_spans = ceil(n_hours / MAX_SPAN_HOURS)
    padded_n_stations = n_stations + least(2 * n_stations, lit(_SPAN_COST_IN_STATIONS))
    span_length = padded_n_stations * greatest(
        ceil(n_hours / n_spans), lit(_MIN_SPAN_HOURS)
    )
    aggregations = {
        "n_spans": n_spans,
        "span_length": span_length,
        "n_cells": n_stations * n_hours,
    }
    spans = (
        union_all([stations, hours])
        .groupBy("city_key")
        .agg(*alias_columns(aggregations))
    )
    city_length = expr("n_spans * span_length")
    cities = materialize_and_measure(
        with_running_offset(spans, ["city_key"], "city_start", size=city_length)
    )
    total_length, n_cells = (
        cities.rows.coalesce(1).agg(F.sum(city_length), F.sum("n_cells")).first()
    )
    return cities.for_join(), total_length or 1, n_cells or 0


def _distribute_to_tiles(
    table: DataFrame,
    part: int,
    names: Sequence[str],
    cities: DataFrame,
    chunk_size: int,
) -> DataFrame:
    """Replicate each row's ``values`` to every tile that needs them. ``place`` encodes the tile offset and part."""
    all_spans = "explode(sequence(0, n_spans - 1))"
    hashed_span = f"pmod(xxhash64({HOUR_START_COLUMN}), n_spans)"
    all_chunks = f"explode(sequence(span_start DIV {chunk_size}, (span_start + span_length - 1) DIV {chunk_size}))"
    hashed_chunk = (
        f"(span_start + pmod(xxhash64(station_key), span_length)) DIV {chunk_size}"
    )
    values = array(*(col(name).cast("double") for name in names)).cast("array<double>")
    return (
        table.join(cities, "city_key")
        .withColumn("span", expr(all_spans if part == STATIONS else hashed_span))
        .withColumn("span_start", expr("city_start + span * span_length"))
        .withColumn("cut", expr(all_chunks if part == HOURS else hashed_chunk))
        .select(
            expr(
                f"greatest(span_start, cut * {chunk_size}) * {_N_PARTS} + {part} AS place"
            ),
            *available_columns(table, _KEYS.values()),
            (concat(values, PROFILE) if PROFILE in table.columns else values).alias(
                "values"
            ),
        )
    )


def _assemble_tiles(
    batches: Iterator[pa.RecordBatch], n_cell_values: int
) -> Iterator[pa.RecordBatch]:
    """Serialise each run of station, hour and cell rows into a tile. Cell values are filled in batch by batch."""
    for _, tile_runs in itertools.groupby(_iter_tile_parts(batches), itemgetter(0)):
        keys, values = {}, {}
        for part, part_runs in itertools.groupby(tile_runs, itemgetter(1)):
            part_batches = map(itemgetter(2), part_runs)
            if part == CELLS:
                values[part] = _assemble_cell_values(
                    part_batches, n_cell_values, keys[STATIONS], keys[HOURS]
                )
            else:
                sorted_batch = pa.concat_batches(list(part_batches)).sort_by(
                    _KEYS[part]
                )
                keys[part], values[part] = sorted_batch[_KEYS[part]], _to_value_matrix(
                    sorted_batch
                )
        if STATIONS in values and HOURS in values:
            if CELLS not in values:
                values[CELLS] = _assemble_cell_values(
                    [], n_cell_values, keys[STATIONS], keys[HOURS]
                )
            compressed = pa.compress(
                b"".join(matrix.ravel() for matrix in values.values()),
                "zstd",
                asbytes=True,
            )
            yield pa.record_batch(
                [[len(keys[STATIONS])], [len(keys[HOURS])], [compressed]], schema=_TILES
            )


def _iter_tile_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield (tile offset, part, rows) for each run of rows in a batch that share the same ``place``."""
    for batch in batches:
        sort_keys = batch["place"].to_numpy()
        for start, end in itertools.pairwise(
            [*np.flatnonzero(np.diff(sort_keys, prepend=-1)), len(sort_keys)]
        ):
            yield *divmod(int(sort_keys[start]), _N_PARTS), batch.slice(
                start, end - start
            )


def _assemble_cell_values(
    batches: Iterable[pa.RecordBatch],
    n_values: int,
    stations: pa.Array,
    hours: pa.Array,
) -> np.ndarray:
    cells = np.zeros((n_values, len(stations), len(hours)))
    for batch in batches:
        station_indices = pc.index_in(batch[_KEYS[STATIONS]], stations)
        hour_indices = pc.index_in(batch[_KEYS[HOURS]], hours)
        cells[:, station_indices.to_numpy(), hour_indices.to_numpy()] = (
            _to_value_matrix(batch)
        )
    return cells


def _to_value_matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["values"].flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), len(values) // len(batch)).T
