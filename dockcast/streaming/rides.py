"""Tables maintained incrementally from a stream of rides."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from dockcast.frames import join_large, union_all
from dockcast.functions.times import add_hours, epoch_day
from dockcast.operators.attributes import first_known, prepare_ordered_rides
from dockcast.operators.demand import aggregate_demand
from dockcast.operators.grids import (
    observed_grid,
    build_span_grid,
    build_zero_filled_panel,
)
from dockcast.operators.keys import get_keyed_rides, get_invalid_time_rides
from dockcast.schema import (
    HOUR_START_COLUMN,
    SITE_COLUMNS,
    STATION_KEYS,
    STATION_HOUR_KEYS,
)
from dockcast.sources.scratch import materialize, scratch_path
from dockcast.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamJob,
    StreamOptions,
    start_quarantine_stream,
    start_upsert_stream,
)


def aggregate_streaming_demand(rides: DataFrame) -> DataFrame:
    """Aggregate a stream of rides into demand counts, deduplicating by ``ride_seq``.

    A streaming ``dropDuplicates`` shuffles all duplicates of a ride to one task. To limit skew, each Arrow
    batch is deduplicated before that shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["ride_seq"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    keyed_df = get_keyed_rides(rides).select("ride_seq", *STATION_HOUR_KEYS)
    return aggregate_demand(
        keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema).dropDuplicates(
            ["ride_seq"]
        )
    )


def start_demand_counts(
    rides: DataFrame, output: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamJob:
    """Maintain the ``demand`` table, and quarantine rides without a valid time."""
    store = options.tables(rides.sparkSession, output, demand=STATION_HOUR_KEYS)
    job = start_upsert_stream(
        aggregate_streaming_demand(rides),
        store,
        lambda counts_df: {"demand": counts_df},
        options,
    )
    return StreamJob(
        store,
        [
            *job.queries,
            start_quarantine_stream(get_invalid_time_rides(rides), output, options),
        ],
    )


def start_station_registry(
    rides: DataFrame, output: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamJob:
    """Maintain the ``stations`` table: active span, ride count and first non-null site values by ``ride_seq``."""
    stations_df = (
        prepare_ordered_rides(get_keyed_rides(rides))
        .groupBy(STATION_KEYS)
        .agg(
            F.min(HOUR_START_COLUMN).alias("first_active_hour"),
            F.max(HOUR_START_COLUMN).alias("last_active_hour"),
            count("*").alias("n_rides"),
            *map(first_known, SITE_COLUMNS),
        )
    )
    store = options.tables(rides.sparkSession, output, stations=STATION_KEYS)
    return start_upsert_stream(
        stations_df, store, lambda batch_df: {"stations": batch_df}, options
    )


def start_zero_filled_panel(
    rides: DataFrame, output: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamJob:
    """Maintain the ``panel`` table: each station's zero-filled hourly demand from its first to its last ride.

    The ``spans`` table tracks the time range of each series. A micro-batch writes only the changed counts,
    plus zeros for the hours it adds at either end of a series.
    """
    store = options.tables(
        rides.sparkSession, output, panel=STATION_HOUR_KEYS, spans=STATION_KEYS
    )

    def build_updates(counts_df: DataFrame) -> dict[str, DataFrame]:
        batch_spans_df = counts_df.groupBy(STATION_KEYS).agg(
            F.min(HOUR_START_COLUMN).alias("first"),
            F.max(HOUR_START_COLUMN).alias("last"),
        )
        stored_spans_df = (
            store.read("spans") if store.exists() else batch_spans_df.limit(0)
        )
        # Only a plan's first reference to the batch hits the cache; each further one would recompute the stream's
        # state update. Materialise the spans and grid so that every plan references the counts only once.
        spans_df = materialize(
            _extend_station_spans(batch_spans_df, stored_spans_df),
            path=scratch_path(store.spark, "spans"),
        )
        grid_df = materialize(
            _build_changed_hours_grid(counts_df, spans_df),
            path=scratch_path(store.spark, "grid"),
        )
        return {
            "panel": build_zero_filled_panel(grid_df, counts_df),
            "spans": spans_df.select(*STATION_KEYS, "first", "last"),
        }

    return start_upsert_stream(
        aggregate_demand(get_keyed_rides(rides)), store, build_updates, options
    )


def _extend_station_spans(
    batch_spans_df: DataFrame, stored_spans_df: DataFrame
) -> DataFrame:
    """Return the updated span of each station in the batch. Hours up to ``head_end`` and from ``tail_start`` are new."""
    previous_spans_df = stored_spans_df.withColumnsRenamed(
        {"first": "stored_first", "last": "stored_last"}
    )
    return join_large(batch_spans_df, previous_spans_df, STATION_KEYS, "left").select(
        *STATION_KEYS,
        least("first", "stored_first").alias("first"),
        greatest("last", "stored_last").alias("last"),
        coalesce(add_hours(col("stored_first"), -1), "last").alias("head_end"),
        add_hours(col("stored_last"), 1).alias("tail_start"),
    )


def _build_changed_hours_grid(counts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Build the grid of hours that a batch adds to each series, plus existing hours whose count it increases.

    Counts after the last day of the stored series fall within the added hours, so they need not be grouped again.
    """
    [(last_day,)] = spans_df.agg(F.max(epoch_day(col("tail_start")))).collect()
    updated_grid_df = observed_grid(
        counts_df.filter(epoch_day(col(HOUR_START_COLUMN)) <= last_day)
    )
    return union_all(
        [
            build_span_grid(spans_df, "first", "head_end"),
            build_span_grid(spans_df, "tail_start", "last"),
            updated_grid_df,
        ]
    )
