"""Streaming inference with saved models: serve forecast requests and monitor observed demand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockcast.models.artifacts import load_model
from dockcast.operators.keys import (
    get_valid_time_requests,
    get_invalid_time_requests,
    with_station_keys,
)
from dockcast.schema import STATION_HOUR_KEYS
from dockcast.streaming.rides import aggregate_streaming_demand
from dockcast.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamJob,
    StreamOptions,
    start_upsert_stream,
)


def start_request_forecasts(
    requests: DataFrame,
    artifact: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamJob:
    """Upsert each request's forecast into ``answers``, routing requests without a valid time to ``quarantine``.

    Both tables are keyed by request ID, so the upsert deduplicates repeated requests and the stream is stateless.
    """
    model = load_model(requests.sparkSession, artifact)
    store = options.tables(
        requests.sparkSession, output, answers=["id"], quarantine=["id"]
    )

    def build_updates(batch_df: DataFrame) -> dict[str, DataFrame]:
        valid_df = with_station_keys(
            get_valid_time_requests(batch_df).dropDuplicates(["id"])
        )
        return {
            "answers": model.transform(valid_df).select(
                "id", *STATION_HOUR_KEYS, "prediction"
            ),
            "quarantine": get_invalid_time_requests(batch_df).dropDuplicates(["id"]),
        }

    return start_upsert_stream(
        requests, store, build_updates, options, output_mode="append"
    )


def start_forecast_monitor(
    rides: DataFrame,
    artifact: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    min_rides: int = 5,
    excess_factor: float = 2.0,
) -> StreamJob:
    """Maintain the ``alerts`` table of station-hours whose demand exceeds ``excess_factor`` times the forecast.

    Only station-hours with at least ``min_rides`` qualify. Counts only increase, so alerts are updated but never deleted.
    """
    model = load_model(rides.sparkSession, artifact)
    store = options.tables(rides.sparkSession, output, alerts=STATION_HOUR_KEYS)
    observed = col("observed")

    def build_updates(batch_df: DataFrame) -> dict[str, DataFrame]:
        alerts_df = model.transform(batch_df).filter(
            observed > excess_factor * col("prediction")
        )
        return {"alerts": alerts_df.select(*STATION_HOUR_KEYS, observed, "prediction")}

    counts_df = aggregate_streaming_demand(rides).withColumnRenamed(
        "demand", "observed"
    )
    return start_upsert_stream(
        counts_df.filter(observed >= min_rides), store, build_updates, options
    )
