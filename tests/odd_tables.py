"""Generate a small data directory whose tables are filled with schema-valid edge cases.

All values, including the corrupted ones, are synthetic.
"""

import csv
import datetime
import io
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast import schema
from dockcast.queries.inputs import TABLE_SCHEMAS

# The time range covers a month boundary and New York's daylight saving gap on 9 March.
FIRST_HOUR = datetime.datetime(2025, 2, 19)
DST_GAP_HOUR = datetime.datetime(2025, 3, 9, 2)

CITIES = (
    ["city 1"] * 8
    + ["city 2"] * 4
    + ["CITY 1", "city 1 ", "", 'Île "Vorn",\nEast', "～", "\U0001f6b2", None]
)
STATION_IDS = [
    "7",
    "7.0",
    " 007\t",
    "+7",
    "0.7e1",
    "10",
    "2",
    "-0.0",
    "7.5",
    "7d",
    "",
    " ",
    "a\\b",
    "null",
    None,
]
LONG_IDS = ["90000000000000006", "9.0000000000000007e16", "1000000000000000000.0"]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    0.0,
    0.25,
    1.5,
    -3.0,
    1e-7,
    12345.678,
]
MALFORMED_FIELDS = [
    "",
    "n/a",
    "NaN",
    "12d",
    "1.5",
    "2.0",
    "1e2",
    "3000000000",
    "2025-02-30 08:00:00",
    "2025-13-01",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    rides = _random_rides(rng, range(-20, 400))
    targets = [_random_target(rng, target_id) for target_id in range(-5, 115)]
    tables = {
        "rides": rides,
        "new_rides": _random_ride_events(rng, rides),
        "ride_csv_lines": _random_csv_lines(rng),
        "eval_targets": targets,
        "eval_labels": [
            {**target, "demand": rng.choice([0, 0, 0, 1, 2, 40])} for target in targets
        ],
        "submissions": [
            {"model": name}
            for name in ["cedar", "twin", "Twin", "huge", "gap", "idle", "É, 2", ""]
        ],
        "predictions": _random_predictions(rng, [target["id"] for target in targets]),
        "forecast_requests": _random_requests(rng),
        "probe_runs": _random_probe_runs(rng),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        table = pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    events = [
        {
            "event_id": 1,
            "event_type": row["city"],
            "user_id": rng.choice([None, -1, 2, 10]),
            "ts": row["ended_at"],
        }
        for row in rides
    ]
    pq.write_table(pa.Table.from_pylist(events), output_dir / "events.parquet")


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    offset = datetime.timedelta(
        days=rng.randrange(22), hours=rng.choice([0, 2, 6, 8, 8, 22, 23])
    )
    return rng.choice([FIRST_HOUR + offset] * 9 + [DST_GAP_HOUR])


def _random_record(rng: random.Random, table_schema: StructType) -> dict:
    offset = datetime.timedelta(seconds=rng.choice([0, 0, 1800, 3599.999999]))
    values_by_type = {
        "double": EDGE_CASE_DOUBLES,
        "int": [None, 0, 1, 1, 3],
        "string": [None, "", " Feast, day ", "member"],
        "date": [None, _random_timestamp(rng).date()],
        "timestamp_ntz": [None]
        + [_random_timestamp(rng) + offset] * 9
        + [_random_timestamp(rng)],
    }
    record = {
        field.name: rng.choice(
            values_by_type.get(field.dataType.simpleString(), [None])
        )
        for field in table_schema
    }
    station_ids = {
        name: rng.choice(STATION_IDS + LONG_IDS)
        for name in ("start_station_id", "end_station_id")
    }
    return record | station_ids | {"city": rng.choice(CITIES)}


def _random_rides(rng: random.Random, ride_seqs: range) -> list[dict]:
    """Generate rides, including duplicates that differ only in ride_seq and a city with a single ride."""
    base_records = [_random_record(rng, schema.RIDES_SCHEMA) for _ in ride_seqs]
    rides = [
        {**rng.choice(base_records), "ride_seq": ride_seq} for ride_seq in ride_seqs
    ]
    rides[-1] |= {"city": f"town {ride_seqs.start}", "hour_ts": DST_GAP_HOUR}
    return rides


def _random_ride_events(rng: random.Random, rides: list[dict]) -> list[dict]:
    upserts = _random_rides(rng, range(370, 470))
    surge = [
        {**rides[0], "hour_ts": DST_GAP_HOUR, "ride_seq": ride_seq}
        for ride_seq in range(500, 507)
    ]
    events = upserts + rides[:10] + surge
    return events + rng.choices(events, k=40)


def _random_target(rng: random.Random, target_id: int) -> dict:
    hour = _random_timestamp(rng) + datetime.timedelta(
        weeks=rng.choice([0, 3, 4]), hours=rng.choice([0, 0, 0, 3])
    )
    return _random_record(rng, schema.TARGETS_SCHEMA) | {
        "id": target_id,
        "city": rng.choice([*CITIES, "unseen"]),
        "target_hour_start": hour,
        "hour_ts": hour,
        "date": hour.date(),
        "hour": rng.choice([hour.hour] * 8 + [24, -1]),
        "weekday": rng.choice([hour.weekday()] * 8 + [7, -1]),
    }


def _random_requests(rng: random.Random) -> list[dict]:
    requests = []
    for request_id in range(100, 180):
        timestamp = _random_timestamp(rng) + datetime.timedelta(
            seconds=rng.choice([0, 90.25])
        )
        raw_timestamp = rng.choice(
            [str(timestamp)] * 5
            + [timestamp.isoformat(), None, "", "soon", "2025-04-31 08:00:00"]
        )
        requests.append(
            _random_record(rng, schema.REQUESTS_SCHEMA)
            | {"id": request_id, "target_hour_start": raw_timestamp}
        )
    return requests + rng.choices(requests, k=30)


def _random_predictions(rng: random.Random, target_ids: list[int]) -> list[dict]:
    def sample_predictions() -> list[tuple[int, float]]:
        return [
            (target_id, rng.choice([-0.0, 25.0, rng.uniform(-1, 4)]))
            for target_id in target_ids
        ]

    shared_predictions = sample_predictions()
    predictions_by_model = {
        "cedar": [
            (target_ids[0], math.nan),
            (target_ids[2], 1.0),
            *sample_predictions()[1:],
        ],
        "twin": shared_predictions,
        "Twin": shared_predictions,
        "": sample_predictions(),
        "not entered": sample_predictions(),
        "huge": [(target_ids[0], math.inf), *sample_predictions()[1:]],
        "É, 2": [(target_ids[0], -math.inf), *sample_predictions()[1:]],
        "gap": [(9999, 1.0), (9999, None), *sample_predictions()[2:]],
    }
    return [
        {"model": model, "id": target_id, "prediction": value}
        for model, pairs in predictions_by_model.items()
        for target_id, value in pairs
    ]


def _random_probe_runs(rng: random.Random) -> list[dict]:
    values = [1.0] * 9 + [1.000001, 1.1, -1.0, None, math.nan, math.inf]
    return [
        {
            "model": model,
            "probe_id": probe_id,
            "run_kind": run_kind,
            "prediction": rng.choice(values),
        }
        for model in ("a", "A")
        for probe_id in range(60)
        for run_kind in ("first", "second", "shuffled", "First")
        for _ in range(rng.choice([1] * 12 + [0, 2]))
    ]


def _random_csv_lines(rng: random.Random) -> list[dict]:
    columns = schema.RIDE_FILE_SCHEMA.names
    headers = [
        columns,
        [*rng.sample(columns, len(columns)), "dock_note", "city"],
        ["started_at", "start_station_id"],
        ["city", "hour_ts"],
        ["start_station_id", "City"],
    ]
    files = {
        file_id: _random_csv_file(rng, header)
        for file_id, header in enumerate(headers, start=-1)
    }
    files[2**62] = [",".join(columns)]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [*lines, {"file_id": 99, "line_no": 2, "line_text": "no,header"}]


def _random_csv_file(rng: random.Random, header: list[str]) -> list[str]:
    lines = [_format_csv_line(header)]
    for ride in _random_rides(rng, range(40)):
        fields = [
            rng.choice([ride.get(name)] * 9 + [rng.choice(MALFORMED_FIELDS)])
            for name in header
        ]
        line = _format_csv_line(fields).replace("\n", " ")
        lines.append(
            rng.choice(
                [line] * 10
                + ["", line + ",surplus", '"unclosed,1', _format_csv_line(fields[:1])]
            )
        )
    return lines


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
