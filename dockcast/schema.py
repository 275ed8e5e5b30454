"""Column names and declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Station ids are not unique across cities, so stations need a composite key.
STATION_KEYS = ["city_key", "station_key"]
HOUR_START_COLUMN = "target_hour_start"
CITY_HOUR_KEYS = ["city_key", HOUR_START_COLUMN]
STATION_HOUR_KEYS = [*STATION_KEYS, HOUR_START_COLUMN]

# Placeholder keys, and the city key used for total rows in reports.
MISSING_CITY = "__missing_city__"
MISSING_STATION = "__missing_station__"
ALL_CITIES = "__all_cities__"
OVERALL = "OVERALL"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()

_TRIP_TYPES = {
    "ended_at": _TIME,
    "end_station_id": _TEXT,
    "user_type": _TEXT,
    "usage_time_minutes": _DOUBLE,
    "distance_meters": _DOUBLE,
}
_WEATHER_TYPES = {
    "temperature_2m": _DOUBLE,
    "relative_humidity_2m": _DOUBLE,
    "apparent_temperature": _DOUBLE,
    "precipitation": _DOUBLE,
    "rain": _DOUBLE,
    "snowfall": _DOUBLE,
    "cloud_cover": _DOUBLE,
    "wind_speed_10m": _DOUBLE,
}
_CALENDAR_TYPES = {
    "date": _DATE,
    "weekday": _INT,
    "weekend": _INT,
    "holiday": _INT,
    "holiday_name": _TEXT,
    "working_day": _INT,
}
_SITE_TYPES = {
    "start_lat": _DOUBLE,
    "start_lng": _DOUBLE,
    "bike_lane_length_500m": _DOUBLE,
    "park_area_500m": _DOUBLE,
    "university_count_1000m": _INT,
    "office_poi_count_1000m": _INT,
    "retail_poi_count_1000m": _INT,
    "restaurant_cafe_count_500m": _INT,
    "transit_stop_count_500m": _INT,
    "distance_to_nearest_rail_station": _DOUBLE,
    "distance_to_city_center": _DOUBLE,
}

# Attributes at station, city-hour and city-day grain respectively, denormalised onto every ride.
SITE_COLUMNS = list(_SITE_TYPES)
WEATHER_COLUMNS = list(_WEATHER_TYPES)
CALENDAR_COLUMNS = list(_CALENDAR_TYPES)
FLAG_COLUMNS = ["weekend", "holiday", "working_day"]

# Columns that would cause target leakage: the label, predictions, and ride-level attributes.
LEAKAGE_COLUMNS = frozenset(
    {"demand", "prediction", "predicted_demand", "started_at", *_TRIP_TYPES}
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RIDE_FILE_SCHEMA = _build_schema(
    city=_TEXT,
    start_station_id=_TEXT,
    started_at=_TIME,
    hour_ts=_TIME,
    **_TRIP_TYPES,
    **_WEATHER_TYPES,
    **_CALENDAR_TYPES,
    **_SITE_TYPES,
)
# ride_seq is a ride's sequence number in the log. The "first" ride in any group has the lowest ride_seq.
RIDES_SCHEMA = StructType([StructField("ride_seq", _LONG), *RIDE_FILE_SCHEMA])
TARGETS_SCHEMA = _build_schema(
    id=_LONG,
    target_hour_start=_TIME,
    city=_TEXT,
    start_station_id=_TEXT,
    **_SITE_TYPES,
    **_WEATHER_TYPES,
    **_CALENDAR_TYPES,
    hour_ts=_TIME,
    hour=_INT,
)
LABELS_SCHEMA = _build_schema(
    id=_LONG, city=_TEXT, start_station_id=_TEXT, target_hour_start=_TIME, demand=_LONG
)
SUBMISSIONS_SCHEMA = _build_schema(model=_TEXT, submitted_at=_TIME)
PREDICTIONS_SCHEMA = _build_schema(id=_LONG, model=_TEXT, prediction=_DOUBLE)
VALIDATION_SCORES_SCHEMA = _build_schema(
    city_key=_TEXT,
    n_rows=_LONG,
    zero_mae=_DOUBLE,
    baseline_mae=_DOUBLE,
    forecaster_mae=_DOUBLE,
)
PROBE_RUNS_SCHEMA = _build_schema(
    probe_id=_LONG, model=_TEXT, run_kind=_TEXT, prediction=_DOUBLE
)
CSV_LINES_SCHEMA = _build_schema(file_id=_LONG, line_no=_LONG, line_text=_TEXT)
# Requests come from external callers, so their date and timestamp fields are unvalidated strings.
REQUESTS_SCHEMA = _build_schema(
    id=_LONG,
    city=_TEXT,
    start_station_id=_TEXT,
    target_hour_start=_TEXT,
    hour_ts=_TEXT,
    date=_TEXT,
    **{name: _INT for name in ["weekday", *FLAG_COLUMNS]},
    **_SITE_TYPES,
    **{
        name: _DOUBLE
        for name in _WEATHER_TYPES
        if name not in ("apparent_temperature", "snowfall")
    },
)
