import csv
import datetime
import math
import re
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, sqrt

from dockcast.frames import create_small_df
from dockcast.functions import numbers, times
from dockcast.functions.csv_fields import has_unclosed_quote, split_fields
from dockcast.functions.keys import city_key, station_key

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, values, data_type="string"):
    df = create_small_df(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_expected_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, function, cases, data_type), strict=True))
        == cases
    )


def generate_random_texts(rng, tokens, max_tokens):
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(1500)
    ]


def test_station_key_normalizes_integer_formats(spark):
    raw_ids = [
        "7",
        "7.0",
        "7.",
        "007",
        "+7",
        "0.7e1",
        ".7E+1",
        "700e-2",
        "\t7\n",
        "7\xa0",
        "\u30007.000 ",
    ]
    assert set(evaluate(spark, station_key, raw_ids)) == {"7"}


def test_station_key_preserves_precision(spark):
    cases = {
        "-0.0": "0",
        "0e999999999999": "0",
        "-12.00": "-12",
        "9.0000000000000007e16": "90000000000000007",
        "999999999999999999.0": "999999999999999999",
        "9.99999999999999999e17": "999999999999999999",
        "0" * 300 + "5." + "0" * 300: "5",
        "5" + "0" * 300 + "e-300": "5",
        " a  b ": "a  b",
        " ": "",
        None: "__missing_station__",
    }
    assert_expected_outputs(spark, station_key, cases)


def test_station_key_leaves_non_integer_and_out_of_range_ids_unchanged(spark):
    ids = [
        "12.5",
        "12d",
        "7F",
        "inf",
        "NaN",
        "0x10",
        "Station_3",
        "",
        ".",
        "1e",
        "٧",
        "1e18",
        "1e-999999999",
    ]
    ids += [
        "1000000000000000000.0",
        "7." + "0" * 40 + "1",
        "7." + "0" * 40 + "1e0",
        "0." + "9" * 30 + "e1",
    ]
    assert evaluate(spark, station_key, ids) == ids


@hypothesis_settings
@given(st.randoms(use_true_random=True))
def test_station_key_matches_exact_arithmetic_and_is_idempotent(spark, rng):
    def compute_expected_key(raw_id):
        text = raw_id.strip()
        if match := re.fullmatch(r"([+-]?(?:\d+\.?\d*|\.\d+))(?:e([+-]?\d+))?", text):
            value = Fraction(match[1]) * Fraction(10) ** max(
                -500, min(500, int(match[2] or 0))
            )
            if value.denominator == 1 and abs(value) < 10**18:
                return str(value)
        return text

    ids = generate_random_texts(
        rng,
        [
            "0",
            "0",
            "1",
            "7",
            "000000000",
            "123456789",
            ".",
            ".",
            "e",
            "-",
            "+",
            " ",
            "x",
        ],
        6,
    )
    keys = evaluate(spark, station_key, ids)
    assert keys == [compute_expected_key(raw_id) for raw_id in ids]
    assert evaluate(spark, station_key, keys) == keys


def test_city_key_replaces_only_nulls(spark):
    assert_expected_outputs(
        spark, city_key, {"City 1 ": "City 1 ", "": "", None: "__missing_city__"}
    )


def test_parse_time_accepts_only_iso_timestamps(spark):
    timestamp = datetime.datetime(2025, 3, 9, 2, 30)
    valid = {"2025-03-09 02:30:00": timestamp, "2025-03-09T02:30": timestamp}
    valid["2025-03-09T02:30:00.25"] = timestamp.replace(microsecond=250_000)
    invalid = dict.fromkeys(
        ["2025-02-30 08:00:00", "2025-03-09 25:00:00", "2025", "08:00", "now", "", None]
    )
    assert_expected_outputs(spark, times.parse_time, valid | invalid)


def test_utc_offsets_are_dropped_without_conversion(spark):
    offset_minutes = {
        "": None,
        "Z": 0,
        "+01:00": 60,
        "-0500": -300,
        "+05:30": 330,
        "-03": -180,
        "-00:30": -30,
    }
    valid = {
        f"2025-03-09T02:30:00{suffix}": offset
        for suffix, offset in offset_minutes.items()
    }
    invalid = dict.fromkeys(
        f"2025-03-09T02:30:00{suffix}"
        for suffix in ("+25:00", "+01:60", "+1", " UTC", "ZZ")
    )
    assert_expected_outputs(
        spark,
        times.parse_time,
        dict.fromkeys(valid, datetime.datetime(2025, 3, 9, 2, 30)) | invalid,
    )
    assert_expected_outputs(spark, times.utc_offset_minutes, valid | invalid)


def test_hour_arithmetic_ignores_dst_transitions(spark):
    def floor_and_add_day(text):
        return times.format_time(
            times.add_hours(times.floor_to_hour(times.parse_time(text)), 24)
        )

    cases = {
        "2025-03-08 02:59:59.999999": "2025-03-09 02:00:00",
        "2025-03-09 02:30:00": "2025-03-10 02:00:00",
        "2025-11-02 01:30:00": "2025-11-03 01:00:00",
        "1969-12-30 23:30:00": "1969-12-31 23:00:00",
    }
    assert_expected_outputs(spark, floor_and_add_day, cases)


def test_timestamps_round_trip_through_parse_and_format(spark):
    texts = [
        "2025-03-09 02:00:00",
        "0999-01-01 23:00:00",
        "2025-03-09 02:00:00.5",
        "2025-03-09 02:30:00",
        None,
    ]
    assert (
        evaluate(spark, lambda text: times.format_time(times.parse_time(text)), texts)
        == texts
    )


def test_number_parsing_rejects_java_literals(spark):
    invalid = dict.fromkeys(["12d", "7F", "0x1p3", "NaN", "1,5", "-", "", None])
    assert_expected_outputs(
        spark,
        numbers.parse_double,
        {"1.5": 1.5, "-1e3": -1000.0, "inf": math.inf} | invalid,
    )
    integer_cases = {
        "1.0": 1,
        "1e2": 100,
        "9007199254740993": 9007199254740993,
        "1.5": None,
        "inf": None,
        "1e30": None,
    }
    assert_expected_outputs(spark, numbers.parse_whole, integer_cases | invalid)


def test_clipping_preserves_null_and_nan(spark):
    clipped = evaluate(
        spark, numbers.clip_at_zero, [-math.inf, -1.0, 2.0, None, math.nan], "double"
    )
    assert clipped[:4] == [0.0, 0.0, 2.0, None]
    assert math.isnan(clipped[4])


def test_rounding_matches_numpy_near_ties(spark):
    values = [step / 2e6 for step in range(2000)] + [math.inf]
    rounded = evaluate(
        spark, lambda value: numbers.round_half_even(value, 6), values, "double"
    )
    assert rounded == np.round(values, 6).tolist()


def test_repeatable_mean_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select((sqrt("id") / 7).alias("value"))
    means = {
        df.repartition(n).agg(numbers.repeatable_mean(col("value"))).first()[0]
        for n in (1, 3, 7)
    }
    assert len(means) == 1
    assert evaluate(spark, numbers.repeatable_mean, [1e300, 0.0], "double") == [5e299]


@hypothesis_settings
@given(st.randoms(use_true_random=True))
def test_split_fields_matches_csv_module(spark, rng):
    lines = generate_random_texts(rng, ['"', '"', ",", ",", "a", " ", "é", "\\"], 9)
    for line, fields, is_unclosed in zip(
        lines,
        evaluate(spark, split_fields, lines),
        evaluate(spark, has_unclosed_quote, lines),
        strict=True,
    ):
        records = list(csv.reader([line + "\n", "next\n"]))
        assert is_unclosed == (len(records) == 1), line
        assert is_unclosed or fields == records[0], line


def test_very_long_lines_do_not_cause_stack_overflow(spark):
    line = '"' + 'a""' * 50_000 + '",' + "b," * 50_000
    assert evaluate(spark, lambda text: size(split_fields(text)), [line]) == [50_002]
    assert evaluate(spark, has_unclosed_quote, [line, line + '"']) == [False, True]
