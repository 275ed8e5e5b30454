import collections
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from dockcast.frames import create_small_df
from dockcast.operators.numbering import with_random_position, with_running_offset
from dockcast.operators.sampling import balanced_sample, latest_rows, split_last_hours
from tests.support import make_timestamp, rows, session_settings

PANEL_ROWS = [
    (city, str(station), make_timestamp(0, hour), int((station + hour) % 5 == 0))
    for city, n_hours in [("a", 60), ("B", 50)]
    for station in range(30)
    for hour in range(n_hours)
]


@pytest.fixture(scope="module")
def panel(spark):
    schema = "city_key string, station_key string, target_hour_start timestamp_ntz, demand long"
    return create_small_df(spark, PANEL_ROWS, schema)


def test_offsets_are_running_totals_across_partitions(spark):
    df = spark.range(500).withColumn("size", col("id") % 4).repartition(5)
    offsets = rows(
        with_running_offset(df, ["id"], "offset", col("size")), "id", "offset"
    )
    assert [offset for _, offset in offsets] == list(
        itertools.accumulate((n % 4 for n in range(499)), initial=0)
    )


def test_random_positions_are_a_deterministic_permutation_uncorrelated_with_ids(spark):
    def get_positions(df, seed):
        return [
            position for _, position in rows(with_random_position(df, seed, "position"))
        ]

    n, ids_df = 2000, spark.range(2000)
    positions = get_positions(ids_df, 123)
    assert sorted(positions) == list(range(n))
    assert abs(np.corrcoef(range(n), positions)[0, 1]) < 4 / n**0.5
    assert (np.diff(positions) == 1).sum() < 10
    assert get_positions(ids_df, 124) != positions
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_positions(ids_df.orderBy(desc("id")), 123) == positions


@pytest.mark.parametrize("n_rows", [0, 30, 345, 3300, 5000])
def test_latest_rows_match_tail_of_full_sort(panel, n_rows):
    latest_first = sorted(
        PANEL_ROWS, key=lambda row: (row[2], row[0], row[1]), reverse=True
    )
    assert rows(latest_rows(panel, n_rows)) == sorted(latest_first[:n_rows])


def test_balanced_sample_is_exact_uniform_and_deterministic(panel):
    sample = rows(balanced_sample(panel, n_each=400))
    assert len(set(sample)) == 800 and set(sample) <= set(PANEL_ROWS)
    for demand in (0, 1):
        city_counts = collections.Counter(row[0] for row in sample if row[3] == demand)
        assert city_counts.total() == 400
        assert city_counts["a"] / 400 == pytest.approx(60 / 110, abs=0.08)
    assert rows(balanced_sample(panel.repartition(3), n_each=400)) == sample
    assert rows(balanced_sample(panel, n_each=400, seed=7)) != sample


def test_balanced_sample_is_limited_by_minority_class(panel):
    assert collections.Counter(row[3] for row in rows(balanced_sample(panel))) == {
        0: 660,
        1: 660,
    }
    assert balanced_sample(panel.filter("demand = 0")).isEmpty()


def test_split_last_hours_uses_per_city_cutoff(panel):
    train_df, holdout_df = split_last_hours(panel, 10)
    assert rows(holdout_df.groupBy("city_key").agg(F.min("target_hour_start"))) == [
        ("B", make_timestamp(0, 40)),
        ("a", make_timestamp(0, 50)),
    ]
    assert train_df.count() == len(PANEL_ROWS) - 600
