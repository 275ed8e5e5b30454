"""Test that estimates stay within their error bounds on inputs too large for the sketches to be exact."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sin,
)

from dockcast.functions.times import add_hours, month_start, week_start
from dockcast.operators.keys import get_keyed_rides
from dockcast.operators.scoring import with_errors
from dockcast.queries.inputs import table
from dockcast.reports import sketches
from dockcast.reports.error_analysis import compute_error_quantiles
from dockcast.reports.model_comparison import (
    compute_bootstrap_intervals,
    build_greedy_ensemble,
    compute_pairwise_differences,
)
from dockcast.schema import CITY_HOUR_KEYS, HOUR_START_COLUMN, STATION_KEYS
from tests.support import assert_approx_quantile, collect_by_key, rows


def timestamp_from_hour_offset(hours):
    return add_hours(expr("TIMESTAMP_NTZ '2025-02-24 00:00:00'"), hours)


@pytest.fixture(scope="module")
def many_rides(spark):
    """Return skewed rides: a third at one station, some at a few busy ones, the rest across tens of thousands."""
    station_expr = "CASE WHEN id % 3 = 0 THEN '7.0' WHEN id % 10 = 1 THEN ':' || id % 400 ELSE string(id % 90001) END"
    return spark.range(300_000).select(
        expr("if(id % 7 = 0, NULL, '2:Île')").alias("city"),
        expr(station_expr).alias("start_station_id"),
        timestamp_from_hour_offset(col("id") % 199).alias("hour_ts"),
        sin("id").alias("rain"),
    )


@pytest.fixture(scope="module")
def scored(spark):
    """Return scored rows for two identical models whose errors are correlated within each city and hour."""
    hour = col("id") % 251
    labels = spark.range(60_000).select(
        "id",
        explode(lit(["a", "b"])).alias("model"),
        expr("if(id % 5 = 0, 'small', 'large')").alias("city_key"),
        timestamp_from_hour_offset(hour).alias(HOUR_START_COLUMN),
        (col("id") % 3).alias("demand"),
        (4 * sin(hour) + cos("id")).alias("prediction"),
    )
    return with_errors(labels)


def test_ride_profile(spark, many_rides, odd_dir):
    for rides in (many_rides, table(spark, odd_dir, "rides")):
        rides_pdf = rides.fillna({"city": "__missing_city__"}).toArrow().to_pandas()
        profile = collect_by_key(
            sketches.profile_numeric_columns(rides), "city_key", "column_name"
        )
        assert len(profile) == rides_pdf["city"].nunique() * len(
            set(rides_pdf) & set(sketches.MEASURED_COLUMNS)
        )
        for (city, name), row in profile.items():
            column = rides_pdf.loc[rides_pdf["city"] == city, name].to_numpy(
                dtype=float
            )
            values = np.sort(column[np.isfinite(column)])
            assert (row["n_values"], row["n_missing"]) == (
                len(values),
                len(column) - len(values),
            )
            if len(values) == 0:
                assert set(row[4:]) == {None}
                continue
            assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
            for percentile in (25, 50, 75):
                assert_approx_quantile(values, row[f"p{percentile}"], percentile / 100)


def test_station_coverage(many_rides):
    keyed_rides = get_keyed_rides(many_rides)
    hour = col(HOUR_START_COLUMN)
    coverage = sketches.estimate_station_coverage(keyed_rides)
    estimates = collect_by_key(coverage, "period_kind", "city_key", "period_start")
    counts = (
        count("*"),
        count_distinct("station_key"),
        count_distinct("station_key", hour),
    )
    for kind, start in {
        "day": hour.cast("date"),
        "week": week_start(hour),
        "month": month_start(hour),
    }.items():
        for city, first_day, n_rides, *distinct_counts in (
            keyed_rides.groupBy("city_key", start).agg(*counts).collect()
        ):
            estimate = estimates.pop((kind, city, first_day))
            assert estimate["n_rides"] == n_rides
            assert list(estimate[-2:]) == pytest.approx(distinct_counts, rel=0.03)
    assert not estimates
    coverage_with_duplicates = sketches.estimate_station_coverage(
        keyed_rides.union(keyed_rides).repartition(3)
    )
    assert rows(coverage_with_duplicates.drop("n_rides")) == rows(
        coverage.drop("n_rides")
    )


def test_busiest_stations(many_rides):
    exact = collect_by_key(
        get_keyed_rides(many_rides).groupBy(STATION_KEYS).count().where("count >= 300"),
        *STATION_KEYS,
    )
    estimates = collect_by_key(
        sketches.find_busiest_stations(many_rides), *STATION_KEYS
    )
    heavy_hitters = {station for station, row in exact.items() if row["count"] >= 600}
    assert heavy_hitters and heavy_hitters <= set(estimates) <= set(exact)
    for station, row in estimates.items():
        assert row["total_rides"] == 300_000
        assert row["estimated_rides"] == pytest.approx(exact[station]["count"], abs=120)
    assert (
        len(sketches.find_busiest_stations(many_rides, 0.001).collect())
        >= len(exact)
        > 40
    )
    assert sketches.find_busiest_stations(many_rides.where("rain > 1")).collect() == []


def test_error_quantiles(scored):
    scored_pdf = scored.where("model = 'a'").toArrow().to_pandas()
    quantiles = collect_by_key(compute_error_quantiles(scored), "model", "city_key")
    assert len(quantiles) == 6
    for (_, city), row in quantiles.items():
        errors = np.sort(
            scored_pdf.loc[
                (scored_pdf["city_key"] == city) | (city == "OVERALL"), "abs_error"
            ]
        )
        assert (row["n_rows"], row["max_error"]) == (len(errors), errors[-1])
        for percentile in (50, 90, 99):
            assert_approx_quantile(errors, row[f"p{percentile}"], percentile / 100)


def test_bootstrap_matches_standard_error_of_block_means(scored):
    blocks = np.array(
        scored.where("model = 'a'")
        .groupBy(CITY_HOUR_KEYS)
        .agg(F.sum("abs_error"), count("*"))
        .collect()
    )
    errors = blocks[:, 2].astype(float)
    sizes = blocks[:, 3].astype(float)
    mae = errors.sum() / sizes.sum()
    std_error = np.sqrt(((errors - mae * sizes) ** 2).sum()) / sizes.sum()
    first, second = rows(compute_bootstrap_intervals(scored))
    assert first[1:3] == pytest.approx((502, mae))
    assert first[3] == pytest.approx(std_error, rel=0.1)
    assert first[4:] == pytest.approx(
        (mae - 1.96 * std_error, mae + 1.96 * std_error), abs=std_error / 2
    )
    assert second[1:] == pytest.approx(first[1:])


def test_comparisons_handle_too_few_models_or_labels(scored):
    one_label = scored.where("id = 1")
    assert rows(compute_pairwise_differences(one_label, ["b", "a"])) == [
        ("a", "b", 1, 0.0, None, 0, 0, 1)
    ]
    assert compute_pairwise_differences(one_label.where("model = 'a'"), ["a"]).isEmpty()
    assert compute_pairwise_differences(scored.limit(0), []).isEmpty()
    assert build_greedy_ensemble(scored.limit(0), []).isEmpty()
