from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from dockcast.models.artifacts import load_version
from dockcast.models.baseline import BaselineModel
from dockcast.operators.demand import build_demand_table
from dockcast.plans.backfill import DailyPanel, backfill_panel, summarise_days
from dockcast.plans.deliveries import BaselineTotals, DemandTable, RideLog, upsert_rides
from dockcast.sources import scratch
from tests.support import make_timestamp, ride, ride_log, rows, stop_at_commit

STORED_RIDES = [
    ride("a", "1", make_timestamp(0, 8)),
    ride("a", "1", make_timestamp(0, 8), rain=1.0),
    ride("a", "closing", make_timestamp(0, 9)),
    ride("a", "2", None),
    ride("b", "1", make_timestamp(1, 8)),
    ride("a", "2", make_timestamp(3, 8)),
]
INCOMING_RIDES = [
    ride("a", "1.0", make_timestamp(0, 8), ride_seq=1),
    ride("a", "opening", make_timestamp(2, 10), ride_seq=2),
    ride("a", "2", make_timestamp(0, 8), ride_seq=3),
    ride(None, "1", make_timestamp(1, 8), ride_seq=4),
    *[ride("a", "1", make_timestamp(0, 8), ride_seq=9)] * 3,
]


@pytest.fixture
def logs(spark):
    stored = ride_log(spark, STORED_RIDES)
    delivery = ride_log(spark, INCOMING_RIDES)
    return stored, delivery, upsert_rides(stored, delivery)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, logs, out):
    stored, delivery, merged = logs
    log = RideLog(spark, out)
    log.store(stored)
    with stop_at_commit():
        log.apply(delivery)
    assert rows(log.read()) == rows(stored)
    assert rows(log.apply(delivery)) == [
        *((ride_seq, "replaced") for ride_seq in (1, 2, 3, 4)),
        (9, "inserted"),
    ]
    log.apply(delivery)
    assert rows(log.read()) == rows(merged)
    assert rows(log.read(), "rain") == [(None,)] * 7


@pytest.mark.parametrize("broadcast_limit", [-1, 2**20])
def test_outcomes_reflect_latest_delivery(
    spark, logs, out, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    stored, delivery, merged = logs
    log = RideLog(spark, out)
    log.store(stored)
    log.apply(delivery.filter("ride_seq < 4"))
    result = log.read_with_outcomes(log.apply(delivery.filter("ride_seq >= 3")))
    assert result.columns == [*stored.columns, "outcome"]
    assert rows(result.drop("outcome")) == rows(merged)
    expected = dict.fromkeys((0, 1, 2, 5), "kept") | {
        3: "replaced",
        4: "replaced",
        9: "inserted",
    }
    assert dict(rows(result, "ride_seq", "outcome")) == expected


def test_large_delivery_with_few_updates_does_not_shuffle_log(
    spark, out, monkeypatch, capsys
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 1000)
    log = RideLog(spark, out)
    log.store(
        spark.range(2000).select(col("id").alias("ride_seq"), lit("old").alias("city"))
    )
    delivery = spark.range(1990, 2500).select(
        col("id").alias("ride_seq"), lit("new").alias("city")
    )
    result = log.read_with_outcomes(log.apply(delivery))
    result.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    counts = rows(result.groupBy("outcome", "city").count())
    assert counts == [
        ("inserted", "new", 500),
        ("kept", "old", 1990),
        ("replaced", "new", 10),
    ]


def test_demand_table_applies_updates_exactly_once(spark, logs, out):
    stored, delivery, merged = logs
    table = DemandTable(spark, out)
    table.store(stored)
    with stop_at_commit():
        table.apply(delivery)
    for _ in range(2):
        table.apply(delivery)
        assert rows(table.read()) == rows(build_demand_table(merged))
    table.apply(stored)
    assert rows(table.read()) == rows(build_demand_table(upsert_rides(merged, stored)))


def test_incremental_baseline_matches_full_refit(spark, logs, out):
    stored, delivery, merged = logs
    totals = BaselineTotals(spark, out)
    totals.store(stored)
    expected_levels = rows(BaselineModel.fit(merged).levels)
    for _ in range(2):
        totals.apply(delivery)
        assert (
            rows(load_version(spark, totals.save_baseline(f"{out}-model")).levels)
            == expected_levels
        )


def test_backfill_resumes_from_unfinished_days(spark, logs, out):
    stored, _, _ = logs
    with stop_at_commit(2):
        backfill_panel(stored, out, days_per_commit=2)
    assert rows(DailyPanel(spark, out).finished_days(), "city_key") == [
        ("a",),
        ("a",),
        ("b",),
    ]
    panel = backfill_panel(stored, out, days_per_commit=2)
    version = panel.folder.current()
    assert {day.name for day in Path(version.path("panel")).glob("date=*")} == {
        "date=2025-03-05",
        "date=2025-03-06",
    }
    assert panel.read().count() == 3 * 73 + 1
    assert backfill_panel(stored, out).folder.current() == version


def test_partial_backfill_leaves_other_days_unchanged(spark, logs, out):
    stored, _, _ = logs
    backfill_panel(stored, out)
    doubled = ride_log(spark, STORED_RIDES * 2)
    panel = backfill_panel(
        doubled,
        out,
        make_timestamp(0, 0).date(),
        make_timestamp(1, 0).date(),
        cities=["a"],
        replace=True,
    )
    totals = rows(summarise_days(panel.read()), "city_key", "date", "total_demand")
    assert [(city, total) for city, _, total in totals] == [
        ("a", 6),
        ("a", 0),
        ("a", 0),
        ("a", 1),
        ("b", 1),
    ]


def test_read_skips_fully_superseded_commits(spark, logs, out):
    stored, _, _ = logs
    backfill_panel(stored, out, days_per_commit=2)
    panel = backfill_panel(
        stored, out, last_day=make_timestamp(1, 0).date(), replace=True
    )
    scanned_versions = {
        Path(file).parts[-4] for file in panel.read().inputFiles() if "/panel/" in file
    }
    assert scanned_versions == {"version-000002", "version-000003"}
