from dockcast.plans.deliveries import upsert_rides
from dockcast.sources import scratch
from tests.support import make_timestamp, deduplicated_tables, ride, ride_log, rows


def test_upsert_does_not_shuffle_log_when_delivery_exceeds_broadcast_limit(
    spark, monkeypatch
):
    existing_df = ride_log(spark, [ride("Vorn", "old", make_timestamp(0, 8))] * 10)
    delivery_df = ride_log(
        spark,
        [
            ride("Vorn", "new", make_timestamp(1, 8), ride_seq=seq)
            for seq in (9, *range(8, 100))
        ],
    )
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 1000)
    monkeypatch.setattr(scratch.files, "size_in_bytes", lambda *_: 0)
    with deduplicated_tables(spark) as dedup_inputs:
        merged_df = upsert_rides(existing_df, delivery_df)
    assert rows(merged_df, "ride_seq", "start_station_id") == list(
        enumerate(["old"] * 8 + ["new"] * 92)
    )
    assert (
        "SortMergeJoin" not in merged_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [rows(df, "ride_seq") for df in dedup_inputs] == [[(9,), (9,)]]
