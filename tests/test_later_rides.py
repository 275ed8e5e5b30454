"""Tests that ranking models on later rides avoids a full sort of the delivery and parses the dataset only once."""

from dataclasses import replace

from dockcast.operators.sampling import get_rides_after_log_end
from dockcast.plans import validation
from tests.planted import SMALL_TREE_SETTINGS
from tests.support import make_timestamp, deduplicated_tables, ride, ride_log, rows

EXISTING_RIDES = [ride("Vorn", "1", make_timestamp(0, hour)) for hour in (8, 9)]


def test_deduplication_sorts_only_duplicate_rides(spark):
    later_rides = [
        ride("Vorn", "1", make_timestamp(1, 8), ride_seq=seq)
        for seq in (1, 5, 5, 6, 7, None, None)
    ]
    early_ride = ride("Vorn", "1", make_timestamp(0, 9, 30), ride_seq=7)
    with deduplicated_tables(spark) as dedup_inputs:
        result_df = get_rides_after_log_end(
            ride_log(spark, EXISTING_RIDES), ride_log(spark, [early_ride, *later_rides])
        )
    assert rows(result_df, "ride_seq", "hour_ts") == [
        (seq, make_timestamp(1, 8)) for seq in (None, 5, 6, 7)
    ]
    assert [rows(df, "ride_seq") for df in dedup_inputs] == [
        [(None,), (None,), (5,), (5,)]
    ]


def test_models_share_one_parsed_copy_of_the_dataset(spark, out, monkeypatch):
    monkeypatch.setattr(
        validation,
        "evaluate_models",
        lambda _, targets, labels, output: (targets, labels),
    )
    delivery_df = ride_log(
        spark,
        [ride("Vorn", "1", make_timestamp(1, hour), ride_seq=hour) for hour in (8, 10)],
    )
    settings = replace(SMALL_TREE_SETTINGS, n_trees=1, depth=1)
    targets_df, labels_df = validation.rank_on_later_rides(
        ride_log(spark, EXISTING_RIDES), delivery_df, out, settings
    )
    assert rows(targets_df.join(labels_df, "id"), "hour", "demand") == [
        (8, 1),
        (9, 0),
        (10, 1),
    ]
    assert not [
        path
        for path in targets_df.inputFiles() + labels_df.inputFiles()
        if path.endswith(".csv")
    ]
