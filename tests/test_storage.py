import math
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.frames import create_small_df
from dockcast.sources import files, scratch
from dockcast.sources.stored_tables import DELETED_COLUMN, VersionedTableStore
from dockcast.sources.tables import read_table, write_csv, write_report
from dockcast.sources.versions import VersionedFolder
from tests.support import make_timestamp, rows


def test_uncommitted_version_is_never_visible(spark, out):
    folder = VersionedFolder(spark, out)
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish(run="first") as version:
        spark.range(1).write.parquet(version.path("table"))
    with pytest.raises(InterruptedError), folder.publish(run="stopped") as version:
        spark.range(2).write.parquet(version.path("table"))
        raise InterruptedError
    assert folder.current().details == {"run": "first"}
    with folder.publish(run="restarted") as version:
        spark.range(3).write.parquet(version.path("table"))
    assert [version.details["run"] for version in folder.history()] == [
        "restarted",
        "first",
    ]


def test_concurrent_writers_cannot_commit_same_version(spark, out):
    folder = VersionedFolder(spark, out)
    with pytest.raises(FileExistsError), folder.publish(run="slow"), folder.publish(
        run="fast"
    ):
        pass
    assert folder.current().details == {"run": "fast"}


def test_table_store_upserts_deletes_appends_and_compacts(spark, out):
    def make_changes(*records):
        df = create_small_df(
            spark, records, f"key string, value int, {DELETED_COLUMN} boolean"
        )
        return {"keyed": df, "growing": df.select("key")}

    store = VersionedTableStore(spark, out, {"keyed": ["key"], "growing": []})
    store.replace(make_changes(("a", 1, None), ("b", 1, None), ("c", 1, None)))
    initial_snapshot_df = store.read("keyed")
    store.upsert(make_changes(("a", 2, False), ("b", 0, True), ("c", 0, True)))
    store.upsert(make_changes(("a", 3, False), ("c", 3, False)), batch="7")
    for _ in range(2):
        assert rows(store.read("keyed")) == [("a", 3), ("c", 3)]
        assert store.read("growing").count() == 8
        assert store.has_applied("7") and not store.has_applied("8")
        store.compact(min_updates=2)
    assert {
        Path(file).parent.parent.name for file in store.read("keyed").inputFiles()
    } == {"version-000004"}
    assert rows(initial_snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


def test_long_running_writer_bounds_version_count_and_expires_only_its_own(spark, out):
    VersionedTableStore(spark, out, {"latest": ["id"]}).replace(
        {"latest": create_small_df(spark, [(-1, 0)], "id int, batch int")}
    )
    store = VersionedTableStore(spark, out, {"latest": ["id"]}, keep_snapshots=2)
    for batch_id in range(120):
        with mock.patch.object(
            files, "list_names", wraps=files.list_names
        ) as list_spy, store.folder.listed_once():
            store.upsert(
                {
                    "latest": create_small_df(
                        spark, [(batch_id % 2, batch_id)], "id int, batch int"
                    )
                },
                str(batch_id),
            )
            store.compact(min_updates=15)
        assert list_spy.call_count == 1 and len(list(Path(out).iterdir())) <= 33
    assert Path(out, "version-000001").exists()
    assert rows(VersionedTableStore(spark, out, {"latest": ["id"]}).read("latest")) == [
        (-1, 0),
        (0, 118),
        (1, 119),
    ]


def test_csv_round_trip_preserves_values(spark, out):
    texts = [None, "", " ", "city 1 ", "\t7", 'say "hi", twice', '"']
    texts += ["a\nb", "a\r\nb", "a\rb", "a\\", "#1", "null", "é"]
    values = [None, math.inf, -math.inf, 1e-300, 0.1 + 0.2, 1e22, -0.5]
    records = [
        (text, 2**60 + index, values[index % 7], make_timestamp(6, 2))
        for index, text in enumerate(texts)
    ]
    df = create_small_df(
        spark, records, "text string, id long, value double, time timestamp_ntz"
    )
    write_csv(df, f"{out}.csv")
    assert rows(read_table(spark, f"{out}.csv", df.schema)) == rows(df)


@pytest.mark.parametrize("breaks", [["\n", "\r"], []])
@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_csv_round_trip_preserves_arbitrary_text(spark, breaks, rng):
    alphabet = [
        '"',
        ",",
        " ",
        *breaks,
        "\t",
        "\\",
        "#",
        "\x00",
        "\x1f",
        "\x85",
        "\ufeff",
        "a",
        "\U0001f6b2",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3000)]
    df = create_small_df(
        spark,
        zip(range(3000), texts, texts[::-1]),
        "id long, first string, last string",
    )
    path = scratch.scratch_path(spark, "texts") + ".csv"
    write_csv(df, path)
    assert rows(read_table(spark, path, df.schema)) == rows(df)


def test_write_report_writes_single_sorted_file_and_handles_empty_input(spark, out):
    write_report(spark.range(20).repartition(4), f"{out}/full", "id")
    [file] = Path(out, "full").glob("*.csv")
    assert file.read_text().split() == ["id", *map(str, range(20))]
    assert write_report(spark.range(0), f"{out}/empty", "id").dtypes == [
        ("id", "bigint")
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", limit)
    joined_df = spark.range(1000).join(
        scratch.broadcast_if_small(spark.range(50)), "id"
    )
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert joined_df.count() == 50


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(scratch.get_scratch_dir(spark)).name in Path(file).parts


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables(spark):
        [file] = scratch.materialize(existing_df.coalesce(1)).inputFiles()
        assert (path := Path(file.removeprefix("file:"))).exists()
    assert not path.exists() and existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
