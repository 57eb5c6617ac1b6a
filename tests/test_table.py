import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.layers.upkeep import (
    Source,
    get_source_batch_ids,
    build_lineage_metadata,
)
from tallyhouse.operators.changes import diff_snapshots, as_inserts
from tallyhouse.sources.evolution import SchemaConflict
from tallyhouse.sources.files import Folder
from tallyhouse.sources.table import Partitioning
from tests.support import assert_same_rows, executed_plan, frame, to_sorted_tuples

KEY_VALUE_SCHEMA = "key string, value int"
VALUE_PARTITIONING = Partitioning("part", lambda row: F.zeroifnull(row["value"]))


@pytest.fixture
def table(lake):
    return lake.silver("pairs, in an odd folder")


def merge_snapshot(table, snapshot: dict, batch_id: str) -> None:
    snapshot_df = frame(table.spark, KEY_VALUE_SCHEMA, snapshot.items())
    table.merge(
        diff_snapshots(table.read_before(batch_id), snapshot_df, ["key"]),
        ["key"],
        batch_id,
    )


def test_table_does_not_exist_before_first_write(table):
    assert not table.exists() and table.read_before("b1") is None
    assert table.read_or_empty(KEY_VALUE_SCHEMA).columns == ["key", "value"]
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_for_arbitrary_batch_ids(spark, table):
    batch_ids = ["007", "2025-01-01T00:00:00+00:00", "a/b.c %,*}"]
    for batch_id in [*batch_ids, *batch_ids]:
        table.append(frame(spark, KEY_VALUE_SCHEMA, [(batch_id, 1)]), batch_id)
    assert table.batches() == batch_ids
    assert_same_rows(table.read(), [(batch_id, 1) for batch_id in batch_ids])
    assert to_sorted_tuples(table.written_by(batch_ids[2])) == [(batch_ids[2], 1)]
    with pytest.raises(KeyError):
        table.read(as_of="7")


def test_write_lists_commit_markers_once_and_is_visible_to_other_handles(
    spark, lake, monkeypatch
):
    table = lake.silver("pairs")
    other_handle = lake.silver("pairs")
    listed_dirs = []
    original_names = Folder.names
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "b1")
    assert other_handle.has("b1") and not other_handle.has("b2")

    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_dirs.append(folder._root.getName())
        or original_names(folder),
    )
    table.merge(as_inserts(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)])), ["key"], "b2")
    assert table.has("b2") and to_sorted_tuples(table.written_by("b2")) == [("b", 2)]
    assert listed_dirs.count("_done") == 1
    assert other_handle.has("b2") and to_sorted_tuples(other_handle.read()) == [
        ("a", 1),
        ("b", 2),
    ]


def test_schema_evolution_allows_new_columns_and_nested_fields_but_rejects_type_changes(
    spark, table
):
    table.append(
        frame(spark, "key string, device struct<id: string>", [("a", {"id": "d1"})]),
        "b1",
    )
    evolved_schema = "device struct<os: string, id: string>, value int, key string"
    table.append(
        frame(spark, evolved_schema, [({"os": "x", "id": "d2"}, 2, "b")]), "b2"
    )
    assert to_sorted_tuples(table.read()) == [
        ("a", {"id": "d1", "os": None}, None),
        ("b", {"id": "d2", "os": "x"}, 2),
    ]
    assert table.read(as_of="b1").columns == ["key", "device"]
    with pytest.raises(SchemaConflict):
        table.append(frame(spark, "key int", [(1,)]), "b3")


def test_table_can_be_overwritten_from_itself(spark, table):
    before_df = table.overwrite(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "b1")
    after_df = table.overwrite(before_df.selectExpr("key", "value + 1 AS value"), "b2")
    assert (to_sorted_tuples(before_df), to_sorted_tuples(after_df)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_failed_write_is_not_visible_and_can_be_retried(table, crash_once):
    merge_snapshot(table, {"a": 1}, "b1")
    crash_once(table)
    with pytest.raises(OSError):
        merge_snapshot(table, {"a": 2, "b": 2}, "b2")
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    merge_snapshot(table, {"a": 2, "b": 2}, "b2")
    assert to_sorted_tuples(table.read()) == [("a", 2), ("b", 2)]


@pytest.mark.parametrize("partitioning", [None, VALUE_PARTITIONING])
def test_merge_is_copy_on_write_and_supports_time_travel(lake, partitioning):
    table = lake.silver("pairs", partitioning)
    rng = random.Random(0)
    keys = [None, "", "a", "b", "c", "d"]
    snapshots = [
        {key: rng.choice([None, 1, 2]) for key in rng.sample(keys, size)}
        for size in (4, 4, 0, 4, 4, 4)
    ]
    for batch_number, snapshot in enumerate(snapshots):
        merge_snapshot(table, snapshot, f"b{batch_number}")
    for batch_number, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(as_of=f"b{batch_number}"), snapshot.items())
    assert "Join" not in executed_plan(table.read())
    assert_same_rows(
        table.spark.read.parquet(*table.read().inputFiles()), snapshots[-1].items()
    )


def test_merge_rewrites_only_partitions_with_removed_rows(lake):
    table = lake.silver("pairs", VALUE_PARTITIONING)
    merge_snapshot(table, {"moves": 1, "stays": 1, "b": 2, "c": 3}, "b1")
    merge_snapshot(table, {"moves": 2, "stays": 1, "b": 2, "c": 3, "new": 3}, "b2")
    files_before, files_after = (
        set(table.read(as_of=batch_id).inputFiles()) for batch_id in ("b1", "b2")
    )
    assert files_before - files_after == set(
        table.read("b1", partitions=[1]).inputFiles()
    )
    assert to_sorted_tuples(table.read(partitions=[1, 2])) == [
        ("b", 2),
        ("moves", 2),
        ("stays", 1),
    ]
    assert to_sorted_tuples(table.written_by("b2")) == [("moves", 2), ("new", 3)]


def test_consumer_reads_net_changes_since_last_processed_batch(spark, lake, table):
    def get_pending_changes() -> list[tuple]:
        source = Source.latest(table, ["key"])
        changes_df = source.changes_since(*get_source_batch_ids(consumer, source))
        return to_sorted_tuples(
            changes_df.select("key", "_change", "_old.value", "value")
        )

    consumer = lake.gold("derived")
    merge_snapshot(table, {"same": 1, "back": 1, "changed": 1, "gone": 1}, "b1")
    assert get_source_batch_ids(consumer, Source.latest(table, ["key"])) is None
    consumer.overwrite(
        table.read(), "own", build_lineage_metadata(Source.latest(table, ["key"]))
    )
    assert get_pending_changes() == []

    merge_snapshot(table, {"same": 1, "back": 2, "changed": 2, "passing": 2}, "b2")
    assert [change[0] for change in get_pending_changes()] == [
        "back",
        "changed",
        "gone",
        "passing",
    ]
    merge_snapshot(table, {"same": 1, "back": 1, "changed": 3, "new": 3}, "b3")
    assert get_pending_changes() == [
        ("changed", "updated", 1, 3),
        ("gone", "deleted", 1, 1),
        ("new", "inserted", None, 3),
    ]
    table.overwrite(frame(spark, KEY_VALUE_SCHEMA, []), "b4")
    assert [change[1] for change in get_pending_changes()] == ["deleted"] * 4


def test_changing_partitioning_requires_overwrite(spark, lake):
    df = frame(spark, KEY_VALUE_SCHEMA, [("a", 3)])
    lake.silver("pairs", VALUE_PARTITIONING).append(df, "b1")
    with pytest.raises(ValueError, match="partitioned by part"):
        lake.silver("pairs").append(df, "b2")
    with pytest.raises(ValueError, match="partitioned by part"):
        lake.silver("pairs").merge(as_inserts(df), ["key"], "b2")
    assert to_sorted_tuples(lake.silver("pairs").overwrite(df, "b2")) == [("a", 3)]


def test_published_table_reflects_committed_writes_without_copying_data(
    spark, lake, crash_once
):
    table = lake.silver("pairs, in an odd folder", VALUE_PARTITIONING)
    merge_snapshot(table, {}, "b0")
    table.publish("default", "followed")
    assert to_sorted_tuples(spark.table("followed")) == []
    merge_snapshot(table, {"a": 1, "b": 2}, "b1")
    crash_once(table)
    with pytest.raises(OSError):
        merge_snapshot(table, {"a": 3, "b": 2}, "b2")
    assert to_sorted_tuples(spark.table("followed")) == [("a", 1), ("b", 2)]
    merge_snapshot(table, {"a": 3, "b": 2}, "b2")
    table.append(
        frame(spark, f"{KEY_VALUE_SCHEMA}, note string", [("c", 2, "wider")]), "b3"
    )
    assert to_sorted_tuples(spark.table("followed")) == [
        ("a", 3, None),
        ("b", 2, None),
        ("c", 2, "wider"),
    ]
    published_files = {
        row[0] for row in spark.table("followed").select(F.input_file_name()).collect()
    }
    assert published_files == set(table.read().inputFiles())
