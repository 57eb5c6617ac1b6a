import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse import Lake
from tallyhouse.functions.dates import midnight
from tallyhouse.layers import histories
from tallyhouse.operators.scd2 import Dimension, as_of_lookup
from tallyhouse.plans import sql
from tallyhouse.plans.histories import (
    LEGACY_FEED,
    NAME_SEGMENT_DIMENSION,
    VALIDITY_COLUMNS,
    scd2_merge_accounts,
    scd2_version_lineage,
)
from tallyhouse.sources.feeds import read_feed
from tests.support import assert_same_rows, batch, database, frame, to_sorted_tuples

UPDATES_SCHEMA = (
    "branch string, id int, name string, note string, data_lote date, seq bigint"
)
NAME_DIMENSION = Dimension(["branch", "id"], ["name"], carried=["note"])


def day(batch_number: int) -> date:
    return batch(batch_number).executed_at.date()


def generate_random_updates(days: int) -> list[tuple]:
    rng = random.Random(0)
    names = ["x", "y", "", None]
    return [
        (
            rng.choice("ab"),
            rng.randrange(6),
            rng.choice(names),
            f"n{seq}",
            day(seq % days + 1),
            seq,
        )
        for seq in range(15 * days)
    ]


def build_expected_history(updates: list[tuple], null_is_change: bool) -> list[tuple]:
    """Build the expected SCD2 history by applying each day's latest row per key in date order."""
    daily_latest = {
        (row[4], *row[:2]): row for row in sorted(updates, key=lambda row: row[5])
    }
    closed, current = [], {}
    for branch, record_id, name, note, batch_date, _ in (
        daily_latest[key] for key in sorted(daily_latest)
    ):
        valid_from = datetime.combine(batch_date, datetime.min.time())
        previous = current.get((branch, record_id))
        if previous and (
            previous[2] == name or (not null_is_change and None in (previous[2], name))
        ):
            continue
        if previous:
            closed.append((*previous, valid_from, False))
        current[branch, record_id] = (branch, record_id, name, note, valid_from)
    return closed + [(*version, None, True) for version in current.values()]


@pytest.mark.parametrize("null_is_change", [True, False])
def test_daily_and_catch_up_merges_produce_same_history(spark, lake, null_is_change):
    dimension = Dimension(
        NAME_DIMENSION.keys,
        NAME_DIMENSION.tracked,
        NAME_DIMENSION.carried,
        null_is_change,
    )
    updates = generate_random_updates(days=4)
    updates_df = frame(spark, UPDATES_SCHEMA, updates)
    for batch_number in (1, 2, 2, 3, 4, 1):
        histories.merge(
            lake,
            "daily",
            updates_df.where(F.col("data_lote") == day(batch_number)),
            dimension,
            batch(batch_number),
        )
    histories.merge(
        lake,
        "caught_up",
        updates_df,
        dimension,
        batch(4),
        effective=midnight("data_lote"),
    )
    for table_name in ("daily", "caught_up"):
        assert_same_rows(
            lake.silver(table_name).read(),
            build_expected_history(updates, null_is_change),
        )


def test_merge_writes_only_closed_and_new_versions(spark, lake):
    initial_rows = [
        ("a", record_id, "x", "old", day(1), record_id) for record_id in (1, 2, 3)
    ]
    incoming_rows = [("a", 1, "y", "new", day(2), 4), ("a", 2, "x", "new", day(2), 5)]
    for batch_number, updates in enumerate((initial_rows, incoming_rows, []), start=1):
        histories.merge(
            lake,
            "people",
            frame(spark, UPDATES_SCHEMA, updates),
            NAME_DIMENSION,
            batch(batch_number),
        )
    changes_df = (
        lake.silver("people")
        .changes_by("b2")
        .select("name", "id", "_registro_atual", "_change")
    )
    assert to_sorted_tuples(changes_df) == [
        ("x", 1, False, "updated"),
        ("y", 1, True, "inserted"),
    ]
    assert to_sorted_tuples(lake.silver("people").changes_by("b3")) == []


def test_merge_supports_adding_a_tracked_column(spark, lake):
    updates_df = frame(spark, UPDATES_SCHEMA, [("a", 1, "x", "note", day(1), 1)])
    histories.merge(lake, "people", updates_df, Dimension(["id"], ["name"]), batch(1))
    histories.merge(
        lake, "people", updates_df, Dimension(["id"], ["name", "note"]), batch(2)
    )
    assert_same_rows(
        lake.silver("people").read().select("note", "_registro_atual"),
        [(None, False), ("note", True)],
    )


def test_carries_all_keeps_untracked_columns_across_schema_evolution(spark, lake):
    dimension = Dimension(["id"], ["name"], carries_all=True)
    initial_df = frame(
        spark, "id int, name string, note string", [(1, "x", "n1"), (2, "x", "n2")]
    )
    evolved_df = frame(
        spark, "id int, name string, city string", [(1, "y", "c1"), (2, "x", "c2")]
    )
    for batch_number, updates_df in ((1, initial_df), (2, evolved_df)):
        histories.merge(
            lake, "people", updates_df, dimension, batch(batch_number), order=()
        )
    history_df = lake.silver("people").read().select("id", "name", "note", "city")
    assert_same_rows(
        history_df, [(1, "x", "n1", None), (1, "y", None, "c1"), (2, "x", "n2", None)]
    )


def test_each_version_matches_its_bronze_source_row(
    spark, lake, rough_dir, monkeypatch
):
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    history_df = scd2_version_lineage(spark, rough_dir)
    assert (
        history_df.drop(*VALIDITY_COLUMNS)
        .exceptAll(lake.bronze("clientes").read())
        .isEmpty()
    )
    assert history_df.where(
        "_data_inicio <> _timestamp_ingestao OR _arquivo_origem NOT LIKE '%clientes%'"
    ).isEmpty()
    segment_only_query = sql.load_job_sql("scd2_merge_customers").replace(
        "r.nome_cliente <> v.nome_cliente OR ", ""
    )
    expected = database(rough_dir).sql(segment_only_query)
    assert_same_rows(history_df.select(expected.columns), expected.fetchall())


def test_each_account_extract_is_merged_as_a_separate_batch(
    spark, lake, small_dir, monkeypatch
):
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    scd2_merge_accounts(spark, small_dir)
    batch_dates = (
        database(small_dir)
        .sql("SELECT DISTINCT data_lote::VARCHAR FROM contas ORDER BY 1")
        .fetchall()
    )
    assert lake.silver("contas").batches() == [
        batch_date for (batch_date,) in batch_dates
    ]


def test_as_of_lookup_handles_many_versions_per_key(spark):
    start = datetime(1950, 1, 1)
    versions = [("a", start + timedelta(days=i), i) for i in range(20_000)]
    versions = frame(
        spark, "key string, _data_inicio timestamp_ntz, number int", versions
    )
    events_df = frame(
        spark, "key string, at timestamp_ntz", [("a", start + timedelta(days=19_000.5))]
    )
    assert (
        as_of_lookup(events_df, versions, ["key"], "at", "match").first().number
        == 19_000
    )


def test_merge_rejects_null_keys_and_backdated_changes_without_committing(spark, lake):
    def merge_update(key: int | None, name: str, batch_number: int) -> None:
        update_df = frame(spark, UPDATES_SCHEMA, [("a", key, name, "", day(1), 1)])
        histories.merge(lake, "people", update_df, NAME_DIMENSION, batch(batch_number))

    merge_update(1, "x", 5)
    with pytest.raises(SparkRuntimeException, match="null key"):
        merge_update(None, "x", 6)
    with pytest.raises(SparkRuntimeException, match="not later"):
        merge_update(1, "y", 4)
    assert lake.silver("people").batches() == ["b5"]


def test_merge_rejects_duplicate_keys_without_ordering_columns(spark, lake):
    def merge_updates(batch_number: int, *updates: tuple) -> None:
        updates_df = frame(spark, "id int, name string", updates)
        histories.merge(
            lake,
            "people",
            updates_df,
            Dimension(["id"], ["name"]),
            batch(batch_number),
            order=(),
        )

    merge_updates(1, (1, "x"), (2, None))
    with pytest.raises(SparkRuntimeException, match="twice"):
        merge_updates(2, (1, "y"), (1, "z"))
    assert_same_rows(
        lake.silver("people").read().select("id", "name"), [(1, "x"), (2, None)]
    )


def test_dimension_requires_keys_and_tracked_columns():
    with pytest.raises(ValueError):
        Dimension(["id"], [])
    with pytest.raises(ValueError):
        Dimension([], ["name"])


def test_merge_late_changes_is_independent_of_batch_order(spark, lake):
    updates = generate_random_updates(days=3)
    updates_df = frame(spark, UPDATES_SCHEMA, updates).withColumn(
        "changed_at", midnight("data_lote")
    )
    for batch_number in (3, 1, 1, 2):
        batch_df = updates_df.where(F.col("data_lote") == day(batch_number))
        histories.merge_late_changes(
            lake, "people", batch_df, "changed_at", NAME_DIMENSION, batch(batch_number)
        )
    assert_same_rows(
        lake.silver("people").read(),
        build_expected_history(updates, null_is_change=True),
    )


def test_withdrawn_delivery_is_excluded_from_backfill_and_prior_snapshot_is_readable(
    spark, lake
):
    updates = generate_random_updates(days=3)
    updates_df = frame(spark, UPDATES_SCHEMA, updates)
    histories.backfill(lake, "people", updates_df, NAME_DIMENSION, batch(4))
    histories.withdraw_delivery(
        lake, "people", updates_df, day(2), NAME_DIMENSION, batch(5)
    )
    expected = build_expected_history(
        [row for row in updates if row[4] != day(2)], null_is_change=True
    )
    assert_same_rows(lake.silver("people").read(), expected)
    assert_same_rows(
        histories.backfill(lake, "people", updates_df, NAME_DIMENSION, batch(6)),
        expected,
    )
    assert_same_rows(
        lake.silver("people").read(as_of="b4"),
        build_expected_history(updates, null_is_change=True),
    )


def test_history_repair_is_idempotent(spark, lake, rough_dir):
    legacy_df = read_feed(spark, rough_dir, LEGACY_FEED)
    repaired_df = histories.repair(
        lake, LEGACY_FEED, legacy_df, NAME_SEGMENT_DIMENSION, batch(1)
    )
    assert_same_rows(
        histories.repair(
            lake, LEGACY_FEED, repaired_df, NAME_SEGMENT_DIMENSION, batch(2)
        ),
        repaired_df,
    )
    assert (
        lake.quarantine(LEGACY_FEED).read().count()
        == legacy_df.where("id_cliente IS NULL").count()
        > 0
    )


def test_as_of_lookup_treats_version_start_as_inclusive(spark):
    versions = [("a", datetime(2024, 1, i), i) for i in range(2, 30)]
    start = datetime(2024, 1, 17)
    timestamps = [
        datetime(2024, 1, 1),
        start - datetime.resolution,
        start,
        datetime(2025, 1, 1),
    ]
    events_df = frame(
        spark,
        "key string, at timestamp_ntz",
        [*(("a", ts) for ts in timestamps), (None, start)],
    )
    versions = frame(
        spark, "key string, _data_inicio timestamp_ntz, number int", versions
    )
    assert_same_rows(
        as_of_lookup(events_df, versions, ["key"], "at", "match").select(
            "number", "match"
        ),
        [
            (29, "latest"),
            (16, "in_force"),
            (17, "in_force"),
            (29, "in_force"),
            (None, "none"),
        ],
    )
