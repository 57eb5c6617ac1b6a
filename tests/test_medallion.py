"""Check that incremental loads match a full load, regardless of batch boundaries or failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse import Lake
from tallyhouse.layers import balances, fact, features, medallion, silver
from tallyhouse.layers.medallion import FEEDS
from tallyhouse.plans import sql
from tallyhouse.sources.feeds import SCHEMAS, get_feed_source, read_feed
from tallyhouse.sources.landing import Replay
from tests.support import (
    assert_same_rows,
    batch,
    database,
    frame,
    make_transactions_df,
    make_transaction_row,
    records,
    to_sorted_tuples,
)


def test_run_batch_resumes_after_failure_in_any_layer(
    spark, lake, rough_dir, crash_once
):
    replays = {
        feed: Replay.prepare(
            read_feed(spark, rough_dir, feed),
            lake.path("landing", feed),
            [date(2024, 6, 1)],
        )
        for feed in ("transacoes", "clientes")
    }
    first_sources, second_sources = (
        {feed: replay.waiting(i) for feed, replay in replays.items()} for i in (0, 1)
    )
    medallion.run_batch(
        lake,
        batch(1),
        {**first_sources, "contas": get_feed_source(rough_dir, "contas")},
    )
    initial_fact_rows = to_sorted_tuples(lake.gold(fact.FACT).read())

    for table in (
        *(lake.table(layer, "transacoes") for layer in ("bronze", "silver")),
        lake.gold(fact.FACT),
    ):
        crash_once(table)
        with pytest.raises(OSError):
            medallion.run_batch(lake, batch(2), second_sources)
        assert_same_rows(lake.gold(fact.FACT).read(), initial_fact_rows)
    for _ in range(2):
        medallion.run_batch(lake, batch(2), second_sources)

    def get_expected_rows(job: str) -> list[tuple]:
        return database(rough_dir).sql(sql.load_job_sql(job)).fetchall()

    assert_same_rows(
        lake.gold(fact.FACT).read().select(*fact.FACT_COLUMNS),
        get_expected_rows("gold_fact_transactions"),
    )
    features_df = lake.gold(features.FEATURES).read().drop(features.PROCESSED_AT)
    assert_same_rows(
        features_df, [row[:-1] for row in get_expected_rows("gold_customer_features")]
    )
    expected_summary = [
        row
        for row in get_expected_rows("medallion_full_run")
        if row[:2] != ("silver", "clientes")
    ]
    assert_same_rows(
        medallion.summarise_tables(lake).where(
            "layer <> 'silver' OR table_name <> 'clientes'"
        ),
        expected_summary,
    )


def test_run_batch_reports_unknown_and_missing_feeds(lake, rough_dir):
    sources = {feed: get_feed_source(rough_dir, feed) for feed in FEEDS}
    with pytest.raises(ValueError, match="cartoes"):
        medallion.run_batch(lake, batch(1), {**sources, "cartoes": sources["contas"]})
    with pytest.raises(ValueError, match="clientes, contas"):
        medallion.run_batch(lake, batch(1), {"transacoes": sources["transacoes"]})


def test_late_arriving_older_row_only_updates_first_delivery(spark, lake):
    silver.upsert_transactions(
        lake,
        make_transactions_df(spark, make_transaction_row(5), make_transaction_row(6)),
        batch(1),
    )
    older_row = make_transaction_row(
        9, id_transacao="T5", valor_transacao=99.0, data_lote=date(2024, 4, 1)
    )
    silver.upsert_transactions(
        lake, make_transactions_df(spark, older_row, make_transaction_row(6)), batch(2)
    )
    changes_df = (
        lake.silver("transacoes")
        .changes_by("b2")
        .select("seq", "valor_transacao", "first_delivery", "_batch_id")
    )
    assert to_sorted_tuples(changes_df) == [(5, 10, date(2024, 4, 1), "b1")]


@pytest.mark.parametrize(
    "dying", [("silver", silver.TRANSACTIONS), ("state", silver.TRANSACTION_IDS)]
)
def test_correction_updates_row_after_failed_initial_load_is_retried(
    spark, lake, crash_once, dying
):
    initial_df = make_transactions_df(
        spark,
        make_transaction_row(1),
        make_transaction_row(2),
        make_transaction_row(3, valor_transacao=None),
    )
    crash_once(lake.table(*dying))
    with pytest.raises(OSError):
        silver.load_transactions(lake, initial_df, batch(1))
    validation_result = silver.load_transactions(lake, initial_df, batch(1))
    silver.load_transactions(
        lake,
        make_transactions_df(
            spark, make_transaction_row(4, id_transacao="T1", valor_transacao=1.0)
        ),
        batch(2),
    )
    assert (validation_result.n_valid, validation_result.n_rejected) == (2, 1)
    assert to_sorted_tuples(
        lake.silver("transacoes").read().select("id_transacao", "valor_transacao")
    ) == [("T1", 1), ("T2", 10)]


def test_correction_retracts_old_values_from_features_and_balances(spark, lake):
    def make_timestamp(day: int) -> datetime:
        return datetime(2024, 5, day)

    initial_rows = [
        make_transaction_row(
            1, data_transacao=make_timestamp(1), valor_transacao=20_000.0
        ),
        make_transaction_row(2, data_transacao=make_timestamp(3), valor_transacao=5.0),
        make_transaction_row(3, id_cliente="leaves", id_conta="A2"),
        make_transaction_row(4, id_cliente="quiet", id_conta="A3"),
    ]
    corrections = [
        make_transaction_row(
            5, id_transacao="T1", data_transacao=make_timestamp(2), valor_transacao=1.0
        ),
        make_transaction_row(6, id_transacao="T3", id_cliente=None, id_conta="A2"),
        make_transaction_row(7, id_transacao="T4", id_cliente="quiet", id_conta="A3"),
    ]
    for batch_number, rows in ((1, initial_rows), (2, corrections), (2, corrections)):
        silver.upsert_transactions(
            lake, make_transactions_df(spark, *rows), batch(batch_number)
        )
        features.refresh(lake, lake.silver("transacoes"), batch(batch_number))
        balances.refresh(lake, lake.silver("transacoes"), batch(batch_number))

    noon = datetime(2024, 5, 1, 12)
    built_at = batch(1).executed_at
    refreshed_at = batch(2).executed_at
    assert_same_rows(
        lake.gold(features.FEATURES).read(),
        [
            ("C1", 2, 6, 3, 5, make_timestamp(3), 0, refreshed_at),
            ("quiet", 1, 10, 10, 10, noon, 0, built_at),
            (None, 1, 10, 10, 10, noon, 0, refreshed_at),
        ],
    )
    restated_df = (
        lake.gold(balances.BALANCES)
        .changes_by("b2")
        .selectExpr("day(day)", "_change", "closing_balance")
    )
    assert_same_rows(
        restated_df, [(1, "deleted", -20_000), (2, "inserted", -1), (3, "updated", -6)]
    )


def test_independently_scheduled_refreshes_apply_each_change_exactly_once(spark, lake):
    transactions_table = lake.silver("transacoes")
    for load_batch, refresh_batch in ((1, 1), (2, 3), (4, 5)):
        silver.upsert_transactions(
            lake,
            make_transactions_df(spark, make_transaction_row(load_batch)),
            batch(load_batch),
        )
        features.refresh(lake, transactions_table, batch(refresh_batch))
    features_table = lake.gold(features.FEATURES)
    assert to_sorted_tuples(
        features_table.read().select(features.COUNT, features.VOLUME)
    ) == [(3, 30)]
    assert to_sorted_tuples(features_table.changes_by("b5").select("_change")) == [
        ("updated",)
    ]


def test_fact_refresh_writes_only_changed_rows(spark, lake):
    def make_customers_df(seq: int, **names_by_id: str):
        common_fields = {"seq": seq, "email": f"box{seq}@mail.example"}
        rows = [
            {**common_fields, "id_cliente": key, "nome_cliente": name}
            for key, name in names_by_id.items()
        ]
        return frame(spark, SCHEMAS["clientes"], rows)

    transactions_df = make_transactions_df(
        spark, *(make_transaction_row(seq, id_cliente=f"C{seq}") for seq in (1, 2, 3))
    )
    empty_accounts_df = frame(spark, SCHEMAS["contas"], [])
    initial_feeds = {
        "transacoes": transactions_df,
        "clientes": make_customers_df(1, C1="a", C2="b"),
        "contas": empty_accounts_df,
    }
    medallion.load_silver(lake, initial_feeds, batch(1))
    fact.refresh(lake, batch(1))
    medallion.load_silver(
        lake, {"clientes": make_customers_df(2, C1=None, C2="b")}, batch(2)
    )
    medallion.load_silver(lake, {"clientes": make_customers_df(3, C3="late")}, batch(3))
    fact.refresh(lake, batch(3))
    changes_df = (
        lake.gold(fact.FACT)
        .changes_by("b3")
        .select("id_transacao", "nome_cliente", "_change")
    )
    assert to_sorted_tuples(changes_df) == [
        ("T1", None, "updated"),
        ("T3", "late", "updated"),
    ]


@contextmanager
def unreadable(lake: Lake, *months: int) -> Iterator[None]:
    """Temporarily corrupt every Parquet file in the given month partitions so that any read of them fails."""
    backups = {
        file: file.read_bytes()
        for month in months
        for file in Path(lake.root).rglob(f"*={month}/*.parquet")
    }
    assert {file.parts[-4] for file in backups} == {
        "transacoes",
        fact.FACT,
        balances.BALANCES,
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def test_inserts_skip_existing_partitions_and_corrections_skip_earlier_partitions(
    spark, lake
):
    def load_batch(batch_number: int, *rows: dict) -> None:
        silver.upsert_transactions(
            lake, make_transactions_df(spark, *rows), batch(batch_number)
        )
        fact.refresh(lake, batch(batch_number))
        balances.refresh(lake, lake.silver("transacoes"), batch(batch_number))

    def make_row(seq: int, month: int, **overrides) -> dict:
        return make_transaction_row(
            seq, data_transacao=datetime(2024, month, 1), **overrides
        )

    medallion.load_silver(
        lake,
        {feed: frame(spark, SCHEMAS[feed], []) for feed in ("clientes", "contas")},
        batch(1),
    )
    load_batch(1, *(make_row(month, month) for month in (1, 2, 3, 4)))
    with unreadable(lake, 202401, 202402, 202403, 202404):
        load_batch(2, make_row(5, 5))
    with unreadable(lake, 202401, 202402):
        load_batch(3, make_row(6, 3, id_transacao="T3", valor_transacao=1.0))
    # Reassigning T5 removes A1's latest daily balance, so the next load must resume from the previous one.
    load_batch(4, make_row(7, 5, id_transacao="T5", id_conta="A2"))
    load_batch(5, make_row(8, 6))

    expected_amounts = [
        ("T1", 10),
        ("T2", 10),
        ("T3", 1),
        ("T4", 10),
        ("T5", 10),
        ("T8", 10),
    ]
    assert (
        to_sorted_tuples(
            lake.gold(fact.FACT).read().select("id_transacao", "valor_transacao")
        )
        == expected_amounts
    )
    balances_df = (
        lake.gold(balances.BALANCES)
        .read()
        .where("id_conta = 'A1'")
        .selectExpr("month(day)", "closing_balance")
    )
    assert to_sorted_tuples(balances_df) == [
        (1, -10),
        (2, -20),
        (3, -21),
        (4, -31),
        (6, -41),
    ]


def test_scratch_lake_is_unique_empty_and_under_checkpoint_dir(spark):
    first_lake = Lake.scratch(spark)
    second_lake = Lake.scratch(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_lake.root != second_lake.root and first_lake.root.startswith(
        checkpoint_dir
    )
    assert [
        row["n_rows"] for row in records(medallion.summarise_tables(first_lake))
    ] == [0] * 11
