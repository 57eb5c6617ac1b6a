"""Check how much data each load shuffles when automatic broadcast joins are disabled."""

from collections import Counter
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import profiling
from tallyhouse.layers import balances, bronze, fact, features, medallion, silver
from tallyhouse.models import fraud
from tallyhouse.operators import dedup, joins
from tallyhouse.operators.changes import diff_snapshots
from tallyhouse.plans import gold
from tallyhouse.sources import table
from tallyhouse.sources.feeds import SCHEMAS, TRANSACTION_COLUMNS
from tallyhouse.sources.landing import Replay
from tallyhouse.streaming import monitors
from tests.support import (
    NO_BROADCAST,
    batch,
    executed_plan,
    frame,
    make_transactions_df,
    make_transaction_row,
    settings,
    to_sorted_tuples,
)

ROWS = 2_000


@pytest.fixture
def transactions(spark) -> DataFrame:
    """Return valid transactions in a single month for ten customers with one account each."""
    column_exprs = {
        "seq": "id",
        "id_transacao": "concat('T', id)",
        "id_cliente": "concat('C', id % 10)",
        "id_conta": "concat('A', id % 10)",
    }
    df = make_transactions_df(spark, make_transaction_row(0)).withColumn(
        "id", F.expr(f"explode(sequence(1L, {ROWS}))")
    )
    return df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("id")


def measure_shuffle_ratio(spark: SparkSession, action: Callable[[], object]) -> float:
    """Return the number of shuffle records written by ``action``, divided by ``ROWS``."""
    return (
        sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, action)
        )
        / ROWS
    )


def measure_shuffle_bytes_per_row(
    spark: SparkSession, action: Callable[[], object]
) -> float:
    """Return the number of shuffle bytes written by ``action``, divided by ``ROWS``."""
    return (
        sum(stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action))
        / ROWS
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    job_tag = uuid4().hex
    spark.sparkContext.addJobTag(job_tag)
    try:
        with settings(spark, NO_BROADCAST):
            action()
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert stage_ids
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def test_initial_load_shuffles_rows_and_ids_at_most_once_each(
    spark, lake, transactions
):
    assert (
        measure_shuffle_ratio(
            spark, lambda: silver.upsert_transactions(lake, transactions, batch(1))
        )
        <= 2
    )


@pytest.mark.parametrize(
    ("rows", "digests", "at_most"), [(100, 100, 0.1), (0, 100, 0.1), (0, 0, 1.1)]
)
def test_merge_does_not_shuffle_unchanged_rows(
    spark, lake, transactions, monkeypatch, rows, digests, at_most
):
    monkeypatch.setattr(table, "MAX_BROADCAST_ROWS", rows)
    monkeypatch.setattr(joins, "MAX_BROADCAST_DIGESTS", digests)
    fact_table = lake.gold(fact.FACT, fact.LAYOUT._replace(order=()))
    old_df = fact_table.overwrite(transactions, "b1").where("seq <= 5")
    changes_df = diff_snapshots(
        old_df, old_df.withColumn("valor_transacao", F.lit(1.0)), ["id_transacao"]
    )
    assert (
        measure_shuffle_ratio(
            spark, lambda: fact_table.merge(changes_df, ["id_transacao"], "b2")
        )
        < at_most
    )
    assert to_sorted_tuples(fact_table.read().groupBy("valor_transacao").count()) == [
        (1.0, 5),
        (10.0, ROWS - 5),
    ]


def test_landing_files_and_tables_are_compressed_with_zstandard(
    spark, lake, transactions
):
    source = Replay.prepare(
        transactions, lake.path("landing", "transacoes"), []
    ).waiting(0)
    bronze_df = bronze.ingest(lake, "transacoes", source, batch(1))
    assert {
        path.split(".")[-2]
        for path in source.read(spark).inputFiles() + bronze_df.inputFiles()
    } == {"zstd"}


def make_customer_batch(spark: SparkSession, day: int, name: str) -> DataFrame:
    """Return a single-row customer batch that sets the name of customer C1."""
    metadata = {
        "seq": day,
        "data_alteracao": datetime(2025, 1, day),
        "data_lote": date(2025, 1, day),
    }
    return frame(
        spark,
        SCHEMAS["clientes"],
        [{**metadata, "id_cliente": "C1", "cpf": "1", "nome_cliente": name}],
    )


@pytest.fixture
def loaded(spark, lake, transactions):
    dimensions = {
        "clientes": make_customer_batch(spark, 1, "old"),
        "contas": frame(spark, SCHEMAS["contas"], []),
    }
    medallion.load_silver(lake, {"transacoes": transactions, **dimensions}, batch(1))
    return lake


def test_fact_build_shuffles_transactions_once(spark, loaded):
    assert 1 <= measure_shuffle_ratio(spark, lambda: fact.build(loaded, batch(1))) < 1.2


def test_customer_rename_shuffles_only_affected_fact_rows(spark, loaded, monkeypatch):
    monkeypatch.setattr(table, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_DIGESTS", 5)
    fact.build(loaded, batch(1))
    reassigned_df = make_transactions_df(
        spark, make_transaction_row(ROWS + 1, id_transacao="T1", id_cliente="C2")
    )
    medallion.load_silver(
        loaded,
        {"transacoes": reassigned_df, "clientes": make_customer_batch(spark, 2, "new")},
        batch(2),
    )
    assert measure_shuffle_ratio(spark, lambda: fact.refresh(loaded, batch(2))) < 0.6
    name_counts_df = loaded.gold(fact.FACT).read().groupBy("nome_cliente").count()
    assert dict(to_sorted_tuples(name_counts_df)) == {
        "new": ROWS // 10 - 1,
        None: ROWS - ROWS // 10 + 1,
    }


def test_balances_are_written_without_extra_shuffle(spark, lake, transactions):
    silver.upsert_transactions(
        lake, transactions.withColumn("id_conta", F.col("id_transacao")), batch(1)
    )
    assert (
        measure_shuffle_ratio(
            spark, lambda: balances.refresh(lake, lake.silver("transacoes"), batch(1))
        )
        <= 2
    )


def test_single_customer_feature_refresh_does_not_shuffle_transactions(spark, loaded):
    source_table = loaded.silver("transacoes")
    for batch_number, amount in ((2, 99.0), (3, 1.0)):
        correction_df = make_transactions_df(
            spark,
            make_transaction_row(
                ROWS + batch_number, id_transacao="T1", valor_transacao=amount
            ),
        )
        silver.upsert_transactions(loaded, correction_df, batch(batch_number))
        assert (
            measure_shuffle_ratio(
                spark,
                partial(features.refresh, loaded, source_table, batch(batch_number)),
            )
            < 0.1
        )
    assert to_sorted_tuples(
        loaded.gold(features.FEATURES).read().select(features.LARGEST).distinct()
    ) == [(10,)]


def test_correction_does_not_shuffle_its_month_partition(spark, loaded):
    correction_df = make_transactions_df(
        spark, make_transaction_row(ROWS + 1, id_transacao="T1", valor_transacao=1.0)
    )
    assert (
        measure_shuffle_ratio(
            spark, lambda: silver.upsert_transactions(loaded, correction_df, batch(2))
        )
        < 1.1
    )
    changes_df = loaded.silver("transacoes").changes_by("b2")
    assert to_sorted_tuples(
        changes_df.select("id_transacao", "_change", "_old.seq")
    ) == [("T1", "updated", 1)]


def test_value_counts_respects_cells_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(profiling, "CELLS_PER_TASK", 100)
    counts_df = profiling.value_counts(
        spark.range(ROWS, numPartitions=1).selectExpr("id AS part", "0 AS value")
    )
    rows = to_sorted_tuples(counts_df.select(F.spark_partition_id(), "n"))
    assert max(Counter(partition_id for partition_id, _ in rows).values()) <= 100
    assert Counter(n for _, n in rows) == {1: ROWS, ROWS: 1}


def test_monitor_deduplicates_micro_batch_with_single_shuffle(
    spark, lake, transactions, monkeypatch
):
    plans, counts = [], []
    monkeypatch.setattr(
        monitors, "materialize", lambda df: plans.append(executed_plan(df)) or df
    )
    monkeypatch.setattr(
        monitors,
        "start",
        lambda lake, name, df, handler, interval: handler(df, batch(len(plans) + 1)),
    )
    with settings(spark, NO_BROADCAST):
        for batch_df in (transactions.where("seq <= 5"), transactions):
            monitors._start_monitor(
                lake,
                "test",
                batch_df,
                "id_cliente",
                lambda new_df, _: counts.append(new_df.count()),
                None,
            )
    assert counts == [5, ROWS - 5]
    assert plans[1].partition("WindowGroupLimit")[0].count("Exchange") == 0


def test_scoring_only_transactions_are_not_shuffled_for_label_join(
    spark, lake, transactions
):
    # The fraud labels are synthetic.
    review_rows = [
        (seq, f"T{seq}", datetime(2024, 5, 2), seq % 2 == 0) for seq in range(1, 11)
    ]
    reviews_df = frame(spark, SCHEMAS["analises_fraude"], review_rows)
    event_time = F.expr("timestampadd(DAY, seq, data_transacao)")
    daily_df = silver.with_decimal_amount(transactions).withColumn(
        "data_transacao", event_time
    )
    assert (
        measure_shuffle_ratio(
            spark,
            lambda: fraud.train_and_score(
                lake, daily_df, reviews_df, date(2024, 6, 1), batch(1)
            ),
        )
        < 3
    )
    assert lake.gold(fraud.SCORES).read().count() == ROWS - 30


def test_initial_load_shuffles_full_rows_only_for_duplicate_ids(
    spark, lake, transactions
):
    wide_df = transactions.withColumn(
        "id_conta_contraparte", F.sha2("id_transacao", 512)
    )
    correction = make_transaction_row(
        ROWS + 1, id_transacao="T1", valor_transacao=1.0, data_lote=date(2024, 6, 1)
    )
    source_df = wide_df.union(make_transactions_df(spark, correction))
    assert (
        measure_shuffle_bytes_per_row(
            spark, lambda: silver.upsert_transactions(lake, source_df, batch(1))
        )
        < 40
    )
    counts_df = (
        lake.silver("transacoes")
        .read()
        .groupBy("valor_transacao", "first_delivery")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [
        (1, date(2024, 5, 2), 1),
        (10, date(2024, 5, 2), ROWS - 1),
    ]


@pytest.mark.parametrize(("word_bits", "n_single"), [(dedup.WORD_BITS, 1000), (0, 0)])
def test_detects_all_duplicate_keys_even_when_filter_is_saturated(
    spark, monkeypatch, word_bits, n_single
):
    monkeypatch.setattr(dedup, "WORD_BITS", word_bits)
    df = spark.range(3000).selectExpr("string(nullif(id % 2000, 0)) AS key")
    candidates_df, unique_df = dedup.split_duplicate_candidates(df, ["key"])
    assert (candidates_df.count(), unique_df.count()) == (3000 - n_single, n_single)
    assert unique_df.where("key IS NULL OR int(key) < 1000").isEmpty()


def test_initial_load_writes_id_index_without_extra_shuffle(spark, lake, transactions):
    source_df = transactions.union(transactions.where("seq <= 5"))
    assert (
        measure_shuffle_ratio(
            spark, lambda: silver.upsert_transactions(lake, source_df, batch(1))
        )
        < 1.1
    )
    id_index_df = lake.table("state", silver.TRANSACTION_IDS).read()
    assert to_sorted_tuples(id_index_df.select("id_transacao")) == to_sorted_tuples(
        transactions.select("id_transacao")
    )


def test_fact_build_adds_day_and_month_after_join(loaded, monkeypatch):
    original_join = fact.with_current_attributes
    join_input_columns = []

    def spy_join(transactions, *histories):
        join_input_columns.extend(transactions.columns)
        return original_join(transactions, *histories)

    monkeypatch.setattr(fact, "with_current_attributes", spy_join)
    fact_df = fact.build(loaded, batch(1))
    assert join_input_columns == list(TRANSACTION_COLUMNS)
    assert to_sorted_tuples(fact_df.groupBy(fact.DAY, table.MONTH).count()) == [
        (date(2024, 5, 1), 202405, ROWS)
    ]


def test_point_in_time_fact_shuffles_transactions_twice_without_customer_names(
    spark, transactions, tmp_path
):
    feeds = {
        "transacoes": transactions.withColumn(
            "canal_transacao", F.sha2("id_transacao", 512)
        ),
        "clientes": make_customer_batch(
            spark, 1, "".join(uuid4().hex for _ in range(100))
        ),
        "contas": frame(
            spark,
            SCHEMAS["contas"],
            [{"seq": 1, "id_conta": "A1", "data_lote": date(2024, 1, 1)}],
        ),
    }
    for name, df in feeds.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert (
        measure_shuffle_bytes_per_row(
            spark, lambda: gold.fact_point_in_time(spark, str(tmp_path))
        )
        < 3 * 128
    )
