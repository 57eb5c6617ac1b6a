"""Test hand-calculated examples, result ordering, and the tables that jobs write as side effects."""

from datetime import date, datetime, timedelta
from itertools import product

import pytest

from tallyhouse.analytics import anomalies, bookings, profiling
from tallyhouse.layers import features, star
from tallyhouse.layers.silver import get_trusted_transactions
from tallyhouse.models import fraud
from tallyhouse.plans import common, sql
from tallyhouse.plans.index import JOBS
from tallyhouse.sources.feeds import SCHEMAS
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

START_TIME = datetime(2024, 1, 1)


def build_trusted_transactions(spark, *rows):
    return get_trusted_transactions(make_transactions_df(spark, *rows))


@pytest.mark.parametrize(
    "job, columns",
    [
        ("anomalies_above_3x_mean", ["fator_desvio"]),
        ("monthly_risk_summary", ["mes_referencia", "volume_financeiro_total"]),
    ],
)
def test_reports_are_sorted_descending(spark, small_dir, job, columns):
    sort_keys = [
        [row[name] for name in columns] for row in records(JOBS[job](spark, small_dir))
    ]
    assert len(sort_keys) > 20 and sort_keys == sorted(sort_keys, reverse=True)


def test_transfer_legs_match_one_to_one_within_one_week(spark):
    def make_leg(
        seq: int, transaction_type: str, offset_hours: int, amount: float
    ) -> dict:
        account, counterparty = (
            ("B", "A") if transaction_type == "CREDITO" else ("A", "B")
        )
        overrides = {
            "id_conta": account,
            "id_conta_contraparte": counterparty,
            "valor_transacao": amount,
        }
        return make_transaction_row(
            seq,
            tipo_transacao=transaction_type,
            data_transacao=START_TIME + timedelta(hours=offset_hours),
            **overrides,
        )

    transfer, credit = "TRANSFERENCIA", "CREDITO"
    months_apart = [(1, transfer, 0, 1.0), (2, credit, 9000, 1.0)]
    missing_credit = [
        (3, transfer, 0, 2.0),
        (4, credit, 1, 2.0),
        (5, transfer, 24, 2.0),
        (6, transfer, 48, 2.0),
    ]
    missing_credit += [
        (7, credit, 49, 2.0),
        (8, credit, 500, 2.0),
        (9, transfer, 501, 2.0),
    ]
    window_boundary = [
        (10, transfer, 0, 3.0),
        (11, credit, 168, 3.0),
        (12, transfer, 0, 4.0),
        (13, credit, 169, 4.0),
    ]
    duplicate_credit = [
        (14, transfer, 0, 5.0),
        (15, credit, 1, 5.0),
        (16, credit, 2, 5.0),
    ]
    legs_df = build_trusted_transactions(
        spark,
        *(
            make_leg(*row)
            for row in months_apart
            + missing_credit
            + window_boundary
            + duplicate_credit
        ),
    )
    expected = [(f"T{seq}", "sent", "A") for seq in (1, 5, 12)] + [
        (f"T{seq}", "credited", "A") for seq in (2, 13, 16)
    ]
    assert_same_rows(
        bookings.find_unmatched_legs(legs_df).select("id_transacao", "leg", "payer"),
        expected,
    )


def test_duplicate_charges_require_same_amount_within_ten_minutes(spark):
    overrides = {
        4: {"valor_transacao": 11.0},
        5: {"tipo_transacao": "CREDITO"},
        6: {"tipo_transacao": "CREDITO"},
    }
    minute_offsets = {1: 0, 2: 9, 3: 19, 4: 20, 5: 21, 6: 22}
    timestamps = {
        seq: START_TIME + timedelta(minutes=offset)
        for seq, offset in minute_offsets.items()
    }
    charges_df = build_trusted_transactions(
        spark,
        *(
            make_transaction_row(
                seq, data_transacao=timestamps[seq], **overrides.get(seq, {})
            )
            for seq in timestamps
        ),
    )
    assert to_sorted_tuples(
        bookings.find_duplicate_charges(charges_df).select("id_transacao", "repeats_id")
    ) == [("T2", "T1")]


def test_counts_total_and_exclusive_violations_per_rule(spark):
    df = frame(spark, "a int, b int", [(0, 0), (0, 1), (0, None), (1, 0), (1, 1)])
    counts_df = profiling.count_rule_violations(
        "rows", df, {"a_zero": "a = 0", "b_zero": "b = 0"}
    )
    assert to_sorted_tuples(counts_df) == [
        ("rows", "a_zero", 5, 3, 2),
        ("rows", "b_zero", 5, 2, 1),
    ]


def test_fact_references_dimension_versions_effective_at_transaction_time(spark, lake):
    def make_feed_df(feed: str, key: dict, column: str, *values: str):
        rows = (
            {**key, "seq": n, column: value, "data_lote": date(2024, n, 1)}
            for n, value in enumerate(values, 2)
        )
        return frame(spark, SCHEMAS[feed], rows)

    customers_df = make_feed_df(
        "clientes", {"id_cliente": "C1"}, "segmento_cliente", "VAREJO", "VAREJO", "AGRO"
    )
    accounts_df = make_feed_df(
        "contas", {"id_conta": "A1"}, "tipo_conta", "SALARIO", "CORRENTE"
    )
    transactions_df = build_trusted_transactions(
        spark,
        *(
            make_transaction_row(n, data_transacao=datetime(2024, n, 1))
            for n in (1, 3, 4)
        ),
    )
    fact_df = star.build(lake, transactions_df, customers_df, accounts_df, batch(1))
    versions_df = fact_df.select("id_transacao", "versao_cliente", "versao_conta")
    assert to_sorted_tuples(versions_df) == [
        ("T1", None, None),
        ("T3", 1, 2),
        ("T4", 2, 2),
    ]
    dimension_df = (
        lake.gold(star.CUSTOMER_DIMENSION)
        .read()
        .select("versao_cliente", "segmento_cliente", "_data_fim")
    )
    assert_same_rows(
        dimension_df, [(1, "VAREJO", datetime(2024, 4, 1)), (2, "AGRO", None)]
    )
    dimension_df = (
        lake.gold(star.ACCOUNT_DIMENSION)
        .read()
        .select("versao_conta", "tipo_conta", "_registro_atual")
    )
    assert_same_rows(dimension_df, [(1, "SALARIO", False), (2, "CORRENTE", True)])


def test_multi_pass_trimmed_baselines_for_large_customers_match_duckdb(
    spark, small_dir
):
    transactions_df = common.materialize_trusted_transactions(
        spark, small_dir, "id_cliente", "valor_transacao"
    )
    expected = (
        database(small_dir)
        .sql(sql.load_job_sql("anomalies_iterated_baseline"))
        .fetchall()
    )
    assert any(
        n_kept + n_removed > 100 and n_rounds > 1
        for _, n_kept, n_removed, *_, n_rounds in expected
    )
    assert_same_rows(
        anomalies.compute_trimmed_baselines(transactions_df, max_in_row=100), expected
    )


def test_snapshot_overwrite_preserves_other_partitions_and_old_files(
    spark, lake, crash_once
):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    schema = "snapshot_date date, id_cliente string"
    initial_df = features.store_snapshots(
        lake, frame(spark, schema, [(january, "kept"), (february, "old")]), batch(1)
    )
    crash_once(lake.gold(features.SNAPSHOTS))
    with pytest.raises(OSError):
        features.store_snapshots(
            lake, frame(spark, schema, [(february, "new")]), batch(2)
        )
    assert to_sorted_tuples(features.read_snapshot(lake, february)) == [
        (february, "old")
    ]

    updated_df = features.store_snapshots(
        lake, frame(spark, schema, [(february, "new")]), batch(2)
    )
    assert to_sorted_tuples(updated_df) == [(january, "kept"), (february, "new")]
    assert to_sorted_tuples(initial_df) == [(january, "kept"), (february, "old")]
    assert len(features.read_snapshot(lake, february).inputFiles()) == 1


def test_stored_roc_auc_matches_pairwise_concordance(spark, lake, small_dir):
    transactions_df = common.materialize_trusted_transactions(
        spark, small_dir, "id_transacao", *fraud.INPUT_COLUMNS
    )
    result = fraud.train_and_score(
        lake,
        transactions_df,
        common.read_fraud_reviews(spark, small_dir),
        date(2024, 7, 1),
        batch(1),
    )
    labels = dict(
        database(small_dir).sql(sql.with_shared_definitions("FROM verdicts")).fetchall()
    )
    scores = records(result.scores)
    metrics = records(lake.gold(fraud.QUALITY).read())
    assert {row["ranking"] for row in metrics} == {"fraud_score", "valor_transacao"}
    for row in metrics:
        scores_by_class = (
            [record for record in scores if labels.get(record["id_transacao"]) is label]
            for label in (True, False)
        )
        score_diffs = [
            positive[row["ranking"]] - negative[row["ranking"]]
            for positive, negative in product(*scores_by_class)
        ]
        assert row["auc"] == pytest.approx(
            sum((diff > 0) + (diff == 0) / 2 for diff in score_diffs) / len(score_diffs)
        )
