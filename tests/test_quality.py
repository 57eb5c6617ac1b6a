import math
from pathlib import Path

import pytest

from tallyhouse.analytics.profiling import evaluate_configured_rules
from tallyhouse.layers import quarantine, silver
from tallyhouse.operators import quality
from tallyhouse.plans import validation
from tallyhouse.policy import RULES_WITH_REVERSALS, TRANSACTION_RULES
from tallyhouse.sources.feeds import SCHEMAS
from tests.support import (
    assert_same_rows,
    batch,
    database,
    executed_plan,
    frame,
    make_transactions_df,
    make_transaction_row,
    records,
    to_sorted_tuples,
)

RULES = {"no_id": "id IS NULL", "negative": "amount < 0"}


@pytest.fixture
def rows(spark):
    return frame(
        spark,
        "id string, amount double",
        [("a", 1.0), ("b", None), (None, 2.0), (None, -3.0)],
    )


@pytest.mark.parametrize("n_rules, n_rejected", [(0, 0), (1, 2), (2, 2)])
def test_split_classifies_each_row_as_valid_or_rejected(rows, n_rules, n_rejected):
    valid_df, rejected_df = quality.split(rows, dict(list(RULES.items())[:n_rules]))
    assert rejected_df.count() == n_rejected
    assert_same_rows(valid_df.union(rejected_df.drop(quality.REJECTION_REASONS)), rows)


def test_split_lists_reasons_in_rule_order_without_shuffle(rows):
    rejected_df = quality.split(rows, RULES).rejected
    assert_same_rows(
        rejected_df, [(None, 2.0, ["no_id"]), (None, -3.0, ["no_id", "negative"])]
    )
    assert "Exchange" not in executed_plan(rejected_df)


def test_null_condition_fails_only_strict_rules(rows):
    assert to_sorted_tuples(quality.split(rows, RULES).valid.select("id")) == [
        ("a",),
        ("b",),
    ]
    assert to_sorted_tuples(
        quality.split(rows, quality.make_nulls_fail(RULES)).valid.select("id")
    ) == [("a",)]


def test_transaction_rules_validate_boundary_amounts(spark):
    amounts = [0.001, 999_999_999_999.99, 0.0, -1.0, 1e12, math.nan, None]
    transactions_df = make_transactions_df(
        spark,
        *(
            make_transaction_row(seq, valor_transacao=amount)
            for seq, amount in enumerate(amounts)
        ),
    )
    rejected_df = quality.split(transactions_df, TRANSACTION_RULES).rejected.select(
        "seq", quality.REJECTION_REASONS
    )
    invalid = ["valor_invalido"]
    unreadable = ["valor_ilegivel"]
    assert dict(to_sorted_tuples(rejected_df)) == {
        2: invalid,
        3: invalid,
        4: unreadable,
        5: unreadable,
        6: unreadable,
    }


def test_quarantine_is_idempotent_and_allows_new_columns(lake, rows):
    for _ in range(2):
        result = quarantine.enforce_rules(lake, "rows", rows, RULES, batch(1))
    assert (result.n_valid, result.n_rejected, result.n_failed) == (
        2,
        2,
        {"no_id": 2, "negative": 1},
    )
    quarantine.enforce_rules(
        lake, "rows", rows.selectExpr("*", "'x' AS note"), RULES, batch(2)
    )
    quarantined_df = lake.quarantine("rows").read().select("_batch_id", "note")
    assert to_sorted_tuples(quarantined_df) == [
        ("b1", None),
        ("b1", None),
        ("b2", "x"),
        ("b2", "x"),
    ]


def test_clean_batch_writes_no_quarantine_table(lake, rows):
    assert (
        quarantine.enforce_rules(
            lake, "rows", rows.where("id = 'a'"), RULES, batch(1)
        ).n_valid
        == 1
    )
    assert not Path(lake.quarantine("rows").path).exists()


@pytest.mark.parametrize(
    "condition",
    [
        "amount <",
        "other > 0",
        "amount",
        "sum(amount) > 0",
        "explode(array(true))",
        "rand() < 0.5",
        "(SELECT true)",
    ],
)
def test_load_requires_deterministic_row_level_predicates(lake, rows, condition):
    with pytest.raises(ValueError, match="faulty"):
        quarantine.store_valid_and_quarantined(
            lake, "rows", rows, {**RULES, "faulty": condition}, batch(1)
        )
    assert not Path(lake.root).exists()


@pytest.mark.parametrize(
    "condition, n_rejected, n_scans",
    [("id < 0", 0, 1), ("id < 3", 3, 2), ("id < 99", 10, 2)],
)
def test_batch_is_scanned_once_if_clean_and_twice_otherwise(
    spark, lake, condition, n_rejected, n_scans
):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    source_df = spark.range(10, numPartitions=1).mapInArrow(count_scans, "id long")
    result = quarantine.store_valid_and_quarantined(
        lake, "rows", source_df, {"low": condition}, batch(1)
    )
    assert (result.n_valid, result.n_failed, scan_count.value) == (
        10 - n_rejected,
        {"low": n_rejected},
        n_scans,
    )
    assert (
        quarantine.store_valid_and_quarantined(
            lake, "rows", source_df, {"low": condition}, batch(1)
        ).n_rejected
        == n_rejected
    )


def create_rules_df(spark, conditions):
    rules = [
        (rule_id, "rows", "rule", condition, True)
        for rule_id, condition in enumerate(conditions)
    ]
    return frame(spark, SCHEMAS["regras_qualidade"], rules)


def test_rules_with_subqueries_or_invalid_patterns_or_formats_are_marked_broken(
    spark, rows
):
    invalid_conditions = [
        "id RLIKE '['",
        "size(split(id, '(')) > 1",
        "format_string('%d', amount) = '0'",
    ]
    invalid_conditions += [
        "xpath_boolean(id, '/a')",
        "amount IN (SELECT * FROM range(3))",
    ]
    results_df = evaluate_configured_rules(
        create_rules_df(spark, [*invalid_conditions, "amount < 0"]), {"rows": rows}
    )
    assert to_sorted_tuples(results_df.select("status", "n_failed")) == [
        ("broken", None)
    ] * 5 + [("ok", 1)]


def test_rule_evaluation_propagates_table_read_errors(spark, tmp_path):
    (tmp_path / "rows.parquet").write_text("deliberately not a Parquet file")
    corrupt_df = spark.read.schema("amount double").parquet(
        str(tmp_path / "rows.parquet")
    )
    with pytest.raises(quality.SPARK_ERRORS):
        evaluate_configured_rules(
            create_rules_df(spark, ["amount < 0"]), {"rows": corrupt_df}
        )


def test_evaluates_large_rule_sets(spark, rows):
    results_df = evaluate_configured_rules(
        create_rules_df(spark, ["amount < 0", "id IS NULL"] * 5_001), {"rows": rows}
    )
    assert to_sorted_tuples(results_df.groupBy("status", "n_failed").count()) == [
        ("ok", 1, 5_001),
        ("ok", 2, 5_001),
    ]


def test_broken_configured_rule_does_not_affect_other_rules(spark, rows):
    invalid_conditions = [
        "amount <",
        "other > 0",
        "amount",
        "max(amount) > 0",
        "int(id) > 0",
        "1 / (amount - 2) > 0",
        "",
    ]
    conditions = ["amount < 0", *invalid_conditions, "amount < 0"]
    rules = [
        (rule_id, "rows", "rule", condition, True)
        for rule_id, condition in enumerate(conditions)
    ]
    rules += [(20, "ROWS", "rule", "true", True), (21, "rows", "rule", "true", False)]
    results_df = evaluate_configured_rules(
        frame(spark, SCHEMAS["regras_qualidade"], rules), {"rows": rows}
    )
    expected = [(rule_id, "ok", 4, 1, 1) for rule_id in (0, 8)]
    expected += [
        (rule_id, "broken", None, None, None) for rule_id in (*range(1, 8), 20)
    ]
    assert_same_rows(results_df.drop("tabela", "nome_regra"), expected)


def test_configured_rule_counts_match_duckdb(spark, small_dir):
    results = records(validation.quality_configured_rules(spark, small_dir))
    db = database(small_dir)
    conditions = dict(
        db.sql(
            "SELECT id_regra, expressao FROM regras_qualidade WHERE ativa"
        ).fetchall()
    )
    assert sorted(result["id_regra"] for result in results) == sorted(conditions)
    ok_results = [result for result in results if result["status"] == "ok"]
    assert len(ok_results) == len(results) - 3
    for result in ok_results:
        outcomes_sql = (
            f"SELECT {conditions[result['id_regra']]} AS bad FROM {result['tabela']}"
        )
        counts = db.sql(
            f"SELECT count(*), count(*) FILTER (bad), count(*) - count(bad) FROM ({outcomes_sql})"
        )
        assert [
            (result["n_rows"], result["n_failed"], result["n_unknown"])
        ] == counts.fetchall()


def test_quarantine_reprocessing_matches_fresh_load_and_is_idempotent(spark, lake):
    transactions_df = make_transactions_df(
        spark,
        make_transaction_row(1),
        make_transaction_row(2, id_transacao="T1", valor_transacao=-10.0),
        make_transaction_row(3, valor_transacao=-5.0),
        make_transaction_row(4, id_transacao="T3"),
        make_transaction_row(5, valor_transacao=0.0),
    )
    silver.load_transactions(lake, transactions_df, batch(1))
    outcomes = [
        silver.reprocess_quarantine(lake, RULES_WITH_REVERSALS, batch(batch_number))
        for batch_number in (2, 2, 3)
    ]
    first_df, retry_df, second_df = (
        df.select("seq", "outcome", "replaces_seq") for df in outcomes
    )
    assert_same_rows(
        first_df, [(2, "released", 1), (3, "superseded", None), (5, "held", None)]
    )
    assert_same_rows(retry_df, first_df)
    assert to_sorted_tuples(second_df) == [(5, "held", None)]
    assert to_sorted_tuples(
        lake.silver("transacoes").read().select("id_transacao", "seq")
    ) == [("T1", 2), ("T3", 4)]
    assert to_sorted_tuples(lake.quarantine("transacoes").read().select("seq")) == [
        (5,)
    ]
