"""Check that sketch estimates stay within their documented error bounds of the exact results."""

import pytest

from tallyhouse.analytics import sketches
from tallyhouse.plans import reports, sql
from tallyhouse.plans.reports import FIRST_DAY, LAST_DAY
from tests.support import database, to_sorted_tuples


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return database(data_dir).sql(sql.with_shared_definitions(query)).fetchall()


def test_active_customer_estimates_cover_exactly_the_periods_with_activity(
    spark, data_dir
):
    query = f"""
        SELECT day + back::INT AS last_day, period, every, if(every, NULL, canal_transacao), count(DISTINCT id_cliente)
        FROM trusted, range(90) r(back), unnest([1, 30, 90]) p(period), unnest([true, false]) e(every)
        WHERE back < period AND id_cliente IS NOT NULL AND last_day BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'
        GROUP BY ALL"""
    exact_counts = {row[:-1]: row[-1] for row in run_exact_query(data_dir, query)}
    estimates = to_sorted_tuples(reports.approx_active_customers(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    assert {row[:-1]: row[-1] for row in estimates} == pytest.approx(
        exact_counts, rel=0.03, abs=2
    )


def test_active_customer_estimates_are_within_tolerance_at_high_cardinality(spark):
    transactions_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS id_cliente",
        f"to_timestamp_ntz(DATE '{FIRST_DAY}' + int(id DIV 100000) * 20) AS data_transacao",
        "'APP' AS canal_transacao",
    )
    estimates_df = sketches.estimate_active_customers(
        sketches.build_daily_customer_sketches(transactions_df), FIRST_DAY, LAST_DAY
    )
    last_active_day_df = estimates_df.where(
        f"all_channels AND day = DATE '{FIRST_DAY}' + 40"
    ).select("period_days", "n_customers")
    assert dict(to_sorted_tuples(last_active_day_df)) == pytest.approx(
        {1: 100_000, 30: 200_000, 90: 200_000}, rel=0.03
    )


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    sorted_amounts_expr = "list(amount::DOUBLE ORDER BY amount)"
    groups = run_exact_query(
        data_dir,
        f"SELECT mes, segmento_cliente, {sorted_amounts_expr} FROM enriched GROUP BY ALL",
    )
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(reports.approx_amount_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(groups)
    for month, segment, amounts in groups:
        n, *quantiles = estimates[month, segment]
        assert n == len(amounts)
        for probability, estimate in zip(
            sketches.QUANTILES.values(), quantiles, strict=True
        ):
            acceptable_amounts = [
                amount
                for rank, amount in enumerate(amounts, start=1)
                if abs(rank - probability * n) <= 0.001 * n + 1
            ]
            assert estimate in acceptable_amounts


def test_finds_frequent_counterparties_when_cardinality_exceeds_sketch_capacity(spark):
    transactions_df = spark.range(200_000).selectExpr(
        "if(id % 50 = 1, NULL, TIMESTAMP_NTZ '2024-01-15') AS data_transacao",
        "string(CASE id % 4 WHEN 0 THEN 200000 DIV (id + 1) WHEN 1 THEN NULL ELSE -id END) AS id_conta_contraparte",
    )
    exact_counts = dict(
        to_sorted_tuples(
            transactions_df.dropna().groupBy("id_conta_contraparte").count()
        )
    )
    n_rows = sum(exact_counts.values())
    estimates = {
        account: (n, estimate)
        for _, account, n, estimate in to_sorted_tuples(
            sketches.find_frequent_counterparties(transactions_df)
        )
    }
    assert len(exact_counts) > 10 * sketches.TRACKED_COUNTERPARTIES
    assert {
        account for account, count in exact_counts.items() if count >= 0.002 * n_rows
    } <= set(estimates)
    for account, (n, estimate) in estimates.items():
        assert (
            n == n_rows
            and exact_counts[account] >= 0.001 * n_rows
            and abs(estimate - exact_counts[account]) <= 0.001 * n_rows
        )
