"""Customer spending and account balance reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import anomalies, balances, sketches, spending
from tallyhouse.lake import Lake
from tallyhouse.plans.common import (
    LEDGER_COLUMNS,
    FULL_LOAD_BATCH,
    REPORT_DAY,
    read_current_customers,
    job,
    materialize_trusted_transactions,
    read_trusted_transactions,
)
from tallyhouse.sources.feeds import read_feed

# Date range covered by the ledger.
FIRST_DAY = date(2023, 7, 1)
LAST_DAY = date(2024, 12, 31)


@job
def moving_average_3_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly total and its moving average over their last three active months."""
    return spending.compute_moving_average(read_trusted_transactions(spark, data_dir))


@job
def moving_average_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's gap-filled monthly series and its moving average over three calendar months."""
    return spending.compute_calendar_moving_average(
        read_trusted_transactions(spark, data_dir)
    )


@job
def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of transaction amounts per customer."""
    return anomalies.compute_amount_stats(read_trusted_transactions(spark, data_dir))


@job
def minutes_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes between each transaction and the same customer's previous one."""
    transactions = materialize_trusted_transactions(
        spark, data_dir, "id_transacao", "id_cliente", "data_transacao"
    )
    return spending.minutes_since_previous(transactions)


@job
def customer_rank_in_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total volume within their current segment."""
    return spending.rank_in_segment(
        read_trusted_transactions(spark, data_dir),
        read_current_customers(spark, data_dir),
    )


@job
def monthly_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the top ten ranks per month and segment, with their share and prior-month rank."""
    return spending.rank_monthly_top_customers(
        read_trusted_transactions(spark, data_dir),
        read_current_customers(spark, data_dir),
    )


@job
def inactive_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find current customers who have never transacted or have been inactive for more than 90 days."""
    return spending.inactive_customers(
        read_trusted_transactions(spark, data_dir),
        read_current_customers(spark, data_dir),
        as_of,
    )


@job
def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and transaction volume for each monthly customer cohort in every subsequent month."""
    return spending.compute_cohort_retention(read_trusted_transactions(spark, data_dir))


@job
def monthly_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, active customers, volume and alerts by month and segment."""
    return spending.monthly_risk(
        read_trusted_transactions(spark, data_dir),
        read_current_customers(spark, data_dir),
    )


@job
def running_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running balance after every transaction."""
    return balances.compute_running_balance(
        materialize_trusted_transactions(
            spark, data_dir, "id_transacao", *LEDGER_COLUMNS
        )
    )


@job
def monthly_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly account statements: opening and closing balance, credits, debits and average daily balance."""
    return balances.build_monthly_statements(read_trusted_transactions(spark, data_dir))


@job
def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's reported balance change between extracts against its transactions."""
    return balances.reconcile_balances(
        read_trusted_transactions(spark, data_dir), read_feed(spark, data_dir, "contas")
    )


@job
def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's periods of consecutive days with a negative balance."""
    return balances.find_overdraft_episodes(
        read_trusted_transactions(spark, data_dir), read_feed(spark, data_dir, "contas")
    )


@job
def approx_active_customers(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Estimate distinct customers over the trailing 1, 30 and 90 days from stored daily sketches."""
    daily_sketches = sketches.build_daily_customer_sketches(
        read_trusted_transactions(spark, data_dir)
    )
    stored_sketches = (
        Lake.scratch(spark)
        .gold("clientes_ativos_diario")
        .overwrite(daily_sketches, FULL_LOAD_BATCH.id)
    )
    return sketches.estimate_active_customers(stored_sketches, first, last)


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of amounts per month and segment, for threshold calibration."""
    return sketches.estimate_amount_quantiles(
        read_trusted_transactions(spark, data_dir),
        read_current_customers(spark, data_dir),
    )


@job
def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequent counterparties in the raw feed, with a bounded count error."""
    return sketches.find_frequent_counterparties(
        read_feed(spark, data_dir, "transacoes")
    )
