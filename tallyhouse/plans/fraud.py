"""Rule-based fraud and compliance jobs for individual customers and the transfer network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import alerts, anomalies, networks, tracing, velocity
from tallyhouse.lake import Lake
from tallyhouse.layers.silver import TRANSACTIONS, get_trusted_transactions_above
from tallyhouse.plans.common import (
    LEDGER_COLUMNS,
    FULL_LOAD_BATCH,
    SPENDING_COLUMNS,
    read_current_customers,
    job,
    read_fraud_reviews,
    materialize_trusted_transactions,
    read_trusted_transactions,
)
from tallyhouse.policy import ALERT_AMOUNT, HIGH_VALUE_THRESHOLD
from tallyhouse.sources.feeds import read_feed

# The alert thresholds were calibrated on transactions before this date.
CALIBRATION_CUTOFF = date(2024, 1, 1)


@job
def anomalies_above_3x_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions above three times the customer's mean amount, most anomalous first."""
    return anomalies.find_above_mean(
        materialize_trusted_transactions(
            spark, data_dir, "id_transacao", *SPENDING_COLUMNS
        )
    )


@job
def anomalies_against_prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous amounts using only the customer's prior transactions, as a real-time monitor would."""
    return anomalies.find_above_prior_mean(
        materialize_trusted_transactions(
            spark, data_dir, "id_transacao", *SPENDING_COLUMNS
        )
    )


@job
def anomalies_iterated_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's baseline by removing outliers until none remain, so one cannot mask another."""
    return anomalies.compute_trimmed_baselines(
        materialize_trusted_transactions(
            spark, data_dir, "id_cliente", "valor_transacao"
        )
    )


@job
def transaction_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the customer's recent activity and a new-counterparty flag."""
    transactions = materialize_trusted_transactions(
        spark, data_dir, "id_transacao", *SPENDING_COLUMNS, "id_conta_contraparte"
    )
    return velocity.compute_transaction_velocity(transactions)


@job
def split_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a customer's transactions, each within the high-value threshold, sum above the alert amount."""
    return alerts.detect_structuring(read_trusted_transactions(spark, data_dir))


@job
def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who reactivated after more than 90 inactive days, with their first-week volume."""
    return alerts.detect_reactivations(read_trusted_transactions(spark, data_dir))


@job
def pass_through_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-value credits that were almost entirely moved out of the account within a day."""
    return alerts.detect_pass_throughs(
        materialize_trusted_transactions(
            spark, data_dir, "id_transacao", *LEDGER_COLUMNS
        )
    )


@job
def fraud_review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ranked worklist of standard alerts awaiting an analyst verdict, with one case per customer."""
    cases = alerts.build_review_worklist(
        materialize_trusted_transactions(
            spark, data_dir, "id_transacao", *SPENDING_COLUMNS
        ),
        read_fraud_reviews(spark, data_dir),
    )
    return Lake.scratch(spark).gold("fila_analise").overwrite(cases, FULL_LOAD_BATCH.id)


@job
def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three standard alert rules against analyst verdicts."""
    return alerts.backtest_alert_rules(
        read_trusted_transactions(spark, data_dir), read_fraud_reviews(spark, data_dir)
    )


@job
def amount_distribution_drift(
    spark: SparkSession, data_dir: str, cutoff: date = CALIBRATION_CUTOFF
) -> DataFrame:
    """Measure drift in the amount distribution per month and channel, relative to the calibration period."""
    transactions = read_trusted_transactions(spark, data_dir)
    return alerts.compute_amount_drift(transactions, cutoff)


@job
def transfer_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-value transfers whose funds can return to the payer within a week via one or two other accounts."""
    return tracing.find_round_trips(
        get_trusted_transactions_above(
            read_feed(spark, data_dir, TRANSACTIONS), HIGH_VALUE_THRESHOLD
        )
    )


@job
def fraud_funds_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace, hop by hop, the transfers that may have moved funds from confirmed fraud."""
    return tracing.trace_funds(
        read_trusted_transactions(spark, data_dir), read_fraud_reviews(spark, data_dir)
    )


@job
def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by shared tax ids or email addresses."""
    return networks.find_identity_groups(read_current_customers(spark, data_dir))


@job
def high_alert_transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of accounts connected by transfers above the alert amount."""
    return networks.find_transfer_networks(
        get_trusted_transactions_above(
            read_feed(spark, data_dir, TRANSACTIONS), ALERT_AMOUNT
        )
    )


@job
def account_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by its proximity in the transfer graph to recipients of confirmed fraud."""
    return networks.propagate_risk(
        read_trusted_transactions(spark, data_dir), read_fraud_reviews(spark, data_dir)
    )


@job
def fraud_ring_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts in dense communities with circular transfers, ranking each community as a suspected ring."""
    return networks.detect_fraud_rings(
        read_trusted_transactions(spark, data_dir), read_fraud_reviews(spark, data_dir)
    )
