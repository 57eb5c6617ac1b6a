"""Transaction velocity features for fraud detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.anomalies import is_unusual
from tallyhouse.analytics.spending import with_previous_time
from tallyhouse.functions.dates import DAY, HOUR, MINUTE, SECOND, epoch_micros
from tallyhouse.functions.money import mean
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_trailing_sums
from tallyhouse.policy import ANOMALY_FACTOR, HIGH_VALUE_THRESHOLD, RAPID_MINUTES
from tallyhouse.session import materialize

# Lookback periods for transaction counts, and the subset also used for amount totals.
PERIODS = {"1h": HOUR, "24h": DAY, "30d": 30 * DAY}
SUMMED_PERIODS = ("24h", "30d")


def compute_customer_fraud_features(
    transactions: DataFrame,
    high_value_threshold: int = HIGH_VALUE_THRESHOLD,
    anomaly_factor: int = ANOMALY_FACTOR,
    rapid_minutes: int = RAPID_MINUTES,
) -> DataFrame:
    """Count high-value, anomalous and rapid-succession transactions per known customer."""
    customer_txns = transactions.where("id_cliente IS NOT NULL")
    gap_micros = epoch_micros("data_transacao") - epoch_micros(
        "data_transacao_anterior"
    )
    enriched = (
        with_previous_time(customer_txns)
        .overall(n=F.count("*"), total=F.sum("valor_transacao"))
        .rows()
    )
    return (
        enriched.withColumn("gap", gap_micros)
        .groupBy("id_cliente")
        .agg(
            F.count("*").alias("n_transactions"),
            mean(F.sum("valor_transacao"), F.count("*")).alias("mean_amount"),
            F.count_if(F.col("valor_transacao") > high_value_threshold).alias(
                "n_high_value"
            ),
            F.count_if(is_unusual(anomaly_factor)).alias("n_anomalies"),
            F.count_if(F.col("gap") < rapid_minutes * MINUTE).alias("n_rapid"),
            (F.min("gap") / SECOND).alias("min_gap_seconds"),
        )
    )


def with_new_counterparty(transactions: DataFrame) -> DataFrame:
    """Flag whether the customer has no earlier transaction with the counterparty; null if there is no counterparty."""
    join_keys = ["id_cliente", "id_conta_contraparte"]
    with_counterparty = transactions.where("id_conta_contraparte IS NOT NULL")
    first_contacts = with_counterparty.groupBy(*join_keys).agg(
        F.min("data_transacao").alias("first_contact")
    )
    is_new = F.expr("data_transacao = first_contact AS new_counterparty")
    flagged = lookup(with_counterparty, first_contacts, join_keys).select(
        *transactions.columns, is_new
    )
    return flagged.unionByName(
        transactions.where("id_conta_contraparte IS NULL"), allowMissingColumns=True
    )


def compute_transaction_velocity(transactions: DataFrame) -> DataFrame:
    """For each transaction, aggregate the customer's strictly earlier activity over the last hour, day and 30 days."""
    id_columns = ["id_transacao", "id_cliente", "data_transacao"]
    customer_txns = transactions.where("id_cliente IS NOT NULL").select(
        *id_columns, "valor_transacao", "id_conta_contraparte"
    )
    customer_txns = materialize(
        with_new_counterparty(customer_txns).drop("id_conta_contraparte")
    )
    features = {
        **{
            f"n_{period}": (F.lit(1), span_micros)
            for period, span_micros in PERIODS.items()
        },
        **{
            f"amount_{period}": (F.col("valor_transacao"), PERIODS[period])
            for period in SUMMED_PERIODS
        },
    }
    enriched = with_trailing_sums(
        customer_txns.withColumn("at", epoch_micros("data_transacao")),
        ["id_cliente"],
        "at",
        **features,
    )
    return enriched.select(*id_columns, *features, "new_counterparty")
