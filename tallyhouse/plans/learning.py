"""Jobs that train a model on historical data, save it, and write its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.alerts import get_latest_verdicts
from tallyhouse.lake import Lake
from tallyhouse.layers.features import compute_customer_features
from tallyhouse.models import anomaly, clusters, fraud, outlook
from tallyhouse.plans.common import (
    FULL_LOAD_BATCH,
    SPENDING_COLUMNS,
    job,
    read_fraud_reviews,
    materialize_trusted_transactions,
    read_trusted_transactions,
)

# The start of each model's prediction period. Training uses only data before this date.
SCORING_CUTOFF = date(2024, 7, 1)
INACTIVITY_CUTOFF = date(2024, 10, 1)
FORECAST_MONTH = date(2024, 12, 1)


@job
def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = SCORING_CUTOFF
) -> DataFrame:
    """Train a fraud classifier on analyst verdicts, and score all transactions from the cutoff onward."""
    lake = Lake.scratch(spark)
    transactions = materialize_trusted_transactions(
        spark, data_dir, "id_transacao", *fraud.INPUT_COLUMNS
    )
    return fraud.train_and_score(
        lake, transactions, read_fraud_reviews(spark, data_dir), cutoff, FULL_LOAD_BATCH
    ).scores


@job
def transaction_anomaly_model(
    spark: SparkSession, data_dir: str, cutoff: date = SCORING_CUTOFF
) -> DataFrame:
    """Fit an unsupervised anomaly model and score later transactions; verdicts are joined only after scoring."""
    transactions = materialize_trusted_transactions(
        spark, data_dir, "id_transacao", *SPENDING_COLUMNS, "canal_transacao"
    )
    scores = anomaly.fit_and_score(
        Lake.scratch(spark), transactions, cutoff, FULL_LOAD_BATCH
    )
    return scores.join(
        get_latest_verdicts(read_fraud_reviews(spark, data_dir)), "id_transacao", "left"
    )


@job
def inactivity_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = INACTIVITY_CUTOFF
) -> DataFrame:
    """Predict which customers will go 90 days without a transaction."""
    return outlook.predict_inactivity(
        Lake.scratch(spark),
        read_trusted_transactions(spark, data_dir),
        cutoff,
        FULL_LOAD_BATCH,
    )


@job
def customer_volume_forecast(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast each customer's volume for the next month, with the three-month moving average as a baseline."""
    return outlook.forecast_volume(
        Lake.scratch(spark),
        read_trusted_transactions(spark, data_dir),
        month,
        FULL_LOAD_BATCH,
    )


@job
def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural segments by their features."""
    features = compute_customer_features(read_trusted_transactions(spark, data_dir))
    return clusters.assign_clusters(Lake.scratch(spark), features, FULL_LOAD_BATCH)
