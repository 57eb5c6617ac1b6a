"""Logistic regression fraud models trained on analyst verdicts. Unlabelled transactions are not training examples."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.alerts import get_latest_verdicts
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.lake import Batch, Lake
from tallyhouse.models import signals
from tallyhouse.models.linear import LinearModel, fit_logistic
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import prepare_ordered_rows, total
from tallyhouse.session import checkpoint, materialize

MODEL, LIVE_MODEL = "fraude", "fraude_online"
SCORES = "risco_fraude"
QUALITY = "risco_fraude_qualidade"
PROFILES = "perfis_cliente"

INPUT_COLUMNS = (
    "id_cliente",
    "data_transacao",
    "valor_transacao",
    "tipo_transacao",
    "canal_transacao",
)

# Features that can be computed from a single transaction and its customer's profile.
STREAMING_FEATURES = (
    "log_amount",
    "greatest(least(zeroifnull(relative_amount), 3), -3)",
    "greatest(least(zeroifnull(deviations), 3), -3)",
    "log1p(n_known)",
    "double(valor_transacao) % 10 = 0",
    "hour < 6",
    "sin(hour * pi() / 12)",
    "cos(hour * pi() / 12)",
    *(f"tipo_transacao = '{name}'" for name in signals.TRANSACTION_TYPES),
    *(f"canal_transacao = '{name}'" for name in signals.CHANNELS),
)
FEATURES = (
    *STREAMING_FEATURES,
    "log1p(gap)",
    "gap < 600",
    "haste",
    "greatest(haste - 4, 0)",
)
REG_PARAM = 0.01


class ScoringResult(NamedTuple):
    scores: DataFrame
    quality: DataFrame


def train_and_score(
    lake: Lake, transactions: DataFrame, reviews: DataFrame, cutoff: date, batch: Batch
) -> ScoringResult:
    """Train on data available before ``cutoff`` and write a ``fraud_score`` for each transaction on or after it.

    Later reviews are used only to evaluate the scores against a baseline that ranks by amount.
    """
    is_past = F.col("data_transacao") < timestamp_literal(cutoff)
    input_df = transactions.select("id_transacao", *INPUT_COLUMNS)
    # Only rows before the cutoff need labels. Join them first, as the signal columns more than double the row width.
    past_df = input_df.where(is_past).join(
        _get_labels_before(reviews, cutoff), "id_transacao", "left"
    )
    combined_df = past_df.unionByName(
        input_df.where(~is_past.eqNullSafe(True)), allowMissingColumns=True
    )
    features_df = signals.with_prior_profile_deviation(materialize(combined_df))
    features_df = checkpoint(features_df.where(~is_past | F.isnotnull("verdict")))
    model = fit_logistic(
        features_df.where(is_past),
        "id_transacao",
        FEATURES,
        F.col("verdict"),
        REG_PARAM,
    )
    model = model.save(lake, MODEL, batch)

    predictions_df = features_df.where(~is_past).select(
        "id_transacao",
        "id_cliente",
        "data_transacao",
        "valor_transacao",
        model.probability().alias("fraud_score"),
    )
    scores_df = lake.gold(SCORES).overwrite(predictions_df, batch.id)
    auc_df = compute_roc_auc(
        scores_df.join(get_latest_verdicts(reviews), "id_transacao"),
        ["fraud_score", "valor_transacao"],
    )
    return ScoringResult(scores_df, lake.gold(QUALITY).overwrite(auc_df, batch.id))


def train_for_streaming(
    lake: Lake, transactions: DataFrame, reviews: DataFrame, cutoff: date, batch: Batch
) -> None:
    """Save customer profiles and a streaming model that needs only a transaction and its customer's profile."""
    profiles_df = lake.gold(PROFILES).overwrite(
        signals.build_customer_profiles(transactions), batch.id
    )
    train_df = lookup(
        transactions.join(_get_labels_before(reviews, cutoff), "id_transacao"),
        profiles_df,
        ["id_cliente"],
    )
    # Avoid training-serving skew: an incoming transaction is not yet in its profile, so subtract each example from its own.
    train_df = train_df.withColumns(
        {
            name: F.expr(f"{name} - {contribution}")
            for name, contribution in signals.PROFILE_SUMS.items()
        }
    )
    model = fit_logistic(
        signals.with_profile_deviation(train_df),
        "id_transacao",
        STREAMING_FEATURES,
        F.col("verdict"),
        REG_PARAM,
    )
    model.save(lake, LIVE_MODEL, batch)


def score_against_profiles(
    model: LinearModel, profiles: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add the streaming model's ``fraud_score``. Customers without a profile are treated as having no history."""
    features_df = signals.with_profile_deviation(
        lookup(transactions, profiles, ["id_cliente"])
    )
    return features_df.select(
        *transactions.columns, model.probability().alias("fraud_score")
    )


def compute_roc_auc(labelled_df: DataFrame, score_columns: list[str]) -> DataFrame:
    """Compute the exact ROC AUC of each score column against ``verdict``, counting ties as one half."""
    counts_df = (
        labelled_df.unpivot("verdict", score_columns, "ranking", "level")
        .groupBy("ranking", "level")
        .agg(
            F.count_if("verdict").alias("frauds"),
            F.count_if(~F.col("verdict")).alias("others"),
        )
    )
    cumulative_counts = prepare_ordered_rows(
        checkpoint(counts_df), ["ranking"], ["level"]
    ).before(others_below=total("others"))
    return (
        cumulative_counts.rows()
        .groupBy("ranking")
        .agg(
            F.sum("frauds").alias("n_fraud"),
            F.sum("others").alias("n_legitimate"),
            F.expr(
                "try_divide(sum(frauds * (others_below + others / 2)), double(sum(frauds)) * sum(others)) AS auc"
            ),
        )
    )


def _get_labels_before(reviews: DataFrame, cutoff: date) -> DataFrame:
    return get_latest_verdicts(
        reviews.where(F.col("data_analise") < timestamp_literal(cutoff))
    )
