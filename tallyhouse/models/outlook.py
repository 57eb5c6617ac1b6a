"""Predict customer inactivity and forecast transaction volume.

Both models train on historical cutoffs: activity before an earlier cutoff provides the features,
and activity after it, never going past the scoring cutoff, provides the label.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of
from tallyhouse.lake import Batch, Lake
from tallyhouse.models.linear import fit_least_squares, fit_logistic
from tallyhouse.policy import INACTIVE_DAYS
from tallyhouse.session import checkpoint

INACTIVITY = "previsao_inatividade"
FORECAST = "previsao_volume"

# Aggregates over a customer's daily totals, where ``age`` is the number of days before the cutoff.
LOOKBACK_DAYS = (30, 90, 180)
HISTORY_AGGREGATES = {
    "days_idle": "bigint(min(age) FILTER (WHERE age > 0))",
    "tenure": "max(age)",
    "active_days": "count_if(age > 0)",
    "volume": "sum(amount) FILTER (WHERE age > 0)",
    "typical_day": "avg(log1p(amount)) FILTER (WHERE age > 0)",
    **{
        f"active_{days}": f"count_if(age BETWEEN 1 AND {days})"
        for days in LOOKBACK_DAYS
    },
    **{
        f"volume_{days}": f"sum(amount) FILTER (WHERE age BETWEEN 1 AND {days})"
        for days in LOOKBACK_DAYS
    },
}

# Expected number of active days during the idle period, given the customer's historical activity rate.
MISSED_DAYS = "days_idle * active_days / (tenure - days_idle + 30)"
LOG_MONTHLY_VOLUME = "log1p(30 * volume / (tenure - days_idle + 30))"
FEATURES = (
    "ln(days_idle)",
    "least(days_idle, 120)",
    f"log1p({MISSED_DAYS})",
    "ln(tenure)",
    "ln(active_days)",
    "typical_day",
    LOG_MONTHLY_VOLUME,
    f"{LOG_MONTHLY_VOLUME} * exp(-{MISSED_DAYS} / 5)",
    *(
        f"log1p({metric}_{days})"
        for metric in ("active", "volume")
        for days in LOOKBACK_DAYS
    ),
)

# Cap forecasts at e**40 so that extrapolated values stay finite.
MAX_LOG_VOLUME = 40


def predict_inactivity(
    lake: Lake,
    transactions: DataFrame,
    cutoff: date,
    batch: Batch,
    horizon_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Write each customer's predicted and actual inactivity for the ``horizon_days`` starting at ``cutoff``."""
    train_cutoffs = [cutoff - timedelta(horizon_days + 45 * step) for step in range(4)]
    outcome_exprs = {
        "went_inactive": f"count_if(-age BETWEEN 0 AND {horizon_days - 1}) = 0"
    }
    train_df, scoring_df = _build_activity_datasets(
        transactions, train_cutoffs, cutoff, outcome_exprs
    )
    model = fit_logistic(
        train_df, "id_cliente", FEATURES, F.col("went_inactive"), penalty=0.001
    )
    model = model.save(lake, INACTIVITY, batch)
    predictions = scoring_df.select(
        "id_cliente",
        "days_idle",
        *outcome_exprs,
        model.probability().alias("inactive_probability"),
    )
    return lake.gold(INACTIVITY).overwrite(predictions, batch.id)


def forecast_volume(
    lake: Lake, transactions: DataFrame, month: date, batch: Batch
) -> DataFrame:
    """Write each customer's forecast, actual and moving-average volume for the month starting on ``month``."""
    cutoffs = [month]
    for _ in range(4):
        cutoffs.append((cutoffs[-1] - timedelta(1)).replace(day=1))
    in_last_quarter = "age > 0 AND day >= add_months(cutoff, -3)"
    outcome_exprs = {
        "actual_volume": "zeroifnull(sum(amount) FILTER (WHERE trunc(day, 'month') = cutoff))",
        "baseline_volume": f"double(zeroifnull(sum(amount) FILTER (WHERE {in_last_quarter}))) / 3",
    }
    train_df, scoring_df = _build_activity_datasets(
        transactions, cutoffs[1:], month, outcome_exprs
    )
    model = fit_least_squares(
        train_df, "id_cliente", FEATURES, F.log1p("actual_volume"), penalty=0.01
    )
    model = model.save(lake, FORECAST, batch)
    log_volume = F.least(
        F.greatest(model.prediction(), F.lit(0)), F.lit(MAX_LOG_VOLUME)
    )
    predictions = scoring_df.select(
        "id_cliente", *outcome_exprs, F.expm1(log_volume).alias("forecast_volume")
    )
    return lake.gold(FORECAST).overwrite(predictions, batch.id)


def _build_activity_datasets(
    transactions: DataFrame,
    train_cutoffs: Sequence[date],
    cutoff: date,
    outcome_exprs: dict[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Build training and scoring sets with the history and outcomes of customers active before each cutoff."""
    activity_df = (
        transactions.where("id_cliente IS NOT NULL")
        .groupBy("id_cliente", day_of("data_transacao").alias("day"))
        .agg(F.sum("valor_transacao").alias("amount"))
        .repartition("id_cliente")
        .withColumn("cutoff", F.explode(F.lit([*train_cutoffs, cutoff])))
        .withColumn("age", F.datediff("cutoff", "day"))
        .groupBy("id_cliente", "cutoff")
        .agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in {**HISTORY_AGGREGATES, **outcome_exprs}.items()
            )
        )
    )
    activity_df = checkpoint(activity_df.where("active_days > 0"))
    return activity_df.where(F.col("cutoff") < cutoff), activity_df.where(
        F.col("cutoff") == cutoff
    )
