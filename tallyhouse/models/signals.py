"""Features for the transaction models that compare each transaction with its customer's profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SECOND, epoch_micros
from tallyhouse.operators.ordered import max_fold, prepare_ordered_rows, min_fold, total

# Transaction types and channels defined by the ledger. Models group all other values into one category.
TRANSACTION_TYPES = (
    "CREDITO",
    "DEBITO",
    "TRANSFERENCIA",
    "PAGAMENTO",
    "SAQUE",
    "TARIFA",
)
CHANNELS = ("APP", "INTERNET", "CARTAO", "CAIXA_ELETRONICO", "AGENCIA", "AUTOMATICO")

# A profile consists of sums over a customer's transactions. They use fixed-point arithmetic so that scores
# do not depend on Spark's summation order.
PROFILE_SUMS = {
    "n_known": "1",
    "log_sum": "bigint(log1p(valor_transacao) * 1e6)",
    "log_squares": "bigint(pow(log1p(valor_transacao), 2) * 1e4)",
}

# Standard deviation of a customer's log amounts, smoothed toward a prior of 1 with five pseudo-observations.
SMOOTHED_STDDEV = "sqrt((greatest(log_squares / 1e4 - try_divide(pow(log_sum / 1e6, 2), n_known), 0) + 5) / (n_known + 5))"


def build_customer_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate the transactions into one profile per non-null customer ID."""
    by_customer = transactions.where("id_cliente IS NOT NULL").groupBy("id_cliente")
    return by_customer.agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in PROFILE_SUMS.items())
    )


def with_profile_deviation(transactions: DataFrame) -> DataFrame:
    """Replace each row's profile sums with its log amount's difference from the profile mean and its z-score."""
    return (
        transactions.selectExpr(
            "*", "hour(data_transacao) AS hour", "log1p(valor_transacao) AS log_amount"
        )
        .selectExpr(
            "*", "log_amount - try_divide(log_sum / 1e6, n_known) AS relative_amount"
        )
        .selectExpr("*", f"relative_amount / {SMOOTHED_STDDEV} AS deviations")
        .drop("log_sum", "log_squares")
    )


def with_prior_profile_deviation(transactions: DataFrame) -> DataFrame:
    """Apply ``with_profile_deviation`` using a profile of the customer's strictly earlier transactions.

    Also adds ``gap``, the seconds since the previous transaction, and ``haste``, how much shorter that gap is
    than average on the log scale. Transactions with a null customer ID have no history.
    """
    has_customer = F.isnotnull("id_cliente")
    event_time = F.when(has_customer, F.col("at"))
    profile_folds = {
        name: total(F.when(has_customer, F.expr(expr)))
        for name, expr in PROFILE_SUMS.items()
    }
    ordered = prepare_ordered_rows(
        transactions.withColumn("at", epoch_micros("data_transacao")),
        ["id_cliente"],
        ["at"],
        ties=True,
    )
    history_df = ordered.before(
        **profile_folds, first=min_fold(event_time), last=max_fold(event_time)
    ).rows()
    gap = f"(at - last) / {SECOND}"
    mean_gap = f"try_divide(last - first, n_known - 1) / {SECOND}"
    velocity_exprs = [f"{gap} AS gap", f"log1p({mean_gap}) - log1p({gap}) AS haste"]
    return with_profile_deviation(
        history_df.selectExpr(*transactions.columns, *PROFILE_SUMS, *velocity_exprs)
    )
