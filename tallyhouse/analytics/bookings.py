"""Cross-row checks for duplicate charges and unmatched transfer legs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_credit
from tallyhouse.operators.ordered import max_fold, prepare_ordered_rows, min_fold, total
from tallyhouse.policy import CREDIT, RAPID_MINUTES, TRANSFER
from tallyhouse.session import materialize

# Columns that must match for two charges to be duplicates; timestamps are compared separately.
CHARGE_KEYS = ("id_conta", "tipo_transacao", "id_conta_contraparte", "valor_transacao")


def find_duplicate_charges(
    transactions: DataFrame, minutes: int = RAPID_MINUTES
) -> DataFrame:
    """Find outflows that duplicate another under a different id less than ``minutes`` later, e.g. from a retry."""
    charges = transactions.where(F.isnotnull("id_conta") & ~is_credit())
    order_columns = ["data_transacao", "id_transacao"]
    with_previous = (
        prepare_ordered_rows(
            charges.select(*CHARGE_KEYS, *order_columns), CHARGE_KEYS, order_columns
        )
        .previous("previous", order_columns)
        .rows()
    )
    within_interval = F.col("data_transacao") < F.col(
        "previous.data_transacao"
    ) + F.lit(timedelta(minutes=minutes))
    return with_previous.where(within_interval).selectExpr(
        "id_transacao",
        *CHARGE_KEYS,
        "data_transacao",
        "previous.id_transacao AS repeats_id",
        "previous.data_transacao AS repeats_time",
    )


def find_unmatched_legs(transactions: DataFrame, hours: int = 168) -> DataFrame:
    """Find transfers (``leg`` is ``sent``) and credits (``credited``) with no matching leg within ``hours``.

    Legs with the same payer, payee and amount match one-to-one, as in bracket matching. In a running count of +1 per
    transfer and -1 per credit, legs crossing the same level alternate in type, and each matches the previous one unless
    that is already matched or too old. Both steps are running aggregates, so hot keys are split as usual.
    """
    account = F.col("id_conta")
    counterparty = F.col("id_conta_contraparte")
    timestamp = F.col("data_transacao")
    legs = transactions.where(
        F.col("tipo_transacao").isin(TRANSFER, CREDIT) & (account != counterparty)
    ).select(
        "id_transacao",
        F.when(is_credit(), "credited").otherwise("sent").alias("leg"),
        F.when(is_credit(), counterparty).otherwise(account).alias("payer"),
        F.when(is_credit(), account).otherwise(counterparty).alias("payee"),
        "valor_transacao",
        "data_transacao",
    )
    match_keys = ["payer", "payee", "valor_transacao"]
    order_columns = ["data_transacao", "id_transacao"]
    with_running_count = (
        prepare_ordered_rows(materialize(legs), match_keys, order_columns)
        .before(level=total(F.expr("if(leg = 'sent', 1, -1)")))
        .rows()
    )
    with_level = materialize(
        with_running_count.withColumn("level", F.expr("level + int(leg = 'sent')"))
    )

    tolerance = F.lit(timedelta(hours=hours))
    with_position = prepare_ordered_rows(
        with_level, [*match_keys, "level"], order_columns
    ).before(place=total(F.lit(1)), earlier=max_fold(timestamp))
    start_position = F.when(
        F.isnull("earlier") | (timestamp > F.col("earlier") + tolerance), F.col("place")
    )
    with_runs = (
        with_position.before(run_start=max_fold(start_position))
        .after(later=min_fold(timestamp))
        .rows()
    )
    is_first_leg = (F.col("place") - F.coalesce(start_position, "run_start")) % 2 == 0
    return with_runs.where(
        is_first_leg & (F.isnull("later") | (F.col("later") > timestamp + tolerance))
    ).select(legs.columns)
