"""Account balances reconstructed from transactions and reconciled against reported balances."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of, month_of, month_range
from tallyhouse.functions.money import (
    is_credit,
    is_valid_amount,
    mean,
    signed_amount,
    sum_or_zero,
    to_money,
)
from tallyhouse.operators.dedup import earliest, latest
from tallyhouse.operators.ordered import prepare_ordered_rows, total


def compute_running_balance(transactions: DataFrame) -> DataFrame:
    """Compute each account's balance after every transaction, starting from zero. Timestamp ties are broken by id."""
    entries = transactions.select(
        "id_conta",
        "id_transacao",
        "data_transacao",
        "tipo_transacao",
        "valor_transacao",
    )
    with_opening = prepare_ordered_rows(
        entries, ["id_conta"], ["data_transacao", "id_transacao"]
    ).before(opening=total(signed_amount()))
    balance = (F.col("opening") + signed_amount()).alias("saldo_reconstruido_momento")
    return with_opening.rows().select(*entries.columns, balance)


def aggregate_daily_changes(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and net change per non-null account and day."""
    return (
        transactions.where("id_conta IS NOT NULL")
        .groupBy("id_conta", day_of("data_transacao").alias("day"))
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum(signed_amount()).alias("net_change"),
        )
    )


def account_day_window() -> WindowSpec:
    return Window.partitionBy("id_conta").orderBy("day")


def build_monthly_statements(transactions: DataFrame) -> DataFrame:
    """Build a statement per account for every month from its first active month to its last.

    A transaction affects the end-of-day balance on each remaining day of its month. Weighting it by the number
    of remaining days gives the average daily balance without generating a row per day.
    """
    day = day_of("data_transacao")
    amount = F.col("valor_transacao")
    days_left = F.datediff(F.last_day(day), day) + 1
    aggregates = {
        "credits": sum_or_zero(F.when(is_credit(), amount)),
        "debits": sum_or_zero(F.when(~is_credit(), amount)),
        "weighted": F.sum(signed_amount() * days_left),
    }
    month_window = Window.partitionBy("id_conta").orderBy("active")
    monthly_totals = (
        transactions.where("id_conta IS NOT NULL")
        .groupBy("id_conta", month_of("data_transacao").alias("active"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn(
            "closing_balance",
            F.sum(F.col("credits") - F.col("debits")).over(month_window),
        )
        .withColumn("next_active", F.lead("active").over(month_window))
        .withColumn(
            "mes", F.explode(month_range(F.col("active"), F.col("next_active")))
        )
        .withColumns(
            {name: F.expr(f"if(mes = active, {name}, 0)") for name in aggregates}
        )
    )
    opening_balance = F.col("closing_balance") - F.col("credits") + F.col("debits")
    days_in_month = F.dayofmonth(F.last_day("mes"))
    average_balance = mean(
        opening_balance * days_in_month + F.col("weighted"), days_in_month
    )
    return monthly_totals.select(
        "id_conta",
        "mes",
        opening_balance.alias("opening_balance"),
        "credits",
        "debits",
        "closing_balance",
        average_balance.alias("average_daily_balance"),
    )


def reconcile_balances(transactions: DataFrame, extracts: DataFrame) -> DataFrame:
    """Compare the change between each account's consecutive reported balances with the net of its transactions.

    Uses the last row per account in each extract, which reports the balance at the start of the extract date.
    """
    deduplicated = latest(
        extracts.where("id_conta IS NOT NULL"), ["id_conta", "data_lote"], ["seq"]
    )
    reported = deduplicated.where(is_valid_amount("saldo_atual")).select(
        "id_conta",
        "data_lote",
        F.date_sub("data_lote", 1).alias("day"),
        to_money("saldo_atual").alias("reported"),
    )
    timeline = reported.unionByName(
        aggregate_daily_changes(transactions), allowMissingColumns=True
    )
    cumulative_change = F.coalesce(
        F.sum("net_change").over(account_day_window()), F.lit(0)
    )
    snapshots = timeline.withColumn("booked", cumulative_change).where(
        "reported IS NOT NULL"
    )

    def compute_change(name: str) -> Column:
        return F.lead(name).over(account_day_window()) - F.col(name)

    periods = snapshots.select(
        "id_conta",
        F.col("data_lote").alias("period_start"),
        F.lead("data_lote").over(account_day_window()).alias("period_end"),
        compute_change("reported").alias("reported_change"),
        compute_change("booked").alias("computed_change"),
    )
    difference = F.col("reported_change") - F.col("computed_change")
    return periods.where("period_end IS NOT NULL").withColumn("difference", difference)


def find_overdraft_episodes(transactions: DataFrame, extracts: DataFrame) -> DataFrame:
    """Find consecutive days with a negative closing balance, starting from each account's first reported balance."""
    valid_balances = extracts.where(
        F.isnotnull("id_conta") & is_valid_amount("saldo_atual")
    ).select(
        "id_conta",
        F.col("data_lote").alias("day"),
        to_money("saldo_atual").alias("net_change"),
        F.bitwise_not("seq").alias("last_first"),
    )
    opening_balances = earliest(valid_balances, ["id_conta"], ["day", "last_first"])
    opening_balances = opening_balances.selectExpr(
        "id_conta", "day", "net_change", "true AS opens"
    )
    entries = opening_balances.unionByName(
        aggregate_daily_changes(transactions), allowMissingColumns=True
    )

    # Range frames include the whole current day, so an opening row and that day's change both get the closing balance.
    is_overdrawn = F.col("balance") < 0
    daily_balances = (
        entries.withColumn("opened", F.max("opens").over(account_day_window()))
        .where("opened")
        .withColumn("balance", F.sum("net_change").over(account_day_window()))
        .withColumn(
            "episode",
            F.count_if(~is_overdrawn).over(
                account_day_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    # Gaps and islands: rows with the same count of earlier non-overdrawn days form one episode plus its recovery day.
    return (
        daily_balances.groupBy("id_conta", "episode")
        .agg(
            F.min("day").alias("first_day"),
            F.min(F.when(~is_overdrawn, F.col("day"))).alias("recovered_day"),
            F.min("balance").alias("lowest_balance"),
        )
        .where("lowest_balance < 0")
        .drop("episode")
    )
