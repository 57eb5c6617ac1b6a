"""Customer spending and activity metrics: moving averages, rankings, inactivity and monthly risk."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    SECOND,
    day_of,
    month_of,
    month_range,
    period_number,
)
from tallyhouse.functions.money import mean
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import OrderedRows, max_fold, prepare_ordered_rows
from tallyhouse.policy import ALERT_AMOUNT, INACTIVE_DAYS
from tallyhouse.session import checkpoint, run_with_metrics


def compute_monthly_totals(transactions: DataFrame) -> DataFrame:
    by_month = transactions.groupBy(
        "id_cliente", month_of("data_transacao").alias("mes")
    )
    return by_month.agg(F.sum("valor_transacao").alias("total_mensal"))


def compute_moving_average(transactions: DataFrame, months: int = 3) -> DataFrame:
    """Compute each customer's monthly total and its moving average over their last ``months`` active months."""
    return _with_moving_average(compute_monthly_totals(transactions), months)


def compute_calendar_moving_average(
    transactions: DataFrame, months: int = 3
) -> DataFrame:
    """Like ``compute_moving_average``, but zero-fill gaps between a known customer's first and last active months."""
    next_active = F.lead("active").over(
        Window.partitionBy("id_cliente").orderBy("active")
    )
    series = (
        compute_monthly_totals(transactions.where("id_cliente IS NOT NULL"))
        .withColumnRenamed("mes", "active")
        .withColumn("next_active", next_active)
        .withColumn(
            "mes", F.explode(month_range(F.col("active"), F.col("next_active")))
        )
        .selectExpr(
            "id_cliente", "mes", "if(mes = active, total_mensal, 0) AS total_mensal"
        )
    )
    return _with_moving_average(series, months)


def _with_moving_average(totals: DataFrame, months: int) -> DataFrame:
    trailing_window = (
        Window.partitionBy("id_cliente").orderBy("mes").rowsBetween(1 - months, 0)
    )
    average = mean(
        F.sum("total_mensal").over(trailing_window), F.count("*").over(trailing_window)
    )
    return totals.withColumn(f"media_movel_{months}_meses", average)


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and volume per cohort, defined by first transaction month."""
    totals = compute_monthly_totals(transactions.where("id_cliente IS NOT NULL"))
    cohorts = totals.withColumn(
        "cohort", F.min("mes").over(Window.partitionBy("id_cliente"))
    )
    activity = cohorts.groupBy("cohort", "mes").agg(
        F.count("*").alias("n_active"), F.sum("total_mensal").alias("volume")
    )
    activity, metrics = run_with_metrics(checkpoint, activity, last=F.max("mes"))
    months = month_range(F.col("cohort"), F.add_months(F.lit(metrics["last"]), 1))
    cohort_sizes = activity.where("mes = cohort").selectExpr(
        "cohort", "n_active AS n_cohort"
    )
    month_spine = cohort_sizes.withColumn("mes", F.explode(months))
    return month_spine.join(activity, ["cohort", "mes"], "left").selectExpr(
        "cohort",
        "mes",
        "bigint(months_between(mes, cohort)) AS months_since",
        "n_cohort",
        "zeroifnull(n_active) AS n_active",
        "zeroifnull(n_active) / n_cohort AS retention",
        "zeroifnull(volume) AS volume",
    )


def with_previous_time(transactions: DataFrame) -> OrderedRows:
    """Add the timestamp of the customer's previous transaction, breaking ties by transaction id."""
    ordered = prepare_ordered_rows(
        transactions, ["id_cliente"], ["data_transacao", "id_transacao"]
    )
    return ordered.before(data_transacao_anterior=max_fold("data_transacao"))


def minutes_since_previous(transactions: DataFrame) -> DataFrame:
    """Compute minutes since the customer's previous transaction at whole-second precision, excluding their first."""
    with_previous = with_previous_time(
        transactions.select("id_transacao", "id_cliente", "data_transacao")
    ).rows()
    gap_seconds = period_number("data_transacao", SECOND) - period_number(
        "data_transacao_anterior", SECOND
    )
    subsequent = with_previous.where("data_transacao_anterior IS NOT NULL")
    return subsequent.withColumn(
        "minutos_desde_ultima_transacao", F.round(gap_seconds / 60, 2)
    )


def rank_in_segment(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Dense-rank current customers by total volume within their segment."""
    volumes = transactions.groupBy("id_cliente").agg(
        F.sum("valor_transacao").alias("volume_total")
    )
    enriched = volumes.join(customers, "id_cliente")
    enriched = checkpoint(
        enriched.select(
            "segmento_cliente", "id_cliente", "nome_cliente", "volume_total"
        )
    )
    return (
        prepare_ordered_rows(
            enriched, ["segmento_cliente"], ["volume_total"], ties=True
        )
        .rank_from_top("posicao_ranking")
        .rows()
    )


def rank_monthly_top_customers(
    transactions: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return customers in the ``top_n`` ranks per month and segment, with volume share and prior-month rank."""
    group_keys = ["mes", "segmento_cliente"]
    volumes = compute_monthly_totals(transactions).join(customers, "id_cliente")
    volumes = checkpoint(
        volumes.select(*group_keys, "id_cliente", F.col("total_mensal").alias("volume"))
    )
    ranked = (
        prepare_ordered_rows(volumes, group_keys, ["volume"], ties=True)
        .rank_from_top("month_rank")
        .rows()
    )

    customer_window = Window.partitionBy("id_cliente").orderBy("mes")
    was_active = F.lag("mes").over(customer_window) == F.add_months("mes", -1)
    with_previous = ranked.withColumn(
        "previous_rank", F.when(was_active, F.lag("month_rank").over(customer_window))
    )
    totals = volumes.groupBy(*group_keys).agg(F.sum("volume").alias("total"))
    share = F.try_divide(F.col("volume").cast("double"), F.col("total").cast("double"))
    return lookup(
        with_previous.where(F.col("month_rank") <= top_n), totals, group_keys
    ).select(
        *group_keys,
        "id_cliente",
        "volume",
        "month_rank",
        share.alias("share"),
        "previous_rank",
    )


def inactive_customers(
    transactions: DataFrame,
    customers: DataFrame,
    as_of: date,
    days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Find current customers who never transacted or last transacted more than ``days`` before ``as_of``."""
    last_activity = transactions.groupBy("id_cliente").agg(
        F.max("data_transacao").alias("ultima_transacao")
    )
    days_inactive = F.datediff(F.lit(as_of), day_of("ultima_transacao")).cast("long")
    return (
        customers.join(last_activity, "id_cliente", "left")
        .where(days_inactive.isNull() | (days_inactive > days))
        .select(
            "id_cliente",
            "nome_cliente",
            "ultima_transacao",
            days_inactive.alias("dias_sem_transacionar"),
        )
    )


def monthly_risk(
    transactions: DataFrame, customers: DataFrame, alert_amount: int = ALERT_AMOUNT
) -> DataFrame:
    """Summarise activity, volume and alerts per month and current segment, sorted by month and volume descending.

    Pre-aggregating to one row per customer and month shrinks the join and turns the distinct customer
    count into a plain count.
    """
    by_customer = transactions.groupBy(
        "id_cliente", month_of("data_transacao").alias("mes_referencia")
    ).agg(
        F.count("*").alias("n"),
        F.sum("valor_transacao").alias("volume"),
        F.count_if(F.col("valor_transacao") > alert_amount).alias("alerts"),
    )
    return (
        lookup(
            by_customer,
            customers.select("id_cliente", "segmento_cliente"),
            ["id_cliente"],
        )
        .groupBy("mes_referencia", "segmento_cliente")
        .agg(
            F.sum("n").alias("total_transacoes"),
            F.count("id_cliente").alias("total_clientes_ativos"),
            F.sum("volume").alias("volume_financeiro_total"),
            mean(F.sum("volume"), F.sum("n")).alias("ticket_medio"),
            F.sum("alerts").alias("qtd_transacoes_alta_alerta"),
        )
        .orderBy(F.desc("mes_referencia"), F.desc("volume_financeiro_total"))
    )
