"""Compliance alerts for individual customers and accounts, and validation of the alert thresholds."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.anomalies import compute_customer_totals, is_unusual
from tallyhouse.functions.dates import HOUR, day_of, epoch_micros, month_of
from tallyhouse.functions.money import is_credit
from tallyhouse.operators.dedup import latest
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import prepare_ordered_rows, min_fold, total
from tallyhouse.policy import (
    ALERT_AMOUNT,
    ANOMALY_FACTOR,
    HIGH_VALUE_THRESHOLD,
    INACTIVE_DAYS,
)
from tallyhouse.session import checkpoint

# Upper bounds of the amount bins used to measure drift; an overflow bin holds larger amounts.
DRIFT_BINS = (10, 100, 1_000, HIGH_VALUE_THRESHOLD, ALERT_AMOUNT)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null analyst ``verdict`` for each reviewed transaction."""
    latest_reviews = latest(
        reviews.where("fraude IS NOT NULL"),
        ["id_transacao"],
        ["data_analise", "id_analise"],
    )
    return latest_reviews.selectExpr("id_transacao", "fraude AS verdict")


def build_review_worklist(
    transactions: DataFrame,
    reviews: DataFrame,
    alert_amount: int = ALERT_AMOUNT,
    factor: int = ANOMALY_FACTOR,
) -> DataFrame:
    """Build one case per customer with very large or unusual transactions that have no analyst verdict.

    ``priority`` ranks customers by confirmed fraud count, then by open amount, both descending.
    """
    with_customer = transactions.where("id_cliente IS NOT NULL")
    amount = F.col("valor_transacao")
    enriched = lookup(
        with_customer, compute_customer_totals(with_customer), ["id_cliente"]
    ).join(get_latest_verdicts(reviews), "id_transacao", "left")
    is_open = F.isnull("verdict") & ((amount > alert_amount) | is_unusual(factor))
    aggregates = {
        "n_open": F.count_if(is_open),
        "open_amount": F.sum(F.when(is_open, amount)),
        "oldest_open": F.min(F.when(is_open, F.col("data_transacao"))),
        "lead_alert": F.min(F.when(is_open, F.struct(-amount, "id_transacao")))[
            "id_transacao"
        ],
        "n_confirmed": F.count_if("verdict"),
    }
    by_customer = enriched.where(is_open | F.col("verdict")).groupBy("id_cliente")
    cases = by_customer.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).where("n_open > 0")
    queue = checkpoint(
        cases.selectExpr(
            "*", "0 AS queue", "-n_confirmed AS fewer", "-open_amount AS less"
        )
    )
    ranked = (
        prepare_ordered_rows(queue, ["queue"], ["fewer", "less", "id_cliente"])
        .before(ahead=total(F.lit(1)))
        .rows()
    )
    return ranked.selectExpr("id_cliente", "ahead + 1 AS priority", *aggregates)


def detect_structuring(
    transactions: DataFrame,
    high_value: int = HIGH_VALUE_THRESHOLD,
    alert_amount: int = ALERT_AMOUNT,
) -> DataFrame:
    """Find days when a customer's amounts of at most ``high_value`` total over ``alert_amount`` in one direction."""
    direction = F.when(is_credit(), "in").otherwise("out")
    return (
        transactions.where(
            F.isnotnull("id_cliente") & (F.col("valor_transacao") <= high_value)
        )
        .groupBy(
            "id_cliente",
            day_of("data_transacao").alias("day"),
            direction.alias("direction"),
        )
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum("valor_transacao").alias("total_amount"),
            F.count_distinct("id_conta").alias("n_accounts"),
        )
        .where(F.col("total_amount") > alert_amount)
    )


def detect_reactivations(
    transactions: DataFrame,
    idle_days: int = INACTIVE_DAYS,
    high_value: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Find days when a customer became active after more than ``idle_days``, with metrics for the first week."""
    daily_totals = (
        transactions.where("id_cliente IS NOT NULL")
        .groupBy("id_cliente", day_of("data_transacao").alias("return_day"))
        .agg(
            F.count("*").alias("n"),
            F.sum("valor_transacao").alias("amount"),
            F.max("valor_transacao").alias("largest"),
        )
    )
    day_window = Window.partitionBy("id_cliente").orderBy(F.unix_date("return_day"))
    previous_day = F.lag("return_day").over(day_window)
    week_window = day_window.rangeBetween(0, 6)
    return daily_totals.select(
        "id_cliente",
        "return_day",
        previous_day.alias("previous_day"),
        F.datediff("return_day", previous_day).cast("long").alias("idle_days"),
        F.sum("n").over(week_window).alias("week_count"),
        F.sum("amount").over(week_window).alias("week_amount"),
        (F.max("largest").over(week_window) > high_value).alias("high_value"),
    ).where(F.col("idle_days") > idle_days)


def detect_pass_throughs(
    transactions: DataFrame,
    high_value: int = HIGH_VALUE_THRESHOLD,
    hours: int = 24,
    percent: int = 90,
) -> DataFrame:
    """Find high-value credits where at least ``percent`` of the amount left the account within ``hours``.

    Avoids joining credits to outflows: the outflow in a period is the total after its start minus the total
    after its end. A marker row at each boundary captures those two running sums.
    """
    credit_columns = ["id_transacao", "id_conta", "data_transacao", "valor_transacao"]
    entries = transactions.where("id_conta IS NOT NULL").withColumn(
        "at", epoch_micros("data_transacao")
    )
    outflows = entries.where(~is_credit()).selectExpr(
        "id_conta", "at", "data_transacao AS paid_at", "valor_transacao AS paid"
    )
    sign = F.col("sign")
    markers = (
        entries.where(is_credit() & (F.col("valor_transacao") > high_value))
        .select(*credit_columns, "at", F.explode(F.lit([1, -1])).alias("sign"))
        .withColumn("at", F.col("at") + F.when(sign == 1, 0).otherwise(hours * HOUR))
    )
    timeline = prepare_ordered_rows(
        markers.unionByName(outflows, allowMissingColumns=True),
        ["id_conta"],
        ["at"],
        ties=True,
    )
    with_later_outflows = timeline.after(
        n=total(F.isnotnull("paid").cast("int")),
        amount=total("paid"),
        first=min_fold("paid_at"),
    )
    return (
        with_later_outflows.rows()
        .where(sign.isNotNull())
        .groupBy(*credit_columns)
        .agg(
            F.sum(sign * F.col("n")).alias("n_outflows"),
            F.sum(sign * F.col("amount")).alias("outflow_amount"),
            F.min("first").alias("first_outflow"),
        )
        .where(F.col("outflow_amount") * 100 >= F.col("valor_transacao") * percent)
    )


def backtest_alert_rules(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall of the three standard alert rules against analyst verdicts."""
    rules = {
        f"above_{HIGH_VALUE_THRESHOLD}": F.col("valor_transacao")
        > HIGH_VALUE_THRESHOLD,
        f"above_{ALERT_AMOUNT}": F.col("valor_transacao") > ALERT_AMOUNT,
        f"above_{ANOMALY_FACTOR}x_mean": is_unusual().eqNullSafe(True),
    }
    totals = compute_customer_totals(transactions.where("id_cliente IS NOT NULL"))
    enriched = lookup(
        transactions.join(get_latest_verdicts(reviews), "id_transacao", "left"),
        totals,
        ["id_cliente"],
    )
    is_fraud = F.col("verdict")

    def count_outcomes(name: str, is_flagged: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule"),
            F.count_if(is_flagged).alias("n_alerts"),
            F.count_if(is_flagged & is_fraud).alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
            F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
        )

    counts = enriched.agg(
        F.array(*(count_outcomes(*rule) for rule in rules.items())).alias("rules")
    )
    return counts.select(F.inline("rules")).selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS alert_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS alert_recall",
    )


def compute_amount_drift(transactions: DataFrame, baseline_until: date) -> DataFrame:
    """Compute the population stability index (PSI) per month and channel against data before ``baseline_until``.

    Add-one smoothing keeps the index finite when a bin or a baseline is empty.
    """
    amount = F.col("valor_transacao")
    cumulative_counts = [
        F.lit(0),
        *(F.count_if(amount <= edge) for edge in DRIFT_BINS),
        F.count("*"),
    ]
    bin_counts = F.array(
        *(upper - lower for lower, upper in pairwise(cumulative_counts))
    )
    month = F.when(
        day_of("data_transacao") >= baseline_until, month_of("data_transacao")
    )
    periods = transactions.groupBy(month.alias("mes"), "canal_transacao").agg(
        F.count("*").alias("n_month"), bin_counts.alias("bins")
    )

    def get_baseline(value: Column) -> Column:
        return F.max(F.when(F.isnull("mes"), value).otherwise(0)).over(
            Window.partitionBy("canal_transacao")
        )

    def compute_psi_term(bin_index: int) -> Column:
        count = F.col("bins")[bin_index]
        size = F.col("n_month")
        n_bins = len(DRIFT_BINS) + 1
        actual = (count + 1) / (size + n_bins)
        expected = (get_baseline(count) + 1) / (get_baseline(size) + n_bins)
        return (actual - expected) * F.log(actual / expected)

    psi = sum(compute_psi_term(bin_index) for bin_index in range(len(DRIFT_BINS) + 1))
    n_baseline = get_baseline(F.col("n_month")).alias("n_baseline")
    return periods.select(
        "mes", "canal_transacao", n_baseline, "n_month", psi.alias("psi")
    ).where("mes IS NOT NULL")
