"""Approximate aggregations using mergeable sketches whose size is bounded regardless of row count."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of, month_of
from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_shuffle_partitions

# HyperLogLog with 2**15 registers: at most 32 kB, and a standard error of 0.6 percent.
HLL_BITS = 15

# Active customers are counted in one series per channel, plus one across all channels.
SERIES_KEYS = ("all_channels", "canal_transacao")

# The relative rank error of a quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many items keeps the frequency error under 0.05 percent of the row count.
TRACKED_COUNTERPARTIES = 6_000


def build_daily_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customer ids per day and channel."""
    return (
        transactions.where("id_cliente IS NOT NULL")
        .groupBy(day_of("data_transacao").alias("day"), "canal_transacao")
        .agg(F.hll_sketch_agg(F.xxhash64("id_cliente"), HLL_BITS).alias("sketch"))
    )


def estimate_active_customers(
    sketches: DataFrame,
    start_date: date,
    end_date: date,
    periods: Sequence[int] = (1, 30, 90),
) -> DataFrame:
    """Estimate distinct customers over each trailing period for every day, per channel and across channels.

    Each period is built from the longest shorter period that divides it, e.g. 90 days from three 30-day sketches.
    Each sketch is shuffled once, and a channel has at most one per day.
    """
    max_period = max(periods)
    daily = _densify_daily_sketches(
        sketches.where(
            F.col("day").between(start_date - timedelta(max_period), end_date)
        ),
        max_period,
    )
    built_periods = [1]
    for period in sorted(set(periods) - {1}):
        daily = _with_longer_period(
            daily, max(base for base in built_periods if period % base == 0), period
        )
        built_periods.append(period)

    estimates = ", ".join(
        f"{period}L, hll_sketch_estimate(over_{period})" for period in periods
    )
    return (
        daily.selectExpr(
            "day",
            *SERIES_KEYS,
            f"stack({len(periods)}, {estimates}) AS (period_days, n_customers)",
        )
        .where(F.col("day").between(start_date, end_date) & (F.col("n_customers") > 0))
        .select("day", "period_days", *SERIES_KEYS, "n_customers")
    )


def _densify_daily_sketches(sketches: DataFrame, max_period: int) -> DataFrame:
    """Return an ``over_1`` sketch per series and day, null on inactive days within ``max_period`` of prior activity."""
    day = F.col("day")
    fill_until = F.least(
        F.lead(day).over(Window.partitionBy(*SERIES_KEYS).orderBy(day)),
        day + max_period,
    )
    return (
        sketches.withColumn("all_channels", F.explode(F.lit([False, True])))
        .withColumn(
            "canal_transacao", F.when(~F.col("all_channels"), F.col("canal_transacao"))
        )
        .repartition(get_shuffle_partitions(sketches.sparkSession), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS, day)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("until", fill_until)
        .selectExpr("*", "explode(sequence(0, datediff(until, day) - 1)) AS quiet_for")
        .selectExpr(
            *SERIES_KEYS,
            "day + quiet_for AS day",
            "if(quiet_for = 0, sketch, NULL) AS over_1",
        )
    )


def _with_longer_period(daily: DataFrame, base_period: int, period: int) -> DataFrame:
    """Add the sketch over ``period`` days by merging consecutive sketches over ``base_period`` days."""
    epoch_day = F.unix_date("day")
    window = (
        Window.partitionBy(*SERIES_KEYS, F.pmod(epoch_day, F.lit(base_period)))
        .orderBy(epoch_day)
        .rangeBetween(base_period - period, 0)
    )
    merged = daily.withColumn(
        "united", F.hll_union_agg(f"over_{base_period}").over(window)
    )
    # Replace empty unions with null: they have the default precision and cannot be merged with other sketches later.
    return merged.withColumn(
        f"over_{period}", F.expr("if(hll_sketch_estimate(united) > 0, united, NULL)")
    )


def estimate_amount_quantiles(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate median and tail amounts per month and current segment. Values are observed, not interpolated."""
    amount = F.col("valor_transacao").cast("double")
    return (
        lookup(
            transactions,
            customers.select("id_cliente", "segmento_cliente"),
            ["id_cliente"],
        )
        .groupBy(month_of("data_transacao").alias("mes"), "segmento_cliente")
        .agg(
            F.count("*").alias("n_transactions"),
            F.percentile_approx(
                amount, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {
                name: F.col("quantiles")[position]
                for position, name in enumerate(QUANTILES)
            }
        )
        .drop("quantiles")
    )


def find_frequent_counterparties(
    raw_transactions: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find counterparties estimated to appear in at least ``min_share`` of a month's raw rows.

    A single scan builds a frequent-items sketch per month; only the sketches are shuffled.
    """
    top_k_expr = f"approx_top_k(id_conta_contraparte, {TRACKED_COUNTERPARTIES}, {TRACKED_COUNTERPARTIES}) AS top"
    return (
        raw_transactions.where(
            "data_transacao IS NOT NULL AND id_conta_contraparte IS NOT NULL"
        )
        .groupBy(month_of("data_transacao").alias("mes"))
        .agg(F.count("*").alias("n_rows"), F.expr(top_k_expr))
        .selectExpr(
            "mes", "n_rows", "inline(top) AS (id_conta_contraparte, estimated_count)"
        )
        .where(F.col("estimated_count") >= F.col("n_rows") * min_share)
        .select("mes", "id_conta_contraparte", "n_rows", "estimated_count")
    )
