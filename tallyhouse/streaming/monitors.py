"""Streaming transaction monitors: alerts, daily risk totals and burst detection.

A monitor evaluates each transaction on first arrival and ignores later corrections. Micro-batches
must therefore arrive in log order; row order within a micro-batch does not matter.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.bursts import RUN_KEYS, compute_run_changes
from tallyhouse.functions.dates import day_of, month_number
from tallyhouse.functions.money import MONEY_TOTAL_TYPE, exceeds_mean, mean
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.silver import with_decimal_amount
from tallyhouse.layers.upkeep import END_OF_TIME, register_and_find_seen_keys
from tallyhouse.operators import quality
from tallyhouse.operators.changes import merge_aggregates, filter_changes
from tallyhouse.operators.dedup import earliest
from tallyhouse.operators.joins import prefilter_by_key_hash, lookup
from tallyhouse.operators.ordered import prepare_ordered_rows, total
from tallyhouse.policy import (
    ALERT_AMOUNT,
    ANOMALY_FACTOR,
    MIN_HISTORY,
    RAPID_MINUTES,
    TRANSACTION_RULES,
)
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources.feeds import LOG_ORDER
from tallyhouse.sources.table import Table, partition_by_month
from tallyhouse.streaming.runner import start

ALERTS = "alertas"
DAILY_RISK = "risco_diario"
LATE = "transacoes_atrasadas"
BURSTS = "rajadas"


def raise_alerts(
    lake: Lake, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each amount that exceeds ``ALERT_AMOUNT`` or is far above the customer's prior mean."""
    baselines = lake.table("state", f"{ALERTS}_baselines")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spending_df = batch_df.where("id_cliente IS NOT NULL").selectExpr(
            "id_cliente",
            "1L AS n",
            f"CAST(valor_transacao AS {MONEY_TOTAL_TYPE}) AS total",
        )
        run_concurrently(
            lake.spark,
            lambda: lake.gold(ALERTS).append(
                _detect_alerts(batch_df, baselines.read_before(batch.id)), batch.id
            ),
            lambda: _update_totals(baselines, spending_df, ["id_cliente"], batch),
        )

    return _start_monitor(lake, ALERTS, stream, "id_cliente", process_batch, every)


def total_daily_risk(
    lake: Lake, stream: DataFrame, grace_days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per day and channel. Rows arriving more than ``grace_days`` late go to a late-data table."""
    is_late = F.datediff("data_lote", day_of("data_transacao")) > grace_days

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        metrics_df = batch_df.where(~is_late).selectExpr(
            "date(data_transacao) AS day",
            "canal_transacao",
            "1L AS n_transactions",
            f"CAST(valor_transacao AS {MONEY_TOTAL_TYPE}) AS volume",
            f"if(valor_transacao > {ALERT_AMOUNT}, 1L, 0L) AS n_high_alert",
        )
        run_concurrently(
            lake.spark,
            lambda: lake.gold(LATE).append(batch_df.where(is_late), batch.id),
            lambda: _update_totals(
                lake.gold(DAILY_RISK), metrics_df, ["day", "canal_transacao"], batch
            ),
        )

    return _start_monitor(
        lake, DAILY_RISK, stream, "canal_transacao", process_batch, every
    )


def detect_bursts(
    lake: Lake,
    stream: DataFrame,
    minutes: int = RAPID_MINUTES,
    min_size: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's bursts: runs of at least ``min_size`` transactions less than ``minutes`` apart.

    Shorter runs are also kept in state, because a late-arriving row can extend a run or merge two runs.
    """
    partitioning = partition_by_month("burst_end")
    runs = lake.table("state", f"{BURSTS}_runs", partitioning)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        start_month = month_number(F.min("data_transacao") - timedelta(minutes=minutes))
        partitions = range(
            batch_df.agg(F.coalesce(start_month, F.lit(END_OF_TIME))).first()[0],
            END_OF_TIME,
        )
        runs.merge(
            compute_run_changes(
                runs.read_before(batch.id, partitions), batch_df, minutes
            ),
            RUN_KEYS,
            batch.id,
        )
        burst_changes = filter_changes(
            runs.changes_by(batch.id), lambda run: run["n_transactions"] >= min_size
        )
        lake.gold(BURSTS, partitioning).merge(burst_changes, RUN_KEYS, batch.id)

    return _start_monitor(lake, BURSTS, stream, "id_cliente", process_batch, every)


def _start_monitor(
    lake: Lake,
    name: str,
    stream: DataFrame,
    by: str,
    handler: Callable[[DataFrame, Batch], None],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that passes ``handler`` the earliest valid row per transaction, deduplicated across batches."""
    valid_df = stream.where(quality.passes(TRANSACTION_RULES))
    valid_df = valid_df.select(
        "id_transacao", by, "data_transacao", "valor_transacao", *LOG_ORDER
    )

    def deduplicate_and_process(rows: DataFrame, batch: Batch) -> None:
        seen_keys = register_and_find_seen_keys(
            lake, f"{name}_seen", rows.select("id_transacao"), "id_transacao", batch
        )
        deduped_df = earliest(rows, ["id_transacao"], LOG_ORDER)
        # Ids are non-null and unique at this point, so a plain join can reuse the deduplication shuffle.
        handler(
            materialize(
                with_decimal_amount(
                    deduped_df
                    if seen_keys is None
                    else deduped_df.join(seen_keys, "id_transacao", "left_anti")
                )
            ),
            batch,
        )

    return start(lake, name, valid_df, deduplicate_and_process, every)


def _detect_alerts(batch_df: DataFrame, baselines: DataFrame | None) -> DataFrame:
    """Return high-value rows and outliers relative to the customer's stored baseline plus earlier rows in the batch."""
    amount = F.col("valor_transacao")
    customer_indicator = F.when(F.isnotnull("id_cliente"), 1)
    ordered = prepare_ordered_rows(batch_df, ["id_cliente"], LOG_ORDER)
    df = ordered.before(
        n_in_batch=total(customer_indicator), total_in_batch=total(amount)
    ).rows()
    n_prior = F.col("n_in_batch")
    prior_total = F.col("total_in_batch")
    if baselines is not None:
        df = lookup(df, baselines, ["id_cliente"])
        n_prior = n_prior + F.zeroifnull("n")
        prior_total = prior_total + F.zeroifnull("total")
    return df.select(
        "id_transacao",
        "id_cliente",
        "data_transacao",
        "valor_transacao",
        n_prior.alias("n_prior"),
        mean(prior_total, n_prior).alias("prior_mean"),
        (amount > ALERT_AMOUNT).alias("high_value"),
        (
            (n_prior >= MIN_HISTORY)
            & exceeds_mean(amount, ANOMALY_FACTOR, prior_total, n_prior)
        ).alias("unusual"),
    ).where("high_value OR unusual")


def _update_totals(
    totals: Table, rows: DataFrame, keys: list[str], batch: Batch
) -> None:
    """Add the non-key columns of ``rows`` to the stored totals per key. Column types must match the totals table."""
    sum_exprs = {
        field.name: F.sum(field.name).cast(field.dataType)
        for field in rows.drop(*keys).schema
    }
    existing_df = totals.read_before(batch.id)
    affected_df = (
        None if existing_df is None else prefilter_by_key_hash(existing_df, rows, keys)
    )
    totals.merge(merge_aggregates(affected_df, rows, keys, **sum_exprs), keys, batch.id)
