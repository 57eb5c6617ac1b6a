"""Incremental sessionization of each customer's transactions into runs (bursts), allowing out-of-order arrival.

Time is bucketed into slots the length of the inactivity gap that ends a run. A customer's rows in one slot belong to
the same run, so they are pre-aggregated before the shuffle, and the time range bounds the rows sent to a task even
for hot keys. At most one run per customer starts in a slot, so the starting slot serves as the run's key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MINUTE, period_number
from tallyhouse.functions.money import MONEY_TOTAL_TYPE
from tallyhouse.operators.changes import (
    CHANGE,
    NEW,
    OLD,
    classify_changes,
    as_inserts,
    with_old_values,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.policy import RAPID_MINUTES

RUN_KEYS = ["id_cliente", "slot"]

# Aggregate function for each column when merging partial runs.
BURST_AGGREGATES = {
    "burst_start": F.min,
    "burst_end": F.max,
    "n_transactions": F.sum,
    "total_amount": F.sum,
}


def compute_run_changes(
    existing_runs: DataFrame | None,
    new_transactions: DataFrame,
    minutes: int = RAPID_MINUTES,
) -> DataFrame:
    """Compute the changes to ``existing_runs`` as ``new_transactions`` start, extend or merge runs."""
    gap = F.lit(timedelta(minutes=minutes))
    partial_runs = new_transactions.where("id_cliente IS NOT NULL").select(
        "id_cliente",
        period_number("data_transacao", minutes * MINUTE).alias("slot"),
        F.col("data_transacao").alias("burst_start"),
        F.col("data_transacao").alias("burst_end"),
        F.lit(1).cast("long").alias("n_transactions"),
        F.col("valor_transacao").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
    )
    rows = as_inserts(partial_runs).drop(CHANGE)
    if existing_runs is not None:
        time_bounds = partial_runs.groupBy("id_cliente").agg(
            (F.min("burst_start") - gap).alias("since"),
            (F.max("burst_end") + gap).alias("until"),
        )
        candidate_runs = lookup(
            existing_runs, time_bounds, ["id_cliente"], "inner"
        ).where("burst_end > since AND burst_start < until")
        rows = rows.unionByName(
            with_old_values(candidate_runs.select(partial_runs.columns))
        )
    slots = rows.groupBy(*RUN_KEYS).agg(
        *(agg_func(name).alias(name) for name, agg_func in BURST_AGGREGATES.items()),
        F.any_value(OLD, ignoreNulls=True).alias(OLD)
    )

    slot_window = Window.partitionBy("id_cliente").orderBy("slot")
    previous_end = F.max("burst_end").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_window = Window.partitionBy("id_cliente", "run")
    sessionized = (
        slots.withColumn(
            "opens",
            previous_end.isNull() | (F.col("burst_start") >= previous_end + gap),
        )
        .withColumn("run", F.count_if("opens").over(slot_window))
        .withColumns(
            {
                name: agg_func(name).over(run_window)
                for name, agg_func in BURST_AGGREGATES.items()
            }
        )
        .withColumn("total_amount", F.col("total_amount").cast(MONEY_TOTAL_TYPE))
    )
    return classify_changes(
        sessionized.select(
            OLD, F.when(F.col("opens"), F.struct(*partial_runs.columns)).alias(NEW)
        )
    )
