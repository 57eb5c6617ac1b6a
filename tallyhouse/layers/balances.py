"""Gold table of closing balances for each account and day with transactions.

The table is partitioned by month, except that each account's latest row (``is_latest``) goes in a final sentinel
partition. Reading from any month onwards therefore gives a starting balance for every account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.balances import account_day_window, aggregate_daily_changes
from tallyhouse.functions.dates import month_number
from tallyhouse.functions.money import MONEY_TOTAL_TYPE
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.upkeep import (
    END_OF_TIME,
    Source,
    get_source_batch_ids,
    collect_distinct_months,
    build_lineage_metadata,
)
from tallyhouse.operators.changes import (
    NEW,
    OLD,
    get_added_rows,
    classify_changes,
    get_removed_rows,
    to_signed_rows,
    with_old_values,
)
from tallyhouse.operators.joins import prefilter_by_key_hash
from tallyhouse.session import checkpoint, run_with_metrics
from tallyhouse.sources.table import MONTH, Partitioning, Table

BALANCES = "saldos_diarios"
KEYS = ["id_conta", "day"]
SUM_COLUMNS = ["n_transactions", "net_change"]
IS_LATEST = "is_latest"
LAYOUT = Partitioning(
    MONTH,
    lambda row: F.when(row[IS_LATEST], END_OF_TIME).otherwise(month_number(row["day"])),
    rebalanced=False,
)


def refresh(lake: Lake, source: Table, batch: Batch) -> None:
    """Apply changes from ``source`` incrementally, restating an account's balances from its earliest changed day.

    Replaced rows are subtracted, so an account's transactions are never re-aggregated. Partitions before the
    earliest change are read only if all of an account's later rows are removed.
    """
    table = lake.gold(BALANCES, LAYOUT)
    if table.has(batch.id):
        return
    transactions = Source.latest(source, ["id_transacao"])
    if (source_batch_ids := get_source_batch_ids(table, transactions)) is None:
        daily_df = aggregate_daily_changes(transactions.read()).withColumn(
            "opening", F.lit(0)
        )
        table.overwrite(
            _with_closing_balance(daily_df).drop("opening"),
            batch.id,
            build_lineage_metadata(transactions),
        )
        return

    changes_df = transactions.changes_since(*source_batch_ids)
    first_month = min(
        collect_distinct_months(to_signed_rows(changes_df), "data_transacao"),
        default=END_OF_TIME,
    )
    daily_df = _restate_daily_balances(
        table.read(partitions=range(first_month, END_OF_TIME + 1)), changes_df
    )
    daily_df, metrics = run_with_metrics(
        checkpoint, daily_df, emptied=F.count_if(F.isnull(IS_LATEST))
    )
    if metrics["emptied"]:
        daily_df = _restate_daily_balances(table.read(), changes_df)
    new_row = F.when(
        F.col("n_transactions") > 0,
        F.struct(*KEYS, *SUM_COLUMNS, "closing_balance", IS_LATEST),
    )
    table.merge(
        classify_changes(daily_df.select(OLD, new_row.alias(NEW))),
        KEYS,
        batch.id,
        build_lineage_metadata(transactions),
    )


def _restate_daily_balances(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Recompute existing and changed daily balances for affected accounts, keeping each previous row in ``_old``."""
    reversals_df = aggregate_daily_changes(get_removed_rows(changes_df)).selectExpr(
        *KEYS, "-n_transactions", "-net_change"
    )
    daily_df = (
        with_old_values(
            prefilter_by_key_hash(existing_df, to_signed_rows(changes_df), ["id_conta"])
        )
        .unionByName(
            aggregate_daily_changes(get_added_rows(changes_df)).union(reversals_df),
            allowMissingColumns=True,
        )
        .repartition("id_conta")
        .groupBy(*KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
            F.any_value(OLD, ignoreNulls=True).alias(OLD),
        )
    )
    opening_balance = F.expr(
        f"min_by({OLD}.closing_balance - {OLD}.net_change, {OLD}.day)"
    )
    return _with_closing_balance(
        daily_df.withColumn(
            "opening", opening_balance.over(Window.partitionBy("id_conta"))
        )
    )


def _with_closing_balance(daily_df: DataFrame) -> DataFrame:
    """Add the running balance from ``opening``, and ``is_latest`` (null if the account has no active days left)."""
    daily_df = daily_df.withColumn(
        "net_change", F.col("net_change").cast(MONEY_TOTAL_TYPE)
    )
    balance = F.zeroifnull("opening") + F.sum("net_change").over(account_day_window())
    latest_day = F.max(F.when(F.col("n_transactions") > 0, F.col("day"))).over(
        Window.partitionBy("id_conta")
    )
    return daily_df.withColumns(
        {
            "closing_balance": balance.cast(MONEY_TOTAL_TYPE),
            IS_LATEST: F.col("day") == latest_day,
        }
    )
