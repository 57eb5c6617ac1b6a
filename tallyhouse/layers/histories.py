"""Maintain SCD Type 2 tables in silver: merge, backfill, late-arriving changes, withdrawal and repair."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal, midnight
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.quarantine import enforce_rules
from tallyhouse.operators import scd2
from tallyhouse.operators.changes import diff_snapshots
from tallyhouse.operators.dedup import latest, only
from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.operators.ordered import OrderedRows, prepare_ordered_rows
from tallyhouse.operators.scd2 import IS_CURRENT, VALID_FROM, Dimension
from tallyhouse.session import checkpoint
from tallyhouse.sources.feeds import LOG_ORDER
from tallyhouse.sources.table import Partitioning

# Every attribute is tracked, so the current version always equals the latest valid delivery.
CUSTOMER = Dimension(
    ["id_cliente"], ["nome_cliente", "cpf", "segmento_cliente", "email"]
)
ACCOUNT = Dimension(["id_conta"], ["id_cliente", "tipo_conta", "saldo_atual"])

# Partition by the current flag so that a merge never reads or rewrites closed versions.
LAYOUT = Partitioning("vigente", lambda row: row[IS_CURRENT].cast("int"))
CURRENT_PARTITIONS = (1,)


def deduplicate_by_effective_time(
    df: DataFrame,
    dimension: Dimension,
    effective: Column,
    order: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Keep the latest record by ``order`` per key and effective time. If ``order`` is empty, duplicates fail the job."""
    dated_df = df.withColumn(VALID_FROM, effective)
    deduped_df = (
        latest(dated_df, dimension.version_keys, order)
        if order
        else only(dated_df, dimension.version_keys)
    )
    return deduped_df.select(*dimension.keys, *dimension.attributes, VALID_FROM)


def build_daily_history(deliveries: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD2 history where each key's last row of the day takes effect at midnight of that day."""
    dimension = dimension.for_columns(deliveries.columns)
    deduped_df = deduplicate_by_effective_time(
        deliveries, dimension, midnight("data_lote")
    )
    # Each key now has at most one record per day, so there are no hot keys to split.
    return scd2.build_history(
        OrderedRows(deduped_df, dimension.keys, [VALID_FROM]), dimension.tracked
    )


def merge(
    lake: Lake,
    name: str,
    updates: DataFrame,
    dimension: Dimension,
    batch: Batch,
    effective: Column | None = None,
    order: Sequence[str] = LOG_ORDER,
) -> None:
    """Close changed versions and insert the new ones in a single write, creating the table if needed.

    Updates take effect at the batch's execution time, using the latest row per key by ``order``. To catch up on
    several runs at once, pass each row's run time as ``effective``. Keys missing from ``updates`` stay current.
    """
    table = lake.silver(name, LAYOUT)
    dimension = dimension.for_columns(updates.columns)
    deduped_df = deduplicate_by_effective_time(
        updates,
        dimension,
        timestamp_literal(batch.executed_at) if effective is None else effective,
        order,
    )
    changes = scd2.merge_changes(
        table.read_before(batch.id, CURRENT_PARTITIONS), deduped_df, dimension
    )
    table.merge(changes, dimension.version_keys, batch.id)


def backfill(
    lake: Lake, name: str, deliveries: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Rebuild the history from all non-withdrawn deliveries and overwrite the table."""
    history = build_daily_history(_exclude_withdrawn(lake, name, deliveries), dimension)
    return lake.silver(name, LAYOUT).overwrite(history, batch.id)


def withdraw_delivery(
    lake: Lake,
    name: str,
    deliveries: DataFrame,
    delivery_date: date,
    dimension: Dimension,
    batch: Batch,
) -> None:
    """Remove the effects of the delivery on ``delivery_date`` from a backfilled history.

    Only the keys in that delivery are rebuilt, using the remaining ``deliveries``. The date is recorded so
    that later withdrawals and backfills also exclude it.
    """
    lake.table("withdrawn", name).append(
        lake.spark.range(1).select(F.lit(delivery_date).alias("data_lote")), batch.id
    )
    affected_keys = (
        deliveries.where(F.col("data_lote") == delivery_date)
        .select(*dimension.keys)
        .distinct()
    )
    remaining_df = semi_join(
        _exclude_withdrawn(lake, name, deliveries), affected_keys, dimension.keys
    )
    _replace_versions(
        lake,
        name,
        affected_keys,
        build_daily_history(remaining_df, dimension),
        dimension,
        batch,
    )


def merge_late_changes(
    lake: Lake,
    name: str,
    changes: DataFrame,
    event_time_column: str,
    dimension: Dimension,
    batch: Batch,
) -> None:
    """Merge late-arriving or out-of-order changes by event time.

    A no-op row can become a new version once an earlier change arrives, so every row is kept
    in a separate change log. The keys in this batch are rebuilt from that log.
    """
    change_log = lake.table("state", f"{name}_log")
    dimension = dimension.for_columns(changes.columns)
    log_columns = dict.fromkeys(
        [*dimension.keys, *dimension.attributes, event_time_column, *LOG_ORDER]
    )
    change_log.append(changes.select(*log_columns), batch.id)
    if lake.silver(name).has(batch.id):
        return
    affected_keys = change_log.written_by(batch.id).select(*dimension.keys).distinct()
    deduped_df = deduplicate_by_effective_time(
        semi_join(change_log.read(), affected_keys, dimension.keys),
        dimension,
        F.col(event_time_column),
    )
    history = scd2.build_history(
        prepare_ordered_rows(checkpoint(deduped_df), dimension.keys, [VALID_FROM]),
        dimension.tracked,
    )
    _replace_versions(lake, name, affected_keys, history, dimension, batch)


def repair(
    lake: Lake, name: str, legacy_history: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Overwrite the table with a history rebuilt from the start times and attributes of ``legacy_history``.

    End times and current flags are recomputed, and no-op versions are dropped. Ties on start time are
    resolved by keeping the row with the greatest attribute values. Rows with a null key are quarantined.
    """
    rules = {"id_nulo": " OR ".join(f"{key} IS NULL" for key in dimension.keys)}
    valid_df = enforce_rules(lake, name, legacy_history, rules, batch).valid
    deduped_df = checkpoint(
        deduplicate_by_effective_time(
            valid_df, dimension, F.col(VALID_FROM), order=dimension.attributes
        )
    )
    history = scd2.build_history(
        prepare_ordered_rows(deduped_df, dimension.keys, [VALID_FROM]),
        dimension.tracked,
    )
    return lake.silver(name, LAYOUT).overwrite(history, batch.id)


def _exclude_withdrawn(lake: Lake, name: str, deliveries: DataFrame) -> DataFrame:
    withdrawn_table = lake.table("withdrawn", name)
    if not withdrawn_table.exists():
        return deliveries
    withdrawn_dates = F.broadcast(withdrawn_table.read().distinct())
    return anti_join(deliveries, withdrawn_dates, ["data_lote"])


def _replace_versions(
    lake: Lake,
    name: str,
    affected_keys: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    batch: Batch,
) -> None:
    """Replace the stored versions of the affected keys with ``history``."""
    table = lake.silver(name, LAYOUT)
    existing_df = (
        semi_join(table.read(), affected_keys, dimension.keys)
        if table.exists()
        else None
    )
    table.merge(
        diff_snapshots(existing_df, history, dimension.version_keys),
        dimension.version_keys,
        batch.id,
    )
