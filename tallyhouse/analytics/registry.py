"""Historical queries over the customer and account dimensions, and SCD Type 2 integrity checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    timestamp_literal,
    epoch_micros,
    month_start_on_or_after,
    month_range,
)
from tallyhouse.layers.histories import build_daily_history
from tallyhouse.operators.dedup import latest
from tallyhouse.operators.ordered import max_fold, prepare_ordered_rows, min_fold
from tallyhouse.operators.scd2 import IS_CURRENT, VALID_FROM, VALID_TO, Dimension
from tallyhouse.session import checkpoint
from tallyhouse.sources.feeds import LOG_ORDER

MAX_TIMESTAMP_MICROS = 2**63 - 1


def audit_scd2_integrity(history: DataFrame, key: str) -> DataFrame:
    """Count duplicates, conflicting current flags, empty intervals, overlaps and gaps per key of an SCD2 table.

    When sorted by start, an interval overlaps another if and only if an earlier one ends after it starts
    or the next one starts before it ends. This avoids a self-join.
    """
    versions = (
        history.where(F.isnotnull(key))
        .groupBy(*history.columns)
        .agg(F.count("*").alias("copies"))
    )
    bounds = [
        epoch_micros(VALID_FROM).alias("start"),
        F.coalesce(epoch_micros(VALID_TO), F.lit(MAX_TIMESTAMP_MICROS)).alias("end"),
    ]
    intervals = versions.groupBy(key, *bounds).agg(
        F.count("*").alias("n_versions"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.count_if(IS_CURRENT).alias("n_current"),
        F.count_if(F.col(IS_CURRENT) != F.isnull(VALID_TO)).alias("n_flag_conflicts"),
    )
    start = F.col("start")
    end = F.col("end")
    n_versions = F.col("n_versions")
    is_nonempty = start < end
    with_neighbours = (
        prepare_ordered_rows(checkpoint(intervals), [key], ["start", "end"])
        .before(covered_until=max_fold(F.when(is_nonempty, end)))
        .after(next_start=min_fold(F.when(is_nonempty, start)))
        .rows()
    )
    overlaps = is_nonempty & (
        (n_versions > 1)
        | (F.col("covered_until") > start)
        | (F.col("next_start") < end)
    )
    counts = with_neighbours.groupBy(key).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_versions", "n_repeats", "n_current", "n_flag_conflicts")
        ),
        F.sum(F.when(is_nonempty, 0).otherwise(n_versions)).alias("n_empty"),
        F.sum(F.when(overlaps, n_versions).otherwise(0)).alias("n_overlapping"),
        F.count_if(is_nonempty & (F.col("covered_until") < start)).alias("n_gaps"),
    )
    is_valid = "n_current = 1 AND n_repeats + n_flag_conflicts + n_empty + n_overlapping + n_gaps = 0"
    return counts.withColumn("sound", F.expr(is_valid))


def build_snapshots(
    history: DataFrame, dimension: Dimension, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return each key's version as of the start of each snapshot date, with the number of versions valid then.

    Overlapping versions are resolved by the latest start, with ties broken by the greatest attribute values.
    """
    matching_dates = [
        F.when(
            (F.col(VALID_FROM) <= timestamp_literal(day))
            & (F.isnull(VALID_TO) | (F.col(VALID_TO) > timestamp_literal(day))),
            day,
        )
        for day in sorted(set(snapshot_dates))
    ]
    output_columns = [*dimension.attributes, VALID_FROM]
    return (
        history.dropna(subset=list(dimension.keys))
        .distinct()
        .withColumn(
            "snapshot_date", F.explode(F.array_compact(F.array(*matching_dates)))
        )
        .groupBy("snapshot_date", *dimension.keys)
        .agg(
            F.max(F.struct(VALID_FROM, *dimension.attributes)).alias("winner"),
            F.count("*").alias("n_in_force"),
        )
        .select(
            "snapshot_date",
            *dimension.keys,
            *(f"winner.{name}" for name in output_columns),
            "n_in_force",
        )
    )


def build_change_log(
    updates: DataFrame, dimension: Dimension, changed_at: str
) -> DataFrame:
    """Return one row per source record and tracked attribute that changed since the key's previous record."""
    records = checkpoint(
        updates.select(
            *LOG_ORDER, *dimension.keys, changed_at, *dimension.tracked
        ).distinct()
    )
    with_previous = (
        prepare_ordered_rows(records, dimension.keys, LOG_ORDER)
        .previous("previous", dimension.tracked)
        .rows()
    )
    attributes = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in dimension.tracked
    ]
    return (
        with_previous.where("previous IS NOT NULL")
        .select("seq", *dimension.keys, changed_at, F.inline(F.array(*attributes)))
        .where("old_value IS DISTINCT FROM new_value")
    )


def build_account_timeline(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the date intervals over which an account's holder, its type and the holder's segment are unchanged.

    Both validated feeds are first reduced to actual changes, at most one per key and day, so each overlap between
    an account interval and one of its holder's intervals yields one output row.
    """
    account_history = build_daily_history(
        accounts, Dimension(["id_conta"], ["id_cliente", "tipo_conta"])
    )
    # Seed each customer with a null segment from the minimum date until their first batch.
    updates = customers.select("id_cliente", "segmento_cliente", *LOG_ORDER)
    seed_rows = customers.select(
        "id_cliente", F.lit(date.min.isoformat()).cast("date").alias("data_lote")
    )
    segment_history = build_daily_history(
        updates.unionByName(seed_rows, allowMissingColumns=True),
        Dimension(["id_cliente"], ["segmento_cliente"]),
    ).selectExpr(
        "id_cliente AS holder",
        "segmento_cliente",
        f"{VALID_FROM} AS since",
        f"{VALID_TO} AS until",
    )

    start = F.greatest(VALID_FROM, "since")
    end = F.least(VALID_TO, "until")
    overlaps = F.col("id_cliente").eqNullSafe(F.col("holder")) & (
        end.isNull() | (start < end)
    )
    return account_history.join(segment_history, overlaps, "left").select(
        "id_conta",
        start.cast("date").alias("valid_from"),
        end.cast("date").alias("valid_to"),
        "id_cliente",
        "tipo_conta",
        "segmento_cliente",
    )


def compute_segment_migration(
    customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers by prior-month and current segment at each month start in the inclusive date range."""
    effective_month = F.greatest(
        month_start_on_or_after("data_lote"), F.add_months(F.lit(start_date), -1)
    )
    updates = customers.where(F.col("data_lote") <= end_date).withColumn(
        "changed", effective_month
    )
    customer_window = Window.partitionBy("id_cliente").orderBy("changed")
    states = latest(updates, ["id_cliente", "changed"], LOG_ORDER).withColumns(
        {
            "before": F.lag(F.struct("segmento_cliente")).over(customer_window),
            "until": F.coalesce(
                F.lead("changed").over(customer_window),
                F.add_months(F.lit(end_date), 1),
            ),
        }
    )
    is_change_month = F.col("snapshot_date") == F.col("changed")
    from_segment = F.when(is_change_month, F.col("before.segmento_cliente")).otherwise(
        F.col("segmento_cliente")
    )
    return (
        states.withColumn(
            "snapshot_date", F.explode(month_range(F.col("changed"), F.col("until")))
        )
        .where(~is_change_month | F.isnotnull("before"))
        .groupBy(
            "snapshot_date",
            from_segment.alias("from_segment"),
            F.col("segmento_cliente").alias("to_segment"),
        )
        .agg(F.count("*").alias("n_customers"))
    )
