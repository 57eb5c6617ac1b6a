"""Per-customer behavioural features for fraud models: full builds, incremental refreshes and historical snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    day_of,
    timestamp_literal,
    month_number,
    month_of,
    month_range,
)
from tallyhouse.functions.money import MONEY_TOTAL_TYPE, mean
from tallyhouse.functions.names import struct_of
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.upkeep import (
    Source,
    get_source_batch_ids,
    build_lineage_metadata,
)
from tallyhouse.operators.changes import (
    NEW,
    OLD,
    SIGN,
    classify_changes,
    to_signed_rows,
    with_old_values,
)
from tallyhouse.operators.joins import lookup, split_by_possible_match
from tallyhouse.policy import HIGH_VALUE_THRESHOLD
from tallyhouse.session import checkpoint, materialize, run_with_metrics
from tallyhouse.sources.table import Partitioning, Table

FEATURES = "features_cliente"
SNAPSHOTS = "features_cliente_mensal"

# One partition per snapshot, keyed by a yyyyMMdd integer such as 20240501.
SNAPSHOT_LAYOUT = Partitioning(
    "dia", lambda row: month_number(row.snapshot_date) * 100 + F.day(row.snapshot_date)
)

COUNT = "qtde_transacoes_total"
VOLUME = "volume_total_transacionado"
MEAN = "ticket_medio"
LARGEST = "maior_transacao"
LAST_TIME = "data_ultima_transacao"
HIGH_VALUE_COUNT = "qtde_transacoes_alto_valor"
FEATURE_COLUMNS = (COUNT, VOLUME, MEAN, LARGEST, LAST_TIME, HIGH_VALUE_COUNT)
PROCESSED_AT = "_data_processamento"

# Partial aggregates are merged by sum or max. The mean is derived from count and volume.
SUM_COLUMNS = (COUNT, VOLUME, HIGH_VALUE_COUNT)
MAX_SOURCE_COLUMNS = {LARGEST: "valor_transacao", LAST_TIME: "data_transacao"}


def compute_customer_features(
    transactions: DataFrame, high_value: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute the six features per customer. Transactions with a null customer ID form one group."""
    return _with_mean(_summarise(transactions, high_value, "id_cliente"))


def build(
    lake: Lake, source: Table, batch: Batch, high_value: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Rebuild the feature table from a transactions table."""
    transactions = Source.latest(source, ["id_transacao"])
    features = compute_customer_features(transactions.read(), high_value).withColumn(
        PROCESSED_AT, timestamp_literal(batch.executed_at)
    )
    return lake.gold(FEATURES).overwrite(
        features, batch.id, build_lineage_metadata(transactions)
    )


def refresh(
    lake: Lake, source: Table, batch: Batch, high_value: int = HIGH_VALUE_THRESHOLD
) -> None:
    """Refresh the features incrementally to match ``build``. Only changed rows get a new processing timestamp.

    New rows are added to the stored aggregates and replaced rows are subtracted. A maximum cannot be retracted,
    so only customers whose largest or latest transaction was removed are recomputed from ``source``.
    """
    table = lake.gold(FEATURES)
    if table.has(batch.id):
        return
    transactions = Source.latest(source, ["id_transacao"])
    if (source_batch_ids := get_source_batch_ids(table, transactions)) is None:
        build(lake, source, batch, high_value)
        return

    existing_df = table.read()
    updated_df = _with_changes_applied(
        existing_df, transactions.changes_since(*source_batch_ids), high_value
    )
    updated_df, metrics = run_with_metrics(
        checkpoint, updated_df, recounts=F.count_if("_recount")
    )
    refreshed_df = updated_df.where("NOT _recount").drop("_recount")
    if metrics["recounts"]:
        stale_df = materialize(updated_df.where("_recount").select("id_cliente", OLD))
        candidates_df, _ = split_by_possible_match(
            transactions.read(), stale_df, ["id_cliente"], metrics["recounts"]
        )
        recomputed_df = _summarise(candidates_df, high_value, "id_cliente")
        refreshed_df = refreshed_df.unionByName(
            lookup(stale_df, recomputed_df, ["id_cliente"])
        )

    refreshed_df = _with_mean(refreshed_df).withColumn(
        PROCESSED_AT, F.col(OLD)[PROCESSED_AT]
    )
    changes_df = classify_changes(
        refreshed_df.select(
            OLD, F.when(F.col(COUNT) > 0, struct_of(existing_df.columns)).alias(NEW)
        )
    )
    merge_df = changes_df.withColumn(PROCESSED_AT, timestamp_literal(batch.executed_at))
    table.merge(
        merge_df, ["id_cliente"], batch.id, build_lineage_metadata(transactions)
    )


def build_monthly_snapshots(
    transactions: DataFrame,
    start_date: date,
    end_date: date,
    high_value: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Compute features per non-null customer ID at each month start from ``start_date`` through ``end_date``.

    Each transaction is aggregated once, into the first snapshot that includes it, and the months are then accumulated.
    """
    filtered_df = transactions.where(
        F.isnotnull("id_cliente")
        & (F.col("data_transacao") < timestamp_literal(end_date))
    )
    snapshot_date = F.greatest(
        F.add_months(month_of("data_transacao"), 1), F.lit(start_date)
    ).alias("snapshot_date")
    running_window = Window.partitionBy("id_cliente").orderBy("snapshot_date")
    cumulative_df = _summarise(
        filtered_df, high_value, snapshot_date, "id_cliente"
    ).withColumns(
        {
            **{name: F.sum(name).over(running_window) for name in SUM_COLUMNS},
            **{name: F.max(name).over(running_window) for name in MAX_SOURCE_COLUMNS},
            "_until": F.coalesce(
                F.lead("snapshot_date").over(running_window),
                F.add_months(F.lit(end_date), 1),
            ),
        }
    )
    forward_fill_months = month_range(F.col("snapshot_date"), F.col("_until"))
    snapshots = _with_mean(
        cumulative_df.withColumn("snapshot_date", F.explode(forward_fill_months)).drop(
            "_until"
        )
    )
    return snapshots.withColumn(
        "days_idle", F.datediff("snapshot_date", day_of(LAST_TIME)).cast("long")
    )


def store_snapshots(lake: Lake, snapshots: DataFrame, batch: Batch) -> DataFrame:
    """Overwrite only the partitions for the given snapshot dates, and return the full table."""
    table = lake.gold(SNAPSHOTS, SNAPSHOT_LAYOUT)
    table.overwrite_partitions(snapshots, batch.id)
    return table.read()


def read_snapshot(lake: Lake, snapshot_date: date) -> DataFrame:
    """Read the features for one snapshot date, scanning only its partition."""
    return lake.gold(SNAPSHOTS).read(partitions=[int(f"{snapshot_date:%Y%m%d}")])


def _summarise(
    transactions: DataFrame, high_value: int, *group_cols: Column | str
) -> DataFrame:
    return transactions.groupBy(*group_cols).agg(
        F.count("*").alias(COUNT),
        F.sum("valor_transacao").alias(VOLUME),
        F.count_if(F.col("valor_transacao") > high_value).alias(HIGH_VALUE_COUNT),
        F.max("valor_transacao").alias(LARGEST),
        F.max("data_transacao").alias(LAST_TIME),
    )


def _with_mean(summary_df: DataFrame) -> DataFrame:
    volume = F.col(VOLUME).cast(MONEY_TOTAL_TYPE)
    features = summary_df.withColumns(
        {VOLUME: volume, MEAN: mean(volume, F.col(COUNT))}
    )
    return features.select(
        *(name for name in summary_df.columns if name not in FEATURE_COLUMNS),
        *FEATURE_COLUMNS,
    )


def _with_changes_applied(
    existing_df: DataFrame, changes_df: DataFrame, high_value: int
) -> DataFrame:
    """Return updated aggregates for each affected customer, with the previous row in ``_old``.

    Rows flagged with ``_recount`` may have a stale maximum and must be recomputed.
    """
    delta_exprs = [
        f"sum({SIGN}) AS {COUNT}",
        f"sum({SIGN} * valor_transacao) AS {VOLUME}",
        f"sum(if(valor_transacao > {high_value}, {SIGN}, 0)) AS {HIGH_VALUE_COUNT}",
        *(
            f"max({column}) FILTER (WHERE {SIGN} > 0) AS {name}"
            for name, column in MAX_SOURCE_COLUMNS.items()
        ),
        *(
            f"max({column}) FILTER (WHERE {SIGN} < 0) AS lost_{name}"
            for name, column in MAX_SOURCE_COLUMNS.items()
        ),
    ]
    max_removed_exprs = [
        f"lost_{name} = {OLD}.{name} AND ({name} >= {OLD}.{name}) IS NOT TRUE"
        for name in MAX_SOURCE_COLUMNS
    ]
    deltas_df = (
        to_signed_rows(changes_df).groupBy("id_cliente").agg(*map(F.expr, delta_exprs))
    )
    return lookup(
        deltas_df,
        with_old_values(existing_df).select("id_cliente", OLD),
        ["id_cliente"],
    ).selectExpr(
        "id_cliente",
        OLD,
        *(f"{name} + zeroifnull({OLD}.{name}) AS {name}" for name in SUM_COLUMNS),
        *(f"greatest({name}, {OLD}.{name}) AS {name}" for name in MAX_SOURCE_COLUMNS),
        f"({' OR '.join(max_removed_exprs)}) IS TRUE AS _recount",
    )
