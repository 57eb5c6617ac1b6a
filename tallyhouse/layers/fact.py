"""Star schema fact table: one row per trusted transaction, enriched with customer and account attributes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of, midnight, month_number
from tallyhouse.functions.names import quoted, struct_of
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.histories import (
    CURRENT_PARTITIONS,
    deduplicate_by_effective_time,
)
from tallyhouse.layers.silver import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.layers.upkeep import (
    Source,
    get_source_batch_ids,
    collect_distinct_months,
    build_lineage_metadata,
)
from tallyhouse.operators import scd2
from tallyhouse.operators.changes import (
    CHANGE,
    INSERTED,
    NEW,
    OLD,
    SIGN,
    classify_changes,
    as_inserts,
    new_values,
    get_removed_rows,
    to_signed_rows,
)
from tallyhouse.operators.joins import lookup, split_by_possible_match
from tallyhouse.operators.scd2 import Dimension
from tallyhouse.session import materialize, run_with_metrics
from tallyhouse.sources.feeds import TRANSACTION_COLUMNS
from tallyhouse.sources.table import MONTH, partition_by_month

FACT = "fact_transacoes"

# Dimension attributes denormalised into the fact table.
CUSTOMER = Dimension(["id_cliente"], ["nome_cliente", "segmento_cliente"])
ACCOUNT = Dimension(["id_conta"], ["tipo_conta", "saldo_atual"])
FACT_COLUMNS = (*TRANSACTION_COLUMNS, *CUSTOMER.attributes, *ACCOUNT.attributes)

# The fact table is partitioned by month. Spark supports Parquet predicate pushdown for dates but not timestamp_ntz,
# so the table also stores the transaction date and sorts each file by it.
DAY = "dia_transacao"
LAYOUT = partition_by_month("data_transacao", order=[DAY], rebalanced=False)


class _DimensionPatch(NamedTuple):
    """The ``n_keys`` dimension keys whose denormalised attributes changed, with the new values in ``_new``."""

    dimension: Dimension
    attributes: DataFrame
    n_keys: int


def with_current_attributes(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add the current customer and account attributes. Null or unmatched keys get null attributes.

    The dimensions are joined to the distinct (customer, account) pairs, so the transactions are scanned twice but
    shuffled only once.
    """
    join_keys = [*CUSTOMER.keys, *ACCOUNT.keys]
    pairs_df = transactions.select(join_keys).distinct()
    for history_df, dimension in ((customers, CUSTOMER), (accounts, ACCOUNT)):
        current_df = scd2.get_current_versions(history_df).select(
            *dimension.keys, *dimension.attributes
        )
        pairs_df = lookup(pairs_df, current_df, dimension.keys)
    return lookup(transactions, pairs_df, join_keys)


def with_attributes_as_of(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add dimension attributes as of each transaction date, falling back to the latest version.

    ``customer_match`` and ``account_match`` record which case applied. Accounts are joined first to avoid shuffling
    customer names, the widest attribute, with every transaction.
    """
    transaction_cols = map(quoted, transactions.columns)
    for dim_df, dimension, match_col in (
        (accounts, ACCOUNT, "account_match"),
        (customers, CUSTOMER, "customer_match"),
    ):
        versions_df = deduplicate_by_effective_time(
            dim_df, dimension, midnight("data_lote")
        )
        transactions = scd2.as_of_lookup(
            transactions, versions_df, dimension.keys, "data_transacao", match_col
        )
    return transactions.select(
        *transaction_cols,
        *CUSTOMER.attributes,
        "customer_match",
        *ACCOUNT.attributes,
        "account_match",
    )


def build(lake: Lake, batch: Batch, carried: Sequence[str] = ()) -> DataFrame:
    """Rebuild the fact table from the three silver tables. ``carried`` lists extra silver columns to pass through."""
    sources = transactions, customers, accounts = _get_silver_sources(lake)
    df = transactions.read().select(*TRANSACTION_COLUMNS, *carried)
    # Day and month are derived from the timestamp, so add them after the shuffle.
    df = _with_date_columns(
        with_current_attributes(
            df, customers.read(CURRENT_PARTITIONS), accounts.read(CURRENT_PARTITIONS)
        )
    )
    df = df.select(
        *TRANSACTION_COLUMNS,
        DAY,
        MONTH,
        *carried,
        *CUSTOMER.attributes,
        *ACCOUNT.attributes,
    )
    return lake.gold(FACT, LAYOUT).overwrite(
        df, batch.id, build_lineage_metadata(*sources)
    )


def refresh(lake: Lake, batch: Batch, carried: Sequence[str] = ()) -> None:
    """Apply silver changes incrementally, with the same result as ``build``. The first run does a full build.

    New transactions are appended without reading the fact table, and corrections read only the monthly partitions
    containing the old rows. Only a change to a denormalised attribute requires a full scan.
    """
    fact = lake.gold(FACT, LAYOUT)
    if fact.has(batch.id):
        return
    sources = transactions, customers, accounts = _get_silver_sources(lake)
    if (source_batch_ids := get_source_batch_ids(fact, *sources)) is None:
        build(lake, batch, carried)
        return

    fact_cols = fact.marker().schema.names
    changes_df = transactions.changes_since(source_batch_ids[0])
    transaction_cols = [
        name
        for name in fact_cols
        if name not in (*CUSTOMER.attributes, *ACCOUNT.attributes)
    ]
    incoming_df = _with_date_columns(changes_df).select(*transaction_cols, CHANGE)
    is_insert = F.col(CHANGE) == INSERTED
    dim_dfs = (customers.read(CURRENT_PARTITIONS), accounts.read(CURRENT_PARTITIONS))
    inserts_df, corrections_df = (
        with_current_attributes(incoming_df.where(condition), *dim_dfs)
        for condition in (is_insert, ~is_insert)
    )
    merge_df = as_inserts(inserts_df.select(fact_cols))

    dim_sources = zip(
        (CUSTOMER, ACCOUNT), (customers, accounts), source_batch_ids[1:], strict=True
    )
    patches = [
        patch
        for dim_source in dim_sources
        if (patch := _find_changed_attributes(*dim_source))
    ]
    months = (
        None
        if patches
        else collect_distinct_months(get_removed_rows(changes_df), "data_transacao")
    )
    if patches or months:
        merge_df = _build_updates(
            fact.read(partitions=months), corrections_df, patches
        ).union(merge_df)
    fact.merge(
        merge_df,
        ["id_transacao"],
        batch.id,
        build_lineage_metadata(*sources),
        grouped_by=CUSTOMER.keys if patches else (),
    )


def _get_silver_sources(lake: Lake) -> list[Source]:
    keys = {
        TRANSACTIONS: ["id_transacao"],
        CUSTOMERS: CUSTOMER.version_keys,
        ACCOUNTS: ACCOUNT.version_keys,
    }
    return [Source.latest(lake.silver(name), keys[name]) for name in keys]


def _with_date_columns(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {DAY: day_of("data_transacao"), MONTH: month_number(F.col("data_transacao"))}
    )


def _build_updates(
    existing_df: DataFrame,
    corrections_df: DataFrame,
    patches: Sequence[_DimensionPatch],
) -> DataFrame:
    """Build the change set for existing rows: replace corrected rows and update dimension attributes on the rest."""
    corrected_df = corrections_df.select(
        "id_transacao", CHANGE, new_values(existing_df.columns).alias(NEW)
    )
    corrected_df, metrics = run_with_metrics(
        materialize, corrected_df, ids=F.count("*")
    )
    candidates_df, unmatched_df = split_by_possible_match(
        existing_df, corrected_df, ["id_transacao"], metrics["ids"]
    )
    for dimension, attributes_df, n_keys in patches:
        affected_df, unmatched_df = split_by_possible_match(
            unmatched_df, attributes_df, dimension.keys, n_keys
        )
        candidates_df = candidates_df.union(affected_df)

    old_row = patched_row = struct_of(existing_df.columns)
    for dimension, attributes_df, _ in patches:
        patch_col = f"_now_{dimension.keys[0]}"
        candidates_df = lookup(
            candidates_df,
            attributes_df.withColumnRenamed(NEW, patch_col),
            dimension.keys,
        )
        for name in dimension.attributes:
            patched_row = patched_row.withField(
                name, F.expr(f"if({patch_col} IS NULL, {name}, {patch_col}.{name})")
            )
    new_row = F.when(F.isnull(CHANGE), patched_row).otherwise(F.col(NEW))
    return classify_changes(
        candidates_df.join(corrected_df, "id_transacao", "left").select(
            old_row.alias(OLD), new_row.alias(NEW)
        )
    )


def _find_changed_attributes(
    dimension: Dimension, history: Source, since_batch_id: str
) -> _DimensionPatch | None:
    """Return a patch for keys whose denormalised attributes changed, or None if there are none.

    The attributes in ``_new`` are null for keys that no longer have a current version.
    """
    if history.batch_id == since_batch_id:
        return None

    def aggregate_attributes(sign: int) -> Column:
        values = (
            F.max(F.when(F.col(SIGN) == sign, F.col(name))).alias(name)
            for name in dimension.attributes
        )
        return F.struct(*values)

    by_key = scd2.get_current_versions(
        to_signed_rows(history.changes_since(since_batch_id))
    ).groupBy(*dimension.keys)
    changed_df = (
        by_key.agg(
            aggregate_attributes(-1).alias(OLD), aggregate_attributes(1).alias(NEW)
        )
        .where(f"{OLD} IS DISTINCT FROM {NEW}")
        .drop(OLD)
    )
    changed_df, metrics = run_with_metrics(materialize, changed_df, keys=F.count("*"))
    return (
        _DimensionPatch(dimension, changed_df, metrics["keys"])
        if metrics["keys"]
        else None
    )
