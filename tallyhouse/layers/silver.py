"""Silver layer: the latest valid version of each record, with monetary amounts as exact decimals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number, month_of
from tallyhouse.functions.money import to_money
from tallyhouse.functions.names import to_sql_args
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.bronze import BATCH_ID
from tallyhouse.layers.quarantine import ValidationResult, enforce_rules
from tallyhouse.layers.upkeep import (
    append_to_index,
    get_key_index,
    register_and_find_seen_keys,
)
from tallyhouse.operators import quality
from tallyhouse.operators.changes import OLD, merge_aggregates, as_inserts
from tallyhouse.operators.dedup import latest, split_duplicate_candidates
from tallyhouse.operators.joins import prefilter_by_key_hash, split_by_possible_match
from tallyhouse.operators.quality import REJECTION_REASONS, Rules
from tallyhouse.policy import ACCOUNT_RULES, CUSTOMER_RULES, TRANSACTION_RULES
from tallyhouse.session import materialize, run_with_metrics
from tallyhouse.sources.feeds import LOG_ORDER, TRANSACTION_VALUES
from tallyhouse.sources.table import partition_by_month

TRANSACTIONS = "transacoes"
CUSTOMERS = "clientes"
ACCOUNTS = "contas"
TRANSACTION_IDS = f"{TRANSACTIONS}_ids"

STORED_VALUE_COLUMNS = (*TRANSACTION_VALUES, "id_conta_contraparte", BATCH_ID)
OUTCOME_SCHEMA = "seq bigint, id_transacao string, valor_transacao double, outcome string, replaces_seq bigint"


def with_decimal_amount(df: DataFrame) -> DataFrame:
    """Convert the transaction amount to a decimal with cent precision."""
    return df.withColumn("valor_transacao", to_money("valor_transacao"))


def get_trusted_transactions(
    raw_df: DataFrame, prefilter_duplicates: bool = False
) -> DataFrame:
    """Return the latest valid row for each transaction, ignoring any later invalid rows.

    With ``prefilter_duplicates``, only possible duplicates are shuffled. This is worth the two extra scans
    when most columns are used.
    """
    valid_df = raw_df.where(quality.passes(TRANSACTION_RULES))
    keys = ["id_transacao"]
    if not prefilter_duplicates:
        return with_decimal_amount(latest(valid_df, keys, LOG_ORDER))
    duplicate_candidates, unique_df = split_duplicate_candidates(valid_df, keys)
    return with_decimal_amount(
        latest(duplicate_candidates, keys, LOG_ORDER).unionByName(unique_df)
    )


def get_trusted_transactions_above(raw_df: DataFrame, threshold: int) -> DataFrame:
    """Return trusted transactions above a selective amount threshold. Only ids that ever exceeded it are deduplicated."""
    exceeds_threshold = F.col("valor_transacao") > threshold
    valid_df = raw_df.where(quality.passes(TRANSACTION_RULES))
    return get_trusted_transactions(
        prefilter_by_key_hash(
            valid_df, valid_df.where(exceeds_threshold), ["id_transacao"]
        )
    ).where(exceeds_threshold)


def get_current_customers(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid row for each customer."""
    return latest(
        raw_df.where(quality.passes(CUSTOMER_RULES)), ["id_cliente"], LOG_ORDER
    )


def get_current_accounts(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid row for each account, including accounts missing from later extracts."""
    return latest(raw_df.where(quality.passes(ACCOUNT_RULES)), ["id_conta"], LOG_ORDER)


def load_transactions(
    lake: Lake, raw_df: DataFrame, batch: Batch, rules: Rules = TRANSACTION_RULES
) -> ValidationResult:
    """Quarantine invalid transactions and upsert the valid ones."""
    return enforce_rules(
        lake,
        TRANSACTIONS,
        raw_df,
        rules,
        batch,
        lambda valid_df: upsert_transactions(lake, valid_df, batch),
    )


def upsert_transactions(lake: Lake, valid_df: DataFrame, batch: Batch) -> None:
    """Insert new transactions and apply corrections. The table is partitioned by transaction month.

    A key index maps known ids to the partitions that may contain them. Only those partitions are read, and only
    those with a replaced row are rewritten; a batch of new ids reads none. The initial load shuffles only
    possible duplicates.

    A row replaces the stored one only if it is later in log order, so batches may arrive in any order.
    ``first_delivery`` holds the earliest date on which a valid row for the id was delivered.
    """
    table = lake.silver(
        TRANSACTIONS, partition_by_month("data_transacao", rebalanced=False)
    )
    if table.has(batch.id):
        return
    if BATCH_ID not in valid_df.columns:
        valid_df = valid_df.withColumn(BATCH_ID, F.lit(batch.id))
    keys = ["id_transacao"]
    incoming_df = with_decimal_amount(
        valid_df.selectExpr(
            *keys, *STORED_VALUE_COLUMNS, *LOG_ORDER, "data_lote AS first_delivery"
        )
    )
    latest_record = F.expr(
        f"max(struct({to_sql_args(LOG_ORDER)}, {OLD} IS NOT NULL, {to_sql_args(STORED_VALUE_COLUMNS)}))"
    )
    latest_values = {
        name: latest_record[name] for name in (*STORED_VALUE_COLUMNS, *LOG_ORDER)
    }

    def compute_changes(existing_df: DataFrame | None, updates: DataFrame) -> DataFrame:
        return merge_aggregates(
            existing_df,
            updates,
            keys,
            **latest_values,
            first_delivery=F.min("first_delivery"),
        )

    id_index = get_key_index(lake, TRANSACTION_IDS, "id_transacao")
    previous_batches = table.batches()
    if not previous_batches:
        duplicate_candidates, unique_df = split_duplicate_candidates(incoming_df, keys)
        table.merge(
            compute_changes(None, duplicate_candidates).unionByName(
                as_inserts(unique_df)
            ),
            keys,
            batch.id,
        )
        append_to_index(
            id_index,
            _build_id_index_entries(table.written_by(batch.id)),
            batch.id,
            unique=True,
        )
        return
    # The initial load indexes its ids after writing the table, and may have been interrupted in between.
    if not id_index.has(previous_batches[0]):
        append_to_index(
            id_index,
            _build_id_index_entries(table.written_by(previous_batches[0])),
            previous_batches[0],
            unique=True,
        )
    seen_ids = register_and_find_seen_keys(
        lake,
        TRANSACTION_IDS,
        _build_id_index_entries(incoming_df),
        "id_transacao",
        batch,
    )
    seen_ids, metrics = run_with_metrics(
        materialize,
        seen_ids,
        months=F.collect_set(month_number(F.col("mes"))),
        ids=F.count("*"),
    )
    # False positives are harmless: a stored row with no incoming match produces no change.
    affected_df, _ = split_by_possible_match(
        table.read(partitions=metrics["months"]), seen_ids, keys, metrics["ids"]
    )
    table.merge(compute_changes(affected_df, incoming_df), keys, batch.id)


def _build_id_index_entries(transactions: DataFrame) -> DataFrame:
    return transactions.select("id_transacao", month_of("data_transacao").alias("mes"))


def reprocess_quarantine(lake: Lake, rules: Rules, batch: Batch) -> DataFrame:
    """Revalidate quarantined transactions against new rules and move those that now pass into silver.

    Returns each distinct row's ``outcome``: ``held`` in quarantine, ``superseded`` by a later delivery,
    or ``released``, with the silver row it replaced in ``replaces_seq``. Silver is written first, so a
    failure between the two writes loses no data.
    """
    quarantine = lake.quarantine(TRANSACTIONS)
    table = lake.silver(TRANSACTIONS)
    quarantined_df = quarantine.read_before(batch.id)
    if quarantined_df is None:
        return lake.spark.createDataFrame([], OUTCOME_SCHEMA)
    valid_df, rejected_df = quality.split(quarantined_df.drop(REJECTION_REASONS), rules)
    upsert_transactions(lake, valid_df, batch)
    quarantine.overwrite(rejected_df, batch.id)

    released_df = table.changes_by(batch.id).selectExpr(
        "seq", f"{OLD}.seq AS replaces_seq", "true AS _won"
    )
    revalidated_df = quarantined_df.select(
        "seq", "id_transacao", "valor_transacao", quality.passes(rules).alias("_passes")
    )
    outcome = (
        F.when(~F.col("_passes"), "held")
        .when(F.col("_won"), "released")
        .otherwise("superseded")
    )
    return (
        revalidated_df.distinct()
        .join(released_df, "seq", "left")
        .select(
            "seq",
            "id_transacao",
            "valor_transacao",
            outcome.alias("outcome"),
            "replaces_seq",
        )
    )
