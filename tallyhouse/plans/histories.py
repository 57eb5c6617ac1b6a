"""Jobs that maintain, repair and query the SCD Type 2 histories of customers and accounts."""

from dataclasses import replace
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import registry
from tallyhouse.functions.dates import midnight
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers import bronze, histories, quarantine
from tallyhouse.layers.silver import ACCOUNTS, CUSTOMERS
from tallyhouse.operators import quality, scd2
from tallyhouse.operators.scd2 import IS_CURRENT, VALID_FROM, VALID_TO, Dimension
from tallyhouse.plans.common import (
    FIRST_SNAPSHOT,
    INCREMENTAL_BATCH,
    FULL_LOAD_BATCH,
    LAST_SNAPSHOT,
    split_half_yearly,
    job,
    read_valid_rows,
)
from tallyhouse.policy import ACCOUNT_RULES, CUSTOMER_RULES
from tallyhouse.sources.feeds import get_feed_source, read_feed, with_source_file

LEGACY_FEED = "clientes_legado"

NAME_SEGMENT_DIMENSION = Dimension(["id_cliente"], ["nome_cliente", "segmento_cliente"])
CONTACT_DIMENSION = replace(NAME_SEGMENT_DIMENSION, carried=["cpf", "email"])
TYPE_BALANCE_DIMENSION = Dimension(["id_conta"], ["tipo_conta", "saldo_atual"])

VALIDITY_COLUMNS = (VALID_FROM, VALID_TO, IS_CURRENT)
CUSTOMER_HISTORY_COLUMNS = (
    "id_cliente",
    *histories.CUSTOMER.attributes,
    *VALIDITY_COLUMNS,
)
ACCOUNT_HISTORY_COLUMNS = ("id_conta", *histories.ACCOUNT.attributes, *VALIDITY_COLUMNS)

FAULTY_EXTRACT_DATE = date(2024, 7, 1)
REPORTING_DAYS = [
    date(year, month, 1) for year in range(2020, 2024) for month in (1, 7)
]


@job
def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the customer history, with one current version per customer."""
    lake = Lake.scratch(spark)
    histories.merge(
        lake,
        CUSTOMERS,
        read_valid_rows(spark, data_dir, CUSTOMERS),
        histories.CUSTOMER,
        FULL_LOAD_BATCH,
    )
    return lake.silver(CUSTOMERS).read()


@job
def scd2_merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three customer batches, opening a version when the name or segment changes between non-null values."""
    lake = Lake.scratch(spark)
    for batch, batch_df in split_half_yearly(
        read_valid_rows(spark, data_dir, CUSTOMERS)
    ):
        histories.merge(
            lake,
            CUSTOMERS,
            batch_df,
            replace(CONTACT_DIMENSION, null_is_change=False),
            batch,
        )
    return lake.silver(CUSTOMERS).read().select(*CUSTOMER_HISTORY_COLUMNS)


@job
def scd2_merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the account history from the first extract, and merge later ones as one batch per extract date."""
    lake = Lake.scratch(spark)
    dimension = replace(
        TYPE_BALANCE_DIMENSION, carried=["id_cliente"], null_is_change=False
    )
    extracts = read_valid_rows(spark, data_dir, ACCOUNTS)
    for extract_date in sorted(extracts.agg(F.collect_set("data_lote")).first()[0]):
        batch = Batch(extract_date.isoformat(), datetime.combine(extract_date, time()))
        histories.merge(
            lake,
            ACCOUNTS,
            extracts.where(F.col("data_lote") == extract_date),
            dimension,
            batch,
        )
    schema = scd2.with_valid_to(
        extracts.withColumn(VALID_FROM, midnight("data_lote")), F.lit(None)
    ).schema
    return lake.silver(ACCOUNTS).read_or_empty(schema).select(*ACCOUNT_HISTORY_COLUMNS)


@job
def scd2_version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a segment history in which each version retains its full bronze row, including source file and batch."""
    lake = Lake.scratch(spark)
    dimension = Dimension(
        ["id_cliente"], ["segmento_cliente"], null_is_change=False, carries_all=True
    )
    for batch, batch_df in split_half_yearly(
        with_source_file(read_feed(spark, data_dir, CUSTOMERS))
    ):
        merge = partial(
            histories.merge, lake, CUSTOMERS, dimension=dimension, batch=batch
        )
        quarantine.enforce_rules(
            lake,
            CUSTOMERS,
            bronze.append(lake, CUSTOMERS, batch_df, batch),
            CUSTOMER_RULES,
            batch,
            merge,
        )
    return (
        lake.silver(CUSTOMERS)
        .read()
        .select(*lake.bronze(CUSTOMERS).read().columns, *VALIDITY_COLUMNS)
    )


@job
def scd2_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer history from all daily deliveries, including changes to and from null."""
    customers = read_valid_rows(spark, data_dir, CUSTOMERS)
    history = histories.backfill(
        Lake.scratch(spark), CUSTOMERS, customers, CONTACT_DIMENSION, FULL_LOAD_BATCH
    )
    return history.select(*CUSTOMER_HISTORY_COLUMNS)


@job
def scd2_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the customer history by event time across three batches with late-arriving rows."""
    lake = Lake.scratch(spark)
    for batch, batch_df in split_half_yearly(
        read_valid_rows(spark, data_dir, CUSTOMERS)
    ):
        histories.merge_late_changes(
            lake, CUSTOMERS, batch_df, "data_alteracao", NAME_SEGMENT_DIMENSION, batch
        )
    return lake.silver(CUSTOMERS).read()


@job
def scd2_batch_rollback(
    spark: SparkSession, data_dir: str, faulty: date = FAULTY_EXTRACT_DATE
) -> DataFrame:
    """Build the account history from all extracts in bronze, then roll back a faulty extract."""
    lake = Lake.scratch(spark)
    bronze_df = bronze.ingest(
        lake, ACCOUNTS, get_feed_source(data_dir, ACCOUNTS), FULL_LOAD_BATCH
    )
    extracts = bronze_df.where(quality.passes(ACCOUNT_RULES))
    histories.backfill(
        lake, ACCOUNTS, extracts, TYPE_BALANCE_DIMENSION, FULL_LOAD_BATCH
    )
    histories.withdraw_delivery(
        lake, ACCOUNTS, extracts, faulty, TYPE_BALANCE_DIMENSION, INCREMENTAL_BATCH
    )
    return lake.silver(ACCOUNTS).read()


@job
def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SCD2 integrity violations per customer in the legacy history."""
    return registry.audit_scd2_integrity(
        read_feed(spark, data_dir, LEGACY_FEED), "id_cliente"
    )


@job
def scd2_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the legacy history without gaps or overlaps, with one current version per customer."""
    legacy_history = read_feed(spark, data_dir, LEGACY_FEED)
    return histories.repair(
        Lake.scratch(spark),
        LEGACY_FEED,
        legacy_history,
        NAME_SEGMENT_DIMENSION,
        FULL_LOAD_BATCH,
    )


@job
def scd2_as_of_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the legacy customer history as of each half-yearly reporting date from 2020 to 2023."""
    return registry.build_snapshots(
        read_feed(spark, data_dir, LEGACY_FEED), NAME_SEGMENT_DIMENSION, REPORTING_DAYS
    )


@job
def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer attribute change with its timestamp and its old and new values."""
    return registry.build_change_log(
        read_valid_rows(spark, data_dir, CUSTOMERS),
        histories.CUSTOMER,
        "data_alteracao",
    )


@job
def customer_account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one timeline per account of its holder, its type and the holder's segment."""
    return registry.build_account_timeline(
        read_valid_rows(spark, data_dir, ACCOUNTS),
        read_valid_rows(spark, data_dir, CUSTOMERS),
    )


@job
def segment_migration(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_SNAPSHOT,
    last: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Count, month by month, the customers who stayed in a segment or moved between two."""
    return registry.compute_segment_migration(
        read_valid_rows(spark, data_dir, CUSTOMERS), first, last
    )
