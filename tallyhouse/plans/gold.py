"""Jobs that build and refresh the gold tables."""

import secrets
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import marts, velocity
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers import catalog, fact, features, medallion, silver, star
from tallyhouse.layers.silver import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.operators.changes import CHANGE
from tallyhouse.plans.common import (
    BATCH_CUTOFFS,
    FIRST_SNAPSHOT,
    INCREMENTAL_BATCH,
    FULL_LOAD_BATCH,
    HALF_YEARLY_BATCHES,
    LAST_SNAPSHOT,
    SPENDING_COLUMNS,
    read_current_accounts,
    read_current_customers,
    job,
    create_silver_lake,
    materialize_trusted_transactions,
    read_trusted_transactions,
    read_valid_rows,
)
from tallyhouse.session import materialize
from tallyhouse.sources.feeds import TRANSACTION_COLUMNS
from tallyhouse.sources.landing import split_by_date

# The initial load for the incremental jobs, one month before the last delivery.
DECEMBER_BATCH = Batch("b1", datetime(2024, 12, 1))

MASKING_SECRET_CONF = "spark.tallyhouse.masking.secret"


@job
def gold_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table from silver, with current customer and account attributes."""
    return fact.build(create_silver_lake(spark, data_dir), FULL_LOAD_BATCH).select(
        *fact.FACT_COLUMNS
    )


@job
def fact_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with dimension attributes as of each transaction's timestamp."""
    fact_df = fact.with_attributes_as_of(
        read_trusted_transactions(spark, data_dir, sift=True).select(
            *TRANSACTION_COLUMNS
        ),
        read_valid_rows(spark, data_dir, CUSTOMERS),
        read_valid_rows(spark, data_dir, ACCOUNTS),
    )
    return _stored(
        fact_df.select(*fact.FACT_COLUMNS, "customer_match", "account_match"),
        "fact_transacoes_vigente",
    )


@job
def gold_versioned_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 customer and account dimensions, and a narrow fact table referencing the effective versions."""
    customers = read_valid_rows(spark, data_dir, CUSTOMERS)
    accounts = read_valid_rows(spark, data_dir, ACCOUNTS)
    return star.build(
        Lake.scratch(spark),
        read_trusted_transactions(spark, data_dir),
        customers,
        accounts,
        FULL_LOAD_BATCH,
    )


@job
def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a month-old fact table with new transactions and customer updates, and return the changed rows."""
    lake = Lake.scratch(spark)
    transactions, new_transactions = _split_at_december_batch(
        spark, data_dir, TRANSACTIONS
    )
    customers, customer_updates = _split_at_december_batch(spark, data_dir, CUSTOMERS)
    accounts = read_valid_rows(spark, data_dir, ACCOUNTS)
    medallion.load_silver(
        lake,
        {TRANSACTIONS: transactions, CUSTOMERS: customers, ACCOUNTS: accounts},
        DECEMBER_BATCH,
    )
    fact.build(lake, DECEMBER_BATCH)
    medallion.load_silver(
        lake,
        {TRANSACTIONS: new_transactions, CUSTOMERS: customer_updates},
        INCREMENTAL_BATCH,
    )
    fact.refresh(lake, INCREMENTAL_BATCH)
    return (
        lake.gold(fact.FACT)
        .changes_by(INCREMENTAL_BATCH.id)
        .selectExpr(*fact.FACT_COLUMNS, f"{CHANGE} AS change")
    )


@job
def gold_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-customer feature table from a stored fact table; no dimension attributes are needed."""
    lake = Lake.scratch(spark)
    lake.gold(fact.FACT).overwrite(
        read_trusted_transactions(spark, data_dir).select(
            "id_transacao", *SPENDING_COLUMNS
        ),
        FULL_LOAD_BATCH.id,
    )
    return features.build(lake, lake.gold(fact.FACT), FULL_LOAD_BATCH)


@job
def customer_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh month-old customer features with later deliveries, rewriting only customers whose values change."""
    lake = Lake.scratch(spark)
    batch_dfs = _split_at_december_batch(spark, data_dir, TRANSACTIONS)
    for batch, batch_df in zip(
        (DECEMBER_BATCH, INCREMENTAL_BATCH), batch_dfs, strict=True
    ):
        silver.upsert_transactions(lake, batch_df, batch)
        features.refresh(lake, lake.silver(TRANSACTIONS), batch)
    return lake.gold(features.FEATURES).read()


@job
def feature_store_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_SNAPSHOT,
    last: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Backfill the customer features as of each month's start, one partition per date."""
    snapshots = features.build_monthly_snapshots(
        read_trusted_transactions(spark, data_dir), first, last
    )
    return features.store_snapshots(Lake.scratch(spark), snapshots, FULL_LOAD_BATCH)


@job
def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-customer fraud features covering high-value, anomalous and rapid transactions."""
    transactions = materialize_trusted_transactions(
        spark, data_dir, "id_transacao", *SPENDING_COLUMNS
    )
    return _stored(
        velocity.compute_customer_fraud_features(transactions), "features_fraude"
    )


@job
def bi_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals for every combination of month, segment, channel and account type."""
    cube = marts.build_volume_cube(
        read_trusted_transactions(spark, data_dir),
        read_current_customers(spark, data_dir),
        read_current_accounts(spark, data_dir),
    )
    return _stored(cube, "cubo_volume")


@job
def masked_customer_dimension(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Publish customers and their account totals with PII (names, tax ids and addresses) masked.

    ``secret`` defaults to the ``spark.tallyhouse.masking.secret`` config. If neither is set, a random
    secret is generated and the pseudonyms will not match across runs.
    """
    masked = marts.mask_customers(
        read_current_customers(spark, data_dir),
        read_current_accounts(spark, data_dir),
        secret or spark.conf.get(MASKING_SECRET_CONF, None) or secrets.token_hex(),
    )
    return _stored(masked, "dim_cliente_mascarada")


@job
def catalog_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact and customer tables to the catalog, write the seven SQL reports, and count their rows."""
    lake = create_silver_lake(spark, data_dir)
    fact.build(lake, FULL_LOAD_BATCH)
    with catalog.temporary_database(spark) as database:
        catalog.publish(lake, database)
        reports = enumerate(
            catalog.store_reports(lake, database, FULL_LOAD_BATCH).values(), start=1
        )
    row_counts = (
        report_df.selectExpr(f"{number}L AS report", "count(*) AS n_rows")
        for number, report_df in reports
    )
    return reduce(DataFrame.union, row_counts)


@job
def catalog_follows_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact and customer tables after the first of three batches, and query segment totals after each."""
    lake, batch_totals = Lake.scratch(spark), []
    batches_by_feed = {
        feed: split_by_date(read_valid_rows(spark, data_dir, feed), BATCH_CUTOFFS)
        for feed in medallion.FEEDS
    }
    with catalog.temporary_database(spark) as database:
        for batch_index, batch in enumerate(HALF_YEARLY_BATCHES):
            medallion.load_silver(
                lake,
                {
                    feed: batch_dfs[batch_index]
                    for feed, batch_dfs in batches_by_feed.items()
                },
                batch,
            )
            fact.build(lake, batch)
            if batch_index == 0:
                catalog.publish(lake, database)
            totals = catalog.run_report(spark, database, "segment_totals", batch)
            batch_totals.append(
                materialize(totals.selectExpr(f"'{batch.id}' AS after_batch", "*"))
            )
    return reduce(DataFrame.union, batch_totals)


def _split_at_december_batch(
    spark: SparkSession, data_dir: str, feed: str
) -> list[DataFrame]:
    return split_by_date(
        read_valid_rows(spark, data_dir, feed), [DECEMBER_BATCH.executed_at.date()]
    )


def _stored(rows: DataFrame, table_name: str) -> DataFrame:
    return (
        Lake.scratch(rows.sparkSession)
        .gold(table_name)
        .overwrite(rows, FULL_LOAD_BATCH.id)
    )
