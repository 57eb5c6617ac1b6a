"""Jobs that validate deliveries, maintain the quarantine tables and build the trusted transaction tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import profiling
from tallyhouse.lake import Lake
from tallyhouse.layers import conform, quarantine, silver
from tallyhouse.layers.bronze import BATCH_ID
from tallyhouse.layers.silver import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.operators.quality import REJECTION_REASONS
from tallyhouse.plans.common import (
    INCREMENTAL_BATCH,
    FULL_LOAD_BATCH,
    split_half_yearly,
    job,
)
from tallyhouse.policy import FEED_RULES, RULES_WITH_REVERSALS, TRANSACTION_RULES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import TRANSACTION_COLUMNS, read_feed


@job
def quality_split_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined transactions separately and return both with destination and rejection reasons."""
    lake = Lake.scratch(spark)
    raw_df = read_feed(spark, data_dir, TRANSACTIONS)
    rejected_df = quarantine.store_valid_and_quarantined(
        lake, TRANSACTIONS, raw_df, TRANSACTION_RULES, FULL_LOAD_BATCH
    ).rejected
    valid_df = (
        lake.table("valid", TRANSACTIONS)
        .read()
        .withColumn("destination", F.lit("valid"))
    )
    combined_df = valid_df.unionByName(
        rejected_df.withColumn("destination", F.lit("quarantine")),
        allowMissingColumns=True,
    )
    return combined_df.select(
        "seq", *TRANSACTION_COLUMNS, "destination", REJECTION_REASONS
    )


@job
def quality_quarantine_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate customers and accounts in three batches, rerunning the second, and return all quarantined rows."""
    lake = Lake.scratch(spark)

    def quarantine_invalid_rows(feed: str, key_col: str) -> DataFrame:
        first, second, third = split_half_yearly(read_feed(spark, data_dir, feed))
        for batch, batch_df in (first, second, second, third):
            validation_result = quarantine.enforce_rules(
                lake, feed, batch_df, FEED_RULES[feed], batch
            )
        quarantined_df = lake.quarantine(feed).read_or_empty(
            validation_result.rejected.schema
        )
        id_exprs = [f"'{feed}' AS table_name", "seq", f"{key_col} AS record_id"]
        return quarantined_df.selectExpr(
            *id_exprs, "data_lote", BATCH_ID, REJECTION_REASONS
        )

    validation_steps = partial(
        quarantine_invalid_rows, CUSTOMERS, "id_cliente"
    ), partial(quarantine_invalid_rows, ACCOUNTS, "id_conta")
    return DataFrame.union(*run_concurrently(spark, *validation_steps))


@job
def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each standard rule, and those that fail only that rule."""
    counts = (
        profiling.count_rule_violations(
            feed, read_feed(spark, data_dir, feed), FEED_RULES[feed]
        )
        for feed in FEED_RULES
    )
    return reduce(DataFrame.union, counts)


@job
def quality_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each active rule in the rule table. Invalid rules do not fail the job."""
    tables = {feed: read_feed(spark, data_dir, feed) for feed in FEED_RULES}
    return profiling.evaluate_configured_rules(
        read_feed(spark, data_dir, "regras_qualidade"), tables
    )


@job
def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with the standard rules, reprocess quarantined rows with reversals allowed, and return their outcomes."""
    lake = Lake.scratch(spark)
    silver.load_transactions(
        lake, read_feed(spark, data_dir, TRANSACTIONS), FULL_LOAD_BATCH
    )
    return silver.reprocess_quarantine(lake, RULES_WITH_REVERSALS, INCREMENTAL_BATCH)


@job
def silver_transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches into the trusted transaction table and return its contents."""
    lake = Lake.scratch(spark)
    for batch, batch_df in split_half_yearly(read_feed(spark, data_dir, TRANSACTIONS)):
        silver.load_transactions(lake, batch_df, batch)
    return (
        lake.silver(TRANSACTIONS)
        .read()
        .select(*TRANSACTION_COLUMNS, "seq", "data_lote", "first_delivery")
    )


@job
def silver_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse correspondent CSV lines into typed columns and return both valid and quarantined rows."""
    lake = Lake.scratch(spark)
    validation_result = conform.load_correspondent_lines(
        lake, read_feed(spark, data_dir, "linhas_csv"), FULL_LOAD_BATCH
    )
    combined_df = (
        lake.silver(conform.CORRESPONDENTS)
        .read()
        .unionByName(validation_result.rejected, allowMissingColumns=True)
    )
    return combined_df.select("seq", *TRANSACTION_COLUMNS, REJECTION_REASONS)


@job
def silver_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trusted ledger and API transactions to one table, with timestamps in UTC."""
    ledger = read_feed(spark, data_dir, TRANSACTIONS)
    api_lines = read_feed(spark, data_dir, "linhas_json")
    return conform.union_sources(
        Lake.scratch(spark), ledger, api_lines, FULL_LOAD_BATCH
    )
