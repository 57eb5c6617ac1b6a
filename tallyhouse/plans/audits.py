"""Data quality audits of the raw feeds and the layers derived from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import bookings, deliveries, profiling
from tallyhouse.layers.histories import ACCOUNT
from tallyhouse.layers.medallion import FEEDS
from tallyhouse.plans.common import (
    read_current_accounts,
    job,
    materialize_trusted_transactions,
    read_trusted_transactions,
    read_valid_rows,
)
from tallyhouse.sources.feeds import read_feed


@job
def row_hash_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account in each extract as new, changed, same or missing by comparing row hashes."""
    return deliveries.diff_extracts(
        read_feed(spark, data_dir, "contas"), "id_conta", ACCOUNT.attributes
    )


@job
def bronze_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate, redelivered and corrected transaction rows per delivery."""
    return deliveries.count_redeliveries(read_feed(spark, data_dir, "transacoes"))


@job
def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for every column of the three feeds."""
    return reduce(
        DataFrame.union,
        (
            profiling.profile_columns(feed, read_feed(spark, data_dir, feed))
            for feed in FEEDS
        ),
    )


@job
def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and types in the API messages, with when each was first and last seen."""
    return profiling.profile_json_fields(read_feed(spark, data_dir, "linhas_json"))


@job
def batch_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reject rate per feed and delivery, flagging rates far above those of earlier deliveries."""
    return deliveries.compute_reject_rates(
        {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    )


@job
def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's transaction counts and amounts across quarantined, trusted and superseded rows."""
    return deliveries.reconcile_layers(read_feed(spark, data_dir, "transacoes"))


@job
def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving and corrected transactions changed each month's figures after month-end close."""
    return deliveries.compute_restatements(read_feed(spark, data_dir, "transacoes"))


@job
def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trusted transactions that reference a missing customer or account, or another customer's account."""
    customer_ids = (
        read_valid_rows(spark, data_dir, "clientes").select("id_cliente").distinct()
    )
    return deliveries.find_broken_references(
        read_trusted_transactions(spark, data_dir),
        customer_ids,
        read_current_accounts(spark, data_dir),
    )


@job
def duplicate_charge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical charges repeated within ten minutes under a new id, which deduplication by id misses."""
    transactions = materialize_trusted_transactions(
        spark, data_dir, "id_transacao", "data_transacao", *bookings.CHARGE_KEYS
    )
    return bookings.find_duplicate_charges(transactions)


@job
def transfer_leg_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers with no matching payee credit within a week, and payee credits with no matching transfer."""
    return bookings.find_unmatched_legs(read_trusted_transactions(spark, data_dir))
