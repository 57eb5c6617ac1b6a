"""Pipeline entry point: process one batch of landed files through bronze, silver and gold."""

from collections.abc import Mapping
from enum import IntEnum
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers import bronze, fact, features, histories, silver
from tallyhouse.layers.quarantine import ValidationResult, enforce_rules
from tallyhouse.layers.silver import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.operators.quality import Rules
from tallyhouse.policy import FEED_RULES
from tallyhouse.session import run_concurrently, map_concurrently, temporary_scratch
from tallyhouse.sources.feeds import Files

FEEDS = (TRANSACTIONS, CUSTOMERS, ACCOUNTS)
DIMENSIONS = {CUSTOMERS: histories.CUSTOMER, ACCOUNTS: histories.ACCOUNT}

# The amount column of each table that holds the full transaction volume.
VOLUME_COLUMNS = {
    ("silver", TRANSACTIONS): "valor_transacao",
    ("gold", fact.FACT): "valor_transacao",
    ("gold", features.FEATURES): features.VOLUME,
}


class Stage(IntEnum):
    """Pipeline stages in execution order. ``BRONZE`` includes quarantining invalid rows."""

    BRONZE = 1
    TRANSACTIONS = 2
    DIMENSIONS = 3
    GOLD = 4


def run_batch(
    lake: Lake,
    batch: Batch,
    sources: Mapping[str, Files],
    rules: Mapping[str, Rules] = FEED_RULES,
    through: Stage = Stage.GOLD,
) -> dict[str, ValidationResult]:
    """Load the landed feeds and return the validation result for each.

    The first batch must include all three feeds; later batches may include any subset. To resume an interrupted
    run, call this again with the same batch: completed writes are kept and the remaining steps are run.
    """
    unknown_feeds = sorted(set(sources) - set(FEEDS))
    if unknown_feeds:
        raise ValueError(f"Unknown feeds: {', '.join(unknown_feeds)}.")
    missing_feeds = [
        feed for feed in FEEDS if feed not in sources and not lake.silver(feed).exists()
    ]
    if missing_feeds:
        raise ValueError(f"The first batch must also bring {', '.join(missing_feeds)}.")

    def process_feed(feed: str) -> ValidationResult:
        stage = Stage.DIMENSIONS if feed in DIMENSIONS else Stage.TRANSACTIONS
        load_fn = partial(_load_feed, lake, batch, feed) if stage <= through else None
        return enforce_rules(
            lake,
            feed,
            bronze.ingest(lake, feed, sources[feed], batch),
            rules[feed],
            batch,
            load_fn,
        )

    with temporary_scratch(lake.spark):
        validation_results = map_concurrently(lake.spark, sources, process_feed)
        if through == Stage.GOLD:
            # An account extract changes nearly every balance, and so nearly every fact row: rebuild in full.
            update_fact = fact.build if ACCOUNTS in sources else fact.refresh
            run_concurrently(
                lake.spark,
                lambda: update_fact(lake, batch, carried=[bronze.BATCH_ID]),
                lambda: features.refresh(lake, lake.silver(TRANSACTIONS), batch),
            )
    # A previous run may have been interrupted between writing a table and updating its catalog view.
    for table in (lake.gold(fact.FACT), lake.silver(CUSTOMERS)):
        table.update_views()
    return validation_results


def load_silver(lake: Lake, valid: Mapping[str, DataFrame], batch: Batch) -> None:
    """Upsert valid transactions, and merge valid customer and account rows into their SCD2 tables."""
    map_concurrently(
        lake.spark, valid, lambda feed: _load_feed(lake, batch, feed, valid[feed])
    )


def _load_feed(lake: Lake, batch: Batch, feed: str, valid: DataFrame) -> None:
    if feed in DIMENSIONS:
        histories.merge(lake, feed, valid, DIMENSIONS[feed], batch)
    else:
        silver.upsert_transactions(lake, valid, batch)


def summarise_tables(lake: Lake) -> DataFrame:
    """Return the row count of each pipeline table, plus the total amount for tables that must reconcile."""

    def summarise_table(layer: str, name: str) -> DataFrame:
        table = lake.table(layer, name)
        column = VOLUME_COLUMNS.get((layer, name))
        volume = sum_or_zero(column) if column else F.lit(None)
        return table.read_or_empty(f"{column or 'unwritten'} double").agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            volume.cast("double").alias("total_amount"),
        )

    tables = [
        (layer, feed) for layer in ("bronze", "quarantine", "silver") for feed in FEEDS
    ]
    tables += [("gold", fact.FACT), ("gold", features.FEATURES)]
    return reduce(DataFrame.union, (summarise_table(*table) for table in tables))
