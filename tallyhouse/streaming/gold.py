"""Incrementally update gold tables from the transaction stream, handling out-of-order corrections.

Each micro-batch is upserted into silver, and the resulting changes are then propagated to gold.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.lake import Batch, Lake
from tallyhouse.layers import balances, bronze, fact, features, silver
from tallyhouse.layers.silver import TRANSACTIONS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import with_source_file
from tallyhouse.streaming.runner import start

Refresh = Callable[[Lake, Batch], None]


def start_medallion_stream(
    lake: Lake, file_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream landed transaction files through bronze and silver into all three gold tables."""

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        bronze_df = bronze.append(lake, TRANSACTIONS, rows, batch)
        _process_micro_batch(
            lake, (refresh_fact, refresh_features, refresh_balances), bronze_df, batch
        )

    return start(lake, "medallion", with_source_file(file_stream), process_batch, every)


def start_refresh_stream(
    lake: Lake, stream: DataFrame, *refreshes: Refresh, every: str | None = None
) -> StreamingQuery:
    """Quarantine invalid rows, upsert valid rows into silver, and then run the given gold refreshes."""
    return start(
        lake,
        "transactions",
        stream,
        partial(_process_micro_batch, lake, refreshes),
        every,
    )


def refresh_fact(lake: Lake, batch: Batch) -> None:
    """Refresh the fact table, including each row's log sequence number. The dimensions must already be loaded."""
    fact.refresh(lake, batch, carried=["seq"])


def refresh_features(lake: Lake, batch: Batch) -> None:
    features.refresh(lake, lake.silver(TRANSACTIONS), batch)


def refresh_balances(lake: Lake, batch: Batch) -> None:
    balances.refresh(lake, lake.silver(TRANSACTIONS), batch)


def _process_micro_batch(
    lake: Lake, refreshes: Sequence[Refresh], rows: DataFrame, batch: Batch
) -> None:
    silver.load_transactions(lake, rows, batch)
    run_concurrently(
        lake.spark, *(partial(refresh, lake, batch) for refresh in refreshes)
    )
