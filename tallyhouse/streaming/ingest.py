"""Ingest and validate feeds as their files land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.lake import Batch, Lake
from tallyhouse.layers import bronze, quarantine
from tallyhouse.operators.quality import Rules
from tallyhouse.sources.feeds import with_source_file
from tallyhouse.streaming.runner import start


def stream_to_bronze(
    lake: Lake, name: str, file_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of landed files to bronze with the audit columns."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        bronze.append(lake, name, batch_df, batch)

    return start(
        lake, f"bronze-{name}", with_source_file(file_stream), process_batch, every
    )


def split_by_quality(
    lake: Lake, name: str, stream: DataFrame, rules: Rules, every: str | None = None
) -> StreamingQuery:
    """Append valid rows to ``valid/<name>`` and quarantine invalid rows with their failure reasons."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        quarantine.store_valid_and_quarantined(lake, name, batch_df, rules, batch)

    return start(lake, f"quality-{name}", stream, process_batch, every)
