"""The bronze layer stores every source row unchanged, with audit columns for its origin and ingestion time.

Ingestion is a single pass with no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.hashing import row_hash
from tallyhouse.functions.names import quoted
from tallyhouse.lake import Batch, Lake
from tallyhouse.sources.database import DatabaseLog
from tallyhouse.sources.feeds import SOURCE_FILE, Files, with_source_file
from tallyhouse.sources.lines import (
    API_MESSAGE_SCHEMA,
    CORRESPONDENT_FORMAT,
    LINE,
    DelimitedFormat,
    parse_delimited,
    parse_json,
)

SCHEMA_VERSION = "v1.0"
BATCH_ID = "_batch_id"
ROW_HASH = "_hash_linha"
AUDIT_COLUMNS = (
    SOURCE_FILE,
    "_data_ingestao",
    "_timestamp_ingestao",
    BATCH_ID,
    "_schema_version",
    ROW_HASH,
)


def with_audit_columns(
    df: DataFrame, batch: Batch, hash_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add the remaining audit columns to a DataFrame that already has ``_arquivo_origem``.

    The row hash covers ``hash_cols``, which defaults to all source columns in order.
    """
    source_cols = [name for name in df.columns if name != SOURCE_FILE]
    reserved_cols = [name for name in source_cols if name.lower() in AUDIT_COLUMNS]
    if reserved_cols:
        raise ValueError(
            f"The source has columns with audit names: {', '.join(reserved_cols)}."
        )
    loaded_at = timestamp_literal(batch.executed_at)
    return df.select(
        *map(quoted, source_cols),
        SOURCE_FILE,
        loaded_at.cast("date").alias("_data_ingestao"),
        loaded_at.alias("_timestamp_ingestao"),
        F.lit(batch.id).alias(BATCH_ID),
        F.lit(SCHEMA_VERSION).alias("_schema_version"),
        row_hash(hash_cols or source_cols).alias(ROW_HASH),
    )


def append(
    lake: Lake,
    name: str,
    df: DataFrame,
    batch: Batch,
    hash_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Append rows with their audit columns, and return the batch as stored."""
    table = lake.bronze(name)
    table.append(with_audit_columns(df, batch, hash_cols), batch.id)
    return table.written_by(batch.id)


def ingest(lake: Lake, name: str, source: Files, batch: Batch) -> DataFrame:
    """Ingest source files in any format that Spark supports."""
    return append(lake, name, with_source_file(source.read(lake.spark)), batch)


def ingest_delimited(
    lake: Lake,
    name: str,
    lines: DataFrame,
    batch: Batch,
    file_format: DelimitedFormat = CORRESPONDENT_FORMAT,
) -> DataFrame:
    """Ingest delimited lines as string columns, keeping malformed records."""
    return append(
        lake,
        name,
        parse_delimited(lines, file_format).drop(LINE),
        batch,
        file_format.fields,
    )


def ingest_json(
    lake: Lake,
    name: str,
    lines: DataFrame,
    batch: Batch,
    schema: str = API_MESSAGE_SCHEMA,
) -> DataFrame:
    """Ingest JSON lines with an explicit schema, keeping malformed records."""
    messages = parse_json(lines, schema)
    return append(
        lake, name, messages.drop(LINE), batch, messages.drop(*lines.columns).columns
    )


def ingest_database(lake: Lake, name: str, source: DatabaseLog, batch: Batch) -> None:
    """Ingest database rows added since the last load. Write nothing if there are none.

    The high-water mark is read from the last committed batch, so it cannot advance past the stored data.
    """
    table = lake.bronze(name)
    batch_ids = table.batches()
    if batch.id in batch_ids:
        return
    high_water_mark = (
        table.written_by(batch_ids[-1]).agg(F.max(source.position)).first()[0]
        if batch_ids
        else None
    )
    new_df = source.read_after(lake.spark, high_water_mark)
    if new_df is not None:
        append(
            lake,
            name,
            new_df.withColumn(SOURCE_FILE, F.lit(f"jdbc:{source.table}")),
            batch,
        )
