"""Jobs that ingest landing zone files into bronze, or through every layer to gold."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.lake import Lake
from tallyhouse.layers import bronze, fact, medallion
from tallyhouse.layers.bronze import AUDIT_COLUMNS, BATCH_ID
from tallyhouse.layers.medallion import FEEDS, Stage
from tallyhouse.layers.silver import TRANSACTIONS
from tallyhouse.plans.common import (
    BATCH_CUTOFFS,
    INCREMENTAL_BATCH,
    FULL_LOAD_BATCH,
    HALF_YEARLY_BATCHES,
    job,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.feeds import (
    SOURCE_FILE,
    TRANSACTION_COLUMNS,
    get_feed_source,
    read_feed,
    with_source_file,
)
from tallyhouse.sources.landing import Replay, read_line_files, write_line_files
from tallyhouse.sources.lines import (
    CORRESPONDENT_FORMAT,
    CORRUPT_LINE,
    LINE,
    parse_json,
)

# The API message schemas, and the delivery date on which v2 replaced v1.
SCHEMA_V1 = (
    "id_transacao string, id_cliente string, id_conta string, tipo_transacao string"
)
SCHEMA_V2 = """
    dispositivo struct<id: string, sistema: string>, etiquetas array<string>,
    tipo_transacao string, id_conta string, id_cliente string, id_transacao string"""
SCHEMA_V2_START_DATE = date(2024, 7, 1)

DEVICE_AND_TAG_COLUMNS = (
    "dispositivo.id AS dispositivo_id",
    "dispositivo.sistema AS dispositivo_sistema",
    "etiquetas",
)


@job
def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three feeds through every layer in a single batch, and return each table's row count."""
    lake = Lake.scratch(spark)
    medallion.run_batch(
        lake, FULL_LOAD_BATCH, {feed: get_feed_source(data_dir, feed) for feed in FEEDS}
    )
    return medallion.summarise_tables(lake)


@job
def medallion_incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three batches in order, interrupting and resuming the second, and return the fact table.

    Each row includes the id of the batch that ingested it.
    """
    lake = Lake.scratch(spark)

    def prepare_replay(feed: str) -> Replay:
        return Replay.prepare(
            read_feed(spark, data_dir, feed), lake.path("landing", feed), BATCH_CUTOFFS
        )

    replays = map_concurrently(spark, FEEDS, prepare_replay)
    for batch_index, batch in enumerate(HALF_YEARLY_BATCHES):
        sources = {
            feed: replay.waiting(batch_index) for feed, replay in replays.items()
        }
        if batch.id == "b2":
            medallion.run_batch(lake, batch, sources, through=Stage.TRANSACTIONS)
        medallion.run_batch(lake, batch, sources)
    return lake.gold(fact.FACT).read().select(*fact.FACT_COLUMNS, BATCH_ID)


@job
def bronze_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the transaction files to bronze, and return every row with its audit columns."""
    return bronze.ingest(
        Lake.scratch(spark),
        TRANSACTIONS,
        get_feed_source(data_dir, TRANSACTIONS),
        FULL_LOAD_BATCH,
    )


@job
def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the correspondents' CSV files into bronze as string columns, keeping malformed lines."""
    lake = Lake.scratch(spark)
    bronze_df = bronze.ingest_delimited(
        lake,
        "linhas_csv",
        _land_and_read_lines(lake, data_dir, "linhas_csv"),
        FULL_LOAD_BATCH,
    )
    return bronze_df.select(
        "arquivo", *CORRESPONDENT_FORMAT.fields, CORRUPT_LINE, *AUDIT_COLUMNS
    )


@job
def bronze_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API's JSON files into bronze with a nested schema, keeping malformed messages."""
    lake = Lake.scratch(spark)
    bronze_df = bronze.ingest_json(
        lake,
        "linhas_json",
        _land_and_read_lines(lake, data_dir, "linhas_json"),
        FULL_LOAD_BATCH,
    )
    return bronze_df.selectExpr(
        "arquivo",
        *TRANSACTION_COLUMNS,
        *DEVICE_AND_TAG_COLUMNS,
        CORRUPT_LINE,
        SOURCE_FILE,
        BATCH_ID
    )


@job
def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append API messages with the v1 schema and then the wider v2 schema, and read them back as one table."""
    lake = Lake.scratch(spark)
    lines = with_source_file(read_feed(spark, data_dir, "linhas_json"))
    is_v2 = F.col("data_lote") >= SCHEMA_V2_START_DATE
    for batch, date_filter, schema in (
        (FULL_LOAD_BATCH, ~is_v2, SCHEMA_V1),
        (INCREMENTAL_BATCH, is_v2, SCHEMA_V2),
    ):
        messages = parse_json(
            lines.where(date_filter).select("seq", LINE, SOURCE_FILE), schema
        )
        bronze.append(
            lake,
            "mensagens",
            messages.where(F.isnull(CORRUPT_LINE)).drop(LINE, CORRUPT_LINE),
            batch,
        )
    common_cols = ["seq", "id_transacao", "id_cliente", "id_conta", "tipo_transacao"]
    return (
        lake.bronze("mensagens")
        .read()
        .selectExpr(*common_cols, *DEVICE_AND_TAG_COLUMNS, BATCH_ID)
    )


def _land_and_read_lines(lake: Lake, data_dir: str, feed: str) -> DataFrame:
    """Write an archived line-based feed to the landing zone as files, and read them back."""
    path = lake.path("landing", feed)
    write_line_files(read_feed(lake.spark, data_dir, feed), path)
    return read_line_files(lake.spark, path)
