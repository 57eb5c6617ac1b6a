"""Maintain an SCD Type 2 table from a change stream, with a numbered version for every change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import midnight
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.histories import CURRENT_PARTITIONS, LAYOUT
from tallyhouse.layers.quarantine import enforce_rules
from tallyhouse.operators import scd2
from tallyhouse.operators.changes import NEW, OLD, classify_changes
from tallyhouse.operators.joins import lookup, semi_join
from tallyhouse.operators.ordered import prepare_ordered_rows, total
from tallyhouse.operators.quality import Rules
from tallyhouse.operators.scd2 import IS_CURRENT, VALID_FROM, VALID_TO, Dimension
from tallyhouse.session import checkpoint
from tallyhouse.streaming.runner import start

VERSION_ORDER = (VALID_FROM, "seq")


def start_scd2_stream(
    lake: Lake,
    name: str,
    changes: DataFrame,
    dimension: Dimension,
    rules: Rules,
    every: str | None = None,
) -> StreamingQuery:
    """Quarantine invalid rows and merge valid rows into the SCD2 table ``name``. Rows must arrive in log order."""
    table = lake.silver(name, LAYOUT)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_df = enforce_rules(lake, name, batch_df, rules, batch).valid
        version_changes = build_version_changes(
            table.read_before(batch.id, CURRENT_PARTITIONS), valid_df, dimension
        )
        table.merge(version_changes, [*dimension.keys, "version"], batch.id)

    return start(lake, f"history-{name}", changes, process_batch, every)


def build_version_changes(
    history: DataFrame | None, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build the change set that closes current versions and inserts new ones, effective from their delivery date.

    Each key's current version is ordered before its new rows and provides the offset for version numbering.
    Rows at or before that version's log position are dropped as replays.
    """
    keys = list(dimension.keys)
    records = changes.select(
        *keys, *dimension.attributes, midnight("data_lote").alias(VALID_FROM), "seq"
    ).distinct()
    records = records.withColumn("version", F.lit(None).cast("long"))
    if history is not None:
        current_df = semi_join(
            scd2.get_current_versions(history), changes.select(*keys).distinct(), keys
        ).select(records.columns)
        high_water_marks = current_df.select(
            *keys, F.struct(*VERSION_ORDER).alias("_reached")
        )
        is_new = F.isnull("_reached") | (F.struct(*VERSION_ORDER) > F.col("_reached"))
        records = (
            lookup(records, high_water_marks, keys)
            .where(is_new)
            .drop("_reached")
            .union(current_df)
        )

    versions = scd2.drop_consecutive_duplicates(
        prepare_ordered_rows(checkpoint(records), keys, VERSION_ORDER),
        dimension.tracked,
    )
    versions = scd2.close(
        versions.before(_earlier=total(F.coalesce("version", F.lit(1))))
    )
    version_number = F.coalesce("version", F.col("_earlier") + 1).alias("version")
    new_row = F.struct(
        *keys,
        version_number,
        "seq",
        *dimension.attributes,
        VALID_FROM,
        VALID_TO,
        IS_CURRENT,
    )
    old_row = new_row.withField(VALID_TO, F.lit(None).cast("timestamp_ntz")).withField(
        IS_CURRENT, F.lit(True)
    )
    return classify_changes(
        versions.select(
            F.when(F.isnotnull("version"), old_row).alias(OLD), new_row.alias(NEW)
        )
    )
