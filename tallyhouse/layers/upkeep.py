"""State for incremental loads: indexes of previously seen keys, and change tracking for derived tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.bronze import BATCH_ID
from tallyhouse.operators.changes import diff_snapshots
from tallyhouse.operators.joins import semi_join
from tallyhouse.sources.table import Partitioning, Table

# Changing the bucket count invalidates the key indexes of existing lakes.
ID_BUCKETS = 8

# Sentinel month number, greater than that of any timestamp.
END_OF_TIME = 99_999_999


def get_key_index(lake: Lake, name: str, key: str) -> Table:
    """Return the key index ``name``, a narrow table hash-bucketed by ``key``."""
    partitioning = Partitioning(
        "bucket", lambda row: F.pmod(F.xxhash64(row[key]), ID_BUCKETS), rebalanced=False
    )
    return lake.table("state", name, partitioning)


def append_to_index(
    table: Table, entries: DataFrame, batch_id: str, unique: bool = False
) -> None:
    """Idempotently append a batch's entries to a key index. Entries known to be ``unique`` skip the dedup shuffle."""
    table.append(
        (entries if unique else entries.distinct()).withColumn(
            BATCH_ID, F.lit(batch_id)
        ),
        batch_id,
    )


def register_and_find_seen_keys(
    lake: Lake, name: str, entries: DataFrame, key: str, batch: Batch
) -> DataFrame | None:
    """Add a batch's ``entries`` to the key index ``name`` and return entries from other batches with the same keys.

    The index is bucketed by key, and only buckets this batch wrote to are read. Returns None if there is no other batch.
    """
    table = get_key_index(lake, name, key)
    append_to_index(table, entries, batch.id)
    if table.batches() == [batch.id]:
        return None
    other_entries = table.read(partitions=table.partitions_written_by(batch.id)).where(
        F.col(BATCH_ID) != batch.id
    )
    return semi_join(other_entries, table.written_by(batch.id), [key]).drop(BATCH_ID)


def collect_distinct_months(df: DataFrame, time_column: str) -> set[int]:
    """Return the distinct month numbers in a column. Months have low cardinality, so they are safe to collect."""
    return set(df.agg(F.collect_set(month_number(F.col(time_column)))).first()[0])


class Source(NamedTuple):
    """A snapshot of an upstream table as of one batch, with one row per ``keys``."""

    table: Table
    keys: Sequence[str]
    batch_id: str

    @classmethod
    def latest(cls, table: Table, keys: Sequence[str]) -> "Source":
        if not (batches := table.batches()):
            raise FileNotFoundError(f"There is no table at {table.path}.")
        return cls(table, keys, batches[-1])

    @property
    def name(self) -> str:
        """The table's layer and name, which stay the same if its lake is moved."""
        return "/".join(self.table.path.split("/")[-2:])

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        return self.table.read(self.batch_id, partitions)

    def changes_since(self, batch_id: str) -> DataFrame:
        """Return the changes since ``batch_id``: the recorded changes for a single merge, otherwise a snapshot diff."""
        if batch_id == self.batch_id:
            return self.table.changes_by(batch_id).limit(0)
        batches = self.table.batches()
        if (
            batches[batches.index(batch_id) + 1] == self.batch_id
            and self.table.marker(self.batch_id).merged
        ):
            return self.table.changes_by(self.batch_id)
        current_df = self.read()
        previous_df = current_df.limit(0).unionByName(
            self.table.read(batch_id), allowMissingColumns=True
        )
        return diff_snapshots(previous_df, current_df, self.keys)


def build_lineage_metadata(*sources: Source) -> dict[str, str]:
    """Build the lineage metadata stored in a derived table's commit marker and read by ``get_source_batch_ids``."""
    return {source.name: source.batch_id for source in sources}


def get_source_batch_ids(table: Table, *sources: Source) -> list[str] | None:
    """Return the batch id of each source that the table reflects, or None if it was not built from all of them."""
    lineage = table.marker().sources if table.exists() else {}
    return (
        [lineage[source.name] for source in sources]
        if all(source.name in lineage for source in sources)
        else None
    )
