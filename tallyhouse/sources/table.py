"""A table stored as partitioned Parquet directories, with one commit marker per batch.

Spark's Parquet writer alone cannot append idempotently or overwrite data that is being read. Each batch therefore
writes a new directory, followed by a commit marker in ``_done`` that lists the table's active directories::

    _write=b000001-5f2c/ano_mes=202405/     superseded by the second batch, but still readable
    _write=b000001-5f2c/ano_mes=202406/
    _write=b000002-a91e/ano_mes=202405/

Reads scan the listed directories. Files are never modified or deleted, so an interrupted write is invisible to readers.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Container, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import month_number
from tallyhouse.functions.names import quoted, struct_of
from tallyhouse.operators.changes import (
    CHANGE,
    OLD,
    get_added_rows,
    as_inserts,
    get_removed_rows,
)
from tallyhouse.operators.joins import (
    MAX_BROADCAST_ROWS,
    split_by_possible_match,
    anti_join,
)
from tallyhouse.session import SCRATCH_WRITE_OPTIONS, run_with_metrics, get_table_codec
from tallyhouse.sources.evolution import merge_schemas
from tallyhouse.sources.files import Folder
from tallyhouse.sources.views import WRITE_COLUMN, publish_view

MONTH = "ano_mes"


class Partitioning(NamedTuple):
    """A partition column, a function deriving its integer value from a row struct, and the sort order within files.

    With ``rebalanced``, rows are shuffled by partition first, so a small partition gets one file and a large one is
    split across tasks. Otherwise each task writes one file per partition, which suits large, evenly distributed data.
    """

    name: str
    of: Callable[[Column], Column]
    order: Sequence[str] = ()
    rebalanced: bool = True


def partition_by_month(
    time_col: str, order: Sequence[str] = (), rebalanced: bool = True
) -> Partitioning:
    return Partitioning(
        MONTH, lambda row: month_number(row[time_col]), order, rebalanced
    )


class CommitMarker(NamedTuple):
    """A table snapshot after a batch: the directory that batch wrote and all active directories.

    ``sources`` holds writer-defined metadata about the upstream tables it read.
    """

    schema: StructType
    partition: str | None
    written: str
    folders: Sequence[str]
    merged: bool
    sources: Mapping[str, str]


class _PendingWrite(NamedTuple):
    """An uncommitted batch: its sequence number, its output directory and the name of the previous commit marker."""

    batch_id: str
    number: int
    folder: str
    follows: str | None


class Table:
    """A table supporting append, overwrite and merge. Writes are idempotent per batch id.

    ``partitioning`` is only required for writing.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._partitioning = partitioning
        self._markers = Folder(spark, f"{path}/_done")
        # Commit markers are never modified or deleted, so their names can be cached to avoid repeated listings.
        self._seen: dict[str, str] = {}

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._marker_names())

    def exists(self) -> bool:
        return bool(self.batches())

    def has(self, batch_id: str) -> bool:
        return batch_id in self._seen or batch_id in self._marker_names()

    def append(self, rows: DataFrame, batch_id: str) -> None:
        """Append rows. New columns are added to the schema and read as null for existing rows."""
        if pending := self._begin(batch_id):
            self._finish(pending, self._store(rows, pending, self._continued(pending)))

    def overwrite(
        self, rows: DataFrame, batch_id: str, sources: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Overwrite all rows and return the stored table."""
        if pending := self._begin(batch_id):
            self._finish(
                pending, self._store(rows, pending)._replace(sources=sources or {})
            )
        return self.read()

    def overwrite_partitions(self, rows: DataFrame, batch_id: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if pending := self._begin(batch_id):
            marker = self._store(rows, pending, self._continued(pending))
            written = _get_written_folders(marker)
            replaced = set(
                _filter_folders_by_partition(
                    marker.folders, set(map(_parse_partition, written))
                )
            ) - set(written)
            self._finish(
                pending, marker._replace(folders=sorted(set(marker.folders) - replaced))
            )

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        batch_id: str,
        sources: Mapping[str, str] | None = None,
        grouped_by: Sequence[str] = (),
    ) -> None:
        """Merge a change set computed against this table by ``operators.changes``, with at most one change per key.

        Inserts are appended; only partitions with updated or deleted rows are read and rewritten. The changes are
        committed atomically and retained in a separate Parquet directory as a change feed for downstream tables.
        ``grouped_by`` may name columns with low cardinality among the replaced rows, to prefilter large merges cheaply.
        """
        if pending := self._begin(batch_id):
            before = self._continued(pending)
            if before:
                marker = self._apply(changes, keys, grouped_by or keys, pending, before)
            else:
                marker = self._store(get_added_rows(changes), pending)
            self._finish(pending, marker._replace(sources=sources or {}))

    def read(
        self, as_of: str | None = None, partitions: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one committed by batch ``as_of``, optionally pruned to ``partitions``."""
        return self._scan_partitions(self.marker(as_of), partitions)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame with ``schema`` if the table does not exist."""
        return self.read() if self.exists() else self._no_rows(schema)

    def read_before(
        self, batch_id: str, partitions: Container[int] | None = None
    ) -> DataFrame | None:
        """Read the snapshot preceding this batch, or return None if there is none. Stable across batch retries."""
        prior_names = [
            name
            for _, name in takewhile(
                lambda entry: entry[0] != batch_id, self._marker_names().items()
            )
        ]
        return (
            self._scan_partitions(self._read_marker(prior_names[-1]), partitions)
            if prior_names
            else None
        )

    def written_by(self, batch_id: str) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        marker = self.marker(batch_id)
        return (
            get_added_rows(self.changes_by(batch_id))
            if marker.merged
            else self._scan(marker, _get_written_folders(marker))
        )

    def partitions_written_by(self, batch_id: str) -> set[int]:
        return set(map(_parse_partition, _get_written_folders(self.marker(batch_id))))

    def changes_by(self, batch_id: str) -> DataFrame:
        """Return a batch's change feed. Rows from appends and overwrites are reported as inserts."""
        marker = self.marker(batch_id)
        if not marker.merged:
            return as_inserts(self.written_by(batch_id))
        schema = (
            StructType(list(marker.schema))
            .add(CHANGE, "string")
            .add(OLD, marker.schema)
        )
        return self.spark.read.schema(schema).parquet(
            self._changes_path(marker.written)
        )

    def marker(self, batch_id: str | None = None) -> CommitMarker:
        """Return a batch's commit marker, defaulting to the latest batch."""
        names = self._seen if batch_id in self._seen else self._marker_names()
        if not names:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        if batch_id is not None and batch_id not in names:
            raise KeyError(f"Batch {batch_id} was not written to {self.path}.")
        return self._read_marker(
            names[list(names)[-1] if batch_id is None else batch_id]
        )

    def publish(self, database: str, name: str) -> None:
        """Publish the table as the view ``database.name``, refreshed on every later commit. No data is copied."""
        views = Folder(self.spark, f"{self.path}/_views")
        entry = f"view.{database}.{name}"
        self._point(database, name, self.marker())
        if not views.contains(entry):
            views.write_text(entry, "")

    def update_views(self) -> None:
        """Point published views at the latest snapshot, skipping any whose database is unknown to this session."""
        for entry in Folder(self.spark, f"{self.path}/_views").names():
            prefix, *name_parts = entry.split(".")
            if prefix == "view" and self.spark.catalog.databaseExists(name_parts[0]):
                self._point(*name_parts, self.marker())

    def _point(self, database: str, name: str, marker: CommitMarker) -> None:
        publish_view(
            self.spark,
            database,
            name,
            self.path,
            marker.schema,
            marker.partition,
            marker.folders,
        )

    def _marker_names(self) -> dict[str, str]:
        parsed = (
            name.partition(".") for name in self._markers.names() if name[0].isdigit()
        )
        self._seen = {
            unquote(parts[2]): "".join(parts)
            for parts in sorted(parsed, key=lambda parts: int(parts[0]))
        }
        return self._seen

    def _read_marker(self, name: str) -> CommitMarker:
        payload = json.loads(self._markers.read_text(name))
        return CommitMarker(StructType.fromJson(payload.pop("schema")), **payload)

    def _begin(self, batch_id: str) -> _PendingWrite | None:
        """Begin a write to a directory unique to this attempt, or return None if the batch is already committed."""
        names = self._marker_names()
        if batch_id in names:
            return None
        commit_number = len(names) + 1
        latest_name = next(reversed(names.values()), None)
        return _PendingWrite(
            batch_id,
            commit_number,
            f"{WRITE_COLUMN}=b{commit_number:06d}-{uuid.uuid4().hex[:8]}",
            latest_name,
        )

    def _finish(self, pending: _PendingWrite, marker: CommitMarker) -> None:
        name = f"{pending.number:06d}.{quote(pending.batch_id, safe='')}"
        self._markers.write_text(
            name, json.dumps({**marker._asdict(), "schema": marker.schema.jsonValue()})
        )
        self._seen = {**self._seen, pending.batch_id: name}
        self.update_views()

    def _changes_path(self, folder: str) -> str:
        return f"{self.path}/_changes/{folder.partition('=')[2]}"

    def _continued(self, pending: _PendingWrite) -> CommitMarker | None:
        """Return the previous commit marker, if any, for an incremental write. The partitioning must match."""
        if pending.follows is None:
            return None
        marker = self._read_marker(pending.follows)
        if marker.partition != (self._partitioning and self._partitioning.name):
            raise ValueError(
                f"{self.path} is partitioned by {marker.partition or 'nothing'}; write it the same way."
            )
        return marker

    def _scan_partitions(
        self, marker: CommitMarker, partitions: Container[int] | None
    ) -> DataFrame:
        is_full_scan = partitions is None or marker.partition is None
        return self._scan(
            marker,
            (
                marker.folders
                if is_full_scan
                else _filter_folders_by_partition(marker.folders, partitions)
            ),
        )

    def _scan(self, marker: CommitMarker, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._no_rows(marker.schema)
        reader = self.spark.read.schema(marker.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if marker.partition not in marker.schema.names:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(*map(quoted, marker.schema.names))
        )

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            self.spark.range(0)
            .select(F.lit(None).cast(struct_type).alias("row"))
            .select("row.*")
            .limit(0)
        )

    def _apply(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        group_cols: Sequence[str],
        pending: _PendingWrite,
        before: CommitMarker,
    ) -> CommitMarker:
        """Write the change feed, then write the new rows along with the retained rows of the affected partitions."""
        path = self._changes_path(pending.folder)
        partition = (
            self._partitioning.of(F.col(OLD)) if self._partitioning else F.lit(0)
        )
        affected_partitions = F.collect_set(F.when(F.isnotnull(OLD), partition))
        metric_exprs = {"touched": affected_partitions, "removed": F.count(OLD)}
        _, metrics = run_with_metrics(
            lambda rows: rows.write.options(**SCRATCH_WRITE_OPTIONS).parquet(path),
            changes,
            **metric_exprs,
        )
        changes = self.spark.read.schema(changes.schema).parquet(path)
        rows, replaced = get_added_rows(changes), _filter_folders_by_partition(
            before.folders, metrics["touched"]
        )
        if replaced:
            retained_df = _exclude_removed_rows(
                self._scan(before, replaced),
                get_removed_rows(changes),
                metrics["removed"],
                keys,
                group_cols,
            )
            rows = retained_df.unionByName(rows, allowMissingColumns=True)
        unchanged_folders = sorted(set(before.folders) - set(replaced))
        return self._store(
            rows, pending, before._replace(folders=unchanged_folders)
        )._replace(merged=True)

    def _store(
        self, rows: DataFrame, pending: _PendingWrite, base: CommitMarker | None = None
    ) -> CommitMarker:
        """Write the rows and return a commit marker listing the new directories along with those of ``base``."""
        folder = pending.folder
        codec = get_table_codec(self.spark)
        schema = merge_schemas(base.schema, rows.schema) if base else rows.schema
        path = f"{self.path}/{folder}"
        if self._partitioning:
            name, partition_fn, order, rebalanced = self._partitioning
            output_df = rows.withColumn(name, partition_fn(struct_of(rows.columns)))
            output_df = output_df.hint("rebalance", name) if rebalanced else output_df
            output_df.sortWithinPartitions(name, *order).write.partitionBy(
                name
            ).parquet(path, compression=codec)
            folders = [
                f"{folder}/{entry}"
                for entry in Folder(self.spark, path).names()
                if entry.startswith(name)
            ]
        else:
            rows.write.parquet(path, compression=codec)
            name, folders = None, [folder]
        return CommitMarker(
            schema,
            name,
            folder,
            [*(base.folders if base else ()), *folders],
            merged=False,
            sources={},
        )


def _exclude_removed_rows(
    existing_df: DataFrame,
    gone: DataFrame,
    n_removed: int,
    keys: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Anti-join existing rows against the removed rows in ``gone``, without shuffling rows that cannot match."""
    if n_removed <= MAX_BROADCAST_ROWS:
        return anti_join(existing_df, F.broadcast(gone), keys)
    candidates_df, unmatched_df = split_by_possible_match(
        existing_df, gone, group_cols, n_removed
    )
    return anti_join(candidates_df, gone, keys).union(unmatched_df)


def _parse_partition(folder: str) -> int:
    """Parse the partition value from a directory path. An unpartitioned table is treated as partition 0."""
    return int(folder.rpartition("=")[2]) if "/" in folder else 0


def _filter_folders_by_partition(
    folders: Sequence[str], partitions: Container[int]
) -> list[str]:
    return [folder for folder in folders if _parse_partition(folder) in partitions]


def _get_written_folders(marker: CommitMarker) -> list[str]:
    return [folder for folder in marker.folders if folder.startswith(marker.written)]
