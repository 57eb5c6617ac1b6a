"""SCD Type 2 operators: one row per version of a key, valid from its start (inclusive) to its end (exclusive)."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import struct_of
from tallyhouse.operators.changes import NEW, OLD, classify_changes
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import OrderedRows, min_fold
from tallyhouse.operators.search import with_position
from tallyhouse.session import materialize, run_with_metrics

VALID_FROM = "_data_inicio"
VALID_TO = "_data_fim"
IS_CURRENT = "_registro_atual"
IN_FORCE = "in_force"
LATEST = "latest"
NO_MATCH = "none"


@dataclass(frozen=True)
class Dimension:
    """The business keys of an SCD2 dimension and the tracked columns whose changes open a new version.

    ``carried`` columns are stored with a version but never open one; ``carries_all`` carries every untracked
    input column without listing them. If ``null_is_change`` is false, a tracked column only counts as changed
    when both its old and new values are non-null.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    carried: Sequence[str] = ()
    null_is_change: bool = True
    carries_all: bool = False

    def __post_init__(self) -> None:
        if not self.keys or not self.tracked:
            raise ValueError(
                "A dimension needs at least one key and one tracked column."
            )

    @property
    def attributes(self) -> list[str]:
        return [*self.tracked, *self.carried]

    @property
    def version_keys(self) -> list[str]:
        return [*self.keys, VALID_FROM]

    def for_columns(self, columns: Sequence[str]) -> "Dimension":
        """Return the dimension with ``carries_all`` resolved to an explicit list from ``columns``."""
        if not self.carries_all:
            return self
        carried = [
            name
            for name in columns
            if name not in (*self.keys, *self.tracked, VALID_FROM, VALID_TO, IS_CURRENT)
        ]
        return replace(self, carried=carried, carries_all=False)

    def opens_version(self, old: Column, new: Column) -> Column:
        """Return whether ``new`` opens a version after ``old``, which is null for a new key."""
        if self.null_is_change:
            changes = [~old[name].eqNullSafe(new[name]) for name in self.tracked]
        else:
            changes = [
                (old[name] != new[name]).eqNullSafe(True) for name in self.tracked
            ]
        return reduce(operator.or_, changes, old.isNull())


def get_current_versions(history: DataFrame) -> DataFrame:
    return history.where(IS_CURRENT)


def with_valid_to(versions: DataFrame, valid_to: Column) -> DataFrame:
    """Set each version's end timestamp, and flag versions with a null end as current."""
    return versions.withColumns(
        {VALID_TO: valid_to.cast("timestamp_ntz"), IS_CURRENT: valid_to.isNull()}
    )


def merge_changes(
    history: DataFrame | None, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the change set that applies ``updates`` to the history, to be merged on key and start timestamp.

    ``updates`` holds at most one row per key and batch, with the batch timestamp in ``_data_inicio``.
    All batches are applied in a single pass, with the same result as applying them sequentially. Closed
    versions are ignored. A null key, or a change that is not later than the version it would close,
    fails the job.
    """
    keys = list(dimension.keys)
    updates = updates.select(*keys, *dimension.attributes, VALID_FROM)
    current = updates.limit(0)
    if history is not None:
        current = current.unionByName(
            get_current_versions(history).drop(VALID_TO, IS_CURRENT),
            allowMissingColumns=True,
        )
        updates = current.limit(0).unionByName(updates, allowMissingColumns=True)
    attributes = updates.drop(*keys, VALID_FROM).columns
    version = struct_of([VALID_FROM, *attributes])

    has_null_key = reduce(operator.or_, map(F.isnull, keys))
    validated_version = F.when(
        has_null_key, F.raise_error("An update has a null key.")
    ).otherwise(version)
    updates_by_key = updates.groupBy(*keys).agg(
        F.sort_array(F.collect_list(validated_version)).alias("_runs")
    )
    chain = F.aggregate(
        "_runs", F.array_compact(F.array("_stored")), partial(_apply_update, dimension)
    )
    chains = updates_by_key.join(
        current.select(*keys, version.alias("_stored")), keys, "left"
    ).withColumn("_chain", chain)

    def build_row(values: Column, valid_to: Column) -> Column:
        fields = [values[name].alias(name) for name in (*attributes, VALID_FROM)]
        return F.struct(
            *keys,
            *fields,
            valid_to.cast("timestamp_ntz").alias(VALID_TO),
            valid_to.isNull().alias(IS_CURRENT)
        )

    is_existing = F.isnotnull("_stored") & (F.col("_position") == 0)
    old = F.when(is_existing, build_row(F.col("_stored"), F.lit(None)))
    new = build_row(
        F.col("_version"), F.get("_chain", F.col("_position") + 1)[VALID_FROM]
    )
    versions = chains.selectExpr("*", "posexplode(_chain) AS (_position, _version)")
    return classify_changes(versions.select(old.alias(OLD), new.alias(NEW)))


def _apply_update(dimension: Dimension, chain: Column, update: Column) -> Column:
    """Append ``update`` to ``chain`` (a key's versions from the stored current one onward) if it opens a version."""
    last_version = F.try_element_at(chain, F.lit(-1))
    out_of_order_error = F.raise_error(
        "An update is not later than the version it would close."
    )
    return (
        F.when(~dimension.opens_version(last_version, update), chain)
        .when(update[VALID_FROM] <= last_version[VALID_FROM], out_of_order_error)
        .otherwise(F.concat(chain, F.array(update)))
    )


def drop_consecutive_duplicates(
    records: OrderedRows, tracked: Sequence[str]
) -> OrderedRows:
    """Keep each key's first record and any whose tracked columns differ from the previous one (null-safe)."""
    has_changed = ~F.col("_previous").eqNullSafe(F.struct(*tracked))
    return records.previous("_previous", tracked).where(has_changed)


def close(versions: OrderedRows) -> DataFrame:
    """Set each version's end timestamp to the start of the key's next version."""
    with_next_start = versions.after(_next=min_fold(VALID_FROM)).rows()
    return with_valid_to(with_next_start, F.col("_next")).drop("_previous", "_next")


def build_history(records: OrderedRows, tracked: Sequence[str]) -> DataFrame:
    """Build a gap-free SCD2 history from records with their effective timestamp in ``_data_inicio``."""
    return close(drop_consecutive_duplicates(records, tracked))


def as_of_lookup(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_col: str,
) -> DataFrame:
    """Join each row to the attributes of its key's version as of ``time_col``.

    ``versions`` holds the keys, ``_data_inicio`` and the attributes, with at most one row per key and
    day. Rows that predate the first version fall back to the latest. ``match_col`` records the match
    type: ``in_force``, ``latest``, or ``none`` for an unknown key.

    A range join on the validity interval would compare each row of a hot key with all its versions.
    Instead, this joins to one row per key and finds the version by binary search.
    """
    attributes = [name for name in versions.columns if name not in (*keys, VALID_FROM)]
    timeline = F.sort_array(F.collect_list(F.struct(VALID_FROM, *attributes)))
    timelines = versions.groupBy(*keys).agg(timeline.alias("_versions"))
    timelines = timelines.withColumn("_starts", F.col("_versions")[VALID_FROM])
    timelines, metrics = run_with_metrics(
        materialize, timelines, longest=F.max(F.size("_starts"))
    )
    joined = with_position(
        lookup(df, timelines, keys),
        "_started",
        "_starts",
        F.col(time_col),
        metrics["longest"] or 0,
    )
    has_effective_version = F.col("_started") > 0
    version = F.try_element_at(
        "_versions", F.when(has_effective_version, F.col("_started")).otherwise(-1)
    )
    match_type = (
        F.when(has_effective_version, IN_FORCE)
        .when(F.isnull("_versions"), NO_MATCH)
        .otherwise(LATEST)
    )
    return joined.select(
        *df.columns,
        *(version[name].alias(name) for name in attributes),
        match_type.alias(match_col)
    )
