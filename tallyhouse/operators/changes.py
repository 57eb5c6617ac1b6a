"""Compute the row-level changes between two states of a table.

A change record holds the row's new values, the change type in ``_change``, and the previous values in the
``_old`` struct. A delete carries the previous values in both places. Comparisons treat null as equal
to null and NaN as equal to NaN. Unchanged rows are omitted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import quoted, struct_of

CHANGE = "_change"
OLD = "_old"
NEW = "_new"
SIGN = "_sign"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

CHANGE_TYPE_SQL = f"CASE WHEN {OLD} IS NULL THEN '{INSERTED}' WHEN {NEW} IS NULL THEN '{DELETED}' ELSE '{UPDATED}' END"


def classify_changes(pairs: DataFrame) -> DataFrame:
    """Build change records from the ``_old`` and ``_new`` structs, where null means the row does not exist."""
    changed_df = pairs.where(f"{OLD} IS DISTINCT FROM {NEW}")
    classified_df = changed_df.selectExpr(
        f"coalesce({NEW}, {OLD}) AS _row", f"{CHANGE_TYPE_SQL} AS {CHANGE}", OLD
    )
    return classified_df.selectExpr("_row.*", CHANGE, OLD)


def as_inserts(df: DataFrame) -> DataFrame:
    """Mark every row as an insert. All keys in ``df`` must be new."""
    return df.withColumns({CHANGE: F.lit(INSERTED), OLD: F.lit(None).cast(df.schema)})


def diff_snapshots(
    old_df: DataFrame | None, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes between two snapshots with one row per key, comparing the columns of ``new_df``."""
    if old_df is None:
        return as_inserts(new_df)
    row = struct_of(new_df.columns)
    join_condition = " AND ".join(
        f"{OLD}.{key} <=> {NEW}.{key}" for key in map(quoted, keys)
    )
    return classify_changes(
        old_df.select(row.alias(OLD)).join(
            new_df.select(row.alias(NEW)), F.expr(join_condition), "full"
        )
    )


def merge_aggregates(
    existing_df: DataFrame | None,
    incoming_df: DataFrame,
    keys: Sequence[str],
    **agg_exprs: Column,
) -> DataFrame:
    """Return the changes that merge any number of incoming rows per key into that key's existing row.

    ``agg_exprs`` aggregate existing and incoming rows together to produce the non-key columns, in table order.
    They can identify the existing row by its non-null ``_old``. All of ``existing_df`` is
    shuffled, so filter it to the incoming keys first.
    """
    df = as_inserts(incoming_df).drop(CHANGE)
    group_cols = [quoted(key) for key in keys]
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    if existing_df is None:
        return as_inserts(df.groupBy(group_cols).agg(*aggregates))
    df = df.unionByName(with_old_values(existing_df))
    merged_df = df.groupBy(group_cols).agg(
        *aggregates, F.any_value(OLD, ignoreNulls=True).alias(OLD)
    )
    return classify_changes(
        merged_df.select(OLD, struct_of([*keys, *agg_exprs]).alias(NEW))
    )


def with_old_values(existing_df: DataFrame) -> DataFrame:
    """Copy each row into ``_old`` for comparison after its columns are recomputed."""
    return existing_df.withColumn(OLD, struct_of(existing_df.columns))


def new_values(columns: Sequence[str]) -> Column:
    """Return the post-change values of ``columns`` as a struct, or null for a delete."""
    return F.when(F.col(CHANGE) != DELETED, struct_of(columns))


def filter_changes(
    changes: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the changes to a view of the table filtered by ``predicate``, which receives each row as a struct."""
    row_images = {OLD: F.col(OLD), NEW: new_values(get_added_rows(changes).columns)}
    return classify_changes(
        changes.select(
            *(
                F.when(predicate(row), row).alias(name)
                for name, row in row_images.items()
            )
        )
    )


def get_added_rows(changes: DataFrame) -> DataFrame:
    """Return the new values of inserted and updated rows."""
    return changes.where(f"{CHANGE} <> '{DELETED}'").drop(CHANGE, OLD)


def get_removed_rows(changes: DataFrame) -> DataFrame:
    """Return the previous values of updated and deleted rows."""
    return changes.where(f"{CHANGE} <> '{INSERTED}'").select(f"{OLD}.*")


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Return added rows with ``_sign`` 1 and removed rows with -1, for updating sums incrementally."""
    return (
        get_added_rows(changes)
        .withColumn(SIGN, F.lit(1))
        .unionByName(get_removed_rows(changes).withColumn(SIGN, F.lit(-1)))
    )
