"""Add result columns to DataFrames with arbitrary column names, and materialize intermediate results."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.session import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size of the Arrow batches sent to Python. Spark's default 64 MB batches are held in several copies, all off-heap.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "4m"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless it is already configured for the session."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def text_or_empty(column_name: str) -> Column:
    return F.coalesce(column(column_name).cast("string"), F.lit(""))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column with the same name.

    The struct is evaluated once per row, regardless of downstream projections and filters.
    """
    field_names = rows.select(struct_col).schema[0].dataType.names
    return rows.select(
        *map(column, rows.drop(*field_names).columns), F.inline(F.array(struct_col))
    )


def with_lookup_fields(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Like ``with_struct_fields``, but build the struct from the matching ``lookup_df`` row (null if unmatched).

    ``join_keys`` maps each key column of the lookup table to the expression it must equal. The join is null-safe,
    which also lets adaptive query execution split a skewed key.
    """
    lookup_alias = f"_{uuid.uuid4().hex}"
    join_conditions = [
        value.eqNullSafe(F.col(lookup_alias)[key]) for key, value in join_keys.items()
    ]
    joined_df = rows.join(
        lookup_df.select(F.struct("*").alias(lookup_alias)), join_conditions, "left"
    )
    return with_struct_fields(joined_df, build_struct(F.col(lookup_alias))).drop(
        lookup_alias
    )


def select_rows_by_key(
    rows: DataFrame, key: Column, selection_df: DataFrame
) -> DataFrame:
    """Deduplicate ``rows`` by ``key`` and join to ``selection_df``, whose non-key columns replace same-named ones."""
    key_alias = f"_{uuid.uuid4().hex}"
    # With identical key types on both sides, the join reuses the deduplication shuffle.
    keyed_df = rows.withColumn(key_alias, key.cast(selection_df.schema["key"].dataType))
    deduplicated_df = keyed_df.drop(*selection_df.drop("key").columns).dropDuplicates(
        [key_alias]
    )
    return deduplicated_df.join(
        selection_df.withColumnRenamed("key", key_alias), key_alias
    ).drop(key_alias)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to the shared directory and have Spark clean up its shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # Much of the data is hashes, which do not benefit from a stronger compression codec.
        return materialize(rows, compression="snappy")
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)
