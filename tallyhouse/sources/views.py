"""Expose a subset of a table's Parquet directories as a catalog view."""

import zlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.names import to_sql_args, quoted

# Partition column identifying the write that produced each directory.
WRITE_COLUMN = "_write"


def publish_view(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: StructType,
    partition_col: str | None,
    folders: Sequence[str],
) -> None:
    """Register the directories as partitions of an external table, and replace the view to select only those.

    The swap is atomic: readers see either the old directories or the new ones.
    """
    partition_types = {
        WRITE_COLUMN: "string",
        **({partition_col: "int"} if partition_col else {}),
    }
    data_schema = StructType(
        [field for field in schema.toNullable() if field.name != partition_col]
    )
    columns_ddl = ", ".join(
        [
            data_schema.toDDL(),
            *(f"{key} {dtype}" for key, dtype in partition_types.items()),
        ]
    )
    table = f"{quoted(database)}.{quoted(f'{name}_files_{zlib.crc32((path + columns_ddl).encode()):08x}')}"
    table_ddl = (
        f"({columns_ddl}) USING parquet PARTITIONED BY ({to_sql_args(partition_types)})"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} {table_ddl} LOCATION :path", {"path": path}
    )

    partitions = [
        [segment.partition("=")[2] for segment in folder.split("/")]
        for folder in folders
    ]
    if partitions:
        specs = (
            ", ".join(
                f"{key} = '{value}'" for key, value in zip(partition_types, values)
            )
            for values in partitions
        )
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS "
            + " ".join(f"PARTITION ({spec})" for spec in specs)
        )
    in_list = ", ".join(f"'{'/'.join(values)}'" for values in partitions) or "NULL"
    query = f"SELECT {to_sql_args(schema.names)} FROM {table} WHERE concat_ws('/', {to_sql_args(partition_types)}) IN ({in_list})"
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {query}")
