"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import Batch
from tallyhouse.sources.feeds import SCHEMAS

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def batch(number: int) -> Batch:
    """Return batch ``b<number>``, executed on that day of January 2025."""
    return Batch(f"b{number}", datetime(2025, 1, number))


def make_transaction_row(seq: int, **values) -> dict:
    """Return a valid transaction feed row with an id derived from ``seq``. ``values`` override the defaults."""
    return {
        "seq": seq,
        "id_transacao": f"T{seq}",
        "id_cliente": "C1",
        "id_conta": "A1",
        "data_transacao": datetime(2024, 5, 1, 12),
        "valor_transacao": 10.0,
        "tipo_transacao": "DEBITO",
        "data_lote": date(2024, 5, 2),
        **values,
    }


def make_transactions_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, SCHEMAS["transacoes"], rows)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each feed in ``data_dir``."""
    connection = duckdb.connect()
    for feed in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{feed}.parquet").create_view(feed)
    return connection


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, and NaN equals NaN."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, column types and rows match the result of the DuckDB query."""
    got = actual.toArrow() if isinstance(actual, DataFrame) else actual
    wanted = connection.sql(sql).to_arrow_table()
    assert _get_column_types(got) == _get_column_types(
        wanted
    ), f"{_get_column_types(got)} is not {_get_column_types(wanted)}"
    assert_same_rows(got, wanted)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _is_number(value) -> bool:
    return isinstance(value, int | float | Decimal) and not isinstance(value, bool)


def _sort_key(row: tuple) -> tuple:
    text_keys = ["" if _is_number(value) else repr(value) for value in row]
    return text_keys, [
        math.inf if value != value else float(value)
        for value in row
        if _is_number(value)
    ]


def _values_equal(got, wanted) -> bool:
    if _is_number(got) and _is_number(wanted) and float in (type(got), type(wanted)):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-13) or (
            got != got and wanted != wanted
        )
    return got == wanted
