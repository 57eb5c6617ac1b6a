"""Quote externally supplied column names and catalog identifiers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_sql_args(names: Iterable[str]) -> str:
    """Quote the names and join them into a SQL argument list."""
    return ", ".join(map(quoted, names))


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def struct_of(names: Iterable[str]) -> Column:
    """Build a struct from the columns with these exact names."""
    return F.expr(f"struct({to_sql_args(names)})")
