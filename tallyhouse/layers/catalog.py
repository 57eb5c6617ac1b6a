"""Publish the fact table and customer history to the catalog, and run the standard SQL reports on them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import policy
from tallyhouse.functions.names import quoted
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.fact import FACT
from tallyhouse.layers.silver import CUSTOMERS
from tallyhouse.operators.ordered import with_slices
from tallyhouse.session import map_concurrently

# The SQL files in ``reports``, ordered by report number.
STANDARD_REPORTS = (
    "moving_averages",
    "anomalies",
    "time_gaps",
    "segment_ranking",
    "inactivity",
    "running_balances",
    "monthly_risk",
)

# Partition keys for reports that process each key's rows in order. They read the fact table as ``{sliced}``, where
# the rows of a skewed key are split into consecutive slices numbered by ``period``.
SLICE_KEYS = {"time_gaps": "id_cliente", "running_balances": "id_conta"}


def publish(lake: Lake, database: str) -> None:
    """Register ``<database>.fact_transacoes`` and ``<database>.clientes``. Both reflect subsequent loads."""
    location = lake.path("catalog", database)
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :location",
        {"location": location},
    )
    lake.gold(FACT).publish(database, FACT)
    lake.silver(CUSTOMERS).publish(database, CUSTOMERS)


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Yield a unique database name and drop the database on exit. The tables' data files are kept."""
    database = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def run_report(
    spark: SparkSession, database: str, name: str, batch: Batch
) -> DataFrame:
    """Run one report on the published tables, as of the batch's execution date."""
    parameters = {
        "fact": f"{quoted(database)}.{FACT}",
        "customers": f"{quoted(database)}.{CUSTOMERS}",
        "as_of": batch.executed_at.date(),
        "credit": policy.CREDIT,
        "anomaly_factor": policy.ANOMALY_FACTOR,
        "inactive_days": policy.INACTIVE_DAYS,
        "alert_amount": policy.ALERT_AMOUNT,
    }
    query = (files(__package__) / "reports" / f"{name}.sql").read_text()
    if name not in SLICE_KEYS:
        return spark.sql(query, parameters)
    order_cols = ["data_transacao", "id_transacao"]
    sliced_df = with_slices(
        spark.table(parameters["fact"]), [SLICE_KEYS[name]], order_cols, "period"
    )
    return spark.sql(query, parameters, sliced=sliced_df)


def store_reports(lake: Lake, database: str, batch: Batch) -> dict[str, DataFrame]:
    """Run all standard reports and overwrite ``reports/<name>`` with each full result."""

    def write_report(name: str) -> DataFrame:
        return lake.table("reports", name).overwrite(
            run_report(lake.spark, database, name, batch), batch.id
        )

    return map_concurrently(lake.spark, STANDARD_REPORTS, write_report)
