"""Normalised star schema: versioned dimensions and a fact table that references their versions.

The wide fact table copies attributes into every row, so each account extract makes most of it stale. Rows in this
fact table remain correct after later changes to their customer or account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.fact import ACCOUNT, CUSTOMER
from tallyhouse.layers.histories import build_daily_history
from tallyhouse.operators.scd2 import IN_FORCE, VALID_FROM, Dimension, as_of_lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import TRANSACTION_COLUMNS

KEYED_FACT = "fact_transacoes_versionada"
CUSTOMER_DIMENSION = "dim_cliente"
ACCOUNT_DIMENSION = "dim_conta"


def build(
    lake: Lake,
    transactions: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    batch: Batch,
) -> DataFrame:
    """Rebuild both dimensions from their valid deliveries, then overwrite and return the fact table.

    The fact joins to each dimension on the id plus ``versao_cliente`` or ``versao_conta``. The version is null if
    none was in effect at the transaction time.
    """
    dimensions = run_concurrently(
        lake.spark,
        lambda: lake.gold(CUSTOMER_DIMENSION).overwrite(
            _build_versioned_dimension(customers, CUSTOMER, "versao_cliente"), batch.id
        ),
        lambda: lake.gold(ACCOUNT_DIMENSION).overwrite(
            _build_versioned_dimension(accounts, ACCOUNT, "versao_conta"), batch.id
        ),
    )
    fact = _with_version(
        transactions.select(*TRANSACTION_COLUMNS),
        dimensions[0],
        CUSTOMER,
        "versao_cliente",
    )
    fact = _with_version(fact, dimensions[1], ACCOUNT, "versao_conta")
    return lake.gold(KEYED_FACT).overwrite(fact, batch.id)


def _build_versioned_dimension(
    deliveries: DataFrame, dimension: Dimension, version_column: str
) -> DataFrame:
    version_number = F.row_number().over(
        Window.partitionBy(*dimension.keys).orderBy(VALID_FROM)
    )
    return build_daily_history(deliveries, dimension).withColumn(
        version_column, version_number.cast("long")
    )


def _with_version(
    transactions: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    version_column: str,
) -> DataFrame:
    versions = history.select(*dimension.version_keys, version_column)
    joined_df = as_of_lookup(
        transactions, versions, dimension.keys, "data_transacao", "_match"
    )
    return joined_df.withColumn(
        version_column, F.when(F.col("_match") == IN_FORCE, F.col(version_column))
    ).drop("_match")
