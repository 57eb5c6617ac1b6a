"""Batch dates for the feeds, and the input and output helpers shared by most jobs."""

from collections.abc import Callable
from datetime import date, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.lake import Batch, Lake
from tallyhouse.layers import medallion, silver
from tallyhouse.layers.silver import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.operators import quality
from tallyhouse.policy import FEED_RULES
from tallyhouse.session import materialize, apply_join_defaults
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.landing import split_by_date

Job = Callable[..., DataFrame]

# The last delivery date is both the as-of date for reports and the execution date of the full load.
REPORT_DAY = date(2025, 1, 1)
FULL_LOAD_BATCH = Batch("b1", datetime(2025, 1, 1))
INCREMENTAL_BATCH = Batch("b2", datetime(2025, 1, 1))

# Each batch loads the rows delivered through its execution date; the last loads all remaining rows.
HALF_YEARLY_BATCHES = (
    Batch("b1", datetime(2024, 1, 1)),
    Batch("b2", datetime(2024, 7, 1)),
    Batch("b3", datetime(2025, 1, 1)),
)
BATCH_CUTOFFS = tuple(batch.executed_at.date() for batch in HALF_YEARLY_BATCHES[:-1])

# The first and last month starts preceded by a full month of transactions.
FIRST_SNAPSHOT = date(2023, 8, 1)
LAST_SNAPSHOT = REPORT_DAY

SPENDING_COLUMNS = ("id_cliente", "data_transacao", "valor_transacao")
LEDGER_COLUMNS = ("id_conta", "data_transacao", "valor_transacao", "tipo_transacao")


def job(function: Job) -> Job:
    """Decorate a function as a job that applies the session's join defaults and casts decimal outputs to double."""

    @wraps(function)
    def run(spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
        apply_join_defaults(spark)
        df = function(spark, data_dir, **options)
        decimal_cols = [
            field.name for field in df.schema if isinstance(field.dataType, DecimalType)
        ]
        return df.withColumns(
            {name: F.expr(f"double({name})") for name in decimal_cols}
        )

    run.is_job = True
    return run


def split_half_yearly(df: DataFrame) -> list[tuple[Batch, DataFrame]]:
    """Split a feed into the three half-yearly batches, pairing each batch with its rows."""
    return list(zip(HALF_YEARLY_BATCHES, split_by_date(df, BATCH_CUTOFFS), strict=True))


def read_valid_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_feed(spark, data_dir, feed).where(quality.passes(FEED_RULES[feed]))


def read_trusted_transactions(
    spark: SparkSession, data_dir: str, sift: bool = False
) -> DataFrame:
    """Read the trusted transactions, for jobs that scan them only once."""
    return silver.get_trusted_transactions(
        read_feed(spark, data_dir, TRANSACTIONS), sift
    )


def materialize_trusted_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given columns of the trusted transactions, for jobs that scan them several times."""
    return materialize(read_trusted_transactions(spark, data_dir).select(*columns))


def read_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.get_current_customers(read_feed(spark, data_dir, CUSTOMERS))


def read_current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.get_current_accounts(read_feed(spark, data_dir, ACCOUNTS))


def read_fraud_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "analises_fraude")


def create_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and load its three silver tables in a single batch."""
    lake = Lake.scratch(spark)
    medallion.load_silver(
        lake,
        {feed: read_valid_rows(spark, data_dir, feed) for feed in medallion.FEEDS},
        FULL_LOAD_BATCH,
    )
    return lake
