"""Stream-stream join of fraud reviews and transactions, regardless of which side arrives first."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import day_of, period_number
from tallyhouse.lake import Batch, Lake
from tallyhouse.operators import quality
from tallyhouse.policy import TRANSACTION_RULES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import start

MATCHES_TABLE = "transacoes_analisadas"

TRANSACTION_SIDE_COLUMNS = [
    "seq",
    "id_transacao",
    "id_cliente",
    "data_transacao",
    "valor_transacao",
]
REVIEW_SIDE_COLUMNS = ["id_analise", "id_transacao", "data_analise", "fraude"]

# State rows include a date column because Parquet predicate pushdown works on dates but not on these timestamps.
DAY = "day"


def match_reviews(
    lake: Lake,
    transactions: DataFrame,
    reviews: DataFrame,
    hours: int = 720,
    every: str | None = None,
) -> StreamingQuery:
    """Join each valid transaction row to every decided review made within ``hours`` after it, and append the matches.

    Both sides are buffered indefinitely in state tables. Each micro-batch reads only the state near its own
    event-time range, and Parquet statistics let the scan skip the rest.
    """
    transaction_state = lake.table("state", f"{MATCHES_TABLE}_transactions")
    review_state = lake.table("state", f"{MATCHES_TABLE}_reviews")
    max_delay = timedelta(hours=hours)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        start_date, end_date = batch_df.agg(
            F.min(DAY) - max_delay.days - 1, F.max(DAY) + max_delay.days + 1
        ).first()
        batch_txns = (
            batch_df.where("id_analise IS NULL")
            .select(*TRANSACTION_SIDE_COLUMNS, DAY)
            .distinct()
        )
        batch_reviews = batch_df.where("id_analise IS NOT NULL").select(
            *REVIEW_SIDE_COLUMNS, DAY
        )

        def read_state(state_table: Table, template_df: DataFrame) -> DataFrame:
            state_df = state_table.read_before(batch.id)
            return (
                template_df.limit(0)
                if state_df is None
                else state_df.where(F.col(DAY).between(start_date, end_date))
            )

        prior_txns = read_state(transaction_state, batch_txns)
        prior_reviews = read_state(review_state, batch_reviews)
        run_concurrently(
            lake.spark,
            lambda: transaction_state.append(
                batch_txns.join(prior_txns, "seq", "left_anti"), batch.id
            ),
            lambda: review_state.append(batch_reviews, batch.id),
        )
        new_txns = transaction_state.written_by(batch.id)
        new_reviews = review_state.written_by(batch.id)
        new_txn_matches = _join_within_interval(
            new_txns, prior_reviews.union(new_reviews), max_delay
        )
        lake.gold(MATCHES_TABLE).append(
            new_txn_matches.union(
                _join_within_interval(prior_txns, new_reviews, max_delay)
            ),
            batch.id,
        )

    valid_df = transactions.where(quality.passes(TRANSACTION_RULES))
    valid_df = valid_df.select(
        *TRANSACTION_SIDE_COLUMNS, day_of("data_transacao").alias(DAY)
    )
    decided_df = reviews.where("fraude IS NOT NULL").select(
        *REVIEW_SIDE_COLUMNS, day_of("data_analise").alias(DAY)
    )
    return start(
        lake,
        MATCHES_TABLE,
        valid_df.unionByName(decided_df, allowMissingColumns=True),
        process_batch,
        every,
    )


def _join_within_interval(
    transactions: DataFrame, reviews: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Range join using time bins wider than ``max_delay``, so a review only matches its own or the previous bin."""
    bin_micros = max_delay // timedelta(microseconds=1) + 1
    transaction_time = F.col("data_transacao")
    review_bin = period_number("data_analise", bin_micros)
    transactions = transactions.withColumn(
        "period", period_number("data_transacao", bin_micros)
    )
    reviews = reviews.withColumn(
        "period", F.explode(F.array(review_bin, review_bin - 1))
    )
    within_interval = F.col("data_analise").between(
        transaction_time, transaction_time + max_delay
    )
    matched_df = transactions.join(reviews, ["id_transacao", "period"]).where(
        within_interval
    )
    return matched_df.select(
        "id_analise", *TRANSACTION_SIDE_COLUMNS, "data_analise", "fraude"
    )
