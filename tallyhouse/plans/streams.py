"""Jobs that replay a feed as a stream of landed files.

The feed lands in three deliveries. The query processes the available files and stops after each one, so
later deliveries land while it is stopped and are picked up on restart.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.lake import Lake
from tallyhouse.layers import balances, fact, features, medallion, silver
from tallyhouse.layers.silver import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.models import fraud
from tallyhouse.operators.quality import REJECTION_REASONS
from tallyhouse.plans.common import BATCH_CUTOFFS, FULL_LOAD_BATCH, job, read_valid_rows
from tallyhouse.plans.histories import NAME_SEGMENT_DIMENSION
from tallyhouse.plans.learning import SCORING_CUTOFF
from tallyhouse.policy import CUSTOMER_RULES, TRANSACTION_RULES
from tallyhouse.session import materialize
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.landing import Replay
from tallyhouse.streaming import gold, ingest, monitors, reviews, scoring, versions

REVIEWS_FEED = "analises_fraude"

# Cutoff dates that split the data arriving after fraud model training into deliveries.
SCORING_CUTOFFS = (date(2024, 9, 1), date(2024, 11, 1))


@job
def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files into bronze as they land, each exactly once."""
    lake = Lake.scratch(spark)
    _run_replays(
        lambda stream_df: ingest.stream_to_bronze(lake, TRANSACTIONS, stream_df),
        _prepare_replay(lake, data_dir),
    )
    return lake.bronze(TRANSACTIONS).read()


@job
def stream_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the transaction stream and count the stored rows by delivery date and rejection reasons."""
    lake = Lake.scratch(spark)
    _run_replays(
        lambda stream_df: ingest.split_by_quality(
            lake, TRANSACTIONS, stream_df, TRANSACTION_RULES
        ),
        _prepare_replay(lake, data_dir),
    )
    valid_df = (
        lake.table("valid", TRANSACTIONS)
        .read()
        .selectExpr("data_lote", "'' AS reasons", "'valid' AS destination")
    )
    rejected_df = lake.quarantine(TRANSACTIONS).read_or_empty(
        f"data_lote date, {REJECTION_REASONS} array<string>"
    )
    combined_df = valid_df.union(
        rejected_df.select(
            "data_lote", F.array_join(REJECTION_REASONS, ","), F.lit("quarantine")
        )
    )
    return combined_df.groupBy(combined_df.columns).agg(F.count("*").alias("n_rows"))


@job
def stream_scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 history from the customer change stream, with one version per change."""
    lake = Lake.scratch(spark)
    _run_replays(
        lambda changes: versions.start_scd2_stream(
            lake, CUSTOMERS, changes, NAME_SEGMENT_DIMENSION, CUSTOMER_RULES
        ),
        _prepare_replay(lake, data_dir, CUSTOMERS),
    )
    return lake.silver(CUSTOMERS).read()


@job
def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the transaction stream into the fact table, including corrections."""
    lake = Lake.scratch(spark)
    medallion.load_silver(
        lake,
        {
            feed: read_valid_rows(spark, data_dir, feed)
            for feed in (CUSTOMERS, ACCOUNTS)
        },
        FULL_LOAD_BATCH,
    )
    _run_replays(
        lambda stream_df: gold.start_refresh_stream(lake, stream_df, gold.refresh_fact),
        _prepare_replay(lake, data_dir),
    )
    return lake.gold(fact.FACT).read().select(*fact.FACT_COLUMNS, "seq")


@job
def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer features from the transaction stream, retracting rows superseded by corrections."""
    lake = Lake.scratch(spark)
    _run_replays(
        lambda stream_df: gold.start_refresh_stream(
            lake, stream_df, gold.refresh_features
        ),
        _prepare_replay(lake, data_dir),
    )
    return lake.gold(features.FEATURES).read().drop(features.PROCESSED_AT)


@job
def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain end-of-day balances from the transaction stream, restating them for late and corrected rows."""
    lake = Lake.scratch(spark)
    _run_replays(
        lambda stream_df: gold.start_refresh_stream(
            lake, stream_df, gold.refresh_balances
        ),
        _prepare_replay(lake, data_dir),
    )
    return lake.gold(balances.BALANCES).read().drop(balances.IS_LATEST)


@job
def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each incoming transaction whose amount is very large or far above the customer's mean."""
    lake = Lake.scratch(spark)
    _run_replays(
        lambda stream_df: monitors.raise_alerts(lake, stream_df),
        _prepare_replay(lake, data_dir),
    )
    return lake.gold(monitors.ALERTS).read()


@job
def stream_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per channel, separating out transactions that arrive more than a week late."""
    lake = Lake.scratch(spark)
    _run_replays(
        lambda stream_df: monitors.total_daily_risk(lake, stream_df),
        _prepare_replay(lake, data_dir),
    )
    return lake.gold(monitors.DAILY_RISK).read()


@job
def stream_transaction_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's transactions into bursts, merging two when a late row fills the gap."""
    lake = Lake.scratch(spark)
    _run_replays(
        lambda stream_df: monitors.detect_bursts(lake, stream_df),
        _prepare_replay(lake, data_dir),
    )
    return lake.gold(monitors.BURSTS).read().drop("slot")


@job
def stream_review_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction and fraud review streams, regardless of which side arrives first."""
    lake = Lake.scratch(spark)
    _run_replays(
        lambda transactions_df, reviews_df: reviews.match_reviews(
            lake, transactions_df, reviews_df
        ),
        _prepare_replay(lake, data_dir),
        _prepare_replay(lake, data_dir, REVIEWS_FEED, by="data_analise"),
    )
    return lake.gold(reviews.MATCHES_TABLE).read()


@job
def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a fraud model and customer profiles from the first year, then score later rows as they arrive."""
    lake = Lake.scratch(spark)
    raw_df = read_feed(spark, data_dir, TRANSACTIONS)
    is_training = F.col("data_lote") <= SCORING_CUTOFF
    training_df = materialize(
        silver.get_trusted_transactions(raw_df.where(is_training)).select(
            "id_transacao", *fraud.INPUT_COLUMNS
        )
    )
    fraud.train_for_streaming(
        lake,
        training_df,
        read_feed(spark, data_dir, REVIEWS_FEED),
        SCORING_CUTOFF,
        FULL_LOAD_BATCH,
    )
    scoring_replay = Replay.prepare(
        raw_df.where(~is_training), lake.path("landing", TRANSACTIONS), SCORING_CUTOFFS
    )
    _run_replays(
        lambda stream_df: scoring.score_transactions(
            lake, stream_df, FULL_LOAD_BATCH.id
        ),
        scoring_replay,
    )
    return lake.gold(scoring.SCORES_TABLE).read()


def _prepare_replay(
    lake: Lake, data_dir: str, feed: str = TRANSACTIONS, by: str = "data_lote"
) -> Replay:
    return Replay.prepare(
        read_feed(lake.spark, data_dir, feed),
        lake.path("landing", feed),
        BATCH_CUTOFFS,
        by,
    )


def _run_replays(start: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Land one delivery per feed at a time, running the streaming query to completion after each round."""
    for index in range(replays[0].n_deliveries):
        for replay in replays:
            replay.land(index)
        start(
            *(replay.landed.stream(replay.spark) for replay in replays)
        ).awaitTermination()
