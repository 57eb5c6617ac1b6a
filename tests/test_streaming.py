"""Test that streaming results match batch results, even if a micro-batch fails after writing some of its tables."""

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.layers import balances, features
from tallyhouse.models import fraud
from tallyhouse.plans import common, sql
from tallyhouse.plans.histories import NAME_SEGMENT_DIMENSION
from tallyhouse.policy import CUSTOMER_RULES, TRANSACTION_RULES
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.landing import Replay
from tallyhouse.streaming import gold, ingest, monitors, reviews, scoring, versions
from tests.support import assert_same_rows, batch, database

CUTOFF_DATES = [date(2024, 3, 11)]


@pytest.fixture
def replay(spark, lake, rough_dir):
    def prepare(feed: str = "transacoes", date_column: str = "data_lote") -> Replay:
        return Replay.prepare(
            read_feed(spark, rough_dir, feed),
            lake.path("landing", feed),
            CUTOFF_DATES,
            date_column,
        )

    return prepare


@pytest.fixture
def expected(rough_dir):
    return lambda job: database(rough_dir).sql(sql.load_job_sql(job)).fetchall()


@pytest.fixture
def play_with_crash(spark, crash_once):
    """Replay two batches per feed in the given order. The second micro-batch fails once when writing ``table``."""

    def run_replay(start_query, table, *feeds: tuple[Replay, tuple[int, int]]) -> None:
        def process_available() -> None:
            start_query(
                *(replay.landed.stream(spark) for replay, _ in feeds)
            ).awaitTermination()

        for replay, (first_batch, _) in feeds:
            replay.land(first_batch)
        process_available()
        for replay, (_, second_batch) in feeds:
            replay.land(second_batch)
        crash_once(table)
        with pytest.raises(StreamingQueryException, match="Lost the connection"):
            process_available()
        process_available()
        process_available()
        assert len(table.batches()) == 2

    return run_replay


def test_gold_tables_handle_out_of_order_batches(
    lake, replay, play_with_crash, expected
):
    def start_query(stream_df):
        return gold.start_refresh_stream(
            lake, stream_df, gold.refresh_features, gold.refresh_balances
        )

    play_with_crash(start_query, lake.gold(balances.BALANCES), (replay(), (1, 0)))
    assert_same_rows(
        lake.gold(balances.BALANCES).read().drop(balances.IS_LATEST),
        expected("stream_account_balances"),
    )
    features_df = lake.gold(features.FEATURES).read().drop(features.PROCESSED_AT)
    assert_same_rows(features_df, expected("stream_customer_features"))


@pytest.mark.parametrize(
    "monitor, name, job",
    [
        (monitors.raise_alerts, monitors.ALERTS, "stream_anomaly_alerts"),
        (monitors.total_daily_risk, monitors.DAILY_RISK, "stream_daily_risk"),
        (monitors.detect_bursts, monitors.BURSTS, "stream_transaction_bursts"),
    ],
)
def test_monitors_count_each_transaction_once(
    lake, replay, play_with_crash, expected, monitor, name, job
):
    play_with_crash(lambda df: monitor(lake, df), lake.gold(name), (replay(), (0, 1)))
    assert_same_rows(lake.gold(name).read().drop("slot"), expected(job))


def test_daily_risk_routes_late_rows_to_separate_table(
    lake, rough_dir, replay, play_with_crash
):
    play_with_crash(
        lambda df: monitors.total_daily_risk(lake, df),
        lake.gold(monitors.LATE),
        (replay(), (0, 1)),
    )
    late_rows_sql = "SELECT id_transacao, seq FROM first_seen WHERE data_lote - day > 7"
    expected = (
        database(rough_dir).sql(sql.with_shared_definitions(late_rows_sql)).fetchall()
    )
    assert expected
    assert_same_rows(
        lake.gold(monitors.LATE).read().select("id_transacao", "seq"), expected
    )


def test_each_valid_row_is_scored_once(spark, lake, rough_dir, replay, play_with_crash):
    transactions_df = common.read_trusted_transactions(spark, rough_dir)
    reviews_df = common.read_fraud_reviews(spark, rough_dir)
    fraud.train_for_streaming(
        lake,
        transactions_df.select("id_transacao", *fraud.INPUT_COLUMNS),
        reviews_df,
        date(2025, 1, 1),
        batch(1),
    )
    scores_table = lake.gold(scoring.SCORES_TABLE)
    play_with_crash(
        lambda df: scoring.score_transactions(lake, df, "b1"),
        scores_table,
        (replay(), (0, 1)),
    )
    valid_rows_sql = sql.with_shared_definitions(
        "SELECT DISTINCT seq FROM judged WHERE is_valid"
    )
    assert_same_rows(
        scores_table.read().where("fraud_score >= 0").select("seq"),
        database(rough_dir).sql(valid_rows_sql).fetchall(),
    )


def test_stream_fails_on_checkpoint_query_id_mismatch(spark, lake, replay):
    query_id_path = Path(lake.path("state", "stream_ids"), "bronze-rows")
    query_id_path.parent.mkdir(parents=True)
    query_id_path.write_text(str(uuid.uuid4()))
    feed_replay = replay()
    feed_replay.land(0)
    with pytest.raises(StreamingQueryException, match="was reset"):
        ingest.stream_to_bronze(
            lake, "rows", feed_replay.landed.stream(spark)
        ).awaitTermination()
    assert not lake.bronze("rows").exists()

    query = ingest.stream_to_bronze(lake, "others", feed_replay.landed.stream(spark))
    query.awaitTermination()
    assert query_id_path.with_name("bronze-others").read_text() == query.id


def test_quality_split_preserves_all_source_rows(
    spark, lake, rough_dir, replay, play_with_crash
):
    def start_query(stream_df):
        return ingest.split_by_quality(lake, "rows", stream_df, TRANSACTION_RULES)

    play_with_crash(start_query, lake.quarantine("rows"), (replay(), (0, 1)))
    valid_df = lake.table("valid", "rows").read()
    stored_df = valid_df.union(lake.quarantine("rows").read().select(valid_df.columns))
    assert_same_rows(stored_df, read_feed(spark, rough_dir, "transacoes"))


def test_scd2_stream_creates_no_duplicate_versions(
    lake, replay, play_with_crash, expected
):
    def start_query(changes_df):
        return versions.start_scd2_stream(
            lake, "clientes", changes_df, NAME_SEGMENT_DIMENSION, CUSTOMER_RULES
        )

    play_with_crash(start_query, lake.silver("clientes"), (replay("clientes"), (0, 1)))
    assert_same_rows(lake.silver("clientes").read(), expected("stream_scd2_customers"))


def test_reviews_match_late_arriving_transactions(
    lake, replay, play_with_crash, expected
):
    def start_query(transactions_df, reviews_df):
        return reviews.match_reviews(lake, transactions_df, reviews_df)

    matches_table = lake.gold(reviews.MATCHES_TABLE)
    play_with_crash(
        start_query,
        matches_table,
        (replay(), (0, 1)),
        (replay("analises_fraude", date_column="data_analise"), (1, 0)),
    )
    assert_same_rows(matches_table.read(), expected("stream_review_matching"))
