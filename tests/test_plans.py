"""Check that physical plans include the optimisations the library relies on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import velocity
from tallyhouse.layers import fact, medallion
from tallyhouse.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    prefilter_by_key_hash,
    lookup,
)
from tallyhouse.plans import common, reports
from tests.support import NO_BROADCAST, batch, executed_plan, settings, to_sorted_tuples


def test_deduplication_prunes_columns_and_limits_groups_before_shuffle(
    spark, small_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(reports.customer_amount_stats(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(id_transacao.*\n.*WindowGroupLimit .*Partial", plan
    )
    scanned_columns = re.findall(
        r"(\w+):", plan.partition("ReadSchema: struct<")[2].partition(">")[0]
    )
    assert scanned_columns == [
        "seq",
        "id_transacao",
        "id_cliente",
        "data_transacao",
        "valor_transacao",
        "data_lote",
    ]


def test_lookup_against_own_aggregate_uses_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, {**NO_BROADCAST, **small_partition_conf}):
        assert "skew=true" in executed_plan(
            lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_fraud_features_avoid_shuffle_joins(spark, small_dir):
    transactions_df = common.materialize_trusted_transactions(
        spark, small_dir, "id_transacao", *common.SPENDING_COLUMNS
    )
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(velocity.compute_customer_fraud_features(transactions_df))
    assert "Window" in plan and not re.search("SortMergeJoin|ShuffledHashJoin", plan)


def test_prefilter_with_small_batch_does_not_shuffle_target_table(spark):
    target_df = spark.range(3_000_000).selectExpr("string(id) AS key")
    incoming_df = spark.range(2_999_998, 3_000_002).selectExpr("string(id) AS key")
    assert "Exchange hashpartitioning" not in executed_plan(
        prefilter_by_key_hash(target_df, incoming_df, ["key"])
    )
    assert to_sorted_tuples(prefilter_by_key_hash(target_df, incoming_df, ["key"])) == [
        ("2999998",),
        ("2999999",),
    ]
    with pytest.raises(TypeError):
        prefilter_by_key_hash(
            target_df, incoming_df.select(F.col("key").cast("long")), ["key"]
        )


def test_fact_date_filters_use_predicate_pushdown_and_partition_pruning(
    spark, lake, small_dir
):
    medallion.load_silver(
        lake,
        {
            feed: common.read_valid_rows(spark, small_dir, feed)
            for feed in medallion.FEEDS
        },
        batch(1),
    )
    day_filtered_df = fact.build(lake, batch(1)).where(f"{fact.DAY} >= '2024-12-01'")
    assert f"GreaterThanOrEqual({fact.DAY},2024-12-01)" in executed_plan(
        day_filtered_df
    )
    month_filtered_df = lake.gold(fact.FACT).read().where("ano_mes = 202412")
    assert re.search(
        r"PartitionFilters: \[[^]]*= 202412", executed_plan(month_filtered_df)
    )


def test_broadcast_if_small_respects_row_threshold(spark):
    df = spark.range(10)
    with settings(spark, NO_BROADCAST):
        for n_rows, is_broadcast in (
            (MAX_BROADCAST_ROWS, True),
            (MAX_BROADCAST_ROWS + 1, False),
        ):
            assert (
                "Broadcast"
                in executed_plan(lookup(df, broadcast_if_small(df, n_rows), ["id"]))
            ) == is_broadcast
