"""Check that SQL reports on the published tables return the same rows as their corresponding jobs."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.layers import catalog, fact
from tallyhouse.plans import sql
from tallyhouse.plans.common import FULL_LOAD_BATCH, create_silver_lake
from tests.support import assert_same_rows, database, settings

JOB_BY_REPORT = {
    "moving_averages": "moving_average_3_months",
    "anomalies": "anomalies_above_3x_mean",
    "time_gaps": "minutes_since_previous",
    "segment_ranking": "customer_rank_in_segment",
    "inactivity": "inactive_customers",
    "running_balances": "running_account_balance",
    "monthly_risk": "monthly_risk_summary",
}


@pytest.fixture(scope="module")
def reports(spark, rough_dir):
    lake = create_silver_lake(spark, rough_dir)
    fact.build(lake, FULL_LOAD_BATCH)
    catalog.publish(lake, "rough")
    return catalog.store_reports(lake, "rough", FULL_LOAD_BATCH)


@pytest.mark.parametrize("name", catalog.STANDARD_REPORTS)
def test_report_matches_reference_sql(reports, rough_dir, name):
    expected = database(rough_dir).sql(sql.load_job_sql(JOB_BY_REPORT[name]))
    assert reports[name].columns == expected.columns
    assert_same_rows(reports[name], expected.fetchall())


@pytest.mark.parametrize("name", catalog.SLICE_KEYS)
def test_rows_with_skewed_key_and_timestamp_are_spread_across_partitions(
    spark, lake, name
):
    key_expr = "string(if(id % 3 = 0, 0, id % 999))"
    skewed_df = spark.range(30_000).selectExpr(
        f"{key_expr} id_cliente", f"{key_expr} id_conta", "string(id) id_transacao"
    )
    constant_exprs = (
        "TIMESTAMP_NTZ '2024-05-01' data_transacao",
        "'DEBITO' tipo_transacao",
        "1.00 valor_transacao",
    )
    lake.gold(fact.FACT).overwrite(skewed_df.selectExpr("*", *constant_exprs), "b1")
    lake.silver("clientes").overwrite(skewed_df.limit(0), "b1")
    with catalog.temporary_database(spark) as db_name:
        catalog.publish(lake, db_name)
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            report_df = catalog.run_report(
                spark, db_name, name, FULL_LOAD_BATCH
            ).withColumn("task", F.spark_partition_id())
            partition_sizes = (
                report_df.toArrow()["task"].value_counts().field("counts").to_pylist()
            )
    assert sum(partition_sizes) > 29_000 and max(partition_sizes) < 7_500
    assert (
        not spark.catalog.databaseExists(db_name)
        and lake.gold(fact.FACT).read().count() == 30_000
    )
