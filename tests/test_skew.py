"""One order with a third of all payments, one person with a third of all rows.

Broadcasts are switched off and the skew thresholds lowered, so the joins run
as shuffled joins and adaptive execution must split the hot partitions; the
results must still equal the expected-result SQL.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierscope.plans import report_sql, reports

from .conftest import duck_over
from .frames import same_rows

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    # Made-up tables generated from row numbers.
    folder = str(tmp_path_factory.mktemp("skewed"))
    ts = F.lit("2022-03-01 10:00:00").cast("timestamp_ntz")
    accounts = spark.range(2000).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_id"),
        F.concat(F.lit("u"), (F.col("id") % 1500).cast("string")).alias("customer_unique_id"),
        (F.col("id") % 90000).cast("int").alias("customer_zip_code_prefix"),
        F.lit("Town").alias("customer_city"),
        F.concat(F.lit("S"), (F.col("id") % 7).cast("string")).alias("customer_state"))
    # Account c0 (person u0) places a third of all orders.
    orders = spark.range(6000).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("c0"))
         .otherwise(F.concat(F.lit("c"), (F.col("id") % 2000).cast("string"))).alias("customer_id"),
        F.lit("delivered").alias("order_status"), ts.alias("order_purchase_ts"), ts.alias("order_approved_ts"),
        F.lit(None).cast("timestamp_ntz").alias("order_delivered_carrier_ts"),
        F.lit(None).cast("timestamp_ntz").alias("order_delivered_customer_ts"), ts.alias("order_estimated_delivery_ts"))
    # Order o1 carries a third of all payment rows.
    payments = spark.range(30000).select(
        F.when(F.col("id") < 10000, F.lit("o1"))
         .otherwise(F.concat(F.lit("o"), (F.col("id") % 6000).cast("string"))).alias("order_id"),
        (F.col("id") + 1).cast("int").alias("payment_seq"), F.lit("voucher").alias("payment_type"),
        F.lit(1).alias("payment_installments"),
        ((F.col("id") % 500) + F.lit(0.25)).cast("decimal(18,2)").alias("payment_value"), ts.alias("loaded_ts"))
    for name, df in (("shoppers", accounts), ("purchases", orders), ("payments", payments)):
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def skew_settings(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["drop_incomplete", "customer_txn_count", "revenue_by_state", "customer_features",
                                  "join_payments", "cleaning_rejects"])
def test_skewed_keys_give_exact_results(spark, skewed_dir, skew_settings, name):
    actual = getattr(reports, name)(spark, skewed_dir).collect()
    expected = duck_over(skewed_dir).execute(getattr(report_sql, name.upper())).fetchall()
    ok, why = same_rows(actual, expected)
    assert ok, f"{name}: {why}"


def test_hot_order_and_hot_person_joins_are_split(spark, skewed_dir, skew_settings):
    text = final_plan(reports.drop_incomplete(spark, skewed_dir))
    assert "SortMergeJoin" in text and "skew=true" in text
    text = final_plan(reports.customer_txn_count(spark, skewed_dir))
    assert "skew=true" in text
