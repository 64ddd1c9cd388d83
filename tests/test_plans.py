"""Physical plans: filters reach the scans, pruned reads, no Python in the batch reports."""

from __future__ import annotations

import os
import re

import pytest

from pyspark.sql import functions as F

from tierscope.functions.ids import pack_ids, unpack_ids
from tierscope.operators.features import with_features
from tierscope.operators.prepare import counted_joined_rows
from tierscope.plans import reports
from tierscope.plans.merge import merged_rows, new_rows
from tierscope.sources.extracts import load_extracts
from tierscope.sources.store import open_table, write_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def scan_lines(text: str, table: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]


def test_filters_reach_the_scans_and_payment_join_is_inner(spark, folder):
    text = plan_text(reports.drop_incomplete(spark, folder))
    payments = " ".join(scan_lines(text, "payments"))
    assert "IsNotNull(payment_value)" in payments and "IsNotNull(order_id)" in payments
    assert "IsNotNull(customer_id)" in " ".join(scan_lines(text, "purchases"))
    joins = re.findall(r"Join \[(\w+)#\d+\], \[\w+#\d+\], (\w+)", text)
    assert ("order_id", "Inner") in joins
    assert ("customer_id", "LeftOuter") in joins


def test_aggregate_reports_read_only_needed_columns(spark, folder):
    text = plan_text(reports.revenue_by_state(spark, folder))
    purchases = " ".join(scan_lines(text, "purchases"))
    payments = " ".join(scan_lines(text, "payments"))
    assert "order_purchase_ts" not in purchases and "order_status" not in purchases
    assert "payment_type" not in payments and "loaded_ts" not in payments


@pytest.mark.parametrize("name", ["drop_incomplete", "revenue_by_state", "customer_features", "cleaning_rejects",
                                  "join_payments", "top_states", "macro_region_share", "kpi_summary"])
def test_no_python_evaluation(spark, folder, name):
    text = plan_text(getattr(reports, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, f"{name} runs Python: {node}"


def test_partial_aggregation_before_shuffle(spark, folder):
    text = reports.revenue_by_state(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_sum" in text


def test_estimated_orders_shuffle_less_than_exact_ones(spark, folder):
    estimated, exact = (plan_text(f(spark, folder)) for f in (reports.approx_total_orders, reports.total_orders))
    assert estimated.count("Exchange hashpartitioning") < exact.count("Exchange hashpartitioning")
    assert not scan_lines(estimated, "shoppers")


def test_a_merge_reads_whole_stored_rows_once(spark, folder, scratch):
    base = reports.drop_incomplete(spark, folder)
    stored = open_table(spark, write_table(with_features(base), scratch))
    fresh = spark.createDataFrame(base.limit(3).collect(), base.schema)
    text = plan_text(merged_rows(stored, fresh))
    assert len([line for line in text.splitlines() if "FileScan parquet" in line and "order_status#" in line]) == 1


def test_stored_ids_take_less_room_than_their_text(spark, scratch):
    ids = spark.range(20_000).selectExpr("md5(CAST(id AS STRING)) AS id")
    version = write_table(ids.coalesce(1), scratch)
    assert sum(os.path.getsize(os.path.join(version, f)) for f in os.listdir(version)) < 20_000 * 32 * 0.7


def test_ids_of_any_form_survive_as_bytes(spark):
    # Made-up ids: 32 digits, near misses of that form, and texts of other lengths.
    digits = "0123456789abcdef" * 2
    ids = [digits, digits.upper(), digits + "\n", digits[1:], digits[:16], digits[:15] + "é", "", "o1", "\0" * 17, None]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "order_id STRING, n INT")
    packed = pack_ids(rows)
    assert [r.order_id for r in unpack_ids(packed).orderBy("n").collect()] == ids
    found = [r.order_id for r in packed.orderBy("n").collect()]
    assert len(found[0]) == 16 and len({bytes(b) for b in found if b is not None}) == len(ids) - 1


def test_whole_rows_are_shuffled_with_ids_as_bytes(spark, folder):
    base = reports.drop_incomplete(spark, folder)
    for rows in (base, with_features(base)):
        shuffled = re.findall(r"Exchange hashpartitioning\((?:order_id|customer_unique_id)#\d+, ", plan_text(rows))
        assert shuffled and "unhex(" in plan_text(rows)


def test_counted_rows_read_whole_orders_once(spark, folder):
    ex = load_extracts(spark, folder)
    text = plan_text(counted_joined_rows(ex.purchases, ex.shoppers, ex.payments))
    assert len([line for line in scan_lines(text, "purchases") if "order_status#" in line]) == 1


def test_a_merge_joins_the_delivered_rows_once(spark, folder, scratch):
    base = reports.drop_incomplete(spark, folder)
    stored = open_table(spark, write_table(with_features(base), scratch))
    delivered = spark.createDataFrame(base.limit(20).collect(), base.schema).coalesce(1)
    made = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(number):
        made.add(1)
        return number + 1000

    assert new_rows(stored, delivered.withColumn("payment_seq", counted("payment_seq"))).count() == 20
    assert made.value == 20
