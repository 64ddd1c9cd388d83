"""Corrected fact tables, keyed tables in parts and troubled orders, on small made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tierscope.operators import insights
from tierscope.operators.features import customer_features, with_features
from tierscope.operators.prepare import base_rows
from tierscope.plans.correct import correct_fact_table
from tierscope.schemas import PURCHASES
from tierscope.sources.extracts import load_extracts
from tierscope.sources.parts import part_folders, read_parts, replace_rows
from tierscope.sources.store import KEPT_VERSIONS, open_table, write_table

from .frames import same_rows


def test_replacing_rows_rewrites_only_their_parts(spark, scratch):
    def rows(ids: range, value: str):
        return spark.range(ids.start, ids.stop).select(F.col("id").cast("string").alias("k"), F.lit(value).alias("v"))

    table = f"{scratch}/keyed"
    replace_rows(rows(range(0), "none"), table, "k", 16)
    assert read_parts(spark, table).columns == ["k", "v"] and read_parts(spark, table).count() == 0
    replace_rows(rows(range(0, 500), "old"), table, "k", 16)
    before = part_folders(spark, table)
    replace_rows(rows(range(499, 501), "new"), table, "k", 16)
    after = part_folders(spark, table)
    assert len(after) == 16 and 1 <= sum(before[p] != after[p] for p in after) <= 2
    for _ in range(2 * KEPT_VERSIONS):  # again, which changes nothing
        replace_rows(rows(range(499, 501), "new"), table, "k", 16)
    got = {r.k: r.v for r in read_parts(spark, table).collect()}
    assert got == {str(i): "new" if i >= 499 else "old" for i in range(501)} and read_parts(spark, table).count() == 501
    assert sum(name.startswith("parts-") for name in os.listdir(table)) <= KEPT_VERSIONS + 1


def test_an_update_writes_one_file_for_each_part_without_adaptive_execution(spark, scratch):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in the batches of a stream
    try:
        for start in (0, 200):
            rows = spark.range(start, start + 400, 1, 4).select(F.col("id").cast("string").alias("k"), F.lit(start).alias("v"))
            replace_rows(rows, f"{scratch}/keyed", "k", 8)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    table = read_parts(spark, f"{scratch}/keyed")
    assert {int(r.k): r.v for r in table.collect()} == {i: 0 if i < 200 else 200 for i in range(600)}
    assert len(table.inputFiles()) == 8


def test_corrections_are_recorded_and_applied(spark, hand_dir, scratch):
    ex = load_extracts(spark, hand_dir)
    old = base_rows(ex.purchases, ex.shoppers, ex.payments.where("order_id <> 'o1'"))
    write_table(with_features(old, customer_features(old)), f"{scratch}/facts")
    moved = ex.shoppers.withColumn("customer_state", F.when(F.col("customer_id") != "c3", F.col("customer_state")))
    dearer = ex.payments.where("order_id <> 'o6' and order_id <> 'o10'").withColumn("payment_value", F.when(
        F.col("order_id") == "o2", F.lit(61)).otherwise(F.col("payment_value")).cast("decimal(18,2)"))
    new = base_rows(ex.purchases, moved, dearer)
    correct_fact_table(spark, f"{scratch}/facts", new, f"{scratch}/changes")
    changes = {(r.order_id, r.payment_seq): r for r in open_table(spark, f"{scratch}/changes").collect()}
    assert changes["o1", 1].change == "inserted" and changes["o1", 1].old_value is None
    assert changes["o10", 1].change == "deleted" and changes["o10", 1].new_value is None
    assert (changes["o2", 1].change, int(changes["o2", 1].old_value), int(changes["o2", 1].new_value)) == ("updated", 60, 61)
    assert (changes["o3", 2].old_state, changes["o3", 2].new_state) == ("SP", None)
    fresh = with_features(new, customer_features(new))
    ok, why = same_rows(open_table(spark, f"{scratch}/facts").select(*fresh.columns).collect(), fresh.collect())
    assert ok, why
    correct_fact_table(spark, f"{scratch}/facts", new, f"{scratch}/changes")
    assert open_table(spark, f"{scratch}/changes").count() == 0


def test_order_problems(spark):
    day = "TIMESTAMP_NTZ'2024-{} 23:00:00'".format
    rows = [("on time", "a", "delivered", day("03-10"), day("03-10")), ("late", "a", "delivered", day("03-11"), day("03-10")),
            ("missing", "a", "shipped", "NULL", day("03-10")), ("not due", "a", "shipped", "NULL", day("12-30")),
            ("unconfirmed", "a", "delivered", "NULL", day("03-10")), ("given up", "a", "canceled", "NULL", day("03-10")),
            ("no account", "x", "canceled", "NULL", day("03-10"))]
    values = ",".join(f"('{i}','{c}','{s}',{day('03-01')},NULL,NULL,{got},{due})" for i, c, s, got, due in [*rows, rows[1]])
    orders = spark.sql(f"SELECT * FROM VALUES {values}").toDF(*PURCHASES.fieldNames())
    unpaid = spark.createDataFrame([("missing",), ("given up",)], "order_id STRING")
    found = insights.order_problems(orders, unpaid, "2024-12-30")
    shoppers = spark.createDataFrame([("a", "p"), ("a", "p"), ("b", "q")], "customer_id STRING, customer_unique_id STRING")
    persons = spark.createDataFrame([("p", "Tier 1"), ("q", "Tier 2"), (None, None)], "customer_unique_id STRING, name STRING")
    got = insights.tier_order_problems(found, shoppers, persons).collect()
    assert sorted((r.order_id, r.problem) for r in got) == [
        ("given up", "canceled"), ("late", "late"), ("missing", "late"), ("missing", "unpaid")]
