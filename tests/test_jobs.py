"""The batch build, the late-payment merge and the streaming jobs, on the hand tables."""

from __future__ import annotations

import json
import os
import re
import shutil

from pyspark.sql import functions as F

from tierscope.operators import prepare
from tierscope.operators.features import customer_features, with_features
from tierscope.plans import merge, reports
from tierscope.sources.extracts import load_extracts
from tierscope.sources.store import open_table, write_table
from tierscope.streaming import jobs
from tierscope.streaming import payments as payment_stream

from .frames import same_rows


def test_merge_late_payments_equals_full_build_and_is_idempotent(spark, hand_dir, scratch):
    ex = load_extracts(spark, hand_dir)
    cut = F.col("loaded_ts") < F.lit("2022-01-06 00:00:00").cast("timestamp_ntz")
    early = prepare.base_rows(ex.purchases, ex.shoppers, ex.payments.where(cut))
    late = prepare.base_rows(ex.purchases, ex.shoppers, ex.payments.where(~cut))
    path = os.path.join(scratch, "fact")
    write_table(with_features(early, customer_features(early)), path)
    merge.merge_late_payments(spark, path, late)
    full = prepare.base_rows(ex.purchases, ex.shoppers, ex.payments)
    expected = with_features(full, customer_features(full)).collect()
    ok, why = same_rows(open_table(spark, path).collect(), expected)
    assert ok, why
    merge.merge_late_payments(spark, path, late)
    ok, why = same_rows(open_table(spark, path).collect(), expected)
    assert ok, why


def land(spark, hand_dir, folder, parts):
    """Write the hand payments as several files; the last file repeats earlier rows."""
    payments = spark.read.parquet(f"{hand_dir}/payments.parquet").orderBy("loaded_ts", "order_id", "payment_seq")
    rows = payments.collect()
    chunks = [rows[i::parts] for i in range(parts)] + [rows[:3]]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, payments.schema).coalesce(1).write.parquet(f"{folder}/staging-{i}")
    return len(chunks)


def move_file(staging: str, target: str) -> None:
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(staging, part), target)


def run_in_two_starts(spark, hand_dir, scratch, start, read):
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    files = land(spark, hand_dir, scratch, 3)
    ex = load_extracts(spark, hand_dir)
    orders = payment_stream.snapshot_order_accounts(spark, ex, os.path.join(scratch, "orders"))
    table, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def run():
        stream = payment_stream.read_payment_stream(spark, source, max_files_per_trigger=1)
        q = start(payment_stream.stream_base_rows(stream, orders), table, checkpoint,
                  trigger={"availableNow": True})
        q.awaitTermination()

    for i in range(2):
        move_file(f"{scratch}/staging-{i}", os.path.join(source, f"{i:03d}.parquet"))
    run()
    for i in range(2, files):
        move_file(f"{scratch}/staging-{i}", os.path.join(source, f"{i:03d}.parquet"))
    run()
    run()  # nothing new: no change
    return read(spark, table).collect()


def test_stream_fact_append_restarts_exactly_once(spark, hand_dir, scratch):
    got = run_in_two_starts(spark, hand_dir, scratch, jobs.start_fact_append, jobs.read_fact_table)
    ok, why = same_rows(got, reports.drop_incomplete(spark, hand_dir).collect())
    assert ok, why


def test_stream_kpi_totals(spark, hand_dir, scratch):
    got = run_in_two_starts(spark, hand_dir, scratch, jobs.start_kpi_totals, jobs.read_kpi_totals)
    assert [tuple(r) for r in got] == [(6192.0, 5, 7)]


def test_stream_revenue_by_state(spark, hand_dir, scratch):
    got = run_in_two_starts(spark, hand_dir, scratch, jobs.start_revenue_by_state, jobs.read_revenue_by_state)
    ok, why = same_rows(got, reports.revenue_by_state(spark, hand_dir).collect())
    assert ok, why


def test_stream_features_upsert(spark, hand_dir, scratch):
    got = run_in_two_starts(spark, hand_dir, scratch, jobs.start_customer_features_upsert,
                            jobs.read_customer_features)
    ok, why = same_rows(got, reports.customer_features(spark, hand_dir).collect())
    assert ok, why


def test_stream_loyalty_split(spark, hand_dir, scratch):
    got = run_in_two_starts(spark, hand_dir, scratch, jobs.start_loyalty_split, jobs.read_loyalty_split)
    ok, why = same_rows(got, reports.loyalty_split(spark, hand_dir).collect())
    assert ok, why


def test_snapshot_with_the_columns_a_job_needs(spark, hand_dir, scratch):
    ex = load_extracts(spark, hand_dir)
    whole = payment_stream.snapshot_order_accounts(spark, ex, f"{scratch}/whole")
    narrow = payment_stream.snapshot_order_accounts(spark, ex, f"{scratch}/narrow", columns=["customer_unique_id"])
    assert narrow.columns == ["order_id", "customer_unique_id"]
    ok, why = same_rows(narrow.collect(), whole.select(*narrow.columns).collect())
    assert ok, why


def test_bucketed_snapshot_is_not_shuffled(spark, hand_dir, scratch):
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    land(spark, hand_dir, scratch, 1)
    move_file(f"{scratch}/staging-0", os.path.join(source, "000.parquet"))
    ex = load_extracts(spark, hand_dir)
    orders = payment_stream.snapshot_order_accounts(spark, ex, os.path.join(scratch, "orders"), buckets=4,
                                                    table=f"order_accounts_{os.path.basename(scratch)[-6:]}")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stream = payment_stream.read_payment_stream(spark, source)
        query = jobs.start_revenue_by_state(payment_stream.stream_base_rows(stream, orders),
                                            os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"),
                                            trigger={"availableNow": True}, state_partitions=4)
        query.awaitTermination()
        plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Bucketed: true" in plan
    # Only the micro-batch is shuffled on order_id; the snapshot keeps its buckets.
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+, \d+\)", plan)) == 1
    ok, why = same_rows(jobs.read_revenue_by_state(spark, os.path.join(scratch, "out")).collect(),
                        reports.revenue_by_state(spark, hand_dir).collect())
    assert ok, why
