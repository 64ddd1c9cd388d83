"""Deliveries folded into a stored build, comparisons of builds, and all extracts as streams."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata

import pytest
from pyspark.sql import functions as F
from tierscope.plans import reports
from tierscope.schemas import EXTRACTS
from tierscope.sources.extracts import Extracts
from tierscope.sources.store import open_table, table_versions, write_table
from tierscope.streaming import live
from tierscope.streaming.payments import first_arrivals

from .frames import same_rows

SPLIT = dt.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def deliveries(ex: Extracts) -> list[Extracts]:
    """Orders of the last month before the split come late, so some payments precede them."""
    first_orders = F.col("order_purchase_ts") < SPLIT - dt.timedelta(days=31)
    first_payments = F.col("loaded_ts") < SPLIT
    return [Extracts(ex.shoppers, ex.purchases.where(o), ex.payments.where(p))
            for o, p in ((first_orders, first_payments), (~first_orders, ~first_payments))]


def test_ten_writes_leave_the_kept_versions(spark, scratch):
    path = os.path.join(scratch, "table")
    for i in range(10):
        write_table(spark.range(i + 1), path, keep=2)
    assert len(table_versions(spark, path)) == len(os.listdir(path)) == 2
    assert open_table(spark, path).count() == 10
    assert open_table(spark, path, earlier=1).count() == 9
    with pytest.raises(FileNotFoundError):
        open_table(spark, path, earlier=2)


@pytest.mark.parametrize("leader", ["payments", "shoppers"])
def test_streams_in_any_order_give_the_base_rows(spark, hand_dir, scratch, leader):
    """One extract runs ahead; the others come after a stop.  The first rows are delivered twice."""
    def run() -> list:
        streams = [live.read_stream(spark, f"{scratch}/{s}", s) for s in ("shoppers", "purchases", "payments")]
        for query in live.start_live_facts(*streams, f"{scratch}/out", f"{scratch}/progress", {"availableNow": True}):
            query.awaitTermination()
        return live.read_live_facts(spark, f"{scratch}/out").collect()

    for source in EXTRACTS:
        rows = spark.read.schema(EXTRACTS[source]).parquet(f"{hand_dir}/{source}.parquet").coalesce(1)
        rows = rows if source == leader else rows.limit(2)
        rows.write.option("maxRecordsPerFile", 5).parquet(f"{scratch}/{source}")
    early = run()
    for source in set(EXTRACTS) - {leader}:
        spark.read.parquet(f"{hand_dir}/{source}.parquet").coalesce(1).write.mode("append").parquet(f"{scratch}/{source}")
    rows = run()
    assert len(early) < len(rows)
    ok, why = same_rows(rows, reports.drop_incomplete(spark, hand_dir).collect())
    assert ok, why


def test_stream_state_holds_keys_and_hashes_not_whole_rows(spark, hand_dir, scratch):
    streams = [live.read_stream(spark, f"{hand_dir}/{s}.parquet", s) for s in ("shoppers", "purchases", "payments")]
    paid, accounts = live.start_live_facts(*streams, f"{scratch}/out", f"{scratch}/progress", {"availableNow": True})
    for query in (paid, accounts):
        query.awaitTermination()
    assert not accounts.lastProgress.stateOperators
    state = spark.read.format("statestore").load(f"{scratch}/progress/{live.PAID_ORDERS}", operatorId=2)
    assert set(state.select("key.*").columns) == {"order_id", "payment_seq", "row_hash"}


def test_only_whole_repeats_count_as_arrived_before(spark):
    rows = [("a", 1, None), ("a", None, 1), ("a", 1, None), ("a", 1, 1), ("b", None, None), ("b", None, None)]
    once = first_arrivals(spark.createDataFrame(rows, "id STRING, x INT, y INT"), "id").collect()
    assert {tuple(r) for r in once} == set(rows) and len(once) == len(set(rows))
