"""Laws that hold on any data: parts sum to totals, layout does not change exact results."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tierscope import schemas
from tierscope.plans import reports


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_parts_sum_to_totals(spark, folder):
    total = reports.total_revenue(spark, folder).first().total_revenue
    customers = reports.total_customers(spark, folder).first().total_customers
    states = sum(r.value for r in reports.revenue_by_state(spark, folder).collect())
    tiers = sum(r.value for r in reports.revenue_by_tier(spark, folder).collect())
    regions = sum(r.value for r in reports.macro_region_share(spark, folder).collect())
    assert states == pytest.approx(total, rel=1e-12)
    assert tiers == pytest.approx(total, rel=1e-12)
    assert regions == pytest.approx(total, rel=1e-12)
    assert sum(r["count"] for r in reports.loyalty_split(spark, folder).collect()) == customers
    assert sum(r["count"] for r in reports.loyalty_split_by_orders(spark, folder).collect()) == customers
    feats = reports.customer_features(spark, folder).collect()
    known_rows = reports.drop_incomplete(spark, folder).where("customer_unique_id IS NOT NULL").count()
    assert sum(r.total_transaction_customer for r in feats) == known_rows
    stages = reports.build_stage_counts(spark, folder).first()
    assert stages.joined_rows >= stages.distinct_rows >= stages.base_rows >= stages.unknown_person_rows
    assert stages.joined_rows == stages.base_rows + reports.cleaning_rejects(spark, folder).count()


def test_layout_does_not_change_exact_results(spark, folder):
    before = sorted(tuple(r) for r in reports.kmeans_fit_exact(spark, folder).collect())
    states_before = sorted((r.customer_state or "", r.value) for r in reports.revenue_by_state(spark, folder).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(tuple(r) for r in reports.kmeans_fit_exact(spark, folder).collect())
        states_after = sorted((r.customer_state or "", r.value)
                              for r in reports.revenue_by_state(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert [r[:6] for r in after] == [r[:6] for r in before]
    assert [r[6] for r in after] == pytest.approx([r[6] for r in before], rel=1e-9)
    assert states_after == states_before


def test_empty_input_gives_zeros_and_no_groups(spark, scratch):
    for name, schema in schemas.EXTRACTS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    row = reports.kpi_summary(spark, scratch).first()
    assert (row.total_revenue, row.total_customers, row.total_orders) == (0.0, 0, 0)
    assert row.revenue_by_tier == [] and row.loyalty_split == []
    assert reports.revenue_by_state(spark, scratch).count() == 0
    assert reports.kmeans_fit_exact(spark, scratch).count() == 0
    assert reports.elbow_curve(spark, scratch).count() == 0


def test_top_states_break_ties_by_state(spark, scratch):
    # Made-up accounts: six states, the last three with equal revenue.
    states = ["AA", "BB", "CC", "EE", "DD", "FF"]
    values = ["60.00", "50.00", "40.00", "10.00", "10.00", "10.00"]
    shoppers = [(f"c{i}", f"u{i}", 1000 + i, "Town", s) for i, s in enumerate(states)]
    when = dt.datetime(2022, 5, 1, 10, 0, 0)
    purchases = [(f"o{i}", f"c{i}", "delivered", when, None, None, None, when) for i in range(len(states))]
    payments = [(f"o{i}", 1, "voucher", 1, Decimal(v), when) for i, v in enumerate(values)]
    for name, rows in (("shoppers", shoppers), ("purchases", purchases), ("payments", payments)):
        spark.createDataFrame(rows, schemas.EXTRACTS[name]).write.parquet(f"{scratch}/{name}.parquet")
    top = [(r["rank"], r.customer_state) for r in reports.top_states(spark, scratch).orderBy("rank").collect()]
    assert top == [(1, "AA"), (2, "BB"), (3, "CC"), (4, "DD"), (5, "EE")]


def test_expand_copies_splits_large_groups(spark):
    from tierscope.operators.prepare import expand_copies

    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "k STRING, copies BIGINT")
    out = expand_copies(df, chunk=3)
    counts = {r.k: r.n for r in out.groupBy("k").count().withColumnRenamed("count", "n").collect()}
    assert counts == {"a": 10, "b": 1, "d": 7}
    assert out.columns == ["k"]
