"""Every report with expected-result SQL matches DuckDB on the given tables.

The SQL (tierscope.plans.report_sql) follows the definitions literally,
while the Spark plans remove repeats before joining, aggregate per person
before labelling, and so on; agreement checks those rewrites.  The ``odd``
table set carries nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tierscope.plans import report_sql, reports

from .conftest import duck_over
from .frames import same_rows

PLAIN = [
    "join_customers", "join_payments", "dedupe_rows", "drop_incomplete", "customer_features",
    "customer_txn_count", "customer_payment_total", "customer_order_count", "feature_projection",
    "person_accounts", "total_revenue", "total_customers", "total_orders", "revenue_by_state",
    "top_states", "loyalty_split", "loyalty_split_by_orders", "region_sales_density",
    "unmapped_state_revenue", "macro_region_share", "build_stage_counts", "cleaning_rejects",
    "orphan_payments", "unpaid_orders", "unknown_customer_orders", "stringify_columns",
    "cohort_retention", "revenue_by_city",
]
SEGMENTED = [
    "kmeans_fit_exact", "elbow_curve", "kmeans_assign", "revenue_by_tier", "tier_impact",
    "tier_loyalty_share", "tier_profile", "cluster_sample", "localize_labels", "insight_figures",
    "first_time_buyer_followup", "tier1_order_problems",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duck_over(folder)


@pytest.mark.parametrize("name", PLAIN + SEGMENTED)
def test_matches_expected_sql(spark, tables, name):
    folder, con = tables
    actual = getattr(reports, name)(spark, folder).collect()
    expected = con.execute(getattr(report_sql, name.upper())).fetchall()
    ok, why = same_rows(actual, expected)
    assert ok, f"{name}: {why}"


def test_base_rows_keep_declared_types(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    types = {f.name: f.dataType.simpleString() for f in reports.drop_incomplete(spark, folder).schema.fields}
    assert types["payment_value"] == "decimal(18,2)"
    assert types["order_purchase_ts"] == "timestamp_ntz"
    assert types["customer_zip_code_prefix"] == "int"
    feats = reports.customer_features(spark, folder).schema
    assert feats["total_transaction_customer"].dataType.simpleString() == "bigint"
    assert feats["total_payment_customer"].dataType.simpleString() == "decimal(28,2)"
