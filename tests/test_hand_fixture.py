"""Known answers on the small hand-built marketplace (see conftest.hand_tables)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tierscope.plans import reports


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_stage_counts(spark, hand_dir):
    row = reports.build_stage_counts(spark, hand_dir).first()
    # o1 meets its repeated account row twice, o4's payment arrives twice, o3 is split.
    assert row.joined_rows == 13
    assert row.distinct_rows == 11
    assert row.base_rows == 8
    assert row.unknown_person_rows == 1
    assert row.persons == 5


def test_joined_and_distinct_rows(spark, hand_dir):
    assert reports.join_payments(spark, hand_dir).count() == 13
    assert reports.dedupe_rows(spark, hand_dir).count() == 11
    base = reports.drop_incomplete(spark, hand_dir)
    assert sorted((r.order_id, r.payment_seq) for r in base.collect()) == sorted(
        [("o1", 1), ("o2", 1), ("o3", 1), ("o3", 2), ("o4", 1), ("o5", 1), ("o7", 1), ("o10", 1)])


def test_features(spark, hand_dir):
    feats = {r.customer_unique_id: (r.total_transaction_customer, r.total_payment_customer)
             for r in reports.customer_features(spark, hand_dir).collect()}
    assert feats == {"u1": (2, Decimal("100.00")), "u2": (2, Decimal("50.00")), "u3": (1, Decimal("1000.00")),
                     "u4": (1, Decimal("5000.00")), "u6": (1, Decimal("30.00"))}
    orders = as_dict(reports.customer_order_count(spark, hand_dir), "customer_unique_id", "total_orders_customer")
    assert orders == {"u1": 2, "u2": 1, "u3": 1, "u4": 1, "u6": 1}


def test_per_row_features_leave_unknown_person_null(spark, hand_dir):
    rows = {(r.order_id, r.payment_seq): r.total_transaction_customer
            for r in reports.customer_txn_count(spark, hand_dir).collect()}
    assert rows[("o10", 1)] is None
    assert rows[("o3", 2)] == 2


def test_totals(spark, hand_dir):
    assert reports.total_revenue(spark, hand_dir).first().total_revenue == 6192.0
    assert reports.total_customers(spark, hand_dir).first().total_customers == 5
    assert reports.total_orders(spark, hand_dir).first().total_orders == 7


def test_loyalty(spark, hand_dir):
    assert as_dict(reports.loyalty_split(spark, hand_dir), "status", "count") == {"One-time": 3, "Recurring": 2}
    assert as_dict(reports.loyalty_split_by_orders(spark, hand_dir), "status", "count") == {
        "One-time": 4, "Recurring": 1}


def test_revenue_by_state_and_top(spark, hand_dir):
    assert as_dict(reports.revenue_by_state(spark, hand_dir), "customer_state", "value") == {
        "RS": 5000.0, "MG": 1000.0, "SP": 90.0, "RJ": 60.0, None: 42.0}
    top = [(r["rank"], r.customer_state) for r in reports.top_states(spark, hand_dir).orderBy("rank").collect()]
    assert top == [(1, "RS"), (2, "MG"), (3, "SP"), (4, "RJ"), (5, None)]


def test_exact_segments(spark, hand_dir):
    seg = {r.cluster: r for r in reports.kmeans_fit_exact(spark, hand_dir).collect()}
    assert (seg[0].centroid_count, seg[0].centroid_spend) == pytest.approx((1.8, 66.0))
    assert (seg[1].centroid_count, seg[1].centroid_spend) == (1.0, 1000.0)
    assert (seg[2].centroid_count, seg[2].centroid_spend) == (1.0, 5000.0)
    assert [seg[c].name for c in range(3)] == ["Tier 3", "Tier 2", "Tier 1"]
    assert sum(r.inertia for r in seg.values()) == pytest.approx(4120.8)
    assert [seg[c].persons for c in range(3)] == [3, 1, 1]
    assert [seg[c].weight for c in range(3)] == [5, 1, 1]


def test_revenue_by_tier_and_impact(spark, hand_dir):
    tiers = as_dict(reports.revenue_by_tier(spark, hand_dir), "name", "value")
    assert tiers == {"Tier 3": 180.0, "Tier 2": 1000.0, "Tier 1": 5000.0, None: 12.0}
    impact = {r.name: r for r in reports.tier_impact(spark, hand_dir).collect()}
    assert impact[None].customers == 0 and impact[None].customer_share == 0.0
    assert sum(r.customer_share for r in impact.values()) == pytest.approx(1.0)
    assert sum(r.revenue_share for r in impact.values()) == pytest.approx(1.0)


def test_tier_loyalty_share(spark, hand_dir):
    rows = {(r.name, r.status): (r.customers, r.share) for r in reports.tier_loyalty_share(spark, hand_dir).collect()}
    assert rows[("Tier 3", "Recurring")] == (2, pytest.approx(2 / 3))
    assert rows[("Tier 3", "One-time")] == (1, pytest.approx(1 / 3))
    assert rows[("Tier 1", "One-time")] == (1, 1.0)


def test_elbow_k1_is_weighted_spread(spark, hand_dir):
    elbow = as_dict(reports.elbow_curve(spark, hand_dir), "k", "inertia")
    pts = [(2, 100.0, 2), (2, 50.0, 2), (1, 1000.0, 1), (1, 5000.0, 1), (1, 30.0, 1)]
    w = sum(p[2] for p in pts)
    mx = sum(p[0] * p[2] for p in pts) / w
    my = sum(p[1] * p[2] for p in pts) / w
    assert elbow[1] == pytest.approx(sum(p[2] * ((p[0] - mx) ** 2 + (p[1] - my) ** 2) for p in pts))
    assert elbow[3] == pytest.approx(4120.8)
    # Five distinct points: k = 5 puts each in its own cluster.
    assert elbow[5] == pytest.approx(0.0)
    assert elbow[1] >= elbow[2] >= elbow[3] >= elbow[4] >= elbow[5]


def test_audits(spark, hand_dir):
    orphans = reports.orphan_payments(spark, hand_dir).collect()
    assert [(r.order_id, r.copies) for r in orphans] == [("o9", 1)]
    unpaid = sorted(r.order_id for r in reports.unpaid_orders(spark, hand_dir).collect())
    assert unpaid == ["o6"]
    unknown = reports.unknown_customer_orders(spark, hand_dir).collect()
    assert [(r.order_id, r.customer_id, r.payments, r.value) for r in unknown] == [("o10", "c99", 1, 12.0)]


def test_cleaning_rejects_balance(spark, hand_dir):
    rejects = reports.cleaning_rejects(spark, hand_dir).collect()
    reasons = sorted((r.order_id, r.reason) for r in rejects)
    assert reasons == [("o1", "duplicate"), ("o4", "duplicate"), ("o6", "incomplete"),
                       ("o7", "incomplete"), ("o8", "incomplete")]
    base = reports.drop_incomplete(spark, hand_dir).count()
    assert reports.join_payments(spark, hand_dir).count() == base + len(rejects)


def test_person_accounts(spark, hand_dir):
    rows = {r.customer_unique_id: (r.accounts, r.ordering_accounts, r.orders)
            for r in reports.person_accounts(spark, hand_dir).collect()}
    assert rows["u1"] == (2, 2, 2)
    assert rows["u7"] == (1, 0, 0)


def test_region_insights(spark, hand_dir):
    density = {r.region_code: (r.value, r.density) for r in reports.region_sales_density(spark, hand_dir).collect()}
    assert density == {"SP": (90.0, 0.00009), "RS": (5000.0, 0.005), "AC": (None, None)}
    unmapped = {r.customer_state: (r.rows, r.value) for r in reports.unmapped_state_revenue(spark, hand_dir).collect()}
    assert unmapped == {"MG": (1, 1000.0), "RJ": (1, 60.0), None: (2, 42.0)}
    shares = {r.macro_region: r.share for r in reports.macro_region_share(spark, hand_dir).collect()}
    assert shares["South"] == pytest.approx(5000 / 6192)
    assert sum(shares.values()) == pytest.approx(1.0)


def test_kpi_summary(spark, hand_dir):
    row = reports.kpi_summary(spark, hand_dir).first()
    assert (row.total_revenue, row.total_customers, row.total_orders) == (6192.0, 5, 7)
    assert {(t.name, t.value) for t in row.revenue_by_tier} == {
        ("Tier 3", 180.0), ("Tier 2", 1000.0), ("Tier 1", 5000.0), (None, 12.0)}
    assert {(s.status, s["count"]) for s in row.loyalty_split} == {("One-time", 3), ("Recurring", 2)}


def test_localized_labels(spark, hand_dir):
    rows = {(r.kind, r.label): r.localized for r in reports.localize_labels(spark, hand_dir).collect()}
    assert rows[("tier", "Tier 1")] == "Tingkat 1"
    assert rows[("tier", None)] is None
    assert rows[("status", "One-time")] == "Sekali Beli"
    assert rows[("status", "Recurring")] == "Berulang"


def test_custom_tier_names(spark, hand_dir):
    from tierscope.operators import features, metrics

    rows = reports.base(spark, hand_dir, *reports.PERSON_COLUMNS)
    persons = features.person_totals(rows)
    labelled = metrics.label_persons(persons, reports.fitted_segments(persons), names={0: "Bronze", 2: "Gold"})
    got = {(r.cluster, r.name): r.value for r in metrics.revenue_by_tier(labelled).collect()}
    assert got == {(0, "Bronze"): 180.0, (1, None): 1000.0, (2, "Gold"): 5000.0, (None, None): 12.0}


def test_months_and_payment_types(spark, hand_dir):
    months = reports.monthly_revenue(spark, hand_dir).collect()
    assert [(str(r.month), r.value, r.orders, r.new_persons) for r in months] == [("2022-01-01", 6192.0, 7, 5)]
    types = {r.payment_type: (r.value, r.payments, r.orders) for r in
             reports.revenue_by_payment_type(spark, hand_dir).collect()}
    assert types == {"credit_card": (5112.0, 4, 4), "voucher": (50.0, 2, 1), "bank_slip": (1000.0, 1, 1),
                     "debit_card": (30.0, 1, 1)}
