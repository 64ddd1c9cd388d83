"""Reports without one exact answer: estimates, random samples, free fits, JSON documents."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierscope.plans import reports

from .frames import parsed, same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_estimates_within_bounds(spark, folder):
    exact_customers = reports.total_customers(spark, folder).first().total_customers
    exact_orders = reports.total_orders(spark, folder).first().total_orders
    est_customers = reports.approx_total_customers(spark, folder).first().total_customers
    est_orders = reports.approx_total_orders(spark, folder).first().total_orders
    assert abs(est_customers - exact_customers) <= 0.02 * exact_customers
    assert abs(est_orders - exact_orders) <= 0.02 * exact_orders
    base = reports.drop_incomplete(spark, folder)
    exact_by_state = {r.customer_state: r.n for r in base.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("n")).collect()}
    for r in reports.approx_customers_by_state(spark, folder).collect():
        exact = exact_by_state[r.customer_state]
        assert abs(r.customers - exact) <= max(0.05 * exact, 2)


def test_random_sample_is_uniform_over_known_rows(spark, folder):
    sample = reports.cluster_sample_random(spark, folder).collect()
    population = reports.feature_projection(spark, folder).collect()
    assert len(sample) == min(5000, len(population))
    pop = Counter((float(r[0]), float(r[1])) for r in population)
    got = Counter((float(r[0]), float(r[1])) for r in sample)
    assert all(got[key] <= pop[key] for key in got)
    clusters = Counter(r.cluster for r in sample)
    labelled = reports.kmeans_assign(spark, folder).where("cluster IS NOT NULL").collect()
    share = Counter(r.cluster for r in labelled)
    total = sum(share.values())
    for cluster, rows in share.items():
        p = rows / total
        sd = math.sqrt(len(sample) * p * (1 - p))
        assert abs(clusters.get(cluster, 0) - len(sample) * p) <= 4 * sd + 1e-9


def test_free_fits_are_no_worse_than_allowed(spark, folder):
    exact = sum(r.inertia for r in reports.kmeans_fit_exact(spark, folder).collect())
    best = reports.kmeans_fit(spark, folder).collect()
    sampled = reports.kmeans_fit_sampled(spark, folder).collect()
    persons = reports.customer_features(spark, folder).count()
    assert sum(r.inertia for r in best) <= 1.01 * exact
    assert sum(r.inertia for r in sampled) <= 1.05 * exact
    assert sum(r.persons for r in best) == persons == sum(r.persons for r in sampled)
    assert [r.name for r in sorted(best, key=lambda r: r.cluster)] == ["Tier 3", "Tier 2", "Tier 1"][:len(best)]


def test_json_documents(spark, folder):
    records = parsed(reports.json_records(spark, folder).collect())
    expected = [tuple(sorted(r.asDict().items())) for r in reports.revenue_by_state(spark, folder).collect()]
    ok, why = same_rows(records, expected)
    assert ok, why
    doc = json.loads(reports.elbow_endpoint(spark, folder).first().document)
    elbow = {r.k: r.inertia for r in reports.elbow_curve(spark, folder).collect()}
    assert doc["k"] == [1, 2, 3, 4, 5]
    assert doc["inertia"] == pytest.approx([elbow[k] for k in doc["k"]], rel=1e-9)


def test_cluster_series_groups_the_sample(spark, folder):
    sample = reports.cluster_sample(spark, folder).collect()
    series = reports.cluster_series(spark, folder).collect()
    assert sum(len(r.points) for r in series) == len(sample)
    for r in series:
        assert r.series == f"Tingkat {3 - r.cluster}"
        want = Counter((float(s[0]), float(s[1])) for s in sample if s.cluster == r.cluster)
        assert Counter((p[0], p[1]) for p in r.points) == want
