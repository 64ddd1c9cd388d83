"""K-Means: the Spark fits against a direct numpy computation on small point sets."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from tierscope.operators import kmeans


def features_frame(spark, points):
    rows = [(f"p{i}", n, Decimal(s).quantize(Decimal("0.01"))) for i, (n, s) in enumerate(points)]
    return spark.createDataFrame(rows, "customer_unique_id STRING, total_transaction_customer BIGINT, "
                                       "total_payment_customer DECIMAL(28,2)")


def brute_force_exact(points, k, max_rounds=40):
    """Farthest-first seeds and Lloyd rounds, written directly over numpy arrays."""
    n = np.array([p[0] for p in points], dtype=float)
    s = np.array([float(Decimal(p[1]).quantize(Decimal("0.01"))) for p in points])
    order = sorted(range(len(points)), key=lambda i: (Decimal(points[i][1]), points[i][0]))
    seeds = [(n[order[0]], s[order[0]])]
    while len(seeds) < k:
        d = np.min([(n - cx) ** 2 + (s - cy) ** 2 for cx, cy in seeds], axis=0)
        best = max(range(len(points)), key=lambda i: (d[i], -float(s[i]), -n[i]))
        if d[best] == 0:
            break
        seeds.append((n[best], s[best]))
    cents = list(seeds)
    prev = None
    for _ in range(max_rounds):
        d = np.array([(n - cx) ** 2 + (s - cy) ** 2 for cx, cy in cents])
        assign = np.argmin(d, axis=0)
        if prev is not None and np.array_equal(assign, prev):
            break
        prev = assign
        for c in range(len(cents)):
            m = assign == c
            if m.any():
                w = n[m].sum()
                cents[c] = ((n[m] * n[m]).sum() / w, (n[m] * s[m]).sum() / w)
    d = np.array([(n - cx) ** 2 + (s - cy) ** 2 for cx, cy in cents])
    assign = np.argmin(d, axis=0)
    inertia = float(sum(n[i] * d[assign[i], i] for i in range(len(points))))
    return sorted(cents, key=lambda c: (c[1], c[0])), inertia


def random_points(seed, count):
    rng = random.Random(seed)
    pts = []
    for _ in range(count):
        n = rng.choice([1, 1, 1, 2, 2, 3, 5, 8])
        pts.append((n, f"{rng.lognormvariate(4.5, 1.0) * n:.2f}"))
    pts.append((40, "25000.00"))  # one very large buyer
    pts.append((1, "0.00"))  # a zero spend
    return pts


@pytest.mark.parametrize("seed,k", [(1, 3), (2, 2), (3, 4)])
def test_exact_fit_matches_direct_computation(spark, seed, k):
    pts = random_points(seed, 120)
    points = kmeans.person_points(features_frame(spark, pts)).cache()
    fitted = kmeans.fit_exact(points, k)
    cents, inertia = brute_force_exact(pts, k)
    got = [fitted.cluster_centroid(c) for c in range(len(fitted.order))]
    assert [v for c in got for v in c] == pytest.approx([float(v) for c in cents for v in c], rel=1e-12)
    assert fitted.total_inertia == pytest.approx(inertia, rel=1e-9)
    points.unpersist()


def test_fewer_distinct_points_than_k(spark):
    pts = [(1, "10.00"), (1, "10.00"), (2, "50.00")]
    points = kmeans.person_points(features_frame(spark, pts))
    fitted = kmeans.fit_exact(points, 3)
    assert len(fitted.rows()) == 2
    assert fitted.total_inertia == 0.0


def _check_fixed_point(points_list, fitted):
    n = np.array([p[0] for p in points_list], dtype=float)
    s = np.array([float(p[1]) for p in points_list])
    cents = [fitted.cluster_centroid(c) for c in range(len(fitted.order))]
    d = np.array([(n - cx) ** 2 + (s - cy) ** 2 for cx, cy in cents])
    assign = np.argmin(d, axis=0)
    for c, (cx, cy) in enumerate(cents):
        m = assign == c
        if m.any():
            w = n[m].sum()
            assert cx == pytest.approx((n[m] * n[m]).sum() / w, rel=1e-9)
            assert cy == pytest.approx((n[m] * s[m]).sum() / w, rel=1e-9)
    # Clusters are numbered by ascending spend, then count.
    assert cents == sorted(cents, key=lambda c: (c[1], c[0]))


def test_multistart_is_a_fixed_point_no_worse_than_exact(spark):
    pts = random_points(7, 150)
    points = kmeans.person_points(features_frame(spark, pts)).cache()
    exact = kmeans.fit_exact(points, 3)
    best = kmeans.fit_multistart(points, 3, n_init=4, seed=42)
    _check_fixed_point(pts, best)
    assert best.total_inertia <= exact.total_inertia * (1 + 1e-12)
    assert sum(r[4] for r in best.rows()) == len(pts)
    points.unpersist()


def test_sampled_fit_holds_its_bound_with_a_dominant_person(spark):
    pts = random_points(11, 3000) + [(400, "900000.00")]
    points = kmeans.person_points(features_frame(spark, pts)).cache()
    exact = kmeans.fit_exact(points, 3)
    for seed in (5, 6, 7):
        sampled = kmeans.fit_sampled(points, 3, seed=seed)
        rows = sampled.rows()
        assert sum(r[4] for r in rows) == len(pts)
        assert sum(r[5] for r in rows) == sum(p[0] for p in pts)
        assert sampled.total_inertia <= exact.total_inertia * 1.05
    points.unpersist()


def test_mllib_fit_is_polished_to_a_fixed_point(spark):
    pts = random_points(13, 80)
    points = kmeans.person_points(features_frame(spark, pts)).cache()
    fitted = kmeans.fit_mllib(points, 3, n_init=2, seed=42, max_iter=50)
    _check_fixed_point(pts, fitted)
    points.unpersist()


def test_cluster_expression_labels_every_point_with_its_nearest_centroid(spark):
    pts = random_points(17, 60)
    feats = features_frame(spark, pts)
    fitted = kmeans.fit_exact(kmeans.person_points(feats), 3)
    labelled = feats.select("total_transaction_customer", "total_payment_customer",
                            fitted.cluster_of().alias("cluster")).collect()
    cents = [fitted.cluster_centroid(c) for c in range(3)]
    for r in labelled:
        x, y = float(r[0]), float(r[1])
        d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in cents]
        assert d[r.cluster] == min(d)
