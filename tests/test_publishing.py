"""Fact tables in parts, samples over many tasks, published documents and repurchase scores."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tierscope.operators import metrics, prepare
from tierscope.operators.features import customer_features, with_features
from tierscope.operators.repurchase import repurchase_scores
from tierscope.plans import dashboard, merge
from tierscope.sources.extracts import load_extracts, read_table
from tierscope.sources.parts import part_folders, read_parts
from tierscope.sources.store import open_documents, write_documents

from .frames import same_rows


def test_merge_leaves_untouched_parts_in_place(spark, hand_dir, scratch):
    ex = load_extracts(spark, hand_dir)
    early = F.col("order_id") != "o2"
    base, late = [prepare.base_rows(ex.purchases, ex.shoppers, ex.payments.where(c)) for c in (early, ~early)]
    merge.store_facts(with_features(base, customer_features(base)), scratch, 64)
    before = part_folders(spark, scratch)
    merge.merge_into_parts(spark, scratch, late, 64)
    after = part_folders(spark, scratch)
    assert len([p for p in after if after[p] != before.get(p)]) == 1 and len(before) > 3
    full = prepare.base_rows(ex.purchases, ex.shoppers, ex.payments)
    ok, why = same_rows(read_parts(spark, scratch).collect(), with_features(full, customer_features(full)).collect())
    assert ok, why
    merge.merge_into_parts(spark, scratch, late, 64)
    assert part_folders(spark, scratch) == after


def test_merge_into_a_table_without_rows(spark, hand_dir, scratch):
    ex = load_extracts(spark, hand_dir)
    full = prepare.base_rows(ex.purchases, ex.shoppers, ex.payments)
    expected = with_features(full, customer_features(full))
    merge.store_facts(expected.where("false"), scratch, 8)
    merge.merge_into_parts(spark, scratch, full, 8)
    ok, why = same_rows(read_parts(spark, scratch).collect(), expected.collect())
    assert ok, why


@pytest.mark.parametrize("tasks", [1, 50])
def test_top_rows_of_many_tasks(spark, tasks):
    rows = spark.range(2000).select(((F.col("id") * 7919) % 1000).alias("k"), "id").repartition(tasks)
    got = [tuple(r) for r in metrics.top_rows(rows, ["k", "id"], 33).collect()]
    assert got == sorted((i * 7919 % 1000, i) for i in range(2000))[:33]
    assert metrics.top_rows(rows, ["k"], 5000).count() == 2000


def test_published_documents(spark, hand_dir, scratch):
    shapes = read_table(spark, hand_dir, "state_shapes")
    path = dashboard.publish_dashboard(spark, load_extracts(spark, hand_dir), shapes, scratch)
    docs = {r.name: json.loads(r.document) for r in open_documents(spark, path).collect()}
    assert set(docs) == {"kpi", "elbow", "clusters", "geospatial", "regions"}
    assert docs["kpi"]["total_revenue"] == sum(s["value"] for s in docs["geospatial"]) == 6192.0
    assert len(docs["clusters"]) == 7 and docs["elbow"]["k"] == [1, 2, 3, 4, 5]
    rio = next(f for f in docs["regions"]["features"] if f["id"] == 2)
    assert rio == {"type": "Feature", "id": 2, "properties": {"sigla": "RS", "name": "Rio"},
                   "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [2, 0], [2, 2], [0, 0]]]]}}


def test_map_with_missing_and_odd_values(spark):
    shapes = spark.createDataFrame(
        [(None, ("a\"}", None), (None, None)), (2**53 + 1, None, ("Polygon", "[[[0.10,1e2]]]"))],
        "feature_id BIGINT, properties STRUCT<sigla: STRING, name: STRING>, geometry STRUCT<type: STRING, coordinates: STRING>")
    text = dashboard.regions_document(shapes).first().document
    assert "0.10" in text and {f["id"]: (f["properties"], f["geometry"]) for f in json.loads(text)["features"]} == {
        None: ({"sigla": "a\"}", "name": None}, {"type": None, "coordinates": None}),
        2**53 + 1: ({"sigla": None, "name": None}, {"type": "Polygon", "coordinates": [[[0.1, 100.0]]]})}
    assert json.loads(dashboard.regions_document(shapes.where("false")).first().document)["features"] == []


def test_failed_publication_keeps_the_earlier_set(spark, scratch):
    docs = spark.createDataFrame([("kpi", "{\"é\": 1}"), ("elbow", "{}")], "name STRING, document STRING")
    write_documents(docs, scratch)
    with pytest.raises(Exception):
        write_documents(docs.withColumn("document", F.raise_error(F.lit("stopped by the test")).cast("string")), scratch)
    assert sorted(map(tuple, open_documents(spark, scratch).collect())) == [("elbow", "{}"), ("kpi", "{\"é\": 1}")]


def payments_of(persons: int) -> list[tuple]:
    """Made-up payments: of persons with one order every tenth buys again each half year, of those with two every other."""
    rows = []
    for i in range(persons):
        first = 1 + i % 2
        days = [dt.datetime(2022, 10, 1 + n) for n in range(first)]
        if (i // 2) % (10 if first == 1 else 2) == 0:
            days.append(dt.datetime(2023, 3, 1))
        rows += [(f"p{i}", f"o{i}-{n}", day, day) for n, day in enumerate(days)]
    return rows


def test_repurchase_scores(spark):
    columns = "customer_unique_id STRING, order_id STRING, order_purchase_ts TIMESTAMP_NTZ, loaded_ts TIMESTAMP_NTZ"
    rows = payments_of(400)
    late = [("p1", "late", dt.datetime(2023, 5, 1), dt.datetime(2023, 8, 1)),
            ("new", "later", dt.datetime(2023, 9, 1), dt.datetime(2023, 9, 1)),
            (None, "unknown", dt.datetime(2022, 5, 1), dt.datetime(2022, 5, 1))]

    def scores(payments):
        found = repurchase_scores(spark.createDataFrame(payments, columns), "2023-01-01", "2023-07-01").collect()
        assert len(found) == len({r[0] for r in found})
        return dict(map(tuple, found))

    known = scores(rows)
    assert set(known) == {f"p{i}" for i in range(400)} and all(0 < s < 1 for s in known.values())
    assert known["p3"] > 2 * known["p2"]  # two orders, one order, no other difference
    assert scores(rows + late) == pytest.approx(known, abs=1e-6)
    assert scores([("only", "o", dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 1))]) == {"only": 0.5}
    assert scores([]) == {}
