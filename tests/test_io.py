"""Readers and writers: CSV extracts, GeoJSON regions, stored tables, JSON records."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from tierscope.sources.extracts import SchemaError, read_csv_extract, validate_sources
from tierscope.sources.records import to_json_records
from tierscope.sources.regions import read_regions
from tierscope.sources.store import latest_version, open_table, write_table


def write_text(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_shoppers_dialect(spark, scratch):
    # Made-up accounts covering quoting, null tokens, spaces and Unicode forms.
    text = (
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
        '"c1","u1",1001,"São Paulo","SP"\n'
        '"c2","u2",1002,"  padded  ",""\n'
        '"c3","u3",NA,"He said ""hi""",\n'
        '"c4","u4",1004,"São Jose",NULL\n'
        '"c5","u5",NaN,"two\nlines"," vr"\n'
    )
    folder = os.path.join(scratch, "shoppers")
    write_text(folder, "part.csv", text)
    rows = {r.customer_id: r for r in read_csv_extract(spark, folder, "shoppers", multiline=True).collect()}
    assert rows["c1"].customer_city == "São Paulo"
    assert rows["c2"].customer_city == "  padded  " and rows["c2"].customer_state == ""
    assert rows["c3"].customer_zip_code_prefix is None and rows["c3"].customer_city == 'He said "hi"'
    assert rows["c3"].customer_state is None
    assert rows["c4"].customer_city == "São Jose" and rows["c4"].customer_state is None
    assert rows["c5"].customer_zip_code_prefix is None and rows["c5"].customer_city == "two\nlines"
    assert rows["c5"].customer_state == " vr"


def test_csv_payments_exact_decimals_and_timestamps(spark, scratch):
    # Made-up payments: a tiny amount, a very large one and a missing one.
    text = (
        "order_id,payment_seq,payment_type,payment_installments,payment_value,loaded_ts\n"
        '"o1",1,"credit_card",2,0.10,2021-01-02 10:33:47.008347\n'
        '"o1",2,"voucher",1,12345678901234.99,2024-12-31 23:59:59.999999\n'
        '"o2",1,"voucher",1,,2022-06-01 00:00:00.000000\n'
    )
    folder = os.path.join(scratch, "payments")
    write_text(folder, "part.csv", text)
    df = read_csv_extract(spark, folder, "payments")
    assert df.schema["payment_value"].dataType.simpleString() == "decimal(18,2)"
    rows = {(r.order_id, r.payment_seq): r for r in df.collect()}
    assert rows[("o1", 1)].payment_value == Decimal("0.10")
    assert rows[("o1", 2)].payment_value == Decimal("12345678901234.99")
    assert rows[("o2", 1)].payment_value is None
    assert rows[("o1", 1)].loaded_ts == dt.datetime(2021, 1, 2, 10, 33, 47, 8347)
    assert rows[("o1", 2)].loaded_ts == dt.datetime(2024, 12, 31, 23, 59, 59, 999999)


def test_csv_missing_column_fails(spark, scratch):
    folder = os.path.join(scratch, "purchases")
    write_text(folder, "part.csv", 'order_id,order_status\n"o1","delivered"\n')
    with pytest.raises(SchemaError):
        read_csv_extract(spark, folder, "purchases")


def test_validate_sources_reports_types(spark, scratch):
    good = os.path.join(scratch, "good.parquet")
    spark.createDataFrame([("o1", 1.5)], "order_id STRING, payment_value DOUBLE").write.parquet(good)
    rows = {(r.source, r.column_name): r for r in validate_sources(spark, {"payments": good}).collect()}
    assert rows[("payments", "order_id")].ok
    assert rows[("payments", "payment_value")].found_type == "DOUBLE"
    assert not rows[("payments", "payment_value")].ok
    assert rows[("shoppers", "customer_id")].found_type is None


def test_geojson_regions_keep_geometry_text(spark, scratch):
    # A made-up map of two regions, one Polygon and one MultiPolygon.
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": 7, "properties": {"sigla": "VR", "name": "Vêra"},
         "geometry": {"type": "Polygon", "coordinates": [[[-50.446246, -11.638717], [-50.1, -11.2],
                                                          [-50.0, -11.0], [-50.446246, -11.638717]]]}},
        {"type": "Feature", "id": 8, "properties": {"sigla": "KT", "name": "Kt"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[1.5, 2.25], [3.125, 4.0], [1.5, 2.25]]]]}},
    ]}
    folder = os.path.join(scratch, "regions")
    write_text(folder, "map.geojson", json.dumps(doc, ensure_ascii=False))
    rows = {r.feature_id: r for r in read_regions(spark, folder).collect()}
    assert rows[7].region_code == "VR" and rows[7].region_name == "Vêra"
    assert rows[7].geometry_type == "Polygon" and rows[8].geometry_type == "MultiPolygon"
    assert json.loads(rows[7].geometry) == doc["features"][0]["geometry"]
    assert json.loads(rows[8].geometry) == doc["features"][1]["geometry"]


def test_store_versions_replace_and_ignore_incomplete(spark, scratch):
    path = os.path.join(scratch, "table")
    write_table(spark.createDataFrame([(1,), (2,)], "a INT"), path)
    second = write_table(spark.createDataFrame([(3,)], "a INT"), path)
    assert [r.a for r in open_table(spark, path).collect()] == [3]
    # A newer version without the success marker, as a stopped job leaves it.
    broken = os.path.join(path, "version-99999999999999999999-stopped")
    (spark.createDataFrame([(9,)], "a INT").write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken))
    assert latest_version(spark, path).endswith(os.path.basename(second))
    assert [r.a for r in open_table(spark, path).collect()] == [3]


def test_json_records_keep_nulls_and_text(spark):
    df = spark.createDataFrame([(None, 1.5), ("São ", 2.0)], "customer_state STRING, value DOUBLE")
    records = [json.loads(r.record) for r in to_json_records(df).collect()]
    assert {"customer_state": None, "value": 1.5} in records
    assert {"customer_state": "São ", "value": 2.0} in records
