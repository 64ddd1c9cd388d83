"""Shared fixtures: one local Spark session, the table folders and small tables built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from tierscope import schemas

TABLES = ["shoppers", "purchases", "payments", "state_groups", "state_shapes"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tierscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-test-")


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2022, 1, day, hour, 0, 0, 123456)


def hand_tables() -> dict[str, list[tuple]]:
    """A small marketplace with known answers.

    u1 owns two accounts; o3 is paid in two equal parts; o4's payment is
    delivered twice; o6 is unpaid; o7 has a null amount and its account a
    null state; o8 has no account id; o9's payment names no known order;
    c8 never ordered; o10 is paid by account c99, which is missing from the
    account extract (an unknown person).  All values are made up for the test.
    """
    shoppers = [
        ("c1", "u1", 1001, "Alpha", "SP"), ("c2", "u1", 1002, "Beta", "RJ"),
        ("c3", "u2", 1003, "Alpha", "SP"), ("c4", "u3", 1004, "Gamma", "MG"),
        ("c5", "u4", 1005, "Delta", "RS"), ("c6", "u5", 1006, "Eps", "BA"),
        ("c7", "u6", 1007, "Zeta", None), ("c8", "u7", 1008, "Eta", "PR"),
        ("c1", "u1", 1001, "Alpha", "SP"),  # exact repeat of an account row
    ]
    purchases = [
        (f"o{i}", c, "delivered", ts(i), ts(i, 13), None, None, ts(i + 10, 0))
        for i, c in [(1, "c1"), (2, "c2"), (3, "c3"), (4, "c4"), (5, "c5"), (6, "c6"),
                     (7, "c7"), (8, None), (10, "c99")]
    ]
    d = Decimal
    payments = [
        ("o1", 1, "credit_card", 1, d("40.00"), ts(2)), ("o2", 1, "credit_card", 1, d("60.00"), ts(3)),
        ("o3", 1, "voucher", 1, d("25.00"), ts(4)), ("o3", 2, "voucher", 1, d("25.00"), ts(4)),
        ("o4", 1, "bank_slip", 1, d("1000.00"), ts(5)), ("o4", 1, "bank_slip", 1, d("1000.00"), ts(5)),
        ("o5", 1, "credit_card", 3, d("5000.00"), ts(6)), ("o7", 1, "debit_card", 1, d("30.00"), ts(8)),
        ("o7", 2, "voucher", 1, None, ts(8)), ("o8", 1, "credit_card", 1, d("99.00"), ts(9)),
        ("o9", 1, "credit_card", 1, d("77.00"), ts(10)), ("o10", 1, "credit_card", 1, d("12.00"), ts(11)),
    ]
    return {"shoppers": shoppers, "purchases": purchases, "payments": payments}


@pytest.fixture(scope="session")
def hand_dir(spark) -> str:
    """The hand tables written as Parquet, plus two region tables."""
    folder = tempfile.mkdtemp(prefix="run-hand-")
    for name, rows in hand_tables().items():
        spark.createDataFrame(rows, schemas.EXTRACTS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    groups = [("SP", "Southeast"), ("RJ", "Southeast"), ("MG", "Southeast"), ("RS", "South"),
              ("PR", "South"), ("BA", "Northeast")]
    spark.createDataFrame(groups, "customer_state STRING, macro_region STRING").write.parquet(
        f"{folder}/state_groups.parquet")
    shapes = [(1, "Feature", ("SP", "Sao"), ("Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]")),
              (2, "Feature", ("RS", "Rio"), ("MultiPolygon", "[[[[0,0],[2,0],[2,2],[0,0]]]]")),
              (3, "Feature", ("AC", "Acre"), ("Polygon", "[[[5,5],[6,5],[6,6],[5,5]]]"))]
    spark.createDataFrame(shapes, "feature_id BIGINT, feature_type STRING, "
                          "properties STRUCT<sigla: STRING, name: STRING>, "
                          "geometry STRUCT<type: STRING, coordinates: STRING>").write.parquet(
        f"{folder}/state_shapes.parquet")
    return folder
