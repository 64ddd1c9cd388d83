"""The dashboard's API answers, read from the stored fact table.

Each answer is Spark SQL over the view ``analytics_base`` (see
:func:`tierscope.sources.store.open_base`), serialised to JSON text.  The
scatter sample is a top-n by key, so each task keeps at most n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.operators.metrics import kpi_summary, top_rows
from tierscope.sources.records import to_json_document, to_json_records
from tierscope.sources.store import open_base

KPI_TOTALS_SQL = """
SELECT CAST(COALESCE(SUM(payment_value), 0) AS DOUBLE) AS total_revenue,
       COUNT(DISTINCT customer_unique_id) AS total_customers,
       COUNT(DISTINCT order_id) AS total_orders
FROM analytics_base
"""

TIER_REVENUE_SQL = """
SELECT cluster,
       CASE WHEN cluster IS NOT NULL THEN concat('Tier ', CAST({k} - cluster AS STRING)) END AS name,
       CAST(SUM(payment_value) AS DOUBLE) AS value
FROM analytics_base
GROUP BY cluster
"""

LOYALTY_SQL = """
SELECT CASE WHEN total_transaction_customer = 1 THEN 'One-time' ELSE 'Recurring' END AS status,
       COUNT(DISTINCT customer_unique_id) AS count
FROM analytics_base
WHERE customer_unique_id IS NOT NULL
GROUP BY 1
"""

STATE_REVENUE_SQL = """
SELECT customer_state, CAST(SUM(payment_value) AS DOUBLE) AS value
FROM analytics_base
GROUP BY customer_state
"""

SCATTER_SQL = """
SELECT order_id, payment_seq, total_transaction_customer,
       CAST(total_payment_customer AS DOUBLE) AS total_payment_customer,
       cluster
FROM analytics_base
WHERE customer_unique_id IS NOT NULL
"""


def kpi_document(spark: SparkSession, table_path: str, k: int = 3) -> DataFrame:
    """The KPI record as one JSON document, total revenue rounded to cents."""
    open_base(spark, table_path)
    totals = spark.sql(KPI_TOTALS_SQL).withColumn("total_revenue", F.round("total_revenue", 2))
    tiers = spark.sql(TIER_REVENUE_SQL.format(k=int(k)))
    loyalty = spark.sql(LOYALTY_SQL)
    return to_json_document(kpi_summary(totals, tiers, loyalty))


def state_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """Revenue per state from the stored table, as the map's SQL computes it."""
    open_base(spark, table_path)
    return spark.sql(STATE_REVENUE_SQL)


def geospatial_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Revenue per state as JSON records."""
    return to_json_records(state_revenue(spark, table_path))


def scatter_records(spark: SparkSession, table_path: str, n: int = 5000) -> DataFrame:
    """The scatter sample as JSON records."""
    open_base(spark, table_path)
    return to_json_records(top_rows(spark.sql(SCATTER_SQL), ["order_id", "payment_seq"], n).drop("order_id", "payment_seq"))


def elbow_document(spark: SparkSession, elbow: list[tuple[int, float]]) -> DataFrame:
    """``{"k": [...], "inertia": [...]}`` from (k, inertia) pairs in ascending k."""
    ordered = sorted(elbow)
    row = spark.createDataFrame([([k for k, _ in ordered], [v for _, v in ordered])],
                                "k ARRAY<INT>, inertia ARRAY<DOUBLE>")
    return to_json_document(row)
