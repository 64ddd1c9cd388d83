"""Audits of what the fact table loses or cannot place.

These are the rows a cleaning step drops or a join cannot match: payments of
unknown orders, orders with no usable payment, and paid orders of accounts
missing from the account extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.money import revenue
from tierscope.operators.prepare import counted_rows


def orphan_payments(payments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct payment rows whose order id is in no order row, with copies."""
    counted = counted_rows(payments, "copies")
    order_ids = purchases.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    orphans = counted.join(order_ids, on="order_id", how="left_anti")
    return orphans.select("order_id", "payment_seq", "payment_value", "copies")


def unpaid_orders(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with no payment row carrying a non-null amount, once each."""
    orders = purchases.select("order_id", "customer_id", "order_status", "order_purchase_ts").distinct()
    paid = payments.where(F.col("payment_value").isNotNull()).select("order_id").distinct()
    return orders.join(paid, on="order_id", how="left_anti")


def unknown_customer_orders(base: DataFrame) -> DataFrame:
    """Paid orders of accounts missing from the account extract."""
    unknown = base.where(F.col("customer_unique_id").isNull())
    return unknown.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("payments"), revenue("payment_value").alias("value"))
