"""Declared schemas of the three extracts and of the fact table.

Ids are text, money is an exact two-place decimal and timestamps carry no
time zone.  Reading with these schemas (never inferring) keeps amounts out of
binary floating point and timestamps free of zone shifts.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of MONEY over any number of rows, as Spark types them.
MONEY_SUM = T.DecimalType(28, 2)

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.IntegerType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_ts", T.TimestampNTZType()),
    T.StructField("order_approved_ts", T.TimestampNTZType()),
    T.StructField("order_delivered_carrier_ts", T.TimestampNTZType()),
    T.StructField("order_delivered_customer_ts", T.TimestampNTZType()),
    T.StructField("order_estimated_delivery_ts", T.TimestampNTZType()),
])

PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_seq", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", MONEY),
    T.StructField("loaded_ts", T.TimestampNTZType()),
])

EXTRACTS = {"shoppers": SHOPPERS, "purchases": PURCHASES, "payments": PAYMENTS}

# Columns each job needs, with the type it needs them in.
REQUIRED = {
    "shoppers": [("customer_id", "STRING"), ("customer_unique_id", "STRING"),
                 ("customer_state", "STRING")],
    "purchases": [("order_id", "STRING"), ("customer_id", "STRING")],
    "payments": [("order_id", "STRING"), ("payment_value", "DECIMAL(18,2)")],
}

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]
SHOPPER_COLUMNS = [f.name for f in SHOPPERS.fields if f.name != "customer_id"]
PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields if f.name != "order_id"]

# Keys of the extracts: rows that agree on these columns are copies of one
# another, so removing repeats on any projection that keeps the key gives
# the same rows as removing them on all columns, then projecting.
EXTRACT_KEYS = {
    "shoppers": ("customer_id",),
    "purchases": ("order_id",),
    "payments": ("order_id", "payment_seq"),
}

# Column order of the joined rows: orders, then account details, then payments.
JOINED_COLUMNS = PURCHASE_COLUMNS + SHOPPER_COLUMNS + PAYMENT_COLUMNS
FEATURE_COLUMNS = ["total_transaction_customer", "total_payment_customer"]
