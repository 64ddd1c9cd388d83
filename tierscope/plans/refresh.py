"""Keeping a stored fact table current, delivery by delivery, without a rebuild.

The first delivery is built as usual.  Beside the fact table and its centroids
the folder then holds two more tables:

* ``orders``: every order delivered so far, since payments may come later;
* ``waiting_payments``: payments whose order has not been delivered yet.

Folding in a delivery joins its payments, and the waiting ones, to all orders
and merges the rows that are not stored yet.  Touched persons get new features
and are labelled by the stored centroids; nothing is fitted again.

The steps come in an order that survives a stop anywhere: orders first, then
facts, and only then the payments that still wait.  Folding in the same
delivery again finishes or repeats it, and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.ids import pack_ids, unpack_ids
from tierscope.operators.insights import tier_transitions
from tierscope.operators.prepare import base_rows
from tierscope.plans.build import FACT_TABLE, SEGMENTS_TABLE, BuildResult, build_analytics_base
from tierscope.plans.merge import merge_late_payments
from tierscope.schemas import PURCHASES
from tierscope.sources.extracts import Extracts
from tierscope.sources.store import CODEC, open_table, write_table

ORDERS_TABLE = "orders"
WAITING_TABLE = "waiting_payments"


def _waiting(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct payments with an amount whose order is not among ``orders``."""
    usable = pack_ids(payments.where(F.col("payment_value").isNotNull() & F.col("order_id").isNotNull()))
    # Few payments wait, so repeats are removed from those alone.
    waiting = usable.join(pack_ids(orders.select("order_id")), "order_id", "left_anti").select(*payments.columns)
    return unpack_ids(waiting.distinct())


def _with_new_orders(spark: SparkSession, folder: str, purchases: DataFrame) -> DataFrame:
    """Add orders that ``folder`` lacks, and return all of them.

    A stop can leave orders stored twice; whoever joins them removes repeats.
    """
    known = spark.read.schema(PURCHASES).parquet(folder)
    unpack_ids(pack_ids(purchases.where(F.col("order_id").isNotNull())).distinct().join(
        pack_ids(known.select("order_id")), "order_id", "left_anti").select(*known.columns)).write.mode("append").option(
            "compression", CODEC).parquet(folder)
    return spark.read.schema(PURCHASES).parquet(folder)


def build_first_delivery(spark: SparkSession, extracts: Extracts, out_path: str, **options) -> BuildResult:
    """Build the fact table and keep what later deliveries need beside it."""
    out = out_path.rstrip("/")
    result = build_analytics_base(spark, extracts, out, **options)
    unpack_ids(pack_ids(extracts.purchases.where(F.col("order_id").isNotNull())).distinct()).write.mode("overwrite").option(
        "compression", CODEC).parquet(f"{out}/{ORDERS_TABLE}")
    write_table(_waiting(extracts.payments, extracts.purchases), f"{out}/{WAITING_TABLE}")
    return result


def fold_in_delivery(spark: SparkSession, delivery: Extracts, out_path: str) -> str:
    """Add a delivery's orders and payments to the stored fact table; returns its new version.

    ``delivery`` has the new orders and payments and all accounts.
    """
    out = out_path.rstrip("/")
    orders = _with_new_orders(spark, f"{out}/{ORDERS_TABLE}", delivery.purchases)
    payments = delivery.payments.unionByName(open_table(spark, f"{out}/{WAITING_TABLE}"))
    version = merge_late_payments(spark, f"{out}/{FACT_TABLE}", base_rows(orders, delivery.shoppers, payments),
                                  f"{out}/{SEGMENTS_TABLE}")
    write_table(_waiting(payments, orders), f"{out}/{WAITING_TABLE}")
    return version


def changed_tiers(spark: SparkSession, out_path: str, old: int = 1, new: int = 0) -> DataFrame:
    """Persons whose tier differs between two stored builds, given by how many builds ago they were."""
    def stored(name: str, earlier: int) -> DataFrame:
        return open_table(spark, f"{out_path.rstrip('/')}/{name}", earlier)

    return tier_transitions(stored(FACT_TABLE, old), stored(FACT_TABLE, new),
                            stored(SEGMENTS_TABLE, old).count(), stored(SEGMENTS_TABLE, new).count())
