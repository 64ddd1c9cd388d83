"""Person features: each person's transaction count and total spend.

A *person* is a non-null ``customer_unique_id``; one person may own several
account ids and all their base rows count together.  The count is of base
rows (payments), so an order paid in three parts counts three.

Features are computed by aggregation (partial sums per task, then one
shuffle of at most one row per person per task) and, where each base row
needs them, joined back on the person id.  A window over the person would
put every row of a very large person into one task; the aggregate-and-join
plan keeps that person's rows spread and lets adaptive execution split the
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.ids import pack_ids, unpack_ids
from tierscope.functions.labels import loyalty_status

PERSON = "customer_unique_id"


def customer_features(base: DataFrame) -> DataFrame:
    """One row per known person: ``total_transaction_customer``, ``total_payment_customer``."""
    return (
        base.where(F.col(PERSON).isNotNull())
        .groupBy(PERSON)
        .agg(F.count(F.lit(1)).alias("total_transaction_customer"),
             F.sum("payment_value").alias("total_payment_customer"))
    )


def customer_order_count(base: DataFrame) -> DataFrame:
    """One row per known person: ``total_orders_customer``, distinct orders paid.

    Distinct (person, order) pairs are formed first, so a person's split
    payments collapse in the partial aggregation before the shuffle.
    """
    pairs = base.where(F.col(PERSON).isNotNull()).select(PERSON, "order_id").distinct()
    return pairs.groupBy(PERSON).agg(F.count(F.lit(1)).alias("total_orders_customer"))


def with_features(base: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Base rows with their person's two features; unknown persons get nulls."""
    rows = pack_ids(base)
    feats = customer_features(rows) if features is None else pack_ids(features)
    return unpack_ids(rows.join(feats, on=PERSON, how="left").select(*base.columns, *[
        c for c in feats.columns if c != PERSON]))


def with_transaction_count(base: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Base rows with ``total_transaction_customer`` (payments, or orders if asked)."""
    if not distinct_orders:
        return with_features(base).drop("total_payment_customer")
    return with_features(base, customer_order_count(base).withColumnRenamed(
        "total_orders_customer", "total_transaction_customer"))


def with_payment_total(base: DataFrame) -> DataFrame:
    """Base rows with ``total_payment_customer``, the person's exact spend."""
    return with_features(base).drop("total_transaction_customer")


def feature_projection(base: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """The two clustering features of every known person's base row, as doubles.

    A person with n base rows appears n times: that repetition is the weight
    of the person's point.
    """
    feats = features if features is not None else customer_features(base)
    rows = with_features(base.where(F.col(PERSON).isNotNull()).select(PERSON), feats)
    return rows.select(F.col("total_transaction_customer").cast("double"),
                       F.col("total_payment_customer").cast("double"))


def person_loyalty(features: DataFrame, count_column: str = "total_transaction_customer") -> DataFrame:
    """Person features with ``status``: One-time for a count of 1, else Recurring."""
    return features.withColumn("status", loyalty_status(count_column))


def person_totals(base: DataFrame) -> DataFrame:
    """Count and exact spend per person id, with one more row for unknown persons.

    The row with a null ``customer_unique_id`` holds all base rows of unknown
    persons.  Every tier and loyalty result is an aggregate of this table,
    which is far smaller than the base rows.
    """
    return base.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("total_transaction_customer"),
        F.sum("payment_value").alias("total_payment_customer"))


def person_state_totals(base: DataFrame) -> DataFrame:
    """Base rows (``payments``) and exact spend (``payment_value``) per person id and state."""
    return base.groupBy(PERSON, "customer_state").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("payment_value"))


def persons_over_states(totals: DataFrame) -> DataFrame:
    """The table of :func:`person_totals`, added up from :func:`person_state_totals`."""
    return totals.groupBy(PERSON).agg(
        F.sum("payments").alias("total_transaction_customer"),
        F.sum("payment_value").cast("decimal(28,2)").alias("total_payment_customer"))


def person_accounts(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per person in the account extract: accounts, ordering accounts and orders.

    ``accounts`` counts distinct account ids, ``ordering_accounts`` those that
    appear in the order extract, ``orders`` the distinct orders they placed
    (any status, paid or not).  Repeated rows count once.  Orders are counted
    per account before the join, so an account with a huge number of orders
    reaches the join as one row.  An order id belongs to one account.
    """
    accounts = shoppers.select(PERSON, "customer_id").distinct()
    orders = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("_orders"))
    per_account = accounts.join(orders, on="customer_id", how="left")
    return per_account.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.col("_orders")).alias("ordering_accounts"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
    )
