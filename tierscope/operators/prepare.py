"""From the three extracts to the base rows of the fact table.

The build joins orders to accounts (left, on ``customer_id``), fans out to
payments (left, on ``order_id``), drops rows equal in every column and drops
rows missing ``customer_id``, ``order_id`` or ``payment_value``.  What is left
are the *base rows*: one per distinct payment of an order placed by a known
account id.

Plan notes, for data where one account or one order holds a large share of
all rows:

* Removing repeats from each extract *before* joining gives exactly the
  distinct joined rows: a joined row repeats only because one of its parts
  repeats, and the joins add every column of both sides.  So no wide
  all-column shuffle over the joined rows is ever needed.
* The left join to payments is planned as an inner join plus the orders that
  have no payment (an anti join against the distinct paid order ids).  An
  inner join lets adaptive execution split a hot order on either side; a left
  outer join could not split the payment side.
* Multiplicities of repeated rows are carried as counts, so repeats can be
  reported without collecting a group of copies in one place.
* Whole rows consist mostly of ids, so these are shuffled as bytes
  (see :mod:`tierscope.functions.ids`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.ids import pack_ids, unpack_ids
from tierscope.schemas import (
    EXTRACT_KEYS,
    JOINED_COLUMNS,
    PAYMENTS,
    PAYMENT_COLUMNS,
    PURCHASE_COLUMNS,
    SHOPPER_COLUMNS,
)

# Rows missing any of these are incomplete and never reach the fact table.
REQUIRED_FOR_BASE = ("customer_id", "order_id", "payment_value")
# Copies emitted per task when repeated rows are expanded back to rows.
COPIES_PER_CHUNK = 100_000


def _null_payment_columns() -> list[Column]:
    types = {f.name: f.dataType for f in PAYMENTS.fields}
    return [F.lit(None).cast(types[c]).alias(c) for c in PAYMENT_COLUMNS]


def join_customers(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Attach account details to every order row (left join on ``customer_id``).

    Orders whose account is null or unknown keep null account columns.
    Repeated rows on either side multiply.  ``customer_id`` appears once.
    """
    joined = purchases.join(shoppers, on="customer_id", how="left")
    return joined.select(*PURCHASE_COLUMNS, *SHOPPER_COLUMNS)


def join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Fan order rows out to one row per payment, keeping unpaid orders.

    Equal to ``orders LEFT JOIN payments USING (order_id)``, planned as an
    inner join (skew-splittable) plus the orders with no payment row.
    Repeated rows on either side multiply.
    """
    paid = orders.join(payments, on="order_id", how="inner").select(*JOINED_COLUMNS)
    paid_ids = payments.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    unpaid = orders.join(paid_ids, on="order_id", how="left_anti").select(
        *PURCHASE_COLUMNS, *SHOPPER_COLUMNS, *_null_payment_columns())
    return paid.unionByName(unpaid)


def joined_rows(purchases: DataFrame, shoppers: DataFrame, payments: DataFrame) -> DataFrame:
    """Both joins of the build, with every repeat kept."""
    return join_payments(join_customers(purchases, shoppers), payments)


def distinct_joined_rows(purchases: DataFrame, shoppers: DataFrame, payments: DataFrame) -> DataFrame:
    """The joined rows with exact repeats removed (nulls compare equal).

    Computed by removing repeats from each extract before the joins, which
    yields the same set of rows as removing them after.
    """
    return joined_rows(purchases.distinct(), shoppers.distinct(), payments.distinct())


def dedupe(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; nulls compare equal."""
    return df.distinct()


def complete(df: DataFrame, required: tuple[str, ...] = REQUIRED_FOR_BASE) -> Column:
    """True when every required column is non-null."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, required: tuple[str, ...] = REQUIRED_FOR_BASE) -> DataFrame:
    """Drop rows missing any required column; a zero amount is kept."""
    return df.where(complete(df, required))


def base_rows(purchases: DataFrame, shoppers: DataFrame, payments: DataFrame,
              columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """The base rows: deduplicated, complete joined rows.

    Equal to ``drop_incomplete(dedupe(joined_rows(...)))``.  The filters are
    applied to each extract first (they reach the Parquet scans), the
    payment join is inner because a complete row has a payment, and the
    orders keep a left join to accounts so orders of unknown accounts stay.

    With ``columns``, only those base columns are produced.  Each extract is
    then cut to its key plus the columns asked for before repeats are
    removed (see ``EXTRACT_KEYS``), so the scans read and the shuffles move
    only what the result needs.
    """
    orders = purchases.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
    paid = payments.where(F.col("payment_value").isNotNull() & F.col("order_id").isNotNull())
    accounts = shoppers
    if columns is not None:
        need = set(columns)
        orders = orders.select(*[c for c in PURCHASE_COLUMNS
                                 if c in need or c in ("order_id", "customer_id")])
        accounts = accounts.select(*[c for c in ["customer_id", *SHOPPER_COLUMNS]
                                     if c in need or c == "customer_id"])
        paid = paid.select(*[c for c in ["order_id", *PAYMENT_COLUMNS]
                             if c in need or c in EXTRACT_KEYS["payments"]])
    else:
        orders, accounts, paid = pack_ids(orders), pack_ids(accounts), pack_ids(paid)
    with_accounts = orders.distinct().join(accounts.distinct(), on="customer_id", how="left")
    joined = with_accounts.join(paid.distinct(), on="order_id", how="inner")
    present = set(joined.columns)
    wanted = JOINED_COLUMNS if columns is None else [c for c in JOINED_COLUMNS if c in set(columns)]
    rows = joined.select(*[c for c in wanted if c in present])
    return unpack_ids(rows) if columns is None else rows


def paid_orders(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id`` and ``customer_id`` of the orders that have base rows.

    Repeated order rows stay, for results that repeats do not change.
    Payments shrink to their order ids before they meet the orders, so an
    order with very many payments counts as one row there.
    """
    orders = purchases.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    paid = payments.where(F.col("payment_value").isNotNull() & F.col("order_id").isNotNull())
    return orders.join(paid.select("order_id").distinct(), on="order_id", how="left_semi")


def counted_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows of ``df`` with how many times each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def counted_joined_rows(purchases: DataFrame, shoppers: DataFrame, payments: DataFrame,
                        columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Distinct joined rows with ``copies``: how often each occurs in the joined rows.

    A joined row occurs (order copies) x (account copies) x (payment copies)
    times, so counting the extracts is enough; the repeats themselves are
    never materialised.  An unpaid order meets one row of nulls in place of its
    payments, so all rows come from one join and orders are read for it once.
    With ``columns``, only those and the keys of the extracts are read and
    shuffled (see ``EXTRACT_KEYS``).
    """
    joined = JOINED_COLUMNS
    if columns is not None:
        need = {*columns, *(k for key in EXTRACT_KEYS.values() for k in key)}
        purchases, shoppers, payments = (
            df.select(*[c for c in df.columns if c in need]) for df in (purchases, shoppers, payments))
        joined = [c for c in JOINED_COLUMNS if c in need]
    purchases, shoppers, payments = pack_ids(purchases), pack_ids(shoppers), pack_ids(payments)
    order_columns = [c for c in joined if c not in PAYMENT_COLUMNS]
    o = counted_rows(purchases, "_o")
    a = counted_rows(shoppers, "_a")
    p = counted_rows(payments.where(F.col("order_id").isNotNull()), "_p")
    with_accounts = o.join(a, on="customer_id", how="left").select(*order_columns, "_o", "_a")
    unpaid = purchases.select("order_id").distinct().join(payments.select("order_id"), on="order_id", how="left_anti")
    paid = p.unionByName(unpaid, allowMissingColumns=True).withColumnRenamed("order_id", "_order")
    # Orders without an id have no payments, but they stay.
    rows = with_accounts.join(paid, F.col("order_id").eqNullSafe(F.col("_order")))
    copies = F.col("_o") * F.coalesce(F.col("_a"), F.lit(1)) * F.coalesce(F.col("_p"), F.lit(1))
    return unpack_ids(rows.select(*joined, copies.cast("long").alias("copies")))


def expand_copies(df: DataFrame, copies: str = "copies",
                  chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times, spreading large groups over tasks.

    A row standing for many copies is first cut into chunks of at most
    ``chunk`` copies; the chunks are redistributed round-robin, then each
    task expands its own chunks.  So one huge group of copies never lands in
    a single task.
    """
    n = F.col(copies)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))))
    sized = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    # Hash on the row and its chunk number: chunks of one row go to different tasks.
    spread = sized.repartition(*df.columns, "_chunk")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size")))).drop(
        "_chunk", "_size", "_copy", copies)


def cleaning_rejects(counted: DataFrame) -> DataFrame:
    """Every joined row that cleaning removes, with the reason.

    For each group of k equal joined rows, k-1 go out as ``duplicate``; of
    the distinct rows, those missing a required column go out as
    ``incomplete``.  Joined rows = base rows + rejects.
    """
    keep = ["order_id", "customer_id", "payment_seq", "payment_value"]
    reasons = F.array(
        F.struct(F.lit("duplicate").alias("reason"), (F.col("copies") - 1).alias("copies")),
        F.struct(F.lit("incomplete").alias("reason"), F.when(complete(counted), 0).otherwise(1).cast("long").alias("copies")))
    removed = counted.select(*keep, F.inline(F.filter(reasons, lambda r: r.copies > 0)))
    return expand_copies(removed)


def stage_counts(counted: DataFrame) -> DataFrame:
    """Row counts at each stage of the build, from one pass over counted rows.

    ``joined_rows`` >= ``distinct_rows`` >= ``base_rows`` >= ``unknown_person_rows``;
    ``persons`` is the number of distinct known persons among base rows.
    """
    is_base = complete(counted)
    return counted.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("joined_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(is_base).alias("base_rows"),
        F.count_if(is_base & F.col("customer_unique_id").isNull()).alias("unknown_person_rows"),
        F.count_distinct(F.when(is_base, F.col("customer_unique_id"))).alias("persons"),
    )


__all__ = [
    "REQUIRED_FOR_BASE", "join_customers", "join_payments", "joined_rows",
    "distinct_joined_rows", "dedupe", "drop_incomplete", "base_rows", "paid_orders",
    "counted_rows", "counted_joined_rows", "expand_copies", "cleaning_rejects",
    "stage_counts", "complete",
]
