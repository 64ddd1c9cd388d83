"""Payments as a stream, joined to the order and account extracts.

New payment files are read with the declared schema in arrival order.  Exact
repeated payment rows are dropped however far apart they arrive: the
deduplication keeps the key and a hash of every distinct payment row it has
seen in the state store (partitioned by row, so it scales out; use the RocksDB
state store for large state).  No watermark is used, so late rows are never dropped.
Each distinct, complete payment is then joined to the static orders (with
their account details): a stream-static inner join, so the static side is
read once per micro-batch plan and never shuffled with the stream.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.ids import pack_ids, unpack_ids, unpacked
from tierscope.schemas import JOINED_COLUMNS, PAYMENTS, PURCHASE_COLUMNS, SHOPPER_COLUMNS
from tierscope.sources.extracts import Extracts


def read_payment_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1,
                        fmt: str = "parquet") -> DataFrame:
    """Stream of payment rows from files landing in ``folder``, oldest first."""
    reader = (spark.readStream.schema(PAYMENTS).format(fmt)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", "false"))
    if fmt == "csv":
        reader = reader.options(header=True, quote='"', escape='"')
    return reader.load(folder)


def order_accounts(extracts: Extracts, columns: Collection[str] | None = None) -> DataFrame:
    """Distinct orders with a non-null account id, with their account details; ids are bytes.

    With ``columns``, only ``order_id`` and those are kept.  Each extract is
    then cut to its key and to them before repeats are removed (see
    ``EXTRACT_KEYS``).
    """
    orders = extracts.purchases.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
    accounts = extracts.shoppers
    kept = [c for c in (*PURCHASE_COLUMNS, *SHOPPER_COLUMNS) if columns is None or c == "order_id" or c in columns]
    orders, accounts = (df.select(*[c for c in df.columns if c in kept or c in ("order_id", "customer_id")])
                        for df in (orders, accounts))
    return pack_ids(orders).distinct().join(pack_ids(accounts).distinct(), on="customer_id", how="left").select(*kept)


def snapshot_order_accounts(spark: SparkSession, extracts: Extracts, folder: str,
                            buckets: int | None = None, table: str | None = None,
                            columns: Collection[str] | None = None) -> DataFrame:
    """Write the static side once to ``folder`` and read it back.

    Every micro-batch joins against this table instead of re-running the
    order and account deduplication; the written table also cuts the
    lineage, so a lost executor re-reads files rather than recomputing it.
    Take a new snapshot when the order or account extracts change.

    Small micro-batches are broadcast to the snapshot by Spark's own size
    check, so the snapshot is never shuffled.  For large micro-batches pass
    ``buckets`` (at least the query's shuffle partitions) and a ``table``
    name: the snapshot is then stored bucketed by ``order_id`` in the session
    catalog, and each batch shuffles only its own rows to meet it.

    A job that needs few order and account columns can name them in
    ``columns``; the snapshot then holds these and ``order_id``.
    """
    rows = order_accounts(extracts, columns)
    if buckets is None:
        unpack_ids(rows).write.mode("errorifexists").parquet(folder)
        return spark.read.parquet(folder)
    if not table:
        raise ValueError("a bucketed snapshot needs a table name")
    # Dealt out as the buckets are, so that each bucket is one file.
    dealt = unpack_ids(rows.repartition(int(buckets), unpacked("order_id")))
    (dealt.write.mode("errorifexists").bucketBy(int(buckets), "order_id").sortBy("order_id")
     .option("path", folder).saveAsTable(table))
    return spark.table(table)


def first_arrivals(rows: DataFrame, *key: str) -> DataFrame:
    """Each distinct row once across the whole stream.

    The state keeps the ``key`` columns and one hash of the whole row instead
    of the row itself.  Rows that share a key but differ elsewhere all pass.
    """
    # The hash skips nulls, so they are told apart by flags.
    whole = F.xxhash64(*rows.columns, *[F.isnull(c) for c in rows.columns])
    return rows.withColumn("row_hash", whole).dropDuplicates([*key, "row_hash"]).drop("row_hash")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Complete payment rows, each distinct row once across the whole stream."""
    complete = payments.where(F.col("payment_value").isNotNull() & F.col("order_id").isNotNull())
    return first_arrivals(complete, "order_id", "payment_seq")


def stream_base_rows(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Base rows as payments arrive: distinct complete payments of known orders, with the columns that ``orders`` has."""
    joined = distinct_payments(payments).join(orders, on="order_id", how="inner")
    return joined.select(*[c for c in JOINED_COLUMNS if c in joined.columns])
