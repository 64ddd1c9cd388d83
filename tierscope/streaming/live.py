"""The fact table kept current while accounts, orders and payments all stream in.

Any of the three may arrive first.  Orders and payments wait in the join's
state for their partner, however long it takes, and each pair is appended to
one table; accounts are appended to another.  An account may also come after
the payment, or never, so readers attach accounts to the paid orders when they
open the table: a row shows its account as soon as it has arrived.

Repeated orders and payments are dropped on arrival, repeated accounts when the
table is opened, so accounts need no state.  State is never dropped for age, so
use the RocksDB state store on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierscope.schemas import EXTRACTS, JOINED_COLUMNS
from tierscope.streaming.jobs import start_fact_append
from tierscope.streaming.payments import distinct_payments, first_arrivals

PAID_ORDERS = "paid_orders"
ACCOUNTS = "accounts"


def read_stream(spark: SparkSession, folder: str, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Rows of one extract from Parquet files landing in ``folder``, oldest first."""
    return (spark.readStream.schema(EXTRACTS[source]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def start_live_facts(shoppers: DataFrame, purchases: DataFrame, payments: DataFrame, table_path: str, checkpoint: str,
                     trigger: dict | None = None, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the two queries that store paid orders, each once, and accounts as they arrive.

    Both keep their progress under ``checkpoint`` and go on from there after a stop.
    """
    orders = purchases.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
    paid = first_arrivals(orders, "order_id").join(distinct_payments(payments), "order_id")
    accounts = shoppers.where(F.col("customer_id").isNotNull())
    return [start_fact_append(rows, f"{table_path}/{name}", f"{checkpoint}/{name}", trigger, state_partitions=state_partitions)
            for name, rows in ((PAID_ORDERS, paid), (ACCOUNTS, accounts))]


def read_live_facts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current fact rows; accounts that have not arrived are null."""
    paid, accounts = (spark.read.parquet(f"{table_path}/{name}") for name in (PAID_ORDERS, ACCOUNTS))
    return paid.join(accounts.distinct(), "customer_id", "left").select(*JOINED_COLUMNS)
