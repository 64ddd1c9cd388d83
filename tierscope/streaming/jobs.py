"""Streaming jobs that keep the fact table and dashboard figures current.

Each job starts a Structured Streaming query with its progress in a
checkpoint folder; a restarted query resumes from the last committed batch,
so rows are neither lost nor counted twice.

* :func:`start_fact_append` appends base rows to a Parquet table through the
  file sink, whose commit log makes each batch land exactly once.
* :func:`start_revenue_by_state` and :func:`start_kpi_totals` keep running
  aggregates in the state store and write a fresh snapshot of the (small)
  result after every batch.
* :func:`start_customer_features_upsert` keeps per-person totals in the state
  store and puts the persons of each batch in place of their stored rows.
  Replaying a batch writes the same rows, so it changes nothing.
* :func:`start_loyalty_split` keeps the same table; the split is counted from it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierscope.operators.metrics import loyalty_split
from tierscope.sources.parts import read_parts, replace_rows
from tierscope.sources.store import open_table, write_table

PERSON = "customer_unique_id"
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
# Parts of a table of persons; an update rewrites the parts of the persons it has.
TABLE_PARTS = 64


def _writer(df: DataFrame, checkpoint: str, mode: str, name: str | None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.queryName(name) if name else w


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions for a query started inside the block.

    A streaming query copies the session settings when it starts, and a
    stateful query keeps its partition count in its checkpoint for good, so
    the count is chosen once, at the first start, to suit the state size.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _start(writer, df: DataFrame, trigger: dict | None, partitions: int | None,
           path: str | None = None) -> StreamingQuery:
    with _state_partitions(df.sparkSession, partitions):
        w = writer.trigger(**(trigger or DEFAULT_TRIGGER))
        return w.start(path) if path else w.start()


def _snapshot_sink(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table_path)
    return write


# --- fact rows ---------------------------------------------------------------------

def start_fact_append(base_stream: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict | None = None, name: str | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Append every new base row to the Parquet table at ``table_path``, exactly once."""
    w = _writer(base_stream, checkpoint, "append", name).format("parquet")
    return _start(w, base_stream, trigger, state_partitions, table_path)


def read_fact_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The appended fact rows (only files the sink committed)."""
    return spark.read.parquet(table_path)


# --- revenue per state ----------------------------------------------------------------

def start_revenue_by_state(base_stream: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None, name: str | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Running exact revenue per state; a snapshot is stored after every batch."""
    running = base_stream.groupBy("customer_state").agg(F.sum("payment_value").alias("value"))
    w = _writer(running, checkpoint, "complete", name).foreachBatch(_snapshot_sink(table_path))
    return _start(w, base_stream, trigger, state_partitions)


def read_revenue_by_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest revenue-per-state snapshot."""
    return open_table(spark, table_path).select("customer_state", F.col("value").cast("double").alias("value"))


# --- headline totals ----------------------------------------------------------------

def start_kpi_totals(base_stream: DataFrame, table_path: str, checkpoint: str,
                     trigger: dict | None = None, name: str | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Running revenue, distinct persons and distinct orders.

    Each payment becomes one entry for itself, its order and its person; the
    first sighting of an entry counts.  Payments that agree on order and
    number are copies of one another.
    """
    nothing = F.lit(0).cast("decimal(18,2)")

    def entry(metric: str, key: Column, amount: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), key.alias("key"), amount.alias("amount"))

    entries = base_stream.select(F.inline(F.array(
        entry("revenue", F.concat_ws("/", "order_id", "payment_seq"), F.col("payment_value")),
        entry("orders", F.col("order_id"), nothing),
        entry("persons", F.col(PERSON), nothing)))).where(F.col("key").isNotNull())
    running = entries.dropDuplicates(["metric", "key"]).groupBy("metric").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    w = _writer(running, checkpoint, "complete", name).foreachBatch(_snapshot_sink(table_path))
    return _start(w, base_stream, trigger, state_partitions)


def read_kpi_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """One row: total_revenue, total_customers, total_orders."""
    snap = open_table(spark, table_path)
    return snap.agg(
        F.coalesce(F.max(F.when(F.col("metric") == "revenue", F.col("amount"))).cast("double"),
                   F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.max(F.when(F.col("metric") == "persons", F.col("n"))), F.lit(0)).cast("long")
        .alias("total_customers"),
        F.coalesce(F.max(F.when(F.col("metric") == "orders", F.col("n"))), F.lit(0)).cast("long")
        .alias("total_orders"),
    )


# --- person features ------------------------------------------------------------------

def start_customer_features_upsert(base_stream: DataFrame, table_path: str, checkpoint: str,
                                   trigger: dict | None = None, name: str | None = None,
                                   state_partitions: int | None = None,
                                   table_parts: int = TABLE_PARTS) -> StreamingQuery:
    """Keep one row per person current: the persons of a batch replace their stored rows.

    Running totals are added up before the shuffle, so a person with very
    many payments is no burden.  ``table_parts`` is fixed at the first start.
    """
    running = base_stream.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("total_transaction_customer"),
        F.sum("payment_value").alias("total_payment_customer"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_rows(batch, table_path, PERSON, table_parts)

    w = _writer(running, checkpoint, "update", name).foreachBatch(upsert)
    return _start(w, base_stream, trigger, state_partitions)


def read_customer_features(spark: SparkSession, table_path: str) -> DataFrame:
    """Current features, one row per person."""
    return read_parts(spark, table_path).select(PERSON, "total_transaction_customer", "total_payment_customer")


# --- loyalty split ----------------------------------------------------------------------

def start_loyalty_split(base_stream: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict | None = None, name: str | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Keep the table of persons current from which the One-time / Recurring split is counted."""
    return start_customer_features_upsert(base_stream, table_path, checkpoint, trigger, name, state_partitions)


def read_loyalty_split(spark: SparkSession, table_path: str) -> DataFrame:
    """The current split; a status that no person holds has no row."""
    return loyalty_split(read_customer_features(spark, table_path))
