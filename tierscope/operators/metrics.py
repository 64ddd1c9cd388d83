"""Dashboard metrics over the base rows: totals, states, tiers and loyalty.

All results are small aggregates.  Sums run as partial aggregates in every
task before one shuffle, so a state or person holding a large share of rows
costs no more than any other.  Tier and loyalty results aggregate the
per-person table (one row per person) rather than the base rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.labels import (
    localize_status,
    localize_tier,
    loyalty_status,
    series_name,
    tier_name,
)
from tierscope.functions.money import revenue, total_or_zero
from tierscope.functions.text import plain_code, plain_name
from tierscope.operators.kmeans import Segments

PERSON = "customer_unique_id"
SAMPLE_SIZE = 5000
# Tasks that merge the first rows of all others.
MERGE_TASKS = 32


# --- totals -----------------------------------------------------------------

def total_revenue(base: DataFrame) -> DataFrame:
    """Exact sum of ``payment_value`` as a double; 0 for no rows."""
    return base.agg(total_or_zero("payment_value").alias("total_revenue"))


def total_customers(base: DataFrame) -> DataFrame:
    """Distinct known persons among the base rows."""
    return base.agg(F.count_distinct(PERSON).alias("total_customers"))


def total_orders(base: DataFrame) -> DataFrame:
    """Distinct orders among the base rows, unknown persons' included."""
    return base.agg(F.count_distinct("order_id").alias("total_orders"))


def kpi_totals(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """The three headline totals, from per-person totals and the ids of paid orders.

    ``persons`` has one row for each person and one for unknown persons, so
    revenue and persons need no second look at the payments.
    """
    of_persons = persons.agg(total_or_zero("total_payment_customer").alias("total_revenue"),
                             F.count(PERSON).alias("total_customers"))
    totals = of_persons.unionByName(total_orders(orders), allowMissingColumns=True)
    return totals.agg(*[F.max(c).alias(c) for c in totals.columns])


def approx_distinct(column: str, lg_config_k: int) -> Column:
    """HyperLogLog estimate of distinct non-null values (Apache DataSketches).

    Each task builds one fixed-size sketch (2^lg_config_k registers), and
    sketches merge in the final aggregate, so memory and shuffle stay the
    same however many rows there are.  The relative standard error is
    about 1.04 / sqrt(2^lg_config_k): 0.4% at 16, 0.8% at 14.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k))


def approx_total_customers(rows: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct known persons, within about 0.4%; repeated rows do no harm."""
    return rows.agg(approx_distinct(PERSON, lg_config_k).alias("total_customers"))


def approx_total_orders(rows: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct orders, within about 0.4%; repeated rows do no harm."""
    return rows.agg(approx_distinct("order_id", lg_config_k).alias("total_orders"))


def approx_customers_by_state(base: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct persons per state, states as stored, null as one row."""
    return base.groupBy("customer_state").agg(
        approx_distinct(PERSON, lg_config_k).alias("customers"))


# --- months and payment types -------------------------------------------------

def monthly_revenue(base: DataFrame) -> DataFrame:
    """``value``, ``orders`` and ``new_persons`` per month of purchase."""
    month = F.trunc(F.col("order_purchase_ts").cast("date"), "month")
    months = base.groupBy(month.alias("month")).agg(
        revenue("payment_value").alias("value"), F.count_distinct("order_id").alias("orders"))
    first = base.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(F.min("order_purchase_ts").alias("order_purchase_ts"))
    new = first.groupBy(month.alias("month")).agg(F.count("*").alias("new_persons"))
    return months.join(new, "month", "left").na.fill(0, ["new_persons"])


def revenue_by_payment_type(base: DataFrame) -> DataFrame:
    """``value``, ``payments`` and ``orders`` per payment type."""
    return base.groupBy("payment_type").agg(
        revenue("payment_value").alias("value"), F.count("*").alias("payments"),
        F.count_distinct("order_id").alias("orders"))


# --- states -----------------------------------------------------------------

def revenue_by_state(base: DataFrame) -> DataFrame:
    """Exact revenue per ``customer_state`` as stored (null state is one row)."""
    return base.groupBy("customer_state").agg(revenue("payment_value").alias("value"))


def top_states(state_revenue: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` states with most revenue, ranked 1..n; ties by state, nulls last."""
    ordered = state_revenue.orderBy(F.desc("value"), F.asc_nulls_last("customer_state")).limit(n)
    # Ranked after the limit, so the one window partition holds at most n rows.
    by_value = Window.orderBy(F.desc("value"), F.asc_nulls_last("customer_state"))
    return ordered.select(F.row_number().over(by_value).cast("int").alias("rank"),
                          "customer_state", "value")


def revenue_by_city(base: DataFrame) -> DataFrame:
    """Exact revenue per city and state after a clean-up of both names.

    Case, accents and white space don't tell cities apart.  Amounts are summed
    per spelling first, so only one row for each of them is cleaned.
    """
    spellings = base.groupBy("customer_city", "customer_state").agg(F.sum("payment_value").alias("value"))
    return spellings.groupBy(plain_name("customer_city").alias("city"), plain_code("customer_state").alias("state")).agg(
        revenue("value").alias("value"))


# --- persons, tiers and loyalty -----------------------------------------------

def label_persons(persons: DataFrame, segments: Segments | None,
                  names: dict[int, str] | None = None) -> DataFrame:
    """Per-person rows with ``cluster`` and ``name``; unknown persons get nulls.

    Names default to ``Tier 1`` for the highest-spend cluster down to
    ``Tier k``; ``names`` maps cluster ids to other names (an unmapped id
    gets a null name).
    """
    if segments is None:
        cluster = F.lit(None).cast("int")
    else:
        cluster = F.when(F.col(PERSON).isNotNull(), segments.cluster_of())
    labelled = persons.withColumn("cluster", cluster)
    if names is not None:
        lookup = F.create_map(*[x for c, n in sorted(names.items()) for x in (F.lit(c), F.lit(n))])
        return labelled.withColumn("name", F.try_element_at(lookup, F.col("cluster")))
    k = segments.k if segments is not None else 3
    return labelled.withColumn("name", tier_name("cluster", k))


def revenue_by_tier(labelled_persons: DataFrame) -> DataFrame:
    """Revenue per cluster; unknown persons form one more row with null cluster."""
    return labelled_persons.groupBy("cluster", "name").agg(
        revenue("total_payment_customer").alias("value")).select("cluster", "name", "value")


def loyalty_split(persons: DataFrame, count_column: str = "total_transaction_customer") -> DataFrame:
    """Known persons per status: One-time (count 1) or Recurring."""
    known = persons.where(F.col(PERSON).isNotNull())
    return known.groupBy(loyalty_status(count_column).alias("status")).agg(
        F.count(F.lit(1)).alias("count"))


def kpi_summary(totals: DataFrame, tiers: DataFrame, loyalty: DataFrame) -> DataFrame:
    """One row: the three totals plus the tier and loyalty lists.

    The inputs are one-row and few-row frames; they are stacked and folded by
    a single global aggregate, so no join is needed.
    """
    stacked = (
        totals.select(F.lit("totals").alias("kind"), "total_revenue", "total_customers",
                      "total_orders", F.lit(None).cast("struct<name:string,value:double>").alias("tier"),
                      F.lit(None).cast("struct<status:string,count:bigint>").alias("loyal"))
        .unionByName(tiers.select(F.lit("tier").alias("kind"), F.lit(None).cast("double").alias("total_revenue"),
                                  F.lit(None).cast("long").alias("total_customers"),
                                  F.lit(None).cast("long").alias("total_orders"),
                                  F.struct("name", "value").alias("tier"),
                                  F.lit(None).cast("struct<status:string,count:bigint>").alias("loyal")))
        .unionByName(loyalty.select(F.lit("loyal").alias("kind"), F.lit(None).cast("double").alias("total_revenue"),
                                    F.lit(None).cast("long").alias("total_customers"),
                                    F.lit(None).cast("long").alias("total_orders"),
                                    F.lit(None).cast("struct<name:string,value:double>").alias("tier"),
                                    F.struct("status", "count").alias("loyal")))
    )
    return stacked.agg(
        F.coalesce(F.max("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.max("total_customers"), F.lit(0)).cast("long").alias("total_customers"),
        F.coalesce(F.max("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.sort_array(F.collect_list("tier")).alias("revenue_by_tier"),
        F.sort_array(F.collect_list("loyal")).alias("loyalty_split"),
    )


def localize_labels(tiers: DataFrame, loyalty: DataFrame) -> DataFrame:
    """Tier and status labels with their Indonesian dashboard text."""
    t = tiers.select(F.lit("tier").alias("kind"), F.col("name").alias("label"),
                     localize_tier("name").alias("localized"), F.col("value").cast("double").alias("value"))
    s = loyalty.select(F.lit("status").alias("kind"), F.col("status").alias("label"),
                       localize_status("status").alias("localized"), F.col("count").cast("double").alias("value"))
    return t.unionByName(s)


# --- scatter sample -----------------------------------------------------------

def top_rows(rows: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``, found in two steps.

    Each task keeps its own first ``n``; a fixed number of tasks share what is
    left and keep ``n`` each.  So the last task's input does not grow with the
    number of tasks.
    """
    # The low 33 bits number the rows within a task.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    kept = rows.sortWithinPartitions(*order).withColumn("_place", place).where(F.col("_place") < n).drop("_place")
    return kept.repartition(MERGE_TASKS, *order).orderBy(*order).limit(n)


def first_rows(base: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``n`` base rows of known persons by (order_id, payment_seq)."""
    known = base.where(F.col(PERSON).isNotNull()).select(PERSON, "order_id", "payment_seq")
    return top_rows(known, ["order_id", "payment_seq"], n)


def random_rows(base: DataFrame, n: int = SAMPLE_SIZE, seed: int | None = 42) -> DataFrame:
    """``n`` base rows of known persons drawn uniformly without replacement.

    Every row gets a uniform random key and the ``n`` least keys are kept.
    """
    known = base.where(F.col(PERSON).isNotNull()).select(PERSON, "order_id", "payment_seq")
    key = F.rand(seed) if seed is not None else F.rand()
    return top_rows(known.withColumn("_key", key), ["_key"], n).drop("_key")


def sample_points(rows: DataFrame, persons: DataFrame, segments: Segments | None) -> DataFrame:
    """Features and cluster of each sampled row; persons repeat once per row.

    ``rows`` holds at most the sample size, a proven bound, so it is
    broadcast to the per-person table instead of shuffling that table.
    """
    joined = persons.join(F.broadcast(rows.select(PERSON)), on=PERSON, how="inner")
    cluster = segments.cluster_of() if segments is not None else F.lit(None).cast("int")
    return joined.select(
        F.col("total_transaction_customer").cast("long").alias("total_transaction_customer"),
        F.col("total_payment_customer").cast("double").alias("total_payment_customer"),
        cluster.alias("cluster"),
    )


def cluster_series(points: DataFrame, k: int = 3) -> DataFrame:
    """One row per cluster: its series name and list of [count, spend] pairs."""
    pair = F.array(F.col("total_transaction_customer").cast("double"),
                   F.col("total_payment_customer").cast("double"))
    return points.groupBy("cluster").agg(F.collect_list(pair).alias("points")).select(
        "cluster", series_name("cluster", k).alias("series"), "points")


