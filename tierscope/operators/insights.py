"""Insight figures: map shading, regional shares and what each tier carries.

Everything here starts from small aggregates (revenue per state, the
per-person table) and joins them to the fixed map and region tables, so the
large base rows are never joined to a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.labels import ONE_TIME, loyalty_status, tier_name
from tierscope.functions.money import revenue, share

PERSON = "customer_unique_id"
# Revenue range mapped to map shading 0..1.
DENSITY_LOW = 0.0
DENSITY_HIGH = 1_000_000.0


def region_codes(shapes: DataFrame) -> DataFrame:
    """(feature_id, region_code) of map features, geometry left out."""
    return shapes.select("feature_id", F.col("properties.sigla").alias("region_code"))


def region_sales_density(shapes: DataFrame, state_revenue: DataFrame,
                         lo: float = DENSITY_LOW, hi: float = DENSITY_HIGH) -> DataFrame:
    """One row per map feature with its state's revenue and shading in 0..1.

    Codes match exactly; regions without sales keep null value and density,
    and revenue of states with no feature drops out.
    """
    sales = state_revenue.where(F.col("customer_state").isNotNull())
    joined = region_codes(shapes).join(
        sales, F.col("region_code") == F.col("customer_state"), "left")
    scaled = (F.col("value") - F.lit(lo)) / F.lit(hi - lo)
    density = F.when(F.col("value").isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), scaled)))
    return joined.select("feature_id", "region_code", F.col("value").cast("double").alias("value"),
                         density.alias("density"))


def unmapped_state_revenue(base: DataFrame, shapes: DataFrame) -> DataFrame:
    """Rows and revenue of states that match no map feature (null state included)."""
    per_state = base.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("payment_value").alias("_value"))
    codes = region_codes(shapes).select("region_code").where(F.col("region_code").isNotNull())
    unmatched = per_state.join(codes, F.col("customer_state") == F.col("region_code"), "left_anti")
    return unmatched.select("customer_state", "rows", F.col("_value").cast("double").alias("value"))


def macro_region_share(base: DataFrame, groups: DataFrame) -> DataFrame:
    """Revenue and share of each macro region; unmatched states form a null group.

    Revenue is summed per state first, then the few state rows are mapped to
    their region, so the region table only ever meets one row per state.
    """
    per_state = base.groupBy("customer_state").agg(F.sum("payment_value").alias("_value"))
    mapped = per_state.join(groups.select("customer_state", "macro_region"), "customer_state", "left")
    per_region = mapped.groupBy("macro_region").agg(F.sum("_value").alias("_value"))
    # The window runs over one row per macro region, a handful of rows.
    everything = Window.partitionBy()
    return per_region.select(
        "macro_region", F.col("_value").cast("double").alias("value"),
        share(F.col("_value"), F.sum("_value").over(everything)).alias("share"))


def tier_loyalty_share(labelled_persons: DataFrame) -> DataFrame:
    """Per (segment, status): known persons and their share of the segment."""
    known = labelled_persons.where(F.col(PERSON).isNotNull())
    counts = known.groupBy("cluster", "name", loyalty_status("total_transaction_customer").alias("status")).agg(
        F.count(F.lit(1)).alias("customers"))
    # At most k segments x 2 statuses rows.
    per_segment = Window.partitionBy("cluster")
    return counts.select("cluster", "name", "status", "customers",
                         share(F.col("customers"), F.sum("customers").over(per_segment)).alias("share"))


def tier_impact(labelled_persons: DataFrame) -> DataFrame:
    """Per segment: persons, share of persons, revenue and share of revenue.

    Unknown persons' rows form one more row with null cluster and 0 persons.
    """
    per_tier = labelled_persons.groupBy("cluster", "name").agg(
        F.count(F.col(PERSON)).alias("customers"),
        F.sum("total_payment_customer").alias("_value"))
    # At most k + 1 rows.
    everything = Window.partitionBy()
    return per_tier.select(
        "cluster", "name", "customers",
        F.coalesce(share(F.col("customers"), F.sum("customers").over(everything)), F.lit(0.0)).alias("customer_share"),
        F.col("_value").cast("double").alias("value"),
        share(F.col("_value"), F.sum("_value").over(everything)).alias("revenue_share"))


def tier_profile(labelled_persons: DataFrame) -> DataFrame:
    """Per segment: persons, base rows, revenue and the range of member features."""
    known = labelled_persons.where(F.col(PERSON).isNotNull() & F.col("cluster").isNotNull())
    return known.groupBy("cluster", "name").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("total_transaction_customer").cast("long").alias("base_rows"),
        revenue("total_payment_customer").alias("revenue"),
        F.min("total_transaction_customer").cast("long").alias("min_count"),
        F.max("total_transaction_customer").cast("long").alias("max_count"),
        F.min("total_payment_customer").cast("decimal(28,2)").alias("min_spend"),
        F.max("total_payment_customer").cast("decimal(28,2)").alias("max_spend"),
    )


def insight_figures(loyalty_by_tier: DataFrame, region_share: DataFrame, impact: DataFrame) -> DataFrame:
    """The three headline insight figures in one row.

    Each input has a handful of rows; they are stacked and folded by one
    global aggregate.
    """
    tier3 = loyalty_by_tier.where(F.col("name") == "Tier 3").select(
        F.lit(1).alias("has_tier3"),
        F.when(F.col("status") == ONE_TIME, F.col("share")).alias("t3_share"))
    top = (region_share.where(F.col("macro_region").isNotNull())
           .orderBy(F.desc("share"), F.asc("macro_region")).limit(1)
           .select(F.col("macro_region").alias("top_region"), F.col("share").alias("top_share")))
    tier1 = impact.where(F.col("name") == "Tier 1").select(
        F.col("customer_share").alias("t1_customers"), F.col("revenue_share").alias("t1_revenue"))
    stacked = tier3.unionByName(top, allowMissingColumns=True).unionByName(tier1, allowMissingColumns=True)
    return stacked.agg(
        F.when(F.max("has_tier3").isNotNull(), F.coalesce(F.max("t3_share"), F.lit(0.0)))
        .alias("tier3_one_time_share"),
        F.max("top_region").alias("top_macro_region"),
        F.max("top_share").alias("top_macro_region_share"),
        F.max("t1_customers").alias("tier1_customer_share"),
        F.max("t1_revenue").alias("tier1_revenue_share"),
    )


def cohort_retention(base: DataFrame) -> DataFrame:
    """How many persons of each month's new ones buy in that and later months.

    A person's cohort is the month of their first purchase.  ``month_offset``
    counts the months since, ``share`` is of all persons of the cohort.
    Purchases shrink to one row per person and month before anything else.
    """
    month = F.trunc(F.col("order_purchase_ts").cast("date"), "month")
    months = base.where(F.col(PERSON).isNotNull()).select(PERSON, month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy(PERSON))
    offset = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    persons = months.withColumn("cohort_month", first).groupBy(
        "cohort_month", offset.cast("int").alias("month_offset")).agg(F.count("*").alias("persons"))
    cohort = F.max("persons").over(Window.partitionBy("cohort_month"))  # all of them buy in the first month
    return persons.withColumn("share", F.col("persons") / cohort)


def first_time_buyers(base: DataFrame, labelled_persons: DataFrame, tier: str = "Tier 3") -> DataFrame:
    """The one purchase of each person of ``tier`` who has a single base row."""
    buyers = labelled_persons.where(
        F.col(PERSON).isNotNull() & (F.col("name") == tier)
        & (loyalty_status("total_transaction_customer") == ONE_TIME)).select(PERSON)
    return base.join(buyers, PERSON).select(PERSON, "customer_id", "order_id", "order_purchase_ts")


def order_problems(purchases: DataFrame, unpaid: DataFrame, day: str) -> DataFrame:
    """One row per order and problem, as seen on ``day``: canceled, unavailable, unpaid or late.

    ``unpaid`` has the ids of unpaid orders.  An order is late if it came after
    the promised day, or has not come although that day is over.  An order
    that was given up has no other problem.
    """
    promised = F.col("order_estimated_delivery_ts").cast("date")
    arrived = F.col("order_delivered_customer_ts").cast("date")
    late = F.when(arrived.isNotNull(), arrived > promised).otherwise(
        (F.col("order_status") != "delivered") & (promised < F.lit(day).cast("date")))
    given_up = F.col("order_status").isin("canceled", "unavailable")
    problems = F.when(given_up, F.array("order_status")).otherwise(F.array_compact(F.array(
        F.when(F.col("is_unpaid"), "unpaid"), F.when(late, "late"))))
    marked = purchases.distinct().join(
        unpaid.select("order_id", F.lit(True).alias("is_unpaid")).distinct(), "order_id", "left")
    return marked.select("order_id", "customer_id", F.explode(problems).alias("problem"), "order_status", "order_purchase_ts")


def tier_order_problems(problems: DataFrame, shoppers: DataFrame, labelled_persons: DataFrame,
                        tier: str = "Tier 1") -> DataFrame:
    """The troubled orders of all accounts of the persons of ``tier``."""
    persons = labelled_persons.where(F.col(PERSON).isNotNull() & (F.col("name") == tier)).select(PERSON)
    accounts = shoppers.select("customer_id", PERSON).distinct().join(persons, PERSON, "left_semi")
    return problems.join(accounts, "customer_id").select(
        "order_id", "problem", PERSON, "order_status", "order_purchase_ts")


def tier_transitions(old_rows: DataFrame, new_rows: DataFrame, old_k: int = 3, new_k: int = 3) -> DataFrame:
    """Persons whose tier differs between two labelled fact tables, with both tier names.

    Persons that only one of the tables has are left out.
    """
    def tiers(rows: DataFrame, k: int, name: str) -> DataFrame:
        return rows.where(F.col(PERSON).isNotNull()).select(PERSON, tier_name("cluster", k).alias(name)).distinct()

    both = tiers(old_rows, old_k, "old_tier").join(tiers(new_rows, new_k, "new_tier"), PERSON)
    return both.where(F.col("old_tier") != F.col("new_tier"))
