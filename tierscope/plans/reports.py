"""Ready-to-run reports: each takes a session and the folder of the extracts.

Every function here reads the extracts (``shoppers``, ``purchases``,
``payments`` and, where needed, ``state_groups`` and ``state_shapes``) from
``source_dir`` and returns a DataFrame; nothing is collected except the few
centroid rows of a K-Means fit.  They are the entry points a scheduler or a
notebook calls; the operators they compose live in :mod:`tierscope.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.text import stringify
from tierscope.operators import audit, features, insights, kmeans, metrics, prepare, repurchase
from tierscope.operators.kmeans import Segments
from tierscope.plans import dashboard, endpoints
from tierscope.plans.build import build_analytics_base as run_build_job
from tierscope.session import checkpointed, work_folder
from tierscope.sources.extracts import Extracts, load_extracts, read_table, validate_sources
from tierscope.sources.records import to_json_records
from tierscope.sources.store import open_documents, open_table

PERSON = "customer_unique_id"


# --- shared inputs -------------------------------------------------------------

def extracts(spark: SparkSession, source_dir: str) -> Extracts:
    """The three extracts of ``source_dir``, checked and read with declared schemas."""
    return load_extracts(spark, source_dir)


def base(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Base rows; with ``columns``, only those columns (read and shuffled alone)."""
    ex = extracts(spark, source_dir)
    return prepare.base_rows(ex.purchases, ex.shoppers, ex.payments, list(columns) or None)


# Columns the per-person reports need from the base rows.
PERSON_COLUMNS = (PERSON, "payment_value")


def fitted_segments(persons: DataFrame, method: str = "exact", k: int = 3, seed: int = 42) -> Segments | None:
    """Fit on the known persons' weighted points.

    The points are checkpointed, which leaves them in as few partitions as
    they need; a cache would keep all shuffle partitions for every round.
    """
    points = checkpointed(kmeans.person_points(persons.where(F.col(PERSON).isNotNull())))
    return kmeans.fit_segments(points, k=k, method=method, seed=seed)


def person_table(rows: DataFrame) -> DataFrame:
    """Per-person totals (plus the unknown-person row), written once to the checkpoint folder.

    Tier reports read this table several times (to fit, to label, to count
    loyalty); the checkpoint runs the joins behind it once and cuts the
    lineage, so a lost executor re-reads files instead of re-joining.
    """
    return checkpointed(features.person_totals(rows))


def segmented(spark: SparkSession, source_dir: str, *columns: str,
              method: str = "exact") -> tuple[DataFrame, DataFrame, Segments | None]:
    """Base rows (with ``columns``), the checkpointed person table and its segments."""
    rows = base(spark, source_dir, *(columns or PERSON_COLUMNS))
    persons = person_table(rows)
    return rows, persons, fitted_segments(persons, method)


def labelled_persons(spark: SparkSession, source_dir: str, method: str = "exact") -> DataFrame:
    """The person table with each person's segment and tier name."""
    _, persons, segments = segmented(spark, source_dir, method=method)
    return metrics.label_persons(persons, segments)


def segment_frame(spark: SparkSession, source_dir: str, method: str) -> DataFrame:
    """One row per fitted segment: centroid, persons, weight and inertia."""
    _, _, segments = segmented(spark, source_dir, method=method)
    if segments is None:
        return spark.createDataFrame([], kmeans.SEGMENT_SCHEMA)
    return segments.to_frame(spark)


# --- joins and cleaning ---------------------------------------------------------

def join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with its account details (left join; unknown or null accounts keep nulls, repeats multiply)."""
    ex = extracts(spark, source_dir)
    return prepare.join_customers(ex.purchases, ex.shoppers)


def join_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows fanned out to one row per payment, unpaid orders kept with null payment columns, repeats kept."""
    ex = extracts(spark, source_dir)
    return prepare.joined_rows(ex.purchases, ex.shoppers, ex.payments)


def dedupe_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The joined rows with exact repeats removed (nulls compare equal)."""
    ex = extracts(spark, source_dir)
    return prepare.distinct_joined_rows(ex.purchases, ex.shoppers, ex.payments)


def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base rows: distinct joined rows with account id, order id and amount all present."""
    return base(spark, source_dir)


def cleaning_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every joined row cleaning removes, with reason ``duplicate`` or ``incomplete``."""
    ex = extracts(spark, source_dir)
    counted = prepare.counted_joined_rows(ex.purchases, ex.shoppers, ex.payments, ["payment_value"])
    return prepare.cleaning_rejects(counted)


def build_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts after the joins, after deduplication, after cleaning; unknown-person rows; persons."""
    ex = extracts(spark, source_dir)
    return prepare.stage_counts(prepare.counted_joined_rows(
        ex.purchases, ex.shoppers, ex.payments, [PERSON, "payment_value"]))


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per required source column: expected type, type found, and whether it is usable."""
    paths = {s: f"{source_dir.rstrip('/')}/{s}.parquet" for s in ("shoppers", "purchases", "payments")}
    return validate_sources(spark, paths)


def stringify_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base rows with every timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff`` text, nulls kept."""
    return stringify(base(spark, source_dir))


# --- person features --------------------------------------------------------------

def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person: base rows (payments) and exact total spend."""
    return features.customer_features(base(spark, source_dir, *PERSON_COLUMNS))


def customer_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person: distinct orders paid, so split payments count once."""
    return features.customer_order_count(base(spark, source_dir, PERSON, "order_id"))


def customer_txn_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each base row with its person's transaction count (null for unknown persons)."""
    rows = features.with_transaction_count(base(spark, source_dir, "order_id", "payment_seq", *PERSON_COLUMNS))
    return rows.select("order_id", "payment_seq", PERSON, "total_transaction_customer")


def customer_payment_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each base row with its person's exact total spend (null for unknown persons)."""
    rows = features.with_payment_total(base(spark, source_dir, "order_id", "payment_seq", *PERSON_COLUMNS))
    return rows.select("order_id", "payment_seq", PERSON, "total_payment_customer")


def feature_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two clustering features, as doubles, once per base row of a known person."""
    return features.feature_projection(base(spark, source_dir, *PERSON_COLUMNS))


def person_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person in the account extract: accounts, accounts that ordered, and distinct orders."""
    ex = extracts(spark, source_dir)
    return features.person_accounts(ex.shoppers, ex.purchases)


# --- totals and states --------------------------------------------------------------

def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact sum of all base payment values, as a double (0 when empty)."""
    return metrics.total_revenue(base(spark, source_dir, "payment_value"))


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct known persons among the base rows."""
    return metrics.total_customers(base(spark, source_dir, PERSON))


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders among the base rows."""
    return metrics.total_orders(base(spark, source_dir, "order_id"))


def paying_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person and state of the account behind each paid order, repeats included; null for unknown accounts."""
    ex = extracts(spark, source_dir)
    orders = prepare.paid_orders(ex.purchases, ex.payments).select("customer_id")
    return orders.join(ex.shoppers.select("customer_id", PERSON, "customer_state"), on="customer_id", how="left")


def approx_total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct persons (about 0.4% error)."""
    return metrics.approx_total_customers(paying_accounts(spark, source_dir))


def approx_total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct paid orders (about 0.4% error)."""
    ex = extracts(spark, source_dir)
    return metrics.approx_total_orders(prepare.paid_orders(ex.purchases, ex.payments))


def approx_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct persons per state, states as stored."""
    return metrics.approx_customers_by_state(paying_accounts(spark, source_dir))


STATE_COLUMNS = ("customer_state", "payment_value")


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact revenue per state as stored (case and spaces kept); null state is one row."""
    return metrics.revenue_by_state(base(spark, source_dir, *STATE_COLUMNS))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and new persons per purchase month.

    A person is new in the month of their earliest paid order.  Unknown
    persons count in revenue and orders only.
    """
    rows = base(spark, source_dir, "order_id", PERSON, "order_purchase_ts", "payment_value")
    return metrics.monthly_revenue(rows)


def revenue_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, payments and orders per payment type; an order counts under each type it was paid with."""
    return metrics.revenue_by_payment_type(base(spark, source_dir, "order_id", "payment_type", "payment_value"))


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per city and state, all spellings of a city counted together."""
    return metrics.revenue_by_city(base(spark, source_dir, "customer_city", "customer_state", "payment_value"))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first purchase: how many of its persons buy in each later month."""
    return insights.cohort_retention(base(spark, source_dir, PERSON, "order_purchase_ts"))


def top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five states with the most revenue, ranked; ties by state, null last."""
    return metrics.top_states(metrics.revenue_by_state(base(spark, source_dir, *STATE_COLUMNS)))


def json_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per state as JSON objects, null state written as JSON null."""
    return to_json_records(metrics.revenue_by_state(base(spark, source_dir, *STATE_COLUMNS)))


def region_sales_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each map region with its state's revenue and shading in 0..1 (null without sales)."""
    shapes = read_table(spark, source_dir, "state_shapes")
    return insights.region_sales_density(shapes, metrics.revenue_by_state(base(spark, source_dir, *STATE_COLUMNS)))


def unmapped_state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and revenue of states that match no map region, which the map cannot show."""
    shapes = read_table(spark, source_dir, "state_shapes")
    return insights.unmapped_state_revenue(base(spark, source_dir, *STATE_COLUMNS), shapes)


def macro_region_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and revenue share per macro region of states; unmatched states form a null group."""
    groups = read_table(spark, source_dir, "state_groups")
    return insights.macro_region_share(base(spark, source_dir, *STATE_COLUMNS), groups)


# --- loyalty ----------------------------------------------------------------------

def loyalty_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons who paid once (one base row) against those with more."""
    return metrics.loyalty_split(features.customer_features(base(spark, source_dir, *PERSON_COLUMNS)))


def loyalty_split_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons with one distinct order against those with more."""
    orders = features.customer_order_count(base(spark, source_dir, PERSON, "order_id"))
    return metrics.loyalty_split(orders, "total_orders_customer")


# --- segments ----------------------------------------------------------------------

def kmeans_fit_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact segments: farthest-first seeds, Lloyd rounds to a fixed point, numbered by spend."""
    return segment_frame(spark, source_dir, "exact")


def kmeans_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best of ten starts (nine k-means++, one farthest-first) on the weighted person points."""
    return segment_frame(spark, source_dir, "multistart")


def kmeans_fit_sampled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments fitted on a sample of persons that keeps the dominant ones, measured on all persons."""
    return segment_frame(spark, source_dir, "sampled")


def kmeans_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each base row with its person's exact segment and tier name (null for unknown persons)."""
    rows, persons, segments = segmented(spark, source_dir, "order_id", "payment_seq", *PERSON_COLUMNS)
    labelled = metrics.label_persons(persons.where(F.col(PERSON).isNotNull()), segments)
    joined = rows.select("order_id", "payment_seq", PERSON).join(
        labelled.select(PERSON, "cluster", "name"), on=PERSON, how="left")
    return joined.select("order_id", "payment_seq", PERSON, "cluster", "name")


def elbow_rows(spark: SparkSession, source_dir: str) -> list[tuple[int, float]]:
    """(k, inertia) of the exact segments for k = 1..5."""
    persons = person_table(base(spark, source_dir, *PERSON_COLUMNS)).where(F.col(PERSON).isNotNull())
    return kmeans.elbow_rows(checkpointed(kmeans.person_points(persons)), range(1, 6))


def elbow_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inertia of the exact segments for k = 1..5, the data behind the elbow chart."""
    return spark.createDataFrame(elbow_rows(spark, source_dir), "k INT, inertia DOUBLE")


def revenue_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per exact segment, plus one row for unknown persons."""
    return metrics.revenue_by_tier(labelled_persons(spark, source_dir))


def tier_loyalty_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment and loyalty status: persons and their share of the segment."""
    return insights.tier_loyalty_share(labelled_persons(spark, source_dir))


def tier_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: persons, share of persons, revenue, share of revenue."""
    return insights.tier_impact(labelled_persons(spark, source_dir))


def tier_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: persons, base rows, revenue and the range of members' features."""
    return insights.tier_profile(labelled_persons(spark, source_dir))


def first_time_buyer_followup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-time buyers of the lowest segment, with their only purchase."""
    rows, persons, segments = segmented(spark, source_dir, "customer_id", "order_id", "order_purchase_ts",
                                        *PERSON_COLUMNS)
    return insights.first_time_buyers(rows, metrics.label_persons(persons, segments))


def repurchase_scores(spark: SparkSession, source_dir: str, learn_day: str = "2023-01-01",
                      score_day: str = "2023-07-01") -> DataFrame:
    """Each person's chance of buying again in the half year from ``score_day`` on, learned from the one before."""
    rows = base(spark, source_dir, PERSON, "order_id", "order_purchase_ts", "loaded_ts")
    return repurchase.repurchase_scores(rows, learn_day, score_day)


def tier1_order_problems(spark: SparkSession, source_dir: str, day: str = "2025-01-01") -> DataFrame:
    """Canceled, unavailable, unpaid and late orders of top-tier persons, as seen on ``day``."""
    ex = extracts(spark, source_dir)
    problems = insights.order_problems(ex.purchases, audit.unpaid_orders(ex.purchases, ex.payments), day)
    return insights.tier_order_problems(problems, ex.shoppers, labelled_persons(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: the three totals plus the tier revenue and loyalty lists."""
    _, persons, segments = segmented(spark, source_dir)
    labelled = metrics.label_persons(persons, segments)
    ex = extracts(spark, source_dir)
    orders = prepare.paid_orders(ex.purchases, ex.payments)
    return metrics.kpi_summary(metrics.kpi_totals(persons, orders), metrics.revenue_by_tier(labelled),
                               metrics.loyalty_split(persons))


def localize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tier and loyalty labels with their Indonesian dashboard text."""
    _, persons, segments = segmented(spark, source_dir)
    labelled = metrics.label_persons(persons, segments)
    return metrics.localize_labels(metrics.revenue_by_tier(labelled), metrics.loyalty_split(persons))


def insight_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tier 3 one-time share, the leading macro region and its share, Tier 1 shares."""
    totals = checkpointed(features.person_state_totals(base(spark, source_dir, "customer_state", *PERSON_COLUMNS)))
    persons = checkpointed(features.persons_over_states(totals))
    labelled = metrics.label_persons(persons, fitted_segments(persons))
    groups = read_table(spark, source_dir, "state_groups")
    return insights.insight_figures(insights.tier_loyalty_share(labelled),
                                    insights.macro_region_share(totals, groups),
                                    insights.tier_impact(labelled))


def _sample(spark: SparkSession, source_dir: str, random: bool) -> DataFrame:
    """Features and segment of 5,000 base rows: the first ones, or a uniform draw."""
    rows, persons, segments = segmented(spark, source_dir, "order_id", "payment_seq", *PERSON_COLUMNS)
    picked = metrics.random_rows(rows) if random else metrics.first_rows(rows)
    return metrics.sample_points(picked, persons.where(F.col(PERSON).isNotNull()), segments)


def cluster_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features and segment of the first 5,000 base rows of known persons by order and payment."""
    return _sample(spark, source_dir, random=False)


def cluster_sample_random(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features and segment of 5,000 base rows of known persons drawn uniformly at random."""
    return _sample(spark, source_dir, random=True)


def cluster_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scatter sample split into one list of [count, spend] points per segment."""
    return metrics.cluster_series(_sample(spark, source_dir, random=False))


# --- audits -------------------------------------------------------------------------

def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct payment rows whose order is in no order row, with how often each occurs."""
    ex = extracts(spark, source_dir)
    return audit.orphan_payments(ex.payments, ex.purchases)


def unpaid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no payment carrying an amount, once each."""
    ex = extracts(spark, source_dir)
    return audit.unpaid_orders(ex.purchases, ex.payments)


def unknown_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid orders of accounts missing from the account extract, with payments and revenue."""
    return audit.unknown_customer_orders(
        base(spark, source_dir, "order_id", "customer_id", *PERSON_COLUMNS))


# --- the batch job and the API answers ---------------------------------------------

def build_analytics_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the build into a new folder under the shared work folder; return the stored table."""
    out = work_folder(spark, "build")
    result = run_build_job(spark, extracts(spark, source_dir), out, method="multistart")
    return open_table(spark, result.fact_path)


def _built_with_exact_segments(spark: SparkSession, source_dir: str) -> str:
    """Build into a new work folder with the exact segments; return the fact table path."""
    out = work_folder(spark, "build")
    return run_build_job(spark, extracts(spark, source_dir), out, method="exact").fact_path


def kpi_endpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """The KPI record as one JSON document, read from a freshly stored fact table."""
    return endpoints.kpi_document(spark, _built_with_exact_segments(spark, source_dir))


def clusters_endpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scatter sample as JSON records, read from a freshly stored fact table."""
    return endpoints.scatter_records(spark, _built_with_exact_segments(spark, source_dir))


def geospatial_endpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per state as JSON records, read from a freshly stored fact table."""
    return endpoints.geospatial_records(spark, _built_with_exact_segments(spark, source_dir))


def elbow_endpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """The elbow curve as one JSON document with parallel k and inertia lists."""
    return endpoints.elbow_document(spark, elbow_rows(spark, source_dir))


def publish_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build once, publish every document of the dashboard, and return them as stored."""
    shapes = read_table(spark, source_dir, "state_shapes")
    return open_documents(spark, dashboard.publish_dashboard(
        spark, extracts(spark, source_dir), shapes, work_folder(spark, "dashboard")))
