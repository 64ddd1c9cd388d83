"""Expected-result SQL for the reports, written for DuckDB over the raw tables.

Each constant states, in plain SQL over views named ``shoppers``,
``purchases``, ``payments``, ``state_groups`` and ``state_shapes``, what the
report of the same name in :mod:`tierscope.plans.reports` returns.  The SQL
follows the definitions literally (join, then remove repeats, then drop
incomplete rows), so comparing it with the Spark plans, which remove repeats
before joining, checks that the rewrites keep the results.
"""

from __future__ import annotations

# Base rows and person features, as shared common table expressions.
BASE_CTES = """
WITH joined AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_ts, o.order_approved_ts,
         o.order_delivered_carrier_ts, o.order_delivered_customer_ts, o.order_estimated_delivery_ts,
         a.customer_unique_id, a.customer_zip_code_prefix, a.customer_city, a.customer_state,
         p.payment_seq, p.payment_type, p.payment_installments, p.payment_value, p.loaded_ts
  FROM purchases o
  LEFT JOIN shoppers a ON o.customer_id = a.customer_id
  LEFT JOIN payments p ON o.order_id = p.order_id
),
deduped AS (SELECT DISTINCT * FROM joined),
base AS (
  SELECT * FROM deduped
  WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND payment_value IS NOT NULL
),
features AS (
  SELECT customer_unique_id,
         COUNT(*) AS total_transaction_customer,
         SUM(payment_value) AS total_payment_customer
  FROM base WHERE customer_unique_id IS NOT NULL
  GROUP BY customer_unique_id
),
state_revenue AS (
  SELECT customer_state, CAST(SUM(payment_value) AS DOUBLE) AS value
  FROM base GROUP BY customer_state
)
"""

JOIN_CUSTOMERS = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_ts, o.order_approved_ts,
       o.order_delivered_carrier_ts, o.order_delivered_customer_ts, o.order_estimated_delivery_ts,
       a.customer_unique_id, a.customer_zip_code_prefix, a.customer_city, a.customer_state
FROM purchases o LEFT JOIN shoppers a ON o.customer_id = a.customer_id
"""

JOIN_PAYMENTS = BASE_CTES + "SELECT * FROM joined"

DEDUPE_ROWS = BASE_CTES + "SELECT * FROM deduped"

DROP_INCOMPLETE = BASE_CTES + "SELECT * FROM base"

CUSTOMER_FEATURES = BASE_CTES + "SELECT * FROM features"

CUSTOMER_TXN_COUNT = BASE_CTES + """
SELECT b.order_id, b.payment_seq, b.customer_unique_id, f.total_transaction_customer
FROM base b LEFT JOIN features f ON b.customer_unique_id = f.customer_unique_id
"""

CUSTOMER_PAYMENT_TOTAL = BASE_CTES + """
SELECT b.order_id, b.payment_seq, b.customer_unique_id, f.total_payment_customer
FROM base b LEFT JOIN features f ON b.customer_unique_id = f.customer_unique_id
"""

CUSTOMER_ORDER_COUNT = BASE_CTES + """
SELECT customer_unique_id, COUNT(DISTINCT order_id) AS total_orders_customer
FROM base WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
"""

FEATURE_PROJECTION = BASE_CTES + """
SELECT CAST(f.total_transaction_customer AS DOUBLE) AS total_transaction_customer,
       CAST(f.total_payment_customer AS DOUBLE) AS total_payment_customer
FROM base b JOIN features f ON b.customer_unique_id = f.customer_unique_id
"""

PERSON_ACCOUNTS = """
SELECT s.customer_unique_id,
       COUNT(DISTINCT s.customer_id) AS accounts,
       COUNT(DISTINCT CASE WHEN o.order_id IS NOT NULL THEN s.customer_id END) AS ordering_accounts,
       COUNT(DISTINCT o.order_id) AS orders
FROM shoppers s LEFT JOIN purchases o ON s.customer_id = o.customer_id
GROUP BY s.customer_unique_id
"""

TOTAL_REVENUE = BASE_CTES + """
SELECT CAST(COALESCE(SUM(payment_value), 0) AS DOUBLE) AS total_revenue FROM base
"""

TOTAL_CUSTOMERS = BASE_CTES + """
SELECT COUNT(DISTINCT customer_unique_id) AS total_customers FROM base
"""

TOTAL_ORDERS = BASE_CTES + """
SELECT COUNT(DISTINCT order_id) AS total_orders FROM base
"""

REVENUE_BY_STATE = BASE_CTES + "SELECT * FROM state_revenue"

TOP_STATES = BASE_CTES + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value DESC, customer_state ASC NULLS LAST) AS INTEGER) AS rank,
       customer_state, value
FROM state_revenue
QUALIFY rank <= 5
"""

LOYALTY_SPLIT = BASE_CTES + """
SELECT CASE WHEN total_transaction_customer = 1 THEN 'One-time' ELSE 'Recurring' END AS status,
       COUNT(*) AS count
FROM features GROUP BY 1
"""

LOYALTY_SPLIT_BY_ORDERS = BASE_CTES + """
SELECT CASE WHEN n = 1 THEN 'One-time' ELSE 'Recurring' END AS status, COUNT(*) AS count
FROM (SELECT customer_unique_id, COUNT(DISTINCT order_id) AS n
      FROM base WHERE customer_unique_id IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

REGION_SALES_DENSITY = BASE_CTES + """
SELECT s.feature_id, s.properties.sigla AS region_code, r.value,
       CASE WHEN r.value IS NULL THEN NULL
            ELSE LEAST(1.0, GREATEST(0.0, (r.value - 0.0) / 1000000.0)) END AS density
FROM state_shapes s LEFT JOIN state_revenue r ON r.customer_state = s.properties.sigla
"""

UNMAPPED_STATE_REVENUE = BASE_CTES + """
SELECT customer_state, COUNT(*) AS rows, CAST(SUM(payment_value) AS DOUBLE) AS value
FROM base b
WHERE NOT EXISTS (SELECT 1 FROM state_shapes s WHERE s.properties.sigla = b.customer_state)
GROUP BY customer_state
"""

MACRO_REGION_SHARE = BASE_CTES + """
SELECT g.macro_region,
       CAST(SUM(b.payment_value) AS DOUBLE) AS value,
       CAST(SUM(b.payment_value) AS DOUBLE) / (SELECT CAST(SUM(payment_value) AS DOUBLE) FROM base) AS share
FROM base b LEFT JOIN state_groups g ON b.customer_state = g.customer_state
GROUP BY g.macro_region
"""

BUILD_STAGE_COUNTS = BASE_CTES + """
SELECT (SELECT COUNT(*) FROM joined) AS joined_rows,
       (SELECT COUNT(*) FROM deduped) AS distinct_rows,
       (SELECT COUNT(*) FROM base) AS base_rows,
       (SELECT COUNT(*) FROM base WHERE customer_unique_id IS NULL) AS unknown_person_rows,
       (SELECT COUNT(*) FROM features) AS persons
"""

CLEANING_REJECTS = BASE_CTES + """
, counted AS (SELECT *, COUNT(*) AS copies FROM joined GROUP BY ALL)
SELECT c.order_id, c.customer_id, c.payment_seq, c.payment_value, 'duplicate' AS reason
FROM counted c, range(c.copies - 1) r
UNION ALL
SELECT order_id, customer_id, payment_seq, payment_value, 'incomplete' AS reason
FROM deduped
WHERE customer_id IS NULL OR order_id IS NULL OR payment_value IS NULL
"""

ORPHAN_PAYMENTS = """
SELECT order_id, payment_seq, payment_value, COUNT(*) AS copies
FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM purchases o WHERE o.order_id = p.order_id)
GROUP BY order_id, payment_seq, payment_type, payment_installments, payment_value, loaded_ts
"""

UNPAID_ORDERS = """
SELECT DISTINCT order_id, customer_id, order_status, order_purchase_ts
FROM purchases o
WHERE NOT EXISTS (
  SELECT 1 FROM payments p WHERE p.order_id = o.order_id AND p.payment_value IS NOT NULL)
"""

UNKNOWN_CUSTOMER_ORDERS = BASE_CTES + """
SELECT order_id, customer_id, COUNT(*) AS payments, CAST(SUM(payment_value) AS DOUBLE) AS value
FROM base WHERE customer_unique_id IS NULL
GROUP BY order_id, customer_id
"""

STRINGIFY_COLUMNS = BASE_CTES + """
SELECT order_id, customer_id, order_status,
       strftime(order_purchase_ts, '%Y-%m-%d %H:%M:%S.%f') AS order_purchase_ts,
       strftime(order_approved_ts, '%Y-%m-%d %H:%M:%S.%f') AS order_approved_ts,
       strftime(order_delivered_carrier_ts, '%Y-%m-%d %H:%M:%S.%f') AS order_delivered_carrier_ts,
       strftime(order_delivered_customer_ts, '%Y-%m-%d %H:%M:%S.%f') AS order_delivered_customer_ts,
       strftime(order_estimated_delivery_ts, '%Y-%m-%d %H:%M:%S.%f') AS order_estimated_delivery_ts,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       payment_seq, payment_type, payment_installments, payment_value,
       strftime(loaded_ts, '%Y-%m-%d %H:%M:%S.%f') AS loaded_ts
FROM base
"""

# Exact K-Means as recursive SQL: farthest-first seeds, Lloyd rounds to a fixed
# point (at most 40), clusters numbered by ascending centroid spend, then count.
# Spend enters distances as cents / 100.0 and centroids as exact sums divided
# once, the same arithmetic as the Spark fit.  ``{k}`` is the cluster count.
KMEANS_CTES_TEMPLATE = """
, points AS (
  SELECT customer_unique_id AS person, total_transaction_customer AS n,
         CAST(total_payment_customer * 100 AS HUGEINT) AS cents,
         total_payment_customer AS s,
         CAST(total_transaction_customer AS DOUBLE) AS x,
         CAST(CAST(total_payment_customer * 100 AS HUGEINT) AS DOUBLE) / 100.0 AS y
  FROM features
),
seeds AS MATERIALIZED (
  WITH RECURSIVE pick(m, cx, cy) AS (
    SELECT 1, [x], [y] FROM (SELECT x, y FROM points ORDER BY s, n LIMIT 1)
    UNION ALL
    SELECT m + 1, list_append(cx, f.x), list_append(cy, f.y)
    FROM pick, LATERAL (
      SELECT x, y, d FROM (
        SELECT x, y, s, n,
               list_min([(x - cx[i]) * (x - cx[i]) + (y - cy[i]) * (y - cy[i])
                         FOR i IN range(1, len(cx) + 1)]) AS d
        FROM points)
      ORDER BY d DESC, s, n LIMIT 1) f
    WHERE m < {k} AND f.d > 0
  )
  SELECT cx, cy FROM pick ORDER BY m DESC LIMIT 1
),
lloyd AS MATERIALIZED (
  WITH RECURSIVE it(r, cx, cy, moved) AS (
    SELECT 0, cx, cy, true FROM seeds
    UNION ALL
    SELECT r + 1, u.ncx, u.ncy, (u.ncx <> it.cx OR u.ncy <> it.cy)
    FROM it, LATERAL (
      SELECT list(CASE WHEN g.w IS NULL THEN it.cx[c.i] ELSE g.sxx / g.w END ORDER BY c.i) AS ncx,
             list(CASE WHEN g.w IS NULL THEN it.cy[c.i] ELSE g.sxy / g.w END ORDER BY c.i) AS ncy
      FROM (SELECT unnest(range(1, len(it.cx) + 1)) AS i) c
      LEFT JOIN (
        SELECT a, CAST(SUM(n * n) AS DOUBLE) AS sxx,
               CAST(SUM(n * cents) AS DOUBLE) / 100.0 AS sxy,
               CAST(SUM(n) AS DOUBLE) AS w
        FROM (SELECT n, cents, list_position(ds, list_min(ds)) AS a
              FROM (SELECT n, cents,
                           [(x - it.cx[i]) * (x - it.cx[i]) + (y - it.cy[i]) * (y - it.cy[i])
                            FOR i IN range(1, len(it.cx) + 1)] AS ds
                    FROM points))
        GROUP BY a) g ON g.a = c.i
    ) u
    WHERE it.moved AND it.r < 40
  )
  SELECT cx, cy FROM it ORDER BY r DESC LIMIT 1
),
assigned AS (
  SELECT p.person, p.n, p.s, list_position(d.ds, list_min(d.ds)) AS a, list_min(d.ds) AS dmin
  FROM points p, lloyd l,
       LATERAL (SELECT [(p.x - l.cx[i]) * (p.x - l.cx[i]) + (p.y - l.cy[i]) * (p.y - l.cy[i])
                        FOR i IN range(1, len(l.cx) + 1)] AS ds) d
),
ranked AS (
  SELECT c.i, l.cx[c.i] AS cx, l.cy[c.i] AS cy,
         CAST(ROW_NUMBER() OVER (ORDER BY l.cy[c.i], l.cx[c.i], c.i) - 1 AS INTEGER) AS cluster
  FROM lloyd l, (SELECT unnest(range(1, (SELECT len(cx) FROM lloyd) + 1)) AS i) c
),
labelled AS (
  SELECT a.person, a.n, a.s, a.dmin, r.cluster, r.cx, r.cy,
         'Tier ' || CAST({k} - r.cluster AS VARCHAR) AS name
  FROM assigned a JOIN ranked r ON a.a = r.i
)
"""


def kmeans_ctes(k: int) -> str:
    return KMEANS_CTES_TEMPLATE.replace("{k}", str(int(k)))


KMEANS_FIT_EXACT_TEMPLATE = BASE_CTES + KMEANS_CTES_TEMPLATE + """
SELECT cluster, name, cx AS centroid_count, cy AS centroid_spend,
       COUNT(*) AS persons, CAST(SUM(n) AS BIGINT) AS weight, SUM(n * dmin) AS inertia
FROM labelled GROUP BY cluster, name, cx, cy
"""

KMEANS_FIT_EXACT = KMEANS_FIT_EXACT_TEMPLATE.replace("{k}", "3")

ELBOW_CURVE = "\nUNION ALL\n".join(
    f"SELECT CAST({k} AS INTEGER) AS k, SUM(inertia) AS inertia FROM ("
    + KMEANS_FIT_EXACT_TEMPLATE.replace("{k}", str(k)) + ")"
    for k in range(1, 6))

SEGMENTED = BASE_CTES + kmeans_ctes(3)

KMEANS_ASSIGN = SEGMENTED + """
SELECT b.order_id, b.payment_seq, b.customer_unique_id, l.cluster, l.name
FROM base b LEFT JOIN labelled l ON b.customer_unique_id = l.person
"""

REVENUE_BY_TIER = SEGMENTED + """
SELECT l.cluster, l.name, CAST(SUM(b.payment_value) AS DOUBLE) AS value
FROM base b LEFT JOIN labelled l ON b.customer_unique_id = l.person
GROUP BY l.cluster, l.name
"""

TIER_IMPACT = SEGMENTED + """
, per_tier AS (
  SELECT l.cluster, l.name, COUNT(DISTINCT b.customer_unique_id) AS customers, SUM(b.payment_value) AS v
  FROM base b LEFT JOIN labelled l ON b.customer_unique_id = l.person
  GROUP BY l.cluster, l.name
)
SELECT cluster, name, customers,
       CAST(customers AS DOUBLE) / CAST((SELECT COUNT(*) FROM features) AS DOUBLE) AS customer_share,
       CAST(v AS DOUBLE) AS value,
       CAST(v AS DOUBLE) / CAST((SELECT SUM(payment_value) FROM base) AS DOUBLE) AS revenue_share
FROM per_tier
"""

TIER_LOYALTY_SHARE = SEGMENTED + """
, per_status AS (
  SELECT cluster, name, CASE WHEN n = 1 THEN 'One-time' ELSE 'Recurring' END AS status,
         COUNT(*) AS customers
  FROM labelled GROUP BY ALL
)
SELECT cluster, name, status, customers,
       CAST(customers AS DOUBLE) / CAST(SUM(customers) OVER (PARTITION BY cluster) AS DOUBLE) AS share
FROM per_status
"""

TIER_PROFILE = SEGMENTED + """
SELECT cluster, name, COUNT(*) AS persons, CAST(SUM(n) AS BIGINT) AS base_rows,
       CAST(SUM(s) AS DOUBLE) AS revenue, MIN(n) AS min_count, MAX(n) AS max_count,
       MIN(s) AS min_spend, MAX(s) AS max_spend
FROM labelled GROUP BY cluster, name
"""

CLUSTER_SAMPLE = SEGMENTED + """
SELECT l.n AS total_transaction_customer, CAST(l.s AS DOUBLE) AS total_payment_customer, l.cluster
FROM (SELECT * FROM base WHERE customer_unique_id IS NOT NULL
      ORDER BY order_id, payment_seq LIMIT 5000) b
JOIN labelled l ON b.customer_unique_id = l.person
"""

LOCALIZE_LABELS = SEGMENTED + """
SELECT 'tier' AS kind, l.name AS label, replace(l.name, 'Tier', 'Tingkat') AS localized,
       CAST(SUM(b.payment_value) AS DOUBLE) AS value
FROM base b LEFT JOIN labelled l ON b.customer_unique_id = l.person
GROUP BY l.cluster, l.name
UNION ALL
SELECT 'status', status, CASE WHEN status = 'One-time' THEN 'Sekali Beli' ELSE 'Berulang' END,
       CAST(COUNT(*) AS DOUBLE)
FROM (SELECT CASE WHEN total_transaction_customer = 1 THEN 'One-time' ELSE 'Recurring' END AS status
      FROM features)
GROUP BY status
"""

INSIGHT_FIGURES = SEGMENTED + """
, loyal AS (
  SELECT name, status, c, SUM(c) OVER (PARTITION BY name) AS t
  FROM (SELECT name, CASE WHEN n = 1 THEN 'One-time' ELSE 'Recurring' END AS status, COUNT(*) AS c
        FROM labelled GROUP BY 1, 2)
),
regions AS (
  SELECT g.macro_region,
         CAST(SUM(b.payment_value) AS DOUBLE) / (SELECT CAST(SUM(payment_value) AS DOUBLE) FROM base) AS share
  FROM base b LEFT JOIN state_groups g ON b.customer_state = g.customer_state
  GROUP BY g.macro_region
),
top AS (SELECT macro_region, share FROM regions WHERE macro_region IS NOT NULL
        ORDER BY share DESC, macro_region LIMIT 1),
tier1 AS (
  SELECT CAST(COUNT(*) AS DOUBLE) / CAST((SELECT COUNT(*) FROM features) AS DOUBLE) AS cs,
         CAST(SUM(s) AS DOUBLE) / CAST((SELECT SUM(payment_value) FROM base) AS DOUBLE) AS rs
  FROM labelled WHERE name = 'Tier 1' HAVING COUNT(*) > 0
)
SELECT (SELECT CASE WHEN COUNT(*) = 0 THEN NULL
                    ELSE COALESCE(MAX(CASE WHEN status = 'One-time'
                                           THEN CAST(c AS DOUBLE) / CAST(t AS DOUBLE) END), 0.0) END
        FROM loyal WHERE name = 'Tier 3') AS tier3_one_time_share,
       (SELECT macro_region FROM top) AS top_macro_region,
       (SELECT share FROM top) AS top_macro_region_share,
       (SELECT cs FROM tier1) AS tier1_customer_share,
       (SELECT rs FROM tier1) AS tier1_revenue_share
"""

COHORT_RETENTION = BASE_CTES + """
, months AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_ts) AS month
  FROM base WHERE customer_unique_id IS NOT NULL
),
cohorts AS (SELECT person, MIN(month) AS cohort_month, COUNT(*) AS n FROM months GROUP BY person),
sizes AS (SELECT cohort_month, COUNT(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       COUNT(*) AS persons, COUNT(*) / ANY_VALUE(s.size) AS share
FROM months m JOIN cohorts c ON m.person = c.person JOIN sizes s ON c.cohort_month = s.cohort_month
GROUP BY 1, 2
"""

REVENUE_BY_CITY = BASE_CTES + """
SELECT trim(regexp_replace(lower(strip_accents(customer_city)), '\\s+', ' ', 'g')) AS city,
       upper(trim(customer_state)) AS state, CAST(SUM(payment_value) AS DOUBLE) AS value
FROM base GROUP BY 1, 2
"""

FIRST_TIME_BUYER_FOLLOWUP = SEGMENTED + """
SELECT b.customer_unique_id, b.customer_id, b.order_id, b.order_purchase_ts
FROM base b JOIN labelled l ON b.customer_unique_id = l.person
WHERE l.name = 'Tier 3' AND l.n = 1
"""

TIER1_ORDER_PROBLEMS = SEGMENTED + """,
top_orders AS (
  SELECT DISTINCT o.*, a.customer_unique_id,
         NOT EXISTS (SELECT 1 FROM payments p
                     WHERE p.order_id = o.order_id AND p.payment_value IS NOT NULL) AS unpaid
  FROM purchases o JOIN shoppers a ON o.customer_id = a.customer_id
  JOIN labelled l ON a.customer_unique_id = l.person
  WHERE l.name = 'Tier 1'
),
problems AS (
  SELECT *, order_status AS problem FROM top_orders WHERE order_status IN ('canceled', 'unavailable')
  UNION ALL
  SELECT *, 'unpaid' FROM top_orders WHERE unpaid AND order_status NOT IN ('canceled', 'unavailable')
  UNION ALL
  SELECT *, 'late' FROM top_orders
  WHERE order_status NOT IN ('canceled', 'unavailable')
    AND (CAST(order_delivered_customer_ts AS DATE) > CAST(order_estimated_delivery_ts AS DATE)
         OR order_delivered_customer_ts IS NULL AND order_status <> 'delivered'
            AND CAST(order_estimated_delivery_ts AS DATE) < DATE '2025-01-01')
)
SELECT order_id, problem, customer_unique_id, order_status, order_purchase_ts FROM problems
"""
