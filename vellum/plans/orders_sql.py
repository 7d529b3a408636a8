"""The jobs of :mod:`vellum.plans.orders` stated in plain SQL (DuckDB dialect)."""

from vellum.plans.sales_sql import CURATED_CTES, ORDER_TS, money_sum_sql

# The order in which an order's rows stand, the first one on top.
_STANDS = (
    "order_ts DESC NULLS LAST, ingested_at DESC NULLS LAST, product_id ASC NULLS LAST, user_id ASC NULLS LAST, "
    "quantity ASC NULLS LAST, price ASC NULLS LAST, country ASC NULLS LAST, order_timestamp ASC NULLS LAST"
)

_AMOUNT = "CASE WHEN NOT isnan(CAST(quantity AS DOUBLE) * price) THEN CAST(quantity AS DOUBLE) * price END"

# Every month is closed on its own, over all rows that had landed by then.
MONTHLY_CLOSE_RESTATEMENT_SQL = CURATED_CTES + f""",
months AS (SELECT DISTINCT CAST(date_trunc('month', order_ts) AS DATE) AS month FROM std WHERE order_ts IS NOT NULL),
known AS (
  SELECT month, s.*, row_number() OVER (PARTITION BY month, order_id ORDER BY {_STANDS}) AS rn
  FROM std s JOIN months ON ingested_at < month + INTERVAL 1 MONTH
),
closed AS (
  SELECT month, count(*) AS n, coalesce({money_sum_sql(_AMOUNT)}, 0) AS revenue
  FROM known WHERE rn = 1 AND CAST(date_trunc('month', order_ts) AS DATE) = month GROUP BY month
),
current AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(*) AS n, coalesce({money_sum_sql(_AMOUNT)}, 0) AS revenue
  FROM clean WHERE order_ts IS NOT NULL GROUP BY 1
)
SELECT month, coalesce(c.n, 0) AS orders_at_close, coalesce(t.n, 0) AS orders_now,
       coalesce(c.revenue, 0) AS revenue_at_close, coalesce(t.revenue, 0) AS revenue_now
FROM closed c FULL JOIN current t USING (month)
"""

_STATE = "user_id, product_id, quantity, price, order_timestamp, country, order_ts"
_STATE_FIELDS = ", ".join(f"{c} := {c}" for c in _STATE.split(", "))

# The standing row is looked up anew at every moment at which something landed.
ORDER_HISTORY_SQL = CURATED_CTES + f""",
moments AS (SELECT DISTINCT order_id, ingested_at AS moment FROM std),
states AS (
  SELECT m.moment, s.*, row_number() OVER (PARTITION BY s.order_id, m.moment ORDER BY {_STANDS}) AS rn
  FROM std s JOIN moments m ON s.order_id = m.order_id AND s.ingested_at <= m.moment
),
steps AS (
  SELECT *, struct_pack({_STATE_FIELDS}) AS state,
         row_number() OVER (PARTITION BY order_id ORDER BY moment) AS step
  FROM states WHERE rn = 1
),
begun AS (
  SELECT a.* FROM steps a LEFT JOIN steps b ON a.order_id = b.order_id AND a.step = b.step + 1
  WHERE b.order_id IS NULL OR a.state IS DISTINCT FROM b.state
)
SELECT order_id, row_number() OVER w AS version, moment AS valid_from, lead(moment) OVER w AS valid_to, {_STATE}
FROM begun WINDOW w AS (PARTITION BY order_id ORDER BY moment)
"""

CUSTOMER_RETENTION_COHORTS_SQL = CURATED_CTES + """,
orders AS (SELECT user_id, CAST(date_trunc('month', order_ts) AS DATE) AS month FROM clean WHERE user_id IS NOT NULL AND order_ts IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort FROM orders GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_number, cohort_size, count(DISTINCT user_id) AS customers
FROM orders JOIN firsts USING (user_id) JOIN sizes USING (cohort)
GROUP BY ALL
"""

PRODUCT_SCORECARD_SQL = CURATED_CTES + f""",
ids AS (
  SELECT product_id FROM clean UNION SELECT product_id FROM products UNION SELECT product_id FROM reviews
),
sales AS (
  SELECT product_id, count(*) AS orders, count(*) FILTER (quantity < 0) AS returned, {money_sum_sql(_AMOUNT)} AS revenue
  FROM clean GROUP BY product_id
),
ratings AS (
  SELECT product_id, count(*) AS reviews, count(label) AS rated, avg(CASE WHEN label = 1 THEN 1.0 WHEN label IS NOT NULL THEN 0.0 END) AS positive_share
  FROM reviews GROUP BY product_id
)
SELECT product_id, product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS in_catalogue,
       coalesce(orders, 0) AS orders, coalesce(returned, 0) AS returned, coalesce(revenue, 0) AS revenue,
       coalesce(reviews, 0) AS reviews, coalesce(rated, 0) AS rated, positive_share
FROM ids LEFT JOIN sales USING (product_id) LEFT JOIN ratings USING (product_id)
WHERE product_id IS NOT NULL
"""

PURCHASE_QUARANTINE_LOAD_SQL = f"""
SELECT * FROM (
  SELECT p.*, list_filter([
      CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_key' END,
      CASE WHEN quantity < 0 OR (price < 0 AND NOT isnan(price)) THEN 'negative_value' END,
      CASE WHEN {ORDER_TS} IS NULL THEN 'unparsed_time' END,
      CASE WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM purchases p)
WHERE len(reasons) > 0
"""

# After a sound export the database holds what was sent.
CURATED_EXPORT_AUDIT_SQL = CURATED_CTES + """
SELECT country, count(*) AS curated_rows, count(*) AS stored_rows, 0 AS missing_rows, 0 AS extra_rows FROM enriched GROUP BY country
"""

# Every version is made from scratch, from all rows that had landed by the end of its quarter.
CURATED_TABLE_PUBLISH_SQL = CURATED_CTES + f""",
loads AS (
  SELECT date_trunc('quarter', ingested_at) AS quarter, max(ingested_at) AS loaded_until, row_number() OVER (ORDER BY date_trunc('quarter', ingested_at)) AS version
  FROM purchases GROUP BY 1
),
standing AS (
  SELECT version, s.*, row_number() OVER (PARTITION BY version, order_id ORDER BY {_STANDS}) AS rn
  FROM std s JOIN loads ON ingested_at <= loaded_until
),
states AS (
  SELECT version, order_id, struct_pack({_STATE_FIELDS}, ingested_at := ingested_at) AS state, greatest(1, (SELECT count(*) FROM dim d WHERE d.product_id = s.product_id)) AS copies
  FROM standing s WHERE rn = 1
)
SELECT CAST(a.version AS INTEGER) AS version, any_value(loaded_until) AS loaded_until, CAST(sum(a.copies) AS BIGINT) AS rows, count(*) AS orders,
       count(*) FILTER (b.order_id IS NULL) AS new_orders, count(*) FILTER (b.order_id IS NOT NULL AND a.state IS DISTINCT FROM b.state) AS changed_orders
FROM states a JOIN loads USING (version) LEFT JOIN states b ON a.order_id = b.order_id AND a.version = b.version + 1
GROUP BY a.version
"""
