"""The jobs of :mod:`vellum.plans.customers` stated in plain SQL (DuckDB dialect)."""

from vellum.plans.sales_sql import CURATED_CTES, money_sum_sql

BOUGHT_TOGETHER_SQL = CURATED_CTES + """,
baskets AS (
  SELECT DISTINCT user_id, CAST(order_ts AS DATE) AS day, product_id FROM clean
  WHERE user_id IS NOT NULL AND order_ts IS NOT NULL AND quantity >= 0
),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS together
  FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.day = b.day AND a.product_id <> b.product_id
  GROUP BY ALL
),
scored AS (
  SELECT p.*, round(together / sqrt(CAST(h.n AS DOUBLE) * o.n), 9) AS score
  FROM pairs p JOIN held h ON h.product_id = p.product_id JOIN held o ON o.product_id = p.other_product_id
)
SELECT product_id, row_number() OVER w AS rank, other_product_id, together, score FROM scored
WINDOW w AS (PARTITION BY product_id ORDER BY score DESC, other_product_id)
QUALIFY rank <= 5
"""

_AMOUNT = "CASE WHEN NOT isnan(CAST(quantity AS DOUBLE) * price) THEN CAST(quantity AS DOUBLE) * price END"

CUSTOMER_SEGMENTS_SQL = CURATED_CTES + f""",
customers AS (
  SELECT user_id, max(order_ts) AS last_order_ts, count(*) AS orders, round(coalesce({money_sum_sql(_AMOUNT)}, 0), 2) AS revenue
  FROM clean WHERE user_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY user_id
)
SELECT *, 1 + (5 * (rank() OVER (ORDER BY last_order_ts) - 1)) // count(*) OVER () AS recency_score,
       1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS frequency_score,
       1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS value_score
FROM customers
"""

VERIFIED_REVIEWS_SQL = CURATED_CTES + """
SELECT review_id, count(order_id) > 0 AS verified, count(order_id) AS purchases,
       arg_max(order_id, struct_pack(t := order_ts, o := order_id)) AS last_order_id, max(order_ts) AS last_order_ts
FROM reviews r LEFT JOIN clean c ON r.user_id = c.user_id AND r.product_id = c.product_id AND c.order_ts <= r.created_at
GROUP BY review_id
"""

ORDER_VOLUME_ALERTS_SQL = CURATED_CTES + """,
days AS (
  SELECT country, CAST(unnest(generate_series(CAST(min(order_ts) AS DATE), CAST(max(order_ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM clean WHERE order_ts IS NOT NULL GROUP BY country
),
counts AS (
  SELECT d.country, d.day, count(order_id) AS orders FROM days d
  LEFT JOIN clean c ON c.country = d.country AND CAST(c.order_ts AS DATE) = d.day GROUP BY ALL
),
compared AS (
  SELECT a.country, a.day, a.orders, avg(b.orders) AS usual, stddev_samp(b.orders) AS spread
  FROM counts a JOIN counts b ON a.country = b.country AND b.day BETWEEN a.day - 28 AND a.day - 1
  GROUP BY ALL HAVING count(*) = 28
)
SELECT *, CASE WHEN orders > usual + 3 * spread THEN 'high' WHEN orders < usual - 3 * spread THEN 'low' END AS alert FROM compared
"""
