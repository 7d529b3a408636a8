"""The sales jobs stated in plain SQL (DuckDB dialect), used as test oracles.

Each constant is one complete query over tables named ``purchases`` and
``products``.  The cleaning and enrichment steps are shared text so that every
report is stated over the same curated rows.
"""

# Exact money total: decimal sum of cents, NaN when any value is NaN.
_MONEY_SUM = (
    "CASE WHEN bool_or(isnan({c})) THEN 'NaN'::DOUBLE "
    "ELSE CAST(SUM(CAST(CASE WHEN NOT isnan({c}) THEN {c} END AS DECIMAL(38,12))) AS DOUBLE) END"
)


def money_sum_sql(c: str) -> str:
    return _MONEY_SUM.format(c=c)


ORDER_TS = (
    "CASE WHEN regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') "
    "THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END"
)

_LAUNCH_DATE = (
    "CASE WHEN regexp_full_match(launch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(launch_date, '%Y-%m-%d') AS DATE) END"
)

CURATED_CTES = f"""
WITH std AS (
  SELECT order_id, user_id, product_id, coalesce(quantity, 0) AS quantity, price, order_timestamp,
         coalesce(upper(trim(country, ' ')), 'UNKNOWN') AS country, ingested_at,
         {ORDER_TS} AS order_ts
  FROM purchases
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
clean AS (
  SELECT order_id, user_id, product_id, quantity, price, order_timestamp, country, ingested_at, order_ts
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY order_ts DESC NULLS LAST, ingested_at DESC NULLS LAST,
               product_id ASC NULLS LAST, user_id ASC NULLS LAST, quantity ASC NULLS LAST,
               price ASC NULLS LAST, country ASC NULLS LAST, order_timestamp ASC NULLS LAST) AS rn
    FROM std) t
  WHERE rn = 1
),
dim AS (
  SELECT product_id, trim(product_name, ' ') AS product_name, lower(trim(category, ' ')) AS category,
         {_LAUNCH_DATE} AS launch_date
  FROM products
),
enriched AS (
  SELECT c.product_id, c.order_id, c.user_id, c.quantity, c.price, c.order_timestamp, c.country,
         c.ingested_at, c.order_ts, d.product_name, d.category, d.launch_date,
         CAST(c.quantity AS DOUBLE) * c.price AS total_amount,
         CASE WHEN c.price < 50 THEN 'low' WHEN c.price < 200 THEN 'medium' ELSE 'high' END AS price_bucket
  FROM clean c LEFT JOIN dim d ON c.product_id = d.product_id
)
"""

READ_LANDED_PURCHASES_SQL = "SELECT * FROM purchases"

READ_PRODUCTS_DECLARED_SQL = "SELECT product_id, product_name, category, launch_date FROM products"

NORMALIZE_COUNTRY_SQL = "SELECT country AS country_raw, upper(trim(country, ' ')) AS country FROM purchases"

CAST_NUMERIC_SQL = (
    "SELECT order_id, TRY_CAST(quantity AS INTEGER) AS quantity, TRY_CAST(price AS DOUBLE) AS price FROM purchases"
)

PARSE_ORDER_TIMESTAMP_SQL = f"SELECT order_id, order_timestamp, {ORDER_TS} AS order_ts FROM purchases"

PARSE_LAUNCH_DATE_SQL = (
    f"SELECT product_id, launch_date AS launch_date_raw, {_LAUNCH_DATE} AS launch_date FROM products"
)

DROP_NULL_KEYS_SQL = "SELECT * FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL"

FILL_DEFAULTS_SQL = (
    "SELECT order_id, user_id, product_id, coalesce(quantity, 0) AS quantity, price, order_timestamp, "
    "coalesce(country, 'UNKNOWN') AS country, ingested_at FROM purchases"
)

DEDUP_LATEST_ORDER_SQL = """
SELECT order_id, user_id, product_id, quantity, price, order_timestamp, country, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC NULLS LAST, user_id ASC NULLS LAST, product_id ASC NULLS LAST,
             quantity ASC NULLS LAST, price ASC NULLS LAST, order_timestamp ASC NULLS LAST,
             country ASC NULLS LAST) AS rn
  FROM purchases WHERE order_id IS NOT NULL) t
WHERE rn = 1
"""

LINE_AMOUNT_SQL = (
    "SELECT order_id, quantity, price, CAST(quantity AS DOUBLE) * price AS total_amount FROM purchases"
)

PRICE_BUCKET_SQL = (
    "SELECT order_id, price, CASE WHEN price < 50 THEN 'low' WHEN price < 200 THEN 'medium' "
    "ELSE 'high' END AS price_bucket FROM purchases"
)

CLEAN_PURCHASES_SQL = CURATED_CTES + "SELECT * FROM clean"

CLEAN_PRODUCTS_SQL = CURATED_CTES + "SELECT * FROM dim"

ENRICH_PURCHASES_SQL = CURATED_CTES + "SELECT * FROM enriched"

REVENUE_BY_COUNTRY_SQL = (
    CURATED_CTES
    + f"SELECT country, {money_sum_sql('total_amount')} AS revenue, count(*) AS orders "
    "FROM enriched GROUP BY country ORDER BY revenue DESC NULLS LAST, country"
)

REVENUE_BY_CATEGORY_SQL = (
    CURATED_CTES
    + f"SELECT category, {money_sum_sql('total_amount')} AS revenue "
    "FROM enriched GROUP BY category ORDER BY revenue DESC NULLS LAST, category NULLS LAST"
)

COUNTRY_CATEGORY_REVENUE_SQL = (
    CURATED_CTES
    + f"SELECT country, category, {money_sum_sql('total_amount')} AS revenue, count(*) AS orders "
    "FROM enriched GROUP BY country, category"
)

REVENUE_BY_COUNTRY_MONTH_SQL = (
    CURATED_CTES
    + "SELECT country, CAST(date_trunc('month', order_ts) AS DATE) AS month, "
    f"{money_sum_sql('total_amount')} AS revenue, count(*) AS orders FROM enriched GROUP BY ALL"
)

PRICE_BUCKET_MIX_BY_COUNTRY_SQL = (
    CURATED_CTES + "SELECT country, price_bucket, count(*) AS rows FROM enriched GROUP BY country, price_bucket"
)

USER_PURCHASE_SUMMARY_SQL = (
    CURATED_CTES
    + f"SELECT user_id, count(*) AS orders, {money_sum_sql('total_amount')} AS revenue, "
    "min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts FROM enriched GROUP BY user_id"
)

_RANKED = (
    "row_number() OVER (PARTITION BY country ORDER BY total_amount DESC NULLS LAST, order_id ASC) "
    "AS rank_in_country"
)

RANK_IN_COUNTRY_SQL = (
    CURATED_CTES + f"SELECT country, {_RANKED}, order_id, total_amount FROM enriched"
)

RUNNING_TOTAL_BY_COUNTRY_SQL = (
    CURATED_CTES
    + f"""
, ranked AS (SELECT country, {_RANKED}, order_id, total_amount FROM enriched)
SELECT country, rank_in_country, order_id, total_amount,
  CASE WHEN bool_or(isnan(total_amount)) OVER w THEN 'NaN'::DOUBLE
       ELSE CAST(SUM(CAST(CASE WHEN NOT isnan(total_amount) THEN total_amount END AS DECIMAL(38,12))) OVER w AS DOUBLE)
  END AS running_total
FROM ranked
WINDOW w AS (PARTITION BY country ORDER BY rank_in_country ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)

TOP_ORDERS_PER_COUNTRY_SQL = (
    CURATED_CTES
    + f"SELECT * FROM (SELECT country, {_RANKED}, order_id, total_amount FROM enriched) t "
    "WHERE rank_in_country <= 5"
)

PRODUCT_RANK_IN_COUNTRY_SQL = (
    CURATED_CTES
    + f"""
, per AS (
  SELECT country, product_id, {money_sum_sql('total_amount')} AS revenue, count(*) AS orders
  FROM enriched GROUP BY country, product_id)
SELECT country, product_id, revenue, orders,
  CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST)
       AS INTEGER) AS product_rank
FROM per
"""
)

PRODUCT_CATALOG_DUPLICATES_SQL = """
SELECT product_id, count(*) AS copies,
       count(DISTINCT struct_pack(n := product_name, c := category, d := launch_date)) AS distinct_versions
FROM products GROUP BY product_id HAVING count(*) >= 2
"""

UNMATCHED_PRODUCT_KEYS_SQL = (
    CURATED_CTES
    + "SELECT product_id, count(*) AS orders FROM clean "
    "WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id"
)

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS (
  SELECT {ORDER_TS} AS ts, ingested_at FROM purchases
), b AS (
  SELECT CASE WHEN ts IS NULL THEN 'unparsed'
              WHEN epoch_us(ingested_at) - epoch_us(ts) < 0 THEN 'early'
              WHEN epoch_us(ingested_at) - epoch_us(ts) < 3600000000 THEN '<1h'
              WHEN epoch_us(ingested_at) - epoch_us(ts) < 86400000000 THEN '1h-1d'
              WHEN epoch_us(ingested_at) - epoch_us(ts) < 604800000000 THEN '1d-7d'
              ELSE '>=7d' END AS band,
         CAST(trunc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS secs
  FROM d)
SELECT band, count(*) AS rows, max(secs) AS max_delay_seconds FROM b GROUP BY band
"""

ROW_COUNTS_SQL = (
    CURATED_CTES
    + """
SELECT 'purchases' AS dataset, count(*) AS rows FROM purchases
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'clean_purchases', count(*) FROM clean
UNION ALL SELECT 'enriched', count(*) FROM enriched
"""
)


def _stats(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
        f"coalesce(min(CASE WHEN NOT isnan({v}) THEN {v} END), min({v})) AS min, "
        f"CASE WHEN bool_or(isnan({v})) THEN 'NaN'::DOUBLE ELSE max({v}) END AS max FROM enriched"
    )


SUMMARY_STATS_SQL = CURATED_CTES + " UNION ALL ".join(_stats(c) for c in ["quantity", "price", "total_amount"])

_CURATED_TYPES = [
    ("product_id", "string"),
    ("order_id", "string"),
    ("user_id", "string"),
    ("quantity", "int"),
    ("price", "double"),
    ("order_timestamp", "string"),
    ("country", "string"),
    ("ingested_at", "timestamp"),
    ("order_ts", "timestamp"),
    ("product_name", "string"),
    ("category", "string"),
    ("launch_date", "date"),
    ("total_amount", "double"),
    ("price_bucket", "string"),
]

NULL_PROFILE_SQL = CURATED_CTES + " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{t}' AS type, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM enriched"
    for c, t in _CURATED_TYPES
)

INVALID_ROWS_SQL = (
    CURATED_CTES
    + "SELECT order_id, product_id, country, quantity, price FROM enriched "
    "WHERE coalesce(quantity < 0 OR price < 0, false)"
)

ORPHAN_ROWS_SQL = (
    CURATED_CTES
    + "SELECT order_id, product_id, product_id NOT IN (SELECT product_id FROM products) AS unmatched "
    "FROM enriched WHERE product_name IS NULL"
)

QUALITY_REPORT_SQL = (
    CURATED_CTES
    + """
SELECT 'invalid_values' AS rule, count(*) FILTER (WHERE coalesce(quantity < 0 OR price < 0, false)) AS violations
FROM enriched
UNION ALL
SELECT 'missing_product_name', count(*) FILTER (WHERE product_name IS NULL) FROM enriched
UNION ALL
SELECT 'unmatched_product', count(*) FILTER (
  WHERE product_name IS NULL AND product_id NOT IN (SELECT product_id FROM products)) FROM enriched
"""
)

# The curated table as read back from its country/category directories:
# an empty or null partition value reads back as null.
CURATED_READ_BACK_SQL = (
    CURATED_CTES
    + "SELECT product_id, order_id, user_id, quantity, price, order_timestamp, NULLIF(country, '') AS country, "
    "ingested_at, order_ts, product_name, NULLIF(category, '') AS category, launch_date, total_amount, price_bucket "
    "FROM enriched"
)

SQL_COLUMNS_SQL = (
    CURATED_CTES
    + "SELECT order_id, product_id, quantity, total_amount, order_ts, quantity >= 20 AS is_bulk, "
    "TRY_CAST(ROUND(total_amount * 100) AS BIGINT) AS amount_cents, date_trunc('month', order_ts) AS order_month "
    "FROM enriched"
)

APPROX_DISTINCT_USERS_BY_COUNTRY_SQL = (
    CURATED_CTES + "SELECT country, count(DISTINCT user_id) AS users FROM enriched GROUP BY country"
)

ORDER_VERSION_PROFILE_SQL = """
WITH per_order AS (
  SELECT order_id, count(*) AS versions,
         count(DISTINCT struct_pack(u := user_id, p := product_id, q := quantity, pr := price,
                                    t := order_timestamp, c := country)) AS contents,
         (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) // 1000000 AS span
  FROM purchases WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT versions, count(*) AS orders, count(*) FILTER (WHERE contents > 1) AS corrected,
       CAST(max(span) AS BIGINT) AS max_landing_span_seconds
FROM per_order GROUP BY versions
"""

SALES_ETL_REPORTS_SQL = CURATED_CTES + """
SELECT 'revenue_by_country' AS report, count(*) AS rows FROM (SELECT DISTINCT country FROM enriched) UNION ALL
SELECT 'revenue_by_category', count(*) FROM (SELECT DISTINCT category FROM enriched) UNION ALL
SELECT 'rank_in_country', count(*) FROM enriched UNION ALL
SELECT * FROM (VALUES ('summary_stats', 3), ('approx_cardinality', 1), ('null_profile', 14), ('quality_report', 3))
"""
