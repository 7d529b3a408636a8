"""Each sales job equals its SQL statement on the sf0.01 and odd tables."""

import pytest

from tests.conftest import duck_for
from tests.helpers import assert_same_rows, duck_rows, spark_rows
from vellum.plans import sales
from vellum.plans import sales_sql as sql

CASES = {
    "read_landed_purchases": (sales.read_landed_purchases_query, sql.READ_LANDED_PURCHASES_SQL),
    "read_products_declared": (sales.read_products_declared_query, sql.READ_PRODUCTS_DECLARED_SQL),
    "normalize_country": (sales.normalize_country_query, sql.NORMALIZE_COUNTRY_SQL),
    "cast_numeric": (sales.cast_numeric_query, sql.CAST_NUMERIC_SQL),
    "parse_order_timestamp": (sales.parse_order_timestamp_query, sql.PARSE_ORDER_TIMESTAMP_SQL),
    "parse_launch_date": (sales.parse_launch_date_query, sql.PARSE_LAUNCH_DATE_SQL),
    "drop_null_keys": (sales.drop_null_keys_query, sql.DROP_NULL_KEYS_SQL),
    "fill_defaults": (sales.fill_defaults_query, sql.FILL_DEFAULTS_SQL),
    "dedup_latest_order": (sales.dedup_latest_order_query, sql.DEDUP_LATEST_ORDER_SQL),
    "line_amount": (sales.line_amount_query, sql.LINE_AMOUNT_SQL),
    "price_bucket": (sales.price_bucket_query, sql.PRICE_BUCKET_SQL),
    "clean_purchases": (sales.clean_purchases_query, sql.CLEAN_PURCHASES_SQL),
    "clean_products": (sales.clean_products_query, sql.CLEAN_PRODUCTS_SQL),
    "enrich_purchases": (sales.enrich_purchases_query, sql.ENRICH_PURCHASES_SQL),
    "revenue_by_country": (sales.revenue_by_country_query, sql.REVENUE_BY_COUNTRY_SQL),
    "revenue_by_category": (sales.revenue_by_category_query, sql.REVENUE_BY_CATEGORY_SQL),
    "country_category_revenue": (sales.country_category_revenue_query, sql.COUNTRY_CATEGORY_REVENUE_SQL),
    "revenue_by_country_month": (sales.revenue_by_country_month_query, sql.REVENUE_BY_COUNTRY_MONTH_SQL),
    "price_bucket_mix_by_country": (sales.price_bucket_mix_by_country_query, sql.PRICE_BUCKET_MIX_BY_COUNTRY_SQL),
    "user_purchase_summary": (sales.user_purchase_summary_query, sql.USER_PURCHASE_SUMMARY_SQL),
    "approx_distinct_users_by_country": (
        sales.approx_distinct_users_by_country_query,
        sql.APPROX_DISTINCT_USERS_BY_COUNTRY_SQL,
    ),
    "rank_in_country": (sales.rank_in_country_query, sql.RANK_IN_COUNTRY_SQL),
    "running_total_by_country": (sales.running_total_by_country_query, sql.RUNNING_TOTAL_BY_COUNTRY_SQL),
    "top_orders_per_country": (sales.top_orders_per_country_query, sql.TOP_ORDERS_PER_COUNTRY_SQL),
    "product_rank_in_country": (sales.product_rank_in_country_query, sql.PRODUCT_RANK_IN_COUNTRY_SQL),
    "product_catalog_duplicates": (sales.product_catalog_duplicates_query, sql.PRODUCT_CATALOG_DUPLICATES_SQL),
    "unmatched_product_keys": (sales.unmatched_product_keys_query, sql.UNMATCHED_PRODUCT_KEYS_SQL),
    "late_arrival_profile": (sales.late_arrival_profile_query, sql.LATE_ARRIVAL_PROFILE_SQL),
    "order_version_profile": (sales.order_version_profile_query, sql.ORDER_VERSION_PROFILE_SQL),
    "row_counts": (sales.row_counts_query, sql.ROW_COUNTS_SQL),
    "summary_stats": (sales.summary_stats_query, sql.SUMMARY_STATS_SQL),
    "null_profile": (sales.null_profile_query, sql.NULL_PROFILE_SQL),
    "invalid_rows": (sales.invalid_rows_query, sql.INVALID_ROWS_SQL),
    "orphan_rows": (sales.orphan_rows_query, sql.ORPHAN_ROWS_SQL),
    "quality_report": (sales.quality_report_query, sql.QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    query, statement = CASES[name]
    actual = spark_rows(query(spark, base))
    expected = duck_rows(duck_for(base), statement)
    assert_same_rows(actual, expected)


def test_cardinality_estimates_within_bound(spark, sf001):
    est = sales.approx_cardinality_query(spark, sf001).first()
    exact = duck_for(sf001).execute(
        sql.CURATED_CTES + "SELECT count(DISTINCT user_id), count(DISTINCT product_id) FROM enriched"
    ).fetchone()
    assert abs(est.unique_users - exact[0]) <= 0.15 * exact[0]
    assert abs(est.unique_products - exact[1]) <= 0.15 * exact[1]
