"""Sales ETL jobs: raw purchases and products to curated rows and reports.

Every job here reads the raw tables from ``base`` under their declared
schemas and returns a DataFrame; the ``*_SQL`` constants state the same
results in plain SQL over tables named ``purchases`` and ``products`` and are
used as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.config import checkpointed, use_utc
from vellum.operators import cleaning, profiling, quality, reports
from vellum.operators.enrich import add_line_amount, add_price_bucket, enrich_purchases
from vellum.sources.tables import read_products, read_purchases


def _raw(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_purchases(spark, base), read_products(spark, base)


def curated(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows: cleaned purchases left-joined to cleaned products."""
    purchases, products = _raw(spark, base)
    return enrich_purchases(cleaning.clean_purchases(purchases), cleaning.clean_products(products))


# ---- scans -------------------------------------------------------------


def read_landed_purchases_query(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base)[0]


def read_products_declared_query(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base)[1]


# ---- row-wise cleaning steps ---------------------------------------------


def normalize_country_query(spark: SparkSession, base: str) -> DataFrame:
    p = _raw(spark, base)[0]
    return p.select(F.col("country").alias("country_raw"), "country").transform(cleaning.normalize_country)


def cast_numeric_query(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base)[0].transform(cleaning.cast_numeric).select("order_id", "quantity", "price")


def parse_order_timestamp_query(spark: SparkSession, base: str) -> DataFrame:
    p = _raw(spark, base)[0]
    return p.transform(cleaning.parse_order_timestamp).select("order_id", "order_timestamp", "order_ts")


def parse_launch_date_query(spark: SparkSession, base: str) -> DataFrame:
    d = _raw(spark, base)[1]
    return d.select("product_id", F.col("launch_date").alias("launch_date_raw"), "launch_date").transform(
        cleaning.parse_launch_date
    )


def drop_null_keys_query(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base)[0].transform(cleaning.drop_null_keys)


def fill_defaults_query(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base)[0].transform(cleaning.fill_defaults)


def dedup_latest_order_query(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base)[0].transform(cleaning.dedup_latest_order)


def line_amount_query(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base)[0].transform(add_line_amount).select("order_id", "quantity", "price", "total_amount")


def price_bucket_query(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base)[0].transform(add_price_bucket).select("order_id", "price", "price_bucket")


def clean_purchases_query(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_purchases(_raw(spark, base)[0])


def clean_products_query(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_products(_raw(spark, base)[1])


def enrich_purchases_query(spark: SparkSession, base: str) -> DataFrame:
    return curated(spark, base)


# ---- reports over the curated rows -----------------------------------------


def revenue_by_country_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_country(curated(spark, base))


def revenue_by_category_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_category(curated(spark, base))


def country_category_revenue_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.country_category_revenue(curated(spark, base))


def revenue_by_country_month_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_country_month(curated(spark, base))


def price_bucket_mix_by_country_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.price_bucket_mix_by_country(curated(spark, base))


def user_purchase_summary_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_purchase_summary(curated(spark, base))


def approx_distinct_users_by_country_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_users_by_country(curated(spark, base))


def rank_in_country_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.rank_in_country(curated(spark, base))


def running_total_by_country_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.running_total_by_country(curated(spark, base))


def top_orders_per_country_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_orders_per_country(curated(spark, base), k=5)


def product_rank_in_country_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_rank_in_country(curated(spark, base))


def product_catalog_duplicates_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_catalog_duplicates(_raw(spark, base)[1])


def unmatched_product_keys_query(spark: SparkSession, base: str) -> DataFrame:
    purchases, products = _raw(spark, base)
    return reports.unmatched_product_keys(cleaning.clean_purchases(purchases), products)


def late_arrival_profile_query(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_arrival_profile(_raw(spark, base)[0])


def row_counts_query(spark: SparkSession, base: str) -> DataFrame:
    purchases, products = _raw(spark, base)
    clean = checkpointed(cleaning.clean_purchases(purchases).select(*cleaning.CLEAN_PURCHASE_COLUMNS))  # counted twice, cleaned once
    enriched = enrich_purchases(clean, cleaning.clean_products(products))
    return profiling.row_counts(
        {"purchases": purchases, "products": products, "clean_purchases": clean, "enriched": enriched}
    )


def summary_stats_query(spark: SparkSession, base: str) -> DataFrame:
    return profiling.summary_stats(curated(spark, base))


def approx_cardinality_query(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_cardinality(curated(spark, base))


def null_profile_query(spark: SparkSession, base: str) -> DataFrame:
    return profiling.null_profile(curated(spark, base))


def invalid_rows_query(spark: SparkSession, base: str) -> DataFrame:
    return quality.invalid_rows(curated(spark, base))


def orphan_rows_query(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_rows(curated(spark, base), _raw(spark, base)[1])


def quality_report_query(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_report(curated(spark, base), _raw(spark, base)[1])


# Derived columns of the curated rows, as SQL expression strings.
CURATED_SQL_COLUMNS = {
    "is_bulk": "quantity >= 20",
    "amount_cents": "TRY_CAST(ROUND(total_amount * 100) AS BIGINT)",
    "order_month": "date_trunc('MONTH', order_ts)",
}


def sql_columns_query(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows with columns derived from SQL expression strings."""
    from vellum.functions.udf import sql_columns

    rows = curated(spark, base).select("order_id", "product_id", "quantity", "total_amount", "order_ts")
    return sql_columns(rows, CURATED_SQL_COLUMNS)


def order_version_profile_query(spark: SparkSession, base: str) -> DataFrame:
    """Landed versions per order: repeats, corrections and landing span."""
    return reports.order_version_profile(_raw(spark, base)[0])
