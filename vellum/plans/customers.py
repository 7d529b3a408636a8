"""Jobs about what customers buy, and how they come back to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.config import use_utc
from vellum.operators import alerts, baskets, customers
from vellum.operators.cleaning import clean_purchases
from vellum.sources.tables import read_purchases, read_table


def cleaned_orders(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return clean_purchases(read_purchases(spark, base))


def bought_together_query(spark: SparkSession, base: str) -> DataFrame:
    """The five products most often bought along with each product."""
    return baskets.bought_together(cleaned_orders(spark, base))


def customer_segments_query(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_segments(cleaned_orders(spark, base))


def verified_reviews_query(spark: SparkSession, base: str) -> DataFrame:
    return customers.verified_reviews(read_table(spark, base, "reviews"), cleaned_orders(spark, base))


def order_volume_alerts_query(spark: SparkSession, base: str) -> DataFrame:
    return alerts.order_volume_alerts(cleaned_orders(spark, base))
