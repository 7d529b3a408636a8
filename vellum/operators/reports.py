"""Revenue and activity reports over the curated rows.

Grouped sums use :func:`vellum.functions.columns.money_sum`, so totals are
exact and identical on every cluster layout; all aggregations combine
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import line_amount, money_sum, parse_utc_timestamp
from vellum.operators.ordering import (
    rank_within_groups,
    running_sum_within_groups,
    top_k_per_group,
)

def amount_order() -> list:
    """Falling line amount (NaN above every number, null last), then order id."""
    return [F.desc_nulls_last("total_amount"), F.asc("order_id")]


def revenue_by(df: DataFrame, *keys: str, with_orders: bool = True) -> DataFrame:
    aggs = [money_sum("total_amount").alias("revenue")]
    if with_orders:
        aggs.append(F.count(F.lit(1)).alias("orders"))
    return df.groupBy(*keys).agg(*aggs)


def revenue_by_country(df: DataFrame) -> DataFrame:
    """Revenue and row count per country, largest revenue first (NaN first, null last)."""
    return revenue_by(df, "country").orderBy(F.desc_nulls_last("revenue"), F.asc("country"))


def revenue_by_category(df: DataFrame) -> DataFrame:
    """Revenue per category; unmatched products fall in the null category."""
    return revenue_by(df, "category", with_orders=False).orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("category")
    )


def country_category_revenue(df: DataFrame) -> DataFrame:
    """Revenue and row count per (country, category), the curated partition grain."""
    return revenue_by(df, "country", "category")


def revenue_by_country_month(df: DataFrame) -> DataFrame:
    """Monthly revenue per country by order time (null order time: null month)."""
    month = F.trunc(F.to_date(F.col("order_ts")), "month")
    return revenue_by(df.withColumn("month", month), "country", "month")


def price_bucket_mix_by_country(df: DataFrame) -> DataFrame:
    """Row count of each price bucket in each country."""
    return df.groupBy("country", "price_bucket").agg(F.count(F.lit(1)).alias("rows"))


def user_purchase_summary(df: DataFrame) -> DataFrame:
    """Per user: rows, revenue, first and last order time."""
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("total_amount").alias("revenue"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )


def approx_distinct_users_by_country(df: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct users per country.

    By default the count is exact: (country, user) pairs are deduplicated
    map-side and counted per country, which spreads a hot country over many
    tasks and keeps small countries exact (a HyperLogLog sketch can be off by
    one even for a handful of users).  Pass ``rsd`` for a HyperLogLog++
    estimate with that relative standard deviation instead.
    """
    if rsd is not None:
        return df.groupBy("country").agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    pairs = df.where(F.col("user_id").isNotNull()).select("country", "user_id").distinct()
    users = pairs.groupBy("country").agg(F.count(F.lit(1)).alias("users"))
    countries = df.select("country").distinct()
    return countries.join(users, countries["country"].eqNullSafe(users["country"]), "left").select(
        countries["country"], F.coalesce(users["users"], F.lit(0)).alias("users")
    )


def rank_in_country(df: DataFrame) -> DataFrame:
    """Number rows within their country by falling amount (NaN first, null last).

    Ties go by order id.  Uses the balanced global-sort ranking, so a country
    holding most rows is still spread over many tasks.
    """
    rows = df.select("country", "order_id", "total_amount")  # only these are sorted and stored
    ranked = rank_within_groups(rows, "country", amount_order(), rank_col="rank_in_country")
    return ranked.select("country", "rank_in_country", "order_id", "total_amount")


def running_total_by_country(df: DataFrame) -> DataFrame:
    """Cumulative amount within each country in ``rank_in_country`` order."""
    rows = df.select("country", "order_id", "total_amount")
    out = running_sum_within_groups(
        rows, "country", amount_order(), "total_amount", rank_col="rank_in_country", total_col="running_total"
    )
    return out.select("country", "rank_in_country", "order_id", "total_amount", "running_total")


def top_orders_per_country(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest rows of each country, numbered as ``rank_in_country``."""
    out = top_k_per_group(df, "country", amount_order(), k, rank_col="rank_in_country")
    return out.select("country", "rank_in_country", "order_id", "total_amount")


def product_rank_in_country(df: DataFrame) -> DataFrame:
    """Products ranked by their revenue within each country.

    Revenue is aggregated per (country, product) first (map-side combined),
    then numbered with the balanced ranking: larger revenue first, NaN above
    every number, null last, ties by product id.
    """
    per = revenue_by(df, "country", "product_id")
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("product_id")]
    ranked = rank_within_groups(per, "country", order, rank_col="product_rank")
    return ranked.select("country", "product_id", "revenue", "orders", "product_rank")


def product_catalog_duplicates(products: DataFrame) -> DataFrame:
    """Product ids carried by two or more catalogue rows, with their versions.

    ``distinct_versions`` counts distinct (name, category, launch date)
    combinations, null counting as a value: the versions are deduplicated per
    key first and counted second, which also combines map-side.
    """
    versions = products.groupBy("product_id", "product_name", "category", "launch_date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        versions.groupBy("product_id")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .filter(F.col("copies") >= 2)
    )


def unmatched_product_keys(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids used by cleaned orders that no catalogue row carries.

    Orders are counted per product id first, so the anti join sees one row
    per used id; a hot product costs one row, not millions.
    """
    used = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    keys = products.select("product_id").distinct()
    return used.join(keys, "product_id", "left_anti")


LATE_BANDS = [
    ("early", None),
    ("<1h", 3600),
    ("1h-1d", 86400),
    ("1d-7d", 7 * 86400),
    (">=7d", None),
]


def late_arrival_profile(purchases: DataFrame) -> DataFrame:
    """How late rows land after their order time, in delay bands.

    Delay is measured in microseconds; ``max_delay_seconds`` truncates toward
    zero.  Rows whose order time does not parse fall in ``unparsed``.
    """
    ts = parse_utc_timestamp("order_timestamp")
    delay_us = F.unix_micros(F.col("ingested_at")) - F.unix_micros(ts)
    band = (
        F.when(ts.isNull(), F.lit("unparsed"))
        .when(delay_us < 0, F.lit("early"))
        .when(delay_us < 3600 * 1_000_000, F.lit("<1h"))
        .when(delay_us < 86400 * 1_000_000, F.lit("1h-1d"))
        .when(delay_us < 7 * 86400 * 1_000_000, F.lit("1d-7d"))
        .otherwise(F.lit(">=7d"))
    )
    secs = F.when(delay_us >= 0, F.floor(delay_us / 1_000_000)).otherwise(F.ceil(delay_us / 1_000_000))
    return (
        purchases.select(band.alias("band"), secs.cast("long").alias("_secs"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_secs").alias("max_delay_seconds"))
    )


def order_version_profile(purchases: DataFrame) -> DataFrame:
    """How often orders land more than once, and how often the copies differ.

    Per number of landed rows per order id (``versions``): how many orders,
    how many of them have more than one distinct row content (corrections,
    not just re-sent copies), and the longest time between an order's first
    and last landing in whole seconds.  Counted per (order, row content)
    first, so a replayed order combines map-side.
    """
    content = [c for c in purchases.columns if c not in ("order_id", "ingested_at")]
    per_content = purchases.where(F.col("order_id").isNotNull()).groupBy("order_id", *content).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
    )
    per_order = per_content.groupBy("order_id").agg(
        F.sum("_n").alias("versions"),
        F.count(F.lit(1)).alias("_contents"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    lag = F.floor((F.unix_micros("_last") - F.unix_micros("_first")) / 1_000_000).cast("long")
    return per_order.groupBy(F.col("versions").cast("long").alias("versions")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_contents") > 1).alias("corrected"),
        F.max(lag).alias("max_landing_span_seconds"),
    )


def product_scorecard(orders: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, returns and ratings of every product id found in cleaned orders, catalogue or reviews.

    The three tables are added up side by side in one grouping instead of being joined, so
    a repeated catalogue row multiplies nothing and a hot product combines map-side.
    Missing and NaN amounts add nothing.
    """
    amount = line_amount()
    measures = {
        "listed": "boolean", "sold": "long", "sent_back": "long", "amount": "double", "reviewed": "long", "label": "int",
    }

    def side(df: DataFrame, **given) -> DataFrame:
        return df.where("product_id is not null").select("product_id", *[given.get(m, F.lit(None)).cast(kind).alias(m) for m, kind in measures.items()])

    sides = (
        side(products, listed=F.lit(True)),
        side(orders, sold=F.lit(1), sent_back=(F.col("quantity") < 0), amount=F.when(~F.isnan(amount), amount)),
        side(reviews, reviewed=F.lit(1), label=F.col("label")),
    )
    none = F.lit(0).cast("long")
    return sides[0].unionByName(sides[1]).unionByName(sides[2]).groupBy("product_id").agg(
        F.coalesce(F.bool_or("listed"), F.lit(False)).alias("in_catalogue"),
        F.coalesce(F.sum("sold"), none).alias("orders"),
        F.coalesce(F.sum("sent_back"), none).alias("returned"),
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("reviewed"), none).alias("reviews"),
        F.count("label").alias("rated"),
        F.avg((F.col("label") == 1).cast("int")).alias("positive_share"),
    )
