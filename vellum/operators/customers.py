"""Customers over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.config import checkpointed
from vellum.functions.columns import line_amount, money_sum
from vellum.operators.ordering import global_index
from vellum.operators.versions import month_of


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """How many of the customers who first ordered in a month order again in each later one.

    ``orders`` are cleaned purchases, returns included; those without a customer or an
    order time are left out.  Each customer comes down to one row a month before their
    first month is looked up, so a customer with most of the orders costs no more than others.
    """
    active = orders.where("user_id is not null and order_ts is not null").select("user_id", month_of("order_ts").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    number = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.withColumn("cohort", cohort).groupBy("cohort", number.cast("int").alias("month_number")).agg(F.count("user_id").alias("customers"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "month_number", size.alias("cohort_size"), "customers")


def _quintile(customers: DataFrame, measure: str, number: int) -> Column:
    """1 to 5: one plus five times the share of the ``number`` customers with less, rounded down.

    Only the four values at which the score rises are looked up, in the sorted column.
    """
    steps = [(k * number + 4) // 5 - 1 for k in range(1, 5)]
    places = global_index(customers.select(measure), [F.col(measure)])
    found = dict(places.where(F.col("index").isin(steps)).select("index", measure).collect())
    return sum(((F.col(measure) > found[i]).cast("int") for i in steps if i in found), F.lit(1))


def customer_segments(orders: DataFrame) -> DataFrame:
    """Every customer's latest order, orders and revenue, each scored from 1 to 5 (best).

    The scores compare all customers with one another; equal figures score the same.
    Missing and NaN amounts add nothing to the revenue, and returns lower it.
    """
    amount = line_amount()
    known = orders.where("user_id is not null and order_ts is not null").select("user_id", "order_ts", F.when(~F.isnan(amount), amount).alias("amount"))
    customers = checkpointed(known.groupBy("user_id").agg(
        F.max("order_ts").alias("last_order_ts"),
        F.count(F.lit(1)).alias("orders"),
        F.round(F.coalesce(money_sum("amount"), F.lit(0.0)), 2).alias("revenue"),
    ).withColumn("_last", F.unix_micros("last_order_ts")))
    number = customers.count()
    scores = {"recency_score": "_last", "frequency_score": "orders", "value_score": "revenue"}
    return customers.withColumns({name: _quintile(customers, measure, number) for name, measure in scores.items()}).drop("_last")


def verified_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Each review with the orders of its product that its author had placed by then.

    Orders and reviews are lined up by time within a day, and the days of a customer and
    product are added up beforehand, so one who ordered a product without end fills many
    small groups.  Reviews without a customer or product are never verified.
    """
    pair = ["user_id", "product_id"]
    bought = orders.where("user_id is not null and order_ts is not null").select(*pair, F.col("order_ts").alias("at"), "order_id")
    written = reviews.select(*pair, F.col("created_at").alias("at"), "review_id")
    events = bought.unionByName(written, allowMissingColumns=True).withColumns({
        "day": F.to_date("at"),
        "order": F.when(F.col("order_id").isNotNull(), F.struct("at", "order_id")),
    })
    days = events.groupBy(*pair, "day").agg(F.count("order").alias("n"), F.max("order").alias("last"))
    earlier = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*pair, "day", F.sum("n").over(earlier).alias("n_before"), F.max("last").over(earlier).alias("last_before"))
    by_then = Window.partitionBy(*pair, "day").orderBy("at", F.col("order").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    same_day = events.withColumns({"n": F.count("order").over(by_then), "last": F.max("order").over(by_then)}).where("order is null")
    purchases = F.col("n") + F.coalesce("n_before", F.lit(0))
    last = F.coalesce("last", "last_before")
    return same_day.join(before, [*pair, "day"], "left").select(
        "review_id",
        (purchases > 0).alias("verified"),
        purchases.alias("purchases"),
        last["order_id"].alias("last_order_id"),
        last["at"].alias("last_order_ts"),
    )
