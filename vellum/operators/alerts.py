"""Days on which the number of orders is out of the ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_volume_alerts(orders: DataFrame, days: int = 28, tolerance: float = 3.0) -> DataFrame:
    """Each country's orders a day beside their mean and sample standard deviation over the ``days`` before.

    ``alert`` is ``high`` or ``low`` where they differ by more than ``tolerance`` deviations.
    Days without an order count as 0; days with too short a past are left out.  Orders are
    counted before they are lined up, so a group holds one row a day however many there are.
    """
    daily = orders.where("order_ts is not null").groupBy("country", F.to_date("order_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    span = daily.groupBy("country").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = span.select("country", F.explode("days").alias("day"), F.lit(0).cast("long").alias("n"))
    filled = daily.unionByName(calendar).groupBy("country", "day").agg(F.sum("n").alias("orders"))
    past = Window.partitionBy("country").orderBy("day").rowsBetween(-days, -1)
    n, squares = F.sum("orders").over(past), F.sum(F.col("orders") * F.col("orders")).over(past)
    known = filled.withColumns({"_past": F.count("orders").over(past), "_n": n, "_squares": squares}).where(F.col("_past") == days)
    spread = F.sqrt((days * F.col("_squares") - F.col("_n") * F.col("_n")) / (days * (days - 1)))  # whole numbers up to here: exactly 0 for equal days
    usual = known.select("country", "day", "orders", (F.col("_n") / days).alias("usual"), spread.alias("spread"))
    high, low = F.expr(f"orders > usual + {tolerance}D * spread"), F.expr(f"orders < usual - {tolerance}D * spread")
    return usual.withColumn("alert", F.when(high, "high").when(low, "low"))
