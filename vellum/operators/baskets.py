"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.config import checkpointed
from vellum.operators.enrich import broadcast_if_small
from vellum.operators.ordering import top_k_per_group


def baskets(orders: DataFrame) -> DataFrame:
    """``(user_id, day, product_id)``: the distinct products that a customer ordered on a UTC day.

    Returns and orders without a customer or an order time are left out.
    """
    bought = orders.where("user_id is not null and order_ts is not null and quantity >= 0")
    return bought.select("user_id", F.to_date("order_ts").alias("day"), "product_id").distinct()


def product_pairs(contents: DataFrame, split_at: int = 1000) -> DataFrame:
    """``(one, other, together)``: how many baskets hold both products, each pair once.

    A basket of more than ``split_at`` products is shared out: every product meets the
    others in one of several parts, each of which can be a task of its own.
    """
    basket = Window.partitionBy("user_id", "day")
    shared = contents.withColumn("_size", F.count(F.lit(1)).over(basket)).where("_size > 1")
    parts = F.ceil(F.col("_size") / split_at).cast("int")
    left = shared.select("user_id", "day", F.pmod(F.hash("product_id"), parts).alias("_part"), F.col("product_id").alias("one"))
    right = shared.select("user_id", "day", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"), F.col("product_id").alias("other"))
    pairs = left.join(right, ["user_id", "day", "_part"]).where("one < other")
    return pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("together"))


def bought_together(orders: DataFrame, k: int = 5, broadcast_rows: int = 2_000_000) -> DataFrame:
    """The ``k`` products most often in one basket with each product, numbered by ``rank``.

    ``score`` is the number of shared baskets over the geometric mean of the baskets that
    hold either product, so that a product which everybody buys doesn't lead every list.
    Ties go by ``other_product_id``.
    """
    contents = checkpointed(baskets(orders))
    held = broadcast_if_small(contents.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("_held")), broadcast_rows)
    pairs = product_pairs(contents)
    for side in ("one", "other"):
        pairs = pairs.join(held.withColumnsRenamed({"product_id": side, "_held": f"_{side}"}), side)
    scored = checkpointed(pairs.withColumn("score", F.round(F.col("together") / F.sqrt(F.col("_one") * F.col("_other")), 9)))
    first = scored.select(F.col("one").alias("product_id"), F.col("other").alias("other_product_id"), "together", "score")
    second = scored.select(F.col("other").alias("product_id"), F.col("one").alias("other_product_id"), "together", "score")
    best = top_k_per_group(first.unionByName(second), "product_id", [F.desc("score"), F.asc("other_product_id")], k)
    return best.select("product_id", "rank", "other_product_id", "together", "score")
