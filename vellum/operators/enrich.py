"""Building the curated rows: purchases joined to the product dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import bucket_by_bounds, line_amount

# Largest dimension, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

CURATED_COLUMNS = [
    "product_id",
    "order_id",
    "user_id",
    "quantity",
    "price",
    "order_timestamp",
    "country",
    "ingested_at",
    "order_ts",
    "product_name",
    "category",
    "launch_date",
    "total_amount",
    "price_bucket",
]


def fits_in_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows per partition, so the check stays
    cheap even when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Beyond the bound the hint is left off and the planner uses a shuffle join
    (with AQE free to split skewed partitions or to broadcast anyway when the
    runtime size turns out small).  ``max_rows=None`` skips the hint entirely.
    """
    if max_rows is None:
        return df
    return F.broadcast(df) if fits_in_rows(df, max_rows) else df


def add_line_amount(df: DataFrame) -> DataFrame:
    """``total_amount`` = quantity times price."""
    return df.withColumn("total_amount", line_amount("quantity", "price"))


def add_price_bucket(df: DataFrame, null_label: str | None = None) -> DataFrame:
    """``price_bucket``: low below 50, medium below 200, otherwise high."""
    return df.withColumn("price_bucket", bucket_by_bounds("price", null_label=null_label))


def enrich_purchases(
    purchases: DataFrame,
    products: DataFrame,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left join cleaned purchases to cleaned products and derive amounts.

    Every purchase row pairs with every product row of equal ``product_id``
    (a repeated catalogue key repeats its orders); an unmatched purchase keeps
    one row with null product columns.  The dimension is broadcast only when
    its row count is checked to be within ``broadcast_rows``.  ``keep`` names further
    columns of ``purchases`` to pass on.
    """
    dim = products.select("product_id", "product_name", "category", "launch_date")
    joined = purchases.join(broadcast_if_small(dim, broadcast_rows), on="product_id", how="left")
    return joined.transform(add_line_amount).transform(add_price_bucket).select(*CURATED_COLUMNS, *keep)
