"""Standardising the raw purchases and the product dimension.

Each step is a function ``DataFrame -> DataFrame`` so that jobs compose them
with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import parse_exact_date, parse_utc_timestamp, trim_spaces

PURCHASE_COLUMNS = [
    "order_id",
    "user_id",
    "product_id",
    "quantity",
    "price",
    "order_timestamp",
    "country",
    "ingested_at",
]
CLEAN_PURCHASE_COLUMNS = PURCHASE_COLUMNS + ["order_ts"]


def normalize_country(df: DataFrame, column: str = "country") -> DataFrame:
    """Trim U+0020 spaces and upper-case (full Unicode mapping); null stays null."""
    return df.withColumn(column, F.upper(trim_spaces(column)))


def cast_numeric(df: DataFrame) -> DataFrame:
    """Quantity as a 32-bit int and price as a double; unreadable values become null."""
    return df.withColumns(
        {
            "quantity": F.col("quantity").try_cast("int"),
            "price": F.col("price").try_cast("double"),
        }
    )


def parse_order_timestamp(df: DataFrame, source: str = "order_timestamp", target: str = "order_ts") -> DataFrame:
    """Add ``order_ts`` parsed from the text column, which is kept."""
    return df.withColumn(target, parse_utc_timestamp(source))


def parse_launch_date(df: DataFrame, column: str = "launch_date") -> DataFrame:
    """Replace the launch date text with a date; other text gives null."""
    return df.withColumn(column, parse_exact_date(column))


def drop_null_keys(df: DataFrame, keys: Sequence[str] = ("order_id", "product_id")) -> DataFrame:
    """Drop rows where any key is null; empty strings are values and stay.

    Written as ``isNotNull`` filters, which Parquet and JDBC sources accept as
    pushed-down predicates.
    """
    cond = None
    for key in keys:
        c = F.col(key).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Null quantity becomes 0 and null country ``UNKNOWN``; price stays null."""
    return df.fillna(defaults or {"quantity": 0, "country": "UNKNOWN"})


# Which of an order's rows stands: columns in order of weight, True where the latest comes first.
LATEST_ARRIVAL = {"ingested_at": True, "user_id": False, "product_id": False, "quantity": False, "price": False, "order_timestamp": False, "country": False}
SURVIVOR = {"order_ts": True, "ingested_at": True, "product_id": False, "user_id": False, "quantity": False, "price": False, "country": False, "order_timestamp": False}


def sortable_row(order: Mapping[str, bool]) -> Column:
    """A row as one struct; the least of them comes first by ``order``, nulls last, NaN above every number.

    The struct holds the row's values, so nothing else need travel with it: see :func:`row_values`.
    """
    fields = []
    for name, latest_first in order.items():
        c = F.col(name)
        fields += [c.isNull().alias(f"no_{name}"), (-F.unix_micros(c) if latest_first else c).alias(name)]
    return F.struct(*fields)


def row_values(row: Column, order: Mapping[str, bool]) -> dict[str, Column]:
    """The columns of a row from its struct."""
    return {name: F.timestamp_micros(-row[name]) if latest_first else row[name] for name, latest_first in order.items()}


def keep_one_per_key(df: DataFrame, key: str, order: Mapping[str, bool]) -> DataFrame:
    """Keep the row of each ``key`` value that sorts first under ``order``, then by its other columns.

    Implemented as the minimum of sortable rows rather than a window: the
    aggregation combines map-side, so a key carried by a huge number of rows
    (a hot or replayed order id) shrinks to one row per input partition before
    the shuffle instead of landing whole in one task.  Rows with a null key
    are dropped.
    """
    order = dict(order) | {c: False for c in df.columns if c not in order and c != key}
    best = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(sortable_row(order)).alias("_best"))
    values = row_values(F.col("_best"), order)
    return best.select(*[values[c].alias(c) if c in values else c for c in df.columns])


def dedup_latest_order(df: DataFrame) -> DataFrame:
    """One row per order id: the latest arrival wins.

    Among equal ``ingested_at`` the smallest by user_id, product_id, quantity,
    price (NaN above every number), order_timestamp and country survives,
    nulls last, so exact repeats collapse to one row.
    """
    return keep_one_per_key(df, "order_id", LATEST_ARRIVAL)


def standardize_purchases(df: DataFrame) -> DataFrame:
    """Row-wise cleaning of purchases, without the one-row-per-order step."""
    return (
        df.transform(drop_null_keys)
        .transform(normalize_country)
        .transform(fill_defaults)
        .transform(parse_order_timestamp)
        .select(*CLEAN_PURCHASE_COLUMNS)
    )


def clean_purchases(df: DataFrame) -> DataFrame:
    """Standardise raw purchases and keep one surviving row per order id.

    The row with the latest order time stands (nulls last), then the latest arrival,
    then the smallest values.  That is a total order on row values, so choosing batch
    by batch gives the same row as choosing once among all.
    """
    return keep_one_per_key(standardize_purchases(df), "order_id", SURVIVOR)


def clean_products(df: DataFrame) -> DataFrame:
    """Trim product names, trim and lower-case categories, parse launch dates."""
    return df.select(
        "product_id",
        trim_spaces("product_name").alias("product_name"),
        F.lower(trim_spaces("category")).alias("category"),
        parse_exact_date("launch_date").alias("launch_date"),
    )
