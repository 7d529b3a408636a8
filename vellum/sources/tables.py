"""Declared-schema scans of the raw inputs.

Schemas are declared, never inferred: inference costs a full extra pass over
the input and silently changes types when a dirty file lands.  A field that
cannot be read as its declared type becomes null and its row is kept; the
declared non-null keys are enforced later by :func:`vellum.operators.cleaning.drop_null_keys`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Landed purchase lines.
PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("order_timestamp", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

# The same purchase columns without the landing time, as a CSV export carries them.
SALES_CSV_SCHEMA = T.StructType(PURCHASES_SCHEMA.fields[:7])

# Product catalogue export; launch_date stays text until cleaning parses it.
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("launch_date", T.StringType(), True),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table inputs."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a Parquet table by name from ``base`` with its stored schema."""
    return spark.read.parquet(table_path(base, name))


def read_parquet_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema; columns bind by name, and one that is missing is null.

    A column stored under another type is read as it was stored and then cast, so a value
    that does not fit becomes null and its row is kept.  The files of one table must agree on
    their stored types, which are taken from one file's footer.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    other = {f.name: f.dataType for f in schema if stored.get(f.name, f.dataType) != f.dataType}
    if not other:
        return spark.read.schema(schema).parquet(path)
    as_stored = T.StructType([T.StructField(f.name, stored.get(f.name, f.dataType)) for f in schema])
    return spark.read.schema(as_stored).parquet(path).withColumns({name: F.col(name).try_cast(kind) for name, kind in other.items()})


def read_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Landed purchases under the declared eight-column schema, every row kept."""
    return read_parquet_declared(spark, table_path(base, "purchases"), PURCHASES_SCHEMA)


def read_products(spark: SparkSession, base: str) -> DataFrame:
    """Product catalogue under its declared four-column all-text schema."""
    return read_parquet_declared(spark, table_path(base, "products"), PRODUCTS_SCHEMA)


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType = SALES_CSV_SCHEMA,
    mode: str = "PERMISSIVE",
    header: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV with a header under a declared schema.

    Columns bind by position.  In the default PERMISSIVE mode a malformed
    number becomes null and the row is kept; pass ``mode="FAILFAST"`` to stop
    on the first malformed record instead.  Spaces around values are kept.
    ``options`` passes further CSV reader options (``timestampFormat``,
    ``multiLine``, ``nullValue``...); exports that must keep empty strings
    apart from nulls write nulls as a marker string and name it in
    ``nullValue``.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", mode)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)
