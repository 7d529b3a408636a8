"""Profiles of a table: row counts, statistics, cardinality and null counts.

Each profile is one aggregation pass over the input (partial aggregates merge
in a single small final task) and returns a small typed table instead of
printing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(dataset, rows)`` for each named table, repeats counted every time."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_stats(df: DataFrame, columns: Sequence[str] = ("quantity", "price", "total_amount")) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, as typed doubles.

    NaN counts as a value: it makes mean, stddev and max NaN, while min
    ignores it unless every value is NaN.  One scan computes all columns.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        not_nan = F.when(~F.isnan(v), v)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.coalesce(F.min(not_nan), F.min(v)).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_cardinality(df: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and products (one row)."""
    return df.agg(
        F.approx_count_distinct("user_id", rsd).alias("unique_users"),
        F.approx_count_distinct("product_id", rsd).alias("unique_products"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """``(column, type, nulls)`` for every column; NaN and blanks are not null."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"c{i}").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*rows)))
