"""Composed jobs: each function takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding one Parquet file per input table
(``purchases.parquet``, ``products.parquet``, ``reviews.parquet``...).
"""
