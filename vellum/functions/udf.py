"""User-function surfaces: column batches through a caller's function, and SQL strings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    new_columns: T.StructType | str,
    input_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``fn`` to Arrow column batches of ``df`` and add the columns it returns.

    ``fn`` receives a pandas DataFrame of ``input_cols`` (all columns by
    default) and returns a pandas DataFrame with the same number of rows
    holding ``new_columns``.  Only the input columns travel to Python; the
    other columns are joined back positionally within each batch, so no
    shuffle is needed.  Select the needed columns first: the scan below a
    Python stage cannot prune columns by itself.
    """
    extra = T._parse_datatype_string(new_columns) if isinstance(new_columns, str) else new_columns
    out_schema = T.StructType(list(df.schema.fields) + list(extra.fields))
    cols = list(input_cols) if input_cols else df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            added = fn(batch[cols])
            if len(added) != len(batch):
                raise ValueError("map_batches function must return one row per input row")
            added = added.reset_index(drop=True)
            yield pd.concat([batch.reset_index(drop=True), added[[f.name for f in extra.fields]]], axis=1)

    return df.mapInPandas(run, out_schema)


def sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add (or replace) columns from SQL expression strings, e.g. ``{"big": "quantity >= 20"}``."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
