"""Scalar column expressions used by the sales operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact wall-clock form of an order time and of a launch date.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Price bucket bounds and labels: below 50 low, below 200 medium, else high.
PRICE_BOUNDS = (50.0, 200.0)
PRICE_LABELS = ("low", "medium", "high")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and others stay."""
    return F.trim(col_of(c))


def parse_utc_timestamp(c: str | Column) -> Column:
    """Parse exact ``yyyy-MM-dd HH:mm:ss`` text naming a real time, as UTC.

    Anything else (other layouts, impossible dates, null) gives null instead
    of failing the job.  The fields are assembled in UTC explicitly, so the
    result does not depend on the session time zone.
    """
    s = col_of(c)
    parts = [
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        F.substring(s, 12, 2).cast("int"),
        F.substring(s, 15, 2).cast("int"),
        F.substring(s, 18, 2).cast("decimal(16,6)"),
    ]
    seconds_ok = F.substring(s, 18, 2).cast("int") < 60
    return F.when(
        s.rlike(TIMESTAMP_SHAPE) & seconds_ok,
        F.try_make_timestamp(*parts, timezone=F.lit("UTC")),
    )


def parse_exact_date(c: str | Column) -> Column:
    """Parse exact ``yyyy-MM-dd`` text naming a real date; anything else is null."""
    s = col_of(c)
    return F.when(s.rlike(DATE_SHAPE), F.try_to_date(s, DATE_FORMAT))


def bucket_by_bounds(
    c: str | Column,
    bounds: Sequence[float] = PRICE_BOUNDS,
    labels: Sequence[str] = PRICE_LABELS,
    null_label: str | None = None,
) -> Column:
    """Label ``c`` by half-open ranges: ``labels[i]`` when ``c < bounds[i]``.

    The last label takes everything else, including NaN and (unless
    ``null_label`` is given) null.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    v = col_of(c)
    expr = None
    if null_label is not None:
        expr = F.when(v.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        cond = v < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def line_amount(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Quantity times price as a double: null if either is null, NaN for NaN."""
    return col_of(quantity).cast("double") * col_of(price)


# Decimal places to which an amount is exact: far finer than any price.
MONEY_TYPE = "decimal(38,12)"


def money_parts(c: str | Column) -> tuple[Column, Column]:
    """An amount as a decimal, or, where it is no decimal (NaN, infinite or huge), as a double."""
    v = col_of(c)
    exact = v.try_cast(MONEY_TYPE)
    return exact, F.when(exact.isNull(), v)


def money_sum(c: str | Column) -> Column:
    """Sum of a money column that does not depend on the order of the partial sums.

    Nulls are ignored (null when every value is null).  NaN and infinite amounts
    count as in any sum of doubles.
    """
    exact, other = money_parts(c)
    exact, other = F.sum(exact).cast("double"), F.sum(other)
    return F.coalesce(exact + other, exact, other)


def seeded_digest(key: str | Column, seed: int = 42) -> Column:
    """md5 hex digest of ``"<seed>:<key>"``; the same on every engine and cluster."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
