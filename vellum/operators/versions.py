"""What was known of an order, and when: months at their close, and the history of each order.

An order can land many times, and at any moment one of its rows stands (see
:func:`vellum.operators.cleaning.clean_purchases`).  Rows that landed in the same span of
time are first reduced to the one that stands among them, map-side, so what meets for an
order is bounded by the number of spans and not by how often it was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.columns import line_amount, money_sum
from vellum.operators.cleaning import SURVIVOR, row_values, sortable_row, standardize_purchases

NEVER = "9999-12-01"


def month_of(moment: str | Column) -> Column:
    """First day of the month, in the session's time zone."""
    return F.trunc(F.to_date(moment), "month")


def standing_rows(purchases: DataFrame, landed: Column) -> DataFrame:
    """``order_id``, ``landed`` and the ``row`` that stands from then until the order's next ``landed``, ``until``.

    ``landed`` names the span in which a row arrived; spans sort in time order.
    """
    rows = standardize_purchases(purchases).withColumn("landed", landed)
    best = rows.groupBy("order_id", "landed").agg(F.min(sortable_row(SURVIVOR)).alias("row"))
    since = Window.partitionBy("order_id").orderBy("landed")
    return best.select("order_id", "landed", F.min("row").over(since).alias("row"), F.lead("landed").over(since).alias("until"))


def monthly_close_restatement(purchases: DataFrame) -> DataFrame:
    """Each month's orders and revenue as known at its end, beside those known now.

    At the end of a month only rows that had landed by then count, and an order belongs to
    the month of the row that stood.  Only the month that a row names can count it, so the
    month is looked up in the time for which the row stood, and no row is copied for other
    months.  Rows without a landing time count now but at no close.  Missing and NaN
    amounts add nothing.
    """
    standing = standing_rows(purchases, F.coalesce(month_of("ingested_at"), F.lit(NEVER).cast("date")))
    values = row_values(F.col("row"), SURVIVOR)
    amount = line_amount(values["quantity"], values["price"])
    rows = standing.select(month_of(values["order_ts"]).alias("month"), F.when(~F.isnan(amount), amount).alias("amount"), "landed", "until").where("month is not null")
    now = F.col("until").isNull()
    at_close = (F.col("landed") <= F.col("month")) & (now | (F.col("month") < F.col("until")))
    rows = rows.select("month", "amount", at_close.alias("at_close"), now.alias("now")).where("at_close or now")
    revenue = [F.coalesce(money_sum(F.when(F.col(c), F.col("amount"))), F.lit(0.0)).alias(f"revenue_{c}") for c in ("at_close", "now")]
    return rows.groupBy("month").agg(F.count_if("at_close").alias("orders_at_close"), F.count_if("now").alias("orders_now"), *revenue)


def order_history(purchases: DataFrame) -> DataFrame:
    """Every version of each order with the time for which it stood.

    A version begins when the standing row changes in any column but ``ingested_at``; a row
    sent again changes nothing, and nor does one that loses to the row that stands.
    Rows that land at one moment begin at most one version, and rows without a landing time
    come last.
    """
    moment = F.coalesce(F.unix_micros("ingested_at"), F.lit(2**62))
    standing = standing_rows(purchases, moment)
    values = {name: value for name, value in row_values(F.col("row"), SURVIVOR).items() if name != "ingested_at"}
    order = Window.partitionBy("order_id").orderBy("landed")
    states = standing.select("order_id", "landed", F.struct(*[v.alias(n) for n, v in values.items()]).alias("state"))
    begins = states.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))

    def known(micros: Column) -> Column:
        return F.when(micros < 2**62, F.timestamp_micros(micros))

    return begins.select(
        "order_id",
        F.row_number().over(order).alias("version"),
        known(F.col("landed")).alias("valid_from"),
        known(F.lead("landed").over(order)).alias("valid_to"),
        *[F.col(f"state.{c}").alias(c) for c in ("user_id", "product_id", "quantity", "price", "order_timestamp", "country", "order_ts")],
    )
