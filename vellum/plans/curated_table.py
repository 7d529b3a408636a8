"""The curated table kept current by repeated loads and published whole after each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vellum.config import fresh_work_path, use_utc
from vellum.operators.cleaning import CLEAN_PURCHASE_COLUMNS, SURVIVOR, clean_products, keep_one_per_key, standardize_purchases
from vellum.operators.enrich import enrich_purchases
from vellum.sources.published import PublishedTable
from vellum.sources.tables import read_products, read_purchases

FACTS = "loaded_until_micros long, rows long, orders long, new_orders long, changed_orders long"


@dataclass
class PreparedLoad:
    """A version that is written but not published."""

    folder: str
    facts: dict


class CuratedTable:
    """Curated purchases under ``path``, one current row per order and catalogue match.

    A load takes the purchases that landed since the last version, merges them by order with
    the rows of that version, and publishes the result.  Which row of an order stands is
    decided by the rows' values alone, so load boundaries do not matter, late rows are merged
    like others, and rows read twice change nothing.  The mark up to which purchases are
    loaded is published together with the rows, so the two cannot part.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = PublishedTable(spark, path, FACTS)

    def prepare(self, purchases: DataFrame, products: DataFrame, until_micros: int | None = None) -> PreparedLoad | None:
        """Write the next version aside; None if nothing new has landed (before ``until_micros``)."""
        last = self.table.latest()
        landed = purchases
        if until_micros is not None:
            landed = landed.where(F.col("ingested_at") < F.timestamp_micros(F.lit(until_micros)))
        if last:  # the last moment is read again, since more may have landed in it
            landed = landed.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(last["loaded_until_micros"])))
        top = landed.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        if top is None or (last and top <= last["loaded_until_micros"]):
            return None
        rows = standardize_purchases(landed).withColumn("landed", F.lit(True))
        if last:
            rows = rows.unionByName(self.table.read(last).select(*CLEAN_PURCHASE_COLUMNS, F.lit(False).alias("landed")))
        current = keep_one_per_key(rows, "order_id", SURVIVOR)  # of equal rows the one that was there before
        folder = self.table.write_aside(enrich_purchases(current, clean_products(products), keep=["landed"]))
        return PreparedLoad(folder, {"loaded_until_micros": top} | self._counted(self.spark.read.parquet(f"{self.table.path}/{folder}"), last))

    def _counted(self, after: DataFrame, last: Row | None) -> dict:
        """What a version holds, and how many of its orders are new or changed since ``last``.

        Orders whose row ``landed`` in this load are new or changed.  No order ever leaves the
        table, so those that it has more than before are the new ones.
        """
        orders = after.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"), F.bool_or("landed").alias("landed"))
        found = orders.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count("order_id").alias("orders"), F.count_if("landed").alias("landed")).first()
        new = found["orders"] - (last["orders"] if last else 0)
        return {"rows": found["rows"], "orders": found["orders"], "new_orders": new, "changed_orders": found["landed"] - new}

    def load(self, purchases: DataFrame, products: DataFrame, until_micros: int | None = None) -> None:
        """Publish a new version with all that has landed, if there is anything new."""
        prepared = self.prepare(purchases, products, until_micros)
        if prepared:
            self.table.publish(prepared.folder, **prepared.facts)

    def read(self) -> DataFrame | None:
        """The table as last published."""
        rows = self.table.read()
        return None if rows is None else rows.drop("landed")


def load_by_quarter(spark: SparkSession, base: str, path: str) -> CuratedTable:
    """Load all purchases, one UTC calendar quarter of arrival after another; quarters that are in are passed over."""
    use_utc(spark)
    purchases, products = read_purchases(spark, base), read_products(spark, base)
    ends = purchases.where("ingested_at is not null").select(F.unix_micros(F.date_trunc("quarter", "ingested_at") + F.expr("interval 3 months")).alias("end")).distinct()
    table = CuratedTable(spark, path)
    for end in sorted(r["end"] for r in ends.collect()):
        table.load(purchases, products, end)
    return table


def curated_table_publish_query(spark: SparkSession, base: str) -> DataFrame:
    """Publish a new table quarter by quarter; what its log tells of each version."""
    log = load_by_quarter(spark, base, fresh_work_path(spark, "curated-table")).table.log()
    return log.select("version", F.timestamp_micros("loaded_until_micros").alias("loaded_until"), "rows", "orders", "new_orders", "changed_orders")
