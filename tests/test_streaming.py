"""Streaming curation and quality counts survive a restart (rows made up for the test)."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from vellum.operators import cleaning
from vellum.operators.enrich import enrich_purchases
from vellum.plans.sales_jobs import IncrementalPurchaseLoad
from vellum.sources.tables import PURCHASES_SCHEMA
from vellum.streaming import purchases as ps

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def rows_at(hours):
    out = []
    for i, h in enumerate(hours):
        ts = T0 + dt.timedelta(hours=h)
        out.append((f"o{i % 5}", "u1", "p1" if i % 2 else "p2", i + 1, 10.0 * (i + 1), "2024-01-01 00:00:00", " us ", ts))
    return out


def test_curation_restart(spark):
    products = spark.createDataFrame([("p1", "Desk", "Home", "2020-01-01"), ("p2", "Lamp", "home", "bad")], "product_id string, product_name string, category string, launch_date string")
    first = spark.createDataFrame(rows_at(range(0, 6)), PURCHASES_SCHEMA)
    second = spark.createDataFrame(rows_at(range(6, 12)), PURCHASES_SCHEMA)
    root = tempfile.mkdtemp(prefix="stream-")
    landing, state, ck = f"{root}/landing", f"{root}/state", f"{root}/ck"
    first.coalesce(1).write.mode("append").parquet(landing)
    ps.start_curation(spark, landing, state, ck, files_per_trigger=1).awaitTermination()
    second.coalesce(1).write.mode("append").parquet(landing)
    first.coalesce(1).write.mode("append").parquet(landing)
    ps.start_curation(spark, landing, state, ck, files_per_trigger=1).awaitTermination()
    load = IncrementalPurchaseLoad(spark, state)
    want = enrich_purchases(cleaning.clean_purchases(first.unionByName(second)), cleaning.clean_products(products))
    assert_same_rows(spark_rows(load.curated(products)), spark_rows(want))
    hourly = ps.hourly_revenue(load.curated(products))
    assert hourly.agg(F.sum("orders")).first()[0] == want.count()


def test_quality_monitor_restart(spark):
    data = spark.createDataFrame(rows_at(range(0, 50, 5)), PURCHASES_SCHEMA)
    root = tempfile.mkdtemp(prefix="quality-")
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    data.limit(4).coalesce(1).write.mode("append").parquet(landing)
    ps.start_quality_monitor(spark, landing, out, ck).awaitTermination()
    data.coalesce(1).write.mode("append").parquet(landing)
    ps.start_quality_monitor(spark, landing, out, ck).awaitTermination()
    got = {str(r.arrival_day): r.rows for r in ps.read_quality_monitor(spark, out).collect()}
    assert sum(got.values()) == 14


def test_load_survives_stops(spark):
    products = spark.createDataFrame([("p1", "Desk", "Home", "2020-01-01")], "product_id string, product_name string, category string, launch_date string")
    rows = spark.createDataFrame(rows_at(range(0, 12)), PURCHASES_SCHEMA)
    want = spark_rows(enrich_purchases(cleaning.clean_purchases(rows), cleaning.clean_products(products)))
    load = IncrementalPurchaseLoad(spark, tempfile.mkdtemp(prefix="load-") + "/state")
    assert load.mark() is None and load.curated(products).count() == 0
    load.run(rows, until=T0 + dt.timedelta(hours=5))
    before = load.mark()
    # a run that stopped after storing part of its rows, without a mark
    load.merge(rows.where(F.col("quantity").isin(7, 9)))
    assert load.mark() == before
    load.run(rows)
    assert_same_rows(spark_rows(load.curated(products)), want)
    compact = load.compact_to(tempfile.mkdtemp(prefix="load-") + "/compact")
    assert compact.mark() == load.mark()
    assert spark.read.parquet(compact.versions_path).count() == 5
    compact.run(rows)
    assert_same_rows(spark_rows(compact.curated(products)), want)


def test_unreadable_versions_raise(spark):
    load = IncrementalPurchaseLoad(spark, tempfile.mkdtemp(prefix="load-") + "/state")
    load.merge(spark.createDataFrame(rows_at(range(3)), PURCHASES_SCHEMA))
    with open(f"{load.versions_path}/part-broken.parquet", "w") as f:
        f.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        load.current().collect()
