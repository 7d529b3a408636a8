"""Jobs over landing orders: each equals its SQL statement, and small cases with rows made up for the test."""

import datetime as dt

import pytest
from tests.helpers import  spark_rows
from vellum.operators.versions import monthly_close_restatement, order_history
from vellum.plans.curated_table import CuratedTable, curated_table_publish_query
from vellum.sources.tables import PRODUCTS_SCHEMA, PURCHASES_SCHEMA, read_purchases


def landed(spark, *rows):
    """Purchases from order, quantity, order time and landing time; the rest is the same for all."""
    utc = dt.timezone.utc
    return spark.createDataFrame([(order, "U1", "P1", n, 10.0, when, "DE", dt.datetime.fromisoformat(arrived).replace(tzinfo=utc)) for order, n, when, arrived in rows], PURCHASES_SCHEMA)


def test_late_and_corrected_orders_change_only_what_is_known_now(spark):
    january = [("A", 1, "2024-01-05 10:00:00", "2024-01-05"), ("B", 2, "2024-01-31 23:59:59", "2024-01-31 23:59:59.999999")]
    later = [("B", 5, "2024-01-31 23:59:59", "2024-02-01"), ("C", 7, "2024-01-20 00:00:00", "2024-02-03"), ("A", 1, "2024-02-02 10:00:00", "2024-03-01")]
    closed = {str(r.month): tuple(r)[1:] for r in monthly_close_restatement(landed(spark, *january)).collect()}
    assert closed == {"2024-01-01": (2, 2, 30.0, 30.0)}
    found = {str(r.month): tuple(r)[1:] for r in monthly_close_restatement(landed(spark, *january, *later)).collect()}
    assert found == {"2024-01-01": (2, 2, 30.0, 120.0), "2024-02-01": (0, 1, 0.0, 10.0)}


def test_history_of_an_order(spark):
    when = "2024-01-05 10:00:00"
    rows = landed(spark, ("A", 1, when, "2024-01-05"), ("A", 1, when, "2024-01-06"), ("A", 2, when, "2024-01-07"), ("A", 9, "2023-01-01 00:00:00", "2024-01-08"), ("A", 1, when, "2024-01-09"))
    found = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.quantity) for r in order_history(rows).orderBy("version").collect()]
    assert found == [(1, 5, 7, 1), (2, 7, 9, 2), (3, 9, None, 1)]


def test_a_stopped_load_leaves_the_old_table_whole(spark, tmp_path, monkeypatch):
    when = "2024-01-05 10:00:00"
    products = spark.createDataFrame([("P1", "Cup", "Home", None), ("P1", "Cup v2", "Home", None)], PRODUCTS_SCHEMA)
    early = landed(spark, ("A", 1, when, "2024-01-05"), ("B", 3, when, "2024-01-06"))
    everything = early.unionByName(landed(spark, ("B", 2, when, "2024-01-06"), ("A", 4, when, "2024-02-01"), ("C", 3, when, "2024-02-02")))
    table = CuratedTable(spark, str(tmp_path / "curated"))
    assert table.read() is None
    table.load(early, products)
    old = spark_rows(table.read())
    table.load(early, products)  # nothing new has landed
    with monkeypatch.context() as stopped:
        stopped.setattr(table.table, "write_aside", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.load(everything, products)
    assert table.prepare(everything, products) is not None  # written, and stopped before it was published
    assert len(old) == 4 and spark_rows(table.read()) == old and table.table.log().count() == 1
    for _ in range(2):
        table.load(everything, products)
    assert {(r.order_id, r.quantity, r.product_name) for r in table.read().collect()} == {(o, n, name) for o, n in (("A", 4), ("B", 2), ("C", 3)) for name in ("Cup", "Cup v2")}
    last = table.table.latest()
    assert (last.version, last.rows, last.orders, last.new_orders, last.changed_orders) == (2, 6, 3, 1, 2)


def test_a_version_tells_which_rows_its_load_brought(spark, tmp_path):
    when = "2024-01-05 10:00:00"
    products = spark.createDataFrame([("P1", "Cup", "Home", None)], PRODUCTS_SCHEMA)
    early = landed(spark, ("A", 1, when, "2024-01-05"), ("B", 3, when, "2024-01-06"))
    again = landed(spark, ("B", 3, when, "2024-01-06"), ("A", 4, when, "2024-02-01"), ("C", 3, when, "2024-02-02"))
    table = CuratedTable(spark, str(tmp_path / "curated"))
    table.load(early, products)
    table.load(early.unionByName(again), products)
    assert {(r.order_id, r.landed) for r in table.table.read().collect()} == {("A", True), ("B", False), ("C", True)}
    last = table.table.latest()
    assert (last.orders, last.new_orders, last.changed_orders) == (3, 1, 1) and "landed" not in table.read().columns


def test_fields_of_another_stored_type(spark, tmp_path):
    rows = [("A", "3", 1, "x"), ("B", "three", 2, None), ("C", None, None, "2024-01-01 00:00:00")]
    spark.createDataFrame(rows, "order_id string, quantity string, price long, ingested_at string").write.parquet(str(tmp_path / "purchases.parquet"))
    found = read_purchases(spark, str(tmp_path))
    assert found.schema == PURCHASES_SCHEMA
    assert {(r.order_id, r.quantity, r.price, r.ingested_at is None, r.country) for r in found.collect()} == {("A", 3, 1.0, True, None), ("B", None, 2.0, True, None), ("C", None, None, False, None)}
