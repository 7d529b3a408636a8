"""The whole sales job and the table surfaces it rests on, with rows made up for the test and results worked out by hand."""

import datetime as dt

import pytest

from tests.helpers import assert_same_rows, spark_rows
from vellum.functions.udf import sql_columns
from vellum.operators.classify import select_best
from vellum.plans.sales_jobs import run_sales_etl, write_curated
from vellum.sources.tables import PRODUCTS_SCHEMA, PURCHASES_SCHEMA

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture
def base(spark, tmp_path):
    when = "2024-03-01 11:00:00"
    purchases = [
        ("O1", "U1", "P1", 2, 10.0, when, " de ", NOON),
        ("O1", "U1", "P1", 3, 10.0, when, "DE", NOON + dt.timedelta(hours=1)),  # a correction
        ("O2", "U2", "P2", -1, 300.0, when, "DE", NOON),
        ("O3", "U1", "P9", 1, 60.0, when, None, NOON),
        ("O4", "U3", "P1", 1, None, when, "FR", NOON),
        (None, "U3", "P1", 1, 5.0, when, "FR", NOON),
    ]
    products = [("P1", " Cup ", "Home", "2024-01-01"), ("P2", None, "TOYS", "bad"), ("P2", "Kite", "toys", None)]
    spark.createDataFrame(purchases, PURCHASES_SCHEMA).write.parquet(f"{tmp_path}/in/purchases.parquet")
    spark.createDataFrame(products, PRODUCTS_SCHEMA).write.parquet(f"{tmp_path}/in/products.parquet")
    return f"{tmp_path}/in"


def test_curated_table_and_reports(spark, base, tmp_path):
    for _ in range(2):  # the second run replaces what the first stored
        result = run_sales_etl(spark, base, f"{tmp_path}/curated")
    rows = result.curated.select("order_id", "country", "category", "product_name", "total_amount", "price_bucket").collect()
    assert {tuple(r) for r in rows} == {
        ("O1", "DE", "home", "Cup", 30.0, "low"),
        ("O2", "DE", "toys", None, -300.0, "high"),
        ("O2", "DE", "toys", "Kite", -300.0, "high"),
        ("O3", "UNKNOWN", None, None, 60.0, "medium"),
        ("O4", "FR", "home", "Cup", None, "high"),
    }
    stored = {name: [tuple(r) for r in spark.read.parquet(f"{tmp_path}/curated-reports/{name}").collect()] for name in result.reports}
    assert sorted(stored["revenue_by_country"], key=repr) == [("DE", -570.0, 3), ("FR", None, 1), ("UNKNOWN", 60.0, 1)]
    assert set(stored["revenue_by_category"]) == {(None, 60.0), ("home", 30.0), ("toys", -600.0)}
    assert {r[:3] for r in stored["rank_in_country"]} == {("DE", 1, "O1"), ("DE", 2, "O2"), ("DE", 3, "O2"), ("FR", 1, "O4"), ("UNKNOWN", 1, "O3")}
    assert dict(stored["row_counts"]) == {"purchases": 6, "products": 3, "clean_purchases": 4, "enriched": 5}
    assert dict(stored["quality_report"]) == {"invalid_values": 2, "missing_product_name": 2, "unmatched_product": 1}
    assert {r[0]: r[1] for r in stored["summary_stats"]} == {"quantity": 5, "price": 4, "total_amount": 4}
    assert sorted(r[0] for r in stored["invalid_rows"]) == ["O2", "O2"] and set(stored["orphan_rows"]) == {("O2", "P2", False), ("O3", "P9", True)}
    # A second write to the same place replaces the first.
    few = spark.createDataFrame(result.curated.where("country = 'FR'").collect(), result.curated.schema)
    assert_same_rows(spark_rows(write_curated(few, f"{tmp_path}/curated")), spark_rows(few))


def test_columns_from_sql_expressions(spark):
    df = spark.createDataFrame([(1, 2.0), (30, None)], "quantity int, price double")
    found = sql_columns(df, {"is_bulk": "quantity >= 20", "price": "coalesce(price, 0) + 1"}).collect()
    assert [tuple(r) for r in found] == [(1, 3.0, False), (30, 1.0, True)]


def test_the_smallest_loss_is_chosen():
    assert select_best([("a", 0.7), ("b", 0.2), ("c", 0.2)]) == 1 and select_best([("a", float("inf")), ("b", 3.0)]) == 1
