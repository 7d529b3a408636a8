"""The whole sales path on a small hand-written CSV export (made up for the test)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vellum.operators import cleaning, reports
from vellum.operators.enrich import enrich_purchases
from vellum.sources.tables import PRODUCTS_SCHEMA, read_csv_declared

SALES_CSV = """order_id,user_id,product_id,quantity,price,order_timestamp,country
o1,u1,p1,2,49.99,2024-01-05 10:00:00," us "
o2,u2,p2,1,50.0,2024-01-06 11:00:00,US
o2,u2,p2,4,50.0,2024-01-07 11:00:00,US
o3,u1,p9,1,200.0,2024-01-08 09:00:00,de
o4,,p1,,199.99,n/a,
o5,u3,p3,-1,10.0,2024-01-09 08:00:00,DE
o6,u3,p2,3,,2024-01-10 08:00:00,fr
,u4,p1,1,5.0,2024-01-11 08:00:00,US
o7,u4,,1,5.0,2024-01-12 08:00:00,US
"""

PRODUCTS_CSV = """product_id,product_name,category,launch_date
p1," Desk "," Home ",2020-01-01
p2,Lamp,HOME,bad
p3,,Toys,
"""


@pytest.fixture(scope="module")
def curated(spark):
    folder = tempfile.mkdtemp(prefix="sales-case-")
    with open(os.path.join(folder, "sales.csv"), "w") as f:
        f.write(SALES_CSV)
    with open(os.path.join(folder, "products.csv"), "w") as f:
        f.write(PRODUCTS_CSV)
    sales = read_csv_declared(spark, os.path.join(folder, "sales.csv"))
    sales = sales.withColumn("ingested_at", F.lit(None).cast("timestamp"))
    products = read_csv_declared(spark, os.path.join(folder, "products.csv"), schema=PRODUCTS_SCHEMA)
    clean = cleaning.clean_purchases(sales)
    rows = enrich_purchases(clean, cleaning.clean_products(products))
    return rows, products


def test_curated_rows(curated):
    rows, _ = curated
    got = {
        r.order_id: (r.country, r.category, r.total_amount, r.price_bucket)
        for r in rows.collect()
    }
    assert got == {
        "o1": ("US", "home", pytest.approx(99.98), "low"),
        "o2": ("US", "home", 200.0, "medium"),
        "o3": ("DE", None, 200.0, "high"),
        "o4": ("UNKNOWN", "home", 0.0, "medium"),
        "o5": ("DE", "toys", -10.0, "low"),
        "o6": ("FR", "home", None, "high"),
    }


def test_bad_dates_become_null(curated):
    rows, _ = curated
    by_id = {r.order_id: r for r in rows.collect()}
    assert by_id["o4"].order_ts is None
    assert by_id["o2"].launch_date is None
    assert str(by_id["o1"].launch_date) == "2020-01-01"


def test_rank_in_country(curated):
    rows, _ = curated
    ranks = {r.order_id: r.rank_in_country for r in reports.rank_in_country(rows).collect()}
    assert ranks == {"o1": 2, "o2": 1, "o3": 1, "o4": 1, "o5": 2, "o6": 1}


def test_revenue_reports(curated):
    rows, _ = curated
    by_country = [(r.country, r.revenue, r.orders) for r in reports.revenue_by_country(rows).collect()]
    assert by_country == [("US", 299.98, 2), ("DE", 190.0, 2), ("UNKNOWN", 0.0, 1), ("FR", None, 1)]
    by_category = [(r.category, r.revenue) for r in reports.revenue_by_category(rows).collect()]
    assert by_category == [("home", 299.98), (None, 200.0), ("toys", -10.0)]
