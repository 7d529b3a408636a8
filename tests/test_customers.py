"""Jobs about customers: each equals its SQL statement, and small cases with rows made up for the test."""

import datetime as dt

import pytest

from tests.conftest import duck_for
from tests.helpers import assert_same_rows, duck_rows, spark_rows
from vellum.operators.alerts import order_volume_alerts
from vellum.operators.baskets import product_pairs
from vellum.plans import customers, customers_sql

CASES = {
    "bought_together": (customers.bought_together_query, customers_sql.BOUGHT_TOGETHER_SQL),
    "customer_segments": (customers.customer_segments_query, customers_sql.CUSTOMER_SEGMENTS_SQL),
    "verified_reviews": (customers.verified_reviews_query, customers_sql.VERIFIED_REVIEWS_SQL),
    "order_volume_alerts": (customers.order_volume_alerts_query, customers_sql.ORDER_VOLUME_ALERTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    query, statement = CASES[name]
    assert_same_rows(spark_rows(query(spark, base)), duck_rows(duck_for(base), statement))


def test_large_baskets_are_split_without_losing_pairs(spark):
    day = dt.date(2024, 1, 5)
    rows = [("U1", day, f"P{i}") for i in range(9)] + [("U2", day, "P1"), ("U2", day, "P2"), ("U3", day, "P1")]
    contents = spark.createDataFrame(rows, "user_id string, day date, product_id string")
    found = {(r.one, r.other): r.together for r in product_pairs(contents, split_at=2).collect()}
    assert found == {(f"P{i}", f"P{j}"): 1 + ((i, j) == (1, 2)) for i in range(9) for j in range(i + 1, 9)}


def test_alerts_after_equal_days(spark):
    start = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    numbers = [2] * 28 + [3, 2, 0, 2]
    rows = [("DE", start + dt.timedelta(days=d)) for d, n in enumerate(numbers) for _ in range(n)] + [("FR", start), (None, None)]
    found = order_volume_alerts(spark.createDataFrame(rows, "country string, order_ts timestamp")).orderBy("day").collect()
    assert [(r.orders, r.alert) for r in found] == [(3, "high"), (2, None), (0, "low"), (2, None)]
    assert (found[0].usual, found[0].spread) == (2.0, 0.0)
