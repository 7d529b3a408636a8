"""Physical plans: broadcast where checked small, pushed filters, partial top-k, no Python in text rules."""

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from vellum.operators import cleaning
from vellum.operators.reports import top_orders_per_country
from vellum.plans import sales, sentiment, text
from vellum.sources.tables import read_purchases


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(sales.enrich_purchases_query(spark, sf001))


def test_key_filters_reach_the_scan(spark, sf001):
    p = plan(cleaning.drop_null_keys(read_purchases(spark, sf001)))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in p


def test_columns_are_pruned(spark, sf001):
    p = plan(sales.cast_numeric_query(spark, sf001))
    assert "ReadSchema: struct<order_id:string,quantity:int,price:double>" in p


def test_top_k_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(top_orders_per_country(sales.curated(spark, sf001)))
    assert "TakeOrderedAndProject" in plan(sentiment.seeded_sample_query(spark, sf001))


def test_text_rules_stay_in_the_jvm(spark, sf001):
    for df in [text.word_tokens_query(spark, sf001), text.porter_stems_query(spark, sf001), text.lemmas_query(spark, sf001)]:
        p = plan(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p and "PythonUDF" not in p


def test_dedup_aggregates_map_side(spark, sf001):
    p = plan(cleaning.clean_purchases(read_purchases(spark, sf001)))
    assert "partial_min(" in p


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from vellum.operators.enrich import enrich_purchases
    from vellum.operators.reports import revenue_by_country
    from vellum.sources.tables import read_products

    p, d = read_purchases(spark, sf001), read_products(spark, sf001)
    a = revenue_by_country(enrich_purchases(cleaning.clean_purchases(p), cleaning.clean_products(d)))
    b = revenue_by_country(enrich_purchases(cleaning.clean_purchases(p.repartition(13, F.rand(3))), cleaning.clean_products(d)))
    assert spark_rows(a) == spark_rows(b)
