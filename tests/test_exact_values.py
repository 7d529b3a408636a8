"""Values that rounding, caps or loose patterns would change; all inputs are made up for the test."""

import math

from pyspark.sql import functions as F

from vellum.functions import text as rules
from vellum.functions.columns import money_sum, parse_utc_timestamp
from vellum.operators.ordering import running_sum_within_groups
from vellum.plans.text import stopword_table_query


def test_money_sums_keep_small_infinite_and_nan_amounts(spark):
    inf = float("inf")
    rows = [("a", 0.004)] * 3 + [("b", inf), ("b", 1.0), ("c", float("nan")), ("c", 1.0), ("d", None), ("e", inf), ("e", -inf), ("f", 1e300), ("f", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    found = {r.k: r.s for r in df.groupBy("k").agg(money_sum("v").alias("s")).collect()}
    assert (found["a"], found["b"], found["d"], found["f"]) == (0.012, inf, None, 1e300)
    assert math.isnan(found["c"]) and math.isnan(found["e"])
    ordered = spark.createDataFrame([("a", k, v) for k, v in enumerate([None, 0.004, 0.004, inf, 1.0])], "k string, i int, v double")
    totals = running_sum_within_groups(ordered, "k", [F.col("i").asc()], "v").orderBy("i").collect()
    assert [r.running_total for r in totals] == [None, 0.004, 0.008, inf, inf]


def test_time_with_a_final_newline_is_null(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05\n",), ("2024-01-02 03:04:05",)], "s string")
    assert [r[0] is None for r in df.select(parse_utc_timestamp("s")).collect()] == [True, False]


def test_final_periods_and_closing_marks(spark):
    texts = ["Come (early.)", "[It ended.]", "the end.')", "He said so." + ")" * 40 + " Then he left."]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    tokens = [r[0] for r in df.select(rules.treebank_tokens(F.col("s"))).collect()]
    assert tokens[0] == ["Come", "(", "early", ".", ")"]
    assert tokens[1] == ["[", "It", "ended", ".", "]"]
    assert tokens[2][:3] == ["the", "end", "."]
    sentences = df.select(rules.split_sentences(F.col("s"), rules.sentence_boundary_pattern([]))).collect()[3][0]
    assert sentences == ["He said so." + ")" * 40, "Then he left."]


def test_stop_words_of_all_languages_and_own_rows(spark, tmp_path):
    given = [("en", "the"), ("ar", "في"), ("en", "the")]
    spark.createDataFrame(given, "lang string, word string").write.parquet(str(tmp_path / "stop_words.parquet"))
    own = spark.createDataFrame([("ar", "في"), ("en", "The")], "lang string, word string")
    assert {tuple(r) for r in stopword_table_query(spark, str(tmp_path)).collect()} == set(given)
    assert sorted(map(tuple, stopword_table_query(spark, str(tmp_path), own).collect())) == sorted({*given, ("en", "The")})
