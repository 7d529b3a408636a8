"""Balanced ranking equals the plain window ranking, including a hot group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vellum.operators.ordering import global_index, rank_within_groups, running_sum_within_groups, top_k_per_group


def sample(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 9)}"
        amount = rnd.choice([None, float("nan"), round(rnd.uniform(-50, 500), 2)]) if rnd.random() < 0.05 else round(rnd.uniform(-50, 500), 2)
        rows.append((group, f"o{i:05d}", amount))
    return spark.createDataFrame(rows, "g string, id string, v double").repartition(7)


def order():
    return [F.desc_nulls_last("v"), F.asc("id")]


def test_rank_matches_window(spark):
    df = sample(spark)
    got = {(r.g, r.id): r.rank for r in rank_within_groups(df, "g", order()).collect()}
    w = Window.partitionBy("g").orderBy(*order())
    want = {(r.g, r.id): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_running_sum_matches_brute_force(spark):
    df = sample(spark)
    out = running_sum_within_groups(df, "g", order(), "v").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append(r)
    for rows in by_group.values():
        rows.sort(key=lambda r: r.rank)
        total, seen_nan, any_value = 0, False, False
        for r in rows:
            if r.v is not None:
                if r.v != r.v:
                    seen_nan = True
                else:
                    total += round(r.v * 100)
                any_value = True
            if seen_nan:
                assert r.running_total != r.running_total
            elif not any_value:
                assert r.running_total is None
            else:
                assert round(r.running_total * 100) == total


def test_top_k_and_global_index(spark):
    df = sample(spark)
    top = top_k_per_group(df, "g", order(), 3).collect()
    assert len(top) == 3 * df.select("g").distinct().count()
    idx = sorted(r["index"] for r in global_index(df, [F.col("id")]).collect())
    assert idx == list(range(df.count()))
