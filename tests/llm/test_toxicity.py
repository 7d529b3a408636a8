"""Toxicity: held-out quality on the sample tables, and odd rows."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import vellum.llm.toxicity as toxicity_module
from tests.conftest import data_root
from vellum.llm.toxicity import count_contexts, fit, log_ratios, score_toxicity, toxicity_query


def test_held_out_documents(spark):
    base = os.path.join(data_root(), "sf0.1")
    found = toxicity_query(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").select("predicted", "toxic").toPandas()
    caught = ((found.predicted == 1) & (found.toxic == 1)).sum()
    assert caught / (found.toxic == 1).sum() > 0.75
    assert caught / (found.predicted == 1).sum() > 0.8


def test_odd_rows(spark):
    """Sentences made up for the test."""
    docs = spark.createDataFrame(
        [(k, f"you fool number {k}" if k % 3 == 0 else f"a kind word number {k}", "x") for k in range(300)] + [(900, None, ""), (901, "", ""), (902, "?!", ""), (None, "fool", ""), (7, "fool " * 50_000, "")],
        "doc_id long, text string, score string",
    )
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = {r.doc_id: r.score for r in score_toxicity(docs, fit(docs, labels)).collect()}
    assert found[3] > 0.5 > found[4] and found[900] == found[901] == found[902]
    one_class = score_toxicity(docs, fit(docs, labels.where("toxic = 0"))).agg(F.max("score")).first()[0]
    assert one_class < 0.05
    assert score_toxicity(docs.where("false"), fit(docs.where("false"), labels)).count() == 0


def test_every_word_has_its_own_count(spark):
    """Words made up for the test."""
    docs = spark.range(200).select(F.expr("concat_ws(' ', transform(sequence(0, 1999), k -> concat('w', id * 2000 + k)), 'both', 'both')").alias("text"), (F.col("id") % 2).alias("toxic"))
    counts = count_contexts(docs).groupBy("ordinary", "toxic", "total").count().collect()
    assert {tuple(r) for r in counts} == {(1, 0, 1, 200_000), (0, 1, 1, 200_000), (100, 100, 200, 2)}  # the word in all texts, and the texts


def test_joined_words_score_like_common_ones(spark, monkeypatch):
    """Sentences made up for the test; some are there several times."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("concat_ws(' ', 'so', if(id % 4 = 0, 'fool', 'friend'), concat('a', id % 50), concat('b', id % 90), concat('c', id % 8))").alias("text"))
    docs = docs.unionByName(docs.where("doc_id < 40")).unionByName(spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string"))
    docs = docs.withColumns({"key": F.col("doc_id") + 1, "others": F.lit("mine"), "found": F.lit(None).cast("int")})
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))

    def scores():
        model = fit(docs, labels)
        rows = score_toxicity(docs, model).collect()
        assert all((r.key, r.others, r.found) == (r.doc_id + 1, "mine", None) for r in rows)
        return model.known.others is None, sorted((r.doc_id, r.score) for r in rows)

    all_common, expected = scores()
    monkeypatch.setattr(toxicity_module, "COMMON_WORDS", 40)
    some_common, found = scores()
    assert all_common and not some_common
    assert [k for k, _ in found] == [k for k, _ in expected]
    assert [s for _, s in found] == pytest.approx([s for _, s in expected], abs=1e-6)


def test_many_toxic_words_that_are_each_rare(spark):
    """Words made up for the test; each of 500 toxic ones is in 0.4 % of the toxic texts."""
    text = "concat_ws(' ', 'we saw', concat(kind, id % 500), 'and', concat(kind, (id * 7 + id div 500) % 500), 'there')"
    docs = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 'bad', 'good') kind").selectExpr("id as doc_id", f"{text} as text", "cast(kind = 'bad' as int) as toxic")
    seen = F.col("doc_id") < 3600
    scored = score_toxicity(docs.where(~seen), fit(docs.select("doc_id", "text"), docs.where(seen).select("doc_id", "toxic")))
    right = scored.agg(F.avg(((F.col("score") > 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_labelled_rows_are_counted_or_calibrate(spark, monkeypatch):
    """Sentences made up for the test."""
    docs = spark.range(400).selectExpr("id as doc_id", "if(id % 2 = 0, 'you fool', 'my friend') as text", "cast(id % 2 = 0 as int) as toxic")
    counted = []
    monkeypatch.setattr(toxicity_module, "count_contexts", lambda texts: counted.append(texts.where("toxic is not null").count()) or count_contexts(texts))
    fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), calibration_rows=30)
    assert counted == [370]


def test_word_ratios_by_the_formula(spark):
    """Sentences made up for the test; every ratio is computed again with plain Python counts."""
    toxic, ordinary, unlabelled = ["you fool fool", "a fool", "rude words", "rude fool"], ["a friend", "you friend", "kind words", "a b c", "a walk"], ["a new word", "rude"]
    rows = [(t, kind) for kind, texts in ((1, toxic), (0, ordinary), (None, unlabelled)) for t in texts]
    counts = count_contexts(spark.createDataFrame(rows, "text string, toxic int"))
    ratios, unseen = log_ratios(counts)
    found = sorted(r.ratio for r in ratios.collect())
    held = {kind: Counter(w for t, k in rows if k == kind for w in set(t.split())) for kind in (0, 1)}
    every = Counter(w for t, _ in rows for w in set(t.split()))
    chance, backoff = {}, {}
    for kind, words in held.items():
        once, twice = (sum(n == k for n in words.values()) for k in (1, 2))
        discount = (once + 1) / (once + 2 * twice + 2)
        backoff[kind] = (discount * len(words) + 1) / (words.total() + 1)
        chance[kind] = {w: max(words[w] - discount, 0) / (words.total() + 1) + backoff[kind] * (every[w] + 0.5) / (every.total() + 0.5 * len(every)) for w in every}
    expected = sorted(math.log(chance[1][w] / chance[0][w]) for w in every if held[0][w] or held[1][w])
    assert found == pytest.approx(expected) and unseen == pytest.approx(math.log(backoff[1] / backoff[0]))
