"""How work is dealt to tasks; all rows are made up for the test."""

from pyspark.sql import functions as F

from vellum.config import for_fitting
from vellum.operators import classify
from vellum.sources import corpus


def test_tasks_follow_the_length_of_the_texts(spark, monkeypatch):
    docs = spark.range(100).select(F.col("id").alias("passage_id"), F.repeat(F.lit("word "), 100).alias("text"))
    monkeypatch.setattr(corpus, "TEXT_BYTES_PER_TASK", 1000)
    for key in ("passage_id", None):
        assert corpus.spread(docs, key).rdd.getNumPartitions() == 50
    monkeypatch.undo()
    assert corpus.spread(docs, "passage_id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_a_fit_has_one_partition_per_core_at_most(spark):
    rows = for_fitting(spark.range(0, 1000, 1, 50))
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and rows.count() == 1000


def test_reviews_are_cleaned_in_one_row(spark):
    texts = ["The cats and THE mice ran. Dogs, too!", "", None, "the and", "Œuvres 3 naïve boxes - boxes", "a" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "review_id long, text string")
    stops = spark.createDataFrame([("en", "the"), ("en", "and"), ("fr", "cats"), ("en", "boxen")], "lang string, word string")
    lexicon = spark.createDataFrame([("cat", "n"), ("mouse", "n"), ("dog", "n"), ("box", "n")], "lemma string, pos string")
    exceptions = spark.createDataFrame([("mice", "mouse", "n")], "form string, lemma string, pos string")
    rows = classify.clean_text(docs, ["mr."], stops, lexicon, exceptions)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and "Aggregate" not in plan
    found = sorted(map(tuple, rows.collect()))
    assert found == list(enumerate(["cat mouse ran dog too", "", None, "", "œuvres naïve box box", "a" * 300]))
    assert sorted(map(tuple, classify.clean_text(docs, ["mr."], stops, lexicon, exceptions, broadcast_rows=0).collect())) == found
