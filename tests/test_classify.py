"""Metrics, decoding, padding and training on small hand-written inputs."""

import math
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from vellum.operators import classify, encoding


def test_metrics_example(spark):
    pairs = [(0, 0)] * 2 + [(0, 1)] + [(1, 1)] * 3 + [(1, 0)] * 2
    pred = spark.createDataFrame(pairs, "label int, predicted int")
    m = classify.classification_metrics(pred).first()
    assert m.rows == 8
    assert m.accuracy == pytest.approx(0.625)
    assert m.f1 == pytest.approx(0.630952, abs=1e-6)
    report = {r.name: r for r in classify.classification_report(pred).collect()}
    assert report["negative"].precision == pytest.approx(0.5)
    assert report["negative"].recall == pytest.approx(2 / 3)
    assert report["negative"].f1 == pytest.approx(4 / 7)
    assert report["negative"].support == 3
    assert report["positive"].precision == pytest.approx(0.75)
    assert report["positive"].recall == pytest.approx(0.6)
    assert report["positive"].f1 == pytest.approx(2 / 3)
    assert report["positive"].support == 5
    assert report["accuracy"].precision is None and report["accuracy"].f1 == pytest.approx(0.625)
    assert report["weighted avg"].f1 == pytest.approx(0.630952, abs=1e-6)
    assert report["macro avg"].recall == pytest.approx((2 / 3 + 0.6) / 2)


def test_null_prediction_counts_as_wrong(spark):
    pred = spark.createDataFrame([(1, None), (1, 1)], "label int, predicted int")
    m = classify.classification_metrics(pred).first()
    assert m.accuracy == pytest.approx(0.5)


def test_decode(spark):
    scores = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1000.0, 1001.0]), (3, None)], "review_id long, logits array<double>")
    got = {r.review_id: r for r in classify.decode(scores).collect()}
    assert got[1].probabilities == [0.5, 0.5] and got[1].predicted == 0 and got[1].label_name == "negative"
    assert got[2].probabilities == pytest.approx([0.268941, 0.731059], abs=1e-6) and got[2].predicted == 1
    assert math.isclose(sum(got[2].probabilities), 1.0)
    assert got[3].probabilities is None and got[3].predicted is None and got[3].label_name is None


def test_padding(spark):
    rows = [(1, [2, 7, 3], [1, 1, 1]), (2, [2, 7, 8, 9, 3], [1, 1, 1, 1, 1])]
    enc = spark.createDataFrame(rows, "review_id long, input_ids array<int>, attention_mask array<int>")
    got = {r.review_id: r for r in encoding.pad_batches(enc, batch_size=8).collect()}
    assert got[1].input_ids == [2, 7, 3, 0, 0] and got[1].attention_mask == [1, 1, 1, 0, 0]
    assert got[2].input_ids == [2, 7, 8, 9, 3]
    assert got[1].batch_id == got[2].batch_id


def test_batches_have_at_most_one_partial(spark):
    rows = [(i, [101] + [5] * (i % 7) + [102]) for i in range(1, 60)]
    enc = spark.createDataFrame(rows, "review_id long, input_ids array<int>").withColumn(
        "attention_mask", F.array_repeat(F.lit(1), F.size("input_ids"))
    ).repartition(5)
    padded = encoding.pad_batches(enc, batch_size=8)
    sizes = [r["count"] for r in padded.groupBy("batch_id").count().collect()]
    assert sum(sizes) == 59 and max(sizes) == 8 and sum(1 for s in sizes if s < 8) == 1
    for r in padded.collect():
        assert sum(r.attention_mask) == (r.review_id % 7) + 2


def test_word_pieces():
    vocab = {"[UNK]": 100, "[CLS]": 101, "[SEP]": 102, "un": 1, "##aff": 2, "##able": 3, "a": 4, ",": 5}
    assert encoding.encode_text("Unaffable, a xyz", vocab) == [101, 1, 2, 3, 5, 4, 100, 102]
    assert encoding.encode_text("Ünaffable", vocab) == [101, 1, 2, 3, 102]
    long_text = " ".join(["a"] * 1000)
    ids = encoding.encode_text(long_text, vocab)
    assert len(ids) == 512 and ids[0] == 101 and ids[-1] == 102


# Made-up reviews whose two classes use separate sentiment words.
POSITIVE = ["loved", "fantastic", "great", "wonderful", "brilliant", "excellent", "amazing", "superb"]
NEGATIVE = ["worst", "boring", "slow", "awful", "terrible", "dull", "poor", "waste"]


def training_rows(spark):
    rows = []
    for i in range(24):
        p = " ".join([POSITIVE[i % 8], "movie", POSITIVE[(i + 3) % 8], "film"])
        n = " ".join([NEGATIVE[i % 8], "movie", NEGATIVE[(i + 3) % 8], "film"])
        rows += [(2 * i, p, 1), (2 * i + 1, n, 0)]
    return spark.createDataFrame(rows, "review_id long, clean_text string, label int")


def test_training_separates_and_reloads(spark):
    train = training_rows(spark)
    settings = classify.Settings(num_features=1 << 12, reg_param=0.01, max_iter=30)
    model = classify.fit_classifier(train, settings)
    history = classify.loss_history(model)
    assert len(history) <= 101 and history[-1] < history[0]
    new = spark.createDataFrame(
        [(1, "brilliant superb acting wonderful"), (2, "dull terrible plot poor waste"), (3, "film excellent awful middle")],
        "review_id long, clean_text string",
    )
    decoded = {r.review_id: r for r in classify.decode(classify.score(model, new)).collect()}
    assert decoded[1].label_name == "positive"
    assert decoded[2].label_name == "negative"
    assert sum(decoded[3].probabilities) == pytest.approx(1.0)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = {r.review_id: r.logits for r in classify.score(model, new).collect()}
    b = {r.review_id: r.logits for r in classify.score(again, new).collect()}
    assert a == b


def test_null_text_gets_null_scores(spark):
    model = classify.fit_classifier(training_rows(spark), classify.Settings(num_features=1 << 10, max_iter=5))
    docs = spark.createDataFrame([(1, None), (2, "")], "review_id long, clean_text string")
    got = {r.review_id: r.logits for r in classify.score(model, docs).collect()}
    assert got[1] is None and len(got[2]) == 2


def test_splits_are_disjoint_and_seeded(spark, sf001):
    from vellum.plans import sentiment

    splits = sentiment.labelled_review_splits_query(spark, sf001)
    assert splits.groupBy("review_id").count().where("count > 1").count() == 0
    assert {r.split for r in splits.select("split").distinct().collect()} <= {"train", "validation", "test"}
    a = sorted(r.review_id for r in classify.seeded_sample(splits, {"train": 50, "test": 20}).collect())
    b = sorted(r.review_id for r in classify.seeded_sample(splits.repartition(3), {"train": 50, "test": 20}).collect())
    assert a == b and len(a) == 70


def test_padding_works_out_its_input_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("array<int>")
    def ids(n):
        calls.add(1)
        return [101] * (n % 7 + 2)

    enc = spark.range(200).repartition(4).select(F.col("id").alias("review_id"), ids("id").alias("input_ids")).withColumn("attention_mask", F.transform("input_ids", lambda _: F.lit(1)))
    assert len(encoding.pad_batches(enc).collect()) == 200
    assert calls.value == 200
