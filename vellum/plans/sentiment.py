"""Sentiment jobs over the reviews table: prepare, train, select, score, report.

Models are saved under the cluster's shared checkpoint folder, one folder per
input location, so scoring jobs reuse the model a training job saved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.config import checkpointed, fresh_work_path, path_exists, work_path
from vellum.operators import classify, encoding
from vellum.operators.cleaning import clean_products
from vellum.operators.enrich import broadcast_if_small
from vellum.operators.text import abbreviation_list
from vellum.sources.corpus import resource, reviews
from vellum.sources.tables import read_products


def _key(base: str) -> str:
    return hashlib.md5(base.rstrip("/").encode()).hexdigest()[:12]


def model_path(spark: SparkSession, base: str, name: str = "sentiment") -> str:
    return work_path(spark, "models", f"{name}-{_key(base)}")


def labelled_review_splits_query(spark: SparkSession, base: str) -> DataFrame:
    return classify.labelled_splits(reviews(spark, base))


def seeded_sample_query(spark: SparkSession, base: str) -> DataFrame:
    return classify.seeded_sample(labelled_review_splits_query(spark, base))


def label_balance_query(spark: SparkSession, base: str) -> DataFrame:
    splits = labelled_review_splits_query(spark, base)
    return splits.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def _with_clean(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Reviews with their ``clean_text``."""
    return classify.with_clean_text(
        rows,
        abbreviation_list(resource(spark, base, "abbreviations")),
        resource(spark, base, "stop_words"),
        resource(spark, base, "lexicon"),
        resource(spark, base, "lemma_exceptions"),
    )


def cleaned_reviews(spark: SparkSession, base: str, docs: DataFrame | None = None) -> DataFrame:
    """``(review_id, clean_text)`` for ``docs`` (all reviews by default)."""
    docs = reviews(spark, base, by_id=True) if docs is None else docs
    return _with_clean(spark, base, docs).select("review_id", "clean_text")


def clean_review_text_query(spark: SparkSession, base: str) -> DataFrame:
    return cleaned_reviews(spark, base)


def subword_encode_query(spark: SparkSession, base: str) -> DataFrame:
    docs = reviews(spark, base, by_id=True).select("review_id", "label", "text")
    cleaned = _with_clean(spark, base, docs)
    enc = encoding.subword_encode(cleaned, resource(spark, base, "subword_vocab"))
    return enc.select("review_id", "label", "input_ids", "attention_mask")


def pad_batches_query(spark: SparkSession, base: str) -> DataFrame:
    enc = subword_encode_query(spark, base)
    return encoding.pad_batches(enc).select("review_id", "batch_id", "label", "input_ids", "attention_mask")


def build_subword_vocab_query(spark: SparkSession, base: str, size: int = 8000) -> DataFrame:
    return encoding.build_vocab(cleaned_reviews(spark, base), size=size)


def review_length_profile_query(spark: SparkSession, base: str) -> DataFrame:
    docs = reviews(spark, base, by_id=True).select("review_id", "split", "text", "label")
    cleaned = _with_clean(spark, base, docs)
    enc = encoding.subword_encode(cleaned, resource(spark, base, "subword_vocab"))
    words = F.when(F.col("clean_text") == "", F.lit(0)).otherwise(F.size(F.split("clean_text", " ")))
    nn = F.col("clean_text").isNotNull()
    return enc.groupBy("split").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.min(F.when(nn, words)).cast("int").alias("min_words"),
        F.max(F.when(nn, words)).cast("int").alias("max_words"),
        F.avg(F.when(nn, words)).alias("mean_words"),
        F.max(F.when(nn, F.size("input_ids"))).cast("int").alias("max_ids"),
        F.count_if(nn & (F.size("input_ids") >= encoding.MAX_LENGTH)).alias("truncated"),
    )


# ---- training and selection ------------------------------------------------------


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Labelled splits with their cleaned text, checkpointed for repeated fits."""
    splits = classify.labelled_splits(reviews(spark, base, by_id=True))
    return checkpointed(_with_clean(spark, base, splits))


def train_model(spark: SparkSession, base: str, settings: classify.Settings = classify.Settings(), path: str | None = None):
    rows = training_rows(spark, base)
    model = classify.fit_classifier(rows.where(F.col("split") == "train"), settings)
    model.write().overwrite().save(path or model_path(spark, base))
    return model


def train_sentiment_model_query(spark: SparkSession, base: str) -> DataFrame:
    """Fit on the whole train split, save the model, return the loss per iteration."""
    model = train_model(spark, base)
    history = classify.loss_history(model)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double")


def select_model(
    spark: SparkSession,
    base: str,
    candidates: Sequence[classify.Settings] = classify.DEFAULT_CANDIDATES,
    path: str | None = None,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Train each candidate on train, score validation log loss, save the best.

    ``rows``, when given, are the :func:`training_rows`, which are not cleaned again then.
    """
    rows = training_rows(spark, base) if rows is None else rows
    train = rows.where(F.col("split") == "train")
    valid = rows.where(F.col("split") == "validation")
    losses = []
    models = classify.fit_candidates(train, candidates)
    for cand, model in zip(candidates, models):
        decoded = classify.decode(classify.score(model, valid.select("review_id", "label", "clean_text")))
        loss = classify.mean_log_loss(decoded).first()["val_log_loss"]
        losses.append((cand.name, float(loss) if loss is not None else float("inf")))
    best = classify.select_best(losses)
    models[best].write().overwrite().save(path or model_path(spark, base))
    return spark.createDataFrame(
        [(name, loss, i == best) for i, (name, loss) in enumerate(losses)],
        "candidate string, val_log_loss double, chosen boolean",
    )


def select_model_query(spark: SparkSession, base: str) -> DataFrame:
    return select_model(spark, base)


def saved_model(spark: SparkSession, base: str) -> PipelineModel:
    """The saved sentiment model for ``base``; trained and saved first if there is none.

    A model that is there but cannot be read raises its error and stays as it is.
    """
    path = model_path(spark, base)
    return PipelineModel.load(path) if path_exists(spark, path) else train_model(spark, base, path=path)


def score_reviews_query(spark: SparkSession, base: str) -> DataFrame:
    model = saved_model(spark, base)
    return classify.score(model, cleaned_reviews(spark, base)).select("review_id", "logits")


def decode_scores_query(spark: SparkSession, base: str) -> DataFrame:
    decoded = classify.decode(score_reviews_query(spark, base))
    return decoded.select("review_id", "logits", "probabilities", "predicted", "label_name")


def test_predictions(spark: SparkSession, base: str, model: PipelineModel | None = None) -> DataFrame:
    model = model or saved_model(spark, base)
    test = classify.labelled_splits(reviews(spark, base, by_id=True)).where(F.col("split") == "test")
    scored = classify.score(model, _with_clean(spark, base, test.select("review_id", "label", "text")).drop("text"))
    return classify.decode(scored)


def classification_metrics_query(spark: SparkSession, base: str) -> DataFrame:
    return classify.classification_metrics(test_predictions(spark, base))


def classification_report_query(spark: SparkSession, base: str) -> DataFrame:
    return classify.classification_report(test_predictions(spark, base))


def misclassified_reviews_query(spark: SparkSession, base: str) -> DataFrame:
    """Test reviews that the saved model gets wrong or cannot judge, the surest mistakes first."""
    wrong = test_predictions(spark, base).where(~F.col("predicted").eqNullSafe(F.col("label")))
    found = wrong.select("review_id", "label", "predicted", F.array_max("probabilities").alias("confidence"))
    texts = reviews(spark, base).select("review_id", "text")
    return found.join(texts, "review_id").select("review_id", "text", "label", "predicted", "confidence").orderBy(F.desc_nulls_last("confidence"), "review_id")


def predict_sentiment(model: PipelineModel, cleaned: DataFrame) -> DataFrame:
    """``(review_id, clean_text, label_name, prob_negative, prob_positive)``."""
    decoded = classify.decode(classify.score(model, cleaned.withColumn("_clean", F.col("clean_text"))))
    p = F.col("probabilities")
    return decoded.select(
        "review_id",
        F.col("_clean").alias("clean_text"),
        "label_name",
        p[0].alias("prob_negative"),
        p[1].alias("prob_positive"),
    )


def predict_sentiment_query(spark: SparkSession, base: str) -> DataFrame:
    return predict_sentiment(saved_model(spark, base), cleaned_reviews(spark, base))


def sentiment_by_category_query(spark: SparkSession, base: str) -> DataFrame:
    """Share of positive predictions and mean positive probability per product category."""
    preds = predict_sentiment_query(spark, base).where(F.col("label_name").isNotNull())
    docs = reviews(spark, base).select("review_id", "product_id")
    dim = clean_products(read_products(spark, base)).select("product_id", "category")
    joined = preds.join(docs, "review_id").join(broadcast_if_small(dim), "product_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg((F.col("label_name") == "positive").cast("double")).alias("positive_share"),
        F.avg("prob_positive").alias("mean_prob_positive"),
    )


def sentiment_training_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: splits, cleaning, encoding and padded batches written, training
    with selection on validation, chosen model saved, test report written.

    Returns the test-split metrics row.
    """
    out_dir = out_dir or fresh_work_path(spark, "sentiment-job")
    rows = training_rows(spark, base)
    enc = encoding.subword_encode(rows, resource(spark, base, "subword_vocab"))
    padded = encoding.pad_batches(enc.select("review_id", "split", "label", "input_ids", "attention_mask"), within="split")
    padded.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/padded_batches")
    select_model(spark, base, path=model_path(spark, base), rows=rows)
    model = PipelineModel.load(model_path(spark, base))
    test = rows.where(F.col("split") == "test").select("review_id", "label", "clean_text")
    preds = checkpointed(classify.decode(classify.score(model, test)))
    classify.classification_report(preds).write.mode("overwrite").parquet(f"{out_dir}/test_report")
    return classify.classification_metrics(preds)
