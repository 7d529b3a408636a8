"""Streaming jobs over landed passages and reviews."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vellum.operators import classify, text
from vellum.plans.sentiment import predict_sentiment

PASSAGES_SCHEMA = T.StructType(
    [
        T.StructField("passage_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def _stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def start_passage_annotation(
    spark: SparkSession,
    landing: str,
    abbreviations: list[str],
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Split arriving passages into sentence and token rows, each passage once.

    Passage ids seen before are dropped by a checkpointed deduplication
    state, so a passage landing twice, or replayed after a restart, yields
    its rows once.  Each micro-batch writes its own folder (overwritten on
    replay) under ``output/sentences`` and ``output/tokens``.
    """
    stream = _stream(spark, landing, PASSAGES_SCHEMA, files_per_trigger).dropDuplicates(["passage_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select("passage_id", "text").persist()
        try:
            text.sentence_table(docs, abbreviations).write.mode("overwrite").parquet(_batch_dir(f"{output}/sentences", batch_id))
            text.word_token_table(docs, abbreviations).write.mode("overwrite").parquet(_batch_dir(f"{output}/tokens", batch_id))
        finally:
            docs.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_annotations(spark: SparkSession, output: str, table: str) -> DataFrame:
    """The ``sentences`` or ``tokens`` table written by the passage stream."""
    df = spark.read.parquet(f"{output}/{table}")
    return df.drop("batch_id")


def start_review_scoring(
    spark: SparkSession,
    landing: str,
    model: PipelineModel,
    resources: dict,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Score arriving reviews with a fixed saved model, each review once.

    ``resources`` holds ``abbreviations`` (a list), ``stop_words``,
    ``lexicon`` and ``lemma_exceptions`` (DataFrames) for cleaning.
    """
    stream = _stream(spark, landing, REVIEWS_SCHEMA, files_per_trigger).dropDuplicates(["review_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = classify.clean_text(
            batch.select("review_id", "text"),
            resources["abbreviations"],
            resources["stop_words"],
            resources["lexicon"],
            resources["lemma_exceptions"],
        )
        predict_sentiment(model, cleaned).write.mode("overwrite").parquet(_batch_dir(output, batch_id))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("batch_id")
