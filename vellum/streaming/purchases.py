"""Streaming jobs over landed purchase files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vellum.functions.columns import parse_utc_timestamp
from vellum.operators.reports import revenue_by
from vellum.plans.sales_jobs import IncrementalPurchaseLoad
from vellum.sources.tables import PURCHASES_SCHEMA


def purchase_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Purchases landed as Parquet files under ``landing``, read as a stream."""
    reader = spark.readStream.schema(PURCHASES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---- data-quality counts per arrival day ---------------------------------------

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("arrival_day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("null_keys", T.LongType()),
        T.StructField("invalid_values", T.LongType()),
        T.StructField("unparsed_time", T.LongType()),
    ]
)


def quality_counts(stream: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, null keys, negative values, unparsed order times."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    null_keys = F.col("order_id").isNull() | F.col("product_id").isNull()
    invalid = F.coalesce((F.col("quantity") < 0) | (F.col("price") < 0), F.lit(False))
    return stream.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_keys).alias("null_keys"),
        F.count_if(invalid).alias("invalid_values"),
        F.count_if(parse_utc_timestamp("order_timestamp").isNull()).alias("unparsed_time"),
    )


def start_quality_monitor(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Maintain per-day quality counts at ``output``.

    The counts live in Spark's state store (checkpointed), so restarts
    neither lose nor double-count rows; each micro-batch overwrites the
    output with the current counts of the days it changed.
    """
    counts = quality_counts(purchase_stream(spark, landing, files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(output)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


def read_quality_monitor(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(QUALITY_SCHEMA).parquet(output).select(*QUALITY_SCHEMA.fieldNames())


# ---- curated table maintained from the stream ------------------------------------


def start_curation(
    spark: SparkSession, landing: str, state_dir: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Add every micro-batch to the :class:`vellum.plans.sales_jobs.IncrementalPurchaseLoad` in ``state_dir``.

    A replayed batch changes nothing.  The load's ``curated`` gives the table at any time.
    """
    load = IncrementalPurchaseLoad(spark, state_dir)
    stream = purchase_stream(spark, landing, files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: load.merge(batch))
    return _run(writer, available_now)


def hourly_revenue(curated: DataFrame) -> DataFrame:
    """Revenue and orders per country and hour of order time; rows without an order time are left out."""
    timed = curated.where(F.col("order_ts").isNotNull()).withColumn("hour", F.date_trunc("hour", "order_ts"))
    return revenue_by(timed, "country", "hour")
