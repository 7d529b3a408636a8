"""Session-level helpers shared by the jobs.

Jobs need two things from the session: UTC as the session time zone (all
timestamps in the data are UTC instants) and a shared folder for durable
intermediate state.  The shared folder is the one the cluster names in
``spark.checkpoint.dir``; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Raises if the session names none: durable state must live on shared
    storage, so there is deliberately no local default.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) before running jobs that keep durable state"
        )
    return found.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for job-owned state."""
    return "/".join([checkpoint_dir(spark), "vellum", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def for_fitting(df):
    """``df`` in at most one partition per core, merged without a shuffle.

    Every pass of a model fit sends a sum as large as the model from each partition,
    so what a fit moves follows the number of partitions, not the number of rows.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def checkpointed(df):
    """``df`` written once as Parquet under the shared checkpoint folder, read back.

    The plan runs once (a reliable ``checkpoint()`` computes its input a
    second time to write its files), the copy is columnar so later reads
    prune columns and push filters, and the returned DataFrame's lineage
    starts at the written files, so it survives the loss of any executor.
    Every row value, including positions computed before the write, is kept.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
