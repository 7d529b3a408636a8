"""Intermediate tables kept as Parquet in the cluster's shared checkpoint folder.

A written table cuts the lineage, so the loss of an executor never repeats the
work before it.  ``drop`` removes tables that this object wrote, and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.config import fresh_work_path


class Staging:
    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.made = spark, name, {}

    def save(self, df: DataFrame) -> DataFrame:
        path = fresh_work_path(self.spark, self.name)
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(out)] = (out, path)
        return out

    def drop(self, *frames: DataFrame) -> None:
        """Delete tables that nothing reads any more."""
        for df in frames:
            _, path = self.made.pop(id(df))
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
