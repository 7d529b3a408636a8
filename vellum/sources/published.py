"""Tables published in whole versions, so that readers never meet a half-written one.

A version's rows are written to a folder of their own, which nothing reads yet.  Only then
is a line with the folder's name added to the table's log, as one small file that appears
at once.  Readers take the last version in the log: the old one or the new one, never a mix.
A run that stops before that line leaves an unused folder behind and changes nothing.

One writer at a time; any number of readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vellum.config import path_exists


class PublishedTable:
    """The versions under ``path``.  ``facts`` names, as DDL, what the log tells of each version."""

    def __init__(self, spark: SparkSession, path: str, facts: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log_schema = f"version int, folder string, {facts}"

    def log(self) -> DataFrame:
        """One row for each version."""
        path = f"{self.path}/log"
        if path_exists(self.spark, path):
            return self.spark.read.schema(self.log_schema).parquet(path)
        return self.spark.createDataFrame([], self.log_schema)

    def latest(self) -> Row | None:
        """The log's row of the version that readers see."""
        return self.log().orderBy(F.desc("version")).first()

    def read(self, version: Row | None = None) -> DataFrame | None:
        """The rows of ``version``, or else of the latest one; None if nothing is published."""
        version = version or self.latest()
        return None if version is None else self.spark.read.parquet(f"{self.path}/{version['folder']}")

    def write_aside(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder that no reader sees, and return its name."""
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.option("compression", "zstd").parquet(f"{self.path}/{folder}")
        return folder

    def publish(self, folder: str, **facts) -> None:
        """Make the rows in ``folder`` the next version."""
        last = self.latest()
        line = {"version": last["version"] + 1 if last else 1, "folder": folder} | facts
        self.spark.createDataFrame([line], self.log_schema).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
