"""Whole sales jobs that write tables: the ETL run, the curated sink, exports
and the repeatable incremental load."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.config import checkpointed, fresh_work_path, use_utc
from vellum.operators import cleaning, profiling, quality, reports
from vellum.operators.enrich import CURATED_COLUMNS, enrich_purchases
from vellum.sources.sinks import read_jdbc, read_partitioned, write_jdbc, write_partitioned
from vellum.sources.tables import read_products, read_purchases

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("order_timestamp", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("price_bucket", T.StringType()),
    ]
)


def write_curated(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``, stored by country then category.

    Returns the table as read back; a null or empty country or category
    reads back as null.
    """
    write_partitioned(df.select(*CURATED_COLUMNS), path, ("country", "category"), mode="overwrite")
    return read_partitioned(df.sparkSession, path, CURATED_SCHEMA)


@dataclass
class SalesEtlResult:
    curated: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def run_sales_etl(spark: SparkSession, base: str, target: str) -> SalesEtlResult:
    """Raw purchases and products to a curated table at ``target`` plus reports.

    The enriched rows are checkpointed once (to the cluster's checkpoint
    folder) and every report and the write read that durable copy, so the
    cleaning and the join run once and a lost executor never forces a
    recomputation from the raw files.  Each report is written as a table of its
    own under ``target``-reports.
    """
    use_utc(spark)
    purchases, products = read_purchases(spark, base), read_products(spark, base)
    enriched = checkpointed(enrich_purchases(cleaning.clean_purchases(purchases), cleaning.clean_products(products)))
    clean = enriched.select("order_id").distinct()  # one cleaned row an order, however many catalogue rows it met
    curated = write_curated(enriched, target)
    out = {
        "revenue_by_country": reports.revenue_by_country(enriched),
        "revenue_by_category": reports.revenue_by_category(enriched),
        "rank_in_country": reports.rank_in_country(enriched),
        "row_counts": profiling.row_counts(
            {"purchases": purchases, "products": products, "clean_purchases": clean, "enriched": enriched}
        ),
        "summary_stats": profiling.summary_stats(enriched),
        "approx_cardinality": profiling.approx_cardinality(enriched),
        "null_profile": profiling.null_profile(enriched),
        "quality_report": quality.quality_report(enriched, products),
        "invalid_rows": quality.invalid_rows(enriched),
        "orphan_rows": quality.orphan_rows(enriched, products),
    }
    for name, report in out.items():
        path = f"{target.rstrip('/')}-reports/{name}"
        report.write.mode("overwrite").parquet(path)
        out[name] = spark.read.schema(report.schema).parquet(path)
    return SalesEtlResult(curated=curated, reports=out)


def sales_etl_query(spark: SparkSession, base: str) -> DataFrame:
    """The whole ETL into a fresh folder under the checkpoint dir; the table read back."""
    return run_sales_etl(spark, base, fresh_work_path(spark, "curated")).curated


STORED_REPORTS = ("revenue_by_country", "revenue_by_category", "rank_in_country", "summary_stats", "approx_cardinality", "null_profile", "quality_report")


def sales_etl_reports_query(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole ETL and count the rows of each report that it stored beside the table."""
    stored = run_sales_etl(spark, base, fresh_work_path(spark, "curated")).reports
    return profiling.row_counts({name: stored[name] for name in STORED_REPORTS}).withColumnRenamed("dataset", "report")


def partitioned_sink_query(spark: SparkSession, base: str) -> DataFrame:
    """Write the curated rows to a new folder under the checkpoint dir; the table read back."""
    from vellum.plans.sales import curated

    return write_curated(curated(spark, base), fresh_work_path(spark, "curated-sink"))


# ---- JDBC ------------------------------------------------------------------


_DOUBLE_COLUMNS = [f.name for f in CURATED_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]


def export_curated_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    num_partitions: int | None = None,
    doubles_as_text: bool = False,
) -> None:
    """Append the curated rows to ``table``; existing rows stay, reruns append again.

    Nulls are written as database nulls.  Some databases (Derby, DB2) cannot
    store NaN in a floating-point column; ``doubles_as_text=True`` stores the
    double columns as their exact shortest decimal text instead, which
    :func:`read_curated_jdbc` turns back into the same doubles, NaN included.
    """
    out = df.select(*CURATED_COLUMNS)
    if doubles_as_text:
        out = out.withColumns({c: F.col(c).cast("string") for c in _DOUBLE_COLUMNS})
    write_jdbc(out, url, table, options, mode="append", num_partitions=num_partitions)


def read_curated_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    doubles_as_text: bool = False,
) -> DataFrame:
    """Read an exported curated table back under the curated column types."""
    df = read_jdbc(spark, url, table, options=options)
    df = df.toDF(*[c.lower() for c in df.columns])
    casts = {}
    for f in CURATED_SCHEMA.fields:
        if doubles_as_text and f.name in _DOUBLE_COLUMNS:
            casts[f.name] = F.col(f.name).cast("string").try_cast("double")
        else:
            casts[f.name] = F.col(f.name).cast(f.dataType)
    return df.withColumns(casts).select(*CURATED_COLUMNS)


def curated_export_jdbc(
    spark: SparkSession,
    base: str,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    doubles_as_text: bool = False,
) -> DataFrame:
    """Append this run's curated rows to ``table``; returns the rows appended by it.

    The rows are checkpointed first so the returned rows are exactly the rows
    written, without recomputing the job.
    """
    from vellum.plans.sales import curated

    rows = checkpointed(curated(spark, base))
    export_curated_jdbc(rows, url, table, options, doubles_as_text=doubles_as_text)
    return rows


def scan_jdbc_by_range(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    options: dict[str, str] | None = None,
    quote: str = '"',
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel slices over numeric ``column``.

    The bounds come from one ``min``/``max`` query pushed to the database, so
    slices are even for evenly spread keys and every row is read exactly once.
    ``quote`` is the database's identifier quote (``"`` for standard SQL).
    """
    q = f"{quote}{column}{quote}"
    bounds_sql = f"(SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {table}) b"
    row = read_jdbc(spark, url, bounds_sql, options=options).first().asDict()
    lo, hi = (row.get("LO"), row.get("HI")) if "LO" in row else (row.get("lo"), row.get("hi"))
    if lo is None:
        return read_jdbc(spark, url, table, options=options)
    return read_jdbc(spark, url, table, column, int(lo), int(hi) + 1, num_partitions, options)


# ---- incremental load ------------------------------------------------------

def _if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist; every other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


VERSIONS_SCHEMA = T.StructType([f for f in CURATED_SCHEMA.fields if f.name in cleaning.CLEAN_PURCHASE_COLUMNS])


class IncrementalPurchaseLoad:
    """Repeatable batch job that keeps one current row per order as purchases land.

    Layout under ``state_dir``:

    * ``versions/`` holds the cleaned rows of every run;
    * ``marks/`` holds the largest ``ingested_at`` of each completed run.

    Runs only ever add files, so a run that stops midway cannot damage what is
    stored.  The current version of an order is chosen when the table is read,
    under :data:`vellum.operators.cleaning.SURVIVOR`.  That is a total order
    on row values, so rows added twice change nothing, and late rows are never
    dropped.  A run's mark is written last; without it the next run adds the same
    rows again.  :meth:`compact_to` starts a new folder with the current rows alone.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    @property
    def versions_path(self) -> str:
        return f"{self.state_dir}/versions"

    @property
    def marks_path(self) -> str:
        return f"{self.state_dir}/marks"

    def mark(self) -> int | None:
        """Arrival time, in microseconds, up to which completed runs have read."""
        marks = _if_present(lambda: self.spark.read.schema("ingested_at_us long").parquet(self.marks_path))
        return None if marks is None else marks.agg(F.max("ingested_at_us")).first()[0]

    def _add_mark(self, micros: int) -> None:
        self.spark.range(1).select(F.lit(micros).cast("long").alias("ingested_at_us")).write.mode("append").parquet(self.marks_path)

    def merge(self, landed: DataFrame) -> None:
        """Add ``landed`` raw purchase rows to the stored versions."""
        cleaning.standardize_purchases(landed).write.mode("append").parquet(self.versions_path)

    def run(self, purchases: DataFrame, until=None) -> None:
        """Process rows landed since the mark (and, if given, before ``until``)."""
        landed = purchases
        mark = self.mark()
        if mark is not None:
            landed = landed.filter(F.col("ingested_at") >= F.timestamp_micros(F.lit(mark)))
        if until is not None:
            landed = landed.filter(F.col("ingested_at") < F.lit(until))
        # the arrival filter reaches the scan, so reading the window twice is cheap
        top = landed.agg(F.max(F.unix_micros("ingested_at")).alias("m")).first()["m"]
        if top is None:
            return
        self.merge(landed)
        self._add_mark(top)

    def current(self) -> DataFrame:
        """The current version of every order, cleaned."""
        versions = _if_present(lambda: self.spark.read.schema(VERSIONS_SCHEMA).parquet(self.versions_path))
        if versions is None:
            versions = self.spark.createDataFrame([], VERSIONS_SCHEMA)
        return cleaning.keep_one_per_key(versions.select(*cleaning.CLEAN_PURCHASE_COLUMNS), "order_id", cleaning.SURVIVOR)

    def curated(self, products: DataFrame) -> DataFrame:
        """The curated table: the current version of every order with its product."""
        return enrich_purchases(self.current(), cleaning.clean_products(products))

    def compact_to(self, state_dir: str) -> IncrementalPurchaseLoad:
        """A load in a new folder that holds the current rows and the mark; this one stays as it is."""
        other = IncrementalPurchaseLoad(self.spark, state_dir)
        self.current().write.parquet(other.versions_path)
        mark = self.mark()
        if mark is not None:
            other._add_mark(mark)
        return other
