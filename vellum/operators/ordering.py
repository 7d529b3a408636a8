"""Ordering operators that stay balanced when one group holds most rows.

A window partitioned by a group key sends each whole group to one task: with
a group that holds a third of the data, one task sorts a third of the data.
The operators here instead sort globally (range partitioning samples the full
sort key, so a hot group is spread over many tasks), number rows inside each
sorted partition, and add per-partition offsets taken from a summary whose
size is bounded by ``partitions + groups``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.config import checkpointed
from vellum.functions.columns import MONEY_TYPE, money_parts
from vellum.operators.enrich import broadcast_if_small

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _sorted_with_position(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Globally sorted copy of ``df`` with ``_pid``/``_local`` positions, checkpointed.

    The positions come from ``monotonically_increasing_id`` right after the
    sort; the reliable checkpoint (to ``spark.checkpoint.dir``) fixes them, so
    every later use sees the same partition layout even if executors are lost.
    """
    mono = F.monotonically_increasing_id()
    positioned = df.orderBy(*keys).withColumn("_mono", mono)
    ck = checkpointed(positioned)
    return ck.withColumns(
        {
            "_pid": F.shiftrightunsigned(F.col("_mono"), _LOCAL_BITS),
            "_local": F.col("_mono").bitwiseAND(F.lit(_LOCAL_MASK)),
        }
    ).drop("_mono")


def _group_offsets(pos: DataFrame, group: str, extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Per (partition, group) summary with the first global index of the group.

    Rows of one group are contiguous in the global order, so this table has at
    most ``partitions + groups`` rows, whatever the data size.
    """
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local")]
    for name, agg in (extra_aggs or {}).items():
        aggs.append(agg.alias(name))
    per = pos.groupBy("_pid", group).agg(*aggs)
    part_sizes = per.groupBy("_pid").agg(F.sum("_n").alias("_psize"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = part_sizes.withColumn("_poff", F.coalesce(F.sum("_psize").over(before), F.lit(0)))
    per = per.join(part_offsets.select("_pid", "_poff"), "_pid")
    per = per.withColumn("_first_global", F.col("_poff") + F.col("_first_local"))
    by_group = Window.partitionBy(group)
    return per.withColumn("_group_start", F.min("_first_global").over(by_group))


def rank_within_groups(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    rank_col: str = "rank",
    summary_broadcast_rows: int | None = 1_000_000,
) -> DataFrame:
    """``row_number()`` within ``group`` under ``order``, without hot-group tasks.

    Equivalent to ``row_number().over(Window.partitionBy(group).orderBy(*order))``
    but the work is spread by a global range sort.  Rows equal under the full
    order may take each other's numbers.
    """
    pos = _sorted_with_position(df, [F.col(group).asc_nulls_last(), *order])
    offsets = _group_offsets(pos, group).select(
        "_pid", F.col(group).alias("_g"), (F.col("_poff") - F.col("_group_start")).alias("_base")
    )
    offsets = broadcast_if_small(offsets, summary_broadcast_rows)
    cond = (pos["_pid"] == offsets["_pid"]) & pos[group].eqNullSafe(offsets["_g"])
    out = pos.join(offsets, cond, "inner")
    rank = (F.col("_base") + F.col("_local") + 1).cast("int")
    return out.withColumn(rank_col, rank).drop("_pid", "_local", "_g", "_base")


def running_sum_within_groups(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    value: str,
    rank_col: str = "rank",
    total_col: str = "running_total",
    summary_broadcast_rows: int | None = 1_000_000,
) -> DataFrame:
    """Row number and cumulative sum of ``value`` within ``group`` under ``order``.

    The sum is exact for decimal amounts, ignores nulls (null while
    every value so far is null) and is NaN from the first NaN on.  Inside a
    sorted partition the cumulative sums run per (partition, group), whose
    size is bounded by the partition; the carry from earlier partitions comes
    from the bounded summary table.
    """
    v = F.col(value)
    exact, other = money_parts(v)
    pos = _sorted_with_position(df, [F.col(group).asc_nulls_last(), *order]).withColumns(
        {
            "_dec": exact,
            "_other": F.coalesce(other, F.lit(0.0)),
            "_nonnull": v.isNotNull().cast("long"),
        }
    )
    extra = {
        "_sum": F.sum("_dec"),
        "_others": F.sum("_other"),
        "_nonnulls": F.sum("_nonnull"),
    }
    per = _group_offsets(pos, group, extra)
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(
        "_pid",
        F.col(group).alias("_g"),
        (F.col("_poff") - F.col("_group_start")).alias("_base"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0).cast(MONEY_TYPE)).alias("_carry_sum"),
        F.coalesce(F.sum("_others").over(earlier), F.lit(0.0)).alias("_carry_others"),
        F.coalesce(F.sum("_nonnulls").over(earlier), F.lit(0)).alias("_carry_nonnulls"),
    )
    per = broadcast_if_small(per, summary_broadcast_rows)
    cond = (pos["_pid"] == per["_pid"]) & pos[group].eqNullSafe(per["_g"])
    out = pos.join(per, cond, "inner").drop(per["_pid"])
    within = Window.partitionBy("_pid", group).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    cum_sum = F.coalesce(F.sum("_dec").over(within), F.lit(0).cast(MONEY_TYPE)) + F.col("_carry_sum")
    cum_other = F.sum("_other").over(within) + F.col("_carry_others")
    cum_nonnull = F.sum("_nonnull").over(within) + F.col("_carry_nonnulls")
    total = F.when(cum_nonnull > 0, cum_sum.cast("double") + cum_other)
    out = out.withColumns(
        {rank_col: (F.col("_base") + F.col("_local") + 1).cast("int"), total_col: total}
    )
    return out.drop("_pid", "_local", "_g", "_base", "_dec", "_other", "_nonnull", "_carry_sum", "_carry_others", "_carry_nonnulls")


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per group and a hot
    group costs no more than a small one.  Spark inserts that partial limit
    for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by
    default); for a few groups and a larger ``k``, use an ordered ``limit``
    per group instead, as :func:`vellum.operators.classify.seeded_sample` does.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_index(df: DataFrame, order: Sequence[Column], index_col: str = "index") -> DataFrame:
    """A dense 0-based position of every row in the global ``order``."""
    pos = _sorted_with_position(df, list(order))
    sizes = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_psize"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_psize").over(before), F.lit(0)).alias("_poff"))
    # one row per partition of the sorted data: bounded by the partition count
    out = pos.join(F.broadcast(offsets), "_pid")
    return out.withColumn(index_col, F.col("_poff") + F.col("_local")).drop("_pid", "_local", "_poff")


def top_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under a total ``order``.

    Planned as a take-ordered operator: every task keeps its own best ``n``
    and only those meet in the final merge.
    """
    return df.orderBy(*order).limit(n)
