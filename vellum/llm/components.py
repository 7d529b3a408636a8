"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.staging import Staging


def spanning_roots(alike: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row can reach."""
    root = np.arange(len(alike))
    while len(root):
        low = np.minimum(root, np.where(alike, root, len(root)).min(1))
        low = low[low]
        if (low == root).all():
            break
        root = low
    return root


def smallest_reachable(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For links between ``a`` and ``b``, positions below ``size``, the first position that each can reach."""
    root = np.arange(size)
    while True:
        one, two = root[a], root[b]
        low = root.copy()
        np.minimum.at(low, np.maximum(one, two), np.minimum(one, two))
        while (low[low] != low).any():
            low = low[low]
        if (low == root).all():
            return root
        root = low


def connected_components(edges: DataFrame, stages: Staging) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node with an edge.

    ``edges`` has two long columns, ``a`` and ``b``; loops are ignored.  Each step hangs
    the neighbours of a node under their smallest one (first the larger neighbours, then
    the smaller), until only stars are left.  That takes about as many steps as the
    logarithm of the longest path, and no node's neighbours ever meet in one row.  The
    smallest neighbours are written before they are joined, so that Spark joins two shuffled
    tables and can split the many neighbours of a busy node among tasks.
    """
    now = stages.save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = _mark(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stages.save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        large = stages.save(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        stages.drop(low)
        low = stages.save(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        then = stages.save(small.select("e.a", "e.b").where("a <> b").distinct())
        stages.drop(now, large, low)
        before, mark, now = mark, _mark(then), then
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
