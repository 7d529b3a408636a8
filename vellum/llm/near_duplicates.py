"""Near-duplicate documents by min-max hashing, every link confirmed on full shingle sets.

A document's set holds its distinct runs of ``words`` consecutive words (A-Z as a-z,
words split at ASCII white space), or all its words as one run if it has fewer.  For
each of ``HASHES`` permutations both the smallest and the largest value are kept, which
gives twice as many signature values as permutations.  Some values make a band, and
documents that share a band are candidates.  How many depends on the similarity asked
for: at 0.85, 32 bands of 8 miss a pair with a probability of 0.004 %, and at 0.80,
36 bands of 7 miss one with 0.02 %.

Equal sets are one class, and only classes are compared.  In each bucket the class that
meets the most others is compared with the rest first, which joins most groups of copies.
Buckets where that leaves several groups are then compared in full: pair by pair up to
``PAIRED_ROWS`` classes, and beyond that in blocks that return only the links needed to
join what is alike.  No bucket's pairs are written out, and none is left uncompared.

Documents without words have the set size 0 and link with nothing.  Rows with a null key
link with nothing and have no component.  A key with several texts links as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.arrays import SPACED_WORDS, Words, mix, multipliers, sequence_hashes, text_chunks
from vellum.llm.components import connected_components, spanning_roots
from vellum.llm.staging import Staging

HASHES = 128
MISSED = 0.00025
PAIRED_ROWS = 12
BLOCK_ROWS = 512
BROADCAST_ROWS = 400_000


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and sorted sets of shingle hashes, a chunk of documents at a time."""
    for row, end, data, offsets in text_chunks(column):
        words = Words(data, offsets, SPACED_WORDS)
        runs = sequence_hashes(words.hashes, width)
        sets = []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= width:
                sets.append(np.unique(runs[a : b - width + 1]))
            else:
                sets.append(mix(sequence_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
        yield row, sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of the set under each permutation."""
    low, high = np.full(HASHES, 2**32 - 1, np.uint32), np.zeros(HASHES, np.uint32)
    values, factors = (shingles >> np.uint64(32)).astype(np.uint32), multipliers(HASHES)[:, None]
    for k in range(0, len(values), 2048):
        permuted = factors * values[k : k + 2048]
        np.minimum(low, permuted.min(1), out=low)
        np.maximum(high, permuted.max(1), out=high)
    return np.concatenate([low, high])


def band_rows(percent: int) -> int:
    """The most values a band can have if pairs at the threshold are to be missed with a chance of ``MISSED`` at most."""
    fits = [n for n in range(1, 9) if (1 - (percent / 100) ** n) ** (2 * HASHES // n) <= MISSED]
    return max(fits, default=1)


def _bands(signatures: np.ndarray, percent: int) -> np.ndarray:
    rows = band_rows(percent)
    parts = signatures[:, : signatures.shape[1] // rows * rows].reshape(len(signatures), -1, rows).astype(np.uint64)
    out = np.tile(np.arange(parts.shape[1], dtype=np.uint64), (len(parts), 1))
    for k in range(rows):
        out = mix(out + parts[:, :, k])
    return out


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size, a 128-bit digest of the set, and its bands, for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), words):
                bands = _bands(np.stack([signature(s) for s in sets]), percent).view(np.int64)
                digests = [[np.bitwise_xor.reduce(mix(s)), (s * s).sum(dtype=np.uint64) + s.sum(dtype=np.uint64)] for s in sets]
                digests = np.array(digests, np.uint64).view(np.int64)
                bounds = np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), pa.ListArray.from_arrays(pa.array(bounds), pa.array(bands.ravel()))],
                    names=["key", "size", "x", "y", "bands"],
                )

    return docs.mapInArrow(run, "key long, size long, x long, y long, bands array<long>")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                both = np.concatenate([left, right])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (the smallest key reachable by links) and ``kept``.

    One row for each row of ``docs``.  ``kept`` marks the rows to keep: those whose key is
    the component's, and those without a key.
    """
    stages = Staging(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = stages.save(signatures(texts, words, percent))
    classes = signed.where("size > 0 and key is not null").groupBy("x", "y").agg(F.min("key").alias("node"), F.first("bands").alias("bands"), F.first("size").alias("size"))
    rows = stages.save(classes.select("node", "size", F.explode("bands").alias("bucket")).distinct())
    crowded = rows.groupBy("bucket").agg(F.count("node").alias("n")).where("n > 1")
    members = rows.join(crowded, "bucket")
    # How many others a class meets; the original of many edited copies meets more than any copy.
    rank = members.groupBy("node").agg(F.sum("n").alias("rank"))
    members = stages.save(members.drop("n").join(rank, "node"))
    stages.drop(rows)
    nodes = members.select(F.col("node").alias("key")).distinct()
    if nodes.count() <= BROADCAST_ROWS:
        nodes = F.broadcast(nodes)
    sets = stages.save(_full_sets(texts.join(nodes, "key", "left_semi"), words))
    labels = _link(members, sets, percent, stages)
    stages.drop(members, sets)
    component = F.coalesce("component", "node", "key")
    own = classes.select("x", "y", "node")
    found = signed.drop("bands").join(own, ["x", "y"], "left").join(labels, "node", "left").withColumn("component_id", F.when(F.col("key").isNotNull(), component))
    return found.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))


def _link(members: DataFrame, sets: DataFrame, percent: int, stages: Staging) -> DataFrame:
    """The component of every node that has a confirmed link."""
    center = members.groupBy("bucket").agg(F.max_by(F.struct("node", "size"), F.struct("rank", -F.col("node"))).alias("center"))
    met = members.join(center.select("bucket", F.col("center.node").alias("other"), F.col("center.size").alias("other_size")), "bucket")
    stars = stages.save(_confirmed(_possible(met.where("node <> other"), percent), sets, percent))
    # Nodes linked to one center need no comparison with each other.
    ends = stars.select(F.col("a").alias("node"), F.col("b").alias("hub")).unionByName(stars.select(F.col("b").alias("node"), F.col("a").alias("hub")))
    centers = center.select(F.col("center.node").alias("hub")).distinct()
    hubs = ends.join(centers, "hub", "left_semi").groupBy("node").agg(F.min("hub").alias("hub"))
    known = members.join(hubs, "node", "left").withColumn("hub", F.coalesce("hub", "node"))
    still = known.groupBy("bucket").agg(F.count("node").alias("n"), F.min("hub").alias("low"), F.max("hub").alias("high")).where("low < high and n > 2")
    rest = stages.save(known.join(still.select("bucket", "n"), "bucket").select("bucket", "n", "node", "hub", "size"))
    few = rest.where(F.col("n") <= PAIRED_ROWS)
    others = few.select("bucket", F.col("node").alias("other"), F.col("hub").alias("other_hub"), F.col("size").alias("other_size"))
    paired = _confirmed(_possible(few.join(others, "bucket").where("node < other and hub <> other_hub"), percent), sets, percent)
    links = stages.save(stars.unionByName(paired).unionByName(_compared_in_blocks(rest.where(F.col("n") > PAIRED_ROWS), sets, percent)))
    labels = connected_components(links, stages)
    stages.drop(stars, rest, links)
    return labels


def _possible(met: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose set sizes allow the similarity."""
    fits = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent
    return met.where(fits).select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()


def _compared_in_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join up all alike nodes of each crowded bucket, at most one for each node and task.

    A bucket is cut into blocks, and a task counts what the sets of two blocks share.
    """

    def run(table: pa.Table) -> pa.Table:
        nodes, sizes = table.column("node").to_numpy(), table.column("size").to_numpy()
        packed = table.column("shingles").to_pylist()
        owner = np.repeat(np.arange(len(nodes)), [len(x) // 8 for x in packed])
        _, place, count = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True, return_counts=True)
        several = count > 1
        place, owner = (np.cumsum(several) - 1)[place[several[place]]], owner[several[place]]
        order = np.argsort(place, kind="stable")
        place, owner = place[order], owner[order]
        shared = np.zeros((len(nodes), len(nodes)), np.float32)
        for low in range(0, int(several.sum()), 4096):
            a, b = np.searchsorted(place, [low, low + 4096])
            held = np.zeros((len(nodes), 4096), np.float32)
            held[owner[a:b], place[a:b] - low] = 1
            shared += held @ held.T
        alike = 100.0 * shared >= percent * (sizes[:, None] + sizes - shared.astype(np.float64))
        root = spanning_roots(alike)
        linked = root != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})

    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    placed = rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    tasks = placed.select("bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "node", "size").join(sets, "node")
    return tasks.groupBy("bucket", "first", "second").applyInArrow(run, "a long, b long")


def near_duplicates_query(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), words=3, percent=85)
