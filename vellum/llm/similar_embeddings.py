"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products between them.

Vectors belong to the cell whose centre is nearest.  Two vectors of different cells lie on
either side of the border between these, so they are at least as far apart as their distances
to it add up to.  Pairs for which that is more than ``margin`` are passed over.  Two unit
vectors at the least cosine are ``sqrt(2 - 2 * least)`` apart, and with that margin, the
default, no pair is missed.  A smaller one saves products, and misses pairs across borders.

Cells are packed into blocks of bounded size, and every two blocks are compared in a task of
their own, a tile at a time.  So a task's memory does not depend on the number of vectors, and
a vector is sent once for each block.  Vectors without structure have no pairs to pass over:
their products grow with the square of their number.

Cosines are computed in double precision.  Vectors that are null or zero, or hold null
or non-finite components, link with nothing, as do rows without an id.  Vectors of
different lengths are never alike.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.components import connected_components, smallest_reachable, spanning_roots
from vellum.llm.staging import Staging

SAMPLE_ROWS = 20_000
CELL_ROWS = 1_000
MOST_CELLS = 2_000
BLOCK_ROWS = 30_000
BLOCK_VALUES = 2_000_000
TILE_ROWS = 1_000


def spherical_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``vectors`` (unit rows), by k-means on the sphere."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _place(vectors: DataFrame, centres: Broadcast) -> DataFrame:
    """Unit ``vector`` of each row and the ``cell`` that it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, TILE_ROWS) for whole in batches for k in range(0, len(whole), TILE_ROWS)):
            sizes = np.array(batch.column("width"))
            for width in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == width))
                units, centre = _unit(_matrix(rows.column("vector"))), centres.value.get(int(width))
                # Without centres, no vector of this length was in the sample.
                cell = np.zeros(len(units), np.int32) if centre is None else (units @ centre.T).argmax(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), rows.column("copies"), rows.column("width"), pa.array(cell), pa.array([u.tobytes() for u in units], pa.binary())],
                    names=["node", "copies", "width", "cell", "vector"],
                )

    return vectors.select("node", "copies", "width", "vector").mapInArrow(run, "node long, copies long, width int, cell int, vector binary")


def pack_cells(sizes: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """``(width, cell, block, parts)`` for cells given as ``(width, cell, rows)``.

    Small cells share a block; a large one is cut into ``parts`` blocks from ``block`` on.
    """
    packed, last, block, room = [], None, -1, 0
    for width, cell, rows in sorted(sizes):
        most = max(1, min(BLOCK_ROWS, BLOCK_VALUES // width))
        if width != last:
            last, block, room = width, -1, 0
        parts = -(-rows // most)
        if rows > room:
            packed.append((width, cell, block + 1, parts))
            block, room = block + parts, most - rows if parts == 1 else 0
        else:
            packed.append((width, cell, block, 1))
            room -= rows
    return packed


def _alike(one: np.ndarray, two: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``one`` and of ``two`` that may have links, and the links between these.

    Single precision, with room for its error, finds the rows; double precision decides.
    """
    rough = one.astype(np.float32) @ two.astype(np.float32).T >= least - 1e-6 - one.shape[1] * 2.0**-22
    left, right = np.flatnonzero(rough.any(1)), np.flatnonzero(rough.any(0))
    return left, right, one[left] @ two[right].T >= least


def _compare(least: float, margin: float, centres: Broadcast):
    """Links within one block, or between two."""

    def across(rows: np.ndarray, one: np.ndarray, two: np.ndarray, towards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members of two cells that are close enough to the border between them."""
        length = np.linalg.norm(towards)
        if length < 1e-9:
            return one, two
        far, near = rows[one] @ towards / length, rows[two] @ -towards / length
        return one[far + near.min() <= margin], two[near + far.min() <= margin]

    def run(table: pa.Table) -> pa.Table:
        nodes, copies, block, cell = (table.column(c).to_numpy() for c in ("node", "copies", "block", "cell"))
        first, second, width = (table.column(c)[0].as_py() for c in ("first", "second", "width"))
        rows = np.concatenate([np.frombuffer(c.buffers()[2], np.float64).reshape(-1, width)[c.offset : c.offset + len(c)] for c in table.column("vector").chunks if len(c)])
        centre = centres.value.get(width)
        parts = {b: [(c, np.flatnonzero((block == b) & (cell == c))) for c in np.unique(cell[block == b])] for b in {first, second}}
        count, ends = np.zeros(len(nodes), np.int64), [np.zeros((2, 0), np.int64)]
        for i, (a, one) in enumerate(parts[first]):
            for b, two in parts[second][i if first == second else 0 :] if second in parts else []:
                same = one is two
                left, right = (one, two) if a == b else across(rows, one, two, centre[a] - centre[b])
                for p in range(0, len(left), TILE_ROWS):
                    for q in range(p if same else 0, len(right), TILE_ROWS):
                        u, v = left[p : p + TILE_ROWS], right[q : q + TILE_ROWS]
                        x, y, links = _alike(rows[u], rows[v], least)
                        u, v = u[x], v[y]
                        if same and p == q:
                            links &= u[:, None] < v
                        if links.any():
                            count[u] += (links @ copies[v].astype(np.float64)).astype(np.int64)
                            count[v] += (copies[u].astype(np.float64) @ links).astype(np.int64)
                            ends.append(_spanning_links(u, v, links))
        root = smallest_reachable(*np.concatenate(ends, axis=1), len(nodes))
        used = np.flatnonzero(count)
        return pa.table({"node": nodes[used], "n": count[used], "root": nodes[root[used]]})

    return run


def _spanning_links(u: np.ndarray, v: np.ndarray, links: np.ndarray) -> np.ndarray:
    """As few links as connect what ``links`` connects, or all if they are few."""
    if links.sum() <= 4 * (len(u) + len(v)):
        x, y = np.nonzero(links)
        return np.stack([u[x], v[y]])
    both = np.zeros((len(u) + len(v),) * 2, bool)
    both[: len(u), len(u) :] = links
    both[len(u) :, : len(u)] = links.T
    ends = np.concatenate([u, v])
    return np.stack([ends, ends[spanning_roots(both)]])


def similar_embeddings(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", least: float = 0.95, margin: float | None = None) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``."""
    spark = vectors.sparkSession
    stages = Staging(spark, "embeddings")
    own = F.col(embedding).cast("array<double>")
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(key).cast("long").alias("key"), own.alias("vector")).withColumn("vector", F.when(sound, F.col("vector")))
    classes = rows.where("key is not null and vector is not null").groupBy("vector").agg(F.min("key").alias("node"), F.count_distinct("key").alias("copies"))
    classes = stages.save(classes.withColumn("width", F.size("vector")))
    sizes = {r["width"]: r["count"] for r in classes.groupBy("width").count().orderBy(F.desc("count")).limit(16).collect()}
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("width", "vector").toArrow().combine_chunks()
    centres = {}
    for width, count in sizes.items():
        some = sample.filter(pa.array(sample.column("width").to_numpy() == width)).column("vector")
        if len(some):
            units = _unit(_matrix(some.combine_chunks()))
            centres[width] = spherical_centres(units, int(min(MOST_CELLS, max(1, count // CELL_ROWS), max(1, len(units) // 10))))
    shared = spark.sparkContext.broadcast(centres)
    placed = stages.save(_place(classes, shared))
    cells = [tuple(r) for r in placed.groupBy("width", "cell").count().collect()]
    packed = spark.createDataFrame(pack_cells(cells), "width int, cell int, own int, parts int")
    blocks = packed.groupBy("width").agg(F.max(F.col("own") + F.col("parts")).alias("blocks"))
    block = (F.col("own") + F.pmod(F.xxhash64("node"), F.col("parts"))).cast("int")
    placed_in = placed.join(F.broadcast(packed.join(blocks, "width")), ["width", "cell"]).withColumn("block", block)
    tasks = placed_in.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = tasks.select("node", "copies", "block", "vector", "width", "cell", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    near = (2 - 2 * least) ** 0.5 + 1e-6 if margin is None else margin
    found = stages.save(tasks.groupBy("width", "first", "second").applyInArrow(_compare(least, near, shared), "node long, n long, root long"))
    stages.drop(placed)
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), stages)
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    described = classes.join(links, "node", "left").join(components, "node", "left")
    described = described.select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    whole = rows.join(described, "vector", "left")
    alone = F.col("key").isNull()
    return whole.select(
        F.col("key").alias(key),
        F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(~alone, F.coalesce("component_id", "key")).alias("component_id"),
        (alone | (F.col("key") == F.coalesce("component_id", "key"))).alias("kept"),
    )


def similar_embeddings_query(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more."""
    return similar_embeddings(spark.read.parquet(f"{base}/embeddings.parquet"))
