"""Token ids of a corpus as compact block files, and reading them back.

Ids are written with a canonical Huffman code whose lengths come from the counts
of the whole corpus and never exceed ``MAX_BITS``.  A file row is one independent
block of whole documents: their ids in the order of the corpus, the bits, and the
bit offset of every ``STEP``-th id.  Those checkpoints let a reader decode all
stretches of a block side by side, one table lookup for each id.

Blocks are numbered by ``part`` (folders in ascending order) and ``block``; read in
that order, they hold the documents in ascending order of the key.  A null key
comes first, a null text is an empty one, and repeated rows are each written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vellum.config import fresh_work_path
from vellum.llm.arrays import text_chunks
from vellum.llm.pieces import PieceIds
from vellum.llm.staging import Staging

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
MAX_BITS = 20
STEP = 128


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Bits for each id so that their weighted sum is least while none exceeds ``most``.

    Package-merge: every level pairs up the cheapest items of the level below.
    """
    lengths = np.zeros(len(counts), np.uint8)
    order = np.flatnonzero(counts)
    order = order[np.argsort(counts[order], kind="stable")]
    n = len(order)
    if n <= 1:
        lengths[order] = 1
        return lengths
    if n > 1 << most:
        raise ValueError(f"{n} ids need codes of more than {most} bits")
    weights = counts[order].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(most):
        items = np.concatenate([weights, packages])
        at = np.argsort(items, kind="stable")
        levels.append(at < n)
        items = items[at]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * n - 2
    for single in reversed(levels):
        chosen = int(single[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class HuffmanCode:
    """A canonical code: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        spans = np.uint64(1) << (MAX_BITS - lengths[used].astype(np.uint64))
        ends = np.cumsum(spans, dtype=np.uint64)
        self.lengths = lengths.astype(np.uint64)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = (ends - spans) >> (MAX_BITS - self.lengths[used])
        self.table = np.zeros(1 << MAX_BITS, np.uint32)
        entries = np.repeat((used << 5 | lengths[used]).astype(np.uint32), spans.astype(np.int64))
        self.table[: len(entries)] = entries

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offset of every ``STEP``-th."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        lengths, codes = self.lengths[ids], self.codes[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        words = np.zeros(int(ends[-1] >> np.uint64(6)) + 2, np.uint64)
        word = (starts >> np.uint64(6)).astype(np.int64)
        free = 64 - (starts & np.uint64(63)).astype(np.int64) - lengths.astype(np.int64)
        fits = free >= 0
        here = np.where(fits, codes << np.maximum(free, 0).astype(np.uint64), codes >> np.maximum(-free, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(here, first)
        over = ~fits
        words[word[over] + 1] |= codes[over] << (64 + free[over]).astype(np.uint64)
        return words.byteswap().tobytes()[: int(ends[-1] + np.uint64(7)) // 8], starts[::STEP].astype(np.int64)

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block, all its stretches at once."""
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        windows = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, last = checkpoints.copy(), len(windows) - 1
        out = np.zeros((STEP, len(at)), np.int32)
        for k in range(STEP):
            found = self.table[windows[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32) >> np.uint32(32 - MAX_BITS)]
            out[k] = found >> 5
            at += found & 31
        return out.T.reshape(-1)[:n]


@lru_cache(maxsize=1)
def _pieces(definition: str) -> PieceIds:
    model = Tokenizer.from_str(definition).model
    # Byte-level models spell each byte as a visible character: itself where it is one, else from 256 on.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    spelling = {b: 256 + k for k, b in enumerate(hidden)}
    return PieceIds(lambda pieces: [[t.id for t in model.tokenize(p.encode().decode("latin-1").translate(spelling))] for p in pieces])


@lru_cache(maxsize=1)
def _code(lengths: bytes) -> HuffmanCode:
    return HuffmanCode(np.frombuffer(lengths, np.uint8))


def token_blocks(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of whole documents in ascending order of ``key``: their keys, lengths and ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, block = _pieces(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                ids, begins = pieces.of(data, offsets)
                ids = np.insert(ids, begins[1:], END_ID)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([block], pa.int32()),
                        pa.array([batch.column(0).slice(row, end - row).to_pylist()], pa.list_(pa.int64())),
                        pa.array([(np.diff(begins) + 1).tolist()], pa.list_(pa.int32())),
                        pa.array([ids.astype(np.uint16 if ids.max() < 1 << 16 else np.uint32).tobytes()], pa.binary()),
                    ],
                    names=["part", "block", "keys", "n_tokens", "ids"],
                )
                block += 1

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = ["key", F.xxhash64("text")]  # the second column splits a key that many rows share
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.mapInArrow(run, "part int, block int, keys array<long>, n_tokens array<int>, ids binary")


def _ids(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, np.uint16 if len(packed) == 2 * n else np.uint32)


def count_ids(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs; as many numbers as the vocabulary has ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for lengths, packed in zip(batch.column(0), batch.column(1), strict=True):
                found = np.bincount(_ids(packed.as_py(), int(lengths.values.to_numpy().sum())), minlength=len(total))
                found[: len(total)] += total
                total = found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["id", "n"])

    found = blocks.select("n_tokens", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def write_token_files(blocks: DataFrame, path: str) -> bytes:
    """Write staged ``blocks`` under ``path``; returns the code lengths, which readers need.

    They are kept beside the blocks, in ``path``/code.
    """
    spark = blocks.sparkSession
    lengths = code_lengths(count_ids(blocks)).tobytes()
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _code(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                n = sum(one.column("n_tokens")[0].as_py())
                bits, checkpoints = code.encode(_ids(one.column("ids")[0].as_py(), n))
                yield pa.RecordBatch.from_arrays(
                    [*one.columns[:4], pa.array([bits], pa.binary()), pa.array([checkpoints.tolist()], pa.list_(pa.int64()))],
                    names=[*one.schema.names[:4], "bits", "checkpoints"],
                )

    coded = blocks.mapInArrow(run, "part int, block int, keys array<long>, n_tokens array<int>, bits binary, checkpoints array<long>")
    coded.write.partitionBy("part").parquet(f"{path}/blocks")
    spark.createDataFrame([(bytearray(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    return lengths


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``key``, ``start`` (ids of all documents before it), ``token_ids``."""
    shared = spark.sparkContext.broadcast(bytes(spark.read.parquet(f"{path}/code").first()["lengths"]))
    blocks = spark.read.schema("block int, keys array<long>, n_tokens array<int>, bits binary, checkpoints array<long>, part int").parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _code(shared.value)
        for batch in batches:
            for part, block, keys, lengths, bits, checkpoints in zip(*batch.columns, strict=True):
                ends = np.cumsum(lengths.values.to_numpy(), dtype=np.int64)
                ids = code.decode(bits.as_py(), checkpoints.values.to_numpy(zero_copy_only=False).astype(np.int64), int(ends[-1]))
                begins = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ends), part.as_py(), np.int32)),
                        pa.array(np.full(len(ends), block.as_py(), np.int32)),
                        keys.values,
                        pa.array(begins[:-1]),
                        pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids)),
                    ],
                    names=["part", "block", "key", "within", "token_ids"],
                )

    order = ["part", "block", "keys", "n_tokens", "bits", "checkpoints"]
    docs = blocks.select(order).mapInArrow(run, "part int, block int, key long, within long, token_ids array<int>")
    return docs.join(_block_starts(blocks), ["part", "block"]).select("key", (F.col("begin") + F.col("within")).alias("start"), "token_ids")


def _block_starts(blocks: DataFrame) -> DataFrame:
    """Ids before each block: running sums over parts, then over the blocks of a part."""
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = parts.select("part", before.alias("earlier"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    return sizes.withColumn("within_part", within).join(parts, "part").select("part", "block", (F.col("earlier") + F.col("within_part")).alias("begin"))


def token_files_query(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of every document to block files and describe what reading them back gives."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = f.read()
    stages = Staging(spark, "token-blocks")
    blocks = stages.save(token_blocks(spark.read.parquet(f"{base}/documents.parquet"), tokenizer))
    path = fresh_work_path(spark, "token-files")
    write_token_files(blocks, path)
    stages.drop(blocks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [x.values.to_numpy() for x in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    batch.column("start"),
                    pa.array([len(x) for x in lists], pa.int64()),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in lists], pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read_token_files(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
