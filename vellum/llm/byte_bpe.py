"""Byte-level BPE encoding and decoding of whole documents.

Merges are chosen by a rank queue: a bucket for each merge rank holds the
positions (in the linked list of parts) whose pair has that rank, and a
hierarchical bitmap over the buckets gives the lowest occupied rank by
find-first-set.  Entries made stale by a neighbouring merge are skipped when
they come up, so a pre-token of n bytes takes about n queue steps however long.

Null and empty texts have no tokens.  All columns of the input are kept.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vellum.llm.arrays import text_chunks
from vellum.llm.pieces import PieceIds

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_WIDTH = 8
_MASK = (1 << _WIDTH) - 1


class ByteBPE:
    """Encodes and decodes with a table of token bytes and their merge ranks."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.merges = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.leaves = [0] * ((max(self.tokens) >> _WIDTH) + 1)
        self.pieces = PieceIds(lambda pieces: [self.encode_piece(p.encode()) for p in pieces])

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one pre-token.

        ``leaves`` and ``top`` are the bitmap's two levels: a bit for each rank with a
        bucket, and a bit for each leaf that has any.  Both are all zero between calls.
        """
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        n, merge, leaves = len(piece), self.merges.get, self.leaves
        parts = [self.single[b] for b in piece]
        after = list(range(1, n + 1))
        before = list(range(-1, n))
        pair = [merge(a << 32 | b) for a, b in pairwise(parts)]
        pair.append(None)
        buckets: dict[int, list[int]] = {}
        top = 0
        for i, rank in enumerate(pair):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
                    leaves[rank >> _WIDTH] |= 1 << (rank & _MASK)
                    top |= 1 << (rank >> _WIDTH)
        while top:
            word = (top & -top).bit_length() - 1
            leaf = leaves[word]
            rank = word << _WIDTH | (leaf & -leaf).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[word] = leaf = leaf & (leaf - 1)
                if not leaf:
                    top &= top - 1
            if pair[i] != rank:
                continue
            gone = after[i]
            after[i] = end = after[gone]
            before[end] = i
            parts[i] = rank
            pair[gone] = pair[i] = None
            left = before[i]
            for at, new in (
                (left, merge(parts[left] << 32 | rank) if left >= 0 else None),
                (i, merge(rank << 32 | parts[end]) if end < n else None),
            ):
                if at >= 0:
                    pair[at] = new
                if new is not None:
                    if new in buckets:
                        heappush(buckets[new], at)
                    else:
                        buckets[new] = [at]
                        leaves[new >> _WIDTH] |= 1 << (new & _MASK)
                        top |= 1 << (new >> _WIDTH)
        ids, i = [], 0
        while i < n:
            ids.append(parts[i])
            i = after[i]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> ByteBPE:
    return ByteBPE(rank_lines)


def read_ranks(path: str) -> bytes:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return f.read()


def encode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, text: str, into: str) -> Iterator[pa.RecordBatch]:
    """Batches with the token ids of ``text`` added."""
    pieces = _codec(ranks).pieces
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(text)):
            ids, begins = pieces.of(data, offsets)
            rows = batch.slice(row, end - row)
            lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, into])


def decode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, ids: str, into: str) -> Iterator[pa.RecordBatch]:
    """Batches with the bytes that ``ids`` stand for added."""
    codec = _codec(ranks)
    for batch in batches:
        for row in range(0, batch.num_rows, 500):
            rows = batch.slice(row, 500)
            texts = pa.array([codec.decode(x.values.to_pylist() if x.is_valid else []) for x in rows.column(ids)], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*rows.schema.names, into])


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, an array that is empty for a null text."""
    return _with_column(docs, encode_batches, ranks, text, T.StructField(into, T.ArrayType(T.IntegerType())))


def decode_ids(tokens: DataFrame, ranks: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that each array of ids stands for; no ids give no bytes."""
    return _with_column(tokens, decode_batches, ranks, ids, T.StructField(into, T.BinaryType()))


def _with_column(df: DataFrame, step: Callable, ranks: bytes, source: str, into: T.StructField) -> DataFrame:
    kept = [f for f in df.schema.fields if f.name != into.name]
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    return df.select(*[f"`{f.name}`" for f in kept]).mapInArrow(lambda batches: step(batches, shared.value, source, into.name), T.StructType([*kept, into]))


def id_text(ids: np.ndarray) -> bytes:
    """Decimal ids joined by commas."""
    digits = np.char.mod(b"%d,", np.arange(0)) if not len(ids) else _decimals(int(ids.max()).bit_length())[ids]
    return digits.tobytes().replace(b"\0", b"")[:-1]


@lru_cache(maxsize=8)
def _decimals(bits: int) -> np.ndarray:
    return np.array([b"%d," % i for i in range(1 << bits)])


def byte_bpe_query(spark: SparkSession, base: str) -> DataFrame:
    """Round trip of every document: token count, digest of its ids and of the decoded bytes."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_batches(batches, shared.value, "text", "token_ids")
        for batch in decode_batches(encoded, shared.value, "token_ids", "decoded"):
            lists = [x.values.to_numpy(zero_copy_only=False) for x in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in lists], pa.int64()),
                    pa.array([hashlib.sha256(id_text(x)).hexdigest() for x in lists]),
                    pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("decoded")]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
