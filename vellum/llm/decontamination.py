"""Verbatim passages of benchmark items in training documents.

Each shard of the training text (a few megabytes) gets a suffix array over its
words, and every suffix of every benchmark item is looked up in it by binary search.
The array leaves out positions whose first words open no benchmark suffix; nothing
could be found there.  Neighbouring finds join into the longest verbatim matches.

A match has at least ``WINDOW`` words, or all words of a shorter item.  Words are
runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z.  Documents
and items without words match nothing; repeated rows are each reported.  An item without an
id is searched for like any other, and its matches have a null ``item_id``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.arrays import ALPHANUMERIC_WORDS, Words, sequence_hashes, text_chunks

WINDOW = 10
OPENING = 4
_FILTER_BITS = 20
_FIELDS = ("item_id", "item_start", "start", "length")


def _keys(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, fill: int) -> np.ndarray:
    """The ``WINDOW`` words from each start as one string that sorts word by word; ``fill`` follows the stop."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < stops[:, None]
    rows = np.where(inside, hashes[np.minimum(at, max(0, len(hashes) - 1))], np.uint64(fill))
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * WINDOW}").ravel()


class ItemSuffixes:
    """All suffixes of a block of benchmark items that are long enough to report."""

    def __init__(self, items: pa.Table):
        column = items.column("text").combine_chunks()
        hashes, owner, starts, lengths, base = [], [], [], [], 0
        begins = []
        for row, end, data, offsets in text_chunks(column):
            words = Words(data, offsets, ALPHANUMERIC_WORDS)
            for k in range(end - row):
                a, b = int(words.first[k]), int(words.first[k + 1])
                size = min(WINDOW, b - a)
                n = b - a - size + 1 if size else 0
                owner.append(np.full(n, row + k))
                begins.append(np.arange(n))
                starts.append(base + a + np.arange(n))
                lengths.append(np.full(n, size))
            hashes.append(words.hashes)
            base += len(words.hashes)
        hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        starts, self.owner, self.begins, self.lengths = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (starts, owner, begins, lengths))
        self.ids = items.column("item_id").combine_chunks()
        self.low = _keys(hashes, starts, starts + self.lengths, 0)
        self.high = _keys(hashes, starts, starts + self.lengths, 2**64 - 1)
        self.opening = int(min(OPENING, self.lengths.min(initial=OPENING)))
        self.opens = np.zeros(1 << _FILTER_BITS, bool)
        if len(starts):
            self.opens[sequence_hashes(hashes, self.opening)[starts] >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, words: Words) -> np.ndarray:
        """Longest matches in a shard: document, item, the match's start in both, length in words."""
        openings = sequence_hashes(words.hashes, self.opening)
        at = np.flatnonzero(self.opens[openings >> np.uint64(64 - _FILTER_BITS)])
        doc = np.searchsorted(words.first, at, "right") - 1
        keys = _keys(words.hashes, at, words.first[doc + 1], 0)
        order = np.argsort(keys)
        keys = keys[order]
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        found = np.maximum(high - low, 0)
        suffix = np.repeat(np.arange(len(found)), found)
        place = order[np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())]
        start, doc = at[place], doc[place]
        item, begin, length = self.owner[suffix], self.begins[suffix], self.lengths[suffix]
        whole = start + length <= words.first[doc + 1]
        rows = np.stack([doc, item, start - begin, start, begin, length])[:, whole]
        rows = rows[:, np.lexsort(rows[3::-1])]
        if not rows.shape[1]:
            return np.zeros((5, 0), np.int64)
        follows = (np.diff(rows[:3]) == 0).all(0) & (np.diff(rows[3]) == 1)
        first = np.flatnonzero(np.concatenate([[True], ~follows]))
        last = np.append(first[1:], rows.shape[1]) - 1
        doc, item, _, start, begin, length = rows[:, first]
        return np.stack([doc, item, begin, start - words.first[doc], rows[3, last] - start + length])


_suffixes: dict[str, ItemSuffixes] = {}


def _item_blocks(benchmark: DataFrame, characters: int) -> Iterator[pa.Table]:
    """The benchmark in blocks of about ``characters``, so that neither the driver nor a task holds more."""
    rows, size = [], 0
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        rows.append(row.asDict())
        size += len(row["text"])
        if size >= characters:
            yield pa.Table.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.Table.from_pylist(rows, schema)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_characters: int = 16_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any match) and the ``matches``.

    ``benchmark`` has ``item_id`` and ``text``.  Each block of items takes one pass
    over the documents, without a shuffle.
    """
    names = ("n_words", "n_hit", "matches")
    kept = [f for f in docs.schema.fields if f.name not in names]
    struct = T.StructType([T.StructField(f, T.LongType()) for f in _FIELDS])
    schema = T.StructType([*kept, *(T.StructField(n, T.LongType()) for n in names[:2]), T.StructField(names[2], T.ArrayType(struct))])
    found = docs.select(*[f"`{f.name}`" for f in kept])
    for block in _item_blocks(benchmark, block_characters):
        shared, mark = docs.sparkSession.sparkContext.broadcast(block), uuid.uuid4().hex

        def run(batches: Iterator[pa.RecordBatch], shared=shared, mark=mark) -> Iterator[pa.RecordBatch]:
            if mark not in _suffixes:  # one block at a time stays in a worker, for all its tasks
                _suffixes.clear()
                _suffixes[mark] = ItemSuffixes(shared.value)
            suffixes = _suffixes[mark]
            for batch in batches:
                for row, end, data, offsets in text_chunks(batch.column(text)):
                    words = Words(data, offsets, ALPHANUMERIC_WORDS)
                    doc, item, begin, start, length = suffixes.matches(words)
                    ids, columns = suffixes.ids.take(pa.array(item)), [begin, start, length]
                    rows = batch.slice(row, end - row)
                    if "matches" in rows.schema.names:  # of earlier blocks
                        earlier = rows.column("matches")
                        sizes = np.diff(earlier.offsets.to_numpy())
                        doc = np.concatenate([np.repeat(np.arange(len(rows)), sizes), doc])
                        order = np.argsort(doc, kind="stable")
                        doc = doc[order]
                        earlier_ids, *fields = earlier.flatten().flatten()
                        ids = pa.concat_arrays([earlier_ids, ids]).take(pa.array(order))
                        columns = [np.concatenate([f.to_numpy(zero_copy_only=False), c])[order] for f, c in zip(fields, columns, strict=True)]
                    change = np.zeros(len(words.hashes) + 1, np.int64)
                    np.add.at(change, columns[1] + words.first[doc], 1)
                    np.add.at(change, columns[1] + columns[2] + words.first[doc], -1)
                    hit = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])[words.first]
                    bounds = np.searchsorted(doc, np.arange(len(rows) + 1)).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], _FIELDS))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns[: len(kept)], pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(hit), pa.int64()), lists],
                        names=[*rows.schema.names[: len(kept)], *names],
                    )

        found = found.mapInArrow(run, schema)
    return found


def decontamination_query(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
