"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by the
forward algorithm; a text's is the product over its words.  The probabilities are
learned by expectation maximisation from labelled texts.

Words are runs of ASCII letters and non-ASCII characters, with A-Z as a-z.  A null
text, or one without any letter, is ``und`` with score 0.  If nothing is labelled,
every text is.  Ties go to the language that sorts first, and repeated rows are each judged.

Encoded data and languages without spaces make very long words.  Those are cut into
blocks that are worked through side by side, each from every state in which it could
begin, and then joined; the sum over all segmentations is the same.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.arrays import LETTER_WORDS, Numbering, RollingHash, Words, distinct, mix, text_chunks

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
LONGEST_PIECE = 12
LONG_WORD = 4096
LEARNT_WORD = 1 << 14
BLOCK = 512
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(901))


def read_vocabulary(path: str) -> list[bytes]:
    """Lower-case pieces of letters, with or without a leading blank, and all single bytes."""
    with open(path, "rb") as f:
        pieces = {base64.b64decode(line.split()[0]) for line in f if line.strip()}
    letters = {p for p in pieces if len(p) <= LONGEST_PIECE and p == p.lower() and LETTER_WORDS.inside[list(p.lstrip(b" "))].all()}
    return sorted(letters | {bytes([b]) for b in range(256)})


class SegmentModel:
    """Piece probabilities ``(pieces + 1, languages)``; the last row stands for no piece."""

    def __init__(self, pieces: list[bytes], languages: list[str], chances: np.ndarray):
        self.languages, self.chances = languages, chances
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        self.index = pd.Index(RollingHash(_BYTES[data]).of(ends - [len(p) for p in pieces], ends))
        self.known = Numbering()
        self.table = np.zeros((1 << 16, len(languages)))

    def _cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of one length at a time, with the piece that ends at each byte for each piece length."""
        lengths = ends - starts + 1
        text = np.full(int(lengths.sum()), 32, np.uint8)
        begins = np.cumsum(lengths) - lengths
        inner = np.ones(len(text), bool)
        inner[begins] = False
        text[inner] = _FOLD[data[np.repeat(starts - begins - 1, lengths)[inner] + np.flatnonzero(inner)]]
        rolling = RollingHash(_BYTES[text])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for part in np.array_split(rows, 1 + len(rows) * int(length) // 200_000):
                pieces = np.full((min(LONGEST_PIECE, int(length)) + 1, len(part), int(length) + 1), len(self.index), np.int32)
                for size in range(1, len(pieces)):
                    at = begins[part][:, None] + np.arange(length - size + 1)
                    pieces[size, :, size:] = self.index.get_indexer(rolling.of(at.ravel(), at.ravel() + size)).reshape(at.shape)
                pieces[pieces < 0] = len(self.index)
                yield part, pieces

    def _forward(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every beginning of the words, scaled, and the logarithm of the scales."""
        _, words, width = pieces.shape
        alpha = np.zeros((width, words, len(self.languages)))
        scales = np.zeros_like(alpha)
        alpha[0] = 1
        for end in range(1, width):
            for size in range(1, min(end, len(pieces) - 1) + 1):
                alpha[end] += alpha[end - size] * self.chances[pieces[size, :, end]]
            scales[end] = scales[end - 1]
            if end % 16 == 0:  # long words would otherwise become too small to represent
                low = np.maximum(alpha[end], 1e-300)
                alpha[max(0, end - LONGEST_PIECE) : end + 1] /= low
                scales[max(0, end - LONGEST_PIECE) : end + 1] += np.log(low)
        return alpha, scales

    def long_word_score(self, word: np.ndarray) -> np.ndarray:
        """The logarithm of one word's probability in each language, block by block.

        How a word goes on depends only on the probabilities of its last ``LONGEST_PIECE``
        beginnings, and linearly, so a block is a matrix between those.
        """
        back, languages = LONGEST_PIECE, len(self.languages)
        text = np.concatenate([np.zeros(back, np.uint8), [32], _FOLD[word]]).astype(np.uint8)  # nothing begins in the zeros
        state, score = np.zeros((back, languages)), np.zeros(languages)
        state[-1] = 1
        at = back
        while at < len(text):
            length = min(BLOCK, len(text) - at)
            blocks = min(1 + 500_000 // (length * languages), (len(text) - at) // length)
            rolling = RollingHash(_BYTES[text[at - back : at + blocks * length]])
            ends = back + 1 + np.arange(blocks * length)
            pieces = np.stack([self.index.get_indexer(rolling.of(ends - size, ends)) for size in range(1, back + 1)])
            chances = self.chances[pieces].reshape(back, blocks, length, languages)  # no piece is -1, the last row
            # recent[k]: beginnings that end k steps back, for each block, state it begins in, and language
            recent = np.zeros((back, blocks, back, languages))
            recent[np.arange(back), :, back - 1 - np.arange(back)] = 1
            logs = np.zeros((blocks, languages))
            for step in range(length):
                now = np.einsum("kbsl,kbl->bsl", recent, chances[:, :, step])
                recent = np.concatenate([now[None], recent[:-1]])
                if step % 16 == 15 or step == length - 1:
                    high = np.maximum(recent.max((0, 2)), 1e-300)
                    recent /= high[None, :, None]
                    logs += np.log(high)
            for block in range(blocks):
                state = np.einsum("ksl,sl->kl", recent[::-1, block], state)
                high = np.maximum(state.max(0), 1e-300)
                state /= high
                score += np.log(high) + logs[block]
            at += blocks * length
        return score + np.log(np.maximum(state[-1], 1e-300))

    def word_scores(self, data: np.ndarray, words: Words) -> np.ndarray:
        """The logarithm of each word's probability in each language; distinct words are scored once."""
        hashes, first, inverse = distinct(words.hashes)
        if self.known.size + len(hashes) > 400_000:
            self.known = Numbering()
        new = np.flatnonzero(self.known.find(hashes) < 0)
        if len(new):
            at, n = first[new], self.known.size
            while len(self.table) < n + len(new):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            starts, ends = words.starts[at], words.ends[at]
            long = ends - starts > LONG_WORD
            for k in np.flatnonzero(long):
                self.table[n + k] = self.long_word_score(data[starts[k] : ends[k]])
            short = np.flatnonzero(~long)
            for part, pieces in self._cut(data, starts[short], ends[short]) if len(short) else ():
                alpha, scales = self._forward(pieces)
                self.table[n + short[part]] = np.log(np.maximum(alpha[-1], 1e-300)) + scales[-1]
            self.known.add(hashes[new])
        return self.table[self.known.find(hashes)[inverse]]

    def expected_counts(self, data: np.ndarray, words: Words) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability, per language.

        Words longer than ``LEARNT_WORD`` count as several, cut there.
        """
        counts = np.zeros_like(self.chances)
        _, first, inverse = distinct(words.hashes)
        times = np.bincount(inverse, minlength=len(first))
        if not len(first):
            return counts
        starts, ends = words.starts[first], words.ends[first]
        parts = -(-(ends - starts) // LEARNT_WORD)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends, times = np.repeat(starts, parts) + place * LEARNT_WORD, np.repeat(ends, parts), np.repeat(times, parts)
        for part, pieces in self._cut(data, starts, np.minimum(starts + LEARNT_WORD, ends)):
            _, n, width = pieces.shape
            alpha, scales = self._forward(pieces)
            scales -= np.log(np.maximum(alpha[-1], 1e-300)) + scales[-1]
            beta = np.zeros_like(alpha)
            beta[-1] = 1
            used = np.zeros((len(self.languages), *pieces.shape))
            for end in range(width - 1, 0, -1):
                if end % 16 == 0:  # as in the forward pass
                    low = np.maximum(beta[end], 1e-300)
                    beta[max(0, end - LONGEST_PIECE) : end + 1] /= low
                    scales[:end] += np.log(low)
                for size in range(1, min(end, len(pieces) - 1) + 1):
                    through = beta[end] * self.chances[pieces[size, :, end]]
                    beta[end - size] += through
                    used[:, size, :, end] = (alpha[end - size] * through * np.exp(scales[end - size])).T
            used *= times[part][:, None]
            for language in range(len(self.languages)):
                counts[:, language] += np.bincount(pieces.ravel(), used[language].ravel(), len(counts))
        counts[-1] = 0
        return counts


def fit(labelled: DataFrame, vocabulary: list[bytes], text: str = "text", label: str = "lang", key: str = "doc_id", rows_per_language: int = 1500, rounds: int = 2) -> SegmentModel:
    """Learn piece probabilities from at most ``rows_per_language`` texts of each language.

    The texts are those with the lowest hashes, so the choice is the same on every run.
    Only about twice as many are ranked, however many there are.
    Each round sums expected piece counts on the executors; the sums are as large as
    the vocabulary.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    rows = known.select(F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(key, text).alias("hash"))
    sizes = rows.groupBy("label").agg(F.count("label").alias("n"))
    low = F.pmod("hash", F.lit(1 << 40)) < F.lit(2.0 * rows_per_language * (1 << 40)) / F.col("n")
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.pmod("hash", F.lit(1 << 40)), "text"))
    ranked = rows.join(F.broadcast(sizes), "label").where(low).withColumn("place", place)
    rows = ranked.where(F.col("place") <= rows_per_language).select("label", "text").persist()
    languages = sorted(r["label"] for r in rows.select("label").distinct().collect())
    sizes = np.array([len(p) for p in vocabulary] + [0.0])
    start = np.where(sizes > 0, 0.02 ** np.minimum(sizes, 3) / len(sizes), 0)[:, None]
    model = SegmentModel(vocabulary, languages, np.repeat(start, len(languages), 1))
    spark = labelled.sparkSession
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast((vocabulary, languages, model.chances))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            pieces, names, chances = shared.value
            now = SegmentModel(pieces, names, chances)
            total = np.zeros_like(chances)
            for batch in batches:
                labels = np.array(batch.column(0).to_pylist())
                for k, name in enumerate(names):
                    own = batch.column(1).filter(pa.array(labels == name))
                    one = SegmentModel.__new__(SegmentModel)
                    one.index, one.languages, one.chances = now.index, [name], chances[:, k : k + 1]
                    for _, _, data, offsets in text_chunks(own):
                        total[:, k] += one.expected_counts(data, Words(data, offsets, LETTER_WORDS))[:, 0]
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])], names=["piece", "language", "n"])

        found = rows.mapInArrow(run, "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros_like(model.chances)
        counts[found["piece"], found["language"]] = found["n"]
        counts[:-1] += 0.01
        model = SegmentModel(vocabulary, languages, counts / counts.sum(0))
    rows.unpersist()
    return model


_models: dict[int, SegmentModel] = {}


def identify(docs: DataFrame, model: SegmentModel, vocabulary: list[bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the best language in the total probability."""
    names = ("lang_pred", "score")
    kept = [f for f in docs.schema.fields if f.name not in names]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model.languages, model.chances))
    mark = zlib.crc32(model.chances.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if mark not in _models:
            _models.clear()
            _models[mark] = SegmentModel(*shared.value)
        own = _models[mark]
        languages = np.array([*own.languages, UNKNOWN], object)
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(text)):
                words = Words(data, offsets, LETTER_WORDS)
                sums = np.zeros((len(words.starts) + 1, len(own.languages)))
                if len(words.starts) and own.languages:
                    np.cumsum(own.word_scores(data, words), axis=0, out=sums[1:])
                totals = sums[words.first[1:]] - sums[words.first[:-1]]
                rows = batch.slice(row, end - row)
                lettered = _has_letter(data, offsets) & bool(own.languages)
                best = np.where(lettered, totals.argmax(1) if own.languages else 0, len(own.languages))
                shares = np.exp(totals - totals.max(1, initial=-np.inf, keepdims=True)).sum(1) if own.languages else np.ones(end - row)
                score = np.where(lettered, 1 / shares, 0.0)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(languages[best], pa.string()), pa.array(score)], names=[*rows.schema.names, *names])

    schema = T.StructType([*kept, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ascii_letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(LETTER_WORDS.inside[data] & (data < 128), out=ascii_letters[1:])
    found = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
    for k in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[k] = any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode()))
    return found


def held_out(key: str = "doc_id"):
    """Whether a row is kept from learning: a fifth of all keys, by their checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_id_query(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    model = fit(docs.where(~held_out()), vocabulary)
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model, vocabulary).drop("text")
