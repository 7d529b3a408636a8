"""Toxicity scores from two Kneser-Ney models, one for each class of documents.

As Kneser-Ney smoothing asks, an expression counts by the number of different
contexts it appears in, here documents, so a text that repeats itself adds little.
Each class takes an absolute discount off its counts and spends what that frees on
a backoff distribution that both share and that comes from all documents.  A rare
expression is thus about as likely in either class and says nothing.

Every word has counts of its own, in a table that grows with the vocabulary.  Up to
``COMMON_WORDS`` words are sent to all workers; the others are joined to the texts that
hold them.  A text is judged by the difference of its two log-likelihoods, per word
and per root of the words, and by its most telling words; a logistic regression on a
bounded sample of labelled rows outside the counts turns that into a score.

Null, empty and wordless texts get the score of a text without evidence.  If only one
class is labelled, every text gets the share of toxic rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.arrays import ALPHANUMERIC_WORDS, Words, distinct, text_chunks
from vellum.llm.language_id import held_out
from vellum.llm.staging import Staging
from vellum.operators.enrich import broadcast_if_small

COMMON_WORDS = 2_000_000
BROADCAST_LABELS = 2_000_000
CALIBRATION_ROWS = 20_000
TELLING = 3
CLASSES = ("ordinary", "toxic")


def _chunk_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row range, its distinct word hashes, and each row's distinct words: place among the hashes and row, sorted by row."""
    for row, end, data, offsets in text_chunks(column):
        words = Words(data, offsets, ALPHANUMERIC_WORDS)
        hashes, _, place = distinct(words.hashes)
        owner = np.repeat(np.arange(end - row), np.diff(words.first))
        owner, place = np.divmod(np.unique(owner * len(hashes) + place), max(1, len(hashes)))
        yield row, end, hashes.view(np.int64), place, owner


def count_contexts(texts: DataFrame) -> DataFrame:
    """Documents that hold each ``word``: ``ordinary``, ``toxic`` and ``total``; the null word counts the documents.

    ``texts`` has ``text`` and ``toxic`` (0, 1, or null where a label may not be used).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array([2 if x is None else x for x in batch.column(1).to_pylist()])
            for row, end, hashes, place, owner in _chunk_words(batch.column(0)):
                kinds = labels[row:end]
                counts = [np.append(np.bincount(place[kinds[owner] == kind], minlength=len(hashes)), (kinds == kind).sum()) for kind in (0, 1)]
                total = np.append(np.bincount(place, minlength=len(hashes)), end - row)
                words = pa.concat_arrays([pa.array(hashes), pa.nulls(1, pa.int64())])
                yield pa.RecordBatch.from_arrays([words, *map(pa.array, [*counts, total])], names=["word", *CLASSES, "total"])

    found = texts.select("text", F.col("toxic").cast("int")).mapInArrow(run, "word long, ordinary long, toxic long, total long")
    return found.groupBy("word").agg(*[F.sum(c).alias(c) for c in (*CLASSES, "total")])


def log_ratios(counts: DataFrame) -> tuple[DataFrame, float]:
    """How much likelier each labelled ``word`` is in toxic than in ordinary documents, as a logarithm; and any other word.

    The discount of a class is estimated from its words in one and in two documents, and
    is below 1 at any size, so every word keeps some of its count.
    """
    words = counts.where("word is not null")
    seen = [F.count_if(test).alias(f"{c}_{name}") for c in CLASSES for name, test in (("held", F.col(c) > 0), ("once", F.col(c) == 1), ("twice", F.col(c) == 2))]
    sums = words.agg(F.count("word").alias("words"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*CLASSES, "total")], *seen).first()
    shared = (F.col("total") + 0.5) / F.lit(sums["total"] + 0.5 * sums["words"])
    chances, backoff = {}, {}
    for c in CLASSES:
        discount = (sums[f"{c}_once"] + 1) / (sums[f"{c}_once"] + 2 * sums[f"{c}_twice"] + 2)
        backoff[c] = (discount * sums[f"{c}_held"] + 1) / (sums[c] + 1)
        chances[c] = F.greatest(F.col(c) - discount, F.lit(0.0)) / (sums[c] + 1) + backoff[c] * shared
    ratios = words.where("ordinary + toxic > 0").select("word", "total", F.log(chances["toxic"] / chances["ordinary"]).alias("ratio"))
    return ratios, float(np.log(backoff["toxic"] / backoff["ordinary"]))


@dataclass
class WordRatios:
    """The ratios of common words, sorted by hash, a table of the others if there are any, and the ratio of unseen words."""

    words: np.ndarray
    ratios: np.ndarray
    others: DataFrame | None
    unseen: float


def _divided(ratios: DataFrame, unseen: float) -> WordRatios:
    """All words are common if they are few enough, or else those in more than their share of texts."""
    n, total = ratios.agg(F.count("word"), F.sum("total")).first()
    often = F.col("total") * COMMON_WORDS > F.lit(total)  # fewer than COMMON_WORDS words can be
    few = n <= COMMON_WORDS
    common = (ratios if few else ratios.where(often)).select("word", "ratio").toArrow()  # two numbers a word, never rows of Python objects
    words, values = common.column("word").to_numpy(), common.column("ratio").to_numpy()
    order = np.argsort(words)
    last = np.iinfo(np.int64).max  # so that a search always ends at an entry
    return WordRatios(np.append(words[order], last), np.append(values[order], np.nan), None if few else ratios.where(~often).select("word", "ratio"), unseen)


def _common_ratios(hashes: np.ndarray, words: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The ratio of each word, NaN if it is not common."""
    at = np.searchsorted(words, hashes)
    return np.where(words[at] == hashes, ratios[at], np.nan)


def _text_key(text: str) -> Column:
    return F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))


def _other_ratios(docs: DataFrame, known: WordRatios, shared, text: str) -> DataFrame:
    """For each text that holds some, the ratios of its words that are not common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, place, owner in _chunk_words(batch.column(1)):
                rare = np.isnan(_common_ratios(hashes, *shared.value))[place]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row).take(pa.array(owner[rare])), pa.array(hashes[place[rare]])], names=["key", "word"])

    held = docs.select(_text_key(text).alias("key"), F.col(text).alias("text")).mapInArrow(run, "key struct<x: long, y: long>, word long")
    # A set, since copies of a text bring the same words again.
    found = held.join(known.others, "word").groupBy("key").agg(F.collect_set(F.struct("ratio", "word")).alias("found"))
    return found.select("key", F.sort_array("found")["ratio"].alias("others"))


def _with_features(docs: DataFrame, known: WordRatios, text: str = "text") -> DataFrame:
    """``docs`` with what the regression looks at, as an array in ``score``."""
    kept = [f for f in docs.schema.fields if f.name != "score"]
    shared = docs.sparkSession.sparkContext.broadcast((known.words, known.ratios))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, place, owner in _chunk_words(batch.column(0).field(text)):
                n = np.bincount(owner, minlength=end - row)
                values = _common_ratios(hashes, *shared.value)[place]
                common = ~np.isnan(values)
                values, owner = values[common], owner[common]
                order = np.lexsort((-values, owner))
                first = np.searchsorted(owner, np.arange(end - row + 1))
                top = np.arange(len(order)) - first[owner] < TELLING
                ends = np.append(0, np.cumsum(np.bincount(owner[top], minlength=end - row))).astype(np.int32)
                best = pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order][top]))
                columns = [pa.array(n), pa.array(n - np.diff(first)), pa.array(np.bincount(owner, values, end - row).astype(float)), best]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.StructArray.from_arrays(columns, ["n", "missing", "total", "best"])], names=["doc", "found"])

    # The caller's columns travel in one, so that none can clash with those added here.
    docs = docs.select(F.struct(*[f"`{f.name}`" for f in kept]).alias("doc"))
    evidence = T.StructType.fromDDL("n long, missing long, total double, best array<double>")
    found = docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("found", evidence)]))
    others = F.array().cast("array<double>")
    if known.others is not None:
        found = found.withColumn("key", _text_key(f"doc.{text}")).join(_other_ratios(docs, known, shared, f"doc.{text}"), "key", "left")
        others = F.coalesce("others", others)
    unseen, n = F.col("found.missing") - F.size(others), F.greatest("found.n", F.lit(1))
    best = F.concat("found.best", others, F.array_repeat(F.lit(known.unseen), F.least(unseen, F.lit(TELLING)).cast("int")))
    best = F.slice(F.sort_array(best, asc=False), 1, TELLING)
    total = F.col("found.total") + _sum(others) + unseen * F.lit(known.unseen)
    features = F.array(F.coalesce(F.get(best, F.lit(0)), F.lit(0.0)), _sum(best), total / n, total / F.sqrt(n), F.log(n))
    return found.select("doc.*", features.alias("score"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


@dataclass
class ToxicityModel:
    """Ratios by word and the weights of the regression; the last weight is the constant."""

    known: WordRatios
    weights: np.ndarray


def _regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    scale = np.maximum(np.abs(features).max(0), 1e-9)
    rows = np.column_stack([features / scale, np.ones(len(features))])
    weights = np.zeros(rows.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - 1e-2 * weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(len(weights)), slope)
    return np.append(weights[:-1] / scale, weights[-1])


def fit(docs: DataFrame, labels: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of ``docs``; unlabelled documents add to the backoff.

    The regression is fitted on a quarter of the labelled rows, by the hash of their key, and
    on at most ``calibration_rows``.  All other labelled rows go into the class counts.
    """
    stages = Staging(docs.sparkSession, "toxicity")
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    place = F.xxhash64(F.lit("calibration"), "doc_id")
    quarter = F.pmod(place, F.lit(4)) == 0
    last = known.where(quarter).select(place.alias("place")).orderBy("place").limit(calibration_rows).agg(F.max("place")).first()[0]
    aside = quarter & (place <= F.lit(last)) if last is not None else F.lit(False)
    texts = docs.select("doc_id", "text")
    # Labels are sent to the texts while they are few, which saves shuffling the texts.
    learnt = broadcast_if_small(known.where(~aside), BROADCAST_LABELS)
    counts = stages.save(count_contexts(texts.join(learnt, "doc_id", "left").select("text", "toxic")))
    documents = counts.where("word is null").first()
    documents = np.array([documents[c] if documents else 0 for c in CLASSES])
    ratios = _divided(*log_ratios(counts))
    if ratios.others is None:
        stages.drop(counts)
    rows = _with_features(texts.where(aside).join(known.where(aside), "doc_id").select("text", F.col("toxic").cast("int")), ratios)
    rows = rows.select("toxic", F.col("score").alias("features")).limit(2 * calibration_rows).toPandas()  # more only if keys repeat in docs
    if documents.min() == 0 or rows["toxic"].nunique() < 2:
        share = (documents[1] + 0.5) / (documents.sum() + 1)
        return ToxicityModel(ratios, np.append(np.zeros(5), np.log(share / (1 - share))))
    return ToxicityModel(ratios, _regression(np.array(rows["features"].tolist()), rows["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic."""
    *weights, constant = map(float, model.weights)
    products = F.zip_with("score", F.array(*map(F.lit, weights)), lambda a, b: a * b)
    evidence = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), _sum(products) + constant))
    return _with_features(docs, model.known, text).withColumn("score", 1 / (1 + F.exp(-evidence)))


def toxicity_query(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document; labels of held-out rows are never read."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{base}/labels.parquet").where(~held_out()))
    scored = score_toxicity(docs.withColumn("held_out", held_out()), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
