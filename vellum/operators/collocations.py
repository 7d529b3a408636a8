"""Words that stand together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.enrich import broadcast_if_small
from vellum.operators.text import remove_stopwords


def neighbour_counts(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(lang, first_word, second_word, together)`` from documents with ``lang`` and ``sentence_tokens``.

    Both words are made wholly of letters, in lower case and no stop words of ``lang``.
    Pairs are counted before stop words are looked up, so a frequent pair is looked up once.
    """
    sentences = docs.select("lang", F.explode("sentence_tokens").alias("_t")).where(F.size("_t") > 1)
    n = F.size("_t") - 1
    both = F.arrays_zip(F.slice("_t", F.lit(1), n).alias("first_word"), F.slice("_t", F.lit(2), n).alias("second_word"))
    letters = r"^\p{L}+\z"
    pairs = sentences.select("lang", F.inline(both)).where(F.col("first_word").rlike(letters) & F.col("second_word").rlike(letters))
    counts = pairs.groupBy("lang", F.lower("first_word").alias("first_word"), F.lower("second_word").alias("second_word")).agg(F.count(F.lit(1)).alias("together"))
    for side in ("first_word", "second_word"):
        counts = remove_stopwords(counts.withColumnRenamed(side, "token"), stop_words).withColumnRenamed("token", side)
    return counts.select("lang", "first_word", "second_word", "together")


def collocations(counts: DataFrame, min_count: int = 3) -> DataFrame:
    """Pairs found at least ``min_count`` times, with their pointwise mutual information in bits.

    It compares a pair with all pairs of its language that begin or end with the same word,
    rare ones included.
    """
    total = broadcast_if_small(counts.groupBy(F.col("lang").alias("_lang")).agg(F.sum("together").cast("double").alias("_n")))
    begins = F.sum("together").over(Window.partitionBy("lang", "first_word"))
    ends = F.sum("together").over(Window.partitionBy("lang", "second_word"))
    frequent = counts.withColumn("_f", begins).withColumn("_s", ends).where(F.col("together") >= min_count)
    scored = frequent.join(total, F.col("lang").eqNullSafe(F.col("_lang")))
    return scored.select("lang", "first_word", "second_word", "together", F.log2(F.col("_n") * F.col("together") / (F.col("_f").cast("double") * F.col("_s"))).alias("score"))
