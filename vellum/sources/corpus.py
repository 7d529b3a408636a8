"""Corpus inputs: passages, reviews and the linguistic resource tables."""

from __future__ import annotations

import math
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.sources.tables import read_table

# Text that one task takes apart.  Its tokens take many times as much memory.
TEXT_BYTES_PER_TASK = 16 << 20


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Deal documents to tasks of at most about ``TEXT_BYTES_PER_TASK`` each, one per core at least.

    Text work is CPU-heavy per row and its tokens are many times larger than the
    text, so the number of tasks follows the length of the texts, not the size of
    the compressed files.  A scan that has enough partitions is left untouched.

    With ``key``, rows are always partitioned by it.  Jobs that take documents
    apart and put them together again ask for that: whole documents are then
    shuffled once, and their tokens not at all.
    """
    length = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(length / TEXT_BYTES_PER_TASK))
    if key:
        return df.repartition(tasks, key)
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def passages(spark: SparkSession, base: str, by_id: bool = False) -> DataFrame:
    return spread(read_table(spark, base, "passages"), "passage_id" if by_id else None)


def reviews(spark: SparkSession, base: str, by_id: bool = False) -> DataFrame:
    return spread(read_table(spark, base, "reviews"), "review_id" if by_id else None)


def resource(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A fixed resource table: stop_words, lexicon, lemma_exceptions, gazetteer,
    abbreviations, subword_vocab, tagged_tokens, tagged_passages or word_forms."""
    return read_table(spark, base, name)
