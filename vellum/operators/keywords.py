"""The terms that set a document apart from the rest of its corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.config import checkpointed
from vellum.functions.stemmers import porter_stems
from vellum.operators.enrich import broadcast_if_small
from vellum.operators.ordering import top_k_per_group
from vellum.operators.text import remove_stopwords


def term_counts(tokens: DataFrame, stop_words: DataFrame, id_col: str = "passage_id") -> DataFrame:
    """``(id, term, occurrences)``: Porter stems of the words of each document, without stop words.

    ``tokens`` has the document's ``lang``.  Words are tokens made wholly of letters, and
    case never matters.  Words are counted before they are stemmed, and nothing is
    shuffled if the tokens of a document are together.
    """
    words = tokens.where(F.col("token").rlike(r"^\p{L}+\z")).select(id_col, "lang", F.lower("token").alias("token"))
    counts = remove_stopwords(words, stop_words).groupBy(id_col, "token").agg(F.count("token").alias("n"))
    return porter_stems(counts, "token", "term").groupBy(id_col, "term").agg(F.sum("n").alias("occurrences"))


def keywords(terms: DataFrame, documents: int, k: int = 10, id_col: str = "passage_id", broadcast_rows: int = 2_000_000) -> DataFrame:
    """The ``k`` terms of each document with the highest ``score``, numbered by ``rank``; ties by term.

    The score is the term's occurrences times the logarithm of how rare it is among the
    ``documents``.  Document counts go to the terms while the vocabulary is small, and
    otherwise both are joined by term.
    """
    terms = checkpointed(terms)
    spread = broadcast_if_small(terms.groupBy("term").agg(F.count(id_col).alias("_holding")), broadcast_rows)
    score = F.round(F.col("occurrences") * F.log(F.lit(documents + 1) / (F.col("_holding") + 1)), 9)
    scored = terms.join(spread, "term").select(id_col, "term", "occurrences", score.alias("score"))
    return top_k_per_group(scored, id_col, [F.desc("score"), F.asc("term")], k).select(id_col, "rank", "term", "occurrences", "score")
