"""Corpus annotation jobs over the passages and reviews tables.

Each ``*_query(spark, base)`` reads the corpus and resource tables from
``base`` and returns one table of the annotation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.config import fresh_work_path
from vellum.operators import collocations, keywords, search, text, wordforms
from vellum.sources.corpus import passages, resource, reviews


def abbreviations_of(spark: SparkSession, base: str) -> list[str]:
    """The abbreviation list of the resource tables under ``base``."""
    return text.abbreviation_list(resource(spark, base, "abbreviations"))


def passage_word_tokens(spark: SparkSession, base: str, keep_lang: bool = False, by_id: bool = False) -> DataFrame:
    docs = passages(spark, base, by_id)
    if keep_lang:
        docs = docs.withColumn("lang", text.normalized_lang("lang"))
        return text.word_token_table(docs, abbreviations_of(spark, base), keep=("lang",))
    return text.word_token_table(docs, abbreviations_of(spark, base))


def review_alpha_tokens(spark: SparkSession, base: str) -> DataFrame:
    return text.alpha_token_table(reviews(spark, base), abbreviations_of(spark, base), id_col="review_id")


def sentence_split_query(spark: SparkSession, base: str) -> DataFrame:
    return text.sentence_table(passages(spark, base), abbreviations_of(spark, base))


def word_tokens_query(spark: SparkSession, base: str) -> DataFrame:
    return passage_word_tokens(spark, base)


def treebank_tokens_query(spark: SparkSession, base: str) -> DataFrame:
    return text.treebank_token_table(passages(spark, base))


def wordpunct_tokens_query(spark: SparkSession, base: str) -> DataFrame:
    return text.wordpunct_token_table(passages(spark, base))


def whitespace_tokens_query(spark: SparkSession, base: str) -> DataFrame:
    return text.whitespace_token_table(passages(spark, base))


def alpha_tokens_query(spark: SparkSession, base: str) -> DataFrame:
    return review_alpha_tokens(spark, base)


def remaining_tokens(spark: SparkSession, base: str, by_id: bool = False) -> DataFrame:
    """Passage tokens without the stop words of the passage's language, with lang."""
    toks = passage_word_tokens(spark, base, keep_lang=True, by_id=by_id)
    return text.remove_stopwords(toks, resource(spark, base, "stop_words"))


def stopword_table_query(spark: SparkSession, base: str, own: DataFrame | None = None) -> DataFrame:
    """Stop words of every language in ``stop_words``, with the caller's ``(lang, word)`` rows if any."""
    words = resource(spark, base, "stop_words").select("lang", "word")
    return (words if own is None else words.unionByName(own.select("lang", "word"))).distinct()


def remove_stopwords_query(spark: SparkSession, base: str) -> DataFrame:
    return remaining_tokens(spark, base).select("passage_id", "sent_idx", "tok_idx", "token")


def rejoin_tokens_query(spark: SparkSession, base: str) -> DataFrame:
    return text.rejoin_tokens(_whole_passage_sentences(spark, base), remaining_tokens(spark, base, by_id=True))


def _whole_passage_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Sentences partitioned by passage, as tokens that are put together again are."""
    return text.sentence_table(passages(spark, base, by_id=True), abbreviations_of(spark, base))


def vocabulary_counts_query(spark: SparkSession, base: str) -> DataFrame:
    return text.vocabulary_counts(passage_word_tokens(spark, base, keep_lang=True))


def passage_keywords_query(spark: SparkSession, base: str) -> DataFrame:
    """The ten most telling terms of every passage."""
    terms = keywords.term_counts(passage_word_tokens(spark, base, keep_lang=True, by_id=True), resource(spark, base, "stop_words"))
    return keywords.keywords(terms, resource(spark, base, "passages").count())


def build_search_index(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Replace the word index at ``path`` by one of the passages, and read it."""
    docs = text.with_sentence_tokens(passages(spark, base, by_id=True).select("passage_id", "text"), abbreviations_of(spark, base))
    search.write_index(search.postings(docs), path)
    return search.read_index(spark, path)


def passage_search_index_query(spark: SparkSession, base: str) -> DataFrame:
    """An index in a new folder under the checkpoint dir, read back."""
    return build_search_index(spark, base, fresh_work_path(spark, "index")).drop("shard")


def word_collocations_query(spark: SparkSession, base: str) -> DataFrame:
    docs = passages(spark, base).select("passage_id", text.normalized_lang("lang").alias("lang"), "text")
    counts = collocations.neighbour_counts(text.with_sentence_tokens(docs, abbreviations_of(spark, base)), resource(spark, base, "stop_words"))
    return collocations.collocations(counts)


def porter_stems_query(spark: SparkSession, base: str) -> DataFrame:
    return wordforms.stem_table(wordforms.vocabulary(review_alpha_tokens(spark, base)), "porter")


def snowball_stems_query(spark: SparkSession, base: str) -> DataFrame:
    return wordforms.stem_table(wordforms.vocabulary(review_alpha_tokens(spark, base)), "snowball")


def snowball_exceptions_coverage_query(spark: SparkSession, base: str) -> DataFrame:
    """Snowball stem of every entry of the word list, which holds the words that the stemmer treats apart."""
    words = resource(spark, base, "word_forms").select("word_id", "word")
    stems = wordforms.stem_table(wordforms.vocabulary(words, "word"), "snowball")
    return words.join(stems.withColumnRenamed("token", "word"), "word", "left").select("word_id", "word", "stem")


def stem_comparison_query(spark: SparkSession, base: str) -> DataFrame:
    return wordforms.stem_comparison(review_alpha_tokens(spark, base))


def lemmas_query(spark: SparkSession, base: str, pos: str = "n") -> DataFrame:
    vocab = wordforms.vocabulary(review_alpha_tokens(spark, base))
    return wordforms.lemma_table(
        vocab, resource(spark, base, "lexicon"), resource(spark, base, "lemma_exceptions"), pos
    )


def regex_stems_query(spark: SparkSession, base: str) -> DataFrame:
    return wordforms.regex_stem_table(wordforms.vocabulary(passage_word_tokens(spark, base)))


def normalize_sentences_query(spark: SparkSession, base: str, method: str = "porter") -> DataFrame:
    """Per sentence: stop words removed, tokens reduced by ``method``, rejoined."""
    remaining = remaining_tokens(spark, base, by_id=True)
    reduced = wordforms.reduce_tokens(
        remaining,
        method,
        resource(spark, base, "lexicon"),
        resource(spark, base, "lemma_exceptions"),
        pos="v",
    )
    reduced = reduced.select("passage_id", "sent_idx", "tok_idx", F.col("form").alias("token"))
    return text.rejoin_tokens(_whole_passage_sentences(spark, base), reduced)


def review_text_stats(batch):
    """Characters and white-space separated words of each review text (pandas batch)."""
    import pandas as pd

    texts = batch["text"]
    return pd.DataFrame(
        {
            "n_chars": texts.str.len().astype("Int64"),
            "n_words": texts.str.split().str.len().astype("Int64"),
        }
    )


def map_batches_query(spark: SparkSession, base: str) -> DataFrame:
    """Review text statistics computed by a pandas function over Arrow batches."""
    from vellum.functions.udf import map_batches

    docs = reviews(spark, base).select("review_id", "text")
    return map_batches(docs, review_text_stats, "n_chars long, n_words long", ["text"]).drop("text")
