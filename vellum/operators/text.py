"""Corpus jobs: documents in, sentence and token tables out.

Documents stay one row each while they are split: sentences and tokens are
arrays computed in-row by JVM expressions, and rows are exploded only at the
end.  So splitting needs no shuffle at all, and a long document costs one
task as much as its own length, never more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions import text as rules
from vellum.operators.enrich import broadcast_if_small, fits_in_rows

# Largest resource list (abbreviations) compiled into a sentence pattern.
MAX_ABBREVIATIONS = 10_000


def abbreviation_list(abbreviations: DataFrame, column: str = "word") -> list[str]:
    """The abbreviations as a Python list, after checking that the list is small."""
    if not fits_in_rows(abbreviations, MAX_ABBREVIATIONS):
        raise ValueError(f"more than {MAX_ABBREVIATIONS} abbreviations")
    return [r[0] for r in abbreviations.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def sentence_pattern(abbreviations: DataFrame | list[str] | None) -> str:
    if abbreviations is None:
        words: list[str] = []
    elif isinstance(abbreviations, DataFrame):
        words = abbreviation_list(abbreviations)
    else:
        words = list(abbreviations)
    return rules.sentence_boundary_pattern(words)


def with_sentences(docs: DataFrame, abbreviations, text_col: str = "text", out: str = "sentences") -> DataFrame:
    """Add the array of sentences of each document (null text gives an empty array)."""
    pattern = sentence_pattern(abbreviations)
    return docs.withColumn(out, F.coalesce(rules.split_sentences(F.col(text_col), pattern), F.array()))


def with_sentence_tokens(docs: DataFrame, abbreviations, text_col: str = "text", out: str = "sentence_tokens") -> DataFrame:
    """Add, per document, the array of Penn Treebank token arrays of its sentences."""
    with_s = with_sentences(docs, abbreviations, text_col, "_sentences")
    return with_s.withColumn(out, F.transform("_sentences", rules.treebank_tokens)).drop("_sentences")


def sentence_table(docs: DataFrame, abbreviations, id_col: str = "passage_id", text_col: str = "text") -> DataFrame:
    """``(id, sent_idx, sentence)`` rows in text order; blank documents give none."""
    s = with_sentences(docs.select(id_col, text_col), abbreviations, text_col)
    return s.select(id_col, rules.indexed(F.col("sentences"), "sent_idx", "sentence"))


def word_token_table(docs: DataFrame, abbreviations, id_col: str = "passage_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, sent_idx, tok_idx, token)`` rows: Treebank tokens of each sentence."""
    t = with_sentence_tokens(docs.select(id_col, text_col, *keep), abbreviations, text_col)
    per_sentence = t.select(id_col, *keep, rules.indexed(F.col("sentence_tokens"), "sent_idx", "_toks"))
    return per_sentence.select(id_col, *keep, "sent_idx", rules.indexed(F.col("_toks"), "tok_idx", "token"))


def _explode_tokens(docs: DataFrame, id_col: str, tokens: Column) -> DataFrame:
    return docs.select(id_col, rules.indexed(tokens, "tok_idx", "token"))


def treebank_token_table(docs: DataFrame, id_col: str = "passage_id", text_col: str = "text") -> DataFrame:
    """Treebank tokens of each whole document, without sentence splitting."""
    return _explode_tokens(docs, id_col, rules.treebank_tokens(F.col(text_col)))


def wordpunct_token_table(docs: DataFrame, id_col: str = "passage_id", text_col: str = "text") -> DataFrame:
    """Runs of word characters and runs of punctuation of each document."""
    return _explode_tokens(docs, id_col, rules.wordpunct_tokens(F.col(text_col)))


def whitespace_token_table(docs: DataFrame, id_col: str = "passage_id", text_col: str = "text") -> DataFrame:
    """Maximal non-white-space runs of each document."""
    return _explode_tokens(docs, id_col, rules.whitespace_tokens(F.col(text_col)))


def with_alpha_tokens(docs: DataFrame, abbreviations, text_col: str = "text", out: str = "alpha_tokens") -> DataFrame:
    """Add the lower-cased, letters-only tokens of each document, in order.

    Null text gives null; the document is lower-cased first, then split into
    sentences and Treebank tokens, and tokens that are not wholly letters
    (``n't``, numbers, hyphenated words, punctuation) are dropped.
    """
    lowered = docs.withColumn("_lower", F.lower(F.col(text_col)))
    t = with_sentence_tokens(lowered, abbreviations, "_lower", "_st")
    flat = rules.only_letters(F.flatten("_st"))
    return t.withColumn(out, F.when(F.col(text_col).isNotNull(), flat)).drop("_lower", "_st")


def alpha_token_table(docs: DataFrame, abbreviations, id_col: str = "review_id", text_col: str = "text") -> DataFrame:
    """``(id, tok_idx, token)``: letters-only lower-cased tokens, numbered per document."""
    a = with_alpha_tokens(docs.select(id_col, text_col), abbreviations, text_col)
    return _explode_tokens(a, id_col, F.col("alpha_tokens"))


def normalized_lang(c: str = "lang") -> Column:
    return F.lower(F.trim(F.col(c)))


def stopword_lists(stop_words: DataFrame) -> DataFrame:
    """``(lang, word)`` stop-word rows, one per distinct pair."""
    return stop_words.select(F.col("lang"), F.col("word")).where(F.col("word").isNotNull()).distinct()


def remove_stopwords(tokens: DataFrame, stop_words: DataFrame, lang_col: str = "lang", broadcast_rows: int = 1_000_000) -> DataFrame:
    """Drop tokens equal (case-sensitive) to a stop word of their document's language.

    A left-anti join against the (lang, word) list, broadcast after a size
    check; order, repeats and the original ``tok_idx`` of the kept rows stay.
    A null or unknown language removes nothing.
    """
    stops = broadcast_if_small(stopword_lists(stop_words).withColumnRenamed("lang", "_slang"), broadcast_rows)
    cond = (F.col(lang_col) == F.col("_slang")) & (F.col("token") == F.col("word"))
    return tokens.join(stops, cond, "left_anti")


def rejoin_tokens(sentences: DataFrame, tokens: DataFrame, id_col: str = "passage_id") -> DataFrame:
    """One row per sentence: its remaining tokens in order, joined by single spaces.

    The tokens of a sentence are gathered by ``(id, sent_idx)``, which is at
    most one document long; a sentence with no token left gives ``''``.  Each
    sentence adds a row without a token, so one grouping finds the empty ones
    too; it needs no shuffle if both tables are partitioned by the id.
    """
    keys = [id_col, "sent_idx"]
    placed = tokens.select(*keys, F.struct("tok_idx", "token").alias("_t"))
    marks = sentences.select(*keys, F.lit(None).cast(placed.schema["_t"].dataType).alias("_t"))
    gathered = marks.unionByName(placed).groupBy(*keys).agg(
        F.array_sort(F.collect_list("_t")).alias("_tokens"), F.count_if(F.col("_t").isNull()).alias("_marks")
    )
    text = F.array_join(F.transform("_tokens", lambda x: x["token"]), " ")
    return gathered.where("_marks > 0").select(*keys, text.alias("text"))


def vocabulary_counts(tokens: DataFrame, id_col: str = "passage_id", lang_col: str = "lang") -> DataFrame:
    """Occurrences and document frequency of each (lang, token).

    Counted per (lang, token, document) first, so a very frequent token is
    pre-aggregated map-side and reaches the final grouping as one row per
    document at most.
    """
    per_doc = tokens.groupBy(lang_col, "token", id_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy(lang_col, "token").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("passages")
    )


# Languages whose built-in Spark stop-word lists are named after them.
SPARK_STOPWORD_LANGUAGES = {
    "da": "danish", "nl": "dutch", "en": "english", "fi": "finnish", "fr": "french", "de": "german",
    "hu": "hungarian", "it": "italian", "no": "norwegian", "pt": "portuguese", "ru": "russian",
    "es": "spanish", "sv": "swedish", "tr": "turkish",
}


def stopword_table(spark, langs=("en",), extra: DataFrame | None = None) -> DataFrame:
    """``(lang, word)`` stop words from Spark's built-in lists plus the caller's rows.

    Spark ships lists for fourteen languages (none for Arabic); ``extra``
    rows add or supply the rest.  The result has no repeated rows.
    """
    from pyspark.ml.feature import StopWordsRemover

    rows = []
    for lang in langs:
        name = SPARK_STOPWORD_LANGUAGES.get(lang)
        if name:
            rows += [(lang, w) for w in StopWordsRemover.loadDefaultStopWords(name)]
    out = spark.createDataFrame(rows, "lang string, word string")
    if extra is not None:
        out = out.unionByName(extra.select("lang", "word"))
    return out.distinct()
