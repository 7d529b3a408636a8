"""Word forms: stems and lemmas for a vocabulary or a token table.

Stems are computed once per distinct word (a vocabulary aggregated map-side)
and joined back to the token rows.  Lemmas come from a lookup table built
from the resource tables alone, so its size is bounded by the lexicon and
exception lists, whatever the corpus size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.config import checkpointed
from vellum.functions.stemmers import porter_stems, regex_stem, snowball_stems
from vellum.operators.enrich import broadcast_if_small

# Suffix rewrites per part of speech (suffix, replacement) used to find the
# dictionary form of an inflected word.
LEMMA_RULES = {
    "n": [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")],
    "v": [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""), ("ing", "e"), ("ing", "")],
    "a": [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
    "r": [],
}

STEMMERS = {"porter": porter_stems, "snowball": snowball_stems}


def vocabulary(tokens: DataFrame, column: str = "token") -> DataFrame:
    """Distinct values of ``column`` (map-side deduplicated)."""
    return tokens.select(F.col(column).alias("token")).where(F.col("token").isNotNull()).distinct()


def stem_table(vocab: DataFrame, method: str = "porter") -> DataFrame:
    """``(token, stem)`` for each vocabulary word, on the lower-cased word."""
    return STEMMERS[method](vocab.select("token"), "token", "stem")


def regex_stem_table(vocab: DataFrame, suffixes=("ing", "s", "e", "able"), min_length: int = 4) -> DataFrame:
    return vocab.select("token", regex_stem(F.col("token"), suffixes, min_length).alias("stem"))


def lemma_lookup(lexicon: DataFrame, exceptions: DataFrame, pos: str = "n") -> DataFrame:
    """``(form, lemma)`` for every word whose dictionary form is not itself.

    A word's candidates are the word itself plus its exception lemmas for
    ``pos`` (when it has any) or else its suffix rewrites; candidates listed in
    the lexicon for ``pos`` are kept and the shortest wins, ties
    alphabetical.  Rewrites are inverted here (lemma ``L`` ending in the
    replacement yields the form it comes from), so the table is generated from
    the lexicon, not from the corpus.  Words absent from it are their own
    lemma.
    """
    if pos not in LEMMA_RULES:
        raise ValueError(f"pos must be one of {sorted(LEMMA_RULES)}")
    lex = lexicon.where(F.col("pos") == pos).select(F.col("lemma")).distinct()
    exc = exceptions.where(F.col("pos") == pos).select("form", "lemma").distinct()
    exc_forms = exc.select("form").distinct()
    exc_kept = exc.join(lex, "lemma", "left_semi")
    rules = LEMMA_RULES[pos]
    parts = [lex.select(F.col("lemma").alias("form"), "lemma"), exc_kept.select("form", "lemma")]
    if rules:
        rule_array = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(r).alias("r")) for s, r in rules])
        gen = lex.select("lemma", F.explode(rule_array).alias("rule"))
        gen = gen.where(F.col("lemma").endswith(F.col("rule.r")))
        form = F.concat(F.left(F.col("lemma"), F.length("lemma") - F.length("rule.r")), F.col("rule.s"))
        rewrites = gen.select(form.alias("form"), "lemma").join(exc_forms, "form", "left_anti")
        parts.append(rewrites)
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    best = F.min_by("lemma", F.struct(F.length("lemma"), F.col("lemma")))
    return cands.groupBy("form").agg(best.alias("lemma")).where(F.col("form") != F.col("lemma"))


def lemma_table(vocab: DataFrame, lexicon: DataFrame, exceptions: DataFrame, pos: str = "n", broadcast_rows: int = 5_000_000) -> DataFrame:
    """``(token, pos, lemma)`` for each vocabulary word."""
    lookup = broadcast_if_small(lemma_lookup(lexicon, exceptions, pos), broadcast_rows)
    joined = vocab.join(lookup, vocab["token"] == lookup["form"], "left")
    return joined.select("token", F.lit(pos).alias("pos"), F.coalesce("lemma", "token").alias("lemma"))


def stem_comparison(tokens: DataFrame) -> DataFrame:
    """Per distinct token: occurrences, Porter and Snowball stems, whether they differ."""
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    p = porter_stems(counts, "token", "porter")
    s = snowball_stems(p, "token", "snowball")
    return s.select("token", "occurrences", "porter", "snowball", (F.col("porter") != F.col("snowball")).alias("differs"))


def reduce_tokens(
    tokens: DataFrame,
    method: str,
    lexicon: DataFrame | None = None,
    exceptions: DataFrame | None = None,
    pos: str = "v",
    broadcast_rows: int = 5_000_000,
    out_col: str = "form",
) -> DataFrame:
    """Add ``out_col``: each token reduced by ``method`` on its lower-cased form.

    ``porter`` and ``snowball`` stem the distinct lower-cased vocabulary once,
    stage that table, and join it back (broadcast when it is checked to be
    small, otherwise a shuffle join that AQE splits on frequent words);
    ``lemma`` joins the bounded lemma lookup for ``pos`` directly.
    """
    lowered = tokens.withColumn("_lower", F.lower(F.col("token")))
    if method == "lemma":
        lookup = lemma_lookup(lexicon, exceptions, pos).select(F.col("form").alias("_form"), F.col("lemma").alias("_lemma"))
        lookup = broadcast_if_small(lookup, broadcast_rows)
        joined = lowered.join(lookup, lowered["_lower"] == lookup["_form"], "left")
        return joined.withColumn(out_col, F.coalesce("_lemma", "_lower")).drop("_form", "_lemma", "_lower")
    vocab = lowered.select(F.col("_lower").alias("token")).distinct()
    # staged once: the size check and the join then read the small stored table
    stems = checkpointed(stem_table(vocab, method).withColumnRenamed("token", "_lower"))
    joined = lowered.join(broadcast_if_small(stems, broadcast_rows), "_lower", "left")
    return joined.withColumnRenamed("stem", out_col).drop("_lower")
