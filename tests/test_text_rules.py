"""Tokenisers, stemmers, lemmas and patterns on hand-written cases."""

import pytest
from pyspark.sql import functions as F
from vellum.functions import text as rules
from vellum.operators import text, wordforms

ABBREVIATIONS = ["dr.", "mr.", "mrs.", "a.m.", "p.m.", "u.s.", "etc."]


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("o")).first().o


def sentences(spark, value):
    return one(spark, lambda c: rules.split_sentences(c, rules.sentence_boundary_pattern(ABBREVIATIONS)), value)


def test_recorded_sentences_and_tokens(spark):
    doc = "Natural Language Processing (NLP) is amazing. It helps computers understand text."
    s = sentences(spark, doc)
    assert s == ["Natural Language Processing (NLP) is amazing.", "It helps computers understand text."]
    tokens = [t for x in s for t in one(spark, rules.treebank_tokens, x)]
    assert tokens == [
        "Natural", "Language", "Processing", "(", "NLP", ")", "is", "amazing", ".",
        "It", "helps", "computers", "understand", "text", ".",
    ]


def test_sentence_rules(spark):
    doc = "I met Dr. Smith and J. Doe at 7 a.m. today. He left others.That was it!  Really?! \"Yes.\" ok"
    assert sentences(spark, doc) == [
        "I met Dr. Smith and J. Doe at 7 a.m. today.",
        "He left others.That was it!",
        "Really?!",
        '"Yes."',
        "ok",
    ]
    assert sentences(spark, "   ") == []
    assert sentences(spark, "Rain fell,then stopped.\nWho knew? by noon it was dry.\n") == [
        "Rain fell,then stopped.",
        "Who knew?",
        "by noon it was dry.",
    ]


def test_treebank_rules(spark):
    toks = one(spark, rules.treebank_tokens, "I can't go, cannot. She's \"right\" it costs $1,250.00 at 3:45 -- self-reliant U.S. law.")
    assert toks == [
        "I", "ca", "n't", "go", ",", "can", "not.", "She", "'s", "``", "right", "''", "it", "costs",
        "$", "1,250.00", "at", "3:45", "--", "self-reliant", "U.S.", "law", ".",
    ]
    assert one(spark, rules.treebank_tokens, "We’ll see. The end.") == ["We", "’ll", "see.", "The", "end", "."]


@pytest.mark.parametrize(
    ("sentence", "tokens"),
    [
        ("''s it's CAN'T 'll", "''s it 's CA N'T 'll"),
        ("scannot cannot Cannot, cannots", "scannot can not Can not , cannots"),
        ('("so" said "he")', "( `` so '' said `` he '' )"),
        ("end.. no. one.)", "end.. no. one . )"),
        ("dogs' rock' ' x''", "dogs ' rock ' ' x''"),
    ],
)
def test_treebank_marks_beside_others(spark, sentence, tokens):
    assert spark.createDataFrame([(sentence,)], "s string").select(rules.treebank_tokens(F.col("s"))).first()[0] == tokens.split(" ")


def test_wordpunct_and_whitespace(spark):
    assert one(spark, rules.wordpunct_tokens, "été self-made don't") == ["été", "self", "-", "made", "don", "'", "t"]
    assert one(spark, rules.whitespace_tokens, "a b\tc  d\n") == ["a", "b", "c", "d"]


def test_alpha_tokens(spark):
    docs = spark.createDataFrame([(1, "I don't like 3 self-made <b>things</b>."), (2, None)], "review_id long, text string")
    rows = text.alpha_token_table(docs, ABBREVIATIONS).orderBy("tok_idx").collect()
    assert [r.token for r in rows] == ["i", "do", "like", "b", "things"]


# Word lists of the stemming and lemmatisation examples: word, Porter, Snowball, pattern stem.
WORDS = [
    ("eating", "eat", "eat", "eat"), ("eats", "eat", "eat", "eat"), ("eaten", "eaten", "eaten", "eaten"),
    ("writing", "write", "write", "writ"), ("writes", "write", "write", "write"),
    ("programming", "program", "program", "programm"), ("programs", "program", "program", "program"),
    ("history", "histori", "histori", "history"), ("finally", "final", "final", "finally"),
    ("finalized", "final", "final", "finalized"), ("congratulations", "congratul", "congratul", "congratulation"),
    ("sitting", "sit", "sit", "sitt"), ("ingeating", "ingeat", "ingeat", "ingeat"),
    ("fairly", "fairli", "fair", "fairly"), ("sportingly", "sportingli", "sport", "sportingly"),
    ("going", "go", "go", "go"), ("goes", "goe", "goe", "goe"), ("table", "tabl", "tabl", "t"),
    ("relational", "relat", "relat", "relational"), ("generously", "gener", "generous", "generously"),
    ("skies", "ski", "sky", "skie"), ("dying", "dy", "die", "dy"), ("feed", "feed", "feed", "feed"),
    ("hopping", "hop", "hop", "hopp"), ("ponies", "poni", "poni", "ponie"), ("at", "at", "at", "at"),
]


def test_verb_lemmas(spark):
    lexicon = spark.createDataFrame(
        [(w, "v") for w in ["eat", "write", "program", "finalize", "sit", "go"]] + [("history", "n")],
        "lemma string, pos string",
    )
    exceptions = spark.createDataFrame(
        [("eaten", "v", "eat"), ("programming", "v", "program"), ("sitting", "v", "sit"), ("goes", "v", "go")],
        "form string, pos string, lemma string",
    )
    words = ["eating", "eats", "eaten", "writing", "writes", "programming", "programs", "history",
             "finally", "finalized", "congratulations", "sitting", "going", "goes", "Eating"]
    vocab = spark.createDataFrame([(w,) for w in words], "token string")
    got = {r.token: r.lemma for r in wordforms.lemma_table(vocab, lexicon, exceptions, "v").collect()}
    assert got == {
        "eating": "eat", "eats": "eat", "eaten": "eat", "writing": "write", "writes": "write",
        "programming": "program", "programs": "program", "history": "history", "finally": "finally",
        "finalized": "finalize", "congratulations": "congratulations", "sitting": "sit", "going": "go",
        "goes": "go", "Eating": "Eating",
    }


def test_noun_lemma_prefers_shortest(spark):
    lexicon = spark.createDataFrame([("bus", "n"), ("buse", "n"), ("box", "n"), ("woman", "n")], "lemma string, pos string")
    exceptions = spark.createDataFrame([], "form string, pos string, lemma string")
    vocab = spark.createDataFrame([("buses",), ("boxes",), ("women",), ("box",)], "token string")
    got = {r.token: r.lemma for r in wordforms.lemma_table(vocab, lexicon, exceptions, "n").collect()}
    assert got == {"buses": "bus", "boxes": "box", "women": "woman", "box": "box"}


@pytest.mark.parametrize("value", [None, "", "the a an"])
def test_rejoin_of_empty_sentences(spark, value):
    docs = spark.createDataFrame([(1, "en", value)], "passage_id long, lang string, text string")
    stops = spark.createDataFrame([("en", w) for w in ["the", "a", "an"]], "lang string, word string")
    sents = text.sentence_table(docs, ABBREVIATIONS)
    toks = text.remove_stopwords(text.word_token_table(docs, ABBREVIATIONS, keep=("lang",)), stops)
    out = text.rejoin_tokens(sents, toks).collect()
    if value == "the a an":
        assert [r.text for r in out] == [""]
    else:
        assert out == []


def test_stopword_table(spark):
    extra = spark.createDataFrame([("ar", "في"), ("en", "the")], "lang string, word string")
    table = text.stopword_table(spark, ("en", "ar"), extra)
    rows = {(r.lang, r.word) for r in table.collect()}
    assert ("en", "the") in rows and ("ar", "في") in rows
    assert table.count() == len(rows)


def test_stopwords_are_case_sensitive_and_per_language(spark):
    docs = spark.createDataFrame(
        [(1, "en", "The cat and the dog."), (2, None, "the end."), (3, " EN ", "the I")],
        "passage_id long, lang string, text string",
    ).withColumn("lang", text.normalized_lang("lang"))
    stops = spark.createDataFrame([("en", w) for w in ["the", "and", "i"]], "lang string, word string")
    toks = text.word_token_table(docs, ABBREVIATIONS, keep=("lang",))
    kept = text.remove_stopwords(toks, stops)
    got = {}
    for r in kept.orderBy("passage_id", "sent_idx", "tok_idx").collect():
        got.setdefault(r.passage_id, []).append((r.tok_idx, r.token))
    assert got[1] == [(0, "The"), (1, "cat"), (4, "dog"), (5, ".")]
    assert got[2] == [(0, "the"), (1, "end"), (2, ".")]
    assert got[3] == [(1, "I")]


def test_vocabulary_counts(spark):
    docs = spark.createDataFrame(
        [(1, "en", "a b a."), (2, "en", "a."), (3, None, "a")], "passage_id long, lang string, text string"
    )
    toks = text.word_token_table(docs, ABBREVIATIONS, keep=("lang",))
    got = {(r.lang, r.token): (r.occurrences, r.passages) for r in text.vocabulary_counts(toks).collect()}
    assert got[("en", "a")] == (3, 2) and got[("en", "b")] == (1, 1) and got[(None, "a")] == (1, 1)
