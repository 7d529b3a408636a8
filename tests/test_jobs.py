"""Whole text jobs on small tables with expected rows; every text in them is made up for the tests."""

import pytest

from vellum.operators import encoding
from vellum.plans import sentiment, text

PASSAGES = [
    (1, "en", "The cats walked home. It was the."),
    (2, " EN", "the was"),
    (3, "fr", "the was"),
    (4, "en", None),
    (5, "en", "Anna saw the cats."),
]
OTHER_REVIEWS = [(1, None), (2, ""), (3, "Children fairly fairly.")]
WORDS = {0: ["awful", "dull", "boring"], 1: ["loved", "great", "superb"]}
TAGGED = [
    [("Anna", "NNP"), ("saw", "VBD"), ("the", "DT"), ("cats", "NNS"), (".", ".")],
    [("The", "DT"), ("cats", "NNS"), ("walked", "VBD"), ("home", "NN"), (".", ".")],
]


def labelled_reviews():
    """96 reviews of two classes with separate words; a quarter are for testing."""
    for i in range(96):
        label, k = i % 2, i // 2
        said = f"The {WORDS[label][k % 3]} movies were {WORDS[label][(k + 1) % 3]}."
        yield 10 + i, f"P{label}", said, label, "test" if i % 8 < 2 else "train"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    letters = [p for c in "abcdefghijklmnopqrstuvwxyz" for p in (c, "##" + c)]
    tables = {
        "passages": (PASSAGES, "passage_id long, lang string, text string"),
        "reviews": (
            [*labelled_reviews(), *((k, None, t, None, "unsup") for k, t in OTHER_REVIEWS)],
            "review_id long, product_id string, text string, label int, split string",
        ),
        "products": (
            [("P0", "One", "toys", "2024-01-01"), ("P1", "Two", "books", "2024-01-01")],
            "product_id string, product_name string, category string, launch_date string",
        ),
        "abbreviations": ([("dr.",)], "word string"),
        "stop_words": ([("en", w) for w in ("the", "was", "were")], "lang string, word string"),
        "lexicon": ([("movie", "n"), ("child", "n"), ("walk", "v")], "lemma string, pos string"),
        "lemma_exceptions": ([("children", "n", "child")], "form string, pos string, lemma string"),
        "gazetteer": ([("Anna", "PERSON")], "mention string, type string"),
        "subword_vocab": ([*encoding.SPECIAL_IDS.items(), *((p, 200 + k) for k, p in enumerate(letters))], "piece string, id int"),
        "tagged_tokens": (
            [(s, i, token, tag) for s in range(40) for i, (token, tag) in enumerate(TAGGED[s % 2])],
            "sentence_id long, tok_idx int, token string, tag string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sentence_texts(df):
    return {(r.passage_id, r.sent_idx): r.text for r in df.collect()}


def test_sentences_without_stop_words(spark, base):
    found = sentence_texts(text.rejoin_tokens_query(spark, base))
    assert found == {(1, 0): "The cats walked home .", (1, 1): "It .", (2, 0): "", (3, 0): "the was", (5, 0): "Anna saw cats ."}


@pytest.mark.parametrize("method, first", [("porter", "the cat walk home ."), ("snowball", "the cat walk home ."), ("lemma", "the cats walk home .")])
def test_normalized_sentences(spark, base, method, first):
    found = sentence_texts(text.normalize_sentences_query(spark, base, method))
    assert found[1, 0] == first and found[2, 0] == "" and len(found) == 5


def test_clean_reviews(spark, base):
    found = {r.review_id: r.clean_text for r in sentiment.clean_review_text_query(spark, base).collect()}
    assert len(found) == 99
    assert (found[1], found[2], found[3], found[10]) == (None, "", "child fairly fairly", "awful movie dull")


def test_tokens_are_not_shuffled_to_put_documents_together(spark, base):
    for query in (text.rejoin_tokens_query, text.normalize_sentences_query, sentiment.clean_review_text_query):
        plan = query(spark, base)._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_id#" in line]
        assert shuffles and all("REPARTITION" in line for line in shuffles)


def test_stem_comparison(spark, base):
    found = {r.token: tuple(r)[1:] for r in text.stem_comparison_query(spark, base).collect()}
    assert found["fairly"] == (2, "fairli", "fair", True)
    assert found["movies"] == (96, "movi", "movi", False)


def test_text_statistics_by_batch(spark, base):
    found = {r.review_id: (r.n_chars, r.n_words) for r in text.map_batches_query(spark, base).collect()}
    assert (found[1], found[2], found[3]) == ((None, None), (0, 0), (23, 3))


def test_label_balance(spark, base):
    found = {(r.split, r.label): r.rows for r in sentiment.label_balance_query(spark, base).collect()}
    assert found["test", 0] == found["test", 1] == 12
    assert found["train", 0] + found["validation", 0] == found["train", 1] + found["validation", 1] == 36


def test_sentiment_job(spark, base, tmp_path):
    result = sentiment.sentiment_training_job(spark, base, str(tmp_path)).first()
    assert (result.rows, result.accuracy, result.f1) == (24, 1.0, 1.0)
    assert {r.name: r.support for r in spark.read.parquet(f"{tmp_path}/test_report").collect()}["positive"] == 12
    sizes = spark.read.parquet(f"{tmp_path}/padded_batches").groupBy("split", "batch_id").count().collect()
    assert sum(r["count"] for r in sizes) == 96
    for split in ("train", "validation", "test"):
        counts = sorted(r["count"] for r in sizes if r.split == split)
        assert counts and counts[-1] <= 8 and all(n == 8 for n in counts[1:])
    # The job saved its model, which the scoring jobs use.
    names = {r.review_id: r.label_name for r in sentiment.predict_sentiment_query(spark, base).collect()}
    assert names[1] is None
    assert all(names[row[0]] == ("negative", "positive")[row[3]] for row in labelled_reviews())
    shares = {r.category: (r.reviews, r.positive_share) for r in sentiment.sentiment_by_category_query(spark, base).collect()}
    assert {k.lower(): v for k, v in shares.items() if k} == {"toys": (48, 0.0), "books": (48, 1.0)}


def test_vocabulary_holds_long_pieces(spark):
    corpus = spark.createDataFrame([("incomprehensibilities " * 5 + "x" * 101,), (None,), ("",)], "clean_text string")
    pieces = {r.piece: r.id for r in encoding.build_vocab(corpus).collect()}
    assert "incomprehensibilities" in pieces and "##ncomprehensibilities" in pieces
    assert "x" not in pieces and len(set(pieces.values())) == len(pieces)
