"""Language identification: the forward sum by hand, held-out accuracy, odd texts."""

import os
import time
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from vellum.llm.arrays import LETTER_WORDS, Words
from vellum.llm.language_id import VOCABULARY_FILE, SegmentModel, fit, held_out, identify, language_id_query, read_vocabulary


def vocabulary() -> list[bytes]:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def test_word_score_sums_all_segmentations():
    pieces = [b" ", b" a", b"a", b"ab", b"b", b"bab"]
    chances = np.array([[0.1], [0.2], [0.15], [0.25], [0.05], [0.25], [0.0]])
    data = np.frombuffer(b"ABab " + b"ab" * 40, np.uint8)
    offsets = np.array([0, len(data)])
    found = SegmentModel(pieces, ["x"], chances).word_scores(data, Words(data, offsets, LETTER_WORDS))
    total = 0.0
    for cuts in product([0, 1], repeat=4):
        parts, word = [b" "], b"abab"
        for cut, byte in zip(cuts, word, strict=True):
            parts = [*parts, bytes([byte])] if cut else [*parts[:-1], parts[-1] + bytes([byte])]
        total += np.prod([chances[pieces.index(p), 0] if p in pieces else 0 for p in parts])
    assert np.isclose(found[0, 0], np.log(total))
    assert -200 < found[1, 0] < -20


def test_long_words_are_scored_in_blocks():
    """Letters drawn for the test, as in encoded data."""
    pieces = vocabulary()
    rng = np.random.default_rng(5)
    chances = np.append(rng.random((len(pieces), 3)) * 0.01, np.zeros((1, 3)), 0)
    model = SegmentModel(pieces, ["x", "y", "z"], chances)
    for size in (1, 11, 600, 3000):
        word = rng.choice(np.frombuffer("abcdeéstuvT".encode(), np.uint8), size)
        (_, cut), = model._cut(word, np.array([0]), np.array([size]))
        alpha, scales = model._forward(cut)
        assert np.allclose(model.long_word_score(word), (np.log(alpha[-1]) + scales[-1])[0])
    began = time.process_time()
    word = rng.integers(97, 123, 1_000_000).astype(np.uint8)
    found = model.word_scores(word, Words(word, np.array([0, len(word)]), LETTER_WORDS))
    assert np.isfinite(found).all() and (found < 0).all()
    assert time.process_time() - began < 30


def test_held_out_accuracy(spark):
    base = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = language_id_query(spark, base).join(docs.select("doc_id", "lang"), "doc_id")
    share = found.where("held_out and lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97
    assert found.count() == docs.count()


def test_odd_texts(spark):
    """Texts made up for the test."""
    train = spark.createDataFrame([(k, "the cat and the dog were here", "en") for k in range(5)] + [(k, "der hund und die katze waren hier", "de") for k in range(5, 10)] + [(11, None, "fr"), (12, "x", None)], "doc_id long, text string, lang string")
    pieces = vocabulary()
    model = fit(train.where(~held_out()), pieces)
    assert model.languages == ["de", "en"]
    texts = [None, "", "12 34 !?", "½ — 🙂", "the dog", "und der hund", "x" * 100_000, "the dog"]
    rows = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(rows, model, pieces).collect()}
    assert [found[k][0] for k in range(6)] == ["und", "und", "und", "und", "en", "de"]
    assert found[6][0] in ("en", "de") and found[4] == found[7]
    assert all(0 <= s <= 1 for _, s in found.values())
    nothing = fit(train.where("false"), pieces)
    assert {r.lang_pred for r in identify(rows, nothing, pieces).collect()} == {"und"}
    assert identify(rows.where("false"), model, pieces).count() == 0


def test_long_runs_are_learned_from():
    """Every byte of a run is in one piece, however long the run; short ones by hand."""
    pieces = [b" ", b" a", b"a", b"ab", b"b", b"bab"]
    chances = np.array([[0.1], [0.2], [0.15], [0.25], [0.05], [0.25], [0.0]])
    sizes = np.array([*map(len, pieces), 0])
    for text in (b"ab", b"ab" * 20, b"ab" * 45, b"abb" * 3000):
        data = np.frombuffer(text, np.uint8)
        counts = SegmentModel(pieces, ["x"], chances).expected_counts(data, Words(data, np.array([0, len(data)]), LETTER_WORDS))
        assert np.isclose(sizes @ counts[:, 0], len(text) + 1)
        assert np.isclose(counts[0, 0] + counts[1, 0], 1)
        if text == b"ab":
            assert np.isclose(counts[1, 0], 0.2 * 0.05 / (0.2 * 0.05 + 0.1 * (0.15 * 0.05 + 0.25)))
