"""Spark text jobs against direct Python versions on the sf0.01 tables.

The Python versions follow the written rules one document or word at a time
(and, for lemmas, generate candidates forward instead of inverting them), so
agreement checks the Spark expressions and joins, not a copy of them.
"""

import re
import unicodedata

import duckdb
import pytest

from vellum.operators.wordforms import LEMMA_RULES
from vellum.plans import text


def table(base, name, sql="*"):
    return duckdb.connect().execute(f"SELECT {sql} FROM read_parquet('{base}/{name}.parquet')").fetchall()


def py_lemma(token, pos, lexicon, exceptions):
    keep = lexicon.get(pos, set())
    cands = [token]
    exc = exceptions.get((token, pos))
    if exc:
        cands += sorted(exc)
    else:
        for suffix, repl in LEMMA_RULES[pos]:
            if token.endswith(suffix):
                cands.append(token[: len(token) - len(suffix)] + repl)
    kept = [c for c in cands if c in keep]
    return min(kept, key=lambda c: (len(c), c)) if kept else token


@pytest.mark.parametrize("pos", ["n", "v", "a"])
def test_lemmas(spark, sf001, pos):
    lexicon = {}
    for lemma, p in table(sf001, "lexicon", "lemma, pos"):
        lexicon.setdefault(p, set()).add(lemma)
    exceptions = {}
    for form, p, lemma in table(sf001, "lemma_exceptions", "form, pos, lemma"):
        exceptions.setdefault((form, p), set()).add(lemma)
    got = {r.token: r.lemma for r in text.lemmas_query(spark, sf001, pos).collect()}
    assert got
    for token, lemma in got.items():
        assert lemma == py_lemma(token, pos, lexicon, exceptions), token


CLOSERS = "\"')]}”’»"


def py_sentences(doc, abbreviations):
    """Scan for ends: marks, closers, then white space, unless abbreviation or initial."""
    if doc is None:
        return []
    out, start, i, n = [], 0, 0, len(doc)
    while i < n:
        if doc[i] in ".?!":
            j = i
            while j < n and doc[j] in ".?!":
                j += 1
            k = j
            while k < n and doc[k] in CLOSERS and k - j < 16:
                k += 1
            if k < n and doc[k].isspace():
                tok_start = k
                while tok_start > 0 and not doc[tok_start - 1].isspace():
                    tok_start -= 1
                token = doc[tok_start:k]
                blocked = token.endswith(".") and (
                    token.lower() in abbreviations or (len(token) == 2 and token[0].isalpha())
                )
                if not blocked:
                    piece = doc[start:k].strip()
                    if piece:
                        out.append(piece)
                    while k < n and doc[k].isspace():
                        k += 1
                    start = k
            i = k if k > i else i + 1
        else:
            i += 1
    tail = doc[start:].strip()
    if tail:
        out.append(tail)
    return out


def test_sentence_split(spark, sf001):
    abbreviations = {w.lower() for (w,) in table(sf001, "abbreviations", "word")}
    docs = table(sf001, "passages", "passage_id, text")
    want = {(pid, i): s for pid, doc in docs for i, s in enumerate(py_sentences(doc, abbreviations))}
    got = {(r.passage_id, r.sent_idx): r.sentence for r in text.sentence_split_query(spark, sf001).collect()}
    assert got == want


def test_whitespace_and_wordpunct(spark, sf001):
    docs = table(sf001, "passages", "passage_id, text")
    ws = {(pid, i): t for pid, doc in docs if doc for i, t in enumerate(doc.split())}
    got = {(r.passage_id, r.tok_idx): r.token for r in text.whitespace_tokens_query(spark, sf001).collect()}
    assert got == ws

    def word_char(c):
        return c == "_" or unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"

    def wordpunct(doc):
        out, cur, kind = [], "", None
        for c in doc:
            if c.isspace():
                k = None
            else:
                k = "w" if word_char(c) else "p"
            if k != kind and cur:
                out.append(cur)
                cur = ""
            if k is not None:
                cur += c
            kind = k
        if cur:
            out.append(cur)
        return out

    wp = {(pid, i): t for pid, doc in docs if doc for i, t in enumerate(wordpunct(doc))}
    got = {(r.passage_id, r.tok_idx): r.token for r in text.wordpunct_tokens_query(spark, sf001).collect()}
    assert got == wp


MONTHS = "January February March April May June July August September October November December".split()
NUMBER = r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?"
FORMS = [
    ("DATE", "(?:" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}"),
    ("DATE", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("TIME", r"[0-9]{1,2}:[0-9]{2} (?:a\.m\.|p\.m\.|am|pm)"),
    ("MONEY", r"\$" + NUMBER),
    ("MONEY", NUMBER + r" (?:million dollars|dollars|euros)"),
    ("PERCENT", NUMBER + r"(?:%| percent)"),
]


def py_patterns(doc, longest=64):
    """Left to right; at each start the longest full match of any form wins."""
    def edge(c):
        return c.isalpha() or c.isdigit()

    compiled = [(kind, re.compile(form)) for kind, form in FORMS]
    out, i = [], 0
    while i < len(doc):
        best = None
        if (i == 0 or not edge(doc[i - 1])) and (doc[i].isdigit() or doc[i] == "$" or doc[i].isupper()):
            for j in range(min(len(doc), i + longest), i, -1):
                if j < len(doc) and edge(doc[j]):
                    continue
                piece = doc[i:j]
                kind = next((k for k, rx in compiled if rx.fullmatch(piece)), None)
                if kind:
                    best = (kind, piece)
                    break
        if best:
            out.append((i, best[0], best[1]))
            i += len(best[1])
        else:
            i += 1
    return out


def test_review_length_profile(spark, sf001):
    from vellum.plans import sentiment

    splits = {}
    for s, n, nulls in duckdb.connect().execute(
        f"SELECT split, count(*), count(*) FILTER (WHERE text IS NULL) FROM read_parquet('{sf001}/reviews.parquet') GROUP BY split"
    ).fetchall():
        splits[s] = (n, nulls)
    clean = {r.review_id: r.clean_text for r in sentiment.clean_review_text_query(spark, sf001).collect()}
    split_of = dict(table(sf001, "reviews", "review_id, split"))
    words = {}
    for rid, txt in clean.items():
        if txt is not None:
            words.setdefault(split_of[rid], []).append(len(txt.split()))
    for r in sentiment.review_length_profile_query(spark, sf001).collect():
        assert (r.reviews, r.null_text) == splits[r.split]
        w = words[r.split]
        assert (r.min_words, r.max_words) == (min(w), max(w))
        assert r.mean_words == pytest.approx(sum(w) / len(w))
        assert r.max_ids <= 512 and (r.truncated > 0) == (r.max_ids == 512)
