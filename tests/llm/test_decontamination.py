"""Benchmark passages against a search of every window in every document."""

import random
import re

from vellum.llm.decontamination import WINDOW, find_benchmark_text


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(doc, items):
    own, hit, found = words(doc), set(), set()
    for item, text in items:
        theirs = words(text)
        size = min(WINDOW, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else ()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(own), len(hit), found


def test_matches_equal_a_search_of_all_windows(spark):
    rng = random.Random(8)

    def some(n):
        return " ".join(rng.choices(["the", "A", "é", "x1", "of", "on"], k=n))

    items = [(k, some(rng.choice([12, 25, 40]))) for k in range(20)] + [(90, None), (91, "?!"), (92, "x1, the of ON é"), (93, "Zulu"), (3, some(14)), (None, some(13))]
    docs = []
    for k in range(150):
        parts = [some(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            text = (rng.choice(items)[1] or "").split()
            a = rng.randrange(len(text) + 1)
            parts += [" ".join(text[a:]).upper(), rng.choice(["zulu", "-", some(5)])]
        docs.append((k, " ".join(parts), "clash"))
    docs += [(900, None, ""), (901, "", ""), (902, "a b " * 60_000 + items[0][1], "")]
    df = spark.createDataFrame(docs, "doc_id long, text string, n_hit string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**7, 300):
        found = {r.doc_id: r for r in find_benchmark_text(df, benchmark, block_characters=block).collect()}
        assert len(found) == len(docs)
        for key, text, _ in docs:
            row = found[key]
            assert (row.n_words, row.n_hit, {m["item_id"] for m in row.matches}) == plain(text, items)
            for m in row.matches:
                assert any(words(text)[m["start"] :][: m["length"]] == words(t)[m["item_start"] :][: m["length"]] for i, t in items if i == m["item_id"])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(docs, none).first()["n_hit"] == 0
    assert find_benchmark_text(docs.where("false"), none).count() == 0
