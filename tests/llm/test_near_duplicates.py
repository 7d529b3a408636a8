"""Near-duplicates and components against brute force."""

import random
import re

import numpy as np
import pytest

import vellum.llm.near_duplicates as near_duplicates_module
from vellum.llm.components import connected_components
from vellum.llm.near_duplicates import _bands, near_duplicates, signature
from vellum.llm.staging import Staging


def reach(nodes, edges):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_random_graph(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)] + [(k, k + 1) for k in range(200, 240)]
    df = spark.createDataFrame(edges, "a long, b long")
    found = {r.node: r.component for r in connected_components(df, Staging(spark, "test")).collect()}
    proper = [e for e in edges if e[0] != e[1]]
    nodes = {n for e in proper for n in e}
    assert found == reach(nodes, proper)
    assert connected_components(df.where("false"), Staging(spark, "test")).count() == 0


def shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i : i + 3]) for i in range(len(own) - 2)} or ({tuple(own)} if own else set())


@pytest.mark.parametrize("paired_rows", [12, 2])
def test_links_equal_brute_force(spark, monkeypatch, paired_rows):
    monkeypatch.setattr(near_duplicates_module, "PAIRED_ROWS", paired_rows)
    monkeypatch.setattr(near_duplicates_module, "BLOCK_ROWS", 4)
    rng = random.Random(9)
    texts = []
    for _ in range(12):
        first = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([20, 60, 120]))]
        group = [first]
        for _ in range(12):
            copy = list(rng.choice(group))
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            group.append(copy)
        texts += [" ".join(g).upper() if rng.random() < 0.2 else "  ".join(g) for g in group]
    texts += [None, "", " \n", "One", "one", "one two", "ONE two", "two one"]
    rng.shuffle(texts)
    rows = [(3 * k + 1, t, "clash") for k, t in enumerate(texts)]
    sets = {k: shingles(t) for k, t, _ in rows}
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = reach(sets, edges)
    df = spark.createDataFrame([*rows, (None, texts[0], ""), rows[5]], "doc_id long, text string, component_id string")
    found = near_duplicates(df, words=3, percent=85).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        if row.doc_id is None:
            assert (row.component_id, row.kept) == (None, True)
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), expected[row.doc_id], expected[row.doc_id] == row.doc_id)
    assert near_duplicates(df.where("false")).count() == 0


@pytest.mark.parametrize("percent, apart", [(80, 10), (85, 15)])
def test_pairs_at_the_threshold_share_a_band(percent, apart):
    rng = np.random.default_rng(4)
    union = rng.integers(0, 2**64, (6000, 100 if percent == 80 else 200), np.uint64)
    only = union.shape[1] * (100 - percent) // 200
    one, two = (_bands(np.stack([signature(s) for s in side]), percent) for side in (union[:, only:], union[:, : union.shape[1] - only]))
    assert (~(one == two).any(1)).sum() <= 5
