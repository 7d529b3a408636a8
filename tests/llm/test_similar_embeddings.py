"""Embedding links against all cosines."""

import os

import numpy as np

from tests.conftest import data_root
from vellum.llm import similar_embeddings as module
from vellum.llm.similar_embeddings import similar_embeddings


def expected_links(vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = units @ units.T >= 0.95
    np.fill_diagonal(alike, False)
    return alike


def test_all_links_of_the_sample_table(spark, monkeypatch):
    monkeypatch.setattr(module, "CELL_ROWS", 100)
    monkeypatch.setattr(module, "BLOCK_ROWS", 300)
    df = spark.read.parquet(os.path.join(data_root(), "sf0.1", "embeddings.parquet"))
    rows = df.select("vec_id", "embedding").toPandas()
    alike = expected_links(np.array(rows["embedding"].tolist(), np.float64))
    expected = dict(zip(rows["vec_id"], alike.sum(1), strict=True))
    found = {r.vec_id: r.n_links for r in similar_embeddings(df).collect()}
    assert set(found) == set(expected)
    assert found == expected


def test_every_link_in_few_dimensions(spark, monkeypatch):
    """Vectors made up for the test: with few dimensions, many pairs lie across the border of two cells."""
    monkeypatch.setattr(module, "CELL_ROWS", 50)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 4))
    vectors = np.concatenate([vectors, vectors[:500] + 0.1 * rng.normal(size=(500, 4))])
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in similar_embeddings(df).collect()}
    assert [found[k] for k in range(len(vectors))] == expected_links(vectors).sum(1).tolist()
    assert sum(r.n_links for r in similar_embeddings(df, margin=0.05).collect()) < sum(found.values())


def test_odd_vectors(spark):
    a, b = [1.0, 0.0], [0.99, 0.05]
    rows = [(1, a), (2, b), (3, a), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0, 0.0, 0.0]), (9, [1e300, 0.0]), (None, a), (10, []), (11, [-1.0, 0.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_embeddings(df).collect()}
    assert len(found) == len(rows)
    assert [found[k] for k in (1, 2, 3, 9)] == [(3, 1, True), (3, 1, False), (3, 1, False), (3, 1, False)]
    assert all(found[k] == (0, k, True) for k in (4, 5, 6, 7, 8, 10, 11))
    assert found[None] == (0, None, True)
    assert similar_embeddings(df.where("false")).count() == 0


def test_blocks_hold_bounded_rows_whatever_the_cells(monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 100)
    sizes = [(4, 0, 60), (4, 1, 30), (4, 2, 30), (4, 3, 950), (4, 4, 10), (8, 0, 5)]
    packed = module.pack_cells(sizes)
    assert [p[:2] for p in packed] == [s[:2] for s in sizes]
    held = {}
    for (width, cell, block, parts), (_, _, rows) in zip(packed, sizes, strict=True):
        for part in range(block, block + parts):
            held[width, part] = held.get((width, part), 0) + rows / parts
    assert max(held.values()) <= 100
    assert sorted(held) == [(4, k) for k in range(13)] + [(8, 0)]


def test_many_tiles_of_near_copies_are_one_group(spark):
    """Vectors made up for the test: one direction with a little noise, in more rows than a tile holds."""
    rng = np.random.default_rng(5)
    vectors = np.concatenate([np.ones((2300, 8)) + 0.01 * rng.normal(size=(2300, 8)), rng.normal(size=(200, 8))])
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in similar_embeddings(df).collect()}
    assert [found[k].n_links for k in range(len(vectors))] == expected_links(vectors).sum(1).tolist()
    assert {found[k].component_id for k in range(2300)} == {0}
