"""Searches and links of embeddings against brute force over made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm.pivot_index import near_duplicate_vectors
from ridgeline.llm.vector_file import top_inner_products


def test_top_k_equals_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-90, 90, (300, 12))
    vectors[200:] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    found = sorted(tuple(r) for r in top_inner_products(frame, F.col("id") % 50 == 0, 4).collect())
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:4]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert found == expected


def test_top_k_of_components_of_any_size(spark):
    draw = np.random.default_rng(9)
    vectors = [[int(x) for x in v] for v in draw.normal(size=(200, 3)) * 10.0 ** draw.integers(0, 10, (200, 1))]
    vectors[50:60] = [[300_000 * 256, 256]] * 5 + [[2**62, -(2**62), 2**61]] * 5
    frame = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.id, r.score) for r in top_inner_products(frame, F.col("id") % 5 == 0, 3).collect()}
    expected = {}
    for q in range(0, 200, 5):
        scores = [(-sum(x * y for x, y in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q and len(v) == len(vectors[q])]
        for rank, (score, i) in enumerate(sorted(scores)[:3]):
            expected[q, rank + 1] = i, -score if abs(score) < 2**63 else None
    assert found == expected


def test_links_of_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    close = base[:20] + draw.normal(size=(20, 16)) * 0.01
    rows = [(i, 1, v.tolist()) for i, v in enumerate(np.vstack([base, close, base[:5]]))]
    odd = [(100, 1, None), (101, 1, [0.0] * 16), (102, None, base[0].tolist()), (103, 1, [float("nan")] * 16), (104, 2, base[0].tolist())]
    frame = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>")
    found = {r.id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect()}
    assert len(found) == 70
    for i in range(40):
        assert found[i] == ((2 if i < 5 else 1 if i < 20 else 0), i)
    assert all(found[i] == (0, i) for i in range(100, 105))
    assert found[42] == (2, 2) and found[62] == (2, 2)


def test_a_vector_of_another_length_leaves_links_alone(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(30, 16))
    vectors = [*base, *(base + draw.normal(size=base.shape) * 0.01), np.ones(3)]
    frame = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "id long, label int, vector array<double>")
    found = {r.id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect()}
    assert found == {i: (1, i % 30) for i in range(60)} | {60: (0, 60)}


def test_links_keep_columns_of_any_name(spark):
    names = ["near", "component", "vertex", "lists", "copies", "least", "kept", "links"]
    rows = [(i, 0, [1.0, 0.1 * (i % 3)], *[f"{n}{i}" for n in names]) for i in range(30)] + [(30, 0, None, *names)]
    frame = spark.createDataFrame(rows, f"id long, label int, vector array<double>, {', '.join(n + ' string' for n in names)}")
    found = near_duplicate_vectors(frame)
    assert found.columns == [*frame.columns, "n_links", "component_id"]
    kept = {r.id: tuple(r)[: len(frame.columns)] for r in found.collect()}
    assert kept == {r[0]: r for r in rows}
