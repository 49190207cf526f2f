import math

import numpy as np
import pytest

from feedfold.llm import inner_product


def expected(vectors, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    rows = []
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
            rows += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(rows)


@pytest.mark.parametrize("rows", [0, 7, 700])
def test_equals_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(inner_product, "SLICE_ROWS", 200)
    monkeypatch.setattr(inner_product, "STEP", 64)
    rng = np.random.default_rng(3)
    vectors = {i: (rng.normal(size=24) * rng.choice([0.1, 1, 2])).round(1).tolist() for i in range(rows)}
    odd = {1: None, 2: [None, 1.0], 3: [float("nan")], 4: [float("inf")], 5: [1.0, -2.5], 6: [], 40: [0.5], 60: vectors.get(61)}
    vectors |= {i: v for i, v in odd.items() if i < rows}
    table = spark.createDataFrame([(i, v, 0.0) for i, v in vectors.items()], "vec_id long, embedding array<double>, norm double")
    whole = inner_product.whole_vectors(table)
    found = inner_product.top_k(whole, whole.where("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, found)) == expected(vectors, 20)


def test_repeated_rows_count_once(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-3, 4, 4).astype(float).tolist() for i in range(60)}
    table = spark.createDataFrame([*vectors.items(), *vectors.items(), (0, vectors[0])], "vec_id long, embedding array<double>")
    whole = inner_product.whole_vectors(table)
    found = inner_product.top_k(whole, whole.where("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, found)) == expected(vectors, 20)


def test_embeddings(spark, sf0001):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    assert sorted(map(tuple, inner_product.nearest_vectors(spark, sf0001).collect())) == expected(vectors, 20)
