import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedfold.llm import near_dedup


def shingles(text):
    words = [w for w in (re.sub(r"[\W_]+", "", w.lower()) for w in re.split(r"[ \t\n\v\f\r]+", text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """Union-find over all pairs with a Jaccard similarity of 0.8 or more."""
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {i: root(i) for i in texts}


def made_up_texts():
    """Made-up texts: copies with a few changed words, chains of edits, and unrelated ones."""
    rng = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(4000)])
    texts = [None, "", "...", "one two", "One, two!", "one", "a b c d e", "a b c d e f"]
    for size in (30, 200, 1500):
        for _ in range(4):
            base = rng.choice(words, size)
            texts.append(" ".join(base))
            for changes in (1, 2, size // 60, size // 35, size // 25):
                copy = base.copy()
                copy[rng.integers(0, size, changes)] = "changed"
                texts.append(", ".join(copy).upper())
                if changes == 2:
                    base = copy
    common = rng.choice(words, 300)
    texts += [" ".join(np.where(rng.random(300) < 0.01, "x", common)) for _ in range(60)]
    return dict(enumerate(texts))


def links(texts):
    """How many other texts each one has a Jaccard similarity of 0.8 or more with."""
    sets = {i: shingles(t) for i, t in texts.items()}
    return {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items() if a) for i, a in sets.items()}


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SETS, 7])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, size int")
    rows = near_dedup.near_groups(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == expected(texts)
    sizes = {}
    for r in rows:
        sizes[r.class_id] = sizes.get(r.class_id, 0) + 1
    assert all(r.group_size == sizes[r.class_id] for r in rows)
    assert {r.doc_id: r.n_links for r in rows} == links(texts)


def test_repeated_rows_count_as_copies(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (1, text), (2, text + " more"), (3, None), (3, None)]
    found = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 2), (1, 1, 3, 2), (2, 1, 3, 2), (3, 3, 1, 0), (3, 3, 1, 0)]


def test_shared_shingles_do_not_depend_on_the_parts(monkeypatch):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 400, n)) for n in (1, 50, 200, 200, 300)]
    i, j = np.triu_indices(len(sets), 1)
    monkeypatch.setattr(near_dedup, "CODES", 64)
    monkeypatch.setattr(near_dedup, "PAIRS", 3)
    found = near_dedup.common_shingles(pa.array([s.tolist() for s in sets]), i, j)
    assert found.tolist() == [len(np.intersect1d(sets[a], sets[b])) for a, b in zip(i, j, strict=True)]


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = near_dedup.near_duplicates(spark, sf0001).collect()
    assert {r.doc_id: r.class_id for r in rows} == expected(texts)


def test_signatures_do_not_depend_on_the_parts(monkeypatch):
    values = np.random.default_rng(0).integers(0, 1 << 63, 1000, np.uint64)
    bounds = np.array([0, 3, 3, 500, 999, 1000])
    whole = near_dedup.signatures(values, bounds)
    monkeypatch.setattr(near_dedup, "PART", 64)
    assert (near_dedup.signatures(values, bounds) == whole).all()


def test_no_documents(spark):
    assert near_dedup.near_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
