"""Held-out accuracy of the learned scores, and their odd cases."""

import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedfold.llm import quality, toxicity
from feedfold.llm.text import word_codes


def auc(scores, labels):
    order = np.argsort(scores, kind="stable")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(len(scores))
    ones = np.asarray(labels) == 1
    return (ranks[ones].sum() - ones.sum() * (ones.sum() - 1) / 2) / (ones.sum() * (~ones).sum())


@pytest.fixture(scope="module")
def sf01(sf0001):
    return sf0001.replace("sf0.001", "sf0.1")


@pytest.mark.parametrize(("query", "label", "least"), [(quality.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_held_out_documents(spark, sf01, query, label, least):
    scored = query(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert scored["score"].between(0, 1).all()
    assert auc(scored["score"].to_numpy(), scored[label].to_numpy()) >= least
    assert (scored["predicted"] == scored[label]).mean() >= 0.95


@pytest.mark.parametrize("query", [quality.quality_scores, toxicity.toxicity_scores])
@pytest.mark.parametrize("labelled", [0, 60])
def test_odd_texts_get_scores(spark, tmp_path, query, labelled):
    texts = [None, "", " ", "x" * 100_000, "one", "!!! ###", *(f"text {i} " * 9 for i in range(60))]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, label int, score string").write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, i % 2, i % 3 // 2) for i in range(labelled)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = query(spark, str(tmp_path)).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)


def neighbours(texts):
    bounds, codes, words = word_codes(pa.array(texts))
    slots = np.frombuffer(b"".join(quality.word_slots(words)), np.int32).reshape(-1, 3)
    return np.zeros((quality.SIZE, quality.SLOTS)), quality.random_vectors().T.copy(), bounds, codes, slots


@pytest.mark.parametrize("positions", [1, 7, 1 << 20])
def test_neighbours_add_up(monkeypatch, positions):
    monkeypatch.setattr(quality, "POSITIONS", positions)
    texts = ["", "One", "one two, one one!", "", "Three*** _ two, one -- É é", ""]
    found, vectors, *rest = neighbours(texts)
    quality.add_neighbours(found, vectors, *rest)
    expected = np.zeros_like(found)
    for text in texts:
        slots = [np.frombuffer(s, np.int32) for s in quality.word_slots(text.split())]
        for one, other in [*zip(slots, slots[1:], strict=False), *zip(slots[1:], slots, strict=False)]:
            for slot in one:
                expected[:, slot] += vectors[:, other].sum(1)
    assert np.array_equal(found, expected)


def test_neighbours_take_little_longer_than_splitting():
    # Made-up words, most of them rare.
    numbers = np.random.default_rng(3).zipf(1.2, 300_000) % 10**6
    texts = [" ".join(f"w{n:x}" for n in part) for part in np.split(numbers, 600)]
    given = neighbours(texts)

    def seconds(work):
        took = []
        for _ in range(3):
            start = time.process_time()
            work()
            took.append(time.process_time() - start)
        return min(took)
    assert seconds(lambda: quality.add_neighbours(*given)) < 8 * seconds(lambda: word_codes(pa.array(texts)))


def test_disguised_terms_and_harmless_phrases():
    found = toxicity.automaton({"idiot ": 3.0, "scum": 2.0, "trash ": 1.0})
    assert toxicity.measure("An 1d10t, іdiot!", found)[:2] == (6.0, 2)
    assert toxicity.measure("scummy idiots in a trash can", found)[:2] == (2.0, 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score(docs, labels).collect() == []
    lexicon, weights = toxicity.train(docs, labels)
    assert docs.select(toxicity.toxicity(F.col("text"), lexicon, weights)).collect() == []


def test_held_out_labels_teach_nothing(spark):
    # Made-up notes; "grubby" stands for an insult.
    rows = [(i, f"note {i} about the garden " + ("grubby fool! " if i % 2 else "and its roses ") * (1 + i % 5)) for i in range(120)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")

    def scores(turned):
        marks = [(i, mark, 1 - mark) for i in range(120) for mark in [(i + (turned and zlib.crc32(str(i).encode()) % 3 == 1)) % 2]]
        labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
        good = sorted(map(tuple, quality.score(docs, labels).collect()))
        lexicon, weights = toxicity.train(docs, labels)
        return good, sorted(map(tuple, docs.select("doc_id", toxicity.toxicity(F.col("text"), lexicon, weights)).collect()))

    for plain, turned in zip(scores(False), scores(True), strict=True):
        assert [i for i, _ in plain] == [0, *range(120)]  # a repeated row is scored like the first
        assert [s for _, s in plain] == pytest.approx([s for _, s in turned], abs=1e-4)
        assert plain[0] == plain[1]


def test_rare_terms_all_stay(spark):
    # Made-up words, each in a few toxic documents only.
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) + "qwxyz" for i in range(1500)]
    rows = [(" ".join(words), 1, i % 2) for i in range(8)] + [("plain words", 0, i % 2) for i in range(8)]
    counts = toxicity.term_counts(spark.createDataFrame(rows, "text string, label int, half int"))
    assert {w + " " for w in words} | {w[:n] for w in words for n in range(4, 9)} == set(counts["term"])


def test_disguised_letters_read_as_plain_ones():
    disguises = {"а@4α": "a", "вβ": "b", "еε3з": "e", "иυu": "u", "о0ο": "o", "ѕ5$s": "s", "т7τ": "t", "1ιі": "i"}
    for signs, letter in disguises.items():
        assert {toxicity.fold(sign) for sign in signs} == {letter}
