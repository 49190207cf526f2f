import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedfold.llm import suffix_dedup


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(b"ab\x00\xff"), max_size=60).map(bytes))
def test_suffix_array_equals_plain_sorting(text):
    assert suffix_dedup.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def expected(texts):
    found, size = defaultdict(int), suffix_dedup.WINDOW
    data = {i: (t or "").encode() for i, t in texts.items()}
    for text in data.values():
        for i in range(len(text) - size + 1):
            found[hashlib.md5(text[i:i + size]).digest()] += 1
    rows = {}
    for key, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - size + 1):
            if found[hashlib.md5(text[i:i + size]).digest()] > 1:
                gone[i:i + size] = True
        gone = gone[:-1]
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
        rows[key] = (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace"))
    return rows


def odd_texts():
    """Made-up texts: passages that overlap, repeat within a text, or differ in single letters."""
    rng = np.random.default_rng(5)

    def words(n):
        return "".join(rng.choice(list("abcdefgh é"), n))
    common, other = words(900), words(500)
    texts = [None, "", "short", common[:399], common, "x" + common, common[100:700] + other, other + other[:450] + words(50),
             "a" * 900, "ab" * 300, words(700) + common + words(300), common[:450] + "#" + common[451:], words(3000)]
    texts += [words(150) + common[i % 3 * 20:600 + i] + words(150) for i in range(40)]
    long = words(20_000)
    return dict(enumerate([*texts, long, long, long[:9000] + "!" + long[9000:]]))


@pytest.mark.parametrize("block", [600, 5])
def test_equals_brute_force(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK_RUNS", block)
    texts = odd_texts()
    rows = [(i, t, i) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, start int").write.parquet(f"{tmp_path}/documents.parquet")
    found = suffix_dedup.repeated_passages(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(texts)


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = suffix_dedup.repeated_passages(spark, sf0001).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(texts)


def test_no_documents(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_passages_count_words(spark):
    def words(mark, n):
        return " ".join(f"{mark}{i}" for i in range(n))
    long, short, signs = words("a", 51), words("b", 50), "".join(chr(0x4E00 + i) for i in range(60))
    assert len(long.encode()) < suffix_dedup.WINDOW
    texts = [f"one {long} two", f"({long.replace(' ', '\n')}), three", f"four {short} five", f"six {short} seven",
             f"eight {signs}", f"nine {signs}.", None, long + " " + words("c", 9)]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, doc_id long")
    found = suffix_dedup.remove_passages(docs, 51)
    assert found.columns == docs.columns
    left = {r.doc_id: r.text for r in found.collect()}
    assert left == {0: "one two", 1: "three", 2: texts[2], 3: texts[3], 4: "eight ", 5: "nine .", 6: "", 7: words("c", 9)}


@pytest.mark.parametrize("block", [600, 5])
def test_repeated_rows_are_no_copies(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK_RUNS", block)
    texts = odd_texts()
    docs = spark.createDataFrame(list(texts.items()) * 2, "doc_id long, text string")
    found = suffix_dedup.remove_repeats(docs).collect()
    assert len(found) == 2 * len(texts)
    assert {(r.doc_id, hashlib.sha256(r.kept).hexdigest()) for r in found} == {(i, e[3]) for i, e in expected(texts).items()}


def test_passages_go_whatever_other_columns_are_named(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text + " first", "a", 1, None), (2, text + " second", "b", 2, "x"), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, row int, key string")
    found = suffix_dedup.remove_passages(docs, 51)
    assert found.dtypes == docs.dtypes
    assert sorted(map(tuple, found.collect())) == [(1, "first", "a", 1, None), (2, "second", "b", 2, "x"), (3, "", None, None, None)]
