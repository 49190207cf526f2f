import hashlib
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from feedfold.llm import exact_dedup


@settings(max_examples=60, deadline=None)
@given(st.binary(max_size=300), st.binary(max_size=300))
def test_fingerprints_combine(first, second):
    whole = exact_dedup.fingerprint(first + second)
    assert whole == exact_dedup.combine(
        exact_dedup.fingerprint(first), exact_dedup.fingerprint(second), len(second))


def test_long_texts_hash_in_chunks():
    data = bytes(range(256)) * 1000
    values = [0, 0]
    for i, (base, prime) in enumerate(zip(exact_dedup.BASES, exact_dedup.PRIMES.tolist(), strict=True)):
        for b in data:
            values[i] = (values[i] * base + b + 1) % prime
    assert exact_dedup.fingerprint(data) == tuple(values)


def check(rows, texts):
    groups = defaultdict(list)
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    for i, text in plain.items():
        groups[text].append(i)
    assert len(rows) == len(texts)
    for row in rows:
        group = groups[plain[row.doc_id]]
        assert row.group_size == len(group)
        assert row.keep_id == min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()


def test_odd_texts(spark):
    long = "long text " * 20_000
    texts = dict(enumerate(["a b", "ab", "a  b", None, "", " \n", "é", "é", "a b", long, long + " ", long[:-2] + "T"]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_bytes int")
    check(exact_dedup.exact_groups(docs).collect(), texts)
    assert exact_dedup.exact_groups(docs.limit(0)).collect() == []


def test_equal_fingerprints_of_different_texts_stay_apart(spark, monkeypatch):
    texts = dict(enumerate(["aaa", "bbb", "aaa", "bbb", "ccc"]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    real = exact_dedup.fingerprints(docs)
    same = real.withColumns({"print_a": real.n_bytes * 0, "print_b": real.n_bytes * 0})
    monkeypatch.setattr(exact_dedup, "fingerprints", lambda _: same)
    check(exact_dedup.exact_groups(docs).collect(), texts)


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    check(exact_dedup.exact_duplicates(spark, sf0001).collect(), texts)
