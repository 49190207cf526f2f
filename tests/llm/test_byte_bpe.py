"""Byte-level encoding against the tiktoken library, and exact round trips, chunks included."""

import random
from itertools import pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedfold.llm import byte_bpe

RANKS = byte_bpe.read_ranks()
LIBRARY = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.parse_ranks(RANKS), special_tokens={})
# Made-up texts around the split pattern's rules.
TEXTS = ["", " ", "  ", "a", "It's we'll 'tis ''s !'s they're'd 'rex 'v", " 'll\n'll\t's", "a  b   c\n\n d \n", "x y 　z", "naïve 42nd ٣ Ⅷ 漢字kana",
         "<|endoftext|>", "\x00՘ \U0001f600'm", "end's", "end'", "tabs\t\tand \t mixed  "]
MEMO = byte_bpe.piece_memo(RANKS)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("'strevmld aé1٣!?\n\t  漢😀"), max_size=12), max_size=5))
def test_equals_the_library_on_any_text(texts):
    bounds, ids = byte_bpe.encode_texts(MEMO, texts)
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [LIBRARY.encode_ordinary(t) for t in texts]


def test_every_row_survives(spark):
    rows = [*enumerate(TEXTS), (1, " "), (99, None)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, ids string, data string")
    got = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    expected = sorted((i, LIBRARY.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)
    assert sorted((r.doc_id, r.ids, bytes(r.data)) for r in got) == expected
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


@pytest.mark.parametrize("chunk,overlap", [(40, 16), (64, 30)])
def test_long_texts_are_stitched_where_boundaries_meet(spark, monkeypatch, chunk, overlap):
    monkeypatch.setattr(byte_bpe, "CHUNK", chunk)
    monkeypatch.setattr(byte_bpe, "OVERLAP", overlap)
    picked = random.Random(5)
    parts = ["word", " ", "  ", "\n\n", "'ll", "'", "s", "12", " é", "!?", "漢字", "a" * 90, " " * 70, "😀"]
    texts = ["".join(picked.choices(parts, [9, 9, 2, 1, 2, 1, 3, 2, 2, 2, 1, .1, .1, 1], k=picked.randrange(1, 250))) for _ in range(150)]
    texts += ["x" * 1000, " " * 1000, "y" * (chunk + 1), texts[0]]
    docs = spark.createDataFrame([(i % 153, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = sorted((r.doc_id, r.ids) for r in byte_bpe.encode(docs, RANKS).collect())
    assert got == sorted((i % 153, LIBRARY.encode_ordinary(t)) for i, t in enumerate(texts))
    long = docs.selectExpr("doc_id as row", "doc_id", "text").where(f"length(text) > {4 * chunk}")
    assert byte_bpe.long_text_cuttings(long).count() > 2 * long.count()
