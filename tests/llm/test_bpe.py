import hashlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedfold.llm import bpe
from feedfold.llm.text import WordIds

# Made-up texts for the test: contractions, runs, accents, special tokens and odd white space.
TEXTS = ["", None, "  Hello   WORLD, it's the year 2024!!! ", "aaaaaaa aaaa aaaaaa", "x" * 3000,
         "Émile déjà-vu ß ŉ İstanbul ΑΣΑΣ été  nbsp\x1cfs\x85nel", "日本語のテキスト 👩‍👩‍👧 ½²",
         "a<|endoftext|>b <|startoftext|>", "we'll they're I'd'dd 'll", "don't\tstop\nnow\r\n", "the the the"]


def test_ids_and_decoded_text_equal_the_library(spark):
    spec = bpe.vocabulary_json()
    library = Tokenizer.from_str(spec)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = bpe.decode(bpe.encode(docs, spec), spec).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, TEXTS[row.doc_id]
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_documents_round_trip(spark, sf0001):
    library = Tokenizer.from_str(bpe.vocabulary_json())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = bpe.token_round_trip(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_no_documents(spark):
    spec = bpe.vocabulary_json()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, spec), spec).collect() == []


def test_plain_words_are_cut_in_bulk(monkeypatch):
    spec = bpe.vocabulary_json()
    encoder, library, singly = bpe.PairIndexEncoder(spec), Tokenizer.from_str(spec), []
    cut = encoder._pieces
    monkeypatch.setattr(encoder, "_pieces", lambda word: singly.append(word) or cut(word))
    letters = np.random.default_rng(5).choice(list("aaeiTHnst019.,-!(<|>"), (3000, 7))
    words = ["", *("".join(row) for row in letters), "don't", "été", "x<|endoftext|>'s", "\x1f~", "<|"]
    lengths, ids = encoder.encode(pa.array(words))
    for word, found in zip(words, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        assert found.tolist() == library.encode(word, add_special_tokens=False).ids, word
    assert {"don't", "été"} <= set(singly)
    assert all("'" in word or "<|" in word or not word.isascii() for word in singly)


def test_known_words_are_not_encoded_again():
    asked = []

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        asked.append(words.to_pylist())
        lengths = np.array([len(word) for word in asked[-1]], np.int64)
        return lengths, np.frombuffer("".join(asked[-1]).encode(), np.uint8).astype(np.int32)

    word_ids = WordIds(encode, limit=3)
    for texts, fresh in ((["a bc", "", "bc"], ["a", "bc", ""]), (["bc a"], []), (["bc def"], ["def"]),
                         (["def bc a"], ["a"]), (["p q r s"], ["p", "q", "r", "s"]), (["s r"], ["s"])):
        bounds, ids = word_ids(pa.array(texts))
        assert asked[-1] == fresh
        assert [bytes(ids[a:b].tolist()).decode() for a, b in zip(bounds, bounds[1:], strict=False)] == [
            text.replace(" ", "") for text in texts]
