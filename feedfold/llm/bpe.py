"""Byte-pair encoding and decoding with an index from each pair to all its positions.

The words of a block of texts are laid out in one array of symbols.  An index maps every active
pair to the positions where it stands; pairs are merged in ascending rank, each at all of its
positions at once, and only the lists of the pairs next to a merge change.  A pair that holds a
merged symbol always ranks after the merge that made it, so one ascending pass equals merging
word by word.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedfold.llm.text import WordIds, id_and_text, spread, text_blocks

VOCABULARY = "word_bpe_49k.json"


def vocabulary_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word BPE in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _char_class(kind: str) -> str:
    """Characters below U+0300 of one general category; their class is the same in all versions."""
    return "".join(re.escape(chr(c)) for c in range(0x300) if unicodedata.category(chr(c))[0] == kind)


LETTERS, NUMBERS = _char_class("L"), _char_class("N")
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]"
                    f"|[^\\t-\\r \\x85\\xa0{LETTERS}{NUMBERS}]+")
#: L for letters, N for numbers and P for all else, which is never white space within a word.
ASCII_KINDS = np.array([ord(k if (k := unicodedata.category(chr(c))[0]) in "LN" else "P") for c in range(128)], np.uint8)


class PairIndexEncoder:
    """Encodes words as the tokenizer file says, merging through an index of pair positions."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        library = Tokenizer.from_str(spec)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = self._byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        keys = (self.left << 32) | self.right
        self.rank_order = np.argsort(keys, kind="stable").astype(np.min_scalar_type(len(keys)))  # 16 bits sort fastest
        self.keys = np.append(keys[self.rank_order], np.iinfo(np.int64).max)  # no pair has the last key

    @staticmethod
    def _byte_letters() -> list[str]:
        """The printable letter that byte-level vocabularies write for each byte value."""
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = iter(range(0x100, 0x200))
        return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]

    def _pieces(self, word: str) -> list[str]:
        """Split a word without added tokens into the pieces that merges never cross."""
        if word.isascii() or max(word) < "\u0300":
            return PIECES.findall(word.lower())
        normal = self.normalizer.normalize_str(word)
        return [normal[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(normal)]

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all words in order."""
        odd = pc.or_(pc.invert(pc.string_is_ascii(words)), pc.match_substring_regex(words, "'|<\\|"))
        plain, others = pc.ascii_lower(words.filter(pc.invert(odd))), words.filter(odd).to_pylist()
        data, sizes, ends = self._cut_plain(plain)
        pieces, special = [], {}
        counts = np.zeros(len(others), np.int64)
        for i, word in enumerate(others):
            if "<|" in word and self.added_pattern.search(word):
                special[i] = np.concatenate([
                    np.array([self.added[part]], np.int32) if part in self.added else self.encode(pa.array([part]))[1]
                    for part in self.added_pattern.split(word) if part])
                continue
            found = [piece.encode() for piece in self._pieces(word)]
            pieces += found
            counts[i] = sum(map(len, found))
        more = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols, alive = self._merge(np.concatenate([data, np.frombuffer(b"".join(pieces), np.uint8)]),
                                     np.concatenate([ends, len(data) + np.cumsum(more)]))
        kept = np.concatenate([[0], np.cumsum(alive)])
        lengths = np.diff(kept[np.concatenate([[0], np.cumsum(np.concatenate([sizes, counts]))])])
        ids = symbols[alive].astype(np.int32)
        starts, end = np.cumsum(lengths) - lengths, len(ids)
        for i, found in special.items():
            starts[len(plain) + i], lengths[len(plain) + i] = end, len(found)
            end += len(found)
        ids = np.concatenate([ids, *special.values()])
        order = np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return lengths[order], spread(ids, starts[order], lengths[order])

    @staticmethod
    def _cut_plain(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of ASCII words without apostrophes, each word's size, and where the pieces end."""
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "")
        data = np.frombuffer(joined[0].as_buffer(), np.uint8)
        kinds = ASCII_KINDS[data]
        closes = np.append(kinds[1:] != kinds[:-1], True)[:len(data)] | (kinds == ord("N"))
        closes[np.cumsum(sizes)[sizes > 0] - 1] = True
        return data, sizes, np.flatnonzero(closes) + 1

    def _merge(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all pieces at once; returns the symbols and which positions still hold one."""
        n = len(data)
        symbols = np.append(self.inner[data], np.int32(-1)).astype(np.int64)
        symbols[ends - 1] = self.last[data[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = after[n] = n  # there stands -1, which is in no pair
        before[np.concatenate([[0], ends[:-1]]).astype(np.int64)] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            keys = (symbols[positions] << 32) | symbols[after[positions]]
            at = self.keys.searchsorted(keys)
            found = (self.keys[at] == keys).nonzero()[0]
            if len(found) == 0:
                return
            ranks = self.rank_order[at[found]]
            order = ranks.argsort(kind="stable")
            positions, ranks = positions[found[order]], ranks[order]
            cuts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:], strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(positions[a:b])

        if n:
            add(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            here = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            there = after[here]
            left, right = self.left[rank], self.right[rank]
            stands = (symbols[here] == left) & (symbols[there] == right)
            here, there = here[stands], there[stands]
            if left == right and len(here) > 1:  # in a run of one symbol every second pair merges
                begins = np.concatenate([[True], here[1:] != there[:-1]])
                run = np.maximum.accumulate(np.where(begins, np.arange(len(here)), 0))
                even = (np.arange(len(here)) - run) % 2 == 0
                here, there = here[even], there[even]
            if len(here) == 0:
                continue
            beyond, ahead = after[there], before[here]
            symbols[here], symbols[there] = self.merged[rank], -1
            after[here] = beyond
            before[beyond] = here
            add(np.concatenate([ahead, here]))
        return symbols[:n], symbols[:n] >= 0


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids of the whole text) for each row.

    A null or empty text has no ids; repeated rows are encoded each; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(PairIndexEncoder(shared.value).encode)
        for block in text_blocks(batches):
            bounds, ids = word_ids(block["text"])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([block["doc_id"], lists], ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """Add ``text``: the tokens of ``ids`` with a space between, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = json.loads(shared.value)
        names = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
        tokens = pa.array(sorted(names, key=names.get))
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                lists = part["ids"]
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
                words = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens.take(lists.flatten()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pc.binary_join(words, " ")],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; token counts and digests of both."""
    spec = vocabulary_json()
    both = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), spec), spec)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
