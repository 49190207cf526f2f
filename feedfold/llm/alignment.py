"""Tokens of two tokenizers lined up on the text that they cover.

One vocabulary is byte-level BPE, the other SentencePiece BPE with byte fallback.  Each token
begins at some byte of the text.  An as-of merge finds the token of the other side that covers this
byte, in both directions, and together these are all pairs of tokens that overlap.  Where tokens of
both sides begin at one byte, those before end together and form a group.

How telling a pair of ids is shows in how many documents link them.  Most links are of few, common
pairs, whose counts every task gets; the counts of the others are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedfold.llm.byte_bpe import encode_pieces, encode_texts, parse_ranks, piece_memo, read_ranks
from feedfold.llm.text import Memo, id_and_text, spread, text_blocks
from feedfold.session import run_dir

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20  # text aligned at once
COMMON_PAIRS = 1 << 18  # at most so many pairs of ids are sent to every task
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>")


class PieceEncoder:
    """Encodes texts that begin with a space by a SentencePiece model, one word at a time.

    No piece of the model goes on after white space that follows other characters, so spaces and
    the word after them are encoded on their own.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(self.library.get_piece_size())]
        if any(" " in token.lstrip(b" ").decode("utf-8", "replace") for token in self.tokens):
            raise ValueError("the model has pieces that span words")
        self.memo = Memo(self._encode_words)

    def _bytes(self, i: int) -> bytes:
        piece = self.library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word; none if its tokens' bytes differ from it."""
        found = self.library.encode([word[1:] for word in words], num_threads=1)  # the model adds the first space
        # Text that is a single space comes back without tokens, since nothing is left to encode.
        found = [ids or [self.library.piece_to_id("▁")] for ids in found]
        return [np.array(ids, np.int32).tobytes() if b"".join([self.tokens[i] for i in ids]) == word.encode() else b""
                for word, ids in zip(words, found, strict=True)]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        begins = data == ord(" ")
        begins[1:] &= data[:-1] != ord(" ")
        ends = np.cumsum([0, *(len(text.encode()) for text in texts)])
        begins[ends[:-1][np.diff(ends) > 0]] = True
        return encode_pieces(self.memo, texts, np.flatnonzero(begins), np.concatenate([[0], np.cumsum(begins)])[ends])


def _per_text(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def overlaps(a_starts: np.ndarray, a_docs: np.ndarray, b_starts: np.ndarray, b_docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of two sides that share a byte; both sides cover the same bytes."""
    a, b = (pd.DataFrame({"at": starts, "doc": docs, side: np.arange(len(starts))})
            for side, starts, docs in (("a", a_starts, a_docs), ("b", b_starts, b_docs)))
    forward = pd.merge_asof(a, b, on="at", by="doc")
    backward = pd.merge_asof(b, a, on="at", by="doc")
    backward = backward[a_starts[backward["a"]] != backward["at"]]  # equal starts are found already
    return tuple(np.concatenate([forward[side], backward[side]]) for side in "ab")


class GroupWriter:
    """Writes groups of ids as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, n_ids: int):
        words = [f"{i}{mark}".encode() for mark in ",|;" for i in range(n_ids)]
        self.n_ids, self.table = n_ids, np.frombuffer(b"".join(words), np.uint8)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __call__(self, ids: np.ndarray, groups: np.ndarray, sides: np.ndarray, texts: np.ndarray, n_texts: int) -> list[str]:
        """``sides`` is 0 or 1; ``groups`` rise from text to text."""
        order = np.argsort(groups * 2 + sides, kind="stable")
        ids, key, texts = ids[order], (groups * 2 + sides)[order], texts[order]
        last = np.append(key[1:] != key[:-1], True)[:len(key)]
        word = ids + self.n_ids * np.where(last, 1 + key % 2, 0)
        data = spread(self.table, self.starts[word], self.sizes[word]).tobytes().decode()
        ends = np.cumsum(np.bincount(texts, self.sizes[word], n_texts).astype(np.int64)).tolist()
        return [data[a:b - 1] if b > a else "" for a, b in zip([0, *ends], ends, strict=False)]


def align(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Tokens, groups and links of each text with a space before it.

    ``groups`` lists the ids of tokens that end together, ``pairs`` the distinct pairs of linked
    ids (the first one times the second vocabulary's size, plus the second) and ``times`` how many
    links each has.  A null or empty text, or one that the second tokenizer alters, has no tokens.
    Repeated rows are aligned each; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model = shared.value
        memo, pieces = piece_memo(ranks), PieceEncoder(model)
        known = parse_ranks(ranks)
        a_sizes, b_sizes = np.zeros(max(known.values()) + 1, np.int64), np.array([*map(len, pieces.tokens)])
        a_sizes[list(known.values())] = [*map(len, known)]
        writer = GroupWriter(max(len(a_sizes), len(b_sizes)))
        for block in text_blocks(batches, BLOCK_BYTES):
            texts = [" " + t if t else "" for t in block["text"].to_pylist()]
            n = len(texts)
            (a_bounds, a_ids), (b_bounds, b_ids) = encode_texts(memo, texts), pieces(texts)
            whole = _per_text(a_bounds, a_sizes[a_ids]) == _per_text(b_bounds, b_sizes[b_ids])
            a_docs, b_docs = (np.repeat(np.arange(n), np.diff(bounds)) for bounds in (a_bounds, b_bounds))
            a_ids, b_ids, a_docs, b_docs = a_ids[whole[a_docs]], b_ids[whole[b_docs]], a_docs[whole[a_docs]], b_docs[whole[b_docs]]
            a_starts, b_starts = (np.cumsum(sizes) - sizes for sizes in (a_sizes[a_ids], b_sizes[b_ids]))
            a, b = overlaps(a_starts, a_docs, b_starts, b_docs)
            joint = a_starts[a] == b_starts[b]
            a_opens, b_opens = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
            a_opens[a[joint]] = b_opens[b[joint]] = 1
            groups = writer(np.concatenate([a_ids, b_ids]).astype(np.int64), np.concatenate([np.cumsum(a_opens), np.cumsum(b_opens)]),
                            np.repeat([0, 1], [len(a_ids), len(b_ids)]), np.concatenate([a_docs, b_docs]), n)
            links = np.stack([a_docs[a], a_ids[a].astype(np.int64) * len(b_sizes) + b_ids[b]])
            order = np.lexsort(links[::-1])
            links = links[:, order]
            fresh = np.flatnonzero(np.append(True, (np.diff(links) != 0).any(0))[:links.shape[1]])
            bounds = pa.array(np.searchsorted(links[0, fresh], np.arange(n + 1)), pa.int32())
            counts = (np.bincount(docs, weights, n).astype(np.int64) for docs, weights in
                      ((a_docs, None), (b_docs, None), (a_docs, a_opens), (links[0], None)))
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], *map(pa.array, counts), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(bounds, pa.array(links[1, fresh])),
                 pa.ListArray.from_arrays(bounds, pa.array(np.diff(fresh, append=links.shape[1]), pa.int32()))],
                [c.split()[0] for c in ALIGNED.split(", ")])

    return id_and_text(docs).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """``pair``, ``count`` (documents that link it) and ``best``: no pair of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    first = Window.partitionBy(F.floor(F.col("pair") / n_b))  # at most as many rows as the second vocabulary has ids
    return counts.withColumn("best", F.col("count") == F.max("count").over(first))


def weigh_links(aligned: DataFrame, n_b: int) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    A link's count is the number of documents in ``aligned`` that hold its pair.  ``count_sum``
    adds it over a document's links; ``n_best`` counts those whose pair is the most frequent one of
    its first id.
    """
    spark = aligned.sparkSession
    folder = run_dir(spark, "alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    known = pair_counts(stored, n_b).withColumn("level", F.floor(F.log2("count"))).checkpoint()
    levels = pd.DataFrame(known.groupBy("level").count().collect(), columns=["level", "pairs"]).sort_values("level", ascending=False)
    common = levels["level"][levels["pairs"].cumsum() <= COMMON_PAIRS].min() if len(levels) else np.nan
    least = 64 if np.isnan(common) else int(common)
    table = known.where(F.col("level") >= least).select("pair", "count", "best").toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in table))

    def look_up(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """For every pair of a batch its row, whether it is common, its place in the table, and its links."""
        pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
        rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["pairs"]).to_numpy(zero_copy_only=False))
        keys = shared.value[0]
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        return rows, keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool), at, times, pairs

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, counts, best = shared.value
        for batch in batches:
            rows, found, at, times, _ = look_up(batch)
            rows, at, times = rows[found], at[found], times[found].astype(np.int64)
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], rows, times * best[at])
            np.add.at(sums[1], rows, times * counts[at])
            kept = [c for c in batch.schema.names if c not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, _, times, pairs = look_up(batch)
            yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(rows[~found])), pa.array(pairs[~found]), pa.array(times[~found])],
                                             ["row", "pair", "times"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema if f.name not in ("pairs", "times"))
    weighed = stored.mapInArrow(weigh, kept + ", n_best long, count_sum long")
    others = (stored.select("row", "pairs", "times").mapInArrow(rare, "row long, pair long, times int")
              .join(known.where(F.col("level") < least), "pair").groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more_sum")))
    return (weighed.join(others, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).drop("row", "more_best", "more_sum"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups and links of every document's tokens, and how common its links are."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_VOCABULARY), "rb") as file:
        model = file.read()
    aligned = align(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks(os.path.join(folder, BYTE_VOCABULARY)), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    return (weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"), n_b)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
