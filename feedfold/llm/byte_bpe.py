"""Byte-level BPE encoding and decoding, with very long texts encoded in overlapping chunks.

A split pattern first cuts a text into pre-tokens, which merges never cross.  A long text is dealt
out in chunks that overlap, and their pre-tokens are found in parallel.  Those at the beginning of
a chunk may be wrong, since it can begin within a word; from the first boundary on that the chunk
before it has too, both go on alike.  The text is cut there, and the cuttings are encoded in
parallel.  Chunks without a common boundary, as in one endless word, stay together.

Decoding puts the bytes of the tokens in a row.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedfold.llm.text import Memo, id_and_text, spread, text_blocks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The pattern whose matches are the pre-tokens.  ``pre_tokens`` finds the same ones.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe
SPACE, OTHER = 1, 0  # classes of characters besides letters and numbers
CHUNK = 1 << 16  # characters of a text that one task looks at
OVERLAP = 256  # characters that a chunk shares with the next
UNSURE = 4  # pre-tokens that begin so close to a chunk's end depend on what follows


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default that in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@cache
def char_classes() -> np.ndarray:
    """The class of every character, as the tokenizer library's own edition of Unicode has it."""
    single_bytes = {bytes([i]): i for i in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for value, pattern in enumerate((r"\s", r"\p{L}", r"\p{N}"), SPACE):
        finder = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(finder.encode_ordinary(every)).decode().encode("utf-32-le")
        classes[np.frombuffer(found, np.uint32)] = value
    return classes


def pre_tokens(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin, as a mark for each character; ``first`` marks those that begin a text."""
    kind = char_classes()[codes]
    change = first.copy()
    change[1:] |= kind[1:] != kind[:-1]
    begins = change.copy()
    after_space = np.flatnonzero(change[1:] & ~first[1:] & (kind[:-1] == SPACE)) + 1
    begins[after_space - 1] = True  # the last white space before a word stands apart,
    begins[after_space[codes[after_space - 1] == ord(" ")]] = False  # or belongs to the word if it is a plain space
    quotes = np.flatnonzero(begins & (codes == ord("'")))
    for ending in ENDINGS:
        size = len(ending)
        at = quotes[quotes + size < len(codes)]
        for i, letter in enumerate(ending, 1):
            at = at[(codes[at + i] == ord(letter)) & ~first[at + i]]
        begins[at + 1] = False
        at = at[at + size + 1 < len(codes)]
        begins[at + size + 1] = True
    return begins


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters in a row, and marks on those that begin a text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    first = np.zeros(len(codes) + 1, bool)
    first[np.cumsum([0, *map(len, texts)])] = True
    return codes, first[:-1]


def encode_pieces(memo: Memo, texts: list[str], offsets: np.ndarray, pieces_before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts whose pieces begin at the byte ``offsets`` of all texts in a row.

    ``memo`` gives the ids of a piece as int32 bytes.  Returns the bounds of each text in the ids
    (one more than texts), and the ids.
    """
    data = pa.py_buffer("".join(texts).encode())
    pieces = pa.Array.from_buffers(pa.string(), len(offsets), [None, pa.py_buffer(np.append(offsets, data.size).astype(np.int32)), data])
    coded = pieces.dictionary_encode()
    encoded = memo(coded.dictionary.to_pylist())
    lengths = np.fromiter((len(x) // 4 for x in encoded), np.int64, len(encoded))
    which = coded.indices.to_numpy()
    ids = spread(np.frombuffer(b"".join(encoded), np.int32), (np.cumsum(lengths) - lengths)[which], lengths[which])
    return np.concatenate([[0], np.cumsum(lengths[which])])[pieces_before], ids


def encode_texts(memo: Memo, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of each text in the token ids, and the ids; ``memo`` gives those of a pre-token."""
    codes, first = _code_points(texts)
    sizes = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    begins = pre_tokens(codes, first)
    pieces_before = np.concatenate([[0], np.cumsum(begins)])[np.cumsum([0, *map(len, texts)])]
    return encode_pieces(memo, texts, (np.cumsum(sizes) - sizes)[begins], pieces_before)


def piece_memo(ranks: bytes) -> Memo:
    """The ids of pre-tokens by a rank file, computed by the tokenizer library for each new one."""
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    return Memo(lambda pieces: [np.array(library.encode_ordinary(piece), np.int32).tobytes() for piece in pieces])


def long_text_cuttings(long: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``part`` and ``text``: long texts cut where pre-tokens begin."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            for row, doc_id, text in zip(*(block[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                starts = range(0, len(text), CHUNK)
                yield pa.RecordBatch.from_pydict({
                    "row": [row] * len(starts), "doc_id": pa.array([doc_id] * len(starts), pa.int64()),
                    "chunk": pa.array(range(len(starts)), pa.int32()), "text": [text[a:a + CHUNK + OVERLAP] for a in starts]})

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            heads, tails = [], []
            for text in block["text"].to_pylist():
                codes, first = _code_points([text])
                # A cut after white space would hide what decides how that white space is split.
                clean = pre_tokens(codes, first)
                clean[1:] &= char_classes()[codes[:-1]] != SPACE
                clean[0] = False
                heads.append(np.flatnonzero(clean[:OVERLAP]))
                tails.append(np.flatnonzero(clean[CHUNK:max(CHUNK, len(text) - UNSURE)]))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*block.columns, *lists], [*block.schema.names, "head", "tail"])

    schema = "row long, doc_id long, chunk int, text string"
    found = (long.mapInArrow(chunks, schema).repartition("row", "chunk")
             .mapInArrow(boundaries, schema + ", head array<int>, tail array<int>"))
    order = Window.partitionBy("row").orderBy("chunk")
    cut = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))  # from the next chunk's beginning on
    own = (found.withColumn("until", cut).withColumn("since", F.lag("until").over(order))
           .withColumn("part", F.count("since").over(order).cast("int")))
    begin = F.coalesce("since", F.lit(0))
    piece = F.substring("text", begin + 1, F.lit(CHUNK) + F.coalesce("until", F.lit(0)) - begin)
    return (own.select("row", "doc_id", "part", "chunk", piece.alias("text")).repartition("row", "part")
            .groupBy("row", "doc_id", "part").agg(F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("pieces"))
            .select("row", "doc_id", "part", F.array_join("pieces.text", "").alias("text")))


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids of the whole text) for each row.

    A null or empty text has no ids; repeated rows are encoded each; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = piece_memo(shared.value)
        for block in text_blocks(batches):
            bounds, flat = encode_texts(memo, block["text"].to_pylist())
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))
            kept = [c for c in block.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), ids], [*kept, "ids"])

    texts = id_and_text(docs)
    short = texts.where(F.length("text") <= CHUNK).mapInArrow(run, "doc_id long, ids array<int>")
    long = texts.where(F.length("text") > CHUNK).withColumn("row", F.monotonically_increasing_id())
    parts = long_text_cuttings(long).mapInArrow(run, "row long, doc_id long, part int, ids array<int>")
    joined = (parts.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
              .select("doc_id", F.flatten("parts.ids").alias("ids")))
    return short.union(joined)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``data``: the bytes of all tokens in ``ids``, which need not be valid text."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = parse_ranks(shared.value)
        tokens = np.full(max(known.values()) + 1, b"", object)
        tokens[list(known.values())] = list(known)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        table = np.frombuffer(b"".join(tokens), np.uint8)
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = part["ids"].flatten().to_numpy()
                data = spread(table, starts[ids], sizes[ids])
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])
                tokens_before = np.concatenate([[0], np.cumsum(pc.list_value_length(part["ids"]).to_numpy(zero_copy_only=False))])
                offsets = pa.py_buffer(ends[tokens_before].astype(np.int64))
                texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, offsets, pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts.cast(pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def byte_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; token counts and digests of both."""
    ranks = read_ranks()
    both = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks), ranks)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
