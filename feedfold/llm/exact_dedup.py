"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

A text's fingerprint is a polynomial in its bytes, taken modulo two primes.  Chunks are hashed on
their own and combined by shifting the first by the length of the second, so a huge document
needs no single pass.  Only documents whose fingerprint repeats are compared, one chunk at a time,
with the first document of their group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedfold.llm.text import id_and_text, text_blocks

PRIMES = np.array([2_147_483_647, 2_147_483_629], np.uint64)
BASES = (1_103_515_245, 1_664_525_329)
CHUNK = 1 << 16
SPACES = b" \t\n\v\f\r"
KEY = ["n_bytes", "print_a", "print_b"]


def _powers() -> np.ndarray:
    """Powers of both bases for the bytes of a chunk, the last byte's being 1."""
    powers = np.ones((2, CHUNK), np.uint64)
    for i in range(2):
        value, prime = 1, int(PRIMES[i])
        for j in range(CHUNK - 2, -1, -1):
            value = value * BASES[i] % prime
            powers[i, j] = value
    return powers


POWERS = _powers()


def combine(first: tuple[int, int], second: tuple[int, int], second_length: int) -> tuple[int, int]:
    """The fingerprint of two parts in a row."""
    return tuple((a * pow(base, second_length, int(p)) + b) % int(p)
                 for a, b, base, p in zip(first, second, BASES, PRIMES, strict=True))


def fingerprint(data: bytes) -> tuple[int, int]:
    """The polynomial in the bytes, each raised by one so that leading zeros count."""
    total = (0, 0)
    for start in range(0, len(data), CHUNK):
        part = np.frombuffer(data, np.uint8, min(CHUNK, len(data) - start), start).astype(np.uint64) + 1
        sums = tuple(int(x) for x in (POWERS[:, CHUNK - len(part):] @ part) % PRIMES)
        total = combine(total, sums, len(part)) if start else sums
    return total


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: code points of the text; bytes, fingerprint and SHA-256 of it without white space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = [t.translate(None, SPACES) for t in block["text"].cast(pa.binary()).to_pylist()]
            prints = np.array([fingerprint(t) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pc.utf8_length(block["text"]).cast(pa.int64()), pa.array(map(len, texts), pa.int64()),
                 pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.array(hashlib.sha256(t).hexdigest() for t in texts)],
                ["doc_id", "n_points", *KEY, "text_sha256"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, n_points long, n_bytes long, print_a long, print_b long, text_sha256 string")


def unequal_groups(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Keys of the groups in which some text differs from the first one's, found chunk by chunk."""
    repeated = (prints.groupBy(*KEY).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
                .where("n > 1").drop("n"))
    members = prints.select("doc_id", *KEY).join(repeated, KEY)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = [t.translate(None, SPACES) for t in block["text"].cast(pa.binary()).to_pylist()]
            counts = [len(range(0, len(t), CHUNK)) for t in texts]
            rows = block.drop_columns(["text"]).take(pa.array(np.repeat(np.arange(len(texts)), counts)))
            chunks = pa.array([t[i:i + CHUNK] for t in texts for i in range(0, len(t), CHUNK)], pa.binary())
            numbers = pa.array([i for n in counts for i in range(n)], pa.int32())
            yield pa.RecordBatch.from_arrays([*rows.columns, numbers, chunks], [*rows.schema.names, "number", "chunk"])

    chunks = id_and_text(docs).join(members, "doc_id").mapInArrow(
        cut, "doc_id long, n_bytes long, print_a long, print_b long, first long, number int, chunk binary")
    leading = (chunks.where("doc_id = first").select(*KEY, "number", F.col("chunk").alias("leading"))
               .dropDuplicates([*KEY, "number"]))
    return (chunks.where("doc_id != first").join(leading, [*KEY, "number"])
            .where("chunk != leading").select(*KEY).distinct())


def exact_groups(docs: DataFrame) -> DataFrame:
    """Which document stays for each one; texts are equal when they differ in white space alone.

    Of equal texts the one with the most code points stays, then the smallest ``doc_id``.  Null
    texts count as empty ones, and all empty ones are equal.  Rows repeated under one id are one
    document: they stay or go together.
    """
    prints = fingerprints(docs).checkpoint()
    # A group whose texts differ in spite of equal fingerprints is told apart by their digests.
    known = (prints.join(unequal_groups(docs, prints).withColumn("unequal", F.lit(True)), KEY, "left")
             .withColumn("apart", F.when(F.col("unequal"), F.col("text_sha256")).otherwise("")))
    key = [*KEY, "apart"]
    groups = known.groupBy(*key).agg(F.count("*").alias("group_size"),
                                     F.max(F.struct("n_points", -F.col("doc_id"))).alias("best"))
    groups = groups.select(*key, "group_size", (-F.col("best")["col2"]).alias("keep_id"))
    return (known.join(groups, key)
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays for it."""
    return exact_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
