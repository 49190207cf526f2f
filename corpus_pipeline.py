"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then all but one of near-duplicate documents, then the
passages that repeat across documents.  What is left is tokenized and packed into sequences.
Each stage works on what the one before has kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedfold.llm.exact_dedup import exact_groups
from feedfold.llm.near_dedup import near_groups
from feedfold.llm.packing import pack_documents
from feedfold.llm.suffix_dedup import remove_passages
from feedfold.llm.toxicity import REJECT_SCORE, toxicity, train
from feedfold.session import run_dir

PASSAGE_WORDS = 51  # a passage of so many words that repeats is cut


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the rejecting score."""
    lexicon, weights = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), lexicon, weights) < REJECT_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of those that differ in white space alone, and one row of each document.

    Of rows repeated under one id the one with the longest text stays.
    """
    kept = docs.join(exact_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
    longest = F.struct(F.length("text"), F.xxhash64(*docs.columns))
    return kept.groupBy("doc_id").agg(F.max_by(F.struct(*docs.columns), longest).alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Groups are connected by similar pairs, so in a chain of edits the last text goes too, even if
    it has little in common with the one that stays.
    """
    return docs.join(near_groups(docs).where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages of over 50 words that repeat; ``n_chars`` follows the text."""
    return remove_passages(docs, PASSAGE_WORDS).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token runs of all documents with their places in as few sequences as possible."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result stays in a new shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
